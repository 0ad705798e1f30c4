"""tabrisk: profiling, cleaning and binary classification of labelled exam tables on Spark.

Every operator is a function from DataFrames to a DataFrame. Jobs in ``tabrisk.plans`` bind the
operators to the exam tables of a data folder; fitted state (scalers, models) is kept as tables or
as Spark ML models.
"""

__version__ = "0.1.0"
