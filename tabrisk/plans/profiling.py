"""Jobs profiling the cleaned exams: statistics, distributions, correlations and the scaler."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import utc_date, utc_timestamp_literal
from tabrisk.operators import profile
from tabrisk.operators.cleaning import cleaned_exams
from tabrisk.operators.scaler import ScalerModel, fit_scaler as fit_scaler_table
from tabrisk.schema import CATEGORICAL, EXAM_KEY, NUMERIC, RAW_FEATURES, RAW_MEASURES
from tabrisk.session import fresh_path
from tabrisk.sources.tables import read_table

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _clean(spark: SparkSession, data_dir: str, measures, extra=()) -> DataFrame:
    return cleaned_exams(read_table(spark, data_dir, "exam_records"), measures, extra=extra)


def describe_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the 14 measures."""
    return profile.describe(_clean(spark, data_dir, RAW_MEASURES), RAW_MEASURES)


def describe_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics of the numeric measures per clinic site."""
    return profile.describe(_clean(spark, data_dir, NUMERIC, extra=("site_id",)), NUMERIC, by=["site_id"])


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics with approximate quartiles (rank error within 0.1% of the count)."""
    return profile.describe(_clean(spark, data_dir, RAW_MEASURES), RAW_MEASURES, approx=True)


def box_stats(spark: SparkSession, data_dir: str, whis: float = 1.5) -> DataFrame:
    """Box-plot statistics of the numeric measures."""
    return profile.box_stats(_clean(spark, data_dir, NUMERIC), NUMERIC, whis)


def approx_box_stats(spark: SparkSession, data_dir: str, whis: float = 1.5) -> DataFrame:
    """Box-plot statistics from approximate quartiles."""
    out = profile.box_stats(_clean(spark, data_dir, NUMERIC), NUMERIC, whis, approx=True)
    return out.select("column", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def box_outliers(spark: SparkSession, data_dir: str, whis: float = 1.5) -> DataFrame:
    """Exams with a numeric value beyond its column's whiskers (reported, not removed)."""
    return profile.box_outliers(_clean(spark, data_dir, NUMERIC), NUMERIC, EXAM_KEY, whis)


def exam_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of the numeric measures, empty bins included."""
    return profile.histograms(_clean(spark, data_dir, NUMERIC), NUMERIC, bins)


def exam_kde(spark: SparkSession, data_dir: str, grid: int = 200, cut: float = 0.0) -> DataFrame:
    """Gaussian kernel densities of the numeric measures, also scaled to histogram counts."""
    return profile.kde(_clean(spark, data_dir, NUMERIC), NUMERIC, grid, cut)


def class_kde(spark: SparkSession, data_dir: str, grid: int = 200, cut: float = 3.0) -> DataFrame:
    """Per-class kernel densities weighted by class share."""
    return profile.kde(_clean(spark, data_dir, [*NUMERIC, "output"]), NUMERIC, grid, cut, by="output")


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk W and p-value of the numeric measures."""
    return profile.shapiro_wilk(_clean(spark, data_dir, NUMERIC), NUMERIC)


def skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biased skewness and excess kurtosis of the numeric measures."""
    return profile.skew_kurtosis(_clean(spark, data_dir, NUMERIC), NUMERIC)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of each coded measure, label included."""
    return profile.category_counts(_clean(spark, data_dir, CATEGORICAL), CATEGORICAL)


def corr_matrix(spark: SparkSession, data_dir: str, lower_only: bool = False) -> DataFrame:
    """Pairwise Pearson correlations of the numeric measures."""
    return profile.corr_matrix(_clean(spark, data_dir, NUMERIC), NUMERIC, lower_only)


def pair_density(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Binned joint distribution of each numeric pair per label class."""
    return profile.pair_density(_clean(spark, data_dir, [*NUMERIC, "output"]), NUMERIC, "output", bins)


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population mean and std of the 13 features; the table is stored for standardizing later rows."""
    from tabrisk.operators.scaler import save_scaler
    from tabrisk.session import job_path

    table = fit_scaler_table(_clean(spark, data_dir, RAW_FEATURES), RAW_FEATURES)
    path = job_path(spark, "scaler")
    save_scaler(table, path)
    return spark.read.parquet(path)


def apply_scaler_to_new_exams(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Scaler fitted on exams loaded before the cutoff, applied to exams loaded from it on."""
    clean = _clean(spark, data_dir, RAW_MEASURES, extra=("loaded_at",))
    before = clean.filter(F.col("loaded_at") < utc_timestamp_literal(cutoff))
    after = clean.filter(F.col("loaded_at") >= utc_timestamp_literal(cutoff))
    scaler = ScalerModel.from_table(fit_scaler_table(before, RAW_FEATURES))
    scaled = scaler.transform(after, RAW_FEATURES, keep=[EXAM_KEY, "output"])
    return scaled.select(EXAM_KEY, *RAW_FEATURES, F.col("output").cast("double").alias("output"))


def feature_drift_by_month(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Missing values, mean and distance from the exams loaded before the cutoff, per later load month and measure."""
    clean = _clean(spark, data_dir, RAW_MEASURES, extra=("loaded_at",))
    month = F.when(F.col("loaded_at") >= utc_timestamp_literal(cutoff), F.trunc(utc_date("loaded_at"), "month"))
    long = clean.withColumn("month", month).unpivot(["month"], RAW_MEASURES, "column", "value")
    path = fresh_path(spark, "monthly_values")
    long.groupBy("month", "column", "value").agg(F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return profile.distribution_drift(spark.read.parquet(path), "month")
