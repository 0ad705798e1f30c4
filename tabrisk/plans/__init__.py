"""Jobs over a folder of exam tables: each function takes (spark, data_dir) and returns a DataFrame.

The jobs read the named tables with ``tabrisk.sources.tables.read_table`` and compose operators; jobs
that store results write under the session's output root (see ``tabrisk.session``).
"""
