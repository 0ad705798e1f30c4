"""Parsing CSV export lines that sites drop as raw text, with quarantine of malformed lines.

Deliveries are processed incrementally: a log of (file_name, received_at) records what was done, so
a restart after a stop skips finished deliveries, and a later delivery of a file supersedes the
earlier one in the current view.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabrisk.schema import RAW_MEASURES

# Field position (0-based) of the one decimal-valued column, ST depression.
DECIMAL_FIELD = 9
_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the CSV files at ``path``: (file_name, line_no, line, received_at), numbered from 1 in each file.

    received_at is the time a file was last changed. A large file is read in blocks by many tasks; lines are
    numbered within their block, and the blocks' line counts give each block its first number.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("received_at"))
    counts = lines.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file_name", "_block", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("_order"))
    numbered = lines.withColumn("_own", own).join(starts, ["file_name", "_block"])
    return numbered.select("file_name", (F.col("_start") + F.col("_own")).cast("int").alias("line_no"), "line", "received_at")


def read_exam_files(spark: SparkSession, path: str) -> DataFrame:
    """The well-formed exam rows of headed CSV files: file_name, line_no, the measures and received_at."""
    return typed_rows(split_fields(read_lines(spark, path)))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's latest delivery (greatest received_at)."""
    latest = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return lines.join(latest, ["file_name", "received_at"], "left_semi")


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def split_fields(lines: DataFrame, names: Sequence[str] = RAW_MEASURES) -> DataFrame:
    """Data lines (line 1 is the header) with BOM and carriage return stripped, blank lines dropped,
    split on commas with fields trimmed and unquoted. Adds ``fields`` and ``reason`` (null if good)."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\uFEFF", ""), "\r$", "")
    body = lines.filter(F.col("line_no") != 1).withColumn("_text", text)
    body = body.filter(_trimmed(F.col("_text")) != "")
    fields = F.transform(F.split(F.col("_text"), ",", -1),
                         lambda f: F.regexp_replace(_trimmed(f), r'^"(.*)"$', "$1"))
    body = body.withColumn("fields", fields)
    k = len(names)
    checks = F.transform(F.sequence(F.lit(0), F.size("fields") - 1), lambda i: (
        (F.element_at("fields", i + 1) == "")
        | F.when(i == DECIMAL_FIELD, F.element_at("fields", i + 1).rlike(_DEC))
        .otherwise(F.element_at("fields", i + 1).rlike(_INT) & F.element_at("fields", i + 1).try_cast("int").isNotNull())))
    bad_value = F.exists(checks, lambda ok: ~ok)
    reason = (F.when(F.size("fields") > k, F.lit("too_many_fields"))
              .when(F.size("fields") < k, F.lit("too_few_fields"))
              .when(bad_value, F.lit("bad_value")))
    return body.withColumn("reason", reason)


def typed_rows(split: DataFrame, names: Sequence[str] = RAW_MEASURES) -> DataFrame:
    """Good lines as typed exam rows: file_name, line_no, the measures (empty fields as null) and received_at."""
    good = split.filter(F.col("reason").isNull())
    cols = []
    for i, n in enumerate(names):
        f = F.element_at("fields", i + 1)
        f = F.when(f != "", f)
        cols.append(f.try_cast("double" if i == DECIMAL_FIELD else "int").alias(n))
    return good.select("file_name", F.col("line_no").cast("int").alias("line_no"), *cols, "received_at")


def rejected_lines(split: DataFrame) -> DataFrame:
    """Malformed data lines with their reason: file_name, line_no, line, reason."""
    return split.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason", "received_at")


def reject_summary(split: DataFrame) -> DataFrame:
    """Per file and reason: number of lines and the first line number."""
    return rejected_lines(split).groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").cast("int").alias("first_line_no"))


def ingest_deliveries(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Processes deliveries not yet in ``out_dir``'s log: adds parsed rows to ``rows``, malformed lines
    to ``quarantine`` and the deliveries to ``deliveries``. Every run writes under an id of its own, and
    the log, written last, names the run that finished a delivery; what a stopped run left is never
    read. Returns the current parsed rows (each file's latest processed delivery)."""
    log_path = f"{out_dir}/deliveries"
    todo = lines.select("file_name", "received_at").distinct()
    if _exists(spark, log_path):
        todo = todo.join(spark.read.parquet(log_path), ["file_name", "received_at"], "left_anti")
    run = uuid.uuid4().hex
    todo.write.parquet(f"{out_dir}/runs/{run}")
    todo = spark.read.parquet(f"{out_dir}/runs/{run}")
    split = split_fields(lines.join(todo, ["file_name", "received_at"], "left_semi")).persist()
    try:
        typed_rows(split).write.parquet(f"{out_dir}/rows/run={run}")
        rejected_lines(split).write.parquet(f"{out_dir}/quarantine/run={run}")
        todo.withColumn("run", F.lit(run)).write.mode("append").parquet(log_path)
    finally:
        split.unpersist()
    return current_rows(spark, out_dir)


def current_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Parsed rows of each file's latest processed delivery."""
    log = spark.read.parquet(f"{out_dir}/deliveries")
    latest = log.groupBy("file_name").agg(F.max_by(F.struct("received_at", "run"), "received_at").alias("last"))
    rows = spark.read.parquet(f"{out_dir}/rows")
    current = rows.join(latest.select("file_name", "last.*"), ["file_name", "received_at", "run"], "left_semi")
    return current.select("file_name", "line_no", *RAW_MEASURES)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed table (with its success marker) exists at ``path``."""
    return _exists(spark, path)

