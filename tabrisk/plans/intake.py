"""Jobs over raw CSV export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabrisk.session import fresh_path
from tabrisk.sources import csv_lines
from tabrisk.sources.tables import read_table


def ingest_exam_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed exam rows from the good lines of each file's latest delivery; bad lines quarantined.

    With ``out_dir`` the job resumes a previous run there, skipping deliveries already processed."""
    lines = read_table(spark, data_dir, "exam_csv_lines")
    target = out_dir or fresh_path(spark, "exam_csv")
    return csv_lines.ingest_deliveries(spark, lines, target)


def csv_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines of each file's latest delivery, counted by file and reason."""
    lines = csv_lines.latest_deliveries(read_table(spark, data_dir, "exam_csv_lines"))
    return csv_lines.reject_summary(csv_lines.split_fields(lines))
