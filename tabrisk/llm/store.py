"""Intermediate tables in the shared folder, so that a lost executor costs no earlier work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabrisk.session import fresh_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows of ``frame``, written to a new folder under the output root and read back."""
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
