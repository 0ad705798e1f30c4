"""Prepared feature and label tables: writing, reading back and pairing by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_features(prepared: DataFrame, out_dir: str, key: str, features: Sequence[str], label: str,
                   fmt: str = "parquet") -> None:
    """Writes (key, features...) and (key, label) as two tables, each replacing an earlier copy."""
    prepared.select(key, *features).write.mode("overwrite").format(fmt).option("header", "true") \
        .save(f"{out_dir}/features")
    prepared.select(key, label).write.mode("overwrite").format(fmt).option("header", "true").save(f"{out_dir}/labels")


def align_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Pairs two tables one to one on ``key``. A key missing on either side or repeated on either
    side fails the job when the result is computed (never a dropped row). Both sides are grouped on
    the key, so the join reuses that partitioning."""
    lcols = [c for c in left.columns if c != key]
    rcols = [c for c in right.columns if c != key]
    la = left.groupBy(key).agg(F.count(F.lit(1)).alias("_nl"), F.first(F.struct(*lcols)).alias("_l"))
    ra = right.groupBy(key).agg(F.count(F.lit(1)).alias("_nr"), F.first(F.struct(*rcols)).alias("_r"))
    joined = la.join(ra, key, "full_outer")
    ok = (F.coalesce("_nl", F.lit(0)) == 1) & (F.coalesce("_nr", F.lit(0)) == 1)
    fault = F.raise_error(F.concat(F.lit("unmatched or repeated key when pairing rows: "), F.col(key).cast("string")))
    checked = joined.filter(F.when(ok, F.lit(True)).otherwise(fault.cast("boolean")))
    return checked.select(key, *[F.col("_l")[c].alias(c) for c in lcols],
                         *[F.col("_r")[c].alias(c) for c in rcols])


def load_features(spark: SparkSession, out_dir: str, key: str, fmt: str = "parquet") -> DataFrame:
    """Reads the two tables of ``write_features`` back and pairs them by key."""
    reader = spark.read.format(fmt).option("header", "true")
    if fmt == "csv":
        reader = reader.option("inferSchema", "true")
    return align_rows(reader.load(f"{out_dir}/features"), reader.load(f"{out_dir}/labels"), key)
