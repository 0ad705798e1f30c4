"""Standardizing scaler: population mean and standard deviation per feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per feature: column, position, n, mean, population std (null when n = 0) and scale
    (std, or 1 when std is 0 or null). One aggregation over the table."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.lit(i).alias("position"), F.col(f"n{i}").alias("n"),
                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std")) for i, c in enumerate(cols)]
    out = row.select(F.inline(F.array(*entries)))
    scale = F.when(F.col("std").isNull() | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std"))
    return out.select("column", "position", "n", "mean", "std", scale.alias("scale"))


class ScalerModel:
    """A fitted scaler held as per-feature (mean, scale) numbers; one row per feature is all the
    driver ever holds."""

    def __init__(self, stats: dict[str, tuple[float | None, float]]):
        self.stats = stats

    @classmethod
    def from_table(cls, table: DataFrame) -> "ScalerModel":
        rows = table.select("column", "mean", "scale").collect()
        return cls({r["column"]: (r["mean"], r["scale"]) for r in rows})

    def transform(self, df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
        """(x - mean) / scale per column, null staying null; output columns named by ``names``."""
        names = list(names or cols)
        out = []
        for c, n in zip(cols, names):
            mean, scale = self.stats[c]
            x = F.col(c).cast("double")
            x = F.when(~F.isnan(x), x)
            if mean is None:
                out.append(F.lit(None).cast("double").alias(n))
            else:
                out.append(((x - F.lit(mean)) / F.lit(scale)).alias(n))
        return df.select(*keep, *out)


def save_scaler(table: DataFrame, path: str) -> None:
    """Stores the scaler table (column, position, n, mean, std, scale), replacing an earlier copy."""
    table.coalesce(1).write.mode("overwrite").parquet(path)


def load_scaler(spark, path: str) -> ScalerModel:
    return ScalerModel.from_table(spark.read.parquet(path))
