"""Filling missing measures: from the patient's earlier exams, else from all exams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.operators.profile import exact_quantiles, to_long, value_counts


def carried_forward(df: DataFrame, cols: Sequence[str], by: str, time: str, key: str) -> DataFrame:
    """``df`` with, for each of ``cols``, ``<column>_before``: its last value in earlier rows of the same ``by`` group.

    Earlier means by ``time``, then ``key``; rows without a key or group are left out. Each group is cut into calendar
    months that are read apart; what a month leaves behind reaches the later ones through a table with a row for each
    group and month, so a group with very many rows is not read by one task.
    """
    order = Window.partitionBy(by, "_month").orderBy(time, key)
    within = order.rowsBetween(Window.unboundedPreceding, -1)
    near = df.withColumn("_month", F.trunc(time, "month")).select(
        "*", *[F.last(c, ignorenulls=True).over(within).alias(f"_near_{c}") for c in cols], F.lead(F.lit(False), 1, True).over(order).alias("_ends_month"))
    months = near.where("_ends_month").select(by, "_month", *[F.coalesce(c, f"_near_{c}").alias(c) for c in cols])
    before = Window.partitionBy(by).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    far = months.select(by, "_month", *[F.last(c, ignorenulls=True).over(before).alias(f"_far_{c}") for c in cols])
    return near.where(F.col(key).isNotNull()).join(far, [by, "_month"]).select(
        *df.columns, *[F.coalesce(f"_near_{c}", f"_far_{c}").alias(f"{c}_before") for c in cols])


def typical_values(df: DataFrame, numeric: Sequence[str], coded: Sequence[str]) -> DataFrame:
    """One row ``(column, value)`` for each column with values: the median of numeric ones, else the most common value
    (the smallest of equally common ones)."""
    medians = exact_quantiles(to_long(df, numeric), [0.5], ["value"])
    counts = value_counts(to_long(df, coded))
    return medians.union(counts.groupBy("column").agg(F.max_by("value", F.struct("cnt", -F.col("value"))).alias("value")))


def fill_missing(df: DataFrame, present: Mapping[str, Column], numeric: Sequence[str], by: str, time: str, key: str,
                 keep: Sequence[str] = ()) -> DataFrame:
    """``key``, the columns of ``present`` as doubles without gaps, ``keep``, and how many values came from where.

    ``present`` gives each column's value, or null where it counts as missing. A gap takes the group's last earlier
    value (``from_patient``), else the column's typical value (``from_all``), else it stays null. Filled values fill
    no others. ``key`` is unique.
    """
    cols = list(present)
    known = df.select(key, by, time, *keep, *[value.cast("double").alias(name) for name, value in present.items()])
    typical = typical_values(known, numeric, [c for c in cols if c not in numeric])
    # One row with a number for each column.
    usual = typical.agg(*[F.max(F.when(F.col("column") == c, F.col("value"))).alias(f"{c}_usual") for c in cols])
    wide = carried_forward(known, cols, by, time, key).join(F.broadcast(usual), how="cross")
    gaps = [F.col(c).isNull() for c in cols]
    earlier = [gap & F.col(f"{c}_before").isNotNull() for gap, c in zip(gaps, cols)]
    overall = [gap & F.col(f"{c}_before").isNull() & F.col(f"{c}_usual").isNotNull() for gap, c in zip(gaps, cols)]
    return wide.select(key, *[F.coalesce(c, f"{c}_before", f"{c}_usual").alias(c) for c in cols], *keep,
                       sum((e.cast("int") for e in earlier), F.lit(0)).alias("from_patient"),
                       sum((e.cast("int") for e in overall), F.lit(0)).alias("from_all"))
