"""Global order without a single-task window: positions, running totals, shuffles and folds.

A window with no partition key (or keyed by a two-valued label) runs in one or two tasks. The
helpers here split the order into value ranges first: range boundaries come from approximate
quantiles of a numeric sort key, each range is ranked by its own window task, and small per-range
totals turn local results into global ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.columns import digest_prefix_number, seeded_digest

_BUCKET = "_range_bucket"
_PRIMARY = "_range_key"


def default_buckets(df: DataFrame) -> int:
    """Number of value ranges: a few per shuffle partition so that each range fits one task."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, 4 * parts)


def range_buckets(df: DataFrame, primary: Column, n_buckets: int | None = None) -> DataFrame:
    """Adds ``_range_bucket``: the index of the value range holding ``primary`` (non-decreasing in it).

    Boundaries are approximate quantiles of ``primary`` (one aggregation; only the boundaries reach
    the driver, at most ``n_buckets`` numbers). Equal keys always share a range. Nulls go first.
    """
    n = n_buckets or default_buckets(df)
    keyed = df.withColumn(_PRIMARY, F.coalesce(primary.cast("double"), F.lit(float("-inf"))))
    probs = [i / n for i in range(1, n)]
    row = keyed.agg(F.percentile_approx(F.col(_PRIMARY), probs, 10 * n).alias("q")).first()
    bounds = sorted({float(b) for b in (row["q"] or []) if b is not None and b == b
                     and b not in (float("inf"), float("-inf"))})
    splits = [float("-inf"), *bounds, float("inf")]
    if len(splits) < 3:
        return keyed.withColumn(_BUCKET, F.lit(0.0)).drop(_PRIMARY)
    bucketizer = Bucketizer(splits=splits, inputCol=_PRIMARY, outputCol=_BUCKET, handleInvalid="keep")
    return bucketizer.transform(keyed).drop(_PRIMARY)


def running_totals(df: DataFrame, weights: Mapping[str, Column], order: Sequence[Column], primary: Column,
                   by: Sequence[str] = (), n_buckets: int | None = None, with_totals: bool = False) -> DataFrame:
    """For each weight w adds ``w_before``: the sum of w over rows of the same ``by`` group that come
    strictly earlier in ``order`` (which must be a total order within a group).

    ``primary`` is a numeric expression that never decreases along ``order``. With ``with_totals``
    also adds ``w_total``, the group's sum. The per-range totals table has (groups × ranges) rows; it
    is broadcast when there are no groups and left to adaptive execution otherwise.
    """
    by = list(by)
    bucketed = range_buckets(df, primary, n_buckets)
    names = list(weights)
    tmp = {w: f"_w_{i}" for i, w in enumerate(names)}
    bucketed = bucketed.select("*", *[weights[w].alias(tmp[w]) for w in names])
    win = Window.partitionBy(*by, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.select("*", *[F.coalesce(F.sum(tmp[w]).over(win), F.lit(0)).alias(f"_local_{tmp[w]}")
                                   for w in names])
    per_bucket = local.groupBy(*by, _BUCKET).agg(*[F.sum(tmp[w]).alias(f"_bt_{tmp[w]}") for w in names])
    prior = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = per_bucket.select(
        *by, _BUCKET,
        *[F.coalesce(F.sum(f"_bt_{tmp[w]}").over(prior), F.lit(0)).alias(f"_off_{tmp[w]}") for w in names],
        *([F.sum(f"_bt_{tmp[w]}").over(whole).alias(f"{w}_total") for w in names] if with_totals else []),
    )
    if not by:
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, [*by, _BUCKET])
    result = joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{tmp[w]}") + F.col(f"_local_{tmp[w]}")).alias(f"{w}_before") for w in names],
        *([F.col(f"{w}_total") for w in names] if with_totals else []),
    )
    return result


def row_positions(df: DataFrame, order: Sequence[Column], primary: Column, by: Sequence[str] = (),
                  out: str = "position", n_buckets: int | None = None) -> DataFrame:
    """Adds a gap-free 0-based position within each ``by`` group in ``order`` (a total order)."""
    ranked = running_totals(df, {"_one": F.lit(1).cast("bigint")}, order, primary, by, n_buckets)
    return ranked.withColumnRenamed("_one_before", out)


def seeded_shuffle(df: DataFrame, key: str, seed: int = 42, out: str = "position",
                   n_buckets: int | None = None) -> DataFrame:
    """A reproducible permutation: rows ordered by md5('<seed>:<key>') text, ties by key.

    The result does not depend on partitioning: the order comes from the key alone.
    """
    digest = seeded_digest(seed, F.col(key))
    keyed = df.withColumn("_digest", digest)
    ranked = row_positions(keyed, [F.col("_digest"), F.col(key)], digest_prefix_number(F.col("_digest")),
                           out=out, n_buckets=n_buckets)
    return ranked.drop("_digest")


def fold_sizes(class_counts: DataFrame, k: int) -> DataFrame:
    """Per class and fold, how many of the class's rows the fold gets.

    ``class_counts`` has (label, n, first_key). Classes are numbered by first appearance; the
    class-sorted labels are dealt round-robin to folds 0..k-1. Returns (label, fold, lo, hi): the
    class's rows with 0-based in-class position in [lo, hi) belong to the fold. The input has one row
    per class, so the unkeyed windows here run over a handful of rows.
    """
    order = Window.orderBy("first_key", "label")
    numbered = class_counts.select(
        "label", "n",
        F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
    )
    folds = numbered.select("label", "n", "start", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    kk = F.lit(k)
    end = F.col("start") + F.col("n")
    size = (F.floor((end - 1 - F.col("fold")) / kk) - F.floor((F.col("start") - 1 - F.col("fold")) / kk))
    sized = folds.select("label", "fold", size.cast("bigint").alias("size"))
    w = Window.partitionBy("label").orderBy("fold")
    lo = F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return sized.select("label", F.col("fold").cast("int").alias("fold"), lo.alias("lo"), (lo + F.col("size")).alias("hi"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int | None = None,
                     n_buckets: int | None = None) -> DataFrame:
    """Class-balanced folds: each class fills folds 0..k-1 in contiguous blocks, in key order
    (or, with ``seed``, in seeded-digest order within the class). Returns (key, label, fold).

    Fold sizes per class follow the round-robin deal of class-sorted labels, so per-class fold sizes
    differ by at most one. Ranking within a class uses value ranges, never one task per class.
    """
    base = df.select(F.col(key), F.col(label).alias("label"))
    counts = base.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("first_key"))
    sizes = fold_sizes(counts, k)
    if seed is None:
        ranked = row_positions(base, [F.col(key)], F.col(key), by=["label"], out="_pos", n_buckets=n_buckets)
    else:
        keyed = base.withColumn("_digest", seeded_digest(seed, F.col(key)))
        ranked = row_positions(keyed, [F.col("_digest"), F.col(key)], digest_prefix_number(F.col("_digest")),
                               by=["label"], out="_pos", n_buckets=n_buckets).drop("_digest")
    # sizes has classes × k rows: a fixed, tiny table.
    joined = ranked.join(F.broadcast(sizes), (ranked["label"].eqNullSafe(sizes["label"]))
                         & (ranked["_pos"] >= sizes["lo"]) & (ranked["_pos"] < sizes["hi"]))
    return joined.select(ranked[key], ranked["label"], sizes["fold"])
