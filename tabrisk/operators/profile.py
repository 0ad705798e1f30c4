"""Profiles of a table's columns: descriptive statistics, quantiles, histograms, densities, box
plots, normality, moments, value counts, correlations and pair densities.

Columns are profiled in long form ``(group..., column, value)`` so that one aggregation covers all
columns. Exact quantiles never hold a column in one task: rows collapse to distinct values with
counts (map-side), the counts are ranked by value ranges, and each wanted rank is picked out in one
more aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.normal import norm_pdf, norm_sf, with_norm_ppf
from tabrisk.operators.ranking import running_totals

QUARTILES = (0.25, 0.5, 0.75)
RANK_STRETCH = 10_000


def to_long(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), keep: Sequence[str] = (),
            drop_nulls: bool = True) -> DataFrame:
    """Unpivots ``cols`` into (by..., keep..., column, value) with value as double."""
    ids = list(dict.fromkeys([*by, *keep]))
    base = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    long = base.unpivot(ids, list(cols), "column", "value")
    return long.filter(F.col("value").isNotNull()) if drop_nulls else long


def value_counts(long: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values per (by..., column) with their counts (partial aggregation before the shuffle)."""
    return long.groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("cnt"))


def ranked_value_counts(long: DataFrame, by: Sequence[str] = (), n_buckets: int | None = None) -> DataFrame:
    """Distinct values with ``cnt``, ``cnt_before`` (values below) and ``cnt_total`` per column."""
    counts = value_counts(long, by)
    return running_totals(counts, {"cnt": F.col("cnt")}, [F.col("value")], F.col("value"),
                          by=[*by, "column"], n_buckets=n_buckets, with_totals=True)


def quantiles_from_ranked(ranked: DataFrame, by: Sequence[str], probs: Sequence[float],
                          names: Sequence[str]) -> DataFrame:
    """Linear-interpolation quantiles at position (n - 1)·p among sorted values, per (by..., column)."""
    n = F.col("cnt_total")
    lo_hi = []
    for p, name in zip(probs, names):
        pos = (n - 1) * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        inside = lambda r: (F.col("cnt_before") <= r) & (r < F.col("cnt_before") + F.col("cnt"))
        lo_hi += [
            F.max(F.when(inside(lo), F.col("value"))).alias(f"_{name}_lo"),
            F.max(F.when(inside(hi), F.col("value"))).alias(f"_{name}_hi"),
            F.max(pos - lo).alias(f"_{name}_frac"),
        ]
    picked = ranked.groupBy(*by, "column").agg(*lo_hi)
    return picked.select(*by, "column", *[
        (F.col(f"_{name}_lo") + F.col(f"_{name}_frac") * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))).alias(name)
        for name in names
    ])


def exact_quantiles(long: DataFrame, probs: Sequence[float], names: Sequence[str], by: Sequence[str] = (),
                    n_buckets: int | None = None) -> DataFrame:
    return quantiles_from_ranked(ranked_value_counts(long, by, n_buckets), by, probs, names)


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), approx: bool = False,
             accuracy: int = 10_000, n_buckets: int | None = None) -> DataFrame:
    """Per (by..., column): count, mean, sample std, min, q25, q50, q75, max.

    Exact quartiles interpolate linearly at (count - 1)·p; with ``approx`` they are values of the
    column whose rank is within count/accuracy of p·count (``percentile_approx``).
    """
    by = list(by)
    long = to_long(df, cols, by, drop_nulls=False)
    moments = long.groupBy(*by, "column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    names = ["q25", "q50", "q75"]
    present = long.filter(F.col("value").isNotNull())
    if approx:
        q = present.groupBy(*by, "column").agg(
            F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"))
        q = q.select(*by, "column", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    else:
        q = exact_quantiles(present, QUARTILES, names, by, n_buckets)
    out = moments.join(q, [*by, "column"], "left")
    return out.select(*by, "column", "count", "mean", "std", "min", *names, "max")


def column_stats(long: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n, mean, sample and population std, min and max per (by..., column) of a long table."""
    return long.groupBy(*by, "column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std_samp"), F.stddev_pop("value").alias("std_pop"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max] per column, empty bins included; the maximum falls in the
    last bin, and a constant column uses [x - 0.5, x + 0.5]."""
    long = to_long(df, cols)
    stats = column_stats(long).select("column", "n", "min", "max")
    lo = F.when(F.col("max") > F.col("min"), F.col("min")).otherwise(F.col("min") - 0.5)
    hi = F.when(F.col("max") > F.col("min"), F.col("max")).otherwise(F.col("max") + 0.5)
    edges = stats.select("column", lo.alias("lo"), ((hi - lo) / F.lit(float(bins))).alias("width"))
    # One row per profiled column: a table of fixed, tiny size.
    binned = long.join(F.broadcast(edges), "column").select(
        "column", F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")),
                          F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = edges.select("column", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["column", "bin"], "left")
    bin_lo = F.col("lo") + F.col("bin") * F.col("width")
    return out.select("column", "bin", bin_lo.alias("bin_lo"), (bin_lo + F.col("width")).alias("bin_hi"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def _grid_points(lo: Column, hi: Column, grid: int) -> tuple[Column, Column]:
    """(k, x_k) generator pieces: evenly spaced points from lo to hi, the last exactly hi."""
    k = F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("k")
    return k, (hi - lo) / F.lit(float(grid - 1))


def kde(df: DataFrame, cols: Sequence[str], grid: int = 200, cut: float = 0.0, by: str | None = None,
        hist_bins: int = 30) -> DataFrame:
    """Gaussian kernel density per column (and per class of ``by``) on an evenly spaced grid.

    Bandwidth h = sample std · n^(-1/5) (Scott). Without ``by``: density and count_scale = density ·
    n · (max - min) / hist_bins. With ``by``: per class c, h and the grid come from the class's values
    and the density is weighted by n_c / n. Equal values are summed once with their count, so the
    cost is distinct values × grid points, spread over all tasks.
    """
    group = [by] if by else []
    long = to_long(df, cols, keep=group)
    if by:
        long = long.filter(F.col(by).isNotNull())
    counts = long.groupBy(*group, "column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    stats = column_stats(long, group)
    h = F.col("std_samp") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    params = stats.select(*group, "column", "n", "min", "max", h.alias("h"))
    if by:
        totals = long.groupBy("column").agg(F.count(F.lit(1)).alias("n_all"))
        params = params.join(totals, "column").withColumn("weight", F.col("n") / F.col("n_all"))
    else:
        params = params.withColumn("weight", F.lit(1.0))
    params = params.filter((F.col("n") >= 2) & (F.col("h") > 0))
    params = params.withColumn("lo", F.col("min") - F.lit(cut) * F.col("h")) \
                   .withColumn("hi", F.col("max") + F.lit(cut) * F.col("h"))
    k, step = _grid_points(F.col("lo"), F.col("hi"), grid)
    points = params.select("*", k)
    points = points.withColumn("x", F.when(F.col("k") == grid - 1, F.col("hi"))
                               .otherwise(F.col("lo") + F.col("k") * step))
    # The parameters table has one row per (class, column): fixed and tiny, so it is broadcast.
    terms = counts.join(F.broadcast(points.select(*group, "column", "k", "x", "h")), [*group, "column"])
    z = (F.col("x") - F.col("value")) / F.col("h")
    summed = terms.groupBy(*group, "column", "k").agg(F.sum(F.col("cnt") * norm_pdf(z)).alias("s"))
    out = summed.join(points.select(*group, "column", "k", "x", "n", "h", "weight", "min", "max"),
                      [*group, "column", "k"])
    density = F.col("weight") * F.col("s") / (F.col("n") * F.col("h"))
    if by:
        return out.select("column", F.col(by).cast("int").alias("class"), F.col("k").cast("int").alias("k"),
                          "x", density.alias("density"))
    scale = F.col("n") * (F.col("max") - F.col("min")) / F.lit(float(hist_bins))
    return out.select("column", F.col("k").cast("int").alias("k"), "x", density.alias("density"),
                      (density * scale).alias("count_scale"))


def box_stats(df: DataFrame, cols: Sequence[str], whis: float = 1.5, approx: bool = False,
              accuracy: int = 10_000, n_buckets: int | None = None) -> DataFrame:
    """Quartiles, IQR, whiskers (most extreme observed values within whis·IQR, never inside the box)
    and the number of values strictly beyond the whiskers, per column."""
    long = to_long(df, cols)
    names = ["q1", "median", "q3"]
    counts = value_counts(long)
    if approx:
        q = long.groupBy("column").agg(F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"))
        q = q.select("column", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    else:
        ranked = running_totals(counts, {"cnt": F.col("cnt")}, [F.col("value")], F.col("value"),
                                by=["column"], n_buckets=n_buckets, with_totals=True)
        q = quantiles_from_ranked(ranked, [], QUARTILES, names)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One row per profiled column: fixed and tiny.
    with_q = counts.join(F.broadcast(q), "column")
    low_fence = F.col("q1") - F.lit(whis) * F.col("iqr")
    high_fence = F.col("q3") + F.lit(whis) * F.col("iqr")
    whiskers = with_q.groupBy("column").agg(
        F.sum("cnt").alias("n"),
        F.min(F.when(F.col("value") >= low_fence, F.col("value"))).alias("_lw"),
        F.max(F.when(F.col("value") <= high_fence, F.col("value"))).alias("_uw"))
    stats = q.join(whiskers, "column").select(
        "column", "n", *names, "iqr",
        F.least(F.col("_lw"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_uw"), F.col("q3")).alias("upper_whisker"))
    outside = counts.join(F.broadcast(stats.select("column", "lower_whisker", "upper_whisker")), "column") \
        .groupBy("column").agg(F.sum(F.when((F.col("value") < F.col("lower_whisker"))
                                            | (F.col("value") > F.col("upper_whisker")), F.col("cnt"))
                                     .otherwise(0)).alias("n_outliers"))
    return stats.join(outside, "column").select(
        "column", F.col("n").cast("bigint").alias("n"), *names, "iqr", "lower_whisker", "upper_whisker",
        F.col("n_outliers").cast("bigint").alias("n_outliers"))


def box_outliers(df: DataFrame, cols: Sequence[str], key: str, whis: float = 1.5,
                 n_buckets: int | None = None) -> DataFrame:
    """Rows whose value lies strictly beyond a column's whiskers: (key, column, value, side)."""
    stats = box_stats(df, cols, whis, n_buckets=n_buckets).select("column", "lower_whisker", "upper_whisker")
    long = to_long(df, cols, keep=[key])
    flagged = long.join(F.broadcast(stats), "column").select(
        key, "column", "value",
        F.when(F.col("value") < F.col("lower_whisker"), F.lit("low"))
        .when(F.col("value") > F.col("upper_whisker"), F.lit("high")).alias("side"))
    return flagged.filter(F.col("side").isNotNull())


def skew_kurtosis(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Biased skewness m3 / m2^1.5 and excess kurtosis m4 / m2² - 3 per column (null when m2 = 0)."""
    long = to_long(df, cols, drop_nulls=False)
    return long.groupBy("column").agg(
        F.count("value").alias("n"), F.skewness("value").alias("skewness"), F.kurtosis("value").alias("kurtosis"))


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per distinct non-null value of each column."""
    return value_counts(to_long(df, cols)).withColumnRenamed("cnt", "count")


def class_balance(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Per group: n, positives (label 1), negatives (label 0) and positive share."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives")
    ).withColumn("positive_share", F.col("positives") / F.col("n"))


def corr_matrix(df: DataFrame, cols: Sequence[str], lower_only: bool = False) -> DataFrame:
    """Pearson correlation of each ordered column pair over rows where both are non-null.

    Null with fewer than two such rows or zero variance on them. One aggregation computes every pair.
    """
    cols = list(cols)
    base = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        a, b = cols[i], cols[j]
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        sx, sy = F.stddev_pop(x), F.stddev_pop(y)
        corr = F.when((F.count(x) >= 2) & (sx > 0) & (sy > 0), F.covar_pop(x, y) / (sx * sy))
        aggs.append(corr.alias(f"c_{i}_{j}"))
    row = base.agg(*aggs)
    entries = []
    for i in range(len(cols)):
        for j in range(len(cols)):
            if lower_only and not i > j:
                continue
            lo, hi = min(i, j), max(i, j)
            value = F.col(f"c_{lo}_{hi}")
            if i == j:
                value = F.when(value.isNotNull(), F.lit(1.0))
            entries.append(F.struct(F.lit(cols[i]).alias("col_i"), F.lit(cols[j]).alias("col_j"),
                                    value.cast("double").alias("corr")))
    return row.select(F.inline(F.array(*entries)))


def pair_density(df: DataFrame, cols: Sequence[str], by: str, bins: int = 20) -> DataFrame:
    """Counts of rows per (column pair, class, bin_x, bin_y) for each pair with col_x before col_y.

    Each column is binned over its own [min, max]: floor((x - min) / ((max - min) / bins)), the
    maximum in the last bin and a constant column in bin 0. Only non-empty cells are returned.
    """
    cols = list(cols)
    base = df.select(F.col(by).alias("_class"), *[F.col(c).cast("double").alias(c) for c in cols])
    bounds = base.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                      *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    binned = []
    for i, c in enumerate(cols):
        lo, hi = bounds[f"lo_{i}"], bounds[f"hi_{i}"]
        if lo is None:
            binned.append(F.lit(None).cast("int").alias(f"b_{i}"))
        elif hi == lo:
            binned.append(F.when(F.col(c).isNotNull(), F.lit(0)).alias(f"b_{i}"))
        else:
            width = (hi - lo) / bins
            # least() skips nulls, so a null value must stay null explicitly.
            binned.append(F.when(F.col(c).isNotNull(),
                                 F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)))
                          .cast("int").alias(f"b_{i}"))
    with_bins = base.select("_class", *binned)
    pairs = [F.struct(F.lit(cols[i]).alias("col_x"), F.lit(cols[j]).alias("col_y"),
                      F.col(f"b_{i}").alias("bin_x"), F.col(f"b_{j}").alias("bin_y"))
             for i in range(len(cols)) for j in range(i + 1, len(cols))]
    exploded = with_bins.select(F.col("_class").cast("int").alias("class"), F.inline(F.array(*pairs)))
    present = exploded.filter(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
    return present.groupBy("col_x", "col_y", "class", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("count"))


# Royston (1992, 1995) polynomial coefficients for the Shapiro-Wilk test (algorithm AS R94),
# lowest order first.
_SW_AN = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_SW_AN1 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
_SW_SMALL_MU = [0.5440, -0.39978, 0.025054, -6.714e-4]
_SW_SMALL_SIGMA = [1.3822, -0.77857, 0.062767, -0.0020322]
_SW_SMALL_GAMMA = [-2.273, 0.459]
_SW_LARGE_MU = [-1.5861, -0.31082, -0.083751, 0.0038915]
_SW_LARGE_SIGMA = [-0.4803, -0.082676, 0.0030302]


def _poly(x: Column, c: Sequence[float]) -> Column:
    acc = F.lit(c[-1])
    for v in reversed(c[:-1]):
        acc = acc * x + F.lit(v)
    return acc


def shapiro_wilk(df: DataFrame, cols: Sequence[str], n_buckets: int | None = None,
                 reliable_max: int = 5000) -> DataFrame:
    """Shapiro-Wilk W and p-value per column by Royston's approximation (AS R94).

    Sorted ranks come from ranked distinct values; each distinct value is expanded to the ranks it
    holds (the column's size in rows) to sum the weighted order statistics. That happens in stretches of
    ``RANK_STRETCH`` ranks, so a value that very many rows share spreads over all tasks too.
    W and p are null when n < 3 or all values are equal.
    """
    long = to_long(df, cols)
    ranked = ranked_value_counts(long, n_buckets=n_buckets)
    n = F.col("cnt_total").cast("double")
    end = F.col("cnt_before") + F.col("cnt")
    stretches = ranked.select("column", "value", "cnt_total", end.alias("end"),
                              F.explode(F.sequence(F.col("cnt_before") + 1, end, F.lit(RANK_STRETCH).cast("bigint"))).alias("first"))
    ranks = stretches.repartition("column", "first").select(
        "column", "value", "cnt_total", F.explode(F.sequence("first", F.least("end", F.col("first") + RANK_STRETCH - 1))).alias("i"))
    probs = ranks.withColumn("_p", (F.col("i").cast("double") - 0.375) / (n + 0.25))
    with_m = with_norm_ppf(probs, "_p", "m")
    i, nn = F.col("i"), F.col("cnt_total")
    middle_from = F.when(nn > 5, F.lit(3)).otherwise(F.lit(2))
    middle = (i >= middle_from) & (i <= nn - middle_from + 1)
    sums = with_m.groupBy("column").agg(
        F.first("cnt_total").alias("n"),
        F.sum(F.col("m") * F.col("m")).alias("sum_m2"),
        F.sum(F.when(middle, F.col("m") * F.col("value")).otherwise(0.0)).alias("sum_mx"),
        F.max(F.when(i == 1, F.col("value"))).alias("x1"),
        F.max(F.when(i == 2, F.col("value"))).alias("x2"),
        F.max(F.when(i == nn - 1, F.col("value"))).alias("xn1"),
        F.max(F.when(i == nn, F.col("value"))).alias("xn"),
        F.avg("value").alias("mean"),
    )
    ss = long.join(F.broadcast(sums.select("column", "mean")), "column").groupBy("column").agg(
        F.sum((F.col("value") - F.col("mean")) * (F.col("value") - F.col("mean"))).alias("ss"))
    st = sums.join(ss, "column")
    nd = F.col("n").cast("double")
    st = st.withColumn("_pn", (nd - 0.375) / (nd + 0.25)).withColumn("_pn1", (nd - 1.375) / (nd + 0.25))
    st = with_norm_ppf(with_norm_ppf(st, "_pn", "mn"), "_pn1", "mn1")
    u = F.lit(1.0) / F.sqrt(nd)
    norm_m = F.sqrt(F.col("sum_m2"))
    mn, mn1 = F.col("mn"), F.col("mn1")
    st = st.withColumn("a_n", mn / norm_m + _poly(u, _SW_AN)).withColumn("a_n1", mn1 / norm_m + _poly(u, _SW_AN1))
    a_n, a_n1 = F.col("a_n"), F.col("a_n1")
    phi_big = (F.col("sum_m2") - 2 * mn * mn - 2 * mn1 * mn1) / (1 - 2 * a_n * a_n - 2 * a_n1 * a_n1)
    phi_small = (F.col("sum_m2") - 2 * mn * mn) / (1 - 2 * a_n * a_n)
    big = F.col("n") > 5
    ax_big = a_n * (F.col("xn") - F.col("x1")) + a_n1 * (F.col("xn1") - F.col("x2")) \
        + F.col("sum_mx") / F.sqrt(phi_big)
    ax_small = a_n * (F.col("xn") - F.col("x1")) + F.col("sum_mx") / F.sqrt(phi_small)
    ax_three = F.lit(math.sqrt(0.5)) * (F.col("xn") - F.col("x1"))
    ax = F.when(F.col("n") == 3, ax_three).when(big, ax_big).otherwise(ax_small)
    w_raw = F.try_divide(ax * ax, F.col("ss"))
    defined = (F.col("n") >= 3) & (F.col("ss") > 0)
    w = F.when(defined, F.least(w_raw, F.lit(1.0)))
    with_w = st.select("column", "n", w.alias("w"))
    nd = F.col("n").cast("double")
    log_n = F.log(nd)
    gamma = _poly(nd, _SW_SMALL_GAMMA)
    with_w = with_w.withColumn("_y", F.log(F.lit(1.0) - F.col("w"))).withColumn("_gamma", gamma)
    y = F.col("_y")
    z_small = (-F.log(F.col("_gamma") - y) - _poly(nd, _SW_SMALL_MU)) / F.exp(_poly(nd, _SW_SMALL_SIGMA))
    z_large = (y - _poly(log_n, _SW_LARGE_MU)) / F.exp(_poly(log_n, _SW_LARGE_SIGMA))
    with_w = with_w.withColumn("_zs", F.when((F.col("n") <= 11) & (y < F.col("_gamma")), z_small)) \
        .withColumn("_zl", F.when(F.col("n") > 11, z_large))
    p_three = F.greatest(F.lit(0.0), F.lit(6.0 / math.pi) * (F.asin(F.sqrt(F.col("w"))) - F.lit(math.pi / 3.0)))
    p_small = F.when(y >= F.col("_gamma"), F.lit(1e-99)).otherwise(norm_sf(F.col("_zs")))
    p = F.when(F.col("w").isNull(), F.lit(None)).when(F.col("n") == 3, p_three) \
        .when(F.col("n") <= 11, p_small).otherwise(norm_sf(F.col("_zl")))
    tested = with_w.select("column", F.col("n").cast("bigint").alias("n"), "w", p.cast("double").alias("p_value"))
    # A column without values has no ranks but keeps its row.
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "column string").join(tested, "column", "left").fillna(0, ["n"])
    return every.withColumn("p_value_reliable", F.col("n") <= reliable_max)


def distribution_drift(counts: DataFrame, period: str) -> DataFrame:
    """How far each period's values of a column lie from the baseline's.

    ``counts`` has (period, column, value, rows), the baseline's period being null, and should be a stored
    table, as it is read several times. Returns (period, column, n, null_share, mean, ks) of every other
    period; ks is the largest distance between the two cumulative shares, null when either side has no values.
    """
    by = [period, "column"]
    later = counts.filter(F.col(period).isNotNull())
    filled = F.when(F.col("value").isNotNull(), F.col("rows"))
    stats = later.groupBy(*by).agg(
        F.coalesce(F.sum(filled), F.lit(0)).alias("n"), F.sum("rows").alias("_all"),
        F.sum(F.col("value") * F.col("rows")).alias("_sum"))
    known = later.filter("value is not null")
    base = counts.filter(F.col(period).isNull() & F.col("value").isNotNull()).select("column", "value", F.col("rows").alias("base"))
    # Both sides on one axis: each period gets a copy of the baseline's counts.
    axis = known.select(*by, "value", F.col("rows").alias("own"), F.lit(0).cast("bigint").alias("base")).unionByName(
        known.select(*by).distinct().join(base, "column").select(*by, "value", F.lit(0).cast("bigint").alias("own"), "base"))
    axis = axis.groupBy(*by, "value").agg(F.sum("own").alias("own"), F.sum("base").alias("base"))
    ranked = running_totals(axis, {"own": F.col("own"), "base": F.col("base")}, [F.col("value")], F.col("value"), by=by, with_totals=True)
    share = {w: F.try_divide((F.col(f"{w}_before") + F.col(w)).cast("double"), F.col(f"{w}_total").cast("double")) for w in ("own", "base")}
    ks = ranked.groupBy(*by).agg(F.max(F.abs(share["own"] - share["base"])).alias("ks"))
    return stats.join(ks, by, "left").select(
        *by, "n", (1 - F.col("n") / F.col("_all")).alias("null_share"), F.try_divide(F.col("_sum"), F.col("n")).alias("mean"), "ks")
