"""Comparing runs on shared rows, and choosing score thresholds on other folds than those they are tested on."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import nan_to_null, safe_ratio
from tabrisk.operators.ranking import running_totals


def sign_test(wins_a: int, wins_b: int) -> float:
    """Two-sided probability of a split at least as uneven as this one if both sides were equally likely to win."""
    n, least = wins_a + wins_b, min(wins_a, wins_b)
    if 2 * least >= n - 1:
        return 1.0
    # Terms fall off from the largest one; those beyond 20 standard deviations add nothing.
    i = least - np.arange(min(least, int(10 * math.sqrt(n)) + 50), dtype=float)
    terms = 1 + np.cumprod(i / (n - i + 1)).sum()
    largest = math.lgamma(n + 1) - math.lgamma(least + 1) - math.lgamma(n - least + 1) - n * math.log(2)
    return min(1.0, 2 * math.exp(largest) * terms)


def compare_runs(predictions: DataFrame, run: str = "run_id", key: str = "exam_id") -> DataFrame:
    """Every pair of runs on the rows that both predicted once and with the same label.

    Returns (run_a, run_b, n, accuracy_a, accuracy_b, only_a, only_b, p_value), the last from a sign test on the
    rows that one run alone got right. Rows predicted by the same runs with the same outcome are counted
    together first, so pairs are formed from those patterns and not from rows.
    """
    once = predictions.groupBy(run, key).agg(
        F.count(F.lit(1)).alias("times"), F.first("label").alias("label"), F.first(F.col("prediction") == F.col("label")).alias("right"))
    entry = F.struct(F.col(run).alias("run"), "label", F.coalesce("right", F.lit(False)).alias("right"))
    patterns = once.where("times = 1").groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("runs")).groupBy("runs").agg(F.count(F.lit(1)).alias("rows"))
    pairs = patterns.select("rows", "runs", F.explode("runs").alias("a")).select("rows", "a", F.explode("runs").alias("b"))
    pairs = pairs.where((F.col("a.run") < F.col("b.run")) & (F.col("a.label") == F.col("b.label")))

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    a, b = F.col("a.right"), F.col("b.right")
    counts = pairs.groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b")).agg(
        F.sum("rows").alias("n"), rows_where(a).alias("right_a"), rows_where(b).alias("right_b"),
        rows_where(a & ~b).alias("only_a"), rows_where(b & ~a).alias("only_b"))

    @F.pandas_udf("double")
    def p_value(only_a: pd.Series, only_b: pd.Series) -> pd.Series:
        return pd.Series([sign_test(int(x), int(y)) for x, y in zip(only_a, only_b)], dtype=float)

    return counts.select("run_a", "run_b", "n", (F.col("right_a") / F.col("n")).alias("accuracy_a"), (F.col("right_b") / F.col("n")).alias("accuracy_b"),
                         "only_a", "only_b", p_value("only_a", "only_b").alias("p_value"))


def recall_thresholds(predictions: DataFrame, percent: int = 95, run: str = "run_id", fold: str = "fold") -> DataFrame:
    """Per run and fold the highest score that still catches ``percent`` of the positives of the run's other folds.

    Returns (run, fold, threshold); null where the other folds have no positives. Rows without a score are left out.
    """
    scored = predictions.where(nan_to_null("score").isNotNull())
    folds = scored.select(run, fold).distinct()
    found = scored.where("label = 1").groupBy(run, F.col(fold).alias("_own"), "score").agg(F.count(F.lit(1)).alias("positives"))
    others = folds.join(found, run).where(F.col(fold) != F.col("_own")).groupBy(run, fold, "score").agg(F.sum("positives").alias("positives"))
    ranked = running_totals(others, {"caught": F.col("positives")}, [F.col("score").desc()], -F.col("score"), by=[run, fold], with_totals=True)
    enough = 100 * (F.col("caught_before") + F.col("positives")) >= percent * F.col("caught_total")
    return folds.join(ranked.where(enough).groupBy(run, fold).agg(F.max("score").alias("threshold")), [run, fold], "left")


def screening_report(predictions: DataFrame, percent: int = 95, run: str = "run_id", fold: str = "fold") -> DataFrame:
    """How the thresholds of ``recall_thresholds`` do on the fold that had no part in choosing them.

    Returns (run, fold, threshold, n, positives, flagged, caught, recall, precision); the last four are null without a
    threshold.
    """
    scored = predictions.where(nan_to_null("score").isNotNull())
    rows = scored.join(recall_thresholds(predictions, percent, run, fold), [run, fold])
    flagged = F.col("score") >= F.col("threshold")
    counts = rows.groupBy(run, fold).agg(
        F.max("threshold").alias("threshold"), F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(flagged).alias("flagged"), F.count_if(flagged & (F.col("label") == 1)).alias("caught"))
    measured = {"flagged": F.col("flagged"), "caught": F.col("caught"), "recall": safe_ratio(F.col("caught"), F.col("positives")),
                "precision": safe_ratio(F.col("caught"), F.col("flagged"))}
    return counts.select(run, fold, "threshold", "n", "positives", *[F.when(F.col("threshold").isNotNull(), value).alias(name) for name, value in measured.items()])
