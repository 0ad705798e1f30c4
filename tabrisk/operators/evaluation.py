"""Classification metrics over prediction tables, for many runs, folds or groups in one pass.

Predictions are rows of (group..., label, prediction, score). Class 1 is positive and a zero
denominator gives 0. The area under the ROC curve is exact: rows collapse to distinct scores with
positive and negative counts, and the counts of negatives below each score come from range-bucketed
running totals, so no run is ever ranked by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.columns import safe_ratio
from tabrisk.operators.ranking import row_positions, running_totals


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Keeps one row per key (rows sharing the key are copies)."""
    return df.dropDuplicates([key])


def confusion_counts(pred: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """TP, FP, FN, TN and n per group."""
    y, p = F.col(label), F.col(prediction)
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))


def metric_columns(n: str = "n") -> list:
    """accuracy, precision, recall and F1 from tp/fp/fn/tn columns (0 on a zero denominator)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return [
        safe_ratio(tp + tn, F.col(n)).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    ]


def score_counts(pred: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per (group..., distinct score), NaN scores left out."""
    kept = pred.filter(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
    return kept.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def roc_auc(pred: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
            n_buckets: int | None = None) -> DataFrame:
    """Exact ROC area per group: P(random positive outscores random negative), ties counting half.

    Returns (by..., n_pos, n_neg, auc) for every group; auc is null when a class is absent.
    """
    counts = score_counts(pred, by, label, score)
    ranked = running_totals(counts, {"neg": F.col("neg")}, [F.col("score")], F.col("score"), by=by,
                            n_buckets=n_buckets)
    agg = ranked.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_wins"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    scored = agg.select(*by, F.col("n_pos").cast("bigint").alias("n_pos"),
                        F.col("n_neg").cast("bigint").alias("n_neg"), auc.alias("auc"))
    if not by:
        return scored
    return pred.select(*by).distinct().join(scored, list(by), "left").fillna(0, ["n_pos", "n_neg"])


def roc_curve(pred: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
              drop_intermediate: bool = True, n_buckets: int | None = None) -> DataFrame:
    """ROC points per group: one per distinct score (descending), optionally thinned to the corners,
    preceded by (0, 0) at threshold +infinity. Returns (by..., point, threshold, tp, fp, fpr, tpr).

    A point is dropped when its neighbours' counts make it collinear: its (pos, neg) counts equal the
    next point's. Neighbours are found by joining on the point index, not by a per-group window.
    """
    by = list(by)
    counts = score_counts(pred, by, label, score)
    cum = running_totals(counts, {"pos": F.col("pos"), "neg": F.col("neg"), "one": F.lit(1).cast("bigint")},
                         [F.col("score").desc()], -F.col("score"), by=by, n_buckets=n_buckets,
                         with_totals=True)
    pts = cum.select(*by, F.col("one_before").alias("idx"), F.col("score").alias("threshold"),
                     (F.col("pos_before") + F.col("pos")).alias("tp"), (F.col("neg_before") + F.col("neg")).alias("fp"),
                     "pos", "neg", F.col("one_total").alias("n_points"),
                     F.col("pos_total").alias("P"), F.col("neg_total").alias("N"))
    if drop_intermediate:
        nxt = pts.select(*by, (F.col("idx") - 1).alias("idx"), F.col("pos").alias("next_pos"),
                         F.col("neg").alias("next_neg"))
        linked = pts.join(nxt, [*by, "idx"], "left")
        keep = (F.col("idx") == 0) | (F.col("idx") == F.col("n_points") - 1) \
            | (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg"))
        pts = linked.filter(keep).drop("next_pos", "next_neg")
    numbered = row_positions(pts, [F.col("idx")], F.col("idx"), by=by, out="_k", n_buckets=n_buckets)
    body = numbered.select(*by, (F.col("_k") + 1).cast("int").alias("point"), "threshold",
                           F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"), "P", "N")
    groups = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    origin = groups.select(*by, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
                           F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"), "P", "N")
    allp = body.unionByName(origin)
    return allp.select(*by, "point", "threshold", "tp", "fp",
                       F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
                       F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"))


def curve_auc(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Trapezoid area under ROC points (by..., point, fpr, tpr); null when the rates are undefined."""
    by = list(by)
    prev = curve.select(*by, (F.col("point") + 1).alias("point"), F.col("fpr").alias("fpr0"),
                        F.col("tpr").alias("tpr0"))
    seg = curve.join(prev, [*by, "point"])
    area = (F.col("fpr") - F.col("fpr0")) * (F.col("tpr") + F.col("tpr0")) / 2.0
    per = seg.groupBy(*by).agg(F.sum(area).alias("auc"), F.count_if(F.col("fpr").isNull() | F.col("tpr").isNull())
                               .alias("_undefined"))
    groups = curve.select(*by).distinct()
    out = groups.join(per, by, "left")
    return out.select(*by, F.when(F.col("_undefined") == 0, F.col("auc")).alias("auc"))


def classification_metrics(pred: DataFrame, by: Sequence[str], label: str = "label",
                           prediction: str = "prediction", score: str = "score",
                           n_buckets: int | None = None) -> DataFrame:
    """accuracy, precision, recall, F1 (from stored predictions) and exact ROC AUC per group.

    Returns (by..., n, tp, fp, fn, tn, accuracy, precision, recall, f1_score, roc_auc).
    """
    by = list(by)
    counts = confusion_counts(pred, by, label, prediction)
    auc = roc_auc(pred, by, label, score, n_buckets).select(*by, F.col("auc").alias("roc_auc"))
    joined = counts.join(auc, by, "left")
    return joined.select(*by, "n", "tp", "fp", "fn", "tn", *metric_columns(), "roc_auc")


def confusion_matrix(pred: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Counts per (group..., label, prediction) with all four cells, empty ones as 0."""
    by = list(by)
    counts = pred.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("count"))
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction")) for a in (0, 1) for b in (0, 1)])
    grid = pred.select(*by).distinct().select(*by, F.inline(cells))
    out = grid.join(counts, [*by, "label", "prediction"], "left")
    return out.select(*by, F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def threshold_predict(score: str = "score", threshold: float = 0.5):
    """Class 1 when the score is strictly above the threshold; null for a NaN or null score."""
    s = F.col(score)
    return F.when(s.isNotNull() & ~F.isnan(s), (s > F.lit(threshold)).cast("int"))


def fold_balance(pred: DataFrame, run: str = "run_id", fold: str = "fold", label: str = "label") -> DataFrame:
    """Per (run, fold): n, positives, positive share, and the run's largest fold gap in positives."""
    per = pred.groupBy(run, fold).agg(F.first("model").alias("model"), F.count(F.lit(1)).alias("n"),
                                      F.count_if(F.col(label) == 1).alias("positives"))
    w = Window.partitionBy(run)  # one row per fold of the run: a handful of rows
    return per.select(run, fold, "model", "n", "positives", (F.col("positives") / F.col("n")).alias("positive_share"),
                      (F.max("positives").over(w) - F.min("positives").over(w)).alias("max_gap"))


def oof_coverage(pred: DataFrame, run: str = "run_id", key: str = "exam_id", fold: str = "fold") -> DataFrame:
    """Per run: distinct keys, keys predicted once, more than once, and from more than one fold."""
    per_key = pred.groupBy(run, key).agg(F.first("model").alias("model"), F.count(F.lit(1)).alias("c"),
                                         F.count_distinct(fold).alias("folds"))
    return per_key.groupBy(run).agg(
        F.first("model").alias("model"), F.count(F.lit(1)).alias("n_exams"),
        F.count_if(F.col("c") == 1).alias("once"), F.count_if(F.col("c") > 1).alias("repeated"),
        F.count_if(F.col("folds") > 1).alias("multi_fold"))


def label_audit(pred: DataFrame, truth: DataFrame, run: str = "run_id", key: str = "exam_id",
                label: str = "label", true_label: str = "output") -> DataFrame:
    """Per run: predictions, distinct keys, repeated keys, keys absent from ``truth`` and label mismatches.

    ``truth`` has one row per key; the join is an ordinary shuffle join on the key.
    """
    t = truth.select(F.col(key), F.col(true_label).alias("_truth"), F.lit(True).alias("_present"))
    joined = pred.join(t, key, "left")
    per_key = joined.groupBy(run, key).agg(
        F.first("model").alias("model"), F.count(F.lit(1)).alias("c"),
        F.max(F.coalesce("_present", F.lit(False))).alias("present"),
        F.count_if(F.col("_present") & (F.col(label) != F.col("_truth"))).alias("mismatches"))
    return per_key.groupBy(run).agg(
        F.first("model").alias("model"), F.sum("c").alias("n_predictions"), F.count(F.lit(1)).alias("n_exams"),
        F.count_if(F.col("c") > 1).alias("repeated_exams"), F.count_if(~F.col("present")).alias("missing_exams"),
        F.sum("mismatches").alias("label_mismatches"))


def fixed_score_report(df, valid, label: str = "label", score: str = "score", threshold: float = 0.5,
                       n_buckets: int | None = None):
    """One row evaluating a stored score as a classifier over the rows passing ``valid``: rows, valid,
    positive, tp, fp, fn, tn, ties at the threshold and exact ROC AUC (predicting 1 when the score is
    strictly above the threshold)."""
    flagged = df.select(F.col(label).alias("label"), F.col(score).alias("score"),
                        F.coalesce(valid, F.lit(False)).alias("_valid"))
    kept = flagged.filter("_valid").withColumn("prediction", (F.col("score") > threshold).cast("int")) \
        .withColumn("_g", F.lit(1))
    counts = confusion_counts(kept, ["_g"])
    auc = roc_auc(kept, ["_g"], n_buckets=n_buckets).select("_g", "auc")
    extra = kept.groupBy("_g").agg(F.count_if(F.col("label") == 1).alias("positive"),
                                   F.count_if(F.col("score") == threshold).alias("ties_at_half"))
    totals = flagged.agg(F.count(F.lit(1)).alias("rows"), F.count_if("_valid").alias("valid")) \
        .withColumn("_g", F.lit(1))
    out = totals.join(counts, "_g", "left").join(extra, "_g", "left").join(auc, "_g", "left")
    return out.select("rows", "valid", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                         for c in ("positive", "tp", "fp", "fn", "tn", "ties_at_half")], "auc")
