"""Jobs over stored out-of-fold predictions: metrics, curves, audits and the metrics ledger."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import nan_to_null
from tabrisk.operators import evaluation as ev
from tabrisk.operators import comparison
from tabrisk.operators.cleaning import latest_versions
from tabrisk.operators.models import platt_scaling
from tabrisk.schema import EXAM_KEY
from tabrisk.session import fresh_path, job_path
from tabrisk.sources import ledger
from tabrisk.sources.tables import read_table

RUN = "run_id"


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions, one row per pred_id."""
    return ev.distinct_rows(read_table(spark, data_dir, "fold_predictions"), "pred_id")


def _with_model(df: DataFrame, preds: DataFrame, by=(RUN,)) -> DataFrame:
    models = preds.groupBy(*by).agg(F.first("model").alias("model"))
    return df.join(models, list(by))


def threshold_predictions(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Classes recomputed from scores at a threshold, compared with the stored predictions."""
    p = predictions(spark, data_dir)
    predicted = ev.threshold_predict("score", threshold)
    out = p.select("pred_id", RUN, "model", "score", "prediction", predicted.alias("predicted"))
    return out.withColumn("agrees", F.col("predicted") == F.col("prediction"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four confusion cells of each run."""
    p = predictions(spark, data_dir)
    cm = ev.confusion_matrix(p, [RUN])
    return _with_model(cm, p).select(RUN, "label", "prediction", "model", "count")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each run, ties counting half."""
    p = predictions(spark, data_dir)
    return _with_model(ev.roc_auc(p, [RUN]), p).select(RUN, "model", "n_pos", "n_neg", "auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each run at scale. The exact computation already runs distributed (distinct
    scores, range-bucketed totals), so its result is returned; it meets any error bound."""
    return roc_auc(spark, data_dir)


def roc_curve(spark: SparkSession, data_dir: str, drop_intermediate: bool = True) -> DataFrame:
    """ROC points of each run."""
    p = predictions(spark, data_dir)
    return ev.roc_curve(p, [RUN], drop_intermediate=drop_intermediate)


def curve_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under each run's ROC points; null for a run without a score."""
    runs = predictions(spark, data_dir).select(RUN).distinct()
    return runs.join(ev.curve_auc(roc_curve(spark, data_dir), [RUN]), RUN, "left")


def metrics_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per run and fold, plus the unweighted mean over folds (fold null)."""
    p = predictions(spark, data_dir)
    per = ev.classification_metrics(p, [RUN, "fold"])
    per = _with_model(per, p).select(RUN, F.col("fold").cast("int").alias("fold"), "model", "n", "accuracy",
                                     "precision", "recall", "f1_score", "roc_auc")
    means = per.groupBy(RUN).agg(
        F.first("model").alias("model"), F.sum("n").alias("n"),
        *[F.avg(c).alias(c) for c in ("accuracy", "precision", "recall", "f1_score", "roc_auc")])
    means = means.select(RUN, F.lit(None).cast("int").alias("fold"), "model", "n", "accuracy", "precision", "recall",
                         "f1_score", "roc_auc")
    return per.unionByName(means)


def auc_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each run within each site of the predicted exams' current versions."""
    p = predictions(spark, data_dir).filter(~F.isnan("score"))
    raw = read_table(spark, data_dir, "exam_records")
    sites = latest_versions(raw.select(EXAM_KEY, "loaded_at", "site_id"), columns=["loaded_at", "site_id"])
    joined = p.join(sites.select(EXAM_KEY, "site_id"), EXAM_KEY)
    auc = ev.roc_auc(joined, [RUN, "site_id"])
    out = _with_model(auc, p)
    return out.select(RUN, "site_id", "model", (F.col("n_pos") + F.col("n_neg")).alias("n"),
                      F.col("n_pos").alias("positives"), "auc")


def fold_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of each run's validation folds."""
    out = ev.fold_balance(predictions(spark, data_dir))
    return out.select(RUN, F.col("fold").cast("int").alias("fold"), "model", "n", "positives", "positive_share",
                      "max_gap")


def oof_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each run predicts every exam once, from one fold."""
    return ev.oof_coverage(predictions(spark, data_dir))


def prediction_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions checked against the exam records: repeats, missing exams and label mismatches."""
    raw = read_table(spark, data_dir, "exam_records")
    truth = latest_versions(raw.select(EXAM_KEY, "loaded_at", "output"), columns=["loaded_at", "output"])
    out = ev.label_audit(predictions(spark, data_dir), truth)
    return out.select(RUN, "model", "n_predictions", "n_exams", "repeated_exams", "missing_exams",
                      F.col("label_mismatches").cast("bigint").alias("label_mismatches"))


def run_metrics(p: DataFrame) -> DataFrame:
    """accuracy, precision, recall, F1 and ROC AUC of each run (run_id, model, n_rows, ...)."""
    m = ev.classification_metrics(p, [RUN])
    return _with_model(m, p).select(RUN, "model", F.col("n").alias("n_rows"), "accuracy", "precision", "recall",
                                    "f1_score", "roc_auc")


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each run from its stored predictions; appends them to the ledger and stores each
    run's confusion matrix and ROC curve."""
    p = predictions(spark, data_dir).persist()
    metrics = run_metrics(p)
    out = fresh_path(spark, "evaluate_runs")
    metrics.write.parquet(f"{out}/metrics")
    stored = spark.read.parquet(f"{out}/metrics")
    ledger.append_metrics(spark, job_path(spark, "ledger"), stored, split="oof")
    cm = _with_model(ev.confusion_matrix(p, [RUN]), p)
    cm.write.mode("overwrite").partitionBy(RUN).parquet(f"{out}/confusion_matrix")
    ev.roc_curve(p, [RUN]).write.mode("overwrite").partitionBy(RUN).parquet(f"{out}/roc_curve")
    p.unpersist()
    return stored


def append_metrics_ledger(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """The metrics ledger after appending one 'oof' entry per run of the stored predictions.

    The ledger in ``ledger_dir`` (by default one per data folder) starts from the given ledger table
    when it is absent; later calls append again."""
    p = predictions(spark, data_dir)
    metrics = run_metrics(p)
    target = ledger_dir or job_path(spark, "metric_ledger", hashlib.sha256(data_dir.encode()).hexdigest()[:16])
    return ledger.append_metrics(spark, target, metrics, split="oof",
                                 seed_ledger=read_table(spark, data_dir, "metric_ledger"))


def model_leaderboard(spark: SparkSession, data_dir: str, split: str = "oof") -> DataFrame:
    """Each model family's latest ledger entry of the split, ranked by accuracy."""
    return ledger.leaderboard(read_table(spark, data_dir, "metric_ledger"), split)


def _svm_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SVM predictions with NaN margins as null, stored once for fits that read them many times."""
    path = fresh_path(spark, "svm_margins")
    svm = predictions(spark, data_dir).filter(F.col("model") == "linear_svm")
    svm.select("pred_id", RUN, "label", nan_to_null("margin").alias("margin"), "score").write.parquet(path)
    return spark.read.parquet(path)


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt's sigmoid (a, b) for each SVM run's margins."""
    return platt_scaling(_svm_margins(spark, data_dir).filter("margin is not null"), [RUN])


def platt_calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SVM prediction's probability by its run's fitted sigmoid, next to the stored score.

    run_gap is the run's mean distance between the two. A run whose margins cover one class only has no
    sigmoid, so its probabilities are null."""
    margins = _svm_margins(spark, data_dir)
    fitted = platt_scaling(margins.filter("margin is not null"), [RUN]).select(RUN, "a", "b")
    calibrated = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("a") * F.col("margin") + F.col("b")))
    scored = margins.join(fitted, RUN, "left").select(*margins.columns, calibrated.alias("calibrated"))
    scored = scored.withColumn("difference", F.col("calibrated") - nan_to_null("score"))
    gaps = scored.groupBy(RUN).agg(F.avg(F.abs("difference")).alias("run_gap"))
    return scored.join(gaps, RUN).select("pred_id", RUN, "label", "margin", "score", "calibrated", "difference", "run_gap")


def calibration_report(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Predicted risk against the observed share of positives, per run and score bin and per run (bin null).

    Bins have equal width and a score of 1 falls in the last one; rows without a score are left out."""
    scored = predictions(spark, data_dir).filter(nan_to_null("score").isNotNull())
    scored = scored.withColumn("bin", F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int"))
    return scored.groupingSets([[RUN, "bin"], [RUN]], RUN, "bin").agg(
        F.min("model").alias("model"), F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.avg((F.col("label") == 1).cast("int")).alias("positive_share"),
        F.avg((F.col("score") - F.col("label")) * (F.col("score") - F.col("label"))).alias("brier"))


def patient_leakage_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and ROC area of each run, apart for exams whose patient also has an exam in another fold.

    The model that predicted such an exam was trained on its patient. Predictions of unknown exams are
    left out."""
    raw = read_table(spark, data_dir, "exam_records")
    patients = latest_versions(raw.select(EXAM_KEY, "loaded_at", "patient_id"), columns=["loaded_at", "patient_id"])
    known = predictions(spark, data_dir).join(patients.select(EXAM_KEY, "patient_id"), EXAM_KEY)
    spread = known.groupBy(RUN, "patient_id").agg((F.min("fold") < F.max("fold")).alias("exposed"))
    path = fresh_path(spark, "patient_exposure")
    known.join(spread, [RUN, "patient_id"]).select(RUN, "exposed", "model", "patient_id", "label", "prediction", "score").write.parquet(path)
    rows, by = spark.read.parquet(path), [RUN, "exposed"]
    counts = rows.groupBy(*by).agg(
        F.min("model").alias("model"), F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("patients"),
        F.avg((F.col("prediction") == F.col("label")).cast("int")).alias("accuracy"))
    return counts.join(ev.roc_auc(rows, by).select(*by, F.col("auc").alias("roc_auc")), by)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one run predicts better than another or the gap is chance, on the exams that both predicted."""
    p = predictions(spark, data_dir)
    models = p.groupBy(RUN).agg(F.first("model").alias("model"))
    pairs = comparison.compare_runs(p)
    for side in ("a", "b"):
        pairs = pairs.join(models.select(F.col(RUN).alias(f"run_{side}"), F.col("model").alias(f"model_{side}")), f"run_{side}")
    return pairs.select("run_a", "run_b", "model_a", "model_b", "n", "accuracy_a", "accuracy_b", "only_a", "only_b", "p_value")


def screening_thresholds(spark: SparkSession, data_dir: str, percent: int = 95) -> DataFrame:
    """The score from which exams are flagged so that 95% of high-risk ones are caught, tested fold by fold on other exams."""
    p = predictions(spark, data_dir)
    found = _with_model(comparison.screening_report(p, percent), p)
    return found.select(RUN, F.col("fold").cast("int").alias("fold"), "model", "threshold", "n", "positives", "flagged", "caught", "recall", "precision")
