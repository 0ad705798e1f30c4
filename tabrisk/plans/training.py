"""Model fitting jobs on the prepared exams: single fits, out-of-fold prediction, scoring of new
exams and model persistence."""

from __future__ import annotations

import datetime as dt
import json

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import utc_timestamp_literal
from tabrisk.operators import models
from tabrisk.operators.cleaning import cleaned_exams
from tabrisk.operators.evaluation import classification_metrics
from tabrisk.operators.linear_fits import LinearFit, Matrix, fit_linear
from tabrisk.operators.ranking import stratified_folds
from tabrisk.operators.scaler import ScalerModel, fit_scaler, save_scaler
from tabrisk.plans.prepare import prepared_exams, standardized
from tabrisk.schema import EXAM_KEY, FEATURES, LABEL, RAW_FEATURES, RAW_MEASURES
from tabrisk.session import fresh_path, job_path
from tabrisk.sources.csv_lines import path_exists
from tabrisk.sources.tables import read_table

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def complete_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows with no null feature or label, with the Spark ML vector and an int label."""
    full = prepared.dropna(subset=[*FEATURES, LABEL])
    return models.assemble(full, FEATURES).withColumn("label", F.col(LABEL).cast("int"))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_rows(prepared_exams(read_table(spark, data_dir, "exam_records")))


def _json_params(**values) -> dict[str, str]:
    return {k: json.dumps(v) for k, v in values.items()}


def fit_logistic(spark: SparkSession, data_dir: str, C: float = 0.055, l1_ratio: float = 0.8) -> DataFrame:
    """Elastic-net logistic regression minimizing C·Σ log loss + (1-l1)/2‖w‖² + l1‖w‖₁ (intercept
    not penalized), fitted to convergence. One row per feature plus the intercept."""
    data = training_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    n = data.count()
    est = models.build_estimator("logistic_regression", _json_params(C=C, l1_ratio=l1_ratio, penalty="elasticnet"),
                                 float(n))
    est = est.setMaxIter(1000).setTol(1e-12)
    model = est.fit(data)
    data.unpersist()
    return models.coefficients_table(spark, model, FEATURES)


def fit_linear_svm(spark: SparkSession, data_dir: str, C: float = 0.125, class_weight: str | None = None) -> DataFrame:
    """Linear soft-margin SVM minimizing ½‖w‖² + C·Σ s_i·hinge_i; one row per feature plus intercept."""
    matrix = Matrix(training_rows(spark, data_dir).withColumn("fold", F.lit(0)), FEATURES)
    weights = fit_linear(matrix, [LinearFit(C, hinge=True, balanced=class_weight == "balanced")])[0]
    matrix.close()
    return spark.createDataFrame(list(zip([*FEATURES, "intercept"], weights.tolist())), "term string, coefficient double")


def fit_boosted_trees(spark: SparkSession, data_dir: str, n_estimators: int = 100, learning_rate: float = 0.025,
                      max_depth: int = 2, subsample: float = 0.7, colsample_bytree: float = 0.75,
                      gamma: float = 0.0, seed: int = 42) -> DataFrame:
    """Gradient-boosted trees on logistic loss; scores the training rows."""
    data = training_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    params = _json_params(n_estimators=n_estimators, learning_rate=learning_rate, max_depth=max_depth,
                          subsample=subsample, colsample_bytree=colsample_bytree, gamma=gamma)
    model = models.build_estimator("boosted_trees", params, float(data.count()), seed=seed).fit(data)
    out = models.scored(model, data, "boosted_trees").select(EXAM_KEY, "score", "prediction")
    return out


def cross_val_predict_rows(data: DataFrame, folds: DataFrame, family: str, params: dict[str, str],
                           k: int = 5, seed: int = 42) -> DataFrame:
    """Each row scored by the model fitted on the other folds: (exam_id, fold, label, prediction,
    score[, margin]). ``data`` has the assembled features; ``folds`` maps exam_id to fold."""
    withfold = data.join(folds.select(EXAM_KEY, "fold"), EXAM_KEY).persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for f in range(k):
        train = withfold.filter(F.col("fold") != f)
        held = withfold.filter(F.col("fold") == f)
        model = models.fit_family(train, family, params, seed=seed)
        out = models.scored(model, held, family)
        if family == "linear_svm":
            calib = models.scored(model, train, family).select(F.lit(1).alias("_g"), "margin", "label")
            ab = models.platt_scaling(calib, ["_g"]).first()
            if ab is None or ab["a"] is None:
                raise ValueError(f"fold {f}: margins of one class only cannot be calibrated")
            a, b = ab["a"], ab["b"]
            out = out.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * F.col("margin") + F.lit(b))))
        else:
            out = out.withColumn("margin", F.lit(None).cast("double"))
        parts.append(out.select(EXAM_KEY, F.col("fold").cast("int").alias("fold"), F.col("label").cast("int").alias("label"),
                                F.col("prediction").cast("int").alias("prediction"), "score", "margin"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def exam_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int | None = None) -> DataFrame:
    clean = cleaned_exams(read_table(spark, data_dir, "exam_records"), ["output"], extra=())
    return stratified_folds(clean, EXAM_KEY, "output", k, seed=seed)


def cross_val_predict(spark: SparkSession, data_dir: str, family: str = "logistic_regression",
                      params: dict[str, str] | None = None, k: int = 5) -> DataFrame:
    """Out-of-fold class and probability for every complete prepared exam (stratified folds)."""
    params = params or _json_params(C=0.055, l1_ratio=0.8, penalty="elasticnet")
    data = training_rows(spark, data_dir)
    out = cross_val_predict_rows(data, exam_folds(spark, data_dir, k), family, params, k)
    return out.select(EXAM_KEY, "fold", "label", "prediction", "score")


def scoring_model(spark: SparkSession, clean: DataFrame, cutoff: dt.datetime, C: float = 0.055, l1_ratio: float = 0.8,
                  root: str | None = None) -> tuple[ScalerModel, LogisticRegressionModel]:
    """Scaler and logistic model fitted on the exams loaded before the cutoff, stored and loaded back.

    A ``root`` that already holds both is read instead, so that a restarted job keeps its model."""
    if root and path_exists(spark, f"{root}/model/data"):
        return ScalerModel.from_table(spark.read.parquet(f"{root}/scaler")), LogisticRegressionModel.load(f"{root}/model")
    # Scaler and model both read these exams; written once, they are reduced to current versions only once.
    path = fresh_path(spark, "scoring_exams")
    clean.filter(F.col("loaded_at") < utc_timestamp_literal(cutoff)).select(EXAM_KEY, *RAW_MEASURES).write.parquet(path)
    before = spark.read.parquet(path)
    root = root or job_path(spark, "scoring")
    scaler_path, model_path = f"{root}/scaler", f"{root}/model"
    save_scaler(fit_scaler(before, RAW_FEATURES), scaler_path)
    scaler = ScalerModel.from_table(spark.read.parquet(scaler_path))
    train = complete_rows(standardized(before, scaler)).persist(StorageLevel.MEMORY_AND_DISK)
    est = models.build_estimator("logistic_regression", _json_params(C=C, l1_ratio=l1_ratio, penalty="elasticnet"),
                                 float(train.count()))
    est.setMaxIter(1000).setTol(1e-10).fit(train).write().overwrite().save(model_path)
    train.unpersist()
    return scaler, LogisticRegressionModel.load(model_path)


def score_new_exams(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                    C: float = 0.055, l1_ratio: float = 0.8) -> DataFrame:
    """Scaler and logistic model fitted on exams loaded before the cutoff, stored, then used to score
    the exams loaded from the cutoff on (complete rows only)."""
    clean = cleaned_exams(read_table(spark, data_dir, "exam_records"), RAW_MEASURES, extra=("loaded_at",))
    clean = clean.dropna(subset=RAW_MEASURES)
    scaler, model = scoring_model(spark, clean, cutoff, C, l1_ratio)
    new = complete_rows(standardized(clean.filter(F.col("loaded_at") >= utc_timestamp_literal(cutoff)), scaler))
    return models.scored(model, new, "logistic_regression").select(EXAM_KEY, "score", "prediction")


def patient_risk_trend(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                       C: float = 0.055, l1_ratio: float = 0.8) -> DataFrame:
    """Each patient's predicted risk at their latest exam and its change since the exam before.

    The model is that of ``score_new_exams``; it scores every complete exam. The last two exams come
    from two aggregations, so a patient with very many exams needs no task of their own."""
    clean = cleaned_exams(read_table(spark, data_dir, "exam_records"), RAW_MEASURES, extra=("loaded_at", "patient_id", "exam_ts"))
    current = fresh_path(spark, "patient_exams")
    clean.dropna(subset=[EXAM_KEY, *RAW_MEASURES]).write.parquet(current)
    clean = spark.read.parquet(current)
    scaler, model = scoring_model(spark, clean, cutoff, C, l1_ratio)
    rows = complete_rows(standardized(clean, scaler, ["patient_id", "exam_ts"]))
    path = fresh_path(spark, "patient_scores")
    models.scored(model, rows, "logistic_regression").select(EXAM_KEY, "patient_id", "exam_ts", "score").write.parquet(path)
    exams = spark.read.parquet(path)
    newest = F.max(F.struct("exam_ts", EXAM_KEY, "score"))
    last = exams.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_exams"), newest.alias("last"))
    earlier = exams.join(last.select(F.col("last.exam_id").alias(EXAM_KEY)), EXAM_KEY, "left_anti")
    previous = earlier.groupBy("patient_id").agg(newest.alias("previous"))
    return last.join(previous, "patient_id", "left").select(
        "patient_id", "n_exams", "last.exam_id", "last.exam_ts", "last.score",
        F.col("previous.exam_id").alias("previous_exam_id"), F.col("previous.score").alias("previous_score"),
        (F.col("last.score") - F.col("previous.score")).alias("change"))


def model_round_trip(spark: SparkSession, data_dir: str, C: float = 0.055, l1_ratio: float = 0.8) -> DataFrame:
    """Fits the logistic model, saves it (overwriting), loads it in a new session and checks that
    both score every training row; returns (exam_id, score, reloaded_score)."""
    data = training_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    est = models.build_estimator("logistic_regression", _json_params(C=C, l1_ratio=l1_ratio, penalty="elasticnet"),
                                 float(data.count()))
    model = est.setMaxIter(1000).setTol(1e-10).fit(data)
    path = job_path(spark, "models", "logistic_round_trip")
    model.write().overwrite().save(path)
    reloaded = LogisticRegressionModel.read().session(spark.newSession()).load(path)
    first = model.transform(data).select(EXAM_KEY, vector_to_array("probability")[1].alias("score"))
    again = reloaded.transform(data).select(EXAM_KEY, vector_to_array("probability")[1].alias("reloaded_score"))
    out = first.join(again, EXAM_KEY)
    return out


def out_of_fold_metrics(spark: SparkSession, data_dir: str, family: str = "logistic_regression",
                        params: dict[str, str] | None = None, k: int = 5) -> DataFrame:
    """One row: size, positives, accuracy, precision, recall, F1 and ROC AUC of the pooled out-of-fold predictions."""
    path = fresh_path(spark, "out_of_fold")
    cross_val_predict(spark, data_dir, family, params, k).withColumn("model", F.lit(family)).write.parquet(path)
    found = classification_metrics(spark.read.parquet(path), ["model"])
    return found.select(F.col("n").alias("n_rows"), (F.col("tp") + F.col("fn")).alias("positives"), "accuracy", "precision",
                        "recall", "f1_score", "roc_auc")
