"""Invariants of the fitted models on the smallest tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabrisk.operators import evaluation as ev
from tabrisk.plans import prepare, training
from tabrisk.schema import EXAM_KEY, FEATURES, LABEL


def test_logistic_meets_optimality_conditions(spark, small_dir):
    C, l1 = 0.055, 0.8
    coef = {r["term"]: r["coefficient"] for r in training.fit_logistic(spark, small_dir, C, l1).collect()}
    rows = training.training_rows(spark, small_dir).select(*FEATURES, "label").toPandas()
    X, y = rows[FEATURES].to_numpy(), rows["label"].to_numpy()
    w, b = np.array([coef[f] for f in FEATURES]), coef["intercept"]
    p = 1 / (1 + np.exp(-(X @ w + b)))
    grad_loss = C * X.T @ (p - y) + (1 - l1) * w
    assert abs(C * np.sum(p - y)) < 1e-4
    for g, wi in zip(grad_loss, w):
        if abs(wi) > 1e-8:
            assert g + l1 * np.sign(wi) == pytest.approx(0.0, abs=1e-3)
        else:
            assert abs(g) <= l1 + 1e-3


def test_cross_val_predict_scores_each_row_once(spark, small_dir):
    out = training.cross_val_predict(spark, small_dir)
    n = training.training_rows(spark, small_dir).count()
    assert out.count() == n and out.select(EXAM_KEY).distinct().count() == n
    auc = ev.roc_auc(out.withColumn("g", F.lit(1)), ["g"]).first()["auc"]
    assert auc > 0.75


def test_round_trip_identical(spark, small_dir):
    out = training.model_round_trip(spark, small_dir)
    assert out.filter(F.col("score") != F.col("reloaded_score")).count() == 0
    assert out.count() == training.training_rows(spark, small_dir).count()


def test_boosted_trees_laws(spark, small_dir):
    out = training.fit_boosted_trees(spark, small_dir, n_estimators=20)
    labels = prepare.prepared_exams(spark.read.parquet(f"{small_dir}/exam_records.parquet")).select(EXAM_KEY, LABEL)
    joined = out.join(labels, EXAM_KEY).withColumn("label", F.col(LABEL).cast("int")).withColumn("g", F.lit(1))
    assert joined.filter((F.col("score") <= 0) | (F.col("score") >= 1)).count() == 0
    assert ev.roc_auc(joined, ["g"]).first()["auc"] > 0.75


def test_write_and_load_matches_prepare(spark, small_dir):
    a = prepare.write_and_load_features(spark, small_dir)
    b = prepare.prepared_exams(spark.read.parquet(f"{small_dir}/exam_records.parquet"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pairing_rejects_unmatched_keys(spark):
    from tabrisk.sources.features import align_rows
    left = spark.createDataFrame([(1, 0.5), (2, 0.1)], "k long, x double")
    right = spark.createDataFrame([(1, 1.0)], "k long, y double")
    with pytest.raises(Exception):
        align_rows(left, right, "k").collect()
    dup = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, 0.0)], "k long, y double")
    with pytest.raises(Exception):
        align_rows(left, dup, "k").collect()
