"""Calibrated probabilities and patients' risk trends against the laws they must keep."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from tabrisk.operators.profile import distribution_drift, shapiro_wilk
from tabrisk.plans import predictions, training


def test_calibrated_scores_sum_to_the_smoothed_positives(spark, small_dir):
    runs = defaultdict(list)
    for row in predictions.platt_calibrated_scores(spark, small_dir).collect():
        runs[row.run_id].append(row)
    assert runs
    for rows in runs.values():
        known = [row for row in rows if row.margin is not None]
        positives = sum(row.label for row in known)
        negatives = len(known) - positives
        assert all(0 < row.calibrated < 1 for row in known)
        expected = positives * (positives + 1) / (positives + 2) + negatives / (negatives + 2)
        assert sum(row.calibrated for row in known) == pytest.approx(expected, rel=1e-6)
        gaps = [abs(row.difference) for row in rows if row.difference is not None]
        assert all(row.run_gap == pytest.approx(math.fsum(gaps) / len(gaps)) for row in rows)


def test_risk_trend_follows_the_last_two_exams(spark, small_dir):
    trend = training.patient_risk_trend(spark, small_dir).collect()
    scores = {row.exam_id: row.score for row in training.score_new_exams(spark, small_dir).collect()}
    assert len({row.patient_id for row in trend}) == len(trend)
    assert any(row.exam_id in scores for row in trend)
    for row in trend:
        assert row.score == pytest.approx(scores.get(row.exam_id, row.score))
        assert (row.previous_exam_id is None) == (row.n_exams == 1) == (row.change is None)
        assert row.change is None or row.change == pytest.approx(row.score - row.previous_score)


def test_drift_of_known_values(spark):
    month = dt.date(2026, 1, 1)
    rows = [(None, "x", float(v), 1) for v in (1, 2, 3, 4)] + [(month, "x", 3.0, 1), (month, "x", 4.0, 1), (month, "x", None, 2), (month, "y", None, 3)]
    found = {row["column"]: row for row in distribution_drift(spark.createDataFrame(rows, "month date, column string, value double, rows long"), "month").collect()}
    assert (found["x"].n, found["x"].null_share, found["x"]["mean"], found["x"].ks) == (2, 0.5, 3.5, 0.5)
    assert (found["y"].n, found["y"].null_share, found["y"]["mean"], found["y"].ks) == (0, 1.0, None, None)


def test_shapiro_wilk_keeps_a_column_without_values(spark):
    rows = spark.createDataFrame([(float(v), None) for v in (1, 2, 4, 8)], "x double, y double")
    found = {row["column"]: row for row in shapiro_wilk(rows, ["x", "y"]).collect()}
    assert found["x"].n == 4 and found["x"].w is not None
    assert (found["y"].n, found["y"].w, found["y"].p_value, found["y"].p_value_reliable) == (0, None, None, True)
