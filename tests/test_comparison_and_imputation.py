"""Run comparisons, screening thresholds and filled gaps on small known rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tabrisk.operators import cleaning
from tabrisk.operators.comparison import compare_runs, recall_thresholds, screening_report, sign_test
from tabrisk.operators.imputation import fill_missing

PREDICTIONS = "run_id long, fold int, exam_id long, label int, prediction int, score double"


def test_sign_test():
    assert sign_test(1, 5) == pytest.approx(0.21875) == sign_test(5, 1)
    assert sign_test(0, 0) == sign_test(3, 3) == sign_test(2, 3) == 1.0
    assert sign_test(0, 10) == pytest.approx(2 / 1024)
    assert sign_test(499_000, 501_000) == pytest.approx(0.04555, abs=2e-4)


def test_runs_are_compared_on_exams_both_predicted_once(spark):
    rows = [(1, 1, i, 1, int(i < 5), 0.5) for i in range(6)] + [(2, 1, i, 1, int(i == 5), 0.5) for i in range(6)]
    rows += [(1, 1, 7, 1, 1, 0.5), (1, 2, 7, 1, 1, 0.5), (2, 1, 7, 1, 1, 0.5)]  # predicted twice by run 1
    rows += [(1, 1, 8, 1, 1, 0.5), (2, 1, 8, 0, 1, 0.5), (3, 1, 99, 1, 1, 0.5)]  # labels differ; no shared exam
    (row,) = compare_runs(spark.createDataFrame(rows, PREDICTIONS)).collect()
    assert (row.run_a, row.run_b, row.n, row.only_a, row.only_b) == (1, 2, 6, 5, 1)
    assert (row.accuracy_a, row.accuracy_b, row.p_value) == pytest.approx((5 / 6, 1 / 6, 0.21875))


def test_threshold_is_chosen_on_the_other_folds(spark):
    rows = [(1, 1, 1, 1, 1, 0.9), (1, 2, 2, 0, 1, 0.6), (1, 1, 3, 1, 0, 0.4), (1, 2, 4, 0, 0, 0.2), (1, 3, 5, 1, 0, 0.4), (1, 3, 6, 0, 0, 0.5),
            (1, 3, 7, 1, 0, 0.1), (1, 3, 8, 1, 0, float("nan")), (2, 1, 1, 1, 1, 0.7), (2, 2, 2, 0, 1, 0.7)]
    table = spark.createDataFrame(rows, PREDICTIONS)
    found = {(row.run_id, row.fold): row.threshold for row in recall_thresholds(table).collect()}
    assert found == {(1, 1): 0.1, (1, 2): 0.1, (1, 3): 0.4, (2, 1): None, (2, 2): 0.7}
    report = {(row.run_id, row.fold): row for row in screening_report(table).collect()}
    third = report[1, 3]
    assert (third.n, third.positives, third.flagged, third.caught, third.recall, third.precision) == (3, 2, 2, 1, 0.5, 0.5)
    assert (report[2, 1].n, report[2, 1].flagged, report[2, 1].recall) == (1, None, None)


def test_gaps_are_filled_from_earlier_rows_then_from_all(spark):
    # Invented exams: few patients over many months, so that values are carried within and across months.
    random.seed(3)
    start = dt.datetime(2024, 1, 1)
    rows = [(i, random.choice([1, 1, 1, 2, 3]), start + dt.timedelta(days=random.randrange(200)), random.choice([None, None, float(i)]), random.choice([None, 1, 2]), None)
            for i in range(120)]
    table = spark.createDataFrame(rows, "exam_id long, patient_id long, exam_ts timestamp, a double, b int, c int")
    found = {row.exam_id: row for row in fill_missing(table, {n: F.col(n) for n in "abc"}, ["a"], "patient_id", "exam_ts", "exam_id").collect()}
    known = sorted(row[3] for row in rows if row[3] is not None)
    middle = (known[(len(known) - 1) // 2] + known[len(known) // 2]) / 2
    codes = [row[4] for row in rows if row[4]]
    common = max((1, 2), key=lambda code: (codes.count(code), -code))
    assert len(found) == len(rows)
    for row in rows:
        earlier = sorted(other for other in ((r[2], r[0], r) for r in rows if r[1] == row[1]) if other[:2] < (row[2], row[0]))
        expected, patient, everyone = [], 0, 0
        for place, usual in ((3, middle), (4, common)):
            last = [other[2][place] for other in earlier if other[2][place] is not None]
            if row[place] is not None:
                expected.append(row[place])
            elif last:
                expected.append(last[-1])
                patient += 1
            else:
                expected.append(usual)
                everyone += 1
        own = found[row[0]]
        assert (own.a, own.b, own.c, own.from_patient, own.from_all) == (*expected, None, patient, everyone)


def test_rows_with_gaps_are_not_joined_to_themselves_by_key(spark):
    table = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), 2.0, 1)], "exam_id long, patient_id long, exam_ts timestamp, a double, b int")
    filled = fill_missing(table, {n: F.col(n) for n in "ab"}, ["a"], "patient_id", "exam_ts", "exam_id")
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join Inner, (exam_id" in line]


def test_duplicates_report_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 10)
    table = spark.range(400).selectExpr("id div 4 exam_id", "id % 4 div 2 loaded_at", "0 site_id", "if(id % 8 = 7 or id % 8 = 6, 1, 0) a")
    report = cleaning.duplicates_report(table, measures=["a"])
    assert "RepartitionByExpression [exam_id" in (plan := report._jdf.queryExecution().optimizedPlan().toString()) and "], 40" in plan
    assert [tuple(row) for row in report.collect()] == [(0, 400, 200, 100, 50)]
