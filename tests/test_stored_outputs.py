"""Outputs that jobs leave behind: publication, reruns after a stop, and models that outlive a restart."""

import pytest

from tabrisk.plans import predictions, prepare
from tabrisk.session import fresh_path, job_path
from tabrisk.sources import publish


def staged(spark, root, rows):
    stage = publish.staging_folder(root)
    spark.range(rows).write.parquet(f"{stage}/table")
    return stage


def test_a_stop_while_publishing_leaves_the_last_output(spark, monkeypatch):
    root = fresh_path(spark, "published")
    assert publish.current(spark, root) is None
    first = publish.publish(spark, root, staged(spark, root, 1))
    assert publish.current(spark, root) == first

    def stop(*_):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch:
        patch.setattr(publish, "_pointers", stop)  # after the new folder is in place, before it is recorded
        with pytest.raises(RuntimeError):
            publish.publish(spark, root, staged(spark, root, 2))
    assert publish.current(spark, root) == first
    third = publish.publish(spark, root, staged(spark, root, 3))
    assert publish.current(spark, root) == third and spark.read.parquet(f"{third}/table").count() == 3


def test_prepared_exams_equal_their_stored_tables(spark, small_dir):
    returned = sorted(map(tuple, prepare.prepare_exams(spark, small_dir).collect()), key=lambda row: row[0])
    run = publish.current(spark, job_path(spark, "prepare_exams"))
    stored = prepare.load_features(spark, run, "exam_id").select("exam_id", *prepare.FEATURES, prepare.LABEL)
    assert returned == sorted(map(tuple, stored.collect()), key=lambda row: row[0])


def test_runs_without_a_score_have_no_area(spark, tmp_path):
    """Made-up predictions: run 2 has only NaN scores."""
    rows = [(i, run, "neural_net", 1, i, i % 2, 1, score) for i, (run, score) in enumerate([(1, 0.2), (1, 0.9), (2, float("nan")), (2, float("nan"))])]
    table = spark.createDataFrame(rows, "pred_id long, run_id long, model string, fold int, exam_id long, label int, prediction int, score double")
    table.selectExpr("*", "cast(null as double) margin", "timestamp'2025-01-01' logged_at").write.parquet(str(tmp_path / "fold_predictions.parquet"))
    assert {row.run_id: row.auc for row in predictions.curve_auc(spark, str(tmp_path)).collect()} == {1: 1.0, 2: None}
