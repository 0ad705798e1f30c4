"""Known answers that follow from the definitions, on small inputs built here."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tabrisk.functions.normal import norm_cdf, with_norm_ppf
from tabrisk.operators import evaluation as ev
from tabrisk.operators import profile, ranking
from tabrisk.operators.models import balanced_weights, platt_scaling


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{name} double")


def test_describe_interpolates_quartiles(spark):
    row = profile.describe(one_col(spark, [1, 2, 4, 10, None]), ["x"]).first()
    assert row["count"] == 4
    assert (row["q25"], row["q50"], row["q75"]) == pytest.approx((1.75, 3.0, 5.5))
    assert row["std"] == pytest.approx(4.031129, abs=1e-6)


def test_describe_empty_and_single(spark):
    df = spark.createDataFrame([(None, 5.0), (None, None)], "a double, b double")
    rows = {r["column"]: r for r in profile.describe(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 0 and rows["a"]["mean"] is None and rows["a"]["q50"] is None
    assert rows["b"]["count"] == 1 and rows["b"]["std"] is None and rows["b"]["q75"] == 5.0


def test_moments(spark):
    row = profile.skew_kurtosis(one_col(spark, [1, 2, 4, 10]), ["x"]).first()
    assert row["skewness"] == pytest.approx(0.848321, abs=1e-6)
    assert row["kurtosis"] == pytest.approx(-0.929231, abs=1e-6)
    const = profile.skew_kurtosis(one_col(spark, [3, 3, 3]), ["x"]).first()
    assert const["skewness"] is None and const["kurtosis"] is None


def test_shapiro_wilk_known(spark):
    values = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    row = profile.shapiro_wilk(one_col(spark, values), ["x"]).first()
    assert row["w"] == pytest.approx(0.788815, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.006704, abs=1e-6)
    assert row["p_value_reliable"] is True


def test_shapiro_wilk_undefined(spark):
    rows = profile.shapiro_wilk(one_col(spark, [2, 2, 2, 2]), ["x"]).first()
    assert rows["w"] is None and rows["p_value"] is None


def test_box_stats_and_outliers(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])], "id long, x double")
    row = profile.box_stats(df, ["x"]).first()
    assert (row["q1"], row["median"], row["q3"]) == (2.0, 3.0, 4.0)
    assert (row["lower_whisker"], row["upper_whisker"], row["n_outliers"]) == (1.0, 4.0, 1)
    out = profile.box_outliers(df, ["x"], "id").collect()
    assert [(r["id"], r["side"]) for r in out] == [(4, "high")]


def test_histogram_bins(spark):
    rows = profile.histograms(one_col(spark, [0, 1, 2, 3, None]), ["x"], bins=3).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 1, 2]
    const = profile.histograms(one_col(spark, [5, 5]), ["x"], bins=2).orderBy("bin").collect()
    assert [(r["bin_lo"], r["count"]) for r in const] == [(4.5, 0), (5.0, 2)]


def test_kde_integrates_to_one(spark):
    import random
    rnd = random.Random(7)
    df = one_col(spark, [rnd.gauss(0, 1) for _ in range(300)])
    rows = profile.kde(df, ["x"], grid=200, cut=3).orderBy("k").collect()
    xs = [r["x"] for r in rows]
    area = sum((xs[i + 1] - xs[i]) * (rows[i]["density"] + rows[i + 1]["density"]) / 2 for i in range(len(rows) - 1))
    assert area == pytest.approx(1.0, abs=0.01)


def test_corr_pairwise_deletion(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    got = {(r["col_i"], r["col_j"]): r["corr"] for r in profile.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(1.0) and got[("b", "a")] == pytest.approx(1.0)
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0
    lower = profile.corr_matrix(df, ["a", "b", "c"], lower_only=True).collect()
    assert {(r["col_i"], r["col_j"]) for r in lower} == {("b", "a"), ("c", "a"), ("c", "b")}


def test_normal_functions_match_python(spark):
    probs = [1e-10, 1e-4, 0.02, 0.3, 0.5, 0.8, 0.999, 1 - 1e-9]
    rows = with_norm_ppf(one_col(spark, probs, "p"), "p", "z").collect()
    for r in rows:
        assert r["z"] == pytest.approx(NormalDist().inv_cdf(r["p"]), rel=1e-12, abs=1e-12)
    zs = [-9.0, -3.0, -0.5, 0.0, 1.0, 6.0]
    got = one_col(spark, zs, "z").select("z", norm_cdf(F.col("z")).alias("c")).collect()
    for r in got:
        assert r["c"] == pytest.approx(0.5 * math.erfc(-r["z"] / math.sqrt(2)), rel=1e-7)


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"), F.col("id"))
    a = ranking.row_positions(df, [F.col("k")], F.col("k"), n_buckets=4).select("k", "position")
    b = ranking.row_positions(df.repartition(13), [F.col("k")], F.col("k"), n_buckets=32).select("k", "position")
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(r["position"] for r in a.collect()) == list(range(500))


def test_stratified_fold_sizes(spark):
    rows = [(i, 0) for i in range(4)] + [(10 + i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "id long, y int")
    got = ranking.stratified_folds(df, "id", "y", k=3).groupBy("label", "fold").count().collect()
    sizes = {(r["label"], r["fold"]): r["count"] for r in got}
    assert [sizes[(0, f)] for f in range(3)] == [2, 1, 1]
    assert [sizes[(1, f)] for f in range(3)] == [1, 2, 2]
    big = spark.createDataFrame([(i, 1) for i in range(160)] + [(1000 + i, 0) for i in range(136)], "id long, y int")
    got = ranking.stratified_folds(big, "id", "y", k=5).groupBy("label", "fold").count().collect()
    sizes = {(r["label"], r["fold"]): r["count"] for r in got}
    assert [sizes[(1, f)] for f in range(5)] == [32] * 5
    assert [sizes[(0, f)] for f in range(5)] == [28, 27, 27, 27, 27]


def test_balanced_weights_known(spark):
    df = spark.createDataFrame([(1,)] * 160 + [(0,)] * 136, "y int")
    w = {r["label"]: r["weight"] for r in balanced_weights(df, "y").collect()}
    assert w[1] == pytest.approx(0.925) and w[0] == pytest.approx(1.088235, abs=1e-6)


PRED = [(1, 0, 0.1, 0), (1, 0, 0.5, 0), (1, 1, 0.5, 0), (1, 1, 0.9, 1)]


def test_metrics_known(spark):
    df = spark.createDataFrame(PRED, "run_id long, label int, score double, prediction int")
    m = ev.classification_metrics(df, ["run_id"]).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (1, 0, 1, 2)
    assert (m["accuracy"], m["precision"], m["recall"]) == (0.75, 1.0, 0.5)
    assert m["f1_score"] == pytest.approx(2 / 3) and m["roc_auc"] == pytest.approx(0.875)
    curve = ev.roc_curve(df, ["run_id"])
    assert ev.curve_auc(curve, ["run_id"]).first()["auc"] == pytest.approx(0.875)
    pts = curve.orderBy("point").collect()
    assert pts[0]["threshold"] == float("inf") and (pts[0]["tp"], pts[0]["fp"]) == (0, 0)
    assert (pts[-1]["tpr"], pts[-1]["fpr"]) == (1.0, 1.0)


def test_metrics_single_class_and_no_positive_predictions(spark):
    df = spark.createDataFrame([(1, 0, 0.2, 0), (1, 0, 0.3, 0)], "run_id long, label int, score double, prediction int")
    m = ev.classification_metrics(df, ["run_id"]).first()
    assert m["roc_auc"] is None and m["precision"] == 0.0 and m["f1_score"] == 0.0
    cm = ev.confusion_matrix(df, ["run_id"]).collect()
    assert len(cm) == 4 and sum(r["count"] for r in cm) == 2


def test_auc_invariant_under_monotone_transform(spark):
    import random
    rnd = random.Random(3)
    rows = [(1, rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "run_id long, label int, score double")
    a = ev.roc_auc(df, ["run_id"]).first()["auc"]
    b = ev.roc_auc(df.withColumn("score", F.exp(F.col("score") * 3)), ["run_id"]).first()["auc"]
    brute = sum((1.0 if p[2] > n[2] else 0.5 if p[2] == n[2] else 0.0)
                for p in rows if p[1] == 1 for n in rows if n[1] == 0)
    npos = sum(1 for r in rows if r[1] == 1)
    assert a == pytest.approx(b) and a == pytest.approx(brute / (npos * (len(rows) - npos)))


def test_platt_scaling_is_monotone_in_margin(spark):
    import random
    rnd = random.Random(11)
    rows = []
    for _ in range(400):
        y = rnd.randint(0, 1)
        rows.append((1, y, rnd.gauss(1.0 if y else -1.0, 1.0)))
    df = spark.createDataFrame(rows, "run_id long, label int, margin double")
    r = platt_scaling(df, ["run_id"]).first()
    assert r["a"] < 0
    # The fitted (a, b) is a stationary point of Platt's objective.
    npos = sum(1 for x in rows if x[1] == 1)
    nneg = len(rows) - npos
    ga = gb = 0.0
    for _, y, f in rows:
        t = (npos + 1) / (npos + 2) if y else 1 / (nneg + 2)
        p = 1 / (1 + math.exp(r["a"] * f + r["b"]))
        ga += (t - p) * f
        gb += t - p
    assert abs(ga) < 1e-6 and abs(gb) < 1e-6
