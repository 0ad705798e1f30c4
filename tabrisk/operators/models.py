"""Model fitting on prepared feature tables: class weights, elastic-net logistic regression, linear
SVM, gradient-boosted trees and Platt calibration.

The fits use Spark ML. Their objectives are stated as ``C · Σ loss + penalty`` (the convention of the
configurations), while Spark minimizes ``mean(loss) + regParam · penalty``; the two agree with
``regParam = 1 / (C · n)``, n being the weight sum of that fit's rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.session import checkpoint_dir

SUPPORTED = ("logistic_regression", "boosted_trees", "linear_svm")


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per label present: n_class and weight n / (2 · n_class)."""
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n_class"))
    total = F.sum("n_class").over(Window.partitionBy())  # one row per class: a handful of rows
    return counts.select("label", "n_class", (total / (2.0 * F.col("n_class"))).alias("weight"))


def with_balanced_weight(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Adds the balanced class weight of each row's label (the class table is tiny: broadcast)."""
    w = balanced_weights(df, label).select(F.col("label").alias("_l"), F.col("weight").alias(out))
    return df.join(F.broadcast(w), F.col(label).cast("int") == F.col("_l")).drop("_l")


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Adds the feature vector column used at the Spark ML boundary."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def parameter(params: Mapping[str, str], name: str, default=None):
    """A parameter's value from its compact JSON text (absent or null gives the default)."""
    if name not in params or params[name] is None:
        return default
    v = json.loads(params[name]) if isinstance(params[name], str) else params[name]
    return default if v is None else v


def build_estimator(family: str, params: Mapping[str, str], n_weight: float, label: str = "label",
                    features: str = "features", seed: int = 42, weight_col: str | None = None):
    """A Spark ML estimator for a configured family and parameter set (values as JSON text).

    logistic_regression: C, l1_ratio, penalty, max_iter; linear_svm: C, class_weight (the kernel
    must be linear; gamma and degree have no effect); boosted_trees: n_estimators, learning_rate,
    max_depth, subsample, colsample_bytree, gamma. An unknown family raises ValueError.
    """
    if family == "logistic_regression":
        c = float(parameter(params, "C", 1.0))
        penalty = parameter(params, "penalty", "l2")
        l1 = {"l1": 1.0, "l2": 0.0, "none": 0.0}.get(penalty, float(parameter(params, "l1_ratio", 0.0)))
        reg = 0.0 if penalty == "none" else 1.0 / (c * n_weight)
        return LogisticRegression(featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=l1,
                                  maxIter=int(parameter(params, "max_iter", 100)), tol=1e-8, standardization=False,
                                  fitIntercept=True, family="binomial", weightCol=weight_col or "")
    if family == "linear_svm":
        kernel = parameter(params, "kernel", "linear")
        if kernel != "linear":
            raise ValueError(f"unsupported SVM kernel {kernel!r}: only 'linear' is available")
        c = float(parameter(params, "C", 1.0))
        return LinearSVC(featuresCol=features, labelCol=label, regParam=1.0 / (c * n_weight), maxIter=1000,
                         tol=1e-9, standardization=False, fitIntercept=True, weightCol=weight_col or "")
    if family == "boosted_trees":
        col = float(parameter(params, "colsample_bytree", 1.0))
        return GBTClassifier(featuresCol=features, labelCol=label, lossType="logistic",
                             maxIter=int(parameter(params, "n_estimators", 100)),
                             stepSize=float(parameter(params, "learning_rate", 0.1)),
                             maxDepth=int(parameter(params, "max_depth", 3)),
                             subsamplingRate=float(parameter(params, "subsample", 1.0)),
                             featureSubsetStrategy="all" if col >= 1.0 else repr(col),
                             minInfoGain=float(parameter(params, "gamma", 0.0)), maxBins=256, seed=seed)
    raise ValueError(f"unsupported model family {family!r}; expected one of {', '.join(SUPPORTED)}")


def needs_balanced_weight(family: str, params: Mapping[str, str]) -> bool:
    return family == "linear_svm" and parameter(params, "class_weight") == "balanced"


def fit_family(df: DataFrame, family: str, params: Mapping[str, str], label: str = "label",
               features: str = "features", seed: int = 42):
    """Fits one configured model on ``df`` (with an assembled ``features`` vector)."""
    weight_col = None
    if needs_balanced_weight(family, params):
        df = with_balanced_weight(df, label, "_w")
        weight_col = "_w"
    n = df.count()
    est = build_estimator(family, params, float(n), label, features, seed, weight_col)
    return est.fit(df)


def scored(model, df: DataFrame, family: str) -> DataFrame:
    """Adds ``prediction`` (int) and ``score`` (class-1 probability); for a linear SVM adds ``margin``
    (the signed decision value) instead of a score, and the class follows the margin's sign."""
    out = model.transform(df)
    if family == "linear_svm":
        margin = vector_to_array("rawPrediction")[1]
        return out.withColumn("margin", margin).withColumn("prediction", (F.col("margin") > 0).cast("int"))
    return out.withColumn("score", vector_to_array("probability")[1]) \
        .withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def coefficients_table(spark, model, names: Sequence[str]) -> DataFrame:
    """One row per feature (term, coefficient) plus the intercept. The model's coefficients are a
    vector of one number per feature."""
    coef = [float(x) for x in model.coefficients.toArray()]
    rows = [(n, c) for n, c in zip(names, coef)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def platt_scaling(df: DataFrame, by: Sequence[str], margin: str = "margin", label: str = "label",
                  max_iter: int = 50, tol: float = 1e-10) -> DataFrame:
    """Platt's sigmoid p = 1 / (1 + exp(a·f + b)) per group, fitted on regularized targets
    t+ = (N+ + 1) / (N+ + 2), t- = 1 / (N- + 2) by Newton's method with step halving.

    Every iteration is two aggregations over all groups at once (gradient and Hessian, then the
    objective along the Newton direction); the per-group parameters form a small table that is
    checkpointed each round. Returns (by..., n_pos, n_neg, a, b); a and b are null when a class is
    absent.
    """
    by = list(by)
    spark = df.sparkSession
    checkpoint_dir(spark)
    data = df.select(*by, F.col(margin).cast("double").alias("f"), F.col(label).cast("int").alias("y"))
    counts = data.groupBy(*by).agg(F.count_if(F.col("y") == 1).alias("n_pos"),
                                   F.count_if(F.col("y") == 0).alias("n_neg"))
    ok = counts.filter((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    theta = ok.select(*by, "n_pos", "n_neg", F.lit(0.0).alias("a"),
                      F.log((F.col("n_neg") + 1.0) / (F.col("n_pos") + 1.0)).alias("b")).checkpoint()
    steps = [0.5 ** i for i in range(0, 30)]

    def objective(z: F.Column, t: F.Column) -> F.Column:
        # log(1 + e^z) - (1 - t) z, computed without overflow.
        return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - (1.0 - t) * z

    for _ in range(max_iter):
        j = data.join(theta, by)
        t = F.when(F.col("y") == 1, (F.col("n_pos") + 1.0) / (F.col("n_pos") + 2.0)) \
            .otherwise(1.0 / (F.col("n_neg") + 2.0))
        z = F.col("a") * F.col("f") + F.col("b")
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(z))
        j = j.select(*by, "f", t.alias("t"), z.alias("z"), p.alias("p"), "a", "b")
        r = F.col("t") - F.col("p")
        h = F.col("p") * (F.lit(1.0) - F.col("p"))
        g = j.groupBy(*by).agg(
            F.sum(r * F.col("f")).alias("ga"), F.sum(r).alias("gb"),
            F.sum(h * F.col("f") * F.col("f")).alias("haa"), F.sum(h * F.col("f")).alias("hab"),
            F.sum(h).alias("hbb"), F.sum(objective(F.col("z"), F.col("t"))).alias("obj"))
        det = F.col("haa") * F.col("hbb") - F.col("hab") * F.col("hab")
        da = F.when(det > 1e-300, -(F.col("hbb") * F.col("ga") - F.col("hab") * F.col("gb")) / det).otherwise(-F.col("ga"))
        db = F.when(det > 1e-300, -(F.col("haa") * F.col("gb") - F.col("hab") * F.col("ga")) / det).otherwise(-F.col("gb"))
        direction = theta.join(g.select(*by, da.alias("da"), db.alias("db"), "obj",
                                        (F.abs("ga") + F.abs("gb")).alias("gnorm")), by)
        jj = data.join(direction, by)
        t2 = F.when(F.col("y") == 1, (F.col("n_pos") + 1.0) / (F.col("n_pos") + 2.0)) \
            .otherwise(1.0 / (F.col("n_neg") + 2.0))
        trial = [F.sum(objective((F.col("a") + s * F.col("da")) * F.col("f") + F.col("b") + s * F.col("db"), t2))
                 .alias(f"o{i}") for i, s in enumerate(steps)]
        objs = jj.groupBy(*by).agg(*trial)
        chosen = F.coalesce(*[F.when(F.col(f"o{i}") <= F.col("obj"), F.lit(s)) for i, s in enumerate(steps)], F.lit(0.0))
        nxt = direction.join(objs, by).select(
            *by, "n_pos", "n_neg", (F.col("a") + chosen * F.col("da")).alias("a"),
            (F.col("b") + chosen * F.col("db")).alias("b"),
            (F.abs(chosen * F.col("da")) + F.abs(chosen * F.col("db"))).alias("_move")).checkpoint()
        moved = nxt.agg(F.max("_move")).first()[0]
        theta = nxt.drop("_move")
        if moved is None or moved < tol:
            break
    return counts.join(theta.select(*by, "a", "b"), by, "left").select(*by, "n_pos", "n_neg", "a", "b")


def log_loss(y: float, p: float) -> float:
    p = min(max(p, 1e-15), 1 - 1e-15)
    return -(y * math.log(p) + (1 - y) * math.log(1 - p))
