"""Preparing exams for training: clean, profile, standardize and store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.operators import profile
from tabrisk.operators.cleaning import cleaned_exams, cleaning_audit
from tabrisk.operators.scaler import ScalerModel, fit_scaler, save_scaler
from tabrisk.schema import EXAM_KEY, FEATURES, LABEL, NUMERIC, RAW_FEATURES, RAW_MEASURES
from tabrisk.session import job_path
from tabrisk.sources import publish
from tabrisk.sources.features import load_features, write_features
from tabrisk.sources.tables import read_table


def standardized(clean: DataFrame, scaler: ScalerModel, keep: Sequence[str] = ()) -> DataFrame:
    """exam_id, the columns in ``keep``, the 13 standardized features under descriptive names, and HighRisk."""
    scaled = scaler.transform(clean, RAW_FEATURES, FEATURES, keep=[EXAM_KEY, *keep, "output"])
    return scaled.select(EXAM_KEY, *keep, *FEATURES, F.col("output").cast("double").alias(LABEL))


def prepared_exams(raw: DataFrame) -> DataFrame:
    """The prepared exams of a raw exam table, computed without storing anything."""
    clean = cleaned_exams(raw, RAW_MEASURES, extra=())
    return standardized(clean, ScalerModel.from_table(fit_scaler(clean, RAW_FEATURES)))


def distribution_report(clean: DataFrame) -> DataFrame:
    """Shapiro-Wilk, skewness and kurtosis of the numeric measures in one table."""
    sw = profile.shapiro_wilk(clean, NUMERIC)
    sk = profile.skew_kurtosis(clean, NUMERIC).drop("n")
    return sw.join(sk, "column")


def prepare(spark: SparkSession, raw: DataFrame, root: str) -> str:
    """Cleans, profiles and standardizes ``raw`` and publishes under ``root``: cleaned (internal),
    features, labels, scaler, describe, distribution and cleaning_audit tables. Everything is written
    to a staging folder first and published at once. Returns the published folder."""
    stage = publish.staging_folder(root)
    clean_all = cleaned_exams(raw, RAW_MEASURES, extra=())
    clean_all.write.parquet(f"{stage}/cleaned")
    clean = spark.read.parquet(f"{stage}/cleaned")
    scaler_table = fit_scaler(clean, RAW_FEATURES)
    save_scaler(scaler_table, f"{stage}/scaler")
    scaler = ScalerModel.from_table(spark.read.parquet(f"{stage}/scaler"))
    write_features(standardized(clean, scaler), stage, EXAM_KEY, FEATURES, LABEL)
    profile.describe(clean, RAW_MEASURES).coalesce(1).write.parquet(f"{stage}/describe")
    distribution_report(clean).coalesce(1).write.parquet(f"{stage}/distribution")
    cleaning_audit(raw).coalesce(1).write.parquet(f"{stage}/cleaning_audit")
    return publish.publish(spark, root, stage)


def prepare_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, profile and standardize the exam records and store everything; returns the features with labels."""
    run = prepare(spark, read_table(spark, data_dir, "exam_records"), job_path(spark, "prepare_exams"))
    scaler = ScalerModel.from_table(spark.read.parquet(f"{run}/scaler"))
    return standardized(spark.read.parquet(f"{run}/cleaned"), scaler).select(EXAM_KEY, *FEATURES, LABEL)


def write_and_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores prepared features and labels as two tables, reads them back and pairs them by exam."""
    prepared = prepared_exams(read_table(spark, data_dir, "exam_records"))
    out = job_path(spark, "features")
    write_features(prepared, out, EXAM_KEY, FEATURES, LABEL)
    return load_features(spark, out, EXAM_KEY).select(EXAM_KEY, *FEATURES, LABEL)
