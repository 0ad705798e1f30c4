"""Cleaning exam rows: current versions, validity rules, positional renaming and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import as_double, safe_ratio
from tabrisk.schema import DESCRIPTIVE_NAMES, EXAM_KEY, RAW_MEASURES, VERSION_COL

#: Raw rows that one task of the duplicates report reads, so that its memory doesn't grow with the table.
TASK_ROWS = 200_000


def latest_versions(df: DataFrame, key: str = EXAM_KEY, version: str = VERSION_COL,
                    columns: Sequence[str] | None = None, count_versions: bool = False) -> DataFrame:
    """One row per key: the row with the greatest version (an upsert by load time).

    Rows sharing key and version must be identical, so the choice is unique. ``columns`` limits the
    carried columns (column pruning before the shuffle). With ``count_versions`` an ``n_versions``
    column counts the distinct versions; the input is then hash-partitioned once on the key so that
    both aggregation steps reuse that partitioning.
    """
    carried = [c for c in (columns if columns is not None else df.columns) if c not in (key,)]
    payload = F.struct(*[F.col(c) for c in carried])
    if not count_versions:
        out = df.groupBy(key).agg(F.max_by(payload, F.col(version)).alias("_row"))
        return out.select(key, *[F.col("_row")[c].alias(c) for c in carried])
    per_version = (df.repartition(key)
                   .groupBy(key, version)
                   .agg(F.first(F.struct(*[F.col(c) for c in carried if c != version])).alias("_row")))
    out = per_version.groupBy(key).agg(
        F.max_by(F.struct(F.col(version), F.col("_row")), F.col(version)).alias("_top"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    cols = [F.col("_top")[version].alias(c) if c == version else F.col("_top._row")[c].alias(c) for c in carried]
    return out.select(key, *cols, "n_versions")


def is_valid_exam(caa: Column | None = None, thall: Column | None = None) -> Column:
    """The two validity rules: fewer than 4 major vessels and a thalassemia code above 0; null fails."""
    caa = F.col("caa") if caa is None else caa
    thall = F.col("thall") if thall is None else thall
    return F.coalesce((caa < 4) & (thall > 0), F.lit(False))


def fails_caa(caa: Column | None = None) -> Column:
    caa = F.col("caa") if caa is None else caa
    return caa.isNull() | (caa >= 4)


def fails_thall(thall: Column | None = None) -> Column:
    thall = F.col("thall") if thall is None else thall
    return thall.isNull() | (thall <= 0)


def cleaned_exams(raw: DataFrame, measures: Sequence[str] = RAW_MEASURES,
                  extra: Sequence[str] = ("site_id",)) -> DataFrame:
    """Current, valid exams with the chosen measures as doubles (NaN as null).

    Only ``exam_id``, ``loaded_at``, the rule columns, ``extra`` and ``measures`` are read.
    """
    needed = list(dict.fromkeys([VERSION_COL, *extra, "caa", "thall", *measures]))
    current = latest_versions(raw.select(EXAM_KEY, *needed), columns=needed)
    kept = current.filter(is_valid_exam())
    return kept.select(EXAM_KEY, *[c for c in extra], *[as_double(c).alias(c) for c in measures])


def valid_exams(raw: DataFrame) -> DataFrame:
    """Current exams passing both validity rules: exam_id, site_id and the 14 measures as doubles."""
    return cleaned_exams(raw, RAW_MEASURES, extra=("site_id",))


def rename_positional(df: DataFrame, names: Sequence[str], start: int = 0) -> DataFrame:
    """Renames ``len(names)`` columns from position ``start`` by position; other columns keep their names."""
    cols = df.columns
    if len(cols) - start != len(names):
        raise ValueError(f"expected {len(names)} columns after position {start}, found {len(cols) - start}")
    return df.toDF(*cols[:start], *names)


def rename_exam_columns(raw: DataFrame, anchor: str = "source_file") -> DataFrame:
    """The 14 measure columns after ``anchor`` renamed by position and cast to double (NaN as null).

    Every input row is kept; ``exam_id`` and ``loaded_at`` are carried along.
    """
    cols = raw.columns
    start = cols.index(anchor) + 1
    measures = cols[start:]
    if len(measures) != len(DESCRIPTIVE_NAMES):
        raise ValueError(f"expected {len(DESCRIPTIVE_NAMES)} measure columns after {anchor}, found {len(measures)}")
    return raw.select(EXAM_KEY, VERSION_COL,
                      *[as_double(F.col(c)).alias(n) for c, n in zip(measures, DESCRIPTIVE_NAMES)])


def cleaning_audit(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row counts before and after cleaning, overall or per group of the current version.

    raw_rows counts raw rows (per the raw row's own group), current_exams distinct exams,
    valid_exams the current versions passing both rules, failed_caa / failed_thall those failing each
    rule, and (overall only) duplicate_rows the rows beyond the first per (exam_id, loaded_at).
    """
    by = list(by)
    cols = list(dict.fromkeys([*by, "caa", "thall"]))
    current = latest_versions(raw.select(EXAM_KEY, VERSION_COL, *cols), columns=[VERSION_COL, *cols])
    cur = current.groupBy(*by).agg(
        F.count(F.lit(1)).alias("current_exams"),
        F.count_if(is_valid_exam()).alias("valid_exams"),
        F.count_if(fails_caa()).alias("failed_caa"),
        F.count_if(fails_thall()).alias("failed_thall"),
    )
    if not by:
        # One chain over the exam key: copies per version, then per exam, then one global row.
        per_version = (raw.select(EXAM_KEY, VERSION_COL, "caa", "thall")
                       .repartition(EXAM_KEY)
                       .groupBy(EXAM_KEY, VERSION_COL)
                       .agg(F.count(F.lit(1)).alias("copies"),
                            F.first(F.struct("caa", "thall")).alias("_rules")))
        per_exam = per_version.groupBy(EXAM_KEY).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"),
            F.max_by(F.col("_rules"), F.col(VERSION_COL)).alias("_cur"))
        caa, thall = F.col("_cur.caa"), F.col("_cur.thall")
        return per_exam.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
            F.count(F.lit(1)).alias("current_exams"),
            F.count_if(is_valid_exam(caa, thall)).alias("valid_exams"),
            F.count_if(fails_caa(caa)).alias("failed_caa"),
            F.count_if(fails_thall(thall)).alias("failed_thall"),
            F.coalesce(F.sum("rows") - F.sum("versions"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        )
    rows = raw.groupBy(*by).agg(F.count(F.lit(1)).alias("raw_rows"))
    out = rows.join(cur, by, "full_outer")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *by,
        F.coalesce("raw_rows", zero).alias("raw_rows"),
        F.coalesce("current_exams", zero).alias("current_exams"),
        F.coalesce("valid_exams", zero).alias("valid_exams"),
        F.coalesce("failed_caa", zero).alias("failed_caa"),
        F.coalesce("failed_thall", zero).alias("failed_thall"),
        safe_ratio(F.col("valid_exams"), F.col("current_exams"), None).alias("valid_share"),
    )


def duplicates_report(raw: DataFrame, by: str = "site_id", measures: Sequence[str] = RAW_MEASURES) -> DataFrame:
    """Per group of the raw row: re-sent copies and exams that arrived in several versions.

    resent_rows = rows minus distinct (exam_id, loaded_at); corrected_exams = exams with more than
    one load time; changed_exams = corrected exams whose versions differ in a measure (null equals
    null, NaN equals NaN). One shuffle on the exam key computes the per-exam facts.
    """
    # A canonical text of the measures stands for a version; NaN and null each get a fixed token so
    # that they compare equal to themselves. Two hashes of it (128 bits) differ where the texts do, and
    # numbers of fixed width keep the aggregations small.
    fingerprint = F.concat_ws("|", *[
        F.when(F.col(c).isNull(), F.lit("null")).otherwise(F.col(c).cast("string")) for c in measures
    ])
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // TASK_ROWS))
    prints = [F.xxhash64(F.lit(i), fingerprint).alias(f"_fp{i}") for i in range(2)]
    per_version = (raw.select(EXAM_KEY, VERSION_COL, by, *prints)
                   .repartition(tasks, EXAM_KEY)
                   .groupBy(EXAM_KEY, VERSION_COL, by)
                   .agg(F.count(F.lit(1)).alias("copies"), F.first("_fp0").alias("_fp0"), F.first("_fp1").alias("_fp1")))
    per_exam_site = per_version.groupBy(EXAM_KEY, by).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions_here"))
    differ = (F.min("_fp0") < F.max("_fp0")) | (F.min("_fp1") < F.max("_fp1"))
    per_exam = per_version.groupBy(EXAM_KEY).agg(F.count(F.lit(1)).alias("n_versions"), differ.alias("changed"))
    joined = per_exam_site.join(per_exam, EXAM_KEY)
    return joined.groupBy(by).agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("versions_here")).alias("resent_rows"),
        F.count_if(F.col("n_versions") > 1).alias("corrected_exams"),
        F.count_if((F.col("n_versions") > 1) & F.col("changed")).alias("changed_exams"),
    )
