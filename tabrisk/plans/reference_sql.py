"""Reference SQL (DuckDB dialect) stating what several jobs return, over the tables registered as
views under their own names. The test suite runs each statement next to its job and compares the
results. Statements are written straight from the definitions, with none of the jobs' distribution
machinery, so that they are an independent statement of the result.
"""

# DuckDB's isnan misses some NaN bit patterns; the text form catches them all.
def _nan(x: str) -> str:
    return f"(isnan({x}) OR lower({x}::VARCHAR) LIKE '%nan%')"


# Current version of each exam, then the validity rules, measures as doubles with NaN as null.
CLEANED_EXAMS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY loaded_at DESC) AS rn FROM exam_records)
  WHERE rn = 1
), clean AS (
  SELECT exam_id, site_id, exam_ts, loaded_at,
         age::DOUBLE AS age, sex::DOUBLE AS sex, cp::DOUBLE AS cp, trtbps::DOUBLE AS trtbps,
         chol::DOUBLE AS chol, fbs::DOUBLE AS fbs, restecg::DOUBLE AS restecg, thalachh::DOUBLE AS thalachh,
         exng::DOUBLE AS exng, CASE WHEN @NAN_OLDPEAK@ THEN NULL ELSE oldpeak END AS oldpeak,
         slp::DOUBLE AS slp, caa::DOUBLE AS caa, thall::DOUBLE AS thall, output::DOUBLE AS output
  FROM cur WHERE caa < 4 AND thall > 0
)"""

NUMERIC_LONG_CTE = """
long AS (
  SELECT exam_id, column_name AS "column", value FROM (
    UNPIVOT (SELECT exam_id, age, trtbps, chol, thalachh, oldpeak FROM clean)
    ON age, trtbps, chol, thalachh, oldpeak INTO NAME column_name VALUE value)
)"""

LATEST_EXAM_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT r.*, row_number() OVER (PARTITION BY exam_id ORDER BY loaded_at DESC) AS rn,
         count(DISTINCT loaded_at) OVER (PARTITION BY exam_id) AS n_versions
  FROM exam_records r)
WHERE rn = 1
"""

RENAME_EXAM_COLUMNS_SQL = """
SELECT exam_id, loaded_at,
  age::DOUBLE AS "Age", sex::DOUBLE AS "Sex", cp::DOUBLE AS "ChestPainType", trtbps::DOUBLE AS "RestingBloodPressure",
  chol::DOUBLE AS "Cholesterol", fbs::DOUBLE AS "FastingBloodSugar", restecg::DOUBLE AS "RestingECG",
  thalachh::DOUBLE AS "MaxHeartRate", exng::DOUBLE AS "ExerciseInducedAngina",
  CASE WHEN @NAN_OLDPEAK@ THEN NULL ELSE oldpeak END AS "STDepression", slp::DOUBLE AS "STSlope",
  caa::DOUBLE AS "NumMajorVessels", thall::DOUBLE AS "Thalassemia", output::DOUBLE AS "HighRisk"
FROM exam_records
"""

VALID_EXAMS_SQL = f"""
WITH {CLEANED_EXAMS_CTE}
SELECT exam_id, site_id, age, sex, cp, trtbps, chol, fbs, restecg, thalachh, exng, oldpeak, slp, caa, thall, output
FROM clean
"""

CLEANING_AUDIT_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY loaded_at DESC) AS rn FROM exam_records)
  WHERE rn = 1)
SELECT (SELECT count(*) FROM exam_records) AS raw_rows,
       count(*) AS current_exams,
       count(*) FILTER (WHERE caa < 4 AND thall > 0) AS valid_exams,
       count(*) FILTER (WHERE caa IS NULL OR caa >= 4) AS failed_caa,
       count(*) FILTER (WHERE thall IS NULL OR thall <= 0) AS failed_thall,
       (SELECT count(*) FROM exam_records)
         - (SELECT count(*) FROM (SELECT DISTINCT exam_id, loaded_at FROM exam_records)) AS duplicate_rows
FROM cur
"""

CLEANING_AUDIT_BY_SITE_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY loaded_at DESC) AS rn FROM exam_records)
  WHERE rn = 1),
raw AS (SELECT site_id, count(*) AS raw_rows FROM exam_records GROUP BY site_id),
c AS (
  SELECT site_id, count(*) AS current_exams,
         count(*) FILTER (WHERE caa < 4 AND thall > 0) AS valid_exams,
         count(*) FILTER (WHERE caa IS NULL OR caa >= 4) AS failed_caa,
         count(*) FILTER (WHERE thall IS NULL OR thall <= 0) AS failed_thall
  FROM cur GROUP BY site_id)
SELECT coalesce(raw.site_id, c.site_id) AS site_id, coalesce(raw_rows, 0) AS raw_rows,
       coalesce(current_exams, 0) AS current_exams, coalesce(valid_exams, 0) AS valid_exams,
       coalesce(failed_caa, 0) AS failed_caa, coalesce(failed_thall, 0) AS failed_thall,
       valid_exams / current_exams AS valid_share
FROM raw FULL OUTER JOIN c ON raw.site_id = c.site_id
"""

EXAM_DUPLICATES_REPORT_SQL = """
WITH fp AS (
  SELECT exam_id, loaded_at, site_id,
         concat_ws('|', coalesce(age::VARCHAR, 'null'), coalesce(sex::VARCHAR, 'null'), coalesce(cp::VARCHAR, 'null'),
                   coalesce(trtbps::VARCHAR, 'null'), coalesce(chol::VARCHAR, 'null'), coalesce(fbs::VARCHAR, 'null'),
                   coalesce(restecg::VARCHAR, 'null'), coalesce(thalachh::VARCHAR, 'null'), coalesce(exng::VARCHAR, 'null'),
                   coalesce(oldpeak::VARCHAR, 'null'), coalesce(slp::VARCHAR, 'null'), coalesce(caa::VARCHAR, 'null'),
                   coalesce(thall::VARCHAR, 'null'), coalesce(output::VARCHAR, 'null')) AS f
  FROM exam_records),
per_exam AS (
  SELECT exam_id, count(DISTINCT loaded_at) AS n_versions, count(DISTINCT f) AS n_prints FROM fp GROUP BY exam_id),
per_site_exam AS (
  SELECT site_id, exam_id, count(*) AS rows, count(DISTINCT loaded_at) AS versions_here FROM fp GROUP BY site_id, exam_id)
SELECT site_id, sum(rows)::BIGINT AS rows, (sum(rows) - sum(versions_here))::BIGINT AS resent_rows,
       count(*) FILTER (WHERE n_versions > 1) AS corrected_exams,
       count(*) FILTER (WHERE n_versions > 1 AND n_prints > 1) AS changed_exams
FROM per_site_exam JOIN per_exam USING (exam_id)
GROUP BY site_id
"""

CLASS_BALANCE_BY_SITE_SQL = f"""
WITH {CLEANED_EXAMS_CTE}
SELECT site_id, count(*) AS n, count(*) FILTER (WHERE output = 1) AS positives,
       count(*) FILTER (WHERE output = 0) AS negatives,
       (count(*) FILTER (WHERE output = 1)) / count(*) AS positive_share
FROM clean GROUP BY site_id
"""

SEEDED_SHUFFLE_SQL = f"""
WITH {CLEANED_EXAMS_CTE}
SELECT exam_id, row_number() OVER (ORDER BY md5('42:' || exam_id::VARCHAR), exam_id) - 1 AS position FROM clean
"""

ROW_INDEX_SQL = f"""
WITH {CLEANED_EXAMS_CTE}
SELECT exam_id, site_id,
       row_number() OVER (ORDER BY exam_ts, exam_id) - 1 AS idx,
       row_number() OVER (PARTITION BY site_id ORDER BY exam_ts, exam_id) - 1 AS idx_in_site
FROM clean
"""

_FOLDS_TEMPLATE = """
WITH {cte},
classes AS (
  SELECT output AS label, count(*) AS n, min(exam_id) AS first_key FROM clean GROUP BY output),
numbered AS (
  SELECT label, n, coalesce(sum(n) OVER (ORDER BY first_key, label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM classes),
sizes AS (
  SELECT label, f AS fold,
         (floor((start + n - 1 - f) / 5) - floor((start - 1 - f) / 5))::BIGINT AS size
  FROM numbered, range(0, 5) t(f)),
bounds AS (
  SELECT label, fold, coalesce(sum(size) OVER (PARTITION BY label ORDER BY fold
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lo, size FROM sizes),
ranked AS (
  SELECT exam_id, output AS label, row_number() OVER (PARTITION BY output ORDER BY {order}) - 1 AS pos FROM clean)
SELECT r.exam_id, r.label::INTEGER AS label, b.fold::INTEGER AS fold
FROM ranked r JOIN bounds b ON r.label = b.label AND r.pos >= b.lo AND r.pos < b.lo + b.size
"""

STRATIFIED_FOLDS_SQL = _FOLDS_TEMPLATE.format(cte=CLEANED_EXAMS_CTE, order="exam_id")
STRATIFIED_FOLDS_SHUFFLED_SQL = _FOLDS_TEMPLATE.format(cte=CLEANED_EXAMS_CTE,
                                                       order="md5('42:' || exam_id::VARCHAR), exam_id")

BALANCED_WEIGHTS_SQL = f"""
WITH {CLEANED_EXAMS_CTE}
SELECT output::INTEGER AS label, count(*) AS n_class, (sum(count(*)) OVER ()) / (2.0 * count(*)) AS weight
FROM clean GROUP BY output
"""

_DESCRIBE_TEMPLATE = """
WITH {cte},
long AS (
  SELECT {by} column_name AS "column", value FROM (
    UNPIVOT (SELECT {by} {cols} FROM clean) ON {cols} INTO NAME column_name VALUE value))
SELECT {by} "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY {by} "column"
"""

_ALL_MEASURES = "age, sex, cp, trtbps, chol, fbs, restecg, thalachh, exng, oldpeak, slp, caa, thall, output"
_NUMERIC = "age, trtbps, chol, thalachh, oldpeak"

# UNPIVOT drops null values, so a column with no values would lose its row; the data has none.
DESCRIBE_EXAMS_SQL = _DESCRIBE_TEMPLATE.format(cte=CLEANED_EXAMS_CTE, by="", cols=_ALL_MEASURES)
DESCRIBE_BY_SITE_SQL = _DESCRIBE_TEMPLATE.format(cte=CLEANED_EXAMS_CTE, by="site_id,", cols=_NUMERIC)

BOX_STATS_SQL = f"""
WITH {CLEANED_EXAMS_CTE}, {NUMERIC_LONG_CTE},
q AS (
  SELECT "column", count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY "column"),
w AS (
  SELECT q.*, q3 - q1 AS iqr,
         least(coalesce((SELECT min(value) FROM long l WHERE l."column" = q."column" AND value >= q1 - 1.5 * (q3 - q1)), q1), q1) AS lower_whisker,
         greatest(coalesce((SELECT max(value) FROM long l WHERE l."column" = q."column" AND value <= q3 + 1.5 * (q3 - q1)), q3), q3) AS upper_whisker
  FROM q)
SELECT w.*, (SELECT count(*) FROM long l WHERE l."column" = w."column"
             AND (value < lower_whisker OR value > upper_whisker)) AS n_outliers
FROM w
"""

BOX_OUTLIERS_SQL = f"""
WITH {CLEANED_EXAMS_CTE}, {NUMERIC_LONG_CTE},
q AS (
  SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY "column"),
w AS (
  SELECT "column",
         least(coalesce((SELECT min(value) FROM long l WHERE l."column" = q."column" AND value >= q1 - 1.5 * (q3 - q1)), q1), q1) AS lo,
         greatest(coalesce((SELECT max(value) FROM long l WHERE l."column" = q."column" AND value <= q3 + 1.5 * (q3 - q1)), q3), q3) AS hi
  FROM q)
SELECT exam_id, long."column", value, CASE WHEN value < lo THEN 'low' ELSE 'high' END AS side
FROM long JOIN w USING ("column") WHERE value < lo OR value > hi
"""

EXAM_HISTOGRAMS_SQL = f"""
WITH {CLEANED_EXAMS_CTE}, {NUMERIC_LONG_CTE},
s AS (
  SELECT "column", CASE WHEN max(value) > min(value) THEN min(value) ELSE min(value) - 0.5 END AS lo,
         CASE WHEN max(value) > min(value) THEN max(value) ELSE max(value) + 0.5 END AS hi
  FROM long GROUP BY "column"),
e AS (SELECT "column", lo, (hi - lo) / 30.0 AS width FROM s),
b AS (
  SELECT "column", least(floor((value - lo) / width), 29)::INTEGER AS bin, count(*) AS cnt
  FROM long JOIN e USING ("column") GROUP BY ALL)
SELECT e."column", g.bin::INTEGER AS bin, lo + g.bin * width AS bin_lo, lo + g.bin * width + width AS bin_hi,
       coalesce(cnt, 0) AS count
FROM e, range(0, 30) g(bin) LEFT JOIN b ON b."column" = e."column" AND b.bin = g.bin
"""

SKEW_KURTOSIS_SQL = f"""
WITH {CLEANED_EXAMS_CTE}, {NUMERIC_LONG_CTE},
m AS (SELECT "column", count(*) AS n, avg(value) AS mean FROM long GROUP BY "column"),
mom AS (
  SELECT "column", n, avg(power(value - mean, 2)) AS m2, avg(power(value - mean, 3)) AS m3, avg(power(value - mean, 4)) AS m4
  FROM long JOIN m USING ("column") GROUP BY "column", n)
SELECT "column", n, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM mom
"""

CATEGORY_COUNTS_SQL = f"""
WITH {CLEANED_EXAMS_CTE}
SELECT column_name AS "column", value, count(*) AS count FROM (
  UNPIVOT (SELECT sex, cp, fbs, restecg, exng, slp, caa, thall, output FROM clean)
  ON sex, cp, fbs, restecg, exng, slp, caa, thall, output INTO NAME column_name VALUE value)
GROUP BY ALL
"""

CORR_MATRIX_SQL = f"""
WITH {CLEANED_EXAMS_CTE},
cols AS (SELECT * FROM (VALUES ('age', 0), ('trtbps', 1), ('chol', 2), ('thalachh', 3), ('oldpeak', 4)) t(name, pos)),
long AS (
  SELECT exam_id, column_name AS name, value FROM (
    UNPIVOT (SELECT exam_id, age, trtbps, chol, thalachh, oldpeak FROM clean)
    ON age, trtbps, chol, thalachh, oldpeak INTO NAME column_name VALUE value)),
pairs AS (
  SELECT a.name AS col_i, b.name AS col_j, count(*) AS n, covar_pop(a.value, b.value) AS cov,
         stddev_pop(a.value) AS sa, stddev_pop(b.value) AS sb
  FROM long a JOIN long b USING (exam_id) GROUP BY a.name, b.name)
SELECT c1.name AS col_i, c2.name AS col_j,
       CASE WHEN n >= 2 AND sa > 0 AND sb > 0 THEN (CASE WHEN c1.name = c2.name THEN 1.0 ELSE cov / (sa * sb) END) END AS corr
FROM cols c1 CROSS JOIN cols c2 LEFT JOIN pairs p ON p.col_i = c1.name AND p.col_j = c2.name
"""

PAIR_DENSITY_SQL = f"""
WITH {CLEANED_EXAMS_CTE},
cols AS (SELECT * FROM (VALUES ('age', 0), ('trtbps', 1), ('chol', 2), ('thalachh', 3), ('oldpeak', 4)) t(name, pos)),
long AS (
  SELECT exam_id, output, column_name AS name, value FROM (
    UNPIVOT (SELECT exam_id, output, age, trtbps, chol, thalachh, oldpeak FROM clean)
    ON age, trtbps, chol, thalachh, oldpeak INTO NAME column_name VALUE value)),
bounds AS (SELECT name, min(value) AS lo, max(value) AS hi FROM long GROUP BY name),
binned AS (
  SELECT exam_id, output, l.name, CASE WHEN hi = lo THEN 0 ELSE least(floor((value - lo) / ((hi - lo) / 20.0)), 19) END AS bin
  FROM long l JOIN bounds USING (name))
SELECT x.name AS col_x, y.name AS col_y, x.output::INTEGER AS class, x.bin::INTEGER AS bin_x, y.bin::INTEGER AS bin_y,
       count(*) AS count
FROM binned x JOIN binned y USING (exam_id)
JOIN cols cx ON cx.name = x.name JOIN cols cy ON cy.name = y.name
WHERE cx.pos < cy.pos
GROUP BY ALL
"""

FIT_SCALER_SQL = f"""
WITH {CLEANED_EXAMS_CTE},
cols AS (SELECT * FROM (VALUES ('age', 0), ('sex', 1), ('cp', 2), ('trtbps', 3), ('chol', 4), ('fbs', 5), ('restecg', 6),
         ('thalachh', 7), ('exng', 8), ('oldpeak', 9), ('slp', 10), ('caa', 11), ('thall', 12)) t(name, pos)),
long AS (
  SELECT column_name AS name, value FROM (
    UNPIVOT (SELECT age, sex, cp, trtbps, chol, fbs, restecg, thalachh, exng, oldpeak, slp, caa, thall FROM clean)
    ON age, sex, cp, trtbps, chol, fbs, restecg, thalachh, exng, oldpeak, slp, caa, thall INTO NAME column_name VALUE value)),
s AS (SELECT name, count(value) AS n, avg(value) AS mean, stddev_pop(value) AS std FROM long GROUP BY name)
SELECT c.name AS "column", c.pos::INTEGER AS position, coalesce(n, 0) AS n, mean, std,
       CASE WHEN std IS NULL OR std = 0 THEN 1.0 ELSE std END AS scale
FROM cols c LEFT JOIN s ON s.name = c.name
"""

_PRED = "(SELECT DISTINCT ON (pred_id) * FROM fold_predictions ORDER BY pred_id)"

THRESHOLD_PREDICTIONS_SQL = f"""
SELECT pred_id, run_id, model, score, prediction,
       CASE WHEN @NAN_SCORE@ THEN NULL ELSE (score > 0.5)::INTEGER END AS predicted,
       CASE WHEN @NAN_SCORE@ THEN NULL ELSE (score > 0.5)::INTEGER = prediction END AS agrees
FROM {_PRED}
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS {_PRED},
runs AS (SELECT run_id, first(model) AS model FROM p GROUP BY run_id)
SELECT r.run_id, l.v::INTEGER AS label, q.v::INTEGER AS prediction, r.model,
       (SELECT count(*) FROM p WHERE p.run_id = r.run_id AND p.label = l.v AND p.prediction = q.v) AS count
FROM runs r, (VALUES (0), (1)) l(v), (VALUES (0), (1)) q(v)
"""

_AUC_TEMPLATE = """
WITH p AS (SELECT * FROM {pred} WHERE NOT @NAN_SCORE@),
pairs AS (
  SELECT {by}, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg FROM p GROUP BY {by}),
wins AS (
  SELECT {pos_by}, sum((SELECT count(*) FROM p n WHERE {match} AND n.label = 0 AND n.score < pos.score)
                   + 0.5 * (SELECT count(*) FROM p n WHERE {match} AND n.label = 0 AND n.score = pos.score)) AS w
  FROM p pos WHERE pos.label = 1 GROUP BY {pos_by})
SELECT pairs.*, CASE WHEN n_pos > 0 AND n_neg > 0 THEN w / (n_pos * n_neg) END AS auc
FROM pairs LEFT JOIN wins USING ({by})
"""

ROC_AUC_SQL = f"""
WITH a AS ({_AUC_TEMPLATE.format(pred=_PRED, by="run_id", pos_by="pos.run_id", match="n.run_id = pos.run_id")}),
m AS (SELECT run_id, first(model) AS model FROM fold_predictions GROUP BY run_id)
SELECT a.run_id, m.model, n_pos, n_neg, auc FROM a JOIN m USING (run_id)
"""

CURVE_AUC_SQL = f"""
SELECT run_id, auc FROM (SELECT DISTINCT run_id FROM fold_predictions) LEFT JOIN ({_AUC_TEMPLATE.format(pred=_PRED, by="run_id", pos_by="pos.run_id", match="n.run_id = pos.run_id")}) USING (run_id)
"""

FOLD_BALANCE_CHECK_SQL = f"""
WITH p AS {_PRED},
f AS (SELECT run_id, fold, first(model) AS model, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives
      FROM p GROUP BY run_id, fold)
SELECT run_id, fold::INTEGER AS fold, model, n, positives, positives / n AS positive_share,
       max(positives) OVER (PARTITION BY run_id) - min(positives) OVER (PARTITION BY run_id) AS max_gap
FROM f
"""

OOF_COVERAGE_CHECK_SQL = f"""
WITH p AS {_PRED},
e AS (SELECT run_id, exam_id, first(model) AS model, count(*) AS c, count(DISTINCT fold) AS folds FROM p GROUP BY ALL)
SELECT run_id, first(model) AS model, count(*) AS n_exams, count(*) FILTER (WHERE c = 1) AS once,
       count(*) FILTER (WHERE c > 1) AS repeated, count(*) FILTER (WHERE folds > 1) AS multi_fold
FROM e GROUP BY run_id
"""

PREDICTION_LABEL_AUDIT_SQL = f"""
WITH p AS {_PRED},
cur AS (SELECT * FROM (SELECT exam_id, output, row_number() OVER (PARTITION BY exam_id ORDER BY loaded_at DESC) AS rn
                       FROM exam_records) WHERE rn = 1),
e AS (
  SELECT p.run_id, p.exam_id, first(p.model) AS model, count(*) AS c, bool_or(cur.exam_id IS NOT NULL) AS present,
         count(*) FILTER (WHERE cur.exam_id IS NOT NULL AND p.label <> cur.output) AS mism
  FROM p LEFT JOIN cur ON cur.exam_id = p.exam_id GROUP BY p.run_id, p.exam_id)
SELECT run_id, first(model) AS model, sum(c)::BIGINT AS n_predictions, count(*) AS n_exams,
       count(*) FILTER (WHERE c > 1) AS repeated_exams, count(*) FILTER (WHERE NOT present) AS missing_exams,
       sum(mism)::BIGINT AS label_mismatches
FROM e GROUP BY run_id
"""

EVALUATE_RUNS_SQL = f"""
WITH p AS {_PRED},
c AS (
  SELECT run_id, first(model) AS model, count(*) AS n_rows,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM p GROUP BY run_id),
a AS ({_AUC_TEMPLATE.format(pred=_PRED, by="run_id", pos_by="pos.run_id", match="n.run_id = pos.run_id")})
SELECT run_id, model, n_rows, (tp + tn) / n_rows AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1_score,
       a.auc AS roc_auc
FROM c LEFT JOIN a USING (run_id)
"""

CALIBRATION_REPORT_SQL = f"""
WITH p AS (SELECT *, least(floor(score * 10), 9)::INTEGER AS bin FROM {_PRED} WHERE NOT @NAN_SCORE@)
SELECT run_id, bin, min(model) AS model, count(*) AS n, avg(score) AS mean_score, avg((label = 1)::INTEGER) AS positive_share,
       avg((score - label) ** 2) AS brier
FROM p GROUP BY GROUPING SETS ((run_id, bin), (run_id))
"""

PATIENT_LEAKAGE_BY_RUN_SQL = f"""
WITH cur AS (SELECT * FROM (SELECT exam_id, patient_id, row_number() OVER (PARTITION BY exam_id ORDER BY loaded_at DESC) AS rn
                            FROM exam_records) WHERE rn = 1),
p AS (SELECT p.*, patient_id FROM {_PRED} p JOIN cur USING (exam_id)),
e AS (SELECT *, EXISTS (SELECT 1 FROM p o WHERE o.run_id = p.run_id AND o.patient_id = p.patient_id AND o.fold <> p.fold) AS exposed FROM p),
s AS (SELECT * FROM e WHERE NOT @NAN_SCORE@),
a AS (
  SELECT x.run_id, x.exposed, avg(CASE WHEN x.score > y.score THEN 1 WHEN x.score = y.score THEN 0.5 ELSE 0 END) AS auc
  FROM s x JOIN s y ON x.run_id = y.run_id AND x.exposed = y.exposed AND x.label = 1 AND y.label = 0 GROUP BY ALL)
SELECT e.run_id, e.exposed, min(model) AS model, count(*) AS n, count(DISTINCT patient_id) AS patients,
       avg((prediction = label)::INTEGER) AS accuracy, any_value(a.auc) AS roc_auc
FROM e LEFT JOIN a ON a.run_id = e.run_id AND a.exposed = e.exposed GROUP BY e.run_id, e.exposed
"""

FEATURE_DRIFT_BY_MONTH_SQL = f"""
WITH {CLEANED_EXAMS_CTE},
m AS (SELECT * EXCLUDE (exam_id, site_id, exam_ts, loaded_at),
             CASE WHEN timezone('UTC', loaded_at) >= TIMESTAMP '2026-01-01' THEN date_trunc('month', timezone('UTC', loaded_at))::DATE END AS month
      FROM clean),
l AS (SELECT month, "column", value FROM m UNPIVOT INCLUDE NULLS (value FOR "column" IN (
        age, sex, cp, trtbps, chol, fbs, restecg, thalachh, exng, oldpeak, slp, caa, thall, output))),
v AS (SELECT DISTINCT "column", value FROM l WHERE value IS NOT NULL),
b AS (SELECT v."column", v.value, avg((l.value <= v.value)::INTEGER) AS share
      FROM v JOIN l ON l."column" = v."column" AND l.month IS NULL AND l.value IS NOT NULL GROUP BY ALL),
o AS (SELECT l.month, v."column", v.value, avg((l.value <= v.value)::INTEGER) AS share
      FROM v JOIN l ON l."column" = v."column" AND l.month IS NOT NULL AND l.value IS NOT NULL GROUP BY ALL),
k AS (SELECT month, "column", max(abs(o.share - b.share)) AS ks FROM o JOIN b USING ("column", value) GROUP BY ALL)
SELECT l.month, l."column", count(l.value) AS n, 1 - count(l.value) / count(*) AS null_share, avg(l.value) AS mean, any_value(k.ks) AS ks
FROM l LEFT JOIN k ON k.month = l.month AND k."column" = l."column" WHERE l.month IS NOT NULL GROUP BY l.month, l."column"
"""

MODEL_LEADERBOARD_SQL = """
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM metric_ledger WHERE split = 'oof' ORDER BY entry_id),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY logged_at DESC, entry_id DESC) AS rn,
         count(*) OVER (PARTITION BY model) AS n_entries FROM e)
SELECT model, (rank() OVER (ORDER BY accuracy DESC))::INTEGER AS rank, entry_id, logged_at, accuracy, precision, recall,
       f1_score, roc_auc, n_entries
FROM latest WHERE rn = 1
"""

EARLY_STOPPING_POINTS_SQL = """
WITH h AS (SELECT DISTINCT ON (trial_id, execution, epoch) trial_id, execution, epoch, val_loss FROM tuning_epochs
           ORDER BY trial_id, execution, epoch),
logged AS (SELECT trial_id, execution, count(*)::INTEGER AS epochs_logged, max(epoch) AS last_epoch FROM h GROUP BY ALL),
k AS (
  SELECT *, CASE WHEN @NAN_VAL_LOSS@ THEN NULL ELSE val_loss END AS vl FROM h WHERE epoch <= 200),
imp AS (
  SELECT *, vl IS NOT NULL AND (min(vl) OVER w_prev IS NULL OR vl < min(vl) OVER w_prev) AS improves
  FROM k WINDOW w_prev AS (PARTITION BY trial_id, execution ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
li AS (
  SELECT *, coalesce(max(CASE WHEN improves THEN epoch END) OVER (PARTITION BY trial_id, execution ORDER BY epoch
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_imp FROM imp),
st AS (
  SELECT trial_id, execution, least(coalesce(min(CASE WHEN epoch - last_imp >= 10 THEN epoch END), max(epoch)), 200) AS stop_epoch
  FROM li GROUP BY ALL),
best AS (
  SELECT li.trial_id, li.execution, arg_max(li.epoch, li.epoch) AS best_epoch, arg_max(li.val_loss, li.epoch) AS best_val_loss
  FROM li JOIN st USING (trial_id, execution) WHERE improves AND li.epoch <= st.stop_epoch GROUP BY ALL)
SELECT logged.trial_id, logged.execution, epochs_logged,
       coalesce(st.stop_epoch, least(last_epoch, 200))::INTEGER AS stop_epoch, best.best_epoch::INTEGER AS best_epoch,
       best.best_val_loss
FROM logged LEFT JOIN st USING (trial_id, execution) LEFT JOIN best USING (trial_id, execution)
"""

NETWORK_TRIAL_SCORES_SQL = f"""
WITH pts AS ({EARLY_STOPPING_POINTS_SQL}),
per AS (SELECT trial_id, count(*)::INTEGER AS n_executions, avg(best_val_loss) AS m,
               count(*) FILTER (WHERE best_val_loss IS NULL) AS missing FROM pts GROUP BY trial_id),
s AS (
  SELECT t.trial_id, t.search_id, t.fold, t.trial_no, coalesce(per.n_executions, 0) AS n_executions,
         CASE WHEN t.status = 'COMPLETED' AND per.n_executions IS NOT NULL AND per.missing = 0 THEN per.m END AS score
  FROM tuning_trials t LEFT JOIN per USING (trial_id))
SELECT *, CASE WHEN score IS NOT NULL THEN (1 + (SELECT count(*) FROM s s2 WHERE s2.search_id = s.search_id
                 AND s2.fold = s.fold AND s2.score < s.score))::INTEGER END AS rank
FROM s
"""

BEST_TRIAL_PER_FOLD_SQL = f"""
WITH s AS ({NETWORK_TRIAL_SCORES_SQL})
SELECT search_id, fold, arg_min(s.trial_id, (score, trial_no)) AS trial_id, arg_min(s.trial_no, (score, trial_no)) AS trial_no,
       min(score) AS score, arg_min(t.hyperparameters, (score, trial_no)) AS hyperparameters
FROM s JOIN tuning_trials t USING (trial_id, search_id, fold, trial_no) WHERE score IS NOT NULL GROUP BY search_id, fold
"""

CSV_REJECT_SUMMARY_SQL = """
WITH latest AS (SELECT file_name, max(received_at) AS r FROM exam_csv_lines GROUP BY file_name),
l AS (
  SELECT c.file_name, c.line_no, regexp_replace(regexp_replace(c.line, '^\\x{FEFF}', ''), '\\r$', '') AS t
  FROM exam_csv_lines c JOIN latest ON c.file_name = latest.file_name AND c.received_at = latest.r
  WHERE c.line_no <> 1),
f AS (
  SELECT file_name, line_no,
         list_transform(string_split(t, ','), lambda x: regexp_replace(trim(x), '^"(.*)"$', '\\1')) AS fields
  FROM l WHERE trim(t) <> ''),
r AS (
  SELECT file_name, line_no,
    CASE WHEN len(fields) > 14 THEN 'too_many_fields' WHEN len(fields) < 14 THEN 'too_few_fields'
         WHEN len(list_filter(list_zip(fields, range(1, len(fields) + 1)),
              lambda z: NOT (z[1] = '' OR (CASE WHEN z[2] = 10 THEN regexp_matches(z[1], '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
                                                          ELSE regexp_matches(z[1], '^[+-]?[0-9]+$') END)))) > 0
         THEN 'bad_value' END AS reason
  FROM f)
SELECT file_name, reason, count(*) AS n_lines, min(line_no)::INTEGER AS first_line_no
FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""


# Fill in the NaN tests marked in the statements above.
_MARKS = {"@NAN_OLDPEAK@": _nan("oldpeak"), "@NAN_SCORE@": _nan("score"), "@NAN_VAL_LOSS@": _nan("val_loss")}
for _name, _text in list(globals().items()):
    if _name.endswith(("_SQL", "_CTE")) and isinstance(_text, str):
        for _mark, _test in _MARKS.items():
            _text = _text.replace(_mark, _test)
        globals()[_name] = _text

STREAM_EXAM_INTAKE_SQL = """
SELECT exam_id, site_id, patient_id, exam_ts, loaded_at, source_file, age, sex, cp, trtbps, chol, fbs, restecg,
       thalachh, exng, oldpeak, slp, caa, thall, output
FROM (SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY loaded_at DESC) AS rn FROM exam_records)
WHERE rn = 1 AND caa < 4 AND thall > 0
"""

STREAM_SITE_AUDIT_SQL = """
SELECT site_id, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, count(*) AS rows,
       count(DISTINCT exam_id) AS distinct_exams,
       count(*) FILTER (WHERE caa IS NULL OR caa >= 4 OR thall IS NULL OR thall <= 0) AS invalid_rows
FROM exam_records GROUP BY ALL
"""

COMPARE_RUNS_SQL = """
WITH p AS (SELECT DISTINCT ON (pred_id) * FROM fold_predictions),
once AS (SELECT run_id, exam_id, any_value(model) AS model, any_value(label) AS label, bool_and(prediction = label) AS ok
         FROM p GROUP BY run_id, exam_id HAVING count(*) = 1),
c AS (SELECT a.run_id AS run_a, b.run_id AS run_b, any_value(a.model) AS model_a, any_value(b.model) AS model_b, count(*) AS n,
             avg(a.ok::INT) AS accuracy_a, avg(b.ok::INT) AS accuracy_b,
             count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a, count(*) FILTER (WHERE b.ok AND NOT a.ok) AS only_b
      FROM once a JOIN once b ON a.exam_id = b.exam_id AND a.label = b.label AND a.run_id < b.run_id GROUP BY 1, 2)
SELECT *, CASE WHEN only_a + only_b = 0 THEN 1.0 ELSE least(1.0, 2 * list_sum(list_transform(range(0, least(only_a, only_b) + 1),
    lambda i: exp(lgamma(only_a + only_b + 1) - lgamma(i + 1) - lgamma(only_a + only_b - i + 1) - (only_a + only_b) * ln(2))))) END AS p_value
FROM c
"""

SCREENING_THRESHOLDS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (pred_id) * FROM fold_predictions),
s AS (SELECT run_id, fold, model, label, score FROM p WHERE NOT {_nan("score")}),
f AS (SELECT run_id, fold, any_value(model) AS model FROM s GROUP BY run_id, fold),
o AS (SELECT f.run_id, f.fold, s.score, count(*) OVER (PARTITION BY f.run_id, f.fold ORDER BY s.score DESC) AS caught,
             count(*) OVER (PARTITION BY f.run_id, f.fold) AS total
      FROM f JOIN s ON s.run_id = f.run_id AND s.fold <> f.fold AND s.label = 1),
t AS (SELECT run_id, fold, max(score) AS threshold FROM o WHERE 100 * caught >= 95 * total GROUP BY run_id, fold),
m AS (SELECT f.run_id, f.fold, f.model, t.threshold, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE score >= threshold) AS fl, count(*) FILTER (WHERE score >= threshold AND label = 1) AS ca
      FROM f JOIN s USING (run_id, fold) LEFT JOIN t USING (run_id, fold) GROUP BY ALL)
SELECT run_id, fold, model, threshold, n, positives, CASE WHEN threshold IS NOT NULL THEN fl END AS flagged,
       CASE WHEN threshold IS NOT NULL THEN ca END AS caught,
       CASE WHEN threshold IS NOT NULL THEN coalesce(ca / nullif(positives, 0), 0) END AS recall,
       CASE WHEN threshold IS NOT NULL THEN coalesce(ca / nullif(fl, 0), 0) END AS precision
FROM m
"""

_MEASURED = {name: f"{name}::DOUBLE" for name in ("age", "sex", "cp", "trtbps", "fbs", "restecg", "thalachh", "exng", "slp")} | {
    "chol": "nullif(chol, 0)::DOUBLE", "oldpeak": f"CASE WHEN NOT {_nan('oldpeak')} THEN oldpeak END",
    "caa": "CASE WHEN caa < 4 THEN caa::DOUBLE END", "thall": "CASE WHEN thall > 0 THEN thall::DOUBLE END"}
_ORDERED = ["age", "sex", "cp", "trtbps", "chol", "fbs", "restecg", "thalachh", "exng", "oldpeak", "slp", "caa", "thall"]
_MEDIANS = ("age", "trtbps", "chol", "thalachh", "oldpeak")


def _typical(name: str) -> str:
    if name in _MEDIANS:
        return f"(SELECT median({name}) FROM v)"
    return f"(SELECT {name} FROM v WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)"


FILL_MISSING_MEASURES_SQL = f"""
WITH cur AS (SELECT DISTINCT ON (exam_id) * FROM exam_records ORDER BY exam_id, loaded_at DESC),
v AS (SELECT exam_id, patient_id, exam_ts, output, {", ".join(f"{_MEASURED[c]} AS {c}" for c in _ORDERED)} FROM cur),
w AS (SELECT *, {", ".join(f"last_value({c} IGNORE NULLS) OVER before AS {c}_p" for c in _ORDERED)} FROM v
      WINDOW before AS (PARTITION BY patient_id ORDER BY exam_ts, exam_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
g AS (SELECT {", ".join(f"{_typical(c)} AS {c}_g" for c in _ORDERED)})
SELECT exam_id, {", ".join(f"coalesce({c}, {c}_p, {c}_g) AS {c}" for c in _ORDERED)}, output,
       {" + ".join(f"({c} IS NULL AND {c}_p IS NOT NULL)::INT" for c in _ORDERED)} AS from_patient,
       {" + ".join(f"({c} IS NULL AND {c}_p IS NULL AND {c}_g IS NOT NULL)::INT" for c in _ORDERED)} AS from_all
FROM w, g
"""
