"""Reference SQL for the table jobs, for checking them with another engine.

Each constant states in plain SQL what one job returns, over views named
``accident_reports``, ``score_requests`` and ``prediction_log``. The tests
run these statements in DuckDB and compare the rows with the Spark jobs.
Ratios of counts are rounded with integer arithmetic so both engines round
the same exact value half up.
"""

from sevlane.schema import FEATURES, domain_values

CURRENT = """
cur AS (
  SELECT * FROM accident_reports
  QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY ingested_at DESC) = 1
)"""

VALID = """(Hour_of_Day BETWEEN 0 AND 23 AND Speed_Limit_kmh IN (30, 50, 70, 100, 120)
  AND Weather_Condition BETWEEN 0 AND 2 AND Road_Type BETWEEN 0 AND 3 AND Light_Condition BETWEEN 0 AND 2
  AND Number_of_Vehicles BETWEEN 1 AND 5 AND Alcohol_Involved BETWEEN 0 AND 1 AND Seatbelt_Worn BETWEEN 0 AND 1
  AND Road_Surface BETWEEN 0 AND 2)"""

CURATED = CURRENT + f""",
curated AS (SELECT * REPLACE (upper(trim(force_code)) AS force_code) FROM cur WHERE {VALID}),
labelled AS (SELECT * FROM curated WHERE Accident_Severity IS NOT NULL)"""

# The noise-free score, terms added left to right in double precision.
SCORE = """((Speed_Limit_kmh - 30) / 90.0 * 3.5
  + Weather_Condition * 0.60::DOUBLE
  + CASE WHEN Light_Condition = 1 THEN 0.55::DOUBLE WHEN Light_Condition = 2 THEN 1.10::DOUBLE ELSE 0.0 END
  + Alcohol_Involved * 1.80::DOUBLE
  + (1 - Seatbelt_Worn) * 1.40::DOUBLE
  + Road_Surface * 0.55::DOUBLE
  + (Number_of_Vehicles - 1) * 0.30::DOUBLE
  + Road_Type * 0.20::DOUBLE
  + CASE WHEN Hour_of_Day BETWEEN 0 AND 5 THEN 0.65::DOUBLE ELSE 0.0 END)"""


def pct1(n: str, total: str) -> str:
    """100 x n / total rounded half up to one decimal, in integer arithmetic."""
    return f"((2000 * ({n}) + ({total})) // (2 * ({total})))::DOUBLE / 10"


LABELLED_LOG = CURRENT + """,
lab AS (
  SELECT p.*, c.Accident_Severity AS label, upper(trim(c.force_code)) AS force_code
  FROM prediction_log p JOIN cur c USING (accident_id)
  WHERE c.Accident_Severity IS NOT NULL
)"""

CURRENT_ACCIDENT_REPORTS_SQL = "WITH " + CURRENT + " SELECT * FROM cur"

QUARANTINE_ACCIDENT_REPORTS_SQL = "WITH " + CURRENT + """,
r AS (
  SELECT accident_id, ingested_at, list_filter([
    CASE WHEN Hour_of_Day IS NULL THEN 'null:Hour_of_Day' WHEN Hour_of_Day NOT BETWEEN 0 AND 23 THEN 'domain:Hour_of_Day' END,
    CASE WHEN Speed_Limit_kmh IS NULL THEN 'null:Speed_Limit_kmh' WHEN Speed_Limit_kmh NOT IN (30, 50, 70, 100, 120) THEN 'domain:Speed_Limit_kmh' END,
    CASE WHEN Weather_Condition IS NULL THEN 'null:Weather_Condition' WHEN Weather_Condition NOT BETWEEN 0 AND 2 THEN 'domain:Weather_Condition' END,
    CASE WHEN Road_Type IS NULL THEN 'null:Road_Type' WHEN Road_Type NOT BETWEEN 0 AND 3 THEN 'domain:Road_Type' END,
    CASE WHEN Light_Condition IS NULL THEN 'null:Light_Condition' WHEN Light_Condition NOT BETWEEN 0 AND 2 THEN 'domain:Light_Condition' END,
    CASE WHEN Number_of_Vehicles IS NULL THEN 'null:Number_of_Vehicles' WHEN Number_of_Vehicles NOT BETWEEN 1 AND 5 THEN 'domain:Number_of_Vehicles' END,
    CASE WHEN Alcohol_Involved IS NULL THEN 'null:Alcohol_Involved' WHEN Alcohol_Involved NOT BETWEEN 0 AND 1 THEN 'domain:Alcohol_Involved' END,
    CASE WHEN Seatbelt_Worn IS NULL THEN 'null:Seatbelt_Worn' WHEN Seatbelt_Worn NOT BETWEEN 0 AND 1 THEN 'domain:Seatbelt_Worn' END,
    CASE WHEN Road_Surface IS NULL THEN 'null:Road_Surface' WHEN Road_Surface NOT BETWEEN 0 AND 2 THEN 'domain:Road_Surface' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM cur
)
SELECT * FROM r WHERE len(reasons) > 0"""

CHECK_DOMAINS_SQL = "WITH " + CURRENT + """,
r AS (
  SELECT accident_id, list_filter([
    CASE WHEN Hour_of_Day NOT BETWEEN 0 AND 23 THEN 'Hour_of_Day' END,
    CASE WHEN Speed_Limit_kmh NOT IN (30, 50, 70, 100, 120) THEN 'Speed_Limit_kmh' END,
    CASE WHEN Weather_Condition NOT BETWEEN 0 AND 2 THEN 'Weather_Condition' END,
    CASE WHEN Road_Type NOT BETWEEN 0 AND 3 THEN 'Road_Type' END,
    CASE WHEN Light_Condition NOT BETWEEN 0 AND 2 THEN 'Light_Condition' END,
    CASE WHEN Number_of_Vehicles NOT BETWEEN 1 AND 5 THEN 'Number_of_Vehicles' END,
    CASE WHEN Alcohol_Involved NOT BETWEEN 0 AND 1 THEN 'Alcohol_Involved' END,
    CASE WHEN Seatbelt_Worn NOT BETWEEN 0 AND 1 THEN 'Seatbelt_Worn' END,
    CASE WHEN Road_Surface NOT BETWEEN 0 AND 2 THEN 'Road_Surface' END
  ], lambda x: x IS NOT NULL) AS out_of_domain
  FROM cur
)
SELECT accident_id, out_of_domain, len(out_of_domain)::INT AS n_flags FROM r"""

SEVERITY_REVISIONS_SQL = """
WITH v AS (SELECT DISTINCT accident_id, ingested_at, Accident_Severity FROM accident_reports),
a AS (
  SELECT accident_id,
    arg_min_null(Accident_Severity, ingested_at) AS first_severity,
    arg_max_null(Accident_Severity, ingested_at) AS current_severity,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS current_ingested_at,
    count(*)::INT AS versions
  FROM v GROUP BY accident_id
)
SELECT *, ((epoch_us(current_ingested_at) - epoch_us(first_ingested_at)) // 86400000000)::INT AS days_between
FROM a WHERE versions >= 2 AND first_severity IS DISTINCT FROM current_severity"""

REPORT_LATENESS_SQL = """
WITH f AS (
  SELECT * FROM accident_reports
  QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY ingested_at) = 1
),
g AS (
  SELECT upper(trim(force_code)) AS force_code, epoch_us(ingested_at) - epoch_us(occurred_at) AS lag
  FROM f WHERE occurred_at IS NOT NULL
)
SELECT force_code, count(*) AS accidents, count(*) FILTER (WHERE lag > 30 * 86400000000) AS late,
  (count(*) FILTER (WHERE lag > 30 * 86400000000))::DOUBLE / count(*) AS late_share,
  (max(lag) // 86400000000)::INT AS max_lag_days
FROM g GROUP BY force_code"""

REPEAT_LOAD_AUDIT_SQL = """
WITH firsts AS (SELECT accident_id, min(ingested_at) AS first_at FROM accident_reports GROUP BY accident_id),
d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM accident_reports) GROUP BY source_file),
r AS (SELECT source_file, count(*) AS rows, count(DISTINCT accident_id) AS accidents FROM accident_reports GROUP BY source_file),
v AS (
  SELECT source_file, count(*) AS revisions
  FROM (SELECT DISTINCT source_file, accident_id, ingested_at FROM accident_reports) p
  JOIN firsts USING (accident_id) WHERE ingested_at > first_at GROUP BY source_file
)
SELECT source_file, r.rows, d.n AS distinct_rows, r.rows - d.n AS repeated, r.accidents,
  coalesce(v.revisions, 0) AS revisions
FROM r JOIN d USING (source_file) LEFT JOIN v USING (source_file)"""

ACCIDENT_FEATURE_TABLE_SQL = "WITH " + CURATED + """
SELECT accident_id, [Hour_of_Day, Speed_Limit_kmh, Weather_Condition, Road_Type, Light_Condition,
  Number_of_Vehicles, Alcohol_Involved, Seatbelt_Worn, Road_Surface]::DOUBLE[] AS features,
  Accident_Severity AS label
FROM labelled"""

EXPORT_DATASET_CSV_SQL = "WITH " + CURATED + """
SELECT Hour_of_Day, Speed_Limit_kmh, Weather_Condition, Road_Type, Light_Condition, Number_of_Vehicles,
  Alcohol_Involved, Seatbelt_Worn, Road_Surface, Accident_Severity FROM labelled"""

RISK_SCORE_SQL = "WITH " + CURRENT + f"""
SELECT accident_id, {SCORE} AS risk_score FROM cur
WHERE Hour_of_Day IS NOT NULL AND Speed_Limit_kmh IS NOT NULL AND Weather_Condition IS NOT NULL
  AND Road_Type IS NOT NULL AND Light_Condition IS NOT NULL AND Number_of_Vehicles IS NOT NULL
  AND Alcohol_Involved IS NOT NULL AND Seatbelt_Worn IS NOT NULL AND Road_Surface IS NOT NULL"""

FORMULA_SEVERITY_SQL = "WITH s AS (" + RISK_SCORE_SQL + """),
c AS (SELECT *, CASE WHEN risk_score < 3.0 THEN 0 WHEN risk_score < 5.5 THEN 1 ELSE 2 END AS severity_class FROM s)
SELECT *, ['Slight', 'Serious', 'Fatal'][severity_class + 1] AS severity_name FROM c"""

RISK_TERM_CONTRIBUTIONS_SQL = "WITH " + CURATED + """,
t AS (
  SELECT accident_id,
    (Speed_Limit_kmh - 30) / 90.0 * 3.5 AS t_speed,
    Weather_Condition * 0.60::DOUBLE AS t_weather,
    CASE WHEN Light_Condition = 1 THEN 0.55::DOUBLE WHEN Light_Condition = 2 THEN 1.10::DOUBLE ELSE 0.0 END AS t_light,
    Alcohol_Involved * 1.80::DOUBLE AS t_alcohol,
    CASE WHEN Seatbelt_Worn = 0 THEN 1.40::DOUBLE ELSE 0.0 END AS t_seatbelt,
    Road_Surface * 0.55::DOUBLE AS t_surface,
    (Number_of_Vehicles - 1) * 0.30::DOUBLE AS t_vehicles,
    Road_Type * 0.20::DOUBLE AS t_road,
    CASE WHEN Hour_of_Day BETWEEN 0 AND 5 THEN 0.65::DOUBLE ELSE 0.0 END AS t_hour
  FROM curated
),
m AS (SELECT *, greatest(t_speed, t_weather, t_light, t_alcohol, t_seatbelt, t_surface, t_vehicles, t_road, t_hour) AS top FROM t)
SELECT accident_id, t_speed, t_weather, t_light, t_alcohol, t_seatbelt, t_surface, t_vehicles, t_road, t_hour,
  t_speed + t_weather + t_light + t_alcohol + t_seatbelt + t_surface + t_vehicles + t_road + t_hour AS risk_score,
  CASE WHEN t_speed = top THEN 'speed' WHEN t_weather = top THEN 'weather' WHEN t_light = top THEN 'light'
       WHEN t_alcohol = top THEN 'alcohol' WHEN t_seatbelt = top THEN 'seatbelt' WHEN t_surface = top THEN 'surface'
       WHEN t_vehicles = top THEN 'vehicles' WHEN t_road = top THEN 'road' ELSE 'hour' END AS top_term
FROM m"""

FORMULA_VS_RECORDED_SQL = "WITH " + CURATED + f""",
c AS (SELECT Accident_Severity AS recorded,
        CASE WHEN {SCORE} < 3.0 THEN 0 WHEN {SCORE} < 5.5 THEN 1 ELSE 2 END AS formula_class FROM labelled),
g AS (SELECT r.recorded, f.formula_class FROM range(3) r(recorded), range(3) f(formula_class))
SELECT g.recorded::INT AS recorded, g.formula_class::INT AS formula_class, count(c.recorded) AS n,
  count(c.recorded)::DOUBLE / (SELECT count(*) FROM c) AS share
FROM g LEFT JOIN c ON c.recorded = g.recorded AND c.formula_class = g.formula_class
GROUP BY ALL"""

CLASS_DISTRIBUTION_SQL = "WITH " + CURRENT + f""",
l AS (SELECT Accident_Severity AS label FROM cur WHERE Accident_Severity IS NOT NULL),
k AS (SELECT range::INT AS label FROM range(3) UNION SELECT DISTINCT label FROM l),
n AS (SELECT k.label, count(l.label) AS n FROM k LEFT JOIN l USING (label) GROUP BY k.label)
SELECT label, CASE label WHEN 0 THEN 'Slight' WHEN 1 THEN 'Serious' WHEN 2 THEN 'Fatal' END AS name, n,
  {pct1('n', '(SELECT count(*) FROM l)')} AS percent
FROM n ORDER BY label"""

CLASS_DISTRIBUTION_BY_FORCE_SQL = "WITH " + CURRENT + f""",
l AS (SELECT upper(trim(force_code)) AS force_code, Accident_Severity AS label FROM cur WHERE Accident_Severity IS NOT NULL),
t AS (SELECT force_code, count(*) AS total FROM l GROUP BY force_code),
g AS (SELECT force_code, total, range::INT AS label FROM t, range(3)),
n AS (SELECT g.force_code, g.label, g.total, count(l.label) AS n
      FROM g LEFT JOIN l ON l.force_code = g.force_code AND l.label = g.label GROUP BY ALL)
SELECT force_code, label, n, {pct1('n', 'total')} AS percent FROM n"""

FEATURE_VALUE_SHARES_SQL = "WITH " + CURRENT + """,
s AS (SELECT unnest([
    {'feature': 'Hour_of_Day', 'value': Hour_of_Day}, {'feature': 'Speed_Limit_kmh', 'value': Speed_Limit_kmh},
    {'feature': 'Weather_Condition', 'value': Weather_Condition}, {'feature': 'Road_Type', 'value': Road_Type},
    {'feature': 'Light_Condition', 'value': Light_Condition}, {'feature': 'Number_of_Vehicles', 'value': Number_of_Vehicles},
    {'feature': 'Alcohol_Involved', 'value': Alcohol_Involved}, {'feature': 'Seatbelt_Worn', 'value': Seatbelt_Worn},
    {'feature': 'Road_Surface', 'value': Road_Surface}], recursive := true) FROM cur)
SELECT feature, value, count(*) AS n, count(*)::DOUBLE / (SELECT count(*) FROM cur) AS share,
  CASE WHEN value IS NULL THEN NULL
       WHEN feature = 'Hour_of_Day' THEN value BETWEEN 0 AND 23
       WHEN feature = 'Speed_Limit_kmh' THEN value IN (30, 50, 70, 100, 120)
       WHEN feature IN ('Weather_Condition', 'Light_Condition', 'Road_Surface') THEN value BETWEEN 0 AND 2
       WHEN feature = 'Road_Type' THEN value BETWEEN 0 AND 3
       WHEN feature = 'Number_of_Vehicles' THEN value BETWEEN 1 AND 5
       ELSE value BETWEEN 0 AND 1 END AS in_domain
FROM s GROUP BY feature, value"""

SEVERITY_SHARE_BY_FEATURE_SQL = "WITH " + CURATED + """,
s AS (
  UNPIVOT (SELECT Accident_Severity AS label, Hour_of_Day, Speed_Limit_kmh, Weather_Condition, Road_Type,
                  Light_Condition, Number_of_Vehicles, Alcohol_Involved, Seatbelt_Worn, Road_Surface FROM labelled)
  ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE value
),
v AS (SELECT feature, value, count(*) AS total FROM s GROUP BY ALL),
g AS (SELECT feature, value, total, range::INT AS label FROM v, range(3))
SELECT g.feature, g.value, g.label, count(s.label) AS n, count(s.label)::DOUBLE / g.total AS share
FROM g LEFT JOIN s ON s.feature = g.feature AND s.value = g.value AND s.label = g.label
GROUP BY g.feature, g.value, g.label, g.total"""

MONTHLY_SEVERITY_COUNTS_SQL = "WITH " + CURRENT + """,
l AS (SELECT date_trunc('month', occurred_at)::DATE AS month, Accident_Severity AS label FROM cur
      WHERE occurred_at IS NOT NULL AND Accident_Severity IS NOT NULL),
t AS (SELECT month, count(*) AS total FROM l GROUP BY month),
g AS (SELECT month, total, range::INT AS label FROM t, range(3))
SELECT g.month, g.label, count(l.label) AS n, count(l.label)::DOUBLE / g.total AS share
FROM g LEFT JOIN l ON l.month = g.month AND l.label = g.label GROUP BY g.month, g.label, g.total"""

DECODE_SEVERITY_SQL = "WITH " + CURRENT + """
SELECT accident_id, Accident_Severity AS label,
  CASE Accident_Severity WHEN 0 THEN 'Slight' WHEN 1 THEN 'Serious' WHEN 2 THEN 'Fatal' END AS severity_name,
  CASE Accident_Severity WHEN 0 THEN '#16a34a' WHEN 1 THEN '#d97706' WHEN 2 THEN '#dc2626' END AS color,
  CASE WHEN Accident_Severity IN (0, 1, 2) THEN 3 - Accident_Severity END::INT AS stats19_code,
  CASE Accident_Severity WHEN 0 THEN 'Injuries would probably be light. Drive as the road and traffic require.'
    WHEN 1 THEN 'Serious injuries are likely in a crash. Slow down and leave more room ahead.'
    WHEN 2 THEN 'A crash here could kill. Put the journey off, or go by another road at low speed.' END AS advice
FROM cur"""


def _u(stream: str) -> str:
    h = f"('0x' || substr(md5('42:{stream}:' || accident_id::VARCHAR), 1, 13))::BIGINT"
    return f"(({h})::DOUBLE + 0.5) / 4503599627370496.0"


SYNTHESIZE_ACCIDENTS_SQL = f"""
WITH k AS (SELECT DISTINCT accident_id FROM accident_reports),
d AS (
  SELECT accident_id,
    least(floor({_u('Hour_of_Day')} * 24), 23)::INT AS Hour_of_Day,
    CASE WHEN {_u('Speed_Limit_kmh')} < 0.35 THEN 30 WHEN {_u('Speed_Limit_kmh')} < 0.65 THEN 50
         WHEN {_u('Speed_Limit_kmh')} < 0.85 THEN 70 WHEN {_u('Speed_Limit_kmh')} < 0.95 THEN 100 ELSE 120 END AS Speed_Limit_kmh,
    CASE WHEN {_u('Weather_Condition')} < 0.62 THEN 0 WHEN {_u('Weather_Condition')} < 0.9 THEN 1 ELSE 2 END AS Weather_Condition,
    CASE WHEN {_u('Road_Type')} < 0.55 THEN 0 WHEN {_u('Road_Type')} < 0.8 THEN 1
         WHEN {_u('Road_Type')} < 0.92 THEN 2 ELSE 3 END AS Road_Type,
    CASE WHEN {_u('Light_Condition')} < 0.58 THEN 0 WHEN {_u('Light_Condition')} < 0.88 THEN 1 ELSE 2 END AS Light_Condition,
    (least(floor({_u('Number_of_Vehicles')} * 5), 4) + 1)::INT AS Number_of_Vehicles,
    CASE WHEN {_u('Alcohol_Involved')} < 0.82 THEN 0 ELSE 1 END AS Alcohol_Involved,
    CASE WHEN {_u('Seatbelt_Worn')} < 0.25 THEN 0 ELSE 1 END AS Seatbelt_Worn,
    CASE WHEN {_u('Road_Surface')} < 0.62 THEN 0 WHEN {_u('Road_Surface')} < 0.92 THEN 1 ELSE 2 END AS Road_Surface,
    sqrt(-2.0 * ln({_u('noise1')})) * cos(2.0 * pi() * {_u('noise2')}) AS z
  FROM k
)
SELECT accident_id, Hour_of_Day, Speed_Limit_kmh, Weather_Condition, Road_Type, Light_Condition,
  Number_of_Vehicles, Alcohol_Involved, Seatbelt_Worn, Road_Surface,
  CASE WHEN {SCORE} + 0.45 * z < 3.0 THEN 0 WHEN {SCORE} + 0.45 * z < 5.5 THEN 1 ELSE 2 END AS Accident_Severity
FROM d"""

GENERATE_DATASET_SQL = f"""
WITH s AS ({SYNTHESIZE_ACCIDENTS_SQL}),
n AS (SELECT r.range::INT AS label, count(s.accident_id) AS n
      FROM range(3) r LEFT JOIN s ON s.Accident_Severity = r.range GROUP BY r.range)
SELECT label, ['Slight', 'Serious', 'Fatal'][label + 1] AS name, n, {pct1('n', '(SELECT count(*) FROM s)')} AS percent
FROM n ORDER BY label"""

FIT_SCALER_SQL = "WITH " + CURATED + """,
s AS (
  UNPIVOT (SELECT Hour_of_Day, Speed_Limit_kmh, Weather_Condition, Road_Type, Light_Condition,
                  Number_of_Vehicles, Alcohol_Involved, Seatbelt_Worn, Road_Surface FROM labelled)
  ON COLUMNS(*) INTO NAME feature VALUE value
),
o AS (SELECT * FROM (VALUES ('Hour_of_Day', 0), ('Speed_Limit_kmh', 1), ('Weather_Condition', 2), ('Road_Type', 3),
  ('Light_Condition', 4), ('Number_of_Vehicles', 5), ('Alcohol_Involved', 6), ('Seatbelt_Worn', 7),
  ('Road_Surface', 8)) o(feature, position))
SELECT o.position::INT AS position, feature, avg(value) AS mean,
  CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale, count(*) AS n
FROM s JOIN o USING (feature) GROUP BY ALL"""

BALANCED_WEIGHTS_SQL = "WITH " + CURATED + """,
c AS (SELECT Accident_Severity AS label, count(*) AS n_class FROM labelled GROUP BY ALL)
SELECT label, n_class, (SELECT sum(n_class) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * n_class) AS weight FROM c"""

DEDUPE_SCORE_REQUESTS_SQL = "SELECT DISTINCT * FROM score_requests"

CONFUSION_MATRIX_SQL = "WITH " + LABELLED_LOG + """,
g AS (SELECT DISTINCT model, eval_set FROM lab),
cells AS (SELECT model, eval_set, a.range::INT AS actual, p.range::INT AS predicted FROM g, range(3) a, range(3) p)
SELECT c.model, c.eval_set, c.actual, c.predicted, count(lab.log_id) AS n
FROM cells c LEFT JOIN lab ON lab.model = c.model AND lab.eval_set = c.eval_set
  AND lab.label = c.actual AND lab.predicted = c.predicted
GROUP BY ALL"""

CONFUSION_MATRIX_WIDE_SQL = "WITH m AS (" + CONFUSION_MATRIX_SQL + """)
SELECT model, eval_set, actual,
  sum(n) FILTER (WHERE predicted = 0)::BIGINT AS pred_0,
  sum(n) FILTER (WHERE predicted = 1)::BIGINT AS pred_1,
  sum(n) FILTER (WHERE predicted = 2)::BIGINT AS pred_2,
  sum(n)::BIGINT AS support
FROM m GROUP BY ALL"""

ACCURACY_BY_MODEL_SQL = "WITH " + LABELLED_LOG + """
SELECT model, eval_set, count(*) AS n, count(*) FILTER (WHERE predicted = label) AS correct,
  (count(*) FILTER (WHERE predicted = label))::DOUBLE / count(*) AS accuracy
FROM lab GROUP BY ALL"""

PER_CLASS = LABELLED_LOG + """,
cls AS (SELECT model, eval_set, label AS c FROM lab UNION SELECT model, eval_set, predicted FROM lab),
pc AS (
  SELECT cls.model, cls.eval_set, cls.c AS label,
    count(*) FILTER (WHERE lab.label = cls.c AND lab.predicted = cls.c) AS tp,
    count(*) FILTER (WHERE lab.label = cls.c) AS support,
    count(*) FILTER (WHERE lab.predicted = cls.c) AS predicted_n
  FROM cls JOIN lab ON lab.model = cls.model AND lab.eval_set = cls.eval_set
  GROUP BY ALL
),
scores AS (
  SELECT model, eval_set, label,
    CASE WHEN predicted_n = 0 THEN 0.0 ELSE tp::DOUBLE / predicted_n END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp::DOUBLE / support END AS recall,
    CASE WHEN support + predicted_n = 0 THEN 0.0 ELSE 2.0 * tp / (support + predicted_n) END AS f1,
    support, predicted_n
  FROM pc
)"""

PER_CLASS_SCORES_SQL = "WITH " + PER_CLASS + " SELECT * FROM scores"

WEIGHTED_SCORES_SQL = "WITH " + PER_CLASS + """
SELECT model, eval_set, sum(precision * support) / sum(support) AS precision,
  sum(recall * support) / sum(support) AS recall, sum(f1 * support) / sum(support) AS f1
FROM scores GROUP BY ALL"""

CLASSIFICATION_REPORT_SQL = "WITH " + PER_CLASS + """,
h AS (SELECT * FROM scores WHERE eval_set = 'holdout'),
a AS (SELECT model, count(*) AS total, (count(*) FILTER (WHERE predicted = label))::DOUBLE / count(*) AS acc
      FROM lab WHERE eval_set = 'holdout' GROUP BY model),
rows AS (
  SELECT model, coalesce(['Slight', 'Serious', 'Fatal'][label + 1], label::VARCHAR) AS row_name,
    precision, recall, f1, support FROM h
  UNION ALL SELECT model, 'accuracy', NULL, NULL, acc, total FROM a
  UNION ALL SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), any_value(total)
    FROM h JOIN a USING (model) GROUP BY model
  UNION ALL SELECT model, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), any_value(total) FROM h JOIN a USING (model) GROUP BY model
)
SELECT model, row_name, round(precision, 2) AS precision, round(recall, 2) AS recall, round(f1, 2) AS f1,
  support::BIGINT AS support FROM rows"""

CV_ACCURACY_SQL = "WITH " + LABELLED_LOG + """,
f AS (SELECT model, fold, (count(*) FILTER (WHERE predicted = label))::DOUBLE / count(*) AS acc
      FROM lab WHERE eval_set = 'cv' AND fold BETWEEN 1 AND 5 GROUP BY ALL)
SELECT model, count(*)::INT AS folds, list(acc ORDER BY fold) AS fold_accuracies, avg(acc) AS cv_accuracy
FROM f GROUP BY model"""

COMPARE_MODELS_SQL = "WITH " + PER_CLASS + """,
w AS (SELECT model, sum(precision * support) / sum(support) AS precision, sum(recall * support) / sum(support) AS recall,
        sum(f1 * support) / sum(support) AS f1 FROM scores WHERE eval_set = 'holdout' GROUP BY model),
a AS (SELECT model, count(*) AS n, count(*) FILTER (WHERE predicted = label) AS correct
      FROM lab WHERE eval_set = 'holdout' GROUP BY model),
f AS (SELECT model, fold, (count(*) FILTER (WHERE predicted = label))::DOUBLE / count(*) AS acc
      FROM lab WHERE eval_set = 'cv' AND fold BETWEEN 1 AND 5 GROUP BY ALL),
cv AS (SELECT model, avg(acc) AS cv_accuracy FROM f GROUP BY model)
SELECT a.model, CASE a.model WHEN 'rf' THEN 'Random Forest' WHEN 'svm' THEN 'SVM (RBF)' WHEN 'nn' THEN 'Neural Network'
    ELSE a.model END AS model_name,
  ((20000 * correct + n) // (2 * n))::DOUBLE / 10000 AS accuracy, round(cv.cv_accuracy, 4) AS cv_accuracy,
  round(w.f1, 4) AS f1, round(w.precision, 4) AS precision, round(w.recall, 4) AS recall
FROM a LEFT JOIN w USING (model) LEFT JOIN cv USING (model)"""

COMPARE_MODELS_LONG_SQL = "WITH m AS (" + COMPARE_MODELS_SQL + """),
l AS (
  SELECT model, model_name, 'Test Accuracy %' AS metric, accuracy AS v FROM m
  UNION ALL SELECT model, model_name, 'Weighted F1 %', f1 FROM m
  UNION ALL SELECT model, model_name, '5-Fold CV Acc %', cv_accuracy FROM m
)
SELECT model, model_name, metric, round(v::DECIMAL(30, 12) * 100, 1)::DOUBLE AS percent FROM l"""

PREDICTED_CLASS_DISTRIBUTION_SQL = f"""
WITH g AS (SELECT model, eval_set, count(*) AS total FROM prediction_log GROUP BY ALL),
v AS (SELECT model, eval_set, range::INT AS predicted FROM g, range(3)
      UNION SELECT DISTINCT model, eval_set, predicted FROM prediction_log),
n AS (SELECT v.model, v.eval_set, v.predicted, count(p.log_id) AS n
      FROM v LEFT JOIN prediction_log p ON p.model = v.model AND p.eval_set = v.eval_set AND p.predicted = v.predicted
      GROUP BY ALL)
SELECT n.model, n.eval_set, n.predicted, n.n, {pct1('n.n', 'g.total')} AS percent
FROM n JOIN g USING (model, eval_set)"""

VOTE_PROBABILITY_DISAGREEMENT_SQL = """
WITH p AS (
  SELECT log_id, model, predicted, probabilities[1] AS p0, probabilities[2] AS p1, probabilities[3] AS p2
  FROM prediction_log
  WHERE len(probabilities) = 3 AND list_count(probabilities) = 3
),
t AS (SELECT *, CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END AS top_class FROM p)
SELECT log_id, model, predicted, top_class, greatest(p0, p1, p2) / (p0 + p1 + p2) AS top_probability
FROM t WHERE predicted <> top_class"""

VALIDATE_PREDICTION_LOG_SQL = """
WITH k AS (SELECT DISTINCT accident_id FROM accident_reports),
p AS (
  SELECT l.*, k.accident_id IS NULL AS unknown,
    coalesce(len(probabilities), -1) AS size, list_count(probabilities) < len(probabilities) AS has_null,
    list_sum(probabilities) AS total
  FROM prediction_log l LEFT JOIN k USING (accident_id)
),
r AS (
  SELECT log_id, list_filter([
    CASE WHEN model IS NULL OR model NOT IN ('rf', 'svm', 'nn') THEN 'model' END,
    CASE WHEN predicted IS NULL OR predicted NOT BETWEEN 0 AND 2 THEN 'predicted' END,
    CASE WHEN size <> 3 THEN 'length' END,
    CASE WHEN coalesce(has_null, false) THEN 'null_probability' END,
    CASE WHEN coalesce(len(list_filter(probabilities, lambda x: x < 0 OR x > 1)) > 0, false) THEN 'range' END,
    CASE WHEN size = 3 AND NOT coalesce(has_null, false) AND abs(total - 1.0) > 0.001 THEN 'sum' END,
    CASE WHEN (eval_set = 'cv' AND (fold IS NULL OR fold NOT BETWEEN 1 AND 5))
           OR (eval_set = 'holdout' AND fold IS NOT NULL) THEN 'fold' END,
    CASE WHEN eval_set IS NULL OR eval_set NOT IN ('holdout', 'cv') THEN 'eval_set' END,
    CASE WHEN unknown THEN 'accident' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM p
)
SELECT * FROM r WHERE len(problems) > 0"""

FORMAT_RESPONSE_SQL = """
SELECT log_id,
  ['Slight', 'Serious', 'Fatal'][predicted + 1] AS severity, predicted AS severity_index,
  ['#16a34a', '#d97706', '#dc2626'][predicted + 1] AS color,
  CASE model
    WHEN 'rf' THEN {'name': 'Random Forest', 'type': 'Random forest of 200 trees (Spark ML)',
      'key': 'Depth up to 12, classes weighted to equal size',
      'note': 'Reads the feature codes as they are'}
    WHEN 'svm' THEN {'name': 'SVM (RBF Kernel)', 'type': 'Support vector machine on a sampled RBF kernel map',
      'key': 'One linear machine per pair of classes, C = 10, probabilities by fitted sigmoids',
      'note': 'Features are scaled with the training mean and deviation first'}
    ELSE {'name': 'Neural Network (MLP)', 'type': 'Network with hidden layers of 128, 64 and 32 units',
      'key': 'Adam on every partition, states averaged after each epoch, stops early',
      'note': 'Features are scaled with the training mean and deviation first'}
  END AS algo,
  {'Slight': round(probabilities[1]::DECIMAL(30, 12) * 100, 1)::DOUBLE,
   'Serious': round(probabilities[2]::DECIMAL(30, 12) * 100, 1)::DOUBLE,
   'Fatal': round(probabilities[3]::DECIMAL(30, 12) * 100, 1)::DOUBLE} AS probabilities
FROM prediction_log
WHERE model IN ('rf', 'svm', 'nn') AND predicted BETWEEN 0 AND 2 AND len(probabilities) = 3
  AND list_count(probabilities) = 3 AND list_min(probabilities) >= 0 AND list_max(probabilities) <= 1"""

PREDICTION_DRIFT_BY_MONTH_SQL = "WITH " + LABELLED_LOG + """,
g AS (SELECT model, date_trunc('month', scored_at)::DATE AS month, predicted, label FROM lab),
t AS (SELECT model, month, count(*) AS total FROM g GROUP BY ALL),
c AS (SELECT model, month, total, range::INT AS severity_class FROM t, range(3))
SELECT c.model, c.month, c.severity_class,
  count(*) FILTER (WHERE g.predicted = c.severity_class)::DOUBLE / c.total AS predicted_share,
  count(*) FILTER (WHERE g.label = c.severity_class)::DOUBLE / c.total AS label_share,
  (count(*) FILTER (WHERE g.predicted = c.severity_class) - count(*) FILTER (WHERE g.label = c.severity_class))::DOUBLE
    / c.total AS gap
FROM c JOIN g ON g.model = c.model AND g.month = c.month
GROUP BY c.model, c.month, c.severity_class, c.total"""

ACCURACY_BY_FORCE_SQL = "WITH " + LABELLED_LOG + """
SELECT model, force_code, count(*) AS n, count(*) FILTER (WHERE predicted = label) AS correct,
  (count(*) FILTER (WHERE predicted = label))::DOUBLE / count(*) AS accuracy
FROM lab WHERE eval_set = 'holdout' GROUP BY ALL"""

SPLIT_CLASS_COUNTS_SQL = "WITH " + CURATED + """,
c AS (SELECT Accident_Severity AS label, count(*) AS n FROM labelled GROUP BY ALL),
t AS (SELECT sum(n) AS total, (sum(n) * 2 + 9) // 10 AS n_test FROM c),
q AS (SELECT c.label, c.n, (c.n * (t.total - t.n_test)) // t.total AS base,
        (c.n * (t.total - t.n_test)) % t.total AS rem, t.total - t.n_test AS n_train FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS pos,
        n_train - sum(base) OVER () AS leftover FROM q),
s AS (SELECT label, n, base + CASE WHEN pos <= leftover THEN 1 ELSE 0 END AS train FROM r),
rows AS (SELECT 'train' AS split, label, train AS n FROM s UNION ALL SELECT 'test', label, n - train FROM s)
SELECT split, label, n::BIGINT AS n, """ + pct1("n", "sum(n) OVER (PARTITION BY split)") + """ AS percent FROM rows"""


DOMAIN_VALUES = ", ".join(f"('{f}', {v})" for f in FEATURES for v in domain_values(f))

FEATURE_DRIFT_BY_MONTH_SQL = "WITH " + CURATED + f""",
s AS (
  UNPIVOT (SELECT date_trunc('month', occurred_at)::DATE AS month, Accident_Severity IS NOT NULL AS known, {", ".join(FEATURES)}
           FROM curated) ON {", ".join(FEATURES)} INTO NAME feature VALUE value
),
months AS (SELECT date_trunc('month', occurred_at)::DATE AS month, count(*) AS total FROM curated WHERE occurred_at IS NOT NULL GROUP BY 1),
n AS (SELECT month, feature, value, count(*) AS n FROM s GROUP BY ALL),
t AS (SELECT feature, value, count(*) AS n FROM s WHERE known GROUP BY ALL),
r AS (
  SELECT months.month, d.feature, d.value, coalesce(n.n, 0) AS n, coalesce(n.n, 0)::DOUBLE / months.total AS month_share,
    coalesce(t.n, 0)::DOUBLE / nullif((SELECT count(*) FROM labelled), 0) AS training_share, coalesce(t.n, 0) AS seen
  FROM months CROSS JOIN (VALUES {DOMAIN_VALUES}) d(feature, value)
  LEFT JOIN n ON n.month = months.month AND n.feature = d.feature AND n.value = d.value
  LEFT JOIN t ON t.feature = d.feature AND t.value = d.value
)
SELECT month, feature, value, n, month_share, training_share, month_share - training_share AS gap, n > 0 AND seen = 0 AS unseen FROM r"""

PROBABILITY_RELIABILITY_SQL = "WITH " + LABELLED_LOG + """,
ok AS (
  SELECT *, list_sum(probabilities) AS total FROM lab
  WHERE len(probabilities) = 3 AND len(list_filter(probabilities, lambda x: x >= 0 AND isfinite(x))) = 3
),
s AS (SELECT model, label, range::INT AS severity_class, round(probabilities[range + 1] / total, 6) AS p FROM ok, range(3) WHERE total > 0)
SELECT model, severity_class, least(floor(p * 10), 9)::INT AS bin, count(*) AS n, avg(p) AS mean_probability,
  avg((label = severity_class)::INT::DOUBLE) AS observed_share
FROM s GROUP BY ALL"""
