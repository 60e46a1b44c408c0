"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant is a single ``SELECT`` over the source tables registered as views under
their own names (``ontime_reports``, ``weather_observations``, ``weather_stations``,
``prediction_log``). The statements are written the straightforward single-node way
(a band join with ``ROW_NUMBER``, global windows), independent of how the Spark jobs are
planned, so the tests can compare the two.
"""

from __future__ import annotations

from ..schemas import FLIGHTS_RAW, NUMERIC_FEATURES

_FLIGHT_FIELDS = FLIGHTS_RAW.fieldNames()


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _flag(c: str) -> str:
    return f"CASE WHEN {c} = 1.0 THEN true WHEN {c} = 0.0 THEN false END"


def _whole(part: str) -> str:
    return f"CASE WHEN regexp_full_match({part}, '[+-]?[0-9]+') THEN CAST({part} AS DOUBLE) END"


def _round1(x: str) -> str:
    """Round to one decimal by the exact binary value (ties to even), as in the jobs."""
    u = f"(({x}) * 8.0::DOUBLE + ({x}) * 2.0::DOUBLE)"
    e = f"(({x}) * 2.0::DOUBLE - ({u} - ({x}) * 8.0::DOUBLE))"
    half = f"({u} - floor({u}) = 0.5::DOUBLE)"
    return (f"(CASE WHEN {half} AND {e} > 0 THEN ceil({u}) WHEN {half} AND {e} < 0 THEN floor({u}) "
            f"ELSE round_even({u}, 0) END / 10.0::DOUBLE)")


_CONFORMED_FLIGHTS_BODY = f"""
SELECT year, month, day_of_month, day_of_week,
       CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date,
       op_unique_carrier AS carrier_code, op_carrier_fl_num AS flight_number, origin, dest AS destination,
       crs_dep_time AS scheduled_dep_time, dep_time AS actual_dep_time, {_nan_null('dep_delay')} AS dep_delay,
       crs_arr_time AS scheduled_arr_time, arr_time AS actual_arr_time, {_nan_null('arr_delay')} AS arr_delay,
       {_flag('cancelled')} AS cancelled, cancellation_code, {_flag('diverted')} AS diverted,
       {_nan_null('distance')} AS distance, {_nan_null('carrier_delay')} AS carrier_delay,
       {_nan_null('weather_delay')} AS weather_delay, {_nan_null('nas_delay')} AS nas_delay,
       {_nan_null('security_delay')} AS security_delay, {_nan_null('late_aircraft_delay')} AS late_aircraft_delay
FROM ontime_reports"""

CONFORMED_FLIGHTS_SQL = _CONFORMED_FLIGHTS_BODY

FLIGHTS_RAW_ATL_SQL = _CONFORMED_FLIGHTS_BODY + "\nWHERE origin = 'ATL'"

_DECODED_WEATHER = f"""
SELECT o.*,
  CASE WHEN regexp_full_match(o.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
       THEN try_cast(replace(o.date, 'T', ' ') AS TIMESTAMP) END AS report_time,
  {_whole("split_part(o.tmp, ',', 1)")} / 10.0::DOUBLE AS temp_c,
  {_round1(_whole("split_part(o.wnd, ',', 4)") + " * 3.6::DOUBLE")} AS wind_speed_kph,
  {_round1(_whole("split_part(o.vis, ',', 1)") + " / 1000.0::DOUBLE")} AS visibility_km
FROM weather_observations o"""

WEATHER_RAW_MARCH_SQL = f"""
SELECT s.icao_code AS station, d.report_time AS date, d.temp_c, d.wind_speed_kph, d.visibility_km,
       'Clear' AS weather_code
FROM ({_DECODED_WEATHER}) d LEFT JOIN weather_stations s ON d.station = s.station
WHERE d.report_time IS NOT NULL AND month(d.report_time) = 3"""

WEATHER_DECODE_FAILURES_SQL = f"""
SELECT station, count(*) AS reports,
  count(*) FILTER (WHERE report_time IS NULL) AS bad_date,
  count(*) FILTER (WHERE temp_c IS NULL) AS tmp_undecoded,
  count(*) FILTER (WHERE wind_speed_kph IS NULL) AS wnd_undecoded,
  count(*) FILTER (WHERE visibility_km IS NULL) AS vis_undecoded,
  count(*) FILTER (WHERE coalesce(split_part(tmp, ',', 1) = '+9999', false)
                      OR coalesce(split_part(wnd, ',', 4) = '9999', false)
                      OR coalesce(split_part(vis, ',', 1) = '999999', false)) AS missing_code
FROM ({_DECODED_WEATHER}) GROUP BY station"""

_ORDER_ALL = ", ".join(
    ["flight_date NULLS FIRST", "scheduled_dep_time NULLS FIRST"]
    + [f"{c} NULLS FIRST" for c in _FLIGHT_FIELDS if c not in ("flight_date", "scheduled_dep_time")]
)

NUMBER_FLIGHTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER_ALL}) AS BIGINT) AS flight_id, *
FROM ({FLIGHTS_RAW_ATL_SQL}) fr"""

_FEATURE_CTES = f"""
WITH fr AS ({FLIGHTS_RAW_ATL_SQL}),
wr AS ({WEATHER_RAW_MARCH_SQL}),
nf AS (SELECT CAST(row_number() OVER (ORDER BY {_ORDER_ALL}) AS BIGINT) AS flight_id, * FROM fr WHERE origin = 'ATL'),
od AS (SELECT origin, CAST(count(*) FILTER (WHERE diverted) AS DOUBLE) / count(*) AS diversion_rate_origin
       FROM fr GROUP BY origin),
cd AS (SELECT carrier_code, CAST(count(*) FILTER (WHERE diverted) AS DOUBLE) / count(*) AS diversion_rate_carrier
       FROM fr GROUP BY carrier_code),
cand AS (
  SELECT nf.flight_id, abs(hour(w.date) - nf.scheduled_dep_time // 100) AS gap,
         w.date, w.temp_c, w.wind_speed_kph, w.visibility_km, w.weather_code
  FROM nf JOIN wr w
    ON w.station = 'K' || nf.origin AND CAST(w.date AS DATE) = nf.flight_date
   AND abs(hour(w.date) - nf.scheduled_dep_time // 100) <= 1),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY gap, date, temp_c NULLS FIRST,
           wind_speed_kph NULLS FIRST, visibility_km NULLS FIRST, weather_code NULLS FIRST) AS rn
    FROM cand) WHERE rn = 1)"""

_FEATURE_SELECT = """
SELECT nf.flight_id, nf.flight_date, nf.carrier_code, nf.origin, nf.destination,
       CAST(nf.scheduled_dep_time // 100 AS INTEGER) AS dep_hour, nf.day_of_week,
       m.temp_c, m.wind_speed_kph, m.visibility_km, m.weather_code, nf.dep_delay, nf.arr_delay,
       CASE WHEN nf.arr_delay > 15 THEN 1 ELSE 0 END AS delay_flag,
       od.diversion_rate_origin, cd.diversion_rate_carrier"""

FLIGHT_WEATHER_FEATURES_SQL = f"""{_FEATURE_CTES}
{_FEATURE_SELECT}
FROM nf JOIN best m USING (flight_id)
LEFT JOIN od ON nf.origin = od.origin LEFT JOIN cd ON nf.carrier_code = cd.carrier_code"""

FLIGHT_WEATHER_FEATURES_ALL_SQL = f"""{_FEATURE_CTES},
exact AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY date, temp_c NULLS FIRST,
           wind_speed_kph NULLS FIRST, visibility_km NULLS FIRST) AS rn2
    FROM cand WHERE gap = 0) WHERE rn2 = 1),
fallback AS (SELECT flight_id, temp_c, wind_speed_kph, visibility_km, weather_code FROM cand
             WHERE gap = 1 AND flight_id NOT IN (SELECT flight_id FROM exact)),
matched AS (SELECT flight_id, temp_c, wind_speed_kph, visibility_km, weather_code FROM exact
            UNION ALL SELECT * FROM fallback)
SELECT DISTINCT * FROM (
{_FEATURE_SELECT}
FROM nf JOIN matched m USING (flight_id)
LEFT JOIN od ON nf.origin = od.origin LEFT JOIN cd ON nf.carrier_code = cd.carrier_code)"""


def _over_features(body: str) -> str:
    return f"WITH features AS ({FLIGHT_WEATHER_FEATURES_SQL})\n{body}"


FEATURE_KEY_VIOLATIONS_SQL = f"""
SELECT flight_id, count(*) AS row_count FROM ({FLIGHT_WEATHER_FEATURES_ALL_SQL})
GROUP BY flight_id HAVING count(*) > 1 OR flight_id IS NULL"""

WEATHER_MATCH_COUNTS_SQL = f"""{_FEATURE_CTES},
g AS (SELECT flight_id, min(gap) AS gap FROM cand GROUP BY flight_id)
SELECT nf.flight_date, count(*) AS flights,
       count(*) FILTER (WHERE g.gap = 0) AS same_hour,
       count(*) FILTER (WHERE g.gap = 1) AS adjacent_hour,
       count(*) FILTER (WHERE g.gap IS NULL) AS unmatched
FROM nf LEFT JOIN g USING (flight_id) GROUP BY nf.flight_date"""

FLIGHTS_WITHOUT_WEATHER_SQL = f"""{_FEATURE_CTES}
SELECT flight_id, flight_date, scheduled_dep_time, carrier_code, flight_number, destination
FROM nf WHERE flight_id NOT IN (SELECT flight_id FROM cand)"""

EARLIEST_REPORT_PER_STATION_HOUR_SQL = f"""
SELECT station, report_date, report_hour, report_count, date, temp_c, wind_speed_kph, visibility_km FROM (
  SELECT station, CAST(date AS DATE) AS report_date, CAST(hour(date) AS INTEGER) AS report_hour,
         count(*) OVER (PARTITION BY station, CAST(date AS DATE), hour(date)) AS report_count,
         date, temp_c, wind_speed_kph, visibility_km,
         row_number() OVER (PARTITION BY station, CAST(date AS DATE), hour(date)
                            ORDER BY date, temp_c NULLS FIRST, wind_speed_kph NULLS FIRST,
                            visibility_km NULLS FIRST) AS rn
  FROM ({WEATHER_RAW_MARCH_SQL})) WHERE rn = 1"""

DELAY_RATE_BY_DEPARTURE_HOUR_SQL = _over_features("""
SELECT dep_hour, count(*) AS flights, count(*) FILTER (WHERE delay_flag = 1) AS delayed,
       CAST(count(*) FILTER (WHERE delay_flag = 1) AS DOUBLE) / count(*) AS delay_rate
FROM features GROUP BY dep_hour""")


def _diversion_sql(key: str) -> str:
    return f"""
SELECT {key}, count(*) AS flights, count(*) FILTER (WHERE diverted = 1.0) AS diverted_flights,
       CAST(count(*) FILTER (WHERE diverted = 1.0) AS DOUBLE) / count(*) AS diversion_rate
FROM ontime_reports GROUP BY {key}"""


DIVERSION_RATE_BY_ORIGIN_SQL = _diversion_sql("origin")
DIVERSION_RATE_BY_CARRIER_SQL = _diversion_sql("op_unique_carrier")

DISTINCT_FLIGHT_REPORTS_SQL = "SELECT DISTINCT * FROM ontime_reports"

FLIGHT_KEY_VIOLATIONS_SQL = """
WITH k AS (SELECT make_date(year, month, day_of_month) AS flight_date, * FROM ontime_reports),
r AS (SELECT *, count(*) AS n FROM k GROUP BY ALL)
SELECT flight_date, op_unique_carrier, op_carrier_fl_num, origin, CAST(sum(n) AS BIGINT) AS row_count,
       count(*) AS distinct_rows
FROM r GROUP BY flight_date, op_unique_carrier, op_carrier_fl_num, origin
HAVING sum(n) > 1 OR flight_date IS NULL OR op_unique_carrier IS NULL OR op_carrier_fl_num IS NULL OR origin IS NULL"""

DELAY_CAUSE_MINUTES_BY_CARRIER_SQL = f"""
SELECT carrier_code, count(*) AS flights, count(*) FILTER (WHERE arr_delay >= 15) AS delayed_arrivals,
       sum(carrier_delay) AS carrier_minutes, sum(weather_delay) AS weather_minutes, sum(nas_delay) AS nas_minutes,
       sum(security_delay) AS security_minutes, sum(late_aircraft_delay) AS late_aircraft_minutes,
       CASE WHEN coalesce(sum(carrier_delay), 0) + coalesce(sum(weather_delay), 0) + coalesce(sum(nas_delay), 0)
                 + coalesce(sum(security_delay), 0) + coalesce(sum(late_aircraft_delay), 0) > 0
            THEN coalesce(sum(weather_delay), 0) / (coalesce(sum(carrier_delay), 0) + coalesce(sum(weather_delay), 0)
                 + coalesce(sum(nas_delay), 0) + coalesce(sum(security_delay), 0) + coalesce(sum(late_aircraft_delay), 0))
       END AS weather_share
FROM ({CONFORMED_FLIGHTS_SQL}) GROUP BY carrier_code"""

WEATHER_REPORT_COVERAGE_SQL = f"""
SELECT s.icao_code AS station, CAST(d.report_time AS DATE) AS report_date, count(*) AS reports,
       count(DISTINCT hour(d.report_time)) AS hours_with_report, 24 - count(DISTINCT hour(d.report_time)) AS hours_without_report,
       min(d.report_time) AS first_report, max(d.report_time) AS last_report
FROM ({_DECODED_WEATHER}) d LEFT JOIN weather_stations s ON d.station = s.station
WHERE d.report_time IS NOT NULL GROUP BY 1, 2"""

# --- prediction log ---------------------------------------------------------------------

LATEST_PREDICTION_PER_FLIGHT_SQL = """
SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin, prediction_id, prediction, predicted_label,
       predicted_on, model_version FROM (
  SELECT *, row_number() OVER (PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin
                               ORDER BY predicted_on DESC, prediction_id DESC) AS rn
  FROM prediction_log WHERE prediction IS NOT NULL) WHERE rn = 1"""

_SCORED = f"""
WITH latest AS ({LATEST_PREDICTION_PER_FLIGHT_SQL}),
outcomes AS (
  SELECT make_date(year, month, day_of_month) AS fl_date, op_unique_carrier, op_carrier_fl_num, origin,
         min(CASE WHEN arr_delay > 15 AND NOT isnan(arr_delay) THEN 1 ELSE 0 END) AS lo,
         max(CASE WHEN arr_delay > 15 AND NOT isnan(arr_delay) THEN 1 ELSE 0 END) AS hi
  FROM ontime_reports GROUP BY ALL),
scored AS (
  SELECT l.prediction AS score, o.lo AS actual, CASE WHEN l.prediction > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM latest l JOIN outcomes o
    ON l.fl_date = o.fl_date AND l.op_unique_carrier = o.op_unique_carrier
   AND l.op_carrier_fl_num = o.op_carrier_fl_num AND l.origin = o.origin
  WHERE o.lo = o.hi)"""

PREDICTION_CONFUSION_MATRIX_SQL = f"""{_SCORED}
SELECT a.actual, p.predicted, count(s.actual) AS flights
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN scored s ON s.actual = a.actual AND s.predicted = p.predicted
GROUP BY a.actual, p.predicted"""

PREDICTION_CLASSIFICATION_REPORT_SQL = f"""{_SCORED},
c AS (SELECT count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn,
             count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
             count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp FROM scored),
m AS (SELECT *,
        coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS p1, coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS r1,
        coalesce(tn / nullif(CAST(tn + fn AS DOUBLE), 0), 0) AS p0, coalesce(tn / nullif(CAST(tn + fp AS DOUBLE), 0), 0) AS r0
      FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
             tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tn + tp) / nullif(CAST(n AS DOUBLE), 0), 0), n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(CAST(n AS DOUBLE), 0), 0),
                 coalesce((r0 * s0 + r1 * s1) / nullif(CAST(n AS DOUBLE), 0), 0),
                 coalesce((f0 * s0 + f1 * s1) / nullif(CAST(n AS DOUBLE), 0), 0), n FROM f"""

PREDICTION_ROC_AUC_SQL = f"""{_SCORED},
g AS (SELECT score, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg
      FROM scored GROUP BY score),
c AS (SELECT *, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM g)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (coalesce(below, 0) + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM c"""

PREDICTION_ROC_CURVE_SQL = f"""{_SCORED},
g AS (SELECT score, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg
      FROM scored GROUP BY score),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM g),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn FROM g)
SELECT NULL::DOUBLE AS threshold, CASE WHEN n > 0 THEN 0.0 END AS fpr, CASE WHEN p > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT score, CASE WHEN n > 0 THEN cn / CAST(n AS DOUBLE) END, CASE WHEN p > 0 THEN cp / CAST(p AS DOUBLE) END
FROM c, t"""

AUC_BY_MODEL_VERSION_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version, fl_date, op_unique_carrier, op_carrier_fl_num, origin
                                 ORDER BY predicted_on DESC, prediction_id DESC) AS rn
    FROM prediction_log WHERE prediction IS NOT NULL) WHERE rn = 1),
outcomes AS (
  SELECT make_date(year, month, day_of_month) AS fl_date, op_unique_carrier, op_carrier_fl_num, origin,
         min(CASE WHEN arr_delay > 15 AND NOT isnan(arr_delay) THEN 1 ELSE 0 END) AS lo,
         max(CASE WHEN arr_delay > 15 AND NOT isnan(arr_delay) THEN 1 ELSE 0 END) AS hi
  FROM ontime_reports GROUP BY ALL),
scored AS (
  SELECT l.model_version, l.prediction AS score, o.lo AS actual
  FROM latest l JOIN outcomes o
    ON l.fl_date = o.fl_date AND l.op_unique_carrier = o.op_unique_carrier
   AND l.op_carrier_fl_num = o.op_carrier_fl_num AND l.origin = o.origin
  WHERE o.lo = o.hi),
g AS (SELECT model_version, score, count(*) FILTER (WHERE actual = 1) AS pos,
             count(*) FILTER (WHERE actual = 0) AS neg FROM scored GROUP BY ALL),
c AS (SELECT *, sum(neg) OVER (PARTITION BY model_version ORDER BY score
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM g)
SELECT model_version, CAST(sum(pos) + sum(neg) AS BIGINT) AS flights, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (coalesce(below, 0) + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM c GROUP BY model_version"""

# --- profiles of the feature table -------------------------------------------------------

_FEATURE_COLS = [
    ("flight_id", "bigint"), ("flight_date", "date"), ("carrier_code", "string"), ("origin", "string"),
    ("destination", "string"), ("dep_hour", "int"), ("day_of_week", "int"), ("temp_c", "double"),
    ("wind_speed_kph", "double"), ("visibility_km", "double"), ("weather_code", "string"),
    ("dep_delay", "double"), ("arr_delay", "double"), ("delay_flag", "int"),
    ("diversion_rate_origin", "double"), ("diversion_rate_carrier", "double"),
]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


FEATURE_TABLE_INFO_SQL = _over_features(_union([
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, count(*) AS row_count, "
    f"16 AS column_count FROM features" for c, t in _FEATURE_COLS
]))

FEATURE_NULL_PROFILE_SQL = _over_features("SELECT * FROM (" + _union([
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, "
    f"100.0 * (count(*) - count({c})) / count(*) AS null_percent FROM features" for c, _ in _FEATURE_COLS
]) + ") WHERE null_count > 0")

_ANY_NULL = " OR ".join(f"{c} IS NULL" for c, _ in _FEATURE_COLS)

FEATURES_WITH_MISSING_VALUES_SQL = _over_features(f"SELECT * FROM features WHERE {_ANY_NULL}")

LABEL_MIX_WHERE_NULL_SQL = _over_features(f"""
SELECT delay_flag, count(*) AS flights, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM features WHERE {_ANY_NULL} GROUP BY delay_flag""")

DESTINATION_VALUE_COUNTS_SQL = _over_features("""
SELECT destination, count(*) AS flights, count(*) / sum(count(*)) OVER () AS share
FROM features WHERE destination IS NOT NULL GROUP BY destination""")

FEATURE_DISTINCT_COUNTS_SQL = _over_features(_union([
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM features" for c, _ in _FEATURE_COLS
]))

CARRIER_DELAY_CROSSTAB_SQL = _over_features("""
SELECT carrier_code, count(*) FILTER (WHERE delay_flag = 0) AS on_time, count(*) FILTER (WHERE delay_flag = 1) AS delayed
FROM features WHERE carrier_code IS NOT NULL GROUP BY carrier_code""")

DEP_HOUR_DELAY_CROSSTAB_SQL = _over_features("""
SELECT dep_hour, count(*) FILTER (WHERE delay_flag = 0) AS on_time, count(*) FILTER (WHERE delay_flag = 1) AS delayed
FROM features WHERE dep_hour IS NOT NULL GROUP BY dep_hour""")

FIRST_FEATURE_ROWS_SQL = _over_features("SELECT * FROM features ORDER BY flight_id LIMIT 5")

LARGEST_ARRIVAL_DELAYS_SQL = _over_features("""
SELECT CAST(row_number() OVER (ORDER BY abs(arr_delay) DESC, flight_id) AS INTEGER) AS rank,
       flight_id, arr_delay, abs(arr_delay) AS magnitude
FROM features WHERE arr_delay IS NOT NULL ORDER BY abs(arr_delay) DESC, flight_id LIMIT 20""")


def _mode(c: str) -> str:
    return (f"(SELECT v FROM (SELECT CAST({c} AS DOUBLE) AS v, count(*) AS k FROM features "
            f"WHERE {c} IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1)")


FEATURE_BASIC_STATS_SQL = _over_features(_union([
    f"SELECT '{c}' AS column_name, avg(CAST({c} AS DOUBLE)) AS mean, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median, "
    f"{_mode(c)} AS mode, min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max FROM features"
    for c in NUMERIC_FEATURES
]))

FEATURE_DESCRIBE_SQL = _over_features(_union([
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS std, min(CAST({c} AS DOUBLE)) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, max(CAST({c} AS DOUBLE)) AS max FROM features"
    for c in NUMERIC_FEATURES
]))


def _box(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return f"""SELECT '{c}' AS column_name, q1, med AS median, q3, q3 - q1 AS iqr,
  q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
  (SELECT count(*) FROM features WHERE {x} < q1 - 1.5 * (q3 - q1) OR {x} > q3 + 1.5 * (q3 - q1)) AS outliers,
  least(q1, (SELECT min({x}) FROM features WHERE {x} >= q1 - 1.5 * (q3 - q1))) AS lower_whisker,
  greatest(q3, (SELECT max({x}) FROM features WHERE {x} <= q3 + 1.5 * (q3 - q1))) AS upper_whisker
FROM (SELECT quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.5) AS med, quantile_cont({x}, 0.75) AS q3
      FROM features) WHERE q1 IS NOT NULL"""


FEATURE_BOX_STATS_SQL = _over_features(_union([_box(c) for c in NUMERIC_FEATURES]))


def _hist(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return f"""SELECT '{c}' AS column_name, CAST(b.i AS INTEGER) AS bin, lo + b.i * w AS lower, lo + (b.i + 1) * w AS upper,
  (SELECT count(*) FROM features WHERE {x} >= lo + b.i * w AND (b.i = 9 OR {x} < lo + (b.i + 1) * w)) AS count
FROM (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             (CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) / 10 AS w
      FROM (SELECT min({x}) AS mn, max({x}) AS mx FROM features) WHERE mn IS NOT NULL) r,
     range(10) b(i)"""


FEATURE_HISTOGRAMS_SQL = _over_features(_union([_hist(c) for c in NUMERIC_FEATURES]))


def _corr(a: str, b: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    varies = (f"min({x}) FILTER (WHERE {both}) < max({x}) FILTER (WHERE {both}) AND "
              f"min({y}) FILTER (WHERE {both}) < max({y}) FILTER (WHERE {both})")
    if a == b:
        value = f"CASE WHEN {varies} THEN 1.0 END"
    else:
        value = (f"CASE WHEN {varies} THEN greatest(-1.0, least(1.0, "
                 f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")
    return f"SELECT '{a}' AS column_a, '{b}' AS column_b, {value} AS correlation FROM features"


FEATURE_CORRELATIONS_SQL = _over_features(_union([_corr(a, b) for a in NUMERIC_FEATURES for b in NUMERIC_FEATURES]))

FEATURE_OUTLIER_ROWS_SQL = _over_features(
    "SELECT * FROM (SELECT flight_id, "
    + ", ".join(
        f"CASE WHEN CAST({c} AS DOUBLE) < (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.25) - 1.5 * "
        f"(quantile_cont(CAST({c} AS DOUBLE), 0.75) - quantile_cont(CAST({c} AS DOUBLE), 0.25)) FROM features) "
        f"OR CAST({c} AS DOUBLE) > (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.75) + 1.5 * "
        f"(quantile_cont(CAST({c} AS DOUBLE), 0.75) - quantile_cont(CAST({c} AS DOUBLE), 0.25)) FROM features) "
        f"THEN CAST({c} AS DOUBLE) END AS {c}"
        for c in NUMERIC_FEATURES
    )
    + " FROM features) WHERE " + " OR ".join(f"{c} IS NOT NULL" for c in NUMERIC_FEATURES)
)
