"""Reference SQL for batch jobs whose result can be stated exactly.

Each constant is a standalone query over the stored tables registered as
views under their own names (run in DuckDB by the tests).  They restate the
definitions plainly, without the chunking the Spark jobs use, so a match
checks the distributed plan against the definition.
"""

# Distinct readings with NaN and infinite values as NULL.
_CLEAN = """
clean AS (
  SELECT DISTINCT reading_id, station_id, site_id, ts,
    CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
    CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
    CASE WHEN isfinite(gas) THEN gas END AS gas
  FROM readings
),
long AS (
  SELECT reading_id, station_id, site_id, ts, 'temperature' AS sensor, 0 AS sensor_pos, temperature AS value FROM clean
  UNION ALL SELECT reading_id, station_id, site_id, ts, 'humidity', 1, humidity FROM clean
  UNION ALL SELECT reading_id, station_id, site_id, ts, 'gas', 2, gas FROM clean
)"""


def _violations(profile: str) -> str:
    return f"""
rules AS (
  SELECT sensor,
    CASE WHEN NOT isnan(min_value) THEN min_value END AS min_value,
    CASE WHEN NOT isnan(max_value) THEN max_value END AS max_value, min_text, max_text
  FROM threshold_rules WHERE profile = '{profile}'
),
violations AS (
  SELECT l.*, 'max' AS bound, '> ' || r.max_text AS threshold, 'Maximum Exceeded' AS type, r.max_text AS limit_text
  FROM long l JOIN rules r USING (sensor) WHERE l.value > r.max_value
  UNION ALL
  SELECT l.*, 'min', '< ' || r.min_text, 'Minimum Exceeded', r.min_text
  FROM long l JOIN rules r USING (sensor) WHERE l.value < r.min_value
)"""


THRESHOLD_VIOLATIONS_SQL = f"""
WITH {_CLEAN}, {_violations('batch')}
SELECT reading_id, station_id, ts, sensor, value, threshold, type FROM violations
"""

VIOLATION_PROFILE_SQL = f"""
WITH {_CLEAN}, {_violations('live')},
stations AS (SELECT DISTINCT station_id FROM readings)
SELECT s.station_id, r.sensor,
  (SELECT min(value) FROM long l WHERE l.station_id = s.station_id AND l.sensor = r.sensor) AS observed_min,
  (SELECT max(value) FROM long l WHERE l.station_id = s.station_id AND l.sensor = r.sensor) AS observed_max,
  (SELECT count(*) FROM violations v WHERE v.station_id = s.station_id AND v.sensor = r.sensor AND v.bound = 'max') AS n_above,
  (SELECT count(*) FROM violations v WHERE v.station_id = s.station_id AND v.sensor = r.sensor AND v.bound = 'min') AS n_below
FROM stations s CROSS JOIN rules r
"""

# Stand-in alerts: every live violation, numbered per station.
_STANDINS = f"""{_CLEAN}, {_violations('live')},
alerts AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts, reading_id, sensor_pos) AS alert_number,
    'A' || lpad(CAST(row_number() OVER (PARTITION BY station_id ORDER BY ts, reading_id, sensor_pos) AS VARCHAR), 3, '0') AS alert_id0
  FROM violations
),
standins AS (
  SELECT *, CASE WHEN alert_number >= 1000 THEN 'A' || CAST(alert_number AS VARCHAR) ELSE alert_id0 END AS alert_id,
    'High' AS severity, 'Environment Monitor' AS location
  FROM alerts
),
kept AS (
  SELECT * FROM standins
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, alert_number DESC) <= 100
),
acts AS (SELECT * FROM alert_actions WHERE action IN ('acknowledge', 'delete')),
first_delete AS (
  SELECT station_id, alert_id, min((acted_at, action_id)) AS fd FROM acts WHERE action = 'delete' GROUP BY ALL
),
acked AS (SELECT DISTINCT station_id, alert_id FROM acts WHERE action = 'acknowledge'),
inbox AS (
  SELECT k.*, (a.alert_id IS NOT NULL) AS acknowledged
  FROM kept k
  LEFT JOIN first_delete d USING (station_id, alert_id)
  LEFT JOIN acked a USING (station_id, alert_id)
  WHERE d.fd IS NULL
)"""

RANK_ALERTS_SQL = f"""
WITH {_STANDINS}
SELECT station_id, alert_id, ts, severity,
  CAST(row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, alert_number DESC) AS INTEGER) AS rank
FROM standins
"""

ALERT_INBOX_SQL = f"""
WITH {_STANDINS}
SELECT station_id, alert_id, ts, severity, acknowledged FROM inbox
"""

ALERT_ACTION_STATUS_SQL = f"""
WITH {_STANDINS}
SELECT a.action_id, a.station_id, a.alert_id, a.action,
  CASE WHEN k.alert_id IS NOT NULL AND (d.fd IS NULL OR (a.acted_at, a.action_id) <= d.fd)
       THEN 'success' ELSE 'Alert not found' END AS status
FROM acts a
LEFT JOIN (SELECT station_id, alert_id FROM kept) k USING (station_id, alert_id)
LEFT JOIN first_delete d USING (station_id, alert_id)
"""

TOP_OPEN_ALERTS_SQL = f"""
WITH {_STANDINS}
SELECT station_id, CAST(position AS INTEGER) AS position, alert_id, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, alert_number DESC) AS position
  FROM inbox WHERE NOT acknowledged
) WHERE position <= 3
"""

ALERT_COUNTS_SQL = f"""
WITH {_STANDINS}
SELECT s.station_id, count(i.alert_id) AS n_total,
  count(i.alert_id) FILTER (WHERE NOT i.acknowledged) AS n_open,
  count(i.alert_id) FILTER (WHERE i.acknowledged) AS n_acknowledged
FROM (SELECT DISTINCT station_id FROM standins) s LEFT JOIN inbox i USING (station_id)
GROUP BY s.station_id
"""

FILTER_ALERTS_SQL = f"""
WITH {_STANDINS}
SELECT s.station_id, s.alert_id, s.ts, s.severity, s.location
FROM standins s LEFT JOIN (SELECT DISTINCT station_id, alert_id FROM alert_actions WHERE action = 'acknowledge') a
  USING (station_id, alert_id)
WHERE a.alert_id IS NULL AND CAST(s.ts AS DATE) = DATE '2025-01-14' AND s.severity = 'High'
"""

ALERT_LOCATIONS_SQL = f"""
WITH {_STANDINS}
SELECT location, count(*) AS n_alerts FROM standins WHERE location IS NOT NULL AND location <> '' GROUP BY location
"""

ALERTS_BY_DAY_SQL = f"""
WITH {_STANDINS}
SELECT station_id, day, n_alerts,
  CAST(row_number() OVER (PARTITION BY station_id ORDER BY day DESC) AS INTEGER) AS day_order,
  strftime(day, '%A, %B ') || CAST(day_of_month AS VARCHAR) || strftime(day, ', %Y') AS heading
FROM (SELECT station_id, CAST(ts AS DATE) AS day, dayofmonth(ts) AS day_of_month, count(*) AS n_alerts
      FROM standins GROUP BY ALL)
"""

# Series definitions over distinct readings ordered by (ts, reading_id).
_ORDERED = f"""{_CLEAN},
w AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts, reading_id) AS rn FROM clean)"""

FORWARD_FILL_SQL = f"""
WITH {_ORDERED}
SELECT reading_id, station_id, ts,
  coalesce(last_value(temperature IGNORE NULLS) OVER o, 0.0) AS temperature,
  coalesce(last_value(humidity IGNORE NULLS) OVER o, 0.0) AS humidity,
  coalesce(last_value(gas IGNORE NULLS) OVER o, 0.0) AS gas
FROM w WINDOW o AS (PARTITION BY station_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FILL_GAPS_SQL = f"""
WITH {_ORDERED}
SELECT reading_id, station_id, ts,
  coalesce(last_value(temperature IGNORE NULLS) OVER o, first_value(temperature IGNORE NULLS) OVER f, 0.0) AS temperature,
  coalesce(last_value(humidity IGNORE NULLS) OVER o, first_value(humidity IGNORE NULLS) OVER f, 0.0) AS humidity,
  coalesce(last_value(gas IGNORE NULLS) OVER o, first_value(gas IGNORE NULLS) OVER f, 0.0) AS gas
FROM w WINDOW o AS (PARTITION BY station_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  f AS (PARTITION BY station_id ORDER BY rn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

_LONG_ORDERED = f"""{_ORDERED},
lw AS (
  SELECT reading_id, station_id, rn, 'temperature' AS sensor, temperature AS value FROM w
  UNION ALL SELECT reading_id, station_id, rn, 'humidity', humidity FROM w
  UNION ALL SELECT reading_id, station_id, rn, 'gas', gas FROM w
)"""

MOVING_AVERAGES_SQL = f"""
WITH {_LONG_ORDERED}
SELECT reading_id, station_id, sensor, s AS mavg_short, l AS mavg_long, s - l AS trend_diff FROM (
  SELECT *, avg(value) OVER (PARTITION BY station_id, sensor ORDER BY rn ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s,
    avg(value) OVER (PARTITION BY station_id, sensor ORDER BY rn ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS l
  FROM lw)
"""

RATE_OF_CHANGE_SQL = f"""
WITH {_LONG_ORDERED}
SELECT reading_id, station_id, sensor,
  coalesce(value - lag(value) OVER (PARTITION BY station_id, sensor ORDER BY rn), 0.0) AS roc
FROM lw
"""

PERCENT_CHANGE_SQL = f"""
WITH {_LONG_ORDERED},
p AS (
  SELECT *, last_value(CASE WHEN value <> 0 THEN value END IGNORE NULLS)
    OVER (PARTITION BY station_id, sensor ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM lw
)
SELECT reading_id, station_id, sensor,
  coalesce(p / lag(p) OVER (PARTITION BY station_id, sensor ORDER BY rn) - 1, 0.0) * 1.0 AS roc_pct
FROM p
"""

ROLLING_STD_SQL = f"""
WITH {_LONG_ORDERED}
SELECT reading_id, station_id, sensor,
  coalesce(stddev_samp(value) OVER (PARTITION BY station_id, sensor ORDER BY rn ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 0.0) AS rstd_short
FROM lw
"""

BASELINE_STATS_SQL = f"""
WITH {_ORDERED},
l AS (
  SELECT station_id, rn, 'temperature' AS sensor, temperature AS value FROM w
  UNION ALL SELECT station_id, rn, 'humidity', humidity FROM w
  UNION ALL SELECT station_id, rn, 'gas', gas FROM w
)
SELECT station_id, sensor, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max
FROM l WHERE rn <= 50 GROUP BY station_id, sensor
"""

BASELINE_ZSCORE_SQL = f"""
WITH {_CLEAN}, b AS (SELECT * FROM model_baselines WHERE model_version = '2025.01-a')
SELECT l.reading_id, l.station_id, l.sensor, l.value, l.value - b.mean AS baseline_dev,
  CASE WHEN b.std > 0 THEN (l.value - b.mean) / b.std ELSE 0.0 END AS zscore
FROM long l JOIN b USING (sensor)
"""

SERIES_EXTENT_SQL = """
SELECT station_id, count(DISTINCT reading_id) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span_seconds
FROM readings GROUP BY station_id
"""

DAILY_MEANS_SQL = f"""
WITH {_CLEAN}
SELECT station_id, sensor, CAST(ts AS DATE) AS day, avg(value) AS mean, count(value) AS n_values
FROM long WHERE value IS NOT NULL GROUP BY ALL
"""

DAILY_TRENDS_SQL = f"""
WITH {_CLEAN},
ok AS (SELECT station_id FROM readings GROUP BY station_id HAVING epoch_us(max(ts)) - epoch_us(min(ts)) >= CAST(129600000000 AS BIGINT)),
d AS (
  SELECT station_id, sensor, CAST(ts AS DATE) AS day, avg(value) AS mean
  FROM long WHERE value IS NOT NULL AND station_id IN (SELECT station_id FROM ok) GROUP BY ALL
),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY station_id, sensor ORDER BY day) - 1 AS DOUBLE) AS x FROM d),
f AS (
  SELECT station_id, sensor, regr_slope(mean, x) AS slope_per_day, regr_intercept(mean, x) AS intercept,
    CASE WHEN max(mean) - min(mean) <= 1e-12 * max(abs(mean)) THEN 0.0 ELSE regr_r2(mean, x) END AS r_squared, count(*) AS data_points
  FROM n GROUP BY ALL HAVING count(*) >= 2
)
SELECT *, CASE WHEN slope_per_day > 0.01 THEN 'increasing' WHEN slope_per_day < -0.01 THEN 'decreasing' ELSE 'stable' END AS direction,
  CASE WHEN abs(slope_per_day) > 0.05 AND r_squared > 0.1 THEN 'notable' ELSE 'minimal' END AS strength
FROM f
"""

SENSOR_CORRELATION_SQL = f"""
WITH {_CLEAN},
pairs AS (
  SELECT station_id, 'temperature' AS sensor_a, 'humidity' AS sensor_b, temperature AS a, humidity AS b FROM clean
  UNION ALL SELECT station_id, 'temperature', 'gas', temperature, gas FROM clean
  UNION ALL SELECT station_id, 'humidity', 'gas', humidity, gas FROM clean
)
SELECT station_id, sensor_a, sensor_b, regr_count(b, a) AS n_pairs,
  CASE WHEN regr_count(b, a) >= 2 AND regr_sxx(b, a) > 0 AND regr_syy(b, a) > 0
       THEN regr_sxy(b, a) / sqrt(regr_sxx(b, a) * regr_syy(b, a)) END AS correlation
FROM pairs GROUP BY ALL
"""

LATEST_READINGS_SQL = f"""
WITH {_CLEAN}
SELECT station_id, sensor, value, ts, reading_id, strftime(ts, '%Y/%m/%d %H:%M:%S') AS last_updated
FROM long WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, sensor ORDER BY ts DESC, reading_id DESC) = 1
"""

RECENT_BUFFER_SQL = f"""
WITH {_CLEAN}
SELECT station_id, CAST(recency AS INTEGER) AS recency, reading_id, ts, temperature, humidity, gas FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, reading_id DESC) AS recency FROM clean
) WHERE recency <= 50
"""

DOWNSAMPLE_SQL = f"""
WITH {_CLEAN},
n AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts, reading_id) - 1 AS position,
       count(*) OVER (PARTITION BY station_id) AS total FROM clean),
s AS (SELECT *, CASE WHEN total > 1000 THEN total // 1000 ELSE 1 END AS stride FROM n)
SELECT station_id, position, reading_id, ts FROM s WHERE position % stride = 0 AND position // stride < 1000
"""

_INCIDENTS = """
inc AS (SELECT * FROM incidents WHERE occurred_at IS NOT NULL),
typed AS (
  SELECT *, CASE lower(trim(type))
    WHEN 'gas leak' THEN 'Gas Leak' WHEN 'overheat' THEN 'Overheat' WHEN 'maintenance' THEN 'Maintenance'
    WHEN 'system test' THEN 'System Test' WHEN 'high co2 spike' THEN 'High CO2 Spike' ELSE 'unknown' END AS incident_type
  FROM inc
)"""

INCIDENT_LABELS_SQL = f"""
WITH {_CLEAN}, {_INCIDENTS}
SELECT c.reading_id, c.station_id, c.ts,
  CASE WHEN EXISTS (SELECT 1 FROM inc i WHERE i.site_id = c.site_id
        AND i.occurred_at - INTERVAL 1 HOUR <= c.ts AND c.ts < i.occurred_at) THEN 1 ELSE 0 END AS label
FROM clean c
"""

_PAIRS = f"""{_CLEAN}, {_INCIDENTS},
pairs AS (
  SELECT t.incident_id, t.incident_type, c.*
  FROM typed t JOIN clean c ON c.site_id = t.site_id
   AND c.ts >= t.occurred_at - INTERVAL 1 HOUR AND c.ts <= t.occurred_at - INTERVAL 1 SECOND
)"""

PRE_INCIDENT_READINGS_SQL = f"""
WITH {_PAIRS}
SELECT incident_id, reading_id, station_id, ts, temperature, humidity, gas FROM pairs
"""

INCIDENT_CONDITIONS_SQL = f"""
WITH {_PAIRS},
lp AS (
  SELECT incident_id, incident_type, 'temperature' AS sensor, temperature AS value FROM pairs
  UNION ALL SELECT incident_id, incident_type, 'humidity', humidity FROM pairs
  UNION ALL SELECT incident_id, incident_type, 'gas', gas FROM pairs
)
SELECT incident_id, incident_type, sensor, avg(value) AS mean_pre_incident, stddev_samp(value) AS std_pre_incident,
  min(value) AS min_pre_incident, max(value) AS max_pre_incident
FROM lp GROUP BY ALL
"""

INCIDENT_TYPE_PIVOT_SQL = f"""
WITH {_PAIRS},
m AS (SELECT incident_id, incident_type, avg(temperature) AS t, avg(humidity) AS h, avg(gas) AS g FROM pairs GROUP BY ALL)
SELECT incident_type, avg(t) AS temperature, avg(h) AS humidity, avg(g) AS gas FROM m GROUP BY incident_type
"""

INCIDENTS_IN_RANGE_SQL = """
WITH e AS (SELECT site_id, min(ts) AS f, max(ts) AS l FROM readings GROUP BY site_id)
SELECT i.incident_id, i.site_id, i.occurred_at, i.type
FROM incidents i JOIN e USING (site_id)
WHERE i.occurred_at IS NOT NULL AND i.occurred_at >= e.f AND i.occurred_at - INTERVAL 1 HOUR <= e.l
"""

INCIDENT_COVERAGE_SQL = """
WITH e AS (SELECT site_id, min(ts) AS f, max(ts) AS l FROM readings GROUP BY site_id),
has AS (
  SELECT DISTINCT i.incident_id FROM incidents i JOIN readings r ON r.site_id = i.site_id
  WHERE r.ts >= i.occurred_at - INTERVAL 1 HOUR AND r.ts <= i.occurred_at - INTERVAL 1 SECOND
)
SELECT i.site_id,
  count(*) FILTER (WHERE i.occurred_at IS NOT NULL) AS n_loaded,
  count(*) FILTER (WHERE i.occurred_at IS NULL) AS n_rejected,
  count(*) FILTER (WHERE i.occurred_at >= e.f AND i.occurred_at - INTERVAL 1 HOUR <= e.l) AS n_in_range,
  count(*) FILTER (WHERE h.incident_id IS NOT NULL) AS n_with_readings
FROM incidents i LEFT JOIN e USING (site_id) LEFT JOIN has h USING (incident_id)
GROUP BY i.site_id
"""

LABEL_BALANCE_SQL = f"""
WITH l AS ({INCIDENT_LABELS_SQL})
SELECT count(*) AS n_total, sum(label) AS n_risk, count(*) - sum(label) AS n_normal,
  (sum(label) > 0 AND count(*) - sum(label) > 0) AS trainable, sum(label) < 50 AS few_positives
FROM l
"""

CLASS_WEIGHTS_SQL = f"""
WITH l AS ({INCIDENT_LABELS_SQL}),
c AS (SELECT CAST(label AS INTEGER) AS label, count(*) AS n_rows FROM l GROUP BY label)
SELECT label, n_rows, (SELECT sum(n_rows) FROM c) / (2.0 * n_rows) AS weight FROM c
"""

TOP_FEATURES_SQL = """
SELECT model_version, CAST(rank AS INTEGER) AS rank, feature, coefficient,
  CASE WHEN coefficient > 0 THEN 'positive' WHEN coefficient < 0 THEN 'negative' ELSE 'zero' END AS sign
FROM (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY abs(coefficient) DESC, feature) AS rank FROM risk_models)
WHERE rank <= 5
"""

BASELINE_EXPORT_SQL = """
WITH s AS (
  SELECT model_version, sensor, 'mean' AS statistic, mean AS v FROM model_baselines
  UNION ALL SELECT model_version, sensor, 'std', std FROM model_baselines
  UNION ALL SELECT model_version, sensor, 'min', min FROM model_baselines
  UNION ALL SELECT model_version, sensor, 'max', max FROM model_baselines
)
SELECT model_version, statistic,
  max(v) FILTER (WHERE sensor = 'temperature') AS temperature,
  max(v) FILTER (WHERE sensor = 'humidity') AS humidity,
  max(v) FILTER (WHERE sensor = 'gas') AS gas
FROM s GROUP BY ALL
"""

CALIBRATE_GAS_SAMPLES_SQL = """
SELECT sample_id, station_id, ts, adc * 5000.0 / 1024 AS mv,
  CASE WHEN adc * 5000.0 / 1024 < 400 THEN 0.0 ELSE (adc * 5000.0 / 1024 - 400) * 50 / 16 END AS ppm,
  CASE WHEN adc IS NULL THEN NULL ELSE adc * 5000.0 / 1024 > 0 AND adc * 5000.0 / 1024 < 400 END AS preheating
FROM gas_samples
"""

INGEST_INCIDENT_LOG_SQL = """
SELECT incident_id, site_id, occurred_at,
  CASE lower(trim(type))
    WHEN 'gas leak' THEN 'Gas Leak' WHEN 'overheat' THEN 'Overheat' WHEN 'maintenance' THEN 'Maintenance'
    WHEN 'system test' THEN 'System Test' WHEN 'high co2 spike' THEN 'High CO2 Spike' ELSE 'unknown' END AS type,
  severity
FROM incidents WHERE occurred_at IS NOT NULL
"""

DAILY_TREND_FORECAST_SQL = f"""
WITH trends AS ({DAILY_TRENDS_SQL}),
days AS ({DAILY_MEANS_SQL})
SELECT station_id, sensor, max(day) AS last_day, max(day) + 1 AS forecast_day,
  any_value(intercept + slope_per_day * data_points) AS forecast
FROM trends JOIN days USING (station_id, sensor) GROUP BY station_id, sensor
"""

INCIDENT_WARNINGS_SQL = f"""
WITH {_PAIRS}, {_violations('live')},
n AS (SELECT incident_id, count(*) AS n_readings FROM pairs GROUP BY ALL),
v AS (
  SELECT p.incident_id, count(*) AS n_violations, min(v.ts) AS first_violation_ts
  FROM pairs p JOIN violations v USING (reading_id) GROUP BY ALL
)
SELECT i.incident_id, i.site_id, i.occurred_at, coalesce(n_readings, 0) AS n_readings, coalesce(n_violations, 0) AS n_violations,
  first_violation_ts, (epoch_us(i.occurred_at) - epoch_us(first_violation_ts)) / 1e6 AS lead_seconds
FROM incidents i LEFT JOIN n USING (incident_id) LEFT JOIN v USING (incident_id) WHERE i.occurred_at IS NOT NULL
"""

SENSOR_HEALTH_SQL = (
    "WITH"
    + _CLEAN
    + """,
extent AS (SELECT station_id, min(ts) AS a, max(ts) AS b FROM clean GROUP BY 1),
v AS (
  SELECT *, lag(value) OVER w AS before, row_number() OVER w AS i
  FROM long WHERE value IS NOT NULL WINDOW w AS (PARTITION BY station_id, sensor ORDER BY ts, reading_id)
),
marked AS (SELECT *, sum(CASE WHEN before = value THEN 0 ELSE 1 END) OVER (PARTITION BY station_id, sensor ORDER BY i) AS run FROM v),
runs AS (SELECT station_id, sensor, run, count(*) AS n, min(ts) AS since FROM marked GROUP BY ALL),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY station_id, sensor ORDER BY n DESC, run) = 1),
times AS (
  SELECT station_id, sensor, ts FROM v
  UNION ALL SELECT station_id, s.sensor, t FROM extent, (VALUES ('temperature'), ('humidity'), ('gas')) s(sensor), LATERAL (VALUES (a), (b)) e(t)
),
steps AS (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY station_id, sensor ORDER BY ts)) AS us FROM times),
gaps AS (SELECT station_id, sensor, max(us) / 1e6 AS longest_gap_seconds FROM steps GROUP BY ALL),
counts AS (SELECT station_id, sensor, count(*) AS n_readings, count(*) - count(value) AS n_missing FROM long GROUP BY ALL)
SELECT station_id, sensor, n_readings, n_missing, longest_gap_seconds, coalesce(n, 0) AS longest_stuck, since AS stuck_since
FROM counts JOIN gaps USING (station_id, sensor) LEFT JOIN best USING (station_id, sensor)
"""
)

PROBE_CALIBRATION_SQL = (
    "WITH"
    + _CLEAN
    + """,
probes AS (
  SELECT probe_id, station_id, ts, u.sensor, u.v AS probed
  FROM probe_readings, LATERAL (VALUES ('temperature', temperature), ('humidity', humidity), ('gas', gas)) u(sensor, v)
  WHERE isfinite(u.v)
),
near AS (
  SELECT p.probe_id, p.sensor, l.value,
         row_number() OVER (PARTITION BY p.probe_id, p.sensor ORDER BY abs(epoch_us(p.ts) - epoch_us(l.ts)), l.ts, l.reading_id) AS rank
  FROM probes p JOIN long l ON l.station_id = p.station_id AND l.sensor = p.sensor AND l.value IS NOT NULL
   AND l.ts BETWEEN p.ts - INTERVAL 10 MINUTE AND p.ts + INTERVAL 10 MINUTE
)
SELECT p.station_id, p.sensor, count(*) AS n_probes, count(n.value) AS n_pairs, round(median(p.probed - n.value), 6) AS correction
FROM probes p LEFT JOIN near n ON n.probe_id = p.probe_id AND n.sensor = p.sensor AND n.rank = 1
GROUP BY ALL
"""
)

LABEL_REFRESH_SQL = """
WITH r AS (SELECT DISTINCT reading_id, site_id, ts FROM readings),
fresh AS (
  SELECT reading_id, CAST(EXISTS (
    SELECT 1 FROM incidents i
    WHERE i.site_id = r.site_id AND r.ts >= i.occurred_at - INTERVAL 1 HOUR AND r.ts < i.occurred_at
  ) AS INT) AS label FROM r
)
SELECT coalesce(f.reading_id, s.reading_id) AS reading_id,
       CASE WHEN s.reading_id IS NULL THEN 'insert' WHEN f.reading_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       s.label AS stored_label, f.label
FROM fresh f FULL JOIN risk_labels s ON s.reading_id = f.reading_id
WHERE f.label IS DISTINCT FROM s.label OR f.reading_id IS NULL OR s.reading_id IS NULL
"""
