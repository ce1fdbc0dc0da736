"""Batch monitoring: chart data, the monitoring summary and the full report.

The report computes the cleaned, scored station sequences once and derives
every output from them: threshold violations, sustained risk alerts, daily
trends, incident conditions, chart data and a summary, each written as its
own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch import config
from sitewatch.operators import incidents as I
from sitewatch.operators import model as M
from sitewatch.operators import summaries as S
from sitewatch.operators import thresholds as TH
from sitewatch.session import scratch_path
from sitewatch.sources.sinks import write_table
from sitewatch.sources.tables import Tables

CHART_NAMES = {"temperature": "temperature", "humidity": "humidity", "gas": "air_quality"}


def chart_points(seq, scored: DataFrame, baseline: M.Baseline, rules: dict[str, TH.Rule], max_points: int) -> DataFrame:
    """Long chart rows: per downsampled point and sensor, value, short moving
    average, baseline mean, bounds and risk probability."""
    scored_seq = seq.derive(scored)
    pts = S.downsample_positions(scored_seq, max_points)
    parts = []
    for s in config.SENSORS:
        r = rules.get(s)
        parts.append(
            F.struct(
                F.lit(s).alias("sensor"),
                F.col(s).alias("value"),
                F.col(f"{s}{M.MEAN}").alias("mavg_short"),
                F.lit(baseline.mean.get(s)).cast("double").alias("baseline_mean"),
                F.lit(r.min_value if r else None).cast("double").alias("threshold_min"),
                F.lit(r.max_value if r else None).cast("double").alias("threshold_max"),
            )
        )
    return pts.select("station_id", "position", "ts", "risk_probability", F.inline(F.array(*parts)))


def _pick(field: str, sensor: str):
    return lambda p: p[field][sensor]


def chart_document(points: DataFrame) -> DataFrame:
    """One chart document per station: parallel arrays in position order.

    A station has at most ``max_points`` points, so each collected list is
    bounded by the chart size, not by the data.
    """
    iso = F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")

    def per_sensor(field: str) -> F.Column:
        return F.struct(*[F.max(F.when(F.col("sensor") == s, F.col(field))).alias(s) for s in config.SENSORS])

    per_point = points.groupBy("station_id", "position").agg(
        F.first(iso).alias("t"),
        F.first("risk_probability").alias("p"),
        per_sensor("value").alias("v"),
        per_sensor("mavg_short").alias("m"),
        per_sensor("baseline_mean").alias("b"),
        per_sensor("threshold_max").alias("tmax"),
        per_sensor("threshold_min").alias("tmin"),
    )
    doc = per_point.groupBy("station_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "t", "p", "v", "m", "b", "tmax", "tmin"))).alias("pts")
    )

    def series(field: str) -> F.Column:
        return F.create_map(
            *[
                x
                for s, name in CHART_NAMES.items()
                for x in (F.lit(name), F.transform("pts", _pick(field, s)))
            ]
        )

    first = F.col("pts")[0]
    thresholds = F.create_map(
        *[
            x
            for s, name in CHART_NAMES.items()
            for x in (F.lit(name), F.struct(first["tmax"][s].alias("max"), first["tmin"][s].alias("min")))
        ]
    )
    return doc.select(
        "station_id",
        F.transform("pts", lambda p: p["t"]).alias("timestamps"),
        series("v").alias("sensors"),
        series("m").alias("moving_averages"),
        series("b").alias("baselines"),
        thresholds.alias("thresholds"),
        F.transform("pts", lambda p: p["p"]).alias("risk_probability"),
    )


def _scored(spark, data_dir, version, num_chunks=None):
    t = Tables(spark, data_dir)
    seq = M.scored_sequence(*M.scored_readings(t.readings, t.model_baselines, t.risk_models, version, num_chunks=num_chunks))
    return t, seq, seq.rows


def chart_series(spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION, max_points: int = 1000) -> DataFrame:
    t, seq, scored = _scored(spark, data_dir, model_version)
    baseline = M.load_baseline(t.model_baselines, model_version)
    return chart_points(seq, scored, baseline, TH.load_rules(t.threshold_rules, "live"), max_points)


def chart_payload(spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION, max_points: int = 1000) -> DataFrame:
    return chart_document(chart_series(spark, data_dir, model_version, max_points))


def chart_json(spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION, max_points: int = 1000) -> DataFrame:
    """Each station's chart document as JSON text; missing values are written as null."""
    documents = chart_payload(spark, data_dir, model_version, max_points)
    fields = F.struct(*[c for c in documents.columns if c != "station_id"])
    text = F.to_json(fields, {"ignoreNullFields": "false"})
    return documents.select("station_id", F.size("timestamps").cast("long").alias("n_points"), text.alias("document"))


def summary_table(readings: DataFrame, violations: DataFrame, sustained: DataFrame, conditions: DataFrame, trends: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per station: violations, sustained alert sequences, incidents with
    readings at its site, and whether daily trends exist."""
    stations = readings.select("station_id", "site_id").distinct()
    v = violations.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_violations"))
    a = sustained.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_alert_sequences"))
    matched = conditions.select("incident_id").distinct().join(incidents.select("incident_id", "site_id"), "incident_id")
    m = matched.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_incidents_matched"))
    tr = trends.select("station_id").distinct().withColumn("has_trends", F.lit(True))
    out = stations.join(v, "station_id", "left").join(a, "station_id", "left").join(m, "site_id", "left").join(tr, "station_id", "left")
    return out.select(
        "station_id",
        "site_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_violations", "n_alert_sequences", "n_incidents_matched")],
        F.coalesce("has_trends", F.lit(False)).alias("has_trends"),
    )


def monitoring_summary(spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION) -> DataFrame:
    t, seq, scored = _scored(spark, data_dir, model_version)
    violations = TH.threshold_violations(t.readings, t.threshold_rules, "batch")
    sustained = M.sustained_risk_alerts(seq, scored)
    conditions = I.incident_conditions(t.readings, t.incidents)
    trends = S.daily_trends(t.readings)
    return summary_table(t.readings, violations, sustained, conditions, trends, t.incidents)


def batch_monitoring_report(spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION, out_dir: str | None = None) -> DataFrame:
    """Write every monitoring report and return (report, path, rows) per report."""
    root = out_dir or scratch_path(spark, "monitoring_report")
    t, seq, scored = _scored(spark, data_dir, model_version)
    baseline = M.load_baseline(t.model_baselines, model_version)
    reports = {}
    reports["threshold_violations"] = write_table(
        spark, TH.threshold_violations(t.readings, t.threshold_rules, "batch"), "v", f"{root}/threshold_violations"
    )
    reports["sustained_risk_alerts"] = write_table(spark, M.sustained_risk_alerts(seq, scored), "a", f"{root}/sustained_risk_alerts")
    reports["daily_trends"] = write_table(spark, S.daily_trends(t.readings), "t", f"{root}/daily_trends")
    reports["incident_conditions"] = write_table(spark, I.incident_conditions(t.readings, t.incidents), "c", f"{root}/incident_conditions")
    reports["incident_type_pivot"] = write_table(
        spark, I.incident_type_pivot(reports["incident_conditions"]), "p", f"{root}/incident_type_pivot"
    )
    reports["sensor_correlation"] = write_table(spark, S.sensor_correlation(t.readings), "r", f"{root}/sensor_correlation")
    points = write_table(
        spark, chart_points(seq, scored, baseline, TH.load_rules(t.threshold_rules, "live"), 1000), "s", f"{root}/chart_series"
    )
    reports["chart_series"] = points
    reports["chart_payload"] = write_table(spark, chart_document(points), "d", f"{root}/chart_payload")
    reports["monitoring_summary"] = write_table(
        spark,
        summary_table(
            t.readings,
            reports["threshold_violations"],
            reports["sustained_risk_alerts"],
            reports["incident_conditions"],
            reports["daily_trends"],
            t.incidents,
        ),
        "m",
        f"{root}/monitoring_summary",
    )
    rows = [(name, f"{root}/{name}", df.count()) for name, df in reports.items()]
    return spark.createDataFrame(rows, "report string, path string, n_rows bigint")
