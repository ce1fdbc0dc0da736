"""Batch jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables, reads what it
needs with declared schemas, and returns a lazy DataFrame; nothing is
collected except configuration-sized tables (rules, model parameters,
baselines).  Jobs that must leave a table behind write it to a fresh folder
under the session's checkpoint location and return a read of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch import config
from sitewatch.operators import alerts as A
from sitewatch.operators import health as H
from sitewatch.operators import incidents as I
from sitewatch.operators import model as M
from sitewatch.operators import rolling as R
from sitewatch.operators import summaries as S
from sitewatch.operators import thresholds as TH
from sitewatch.sources.readings import station_sequence
from sitewatch.sources.sinks import write_table
from sitewatch.sources.tables import Tables


def _long(df: DataFrame, cols: dict[str, str], ids: list[str]) -> DataFrame:
    """One row per id row and sensor from ``{sensor: column}`` pairs."""
    parts = [F.struct(F.lit(s).alias("sensor"), F.col(c).alias("v")) for s, c in cols.items()]
    return df.select(*ids, F.explode(F.array(*parts)).alias("x")).select(*ids, "x.sensor", "x.v")


# ------------------------------------------------------------- thresholds
def threshold_violations(spark: SparkSession, data_dir: str, profile: str = "batch") -> DataFrame:
    t = Tables(spark, data_dir)
    return TH.threshold_violations(t.readings, t.threshold_rules, profile)


def violation_profile(spark: SparkSession, data_dir: str, profile: str = "live") -> DataFrame:
    t = Tables(spark, data_dir)
    return TH.violation_profile(t.readings, t.threshold_rules, profile)


# ------------------------------------------------------------------ alerts
def violation_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered live alerts after the cooldown, written as the alert log."""
    t = Tables(spark, data_dir)
    feed = A.violation_alert_feed(t.readings, t.threshold_rules)
    return write_table(spark, feed, "alert_log")


def _standins(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.standin_alerts(t.readings, t.threshold_rules)


def rank_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rank_alerts(_standins(spark, data_dir))


def _inbox(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    alerts = A.standin_alerts(t.readings, t.threshold_rules).checkpoint(eager=True)
    return alerts, A.alert_inbox(alerts, t.alert_actions)


def alert_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped inbox after actions, written as the inbox table."""
    _, inbox = _inbox(spark, data_dir)
    out = inbox.select("station_id", "alert_id", "ts", "severity", "acknowledged")
    return write_table(spark, out, "alert_inbox")


def alert_action_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    alerts = A.standin_alerts(t.readings, t.threshold_rules)
    return A.action_status(A.retain_alerts(alerts), t.alert_actions)


def top_open_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, inbox = _inbox(spark, data_dir)
    return A.top_open_alerts(inbox)


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts, inbox = _inbox(spark, data_dir)
    return A.alert_counts(alerts, inbox)


def filter_alerts(
    spark: SparkSession,
    data_dir: str,
    acknowledged: bool | None = False,
    date: str | None = "2025-01-14",
    location: str | None = None,
    severity: str | None = "High",
) -> DataFrame:
    t = Tables(spark, data_dir)
    alerts = A.mark_acknowledged(A.standin_alerts(t.readings, t.threshold_rules), t.alert_actions)
    return A.filter_alerts(alerts, acknowledged, date, location, severity).select(
        "station_id", "alert_id", "ts", "severity", "location"
    )


def alert_details(spark: SparkSession, data_dir: str, alert_id: str | None = None) -> DataFrame:
    _, inbox = _inbox(spark, data_dir)
    return A.alert_details(inbox, alert_id)


def alert_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alert_locations(_standins(spark, data_dir))


def alerts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alerts_by_day(_standins(spark, data_dir))


# ------------------------------------------------------------- sequences
def _sensor_long(df: DataFrame, suffixes: dict[str, str]) -> DataFrame:
    """One row per reading and sensor with the given ``{out: suffix}`` columns."""
    parts = [
        F.struct(F.lit(s).alias("sensor"), *[F.col(f"{s}{suf}").alias(out) for out, suf in suffixes.items()])
        for s in config.SENSORS
    ]
    return df.select("reading_id", "station_id", F.explode(F.array(*parts)).alias("x")).select(
        "reading_id", "station_id", "x.*"
    )


def forward_fill(spark: SparkSession, data_dir: str, num_chunks: int | None = None) -> DataFrame:
    seq = station_sequence(Tables(spark, data_dir).readings, num_chunks)
    return R.forward_fill(seq).select("reading_id", "station_id", "ts", *config.SENSORS)


def fill_gaps(spark: SparkSession, data_dir: str, num_chunks: int | None = None) -> DataFrame:
    seq = station_sequence(Tables(spark, data_dir).readings, num_chunks)
    return R.fill_gaps(seq).select("reading_id", "station_id", "ts", *config.SENSORS)


def moving_averages(
    spark: SparkSession, data_dir: str, short_window: int = 30, long_window: int = 30, num_chunks: int | None = None
) -> DataFrame:
    seq = station_sequence(Tables(spark, data_dir).readings, num_chunks)
    cfg = config.FeatureConfig(short_window=short_window, long_window=long_window)
    f = R.rolling_features(seq, cfg=cfg, parts=["mavg"])
    return _sensor_long(f, {"mavg_short": "_mavg_short", "mavg_long": "_mavg_long", "trend_diff": "_trend_diff"})


def rate_of_change(spark: SparkSession, data_dir: str, num_chunks: int | None = None) -> DataFrame:
    seq = station_sequence(Tables(spark, data_dir).readings, num_chunks)
    return _sensor_long(R.rolling_features(seq, parts=["roc"]), {"roc": "_roc"})


def percent_change(spark: SparkSession, data_dir: str, pct_scale: float = 1.0, num_chunks: int | None = None) -> DataFrame:
    seq = station_sequence(Tables(spark, data_dir).readings, num_chunks)
    f = R.rolling_features(seq, parts=["roc_pct"], pct_scale=pct_scale)
    return _sensor_long(f, {"roc_pct": "_roc_pct"})


def rolling_std(spark: SparkSession, data_dir: str, window: int = 30, num_chunks: int | None = None) -> DataFrame:
    seq = station_sequence(Tables(spark, data_dir).readings, num_chunks)
    f = R.rolling_features(seq, cfg=config.FeatureConfig(rstd_window=window), parts=["rstd"])
    return _sensor_long(f, {"rstd_short": "_rstd_short"})


def ewma(spark: SparkSession, data_dir: str, span: int = 30, num_chunks: int | None = None) -> DataFrame:
    seq = station_sequence(Tables(spark, data_dir).readings, num_chunks)
    f = R.rolling_features(seq, cfg=config.FeatureConfig(ewma_span=span), parts=["ewma"])
    return _sensor_long(f, {"ewma": "_ewma"})


# ------------------------------------------------------------ baselines
def baseline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.baseline_stats(Tables(spark, data_dir).readings)


def baseline_zscore(spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.baseline_zscore(t.readings, t.model_baselines, model_version)


def baseline_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.baseline_export(Tables(spark, data_dir).model_baselines)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_features(Tables(spark, data_dir).risk_models)


def model_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.model_feature_check(Tables(spark, data_dir).risk_models)


def feature_table(
    spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION, num_chunks: int | None = None
) -> DataFrame:
    """The 27 monitoring features per reading, with the stored baseline and pct scale."""
    t = Tables(spark, data_dir)
    model = M.load_model(t.risk_models, model_version)
    seq = M.feature_sequence(t.readings, "gaps", num_chunks)
    f = M.feature_table(seq, M.load_baseline(t.model_baselines, model_version), pct_scale=model.pct_scale)
    return f.select("reading_id", "station_id", "site_id", "ts", *config.SENSORS, *config.FEATURE_NAMES)


def score_risk(spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION, num_chunks: int | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    _, scored = M.scored_readings(t.readings, t.model_baselines, t.risk_models, model_version, num_chunks=num_chunks)
    return scored.select(
        "reading_id", "station_id", "ts", F.lit(model_version).alias("model_version"), "risk_probability", "risk_prediction"
    )


def risk_alerts(spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION, num_chunks: int | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    _, scored = M.scored_readings(t.readings, t.model_baselines, t.risk_models, model_version, num_chunks=num_chunks)
    return M.risk_alerts(scored)


def sustained_risk_alerts(
    spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION, num_chunks: int | None = None
) -> DataFrame:
    t = Tables(spark, data_dir)
    seq = M.scored_sequence(*M.scored_readings(t.readings, t.model_baselines, t.risk_models, model_version, num_chunks=num_chunks))
    return M.sustained_risk_alerts(seq, seq.rows)


def alert_context(
    spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION, num_chunks: int | None = None
) -> DataFrame:
    """Every risk alert with what its station measured at that time; missing values stay missing."""
    return risk_alerts(spark, data_dir, model_version, num_chunks).select(
        "reading_id",
        "station_id",
        F.col("alert_trigger_time").alias("ts"),
        F.col("risk_prob_at_trigger").alias("risk_probability"),
        *config.SENSORS,
    )


def risk_model_backtest(spark: SparkSession, data_dir: str, num_chunks: int | None = None) -> DataFrame:
    """How well each stored model's predictions agree with the incidents that followed."""
    t = Tables(spark, data_dir)
    rolled = M.rolled_features(M.feature_sequence(t.readings, "gaps", num_chunks))
    rolled = write_table(spark, I.label_rows(rolled, t.incidents), "labelled_features")
    rates = []
    # One row per stored version, a handful.
    for version, in sorted(t.risk_models.select("model_version").distinct().collect()):
        model = M.load_model(t.risk_models, version)
        scored = M.score(M.model_features(rolled, M.load_baseline(t.model_baselines, version), model.pct_scale, ["label"]), model)
        rates.append(M.prediction_rates(scored).select(F.lit(version).alias("model_version"), "*"))
    return reduce(DataFrame.unionByName, rates)


def model_drift(spark: SparkSession, data_dir: str, num_chunks: int | None = None) -> DataFrame:
    """How far each stored model's features have moved, week by week, from those it was trained on."""
    t = Tables(spark, data_dir)
    rolled = write_table(spark, M.rolled_features(M.feature_sequence(t.readings, "gaps", num_chunks)), "rolled_features")
    # One row per stored version, a handful.
    versions = t.risk_models.groupBy("model_version").agg(F.min("pct_scale")).sort("model_version").collect()
    return reduce(
        DataFrame.unionByName,
        (
            M.weekly_drift(
                M.model_features(rolled, M.load_baseline(t.model_baselines, version), pct_scale),
                t.risk_models.where(F.col("model_version") == version),
            )
            for version, pct_scale in versions
        ),
    )


# ---------------------------------------------------------------- sensors
def sensor_health(spark: SparkSession, data_dir: str, num_chunks: int | None = None) -> DataFrame:
    """Sensors that need service: values missing, silent or stuck."""
    return H.sensor_health(station_sequence(Tables(spark, data_dir).readings, num_chunks))


def probe_calibration(spark: SparkSession, data_dir: str, within_seconds: int = 600, num_chunks: int | None = None) -> DataFrame:
    """The correction each sensor needs, judged by hand-held probes read at about the same time."""
    t = Tables(spark, data_dir)
    return H.probe_calibration(H.nearest_values(t.probe_readings, t.readings, within_seconds, num_chunks))


# ------------------------------------------------------------- incidents
def threshold_backtest(spark: SparkSession, data_dir: str, num_chunks: int | None = None) -> DataFrame:
    """How well the alerts of each threshold profile foretold the incidents of the past."""
    t = Tables(spark, data_dir)
    return I.threshold_backtest(t.readings, t.incidents, t.threshold_rules, num_chunks=num_chunks)


def incident_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.incident_labels(t.readings, t.incidents).select("reading_id", "station_id", "ts", "label")


def pre_incident_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.pre_incident_readings(t.readings, t.incidents)


def incident_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.incident_conditions(t.readings, t.incidents)


def incident_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.incident_type_pivot(I.incident_conditions(t.readings, t.incidents))


def incidents_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.incidents_in_range(t.readings, t.incidents)


def incident_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.incident_coverage(t.readings, t.incidents)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.label_balance(I.incident_labels(t.readings, t.incidents))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.class_weights(I.incident_labels(t.readings, t.incidents))


# ------------------------------------------------------------- summaries
def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_extent(Tables(spark, data_dir).readings)


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_means(Tables(spark, data_dir).readings)


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_trends(Tables(spark, data_dir).readings)


def daily_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_trend_forecast(Tables(spark, data_dir).readings)


def incident_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.incident_warnings(t.readings, t.incidents, t.threshold_rules)


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sensor_correlation(Tables(spark, data_dir).readings)


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_readings(Tables(spark, data_dir).readings)


def recent_buffer(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    return S.recent_buffer(Tables(spark, data_dir).readings, size)


def downsample(spark: SparkSession, data_dir: str, max_points: int = 1000, num_chunks: int | None = None) -> DataFrame:
    seq = station_sequence(Tables(spark, data_dir).readings, num_chunks)
    return S.downsample_positions(seq, max_points).select("station_id", "position", "reading_id", "ts")
