"""Streaming jobs over replayed arrivals of the stored tables.

Each job builds a Structured Streaming query, replays the source table in
arrival order through it (restarting from the checkpoint after every slice)
and returns the final state of its sink.  Sinks are either append-only
Parquet (exactly-once through the checkpoint) or serving tables, to which
``foreachBatch`` gives each batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from sitewatch import config
from sitewatch.functions.columns import alert_id, colour_severity, utc_format
from sitewatch.operators import alerts as A
from sitewatch.operators import incidents as I
from sitewatch.operators import model as M
from sitewatch.operators import summaries as S
from sitewatch.operators import thresholds as TH
from sitewatch.sources.messages import decode_messages
from sitewatch.sources.readings import clean_readings
from sitewatch.sources.serving import ServingTable
from sitewatch.sources.tables import Tables
from sitewatch.streaming import state as ST
from sitewatch.streaming.ordered import AlignSensors, Cooldown, with_clock
from sitewatch.streaming.replay import arrival_slices, new_run, replay, replay_in_order, run_available, stream_of

# Redelivered copies repeat the arrival time, so deduplication keyed on it
# can drop its state once the arrival watermark passes.
ARRIVAL_DELAY = "2 days"
#: How much later than newer ones a message may arrive and still find its place.
MESSAGE_LATENESS = "1 DAY"
#: Readings are measured up to two days before they arrive.
READING_LATENESS = "3 DAYS"


def _distinct_readings_stream(stream: DataFrame) -> DataFrame:
    return clean_readings(stream).withWatermark("received_at", ARRIVAL_DELAY).dropDuplicates(["reading_id", "received_at"])


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# ------------------------------------------------------------ messages
def decode_message_stream(spark: SparkSession, data_dir: str, slices: int = 3) -> DataFrame:
    """Decoded sensor values; undecodable payloads go to a quarantine table."""
    run = new_run(spark, "decode_messages")
    values, quarantine = run.out("values"), run.out("quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter("valid").select("msg_id", "site_id", "station_id", "sensor", "value", F.col("arrived_at").alias("ts")).write.mode(
            "overwrite"
        ).parquet(f"{values}/batch={batch_id}")
        batch.filter(~F.col("valid")).select("msg_id", "topic", "payload", "arrived_at").write.mode("overwrite").parquet(
            f"{quarantine}/batch={batch_id}"
        )
        batch.unpersist()

    def build(stream: DataFrame):
        decoded = decode_messages(stream.withWatermark("arrived_at", ARRIVAL_DELAY).dropDuplicates(["msg_id", "arrived_at"]))
        return decoded.writeStream.foreachBatch(sink)

    replay(spark, run, Tables(spark, data_dir).sensor_messages, "arrived_at", build, slices)
    return _read(spark, values).select("msg_id", "site_id", "station_id", "sensor", "value", "ts")


def _slices(table: DataFrame, time: str, slices: int) -> list[DataFrame]:
    return [table.filter(cond) for cond in arrival_slices(table, time, slices)]


def aligned_messages(spark: SparkSession, parts: list[DataFrame], name: str = "align_sensors") -> tuple[DataFrame, object]:
    """Wide rows of messages that arrive in ``parts``, in any order, and their run's folders."""
    run = new_run(spark, name)
    out = run.out("wide")

    def build(stream: DataFrame, clock: DataFrame):
        decoded = decode_messages(stream).filter("valid").select("msg_id", "station_id", "site_id", "sensor", "value", "arrived_at")
        timed = with_clock(decoded, clock, "arrived_at", MESSAGE_LATENESS)
        wide = timed.groupBy("station_id").transformWithStateInPandas(AlignSensors(), AlignSensors.output, "Append", "EventTime")
        return wide.writeStream.format("parquet").option("path", out).outputMode("append")

    replay_in_order(spark, run, parts, "arrived_at", MESSAGE_LATENESS, build)
    return _read(spark, out), run


def align_sensor_stream(spark: SparkSession, data_dir: str, slices: int = 3) -> DataFrame:
    """One wide reading per message with each sensor's latest value at its station."""
    messages = Tables(spark, data_dir).sensor_messages
    wide, _ = aligned_messages(spark, _slices(messages, "arrived_at", slices))
    return wide.select("msg_id", "station_id", "ts", *config.SENSORS)


def stream_sensor_snapshot(spark: SparkSession, data_dir: str, slices: int = 3) -> DataFrame:
    """Serving table of each station's latest value per sensor."""
    run = new_run(spark, "sensor_snapshot")
    schema = "station_id string, sensor string, value double, ts timestamp, msg_id bigint"
    serving = ServingTable(spark, run.out("serving"), schema, ["station_id", "sensor"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        serving.update(batch_id, batch.select("station_id", "sensor", "b.value", "b.ts", "b.msg_id"))

    def build(stream: DataFrame):
        decoded = decode_messages(stream).filter("valid")
        latest = decoded.groupBy("station_id", "sensor").agg(
            F.max_by(F.struct("value", F.col("arrived_at").alias("ts"), "msg_id"), F.struct("arrived_at", "msg_id")).alias("b")
        )
        return latest.writeStream.outputMode("update").foreachBatch(sink)

    replay(spark, run, Tables(spark, data_dir).sensor_messages, "arrived_at", build, slices)
    return serving.read().select(
        "station_id", "sensor", "value", "ts", utc_format(F.col("ts"), config.LAST_UPDATED_FORMAT).alias("last_updated")
    )


# ------------------------------------------------------------ readings
def stream_latest_readings(spark: SparkSession, data_dir: str, slices: int = 3) -> DataFrame:
    """Serving table of each station's latest measured value per sensor, by measurement time."""
    run = new_run(spark, "latest_readings")
    schema = "station_id string, sensor string, value double, ts timestamp, reading_id bigint"
    serving = ServingTable(spark, run.out("serving"), schema, ["station_id", "sensor"])

    def newest(rows: DataFrame) -> DataFrame:
        best = F.max_by(F.struct("value", "ts", "reading_id"), F.struct("ts", "reading_id"))
        return rows.groupBy("station_id", "sensor").agg(best.alias("b")).select("station_id", "sensor", "b.*")

    def sink(batch: DataFrame, batch_id: int) -> None:
        serving.update(batch_id, newest(batch), lambda current, changes: newest(current.unionByName(changes)))

    def build(stream: DataFrame):
        values = S.unpivot_sensors(clean_readings(stream), ["station_id", "ts", "reading_id"])
        return values.filter(F.col("value").isNotNull()).writeStream.foreachBatch(sink)

    replay(spark, run, Tables(spark, data_dir).readings, "received_at", build, slices)
    return serving.read()


def stream_violations(spark: SparkSession, data_dir: str, profile: str = "live", slices: int = 3) -> DataFrame:
    """Live-profile violations appended once each as readings arrive."""
    t = Tables(spark, data_dir)
    rules = TH.load_rules(t.threshold_rules, profile)
    run = new_run(spark, "stream_violations")
    out = run.out("violations")

    def build(stream: DataFrame):
        cand = TH.violation_candidates(clean_readings(stream), rules, keep=("received_at",))
        cand = cand.withWatermark("received_at", ARRIVAL_DELAY).dropDuplicates(["reading_id", "sensor", "bound", "received_at"])
        cols = ["reading_id", "station_id", "ts", "sensor", "value", "threshold", "type"]
        return cand.select(*cols).writeStream.format("parquet").option("path", out).outputMode("append")

    replay(spark, run, t.readings, "received_at", build, slices)
    return _read(spark, out)


def alerts_after_cooldown(spark: SparkSession, parts: list[DataFrame], rules: dict, cooldown_seconds: int = 60) -> DataFrame:
    """Threshold alerts of readings that arrive in ``parts``, after the cooldown in order of measurement.

    Each (station, title, type) keeps when it last emitted, and the candidates that an
    earlier one may still come before.
    """
    run = new_run(spark, "stream_cooldown")
    out = run.out("emitted")

    def build(stream: DataFrame, clock: DataFrame):
        found = A.violation_alert_columns(TH.violation_candidates(clean_readings(stream), rules).drop("type"))
        timed = with_clock(found.select("station_id", "title", "type", "ts", "reading_id"), clock, "ts", READING_LATENESS)
        kept = timed.groupBy("station_id", "title", "type").transformWithStateInPandas(
            Cooldown(cooldown_seconds), Cooldown.output, "Append", "EventTime"
        )
        return kept.writeStream.format("parquet").option("path", out).outputMode("append")

    replay_in_order(spark, run, parts, "ts", READING_LATENESS, build)
    return _read(spark, out)


def stream_cooldown(spark: SparkSession, data_dir: str, slices: int = 3, cooldown_seconds: int = 60) -> DataFrame:
    """Live threshold alerts after the event-time cooldown, whatever order readings arrive in."""
    t = Tables(spark, data_dir)
    rules = TH.load_rules(t.threshold_rules, "live")
    return alerts_after_cooldown(spark, _slices(t.readings, "received_at", slices), rules, cooldown_seconds)


_DAILY_SCHEMA = "station_id string, sensor string, day date, mean double, n_values bigint, first_ts timestamp, last_ts timestamp"

_TRENDS_SCHEMA = (
    "station_id string, sensor string, slope_per_day double, intercept double, r_squared double, "
    "data_points bigint, direction string, strength string"
)


def _daily_stream(stream: DataFrame) -> DataFrame:
    r = _distinct_readings_stream(stream)
    long = r.select(
        "station_id", "ts", F.explode(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in config.SENSORS])).alias("x")
    ).select("station_id", "ts", "x.sensor", "x.value")
    # One watermark (arrival time) bounds the deduplication state; the daily
    # groups stay open, so readings arriving days late still update their day.
    return (
        long.groupBy("station_id", "sensor", F.to_date("ts").alias("day"))
        .agg(
            F.avg("value").alias("mean"),
            F.count("value").alias("n_values"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def stream_daily_means(spark: SparkSession, data_dir: str, slices: int = 3) -> DataFrame:
    """Per-station daily sensor means, updated per batch, late readings included."""
    run = new_run(spark, "stream_daily_means")
    daily = ServingTable(spark, run.out("daily"), _DAILY_SCHEMA, ["station_id", "sensor", "day"])

    def build(stream: DataFrame):
        return _daily_stream(stream).writeStream.outputMode("update").foreachBatch(lambda batch, i: daily.update(i, batch))

    replay(spark, run, Tables(spark, data_dir).readings, "received_at", build, slices)
    return daily.read().filter(F.col("n_values") > 0).select("station_id", "sensor", "day", "mean", "n_values")


def stream_daily_trends(spark: SparkSession, data_dir: str, slices: int = 3) -> DataFrame:
    """Daily trend lines; a batch fits those of the stations that it has readings of again."""
    run = new_run(spark, "stream_daily_trends")
    # Both tables are split by station, so a station's days lie in one bucket.
    daily = ServingTable(spark, run.out("daily"), _DAILY_SCHEMA, ["station_id"])
    trends = ServingTable(spark, run.out("trends"), _TRENDS_SCHEMA, ["station_id"])
    cfg = config.DEFAULT_TRENDS

    def add_days(current: DataFrame, changes: DataFrame) -> DataFrame:
        return current.join(changes, ["station_id", "sensor", "day"], "left_anti").unionByName(changes.select(*current.columns))

    def sink(batch: DataFrame, batch_id: int) -> None:
        daily.update(batch_id, batch, add_days)
        changed = daily.read().join(batch.select("station_id").distinct(), "station_id", "left_semi")
        span = (F.unix_micros(F.max("last_ts")) - F.unix_micros(F.min("first_ts"))) / F.lit(1e6)
        long_enough = changed.groupBy("station_id").agg(span.alias("_span")).filter(F.col("_span") >= cfg.min_span_seconds)
        days = changed.filter(F.col("n_values") > 0).join(long_enough, "station_id", "left_semi")
        trends.update(batch_id, S.trend_lines(days.select("station_id", "sensor", "day", "mean"), cfg))

    def build(stream: DataFrame):
        return _daily_stream(stream).writeStream.outputMode("update").foreachBatch(sink)

    replay(spark, run, Tables(spark, data_dir).readings, "received_at", build, slices)
    return trends.read()


def stream_incident_conditions(spark: SparkSession, data_dir: str, slices: int = 3) -> DataFrame:
    """Pre-incident summaries kept current as readings arrive (stream-static join)."""
    t = Tables(spark, data_dir)
    risk = config.DEFAULT_RISK
    window_us = risk.risk_window_seconds * 1_000_000
    gap_us = risk.pre_incident_gap_seconds * 1_000_000
    inc = I.clean_incidents(t.incidents).select("incident_id", "site_id", "occurred_at", F.col("type").alias("incident_type"))
    buckets = I._incident_buckets(inc, window_us, gap_us, window_us).checkpoint(eager=True)
    run = new_run(spark, "stream_incident_conditions")
    schema = ", ".join(
        ["incident_id string", "incident_type string"]
        + [f"{s}__{k} double" for s in config.SENSORS for k in ("mean", "std", "min", "max")]
    )

    conditions = ServingTable(spark, run.out("conditions"), schema, ["incident_id"])

    def build(stream: DataFrame):
        r = _distinct_readings_stream(stream).withColumn("_bucket", F.floor(F.unix_micros("ts") / F.lit(window_us)).cast("long"))
        pairs = r.join(buckets, ["site_id", "_bucket"])
        tt, ts = F.unix_micros("occurred_at"), F.unix_micros("ts")
        pairs = pairs.filter((ts >= tt - F.lit(window_us)) & (ts <= tt - F.lit(gap_us)))
        aggs = []
        for s in config.SENSORS:
            aggs += [
                F.avg(s).alias(f"{s}__mean"),
                F.stddev_samp(s).alias(f"{s}__std"),
                F.min(s).alias(f"{s}__min"),
                F.max(s).alias(f"{s}__max"),
            ]
        return pairs.groupBy("incident_id", "incident_type").agg(*aggs).writeStream.outputMode("update").foreachBatch(lambda batch, i: conditions.update(i, batch))

    replay(spark, run, t.readings, "received_at", build, slices)
    wide = conditions.read()
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("sensor"),
                    F.col(f"{s}__mean").alias("mean_pre_incident"),
                    F.col(f"{s}__std").alias("std_pre_incident"),
                    F.col(f"{s}__min").alias("min_pre_incident"),
                    F.col(f"{s}__max").alias("max_pre_incident"),
                )
                for s in config.SENSORS
            ]
        )
    )
    return wide.select("incident_id", "incident_type", stack.alias("c")).select("incident_id", "incident_type", "c.*")


# -------------------------------------------------------- features, risk
def _feature_stream(spark: SparkSession, t: Tables, version: str):
    model = M.load_model(t.risk_models, version)
    base = M.load_baseline(t.model_baselines, version)
    proc = ST.feature_processor(base.mean, base.std, pct_scale=model.pct_scale)

    def features(stream: DataFrame) -> DataFrame:
        r = _distinct_readings_stream(stream).select("reading_id", "station_id", "site_id", "ts", "received_at", *config.SENSORS)
        return r.groupBy("station_id").applyInPandasWithState(
            proc, ST.features_output(), ST.FEATURE_STATE, "append", GroupStateTimeout.NoTimeout
        )

    return features, model


def stream_features(spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION, slices: int = 3) -> DataFrame:
    """The 27 features per reading, from the readings of its station that arrived before it."""
    t = Tables(spark, data_dir)
    features, _ = _feature_stream(spark, t, model_version)
    run = new_run(spark, "stream_features")
    out = run.out("features")

    def build(stream: DataFrame):
        return features(stream).writeStream.format("parquet").option("path", out).outputMode("append")

    replay(spark, run, t.readings, "received_at", build, slices)
    return _read(spark, out)


def stream_risk_alerts(spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION, slices: int = 3) -> DataFrame:
    """A trend alert for every arriving reading the stored model scores as risk."""
    t = Tables(spark, data_dir)
    features, model = _feature_stream(spark, t, model_version)
    run = new_run(spark, "stream_risk_alerts")
    out = run.out("alerts")

    def build(stream: DataFrame):
        scored = M.score(features(stream), model)
        return M.risk_alerts(scored).writeStream.format("parquet").option("path", out).outputMode("append")

    replay(spark, run, t.readings, "received_at", build, slices)
    return _read(spark, out)


# ------------------------------------------------------------------ inbox
def _inbox_events(readings: DataFrame, actions: DataFrame, rules) -> DataFrame:
    """Alerts (from violations) and actions as one event table in time order."""
    cand = TH.violation_candidates(clean_readings(readings), rules, keep=("received_at",))
    alerts = cand.select(
        F.lit("alert").alias("kind"),
        "station_id",
        F.col("ts").alias("event_time"),
        F.col("received_at").alias("arrival"),
        F.unix_micros("ts").alias("order_a"),
        F.col("reading_id").alias("order_b"),
        F.col("sensor_pos").cast("long").alias("order_c"),
        F.lit("High").alias("severity"),
        F.lit(None).cast("string").alias("alert_id"),
        F.lit(None).cast("string").alias("action"),
        F.lit(None).cast("long").alias("action_id"),
    ).dropDuplicates(["order_b", "order_c"])
    acts = A.valid_actions(actions).select(
        F.lit("action").alias("kind"),
        "station_id",
        F.col("acted_at").alias("event_time"),
        F.col("acted_at").alias("arrival"),
        F.unix_micros("acted_at").alias("order_a"),
        F.col("action_id").alias("order_b"),
        F.lit(0).cast("long").alias("order_c"),
        F.lit(None).cast("string").alias("severity"),
        "alert_id",
        "action",
        "action_id",
    )
    return alerts.unionByName(acts)


def stream_inbox(spark: SparkSession, data_dir: str, slices: int = 3) -> DataFrame:
    """Each station's inbox maintained from the merged alert and action stream."""
    t = Tables(spark, data_dir)
    events = _inbox_events(t.readings, t.alert_actions, TH.load_rules(t.threshold_rules, "live"))
    run = new_run(spark, "stream_inbox")
    out = run.out("inbox")

    def build(stream: DataFrame):
        snap = stream.groupBy("station_id").applyInPandasWithState(
            ST.inbox_processor(), ST.INBOX_OUTPUT, ST.INBOX_STATE, "append", GroupStateTimeout.NoTimeout
        )
        return snap.writeStream.format("parquet").option("path", out).outputMode("append")

    replay(spark, run, events, "arrival", build, slices)
    versions = _read(spark, out)
    latest = versions.groupBy("station_id").agg(F.max("version").alias("version"))
    return versions.join(latest, ["station_id", "version"]).select("station_id", "alert_id", "ts", "severity", "acknowledged")


# ------------------------------------------------------------- live feed
def live_alert_stream(spark: SparkSession, data_dir: str, model_version: str = M.DEFAULT_VERSION, slices: int = 3) -> DataFrame:
    """Messages to live alerts: align, derive features, score risk, check the
    live thresholds, apply the cooldown and keep the capped inbox.

    Three chained queries share the run folder: aligned readings feed a
    risk-alert query and a violation query, each from its own checkpoint.
    """
    t = Tables(spark, data_dir)
    wide, run = aligned_messages(spark, _slices(t.sensor_messages, "arrived_at", slices), "live_alerts")
    readings_dir = run.out("wide")
    model = M.load_model(t.risk_models, model_version)
    base = M.load_baseline(t.model_baselines, model_version)
    proc = ST.feature_processor(base.mean, base.std, pct_scale=model.pct_scale)
    rules = TH.load_rules(t.threshold_rules, "live")
    schema = wide.schema

    def as_readings(df: DataFrame) -> DataFrame:
        return df.select(
            F.col("msg_id").alias("reading_id"), "station_id", "site_id", "ts", F.col("ts").alias("received_at"), *config.SENSORS
        )

    risk_dir, viol_dir = run.out("risk"), run.out("violations")
    risk = (
        as_readings(stream_of(spark, schema, readings_dir))
        .groupBy("station_id")
        .applyInPandasWithState(proc, ST.features_output(), ST.FEATURE_STATE, "append", GroupStateTimeout.NoTimeout)
    )
    scored = M.risk_alerts(M.score(risk, model))
    run_available(scored.writeStream.format("parquet").option("path", risk_dir), f"{run.root}/ck_risk")
    viol = TH.violation_candidates(as_readings(stream_of(spark, schema, readings_dir)), rules)
    viol = A.violation_alert_columns(viol.drop("type"))
    run_available(viol.writeStream.format("parquet").option("path", viol_dir), f"{run.root}/ck_violations")
    red = _read(spark, viol_dir)
    yellow = _read(spark, risk_dir).select(
        "station_id",
        "reading_id",
        F.col("alert_trigger_time").alias("ts"),
        F.lit(9).alias("sensor_pos"),
        F.lit(config.TREND_ALERT_TITLE).alias("title"),
        F.lit("yellow").alias("type"),
        F.format_string("Trend-based hazard detected at %s with risk probability %.2f", F.col("alert_trigger_time").cast("string"), "risk_prob_at_trigger").alias("description"),
    )
    feed = red.select("station_id", "reading_id", "ts", "sensor_pos", "title", "type", "description").unionByName(yellow)
    feed = A.apply_cooldown(feed, ["station_id", "title", "type"], ["ts", "reading_id"])
    feed = A.number_per_key(feed, "station_id", ["ts", "reading_id", "sensor_pos"])
    feed = feed.withColumns(
        {
            "alert_id": alert_id(F.col("alert_number")),
            "severity": colour_severity(F.col("type")),
            "location": F.lit(config.ALERT_LOCATION),
        }
    )
    inbox = A.alert_inbox(feed, t.alert_actions)
    return inbox.select("station_id", "alert_id", "ts", "title", "type", "severity", "location", "description", "acknowledged")


__all__ = [
    "decode_message_stream",
    "align_sensor_stream",
    "stream_sensor_snapshot",
    "stream_latest_readings",
    "stream_violations",
    "stream_cooldown",
    "stream_daily_means",
    "stream_daily_trends",
    "stream_incident_conditions",
    "stream_features",
    "stream_risk_alerts",
    "stream_inbox",
    "live_alert_stream",
]
