"""Incident log cleaning, incident-window joins and their summaries.

An incident at time t concerns the readings of its site taken in a look-back
window before t.  Spark plans a pure range condition as a nested loop, so the
joins here add an equality on an hour bucket: each incident is copied to the
(at most two) buckets its window touches, and each reading has one bucket, so
the join is an equi-join on (site_id, bucket) followed by the exact bounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewatch import config
from sitewatch.functions.columns import canonical_incident_type, seconds_between
from sitewatch.operators.alerts import apply_cooldown
from sitewatch.operators.sequence import chunk_count
from sitewatch.operators.thresholds import distinct_violations, load_rules
from sitewatch.sources.readings import clean_readings

HOUR_US = 3_600_000_000
INCIDENT_BROADCAST_ROWS = 5_000_000


def clean_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents with an occurrence time and a canonical type name."""
    return incidents.filter(F.col("occurred_at").isNotNull()).select(
        "incident_id",
        "site_id",
        "occurred_at",
        canonical_incident_type(F.col("type")).alias("type"),
        "severity",
    )


def _bucket(ts_col: str, width_us: int) -> F.Column:
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(width_us)).cast("long")


def _incident_buckets(incidents: DataFrame, lookback_us: int, end_offset_us: int, width_us: int) -> DataFrame:
    """One row per incident and bucket its window [t - lookback, t - end_offset] touches."""
    t = F.unix_micros("occurred_at")
    lo = F.floor((t - F.lit(lookback_us)) / F.lit(width_us)).cast("long")
    hi = F.floor((t - F.lit(end_offset_us)) / F.lit(width_us)).cast("long")
    return incidents.withColumn("_bucket", F.explode(F.sequence(lo, hi)))


def _maybe_broadcast(df: DataFrame, max_rows: int = INCIDENT_BROADCAST_ROWS) -> DataFrame:
    stored = df.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def label_rows(rows: DataFrame, incidents: DataFrame, cfg: config.RiskConfig = config.DEFAULT_RISK) -> DataFrame:
    """Adds label = 1 when an incident of the row's site has t - window <= ts < t, else 0.

    Incident times are grouped per (site, bucket) into a short list, so every
    row matches at most one bucket row and overlapping incidents never
    multiply rows.  The bucket table is broadcast when its size allows it;
    otherwise the join shuffles on (site, bucket) and AQE splits hot buckets.
    """
    window_us = cfg.risk_window_seconds * 1_000_000
    inc = clean_incidents(incidents)
    # [t - window, t): the last covered microsecond is t - 1.
    buckets = (
        _incident_buckets(inc, window_us, 1, window_us)
        .groupBy("site_id", "_bucket")
        .agg(F.collect_list(F.unix_micros("occurred_at")).alias("_times"))
    )
    j = rows.withColumn("_bucket", _bucket("ts", window_us)).join(_maybe_broadcast(buckets), ["site_id", "_bucket"], "left")
    ts = F.unix_micros("ts")
    hit = F.exists(F.coalesce(F.col("_times"), F.array().cast("array<bigint>")), lambda t: (t - F.lit(window_us) <= ts) & (ts < t))
    return j.withColumn("label", F.when(hit, 1).otherwise(0)).select(*rows.columns, "label")


def incident_labels(
    readings: DataFrame,
    incidents: DataFrame,
    cfg: config.RiskConfig = config.DEFAULT_RISK,
) -> DataFrame:
    """Distinct readings with the label that ``label_rows`` gives them."""
    rows = clean_readings(readings).select("reading_id", "station_id", "site_id", "ts", *config.SENSORS)
    return label_rows(rows, incidents, cfg).distinct()


def pre_incident_pairs(
    readings: DataFrame,
    incidents: DataFrame,
    cfg: config.RiskConfig = config.DEFAULT_RISK,
    distinct: bool = True,
) -> DataFrame:
    """(incident, reading) pairs with t - window <= ts <= t - gap, same site."""
    window_us = cfg.risk_window_seconds * 1_000_000
    gap_us = cfg.pre_incident_gap_seconds * 1_000_000
    inc = clean_incidents(incidents).select(
        "incident_id", "site_id", "occurred_at", F.col("type").alias("incident_type")
    ).distinct()
    buckets = _maybe_broadcast(_incident_buckets(inc, window_us, gap_us, window_us))
    keys = ["site_id", "_bucket"]
    r = clean_readings(readings).withColumn("_bucket", _bucket("ts", window_us))
    if distinct:
        # Copies are removed before the join: a reading may count for many incidents, and is
        # exchanged once. A task gets about as many readings however many there are.
        r = r.drop("received_at").join(buckets, keys, "left_semi").repartition(chunk_count(readings), *keys).distinct()
    t = F.unix_micros("occurred_at")
    ts = F.unix_micros("ts")
    pairs = r.join(buckets, keys).filter((ts >= t - F.lit(window_us)) & (ts <= t - F.lit(gap_us)))
    return pairs.drop("_bucket")


def pre_incident_readings(readings: DataFrame, incidents: DataFrame, cfg: config.RiskConfig = config.DEFAULT_RISK) -> DataFrame:
    p = pre_incident_pairs(readings, incidents, cfg)
    return p.select("incident_id", "reading_id", "station_id", "ts", *config.SENSORS)


def condition_stats(pairs: DataFrame, sensors=config.SENSORS) -> DataFrame:
    """Per incident and sensor: mean, sample std, min and max before it."""
    aggs = []
    for s in sensors:
        aggs += [
            F.avg(s).alias(f"{s}__mean"),
            F.stddev_samp(s).alias(f"{s}__std"),
            F.min(s).alias(f"{s}__min"),
            F.max(s).alias(f"{s}__max"),
        ]
    per = pairs.groupBy("incident_id", "incident_type").agg(*aggs)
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
                for s in sensors
            ]
        )
    )
    return per.select("incident_id", "incident_type", stack.alias("c")).select("incident_id", "incident_type", "c.*")


def incident_conditions(readings: DataFrame, incidents: DataFrame, cfg: config.RiskConfig = config.DEFAULT_RISK) -> DataFrame:
    return condition_stats(pre_incident_pairs(readings, incidents, cfg))


def incident_type_pivot(conditions: DataFrame, sensors=config.SENSORS) -> DataFrame:
    """Per incident type, the plain mean over incidents of each sensor's mean."""
    return (
        conditions.groupBy("incident_type")
        .pivot("sensor", list(sensors))
        .agg(F.avg("mean_pre_incident"))
        .select("incident_type", *[F.col(s).cast("double").alias(s) for s in sensors])
    )


def site_extent(readings: DataFrame) -> DataFrame:
    return readings.groupBy("site_id").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))


def incidents_in_range(readings: DataFrame, incidents: DataFrame, cfg: config.RiskConfig = config.DEFAULT_RISK) -> DataFrame:
    """Incidents whose look-back window overlaps their site's reading range."""
    window = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(cfg.risk_window_seconds))
    inc = incidents.filter(F.col("occurred_at").isNotNull())
    ext = site_extent(readings)
    j = inc.join(ext, "site_id")
    return j.filter((F.col("occurred_at") >= F.col("_first")) & (F.col("occurred_at") - window <= F.col("_last"))).select(
        "incident_id", "site_id", "occurred_at", "type"
    )


def incident_coverage(readings: DataFrame, incidents: DataFrame, cfg: config.RiskConfig = config.DEFAULT_RISK) -> DataFrame:
    """Per site in the log: incidents loaded, rejected, in range and with readings."""
    window = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(cfg.risk_window_seconds))
    ext = site_extent(readings)
    inc = incidents.join(ext, "site_id", "left")
    with_readings = (
        pre_incident_pairs(readings, incidents, cfg, distinct=False)
        .select("incident_id")
        .distinct()
        .withColumn("_has", F.lit(True))
    )
    inc = inc.join(with_readings, "incident_id", "left")
    loaded = F.col("occurred_at").isNotNull()
    in_range = loaded & (F.col("occurred_at") >= F.col("_first")) & (F.col("occurred_at") - window <= F.col("_last"))
    return inc.groupBy("site_id").agg(
        F.count_if(loaded).alias("n_loaded"),
        F.count_if(~loaded).alias("n_rejected"),
        F.count_if(F.coalesce(in_range, F.lit(False))).alias("n_in_range"),
        F.count_if(loaded & F.coalesce(F.col("_has"), F.lit(False))).alias("n_with_readings"),
    )


def label_balance(labels: DataFrame, min_positives: int = 50) -> DataFrame:
    agg = labels.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.coalesce(F.sum("label"), F.lit(0)).cast("bigint").alias("n_risk"),
    )
    return agg.select(
        "n_total",
        "n_risk",
        (F.col("n_total") - F.col("n_risk")).alias("n_normal"),
        ((F.col("n_risk") > 0) & (F.col("n_total") - F.col("n_risk") > 0)).alias("trainable"),
        (F.col("n_risk") < min_positives).alias("few_positives"),
    )


def label_changes(labels: DataFrame, stored: DataFrame) -> DataFrame:
    """Every reading's right label beside the stored one, and what has to be done about it.

    ``action`` is 'insert' for a reading without a stored label, 'update' where the stored
    one is missing or wrong, 'delete' where the reading is gone, and null where all is well.
    """
    right = labels.select("reading_id", "label", F.lit(True).alias("_read"))
    both = right.join(stored.select("reading_id", F.col("label").alias("stored_label"), F.lit(True).alias("_stored")), "reading_id", "full")
    action = (
        F.when(F.col("_stored").isNull(), "insert")
        .when(F.col("_read").isNull(), "delete")
        .when(~F.col("stored_label").eqNullSafe(F.col("label")), "update")
    )
    return both.select("reading_id", action.alias("action"), "stored_label", "label")


def class_weights(labels: DataFrame) -> DataFrame:
    """Balanced weights n / (2 * n_c) per occurring class."""
    per = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return per.select(
        F.col("label").cast("int"),
        "n_rows",
        (total / (F.lit(2.0) * F.col("n_rows"))).alias("weight"),
    )


def incident_warnings(
    readings: DataFrame, incidents: DataFrame, rules: DataFrame, profile: str = "live", cfg: config.RiskConfig = config.DEFAULT_RISK
) -> DataFrame:
    """Per incident: readings and threshold violations in the look-back window, and the
    seconds that the first violation came before the incident. Incidents without
    readings have counts of 0."""
    broken = F.lit(0)
    for rule in load_rules(rules, profile).values():
        for bound, is_broken in ((rule.max_value, F.col(rule.sensor) > F.lit(rule.max_value)), (rule.min_value, F.col(rule.sensor) < F.lit(rule.min_value))):
            if bound is not None:
                broken = broken + F.coalesce(is_broken, F.lit(False)).cast("long")
    found = pre_incident_pairs(readings, incidents, cfg).withColumn("_broken", broken)
    counts = found.groupBy("incident_id").agg(
        F.count("*").alias("n_readings"),
        F.sum("_broken").alias("n_violations"),
        F.min(F.when(F.col("_broken") > 0, F.col("ts"))).alias("first_violation_ts"),
    )
    return (
        clean_incidents(incidents)
        .select("incident_id", "site_id", "occurred_at")
        .join(counts, "incident_id", "left")
        .fillna(0, ["n_readings", "n_violations"])
        .withColumn("lead_seconds", seconds_between(F.col("occurred_at"), F.col("first_violation_ts")))
    )


# --------------------------------------------------------------- backtest
def incidents_preceded_by(rows: DataFrame, incidents: DataFrame, keys: tuple[str, ...] = (), cfg: config.RiskConfig = config.DEFAULT_RISK) -> DataFrame:
    """Incidents (with the ``keys`` of the rows) that some row of their site came before, within the window.

    A window [t - length, t) touches two buckets of its length, one up to its end and one
    from its start. So a bucket's first and last time tell whether a row lies in the window,
    and rows and incidents are never paired.
    """
    window_us = cfg.risk_window_seconds * 1_000_000
    ts, t = F.unix_micros("ts"), F.unix_micros("occurred_at")
    spans = rows.withColumn("_bucket", _bucket("ts", window_us)).groupBy(*keys, "site_id", "_bucket")
    spans = spans.agg(F.min(ts).alias("_from"), F.max(ts).alias("_to"))
    windows = _incident_buckets(clean_incidents(incidents), window_us, 1, window_us)
    hits = windows.join(spans, ["site_id", "_bucket"]).where((F.col("_to") >= t - F.lit(window_us)) & (F.col("_from") < t))
    return hits.select(*keys, "incident_id").distinct()


def threshold_backtest(
    readings: DataFrame,
    incidents: DataFrame,
    rules: DataFrame,
    cooldown_seconds: int = config.DEFAULT_ALERTS.cooldown_seconds,
    num_chunks: int | None = None,
) -> DataFrame:
    """Per threshold profile, how its alerts agree with the incidents that followed.

    A false alert has no incident at its site within the risk window after it. An incident
    counts if its site has readings in the window before it; it is missed if none of them
    raised an alert. A profile without alerts gets a row of zeros.
    """
    # A few profiles of a few rules each.
    profiles = sorted(p for p, in rules.select("profile").distinct().collect())
    broken = [distinct_violations(readings, load_rules(rules, p)).withColumn("profile", F.lit(p)) for p in profiles]
    alerts = apply_cooldown(
        reduce(DataFrame.unionByName, broken).select("profile", "station_id", "site_id", "sensor", "bound", "ts", "reading_id"),
        ["profile", "station_id", "sensor", "bound"],
        ["ts", "reading_id"],
        cooldown_seconds,
        num_chunks,
    ).checkpoint()
    raised = label_rows(alerts, incidents).groupBy("profile").agg(F.count("*").alias("n_alerts"), F.count_if(F.col("label") == 0).alias("n_false_alerts"))
    warned = incidents_preceded_by(alerts, incidents, ("profile",)).groupBy("profile").agg(F.count("*").alias("n_warned"))
    seen = incidents_preceded_by(readings, incidents).agg(F.count("*").alias("n_incidents")).first()[0]
    found = rules.select("profile").distinct().join(raised, "profile", "left").join(warned, "profile", "left").fillna(0)
    return found.select(
        "profile",
        "n_alerts",
        "n_false_alerts",
        F.lit(seen).cast("long").alias("n_incidents"),
        "n_warned",
        (F.lit(seen) - F.col("n_warned")).cast("long").alias("n_missed"),
    )
