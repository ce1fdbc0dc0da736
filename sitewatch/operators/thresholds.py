"""Threshold rules, violations and the per-station violation profile."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch import config
from sitewatch.sources.readings import clean_readings


@dataclass(frozen=True)
class Rule:
    """Bounds of one sensor; a None bound is not checked."""

    sensor: str
    min_value: float | None
    max_value: float | None
    min_text: str | None
    max_text: str | None


def load_rules(rules: DataFrame, profile: str) -> dict[str, Rule]:
    """The rules of one profile, keyed by sensor.

    The rules table is configuration: at most one row per profile and sensor.
    It is read to the driver and the bounds become literals of the plan, so
    violation filters reach the Parquet scan instead of joining every reading.
    """
    rows = rules.filter(F.col("profile") == profile).collect()
    out: dict[str, Rule] = {}
    for r in rows:
        if r["sensor"] in out:
            raise ValueError(f"profile {profile!r} has two rules for {r['sensor']!r}")
        out[r["sensor"]] = Rule(
            r["sensor"],
            None if r["min_value"] is None or r["min_value"] != r["min_value"] else float(r["min_value"]),
            None if r["max_value"] is None or r["max_value"] != r["max_value"] else float(r["max_value"]),
            r["min_text"],
            r["max_text"],
        )
    if not out:
        raise ValueError(f"no threshold rules for profile {profile!r}")
    return out


def _ordered(rules: dict[str, Rule]) -> list[tuple[int, Rule]]:
    known = [(config.SENSORS.index(s), r) for s, r in rules.items() if s in config.SENSORS]
    return sorted(known, key=lambda t: t[0])


def any_violation(rules: dict[str, Rule]) -> Column:
    """True when some sensor breaks some bound (NULL and NaN never do)."""
    cond = F.lit(False)
    for _, r in _ordered(rules):
        x = F.col(r.sensor)
        if r.max_value is not None:
            cond = cond | (x > F.lit(r.max_value))
        if r.min_value is not None:
            cond = cond | (x < F.lit(r.min_value))
    return cond


def violation_candidates(readings: DataFrame, rules: dict[str, Rule], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (reading row, sensor, broken bound), copies not yet removed.

    Input sensors must already be finite-or-NULL.  Columns: reading_id,
    station_id, site_id, ts, sensor, sensor_pos, bound ('max'/'min'), value,
    threshold, type, limit_text.
    """
    entries = []
    for pos, r in _ordered(rules):
        x = F.col(r.sensor)
        for bound, limit, text, kind, op in (
            ("max", r.max_value, r.max_text, config.MAX_EXCEEDED, "gt"),
            ("min", r.min_value, r.min_text, config.MIN_EXCEEDED, "lt"),
        ):
            if limit is None:
                continue
            broken = x > F.lit(limit) if op == "gt" else x < F.lit(limit)
            sign = "> " if op == "gt" else "< "
            entries.append(
                F.when(
                    broken,
                    F.struct(
                        F.lit(r.sensor).alias("sensor"),
                        F.lit(pos).alias("sensor_pos"),
                        F.lit(bound).alias("bound"),
                        x.alias("value"),
                        F.lit(sign + (text or "")).alias("threshold"),
                        F.lit(kind).alias("type"),
                        F.lit(text).alias("limit_text"),
                    ),
                )
            )
    hits = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return (
        readings.filter(any_violation(rules))
        .select("reading_id", "station_id", "site_id", "ts", *keep, F.explode(hits).alias("v"))
        .select("reading_id", "station_id", "site_id", "ts", *keep, "v.*")
    )


def distinct_violations(readings: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """Violations of distinct readings.

    Copies are removed after the violation filter and before one row per
    broken bound is generated, so only violating readings, with just the
    columns a violation needs, are shuffled (partially aggregated first).
    """
    sensors = [r.sensor for _, r in _ordered(rules)]
    # The same bounds on the raw values keep every finite violation (NaN and
    # infinities pass too and are dropped after cleaning); written on plain
    # columns they reach the Parquet scan as pushed filters.
    hits = (
        clean_readings(readings.filter(any_violation(rules)))
        .filter(any_violation(rules))
        .select("reading_id", "station_id", "site_id", "ts", *sensors)
        .distinct()
    )
    return violation_candidates(hits, rules)


def threshold_violations(readings: DataFrame, rules: DataFrame, profile: str = "batch") -> DataFrame:
    """Every sensor value strictly outside a bound of the profile."""
    v = distinct_violations(readings, load_rules(rules, profile))
    return v.select(
        "reading_id",
        "station_id",
        "ts",
        "sensor",
        "value",
        "threshold",
        "type",
    )


def violation_profile(readings: DataFrame, rules: DataFrame, profile: str = "live") -> DataFrame:
    """Per station and ruled sensor: observed range and counts above and below.

    The range is a plain aggregate (copies do not change a minimum), and the
    counts come from the deduplicated violations, so only violating rows are
    exchanged by reading id.
    """
    ruled = load_rules(rules, profile)
    sensors = [r.sensor for _, r in _ordered(ruled)]
    clean = clean_readings(readings)
    ranges = clean.groupBy("station_id").agg(
        *[F.min(s).alias(f"min_{s}") for s in sensors],
        *[F.max(s).alias(f"max_{s}") for s in sensors],
    )
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("sensor"),
                    F.col(f"min_{s}").alias("observed_min"),
                    F.col(f"max_{s}").alias("observed_max"),
                )
                for s in sensors
            ]
        )
    )
    ranges = ranges.select("station_id", stack.alias("r")).select("station_id", "r.*")
    counts = (
        distinct_violations(readings, ruled)
        .groupBy("station_id", "sensor")
        .agg(
            F.count_if(F.col("bound") == "max").alias("n_above"),
            F.count_if(F.col("bound") == "min").alias("n_below"),
        )
    )
    return ranges.join(counts, ["station_id", "sensor"], "left").select(
        "station_id",
        "sensor",
        "observed_min",
        "observed_max",
        F.coalesce("n_above", F.lit(0)).cast("bigint").alias("n_above"),
        F.coalesce("n_below", F.lit(0)).cast("bigint").alias("n_below"),
    )
