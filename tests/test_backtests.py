"""The alert cooldown, threshold backtests, sensor health and feature drift against plain loops."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sitewatch import config
from sitewatch.operators import health, incidents
from sitewatch.plans import batch
from sitewatch.sources.readings import station_sequence
from sitewatch.sources.tables import Tables

START = dt.datetime(2025, 1, 6)


def after(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def plain_cooldown(rows, seconds=60):
    kept, last = set(), {}
    for key, ts, i in sorted(rows):
        if key not in last or (ts - last[key]).total_seconds() >= seconds:
            kept.add(i)
            last[key] = ts
    return kept


def test_threshold_backtest_equals_loop(spark, sf0001):
    t = Tables(spark, sf0001)
    read = {r.reading_id: r for r in t.readings.collect()}.values()
    happened = [(i.incident_id, i.site_id, i.occurred_at) for i in t.incidents.collect() if i.occurred_at]
    hour = dt.timedelta(hours=1)

    def concerned(site, ts):
        return {i for i, where, t in happened if where == site and t - hour <= ts < t}

    seen = set().union(*(concerned(r.site_id, r.ts) for r in read))
    want = {}
    for profile in {r.profile for r in t.threshold_rules.collect()}:
        found = []
        for rule in t.threshold_rules.where(F.col("profile") == profile).collect():
            for r in read:
                value = r[rule.sensor]
                if value is None or value in (float("inf"), float("-inf")):
                    continue
                if rule.max_value is not None and value > rule.max_value:
                    found.append(((r.station_id, rule.sensor, "max"), r.ts, (r.reading_id, rule.sensor, "max", r.site_id)))
                if rule.min_value is not None and value < rule.min_value:
                    found.append(((r.station_id, rule.sensor, "min"), r.ts, (r.reading_id, rule.sensor, "min", r.site_id)))
        kept = plain_cooldown(found)
        each = [concerned(i[3], ts) for _, ts, i in found if i in kept]
        warned = set().union(*each)
        want[profile] = (len(kept), sum(not e for e in each), len(seen), len(warned), len(seen) - len(warned))
    got = {r[0]: tuple(r[1:]) for r in batch.threshold_backtest(spark, sf0001).collect()}
    assert got == want


def test_profile_without_alerts_has_zeros(spark):
    readings = spark.createDataFrame(
        [(1, "a", "s", after(0), 20.0, 40.0, 500.0)],
        "reading_id long, station_id string, site_id string, ts timestamp, temperature double, humidity double, gas double",
    )
    log = spark.createDataFrame([("i", "s", after(3600), "Overheat", "Low"), ("j", "s", after(0), "Overheat", "Low")], "incident_id string, site_id string, occurred_at timestamp, type string, severity string")
    rules = spark.createDataFrame([("calm", "gas", 0.0, 900.0, "0", "900")], "profile string, sensor string, min_value double, max_value double, min_text string, max_text string")
    assert [tuple(r) for r in incidents.threshold_backtest(readings, log, rules).collect()] == [("calm", 0, 0, 1, 0, 1)]


@pytest.mark.parametrize("chunks", [1, 5])
def test_stuck_runs_and_gaps_cross_chunks(spark, chunks):
    # Made-up values of one sensor; the others never report.
    values = [5.0, 7.0, None, 7.0, 7.0, 5.0, float("nan"), 5.0, 5.0, None]
    rows = [(i, "a", "s", after(60 * i), v, None, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows + rows[:4], "reading_id long, station_id string, site_id string, ts timestamp, temperature double, humidity double, gas double")
    got = {r.sensor: tuple(r[2:]) for r in health.sensor_health(station_sequence(df, chunks)).collect()}
    assert got["temperature"] == (10, 3, 120.0, 3, after(60))
    assert got["gas"] == got["humidity"] == (10, 10, 540.0, 0, None)


def test_drift_equals_weekly_figures_of_the_feature_table(spark, sf0001):
    got = batch.model_drift(spark, sf0001).toPandas().set_index(["model_version", "feature", "week"])
    trained = Tables(spark, sf0001).risk_models.toPandas()
    for version, params in trained.groupby("model_version"):
        table = batch.feature_table(spark, sf0001, version).toPandas()
        week = (table["ts"] - table["ts"].dt.weekday.map(lambda d: dt.timedelta(days=d))).dt.date
        for p in params.itertuples():
            for monday, values in table.groupby(week)[p.feature]:
                row = got.loc[(version, p.feature, monday)]
                assert row.n_readings == len(values)
                assert row["shift"] == pytest.approx((values.mean() - p.center) / p.scale, rel=1e-6, abs=1e-9)
                assert row["spread"] == pytest.approx(values.std(ddof=0) / p.scale, rel=1e-6, abs=1e-9)
    assert len(got) == len(trained) * len({w for _, _, w in got.index})
    assert set(trained.feature) == set(config.FEATURE_NAMES)
