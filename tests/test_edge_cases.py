"""Hand-worked cases for the operators, on small tables built here.

Several tests force many tiny chunks so that chunk borders, carries and halo
rows are crossed even on a handful of rows.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sitewatch import config
from sitewatch.operators import incidents as I
from sitewatch.operators import model as M
from sitewatch.operators import rolling as R
from sitewatch.operators import summaries as S
from sitewatch.operators import thresholds as TH
from sitewatch.sources.ingest import calibrate_gas
from sitewatch.sources.readings import station_sequence
from sitewatch.sources.tables import INCIDENTS, READINGS, THRESHOLD_RULES

T0 = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)


def secs(ts) -> float:
    """Seconds after T0 of a collected timestamp (sessions run in UTC)."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (ts - T0.replace(tzinfo=None)).total_seconds()


def readings(spark, rows):
    """rows: (reading_id, station, seconds, temperature, humidity, gas)."""
    data = [
        (rid, st, "SITE-A", T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s), t, h, g)
        for rid, st, s, t, h, g in rows
    ]
    return spark.createDataFrame(data, READINGS)


def series(spark, values, sensor="temperature", station="ST-1"):
    rows = []
    for i, v in enumerate(values):
        vals = {"temperature": None, "humidity": None, "gas": None}
        vals[sensor] = v
        rows.append((i + 1, station, i * 30, vals["temperature"], vals["humidity"], vals["gas"]))
    return readings(spark, rows)


def column(df, name, order="reading_id"):
    return [r[0] for r in df.orderBy(order).select(name).collect()]


RULES = [
    (1, "batch", "temperature", 13.0, 20.0, "13.0", "20.0"),
    (2, "batch", "humidity", 61.5, 63.5, "61.5", "63.5"),
    (3, "batch", "gas", None, 2500.0, None, "2500.0"),
]


def test_threshold_bounds_are_strict_and_null_safe(spark):
    r = series(spark, [12.9, 13.0, 20.0, 20.1, None, float("nan")])
    v = TH.threshold_violations(r, spark.createDataFrame(RULES, THRESHOLD_RULES), "batch")
    got = sorted((row["value"], row["type"], row["threshold"]) for row in v.collect())
    assert got == [(12.9, "Minimum Exceeded", "< 13.0"), (20.1, "Maximum Exceeded", "> 20.0")]


def test_gas_calibration_examples(spark):
    s = spark.createDataFrame([(i, "ST-1", T0, a) for i, a in enumerate([0, 81, 82, 512, None])], "sample_id long, station_id string, ts timestamp, adc int")
    got = calibrate_gas(s).orderBy("sample_id").collect()
    assert [r["ppm"] for r in got] == [0.0, 0.0, 1.220703125, 6562.5, None]
    assert [r["preheating"] for r in got] == [False, True, False, False, None]


@pytest.mark.parametrize("chunks", [1, 3])
def test_forward_fill_and_fill_gaps(spark, chunks):
    r = series(spark, [None, 5.0, None, 7.0])
    seq = station_sequence(r, num_chunks=chunks)
    assert column(R.forward_fill(seq), "temperature") == [0.0, 5.0, 5.0, 7.0]
    assert column(R.fill_gaps(seq), "temperature") == [5.0, 5.0, 5.0, 7.0]
    # A sensor with no value at all becomes 0.
    assert column(R.fill_gaps(seq), "gas") == [0.0, 0.0, 0.0, 0.0]


@pytest.mark.parametrize("chunks", [1, 4])
def test_moving_average_and_rolling_std(spark, chunks):
    r = series(spark, [1.0, 2.0, 3.0, 4.0])
    seq = station_sequence(r, num_chunks=chunks)
    cfg = config.FeatureConfig(short_window=3, long_window=2, rstd_window=3)
    f = R.rolling_features(seq, cfg=cfg, parts=["mavg", "rstd"])
    assert column(f, "temperature_mavg_short") == [1.0, 1.5, 2.0, 3.0]
    assert column(f, "temperature_mavg_long") == [1.0, 1.5, 2.5, 3.5]
    stds = column(f, "temperature_rstd_short")
    assert stds[0] == 0.0 and math.isclose(stds[1], math.sqrt(0.5)) and stds[2:] == [1.0, 1.0]


@pytest.mark.parametrize("chunks", [1, 3])
def test_percent_change_skips_zeros(spark, chunks):
    r = series(spark, [10.0, 0.0, 15.0, 15.0])
    f = R.rolling_features(station_sequence(r, num_chunks=chunks), parts=["roc_pct", "roc"])
    assert column(f, "temperature_roc_pct") == [0.0, 0.0, 0.5, 0.0]
    assert column(f, "temperature_roc") == [0.0, -10.0, 15.0, 0.0]


@pytest.mark.parametrize("chunks", [1, 3])
def test_ewma_example_and_gaps(spark, chunks):
    r = series(spark, [None, 31.0, 62.0, None, 64.0])
    f = R.rolling_features(station_sequence(r, num_chunks=chunks), parts=["ewma"])
    got = column(f, "temperature_ewma")
    assert got[0] is None
    assert [round(x, 9) for x in got[1:]] == [31.0, 33.0, 33.0, 35.0]


def test_ewma_long_series_matches_recurrence(spark):
    import random

    rnd = random.Random(7)
    values = [None if rnd.random() < 0.1 else rnd.uniform(0, 100) for _ in range(2500)]
    r = series(spark, values)
    f = R.rolling_features(station_sequence(r, num_chunks=5), parts=["ewma"])
    got = column(f, "temperature_ewma")
    alpha, y, expected = 2 / 31, None, []
    for v in values:
        if v is not None:
            y = v if y is None else (1 - alpha) * y + alpha * v
        expected.append(y)
    for a, b in zip(got, expected):
        assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-10)


def test_sustained_alert_on_third_positive(spark):
    preds = [1, 1, 0, 1, 1, 1, 1, 0, 1, 1, 1]
    r = series(spark, [float(i) for i in range(len(preds))])
    seq = station_sequence(r, num_chunks=4)
    rows = seq.rows.withColumn("risk_prediction", F.element_at(F.array(*[F.lit(p) for p in preds]), F.col("reading_id").cast("int")))
    rows = rows.withColumn("risk_probability", F.lit(0.9))
    hits = M.sustained_risk_alerts(seq, rows).orderBy("alert_trigger_time").collect()
    start = [secs(h["sequence_start_time"]) / 30 for h in hits]
    trig = [secs(h["alert_trigger_time"]) / 30 for h in hits]
    assert trig == [5, 10] and start == [3, 8]


def test_alert_ids_keep_growing_past_three_digits(spark):
    assert spark.range(1).select(F.format_string("A%03d", F.lit(1000))).first()[0] == "A1000"
    from sitewatch.functions.columns import alert_id

    assert spark.range(1).select(alert_id(F.lit(1000)), alert_id(F.lit(7))).first() == ("A1000", "A007")


def test_baseline_and_zscore_of_single_and_constant_series(spark):
    r = readings(spark, [(1, "ST-1", 0, 5.0, 62.0, None), (2, "ST-2", 0, 5.0, 62.0, None), (3, "ST-2", 30, 5.0, 62.0, None)])
    b = {(x["station_id"], x["sensor"]): x for x in M.baseline_stats(r).collect()}
    assert b[("ST-1", "temperature")]["std"] is None
    assert b[("ST-2", "temperature")]["std"] == 0.0
    base = M.Baseline({"temperature": 5.0}, {"temperature": 0.0})
    z = M.baseline_columns(r, base, ["temperature"]).select("temperature_zscore").collect()
    assert all(x[0] == 0.0 for x in z)


def incidents(spark, seconds):
    rows = [(f"INC{i}", "SITE-A", T0 + dt.timedelta(seconds=s), T0, "Gas Leak", "High", None) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, INCIDENTS)


def test_label_and_pre_incident_windows(spark):
    t = 7200.0
    offsets = [3601, 3600, 1, 0.5, 0]
    r = readings(spark, [(i + 1, "ST-1", t - o, 1.0, 1.0, 1.0) for i, o in enumerate(offsets)])
    labels = column(I.incident_labels(r, incidents(spark, [t])), "label")
    assert labels == [0, 1, 1, 1, 0]
    pairs = I.pre_incident_readings(r, incidents(spark, [t]))
    assert sorted(x["reading_id"] for x in pairs.collect()) == [2, 3]


def test_overlapping_incidents_give_one_label_and_two_pairs(spark):
    r = readings(spark, [(1, "ST-1", 5000, 1.0, 1.0, 1.0)])
    inc = incidents(spark, [5600, 6000])
    assert I.incident_labels(r, inc).count() == 1
    assert I.pre_incident_readings(r, inc).count() == 2


def test_daily_trend_skips_missing_days_and_handles_constants(spark):
    day = 86400
    r = readings(
        spark,
        [(1, "ST-1", 0, 10.0, 5.0, None), (2, "ST-1", day, 12.0, 5.0, None), (3, "ST-1", 8 * day, 14.0, 5.0, None)],
    )
    t = {x["sensor"]: x for x in S.daily_trends(r).collect()}
    assert math.isclose(t["temperature"]["slope_per_day"], 2.0)
    assert math.isclose(t["temperature"]["intercept"], 10.0)
    assert math.isclose(t["temperature"]["r_squared"], 1.0)
    assert t["humidity"]["slope_per_day"] == 0.0 and t["humidity"]["r_squared"] == 0.0
    corr = {(x["sensor_a"], x["sensor_b"]): x["correlation"] for x in S.sensor_correlation(r).collect()}
    assert corr[("temperature", "humidity")] is None


def test_trend_needs_36_hours(spark):
    short = readings(spark, [(1, "ST-1", 0, 1.0, 1.0, 1.0), (2, "ST-1", 35 * 3600 + 59 * 60, 2.0, 1.0, 1.0)])
    enough = readings(spark, [(1, "ST-1", 0, 1.0, 1.0, 1.0), (2, "ST-1", 36 * 3600, 2.0, 1.0, 1.0)])
    assert S.daily_trends(short).count() == 0
    assert S.daily_trends(enough).count() == 3


def test_type_pivot_weights_incidents_equally(spark):
    c = spark.createDataFrame(
        [("I1", "Gas Leak", "temperature", 10.0), ("I2", "Gas Leak", "temperature", 20.0)],
        "incident_id string, incident_type string, sensor string, mean_pre_incident double",
    )
    assert I.incident_type_pivot(c).first()["temperature"] == 15.0


def test_class_weights_example(spark):
    labels = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int")
    w = {r["label"]: r["weight"] for r in I.class_weights(labels).collect()}
    assert math.isclose(w[0], 2 / 3) and math.isclose(w[1], 2.0)


def test_downsample_keeps_the_oldest_thousand(spark):
    r = readings(spark, [(i, "ST-1", i, 1.0, 1.0, 1.0) for i in range(1999)])
    kept = S.downsample_positions(station_sequence(r, num_chunks=4), 1000)
    pos = sorted(x["position"] for x in kept.collect())
    assert pos == list(range(1000))


def test_constant_sensors_have_no_trend(spark):
    rows, n = [], 0
    for day in range(5):
        for i in range(3 + 7 * day):
            n += 1
            rows.append((n, "ST-1", day * 86_400 + i * 60, 0.1, 17.3, 410.1))
    found = S.daily_trends(readings(spark, rows)).collect()
    assert [r["r_squared"] for r in found] == [0.0] * 3
