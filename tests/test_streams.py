"""Streaming jobs, replayed over several restarts, equal their batch twins."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitewatch.plans import batch
from sitewatch.operators import thresholds
from sitewatch.sources.tables import Tables
from sitewatch.streaming import jobs
from tests.compare import frames_equal


def same(a, b, cols):
    return frames_equal(a.select(*cols).toPandas(), b.select(*cols).toPandas())


def test_stream_violations_equal_batch(spark, sf0001):
    got = jobs.stream_violations(spark, sf0001)
    want = batch.threshold_violations(spark, sf0001, profile="live")
    assert not same(got, want, want.columns)


def test_stream_cooldown_equals_batch_feed(spark, sf0001):
    got = jobs.stream_cooldown(spark, sf0001)
    want = batch.violation_alert_feed(spark, sf0001)
    cols = ["station_id", "ts", "reading_id", "title", "type"]
    assert not same(got, want, cols)


def test_stream_latest_readings_equal_batch(spark, sf0001):
    got = jobs.stream_latest_readings(spark, sf0001)
    assert not same(got, batch.latest_readings(spark, sf0001), got.columns)


def test_stream_daily_means_equal_batch(spark, sf0001):
    got = jobs.stream_daily_means(spark, sf0001)
    want = batch.daily_means(spark, sf0001)
    assert not same(got, want, want.columns)


def test_stream_incident_conditions_equal_batch(spark, sf0001):
    got = jobs.stream_incident_conditions(spark, sf0001)
    want = batch.incident_conditions(spark, sf0001)
    assert not same(got, want, want.columns)


def test_aligned_stream_carries_latest_values(spark, sf0001):
    wide = jobs.align_sensor_stream(spark, sf0001).toPandas().sort_values(["station_id", "ts", "msg_id"])
    decoded = jobs.decode_message_stream(spark, sf0001).toPandas().sort_values(["station_id", "ts", "msg_id"])
    expected = {}
    for st, g in decoded.groupby("station_id"):
        last = {"temperature": None, "humidity": None, "gas": None}
        for r in g.itertuples():
            last[r.sensor] = r.value
            expected[r.msg_id] = tuple(last[s] for s in ("temperature", "humidity", "gas"))
    got = {r.msg_id: (r.temperature, r.humidity, r.gas) for r in wide.itertuples()}
    def clean(t):
        # pandas reads missing values back as NaN
        return tuple(None if v != v else v for v in t)

    assert {k: clean(v) for k, v in got.items()} == {k: clean(v) for k, v in expected.items()}


def test_features_and_risk_alerts_dont_depend_on_where_batches_end(spark, sf0001):
    for job in (jobs.stream_features, jobs.stream_risk_alerts):
        whole, cut = job(spark, sf0001, slices=1), job(spark, sf0001, slices=3)
        assert not same(whole, cut, whole.columns)
    features = jobs.stream_features(spark, sf0001, slices=2)
    readings = batch.Tables(spark, sf0001).readings
    assert features.count() == readings.select("reading_id").distinct().count()


def _shuffled(table, parts):
    """The rows dealt out at random, copies of a row included."""
    return [table.filter(F.pmod(F.xxhash64(table.columns[0]), F.lit(parts)) == i) for i in range(parts)]


def test_messages_in_any_order_give_the_rows_of_sorted_ones(spark, sf0001, monkeypatch):
    monkeypatch.setattr(jobs, "MESSAGE_LATENESS", "60 DAYS")
    messages = Tables(spark, sf0001).sensor_messages
    got, _ = jobs.aligned_messages(spark, _shuffled(messages, 3))
    want = jobs.align_sensor_stream(spark, sf0001, slices=1)
    assert got.count() == want.count() > 0
    assert not same(got, want, want.columns)


def test_cooldown_of_readings_in_any_order_follows_their_time(spark, sf0001, monkeypatch):
    monkeypatch.setattr(jobs, "READING_LATENESS", "60 DAYS")
    t = Tables(spark, sf0001)
    got = jobs.alerts_after_cooldown(spark, _shuffled(t.readings, 3), thresholds.load_rules(t.threshold_rules, "live"))
    want = batch.violation_alert_feed(spark, sf0001)
    assert not same(got, want, ["station_id", "ts", "reading_id", "title", "type"])


def test_rows_that_come_too_late_are_reported(spark, monkeypatch):
    monkeypatch.setattr(jobs, "MESSAGE_LATENESS", "1 HOUR")
    schema = "msg_id long, topic string, payload binary, arrived_at timestamp, retained boolean"
    start = dt.datetime(2025, 1, 6)
    parts = [
        spark.createDataFrame([(i, "sites/S/ST/temperature", b"21", start + dt.timedelta(hours=h), False)], schema)
        for i, h in enumerate((0, 10, 20, 1))
    ]
    with pytest.warns(UserWarning, match="1 rows came too late"):
        wide, _ = jobs.aligned_messages(spark, parts)
    assert sorted(r["msg_id"] for r in wide.collect()) == [0, 1, 2]


def test_stream_daily_trends_equal_batch(spark, sf0001):
    got = jobs.stream_daily_trends(spark, sf0001)
    want = batch.daily_trends(spark, sf0001)
    assert want.count() > 0
    assert not same(got, want, want.columns)


def test_sensor_snapshot_holds_the_last_message_of_each_sensor(spark, sf0001):
    decoded = jobs.decode_message_stream(spark, sf0001).toPandas().sort_values(["ts", "msg_id"])
    want = decoded.groupby(["station_id", "sensor"], as_index=False).last().set_index(["station_id", "sensor"])
    got = jobs.stream_sensor_snapshot(spark, sf0001).toPandas().set_index(["station_id", "sensor"])
    assert len(got) == len(want)
    for key, row in want.iterrows():
        assert (got.loc[key, "value"], got.loc[key, "ts"]) == (row["value"], row["ts"])
        assert got.loc[key, "last_updated"] == row["ts"].strftime("%Y/%m/%d %H:%M:%S")
