"""Features, scores and what follows from them, against plain loops over readings."""

import datetime as dt
import json
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitewatch import config
from sitewatch.operators import model as M
from sitewatch.plans import batch, monitoring
from sitewatch.sources.tables import MODEL_BASELINES, Tables
from tests.plain_features import SENSORS, clean, features, stations


def _close(a, b):
    return (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7))


def _probability(logit):
    return 1 / (1 + math.exp(-logit)) if logit > -700 else 0.0


def _plain_scores(t, version):
    """Per reading its features in model order, and its logit."""
    params = sorted(t.risk_models.filter(F.col("model_version") == version).collect(), key=lambda r: r["position"])
    base = {r["sensor"]: r for r in t.model_baselines.filter(F.col("model_version") == version).collect()}
    found = {}
    for rows in stations(t.readings.collect()).values():
        columns = []
        for s in SENSORS:
            columns += features([r[s] for r in rows], base[s]["mean"], base[s]["std"], params[0]["pct_scale"]).values()
        for row, values in zip(rows, zip(*columns)):
            logit = params[0]["intercept"] + sum(p["coefficient"] * (v - p["center"]) / p["scale"] for p, v in zip(params, values))
            found[row["reading_id"]] = (row, values, logit)
    return found


@pytest.fixture(scope="module")
def plain(spark, sf0001):
    t = Tables(spark, sf0001)
    return {version: _plain_scores(t, version) for version, in t.risk_models.select("model_version").distinct().collect()}


def test_features_equal_a_plain_loop(spark, sf0001, plain):
    expected = plain[M.DEFAULT_VERSION]
    rows = batch.feature_table(spark, sf0001, num_chunks=7).collect()
    assert len(rows) == len(expected)
    for row in rows:
        for name, value in zip(config.FEATURE_NAMES, expected[row["reading_id"]][1]):
            assert _close(row[name], value), (row["reading_id"], name, row[name], value)


def test_risk_scores_and_alerts_equal_a_plain_loop(spark, sf0001, plain):
    expected = plain[M.DEFAULT_VERSION]
    for row in batch.score_risk(spark, sf0001).collect():
        logit = expected[row["reading_id"]][2]
        assert _close(row["risk_probability"], _probability(logit))
        assert row["risk_prediction"] == int(logit > 0) or abs(logit) < 1e-9
    alerts = batch.alert_context(spark, sf0001).collect()
    assert {r["reading_id"] for r in alerts} == {i for i, (_, _, logit) in expected.items() if logit > 0}
    for row in alerts:
        reading = expected[row["reading_id"]][0]
        assert [row[s] for s in SENSORS] == [reading[s] for s in SENSORS]


def test_backtest_counts_incidents_in_the_next_hour(spark, sf0001, plain):
    incidents = {}
    for r in Tables(spark, sf0001).incidents.filter("occurred_at IS NOT NULL").collect():
        incidents.setdefault(r["site_id"], []).append(r["occurred_at"])
    rows = {r["model_version"]: r for r in batch.risk_model_backtest(spark, sf0001).collect()}
    assert set(rows) == set(plain)
    for version, scores in plain.items():
        counts = {(p, a): 0 for p in (True, False) for a in (True, False)}
        for reading, _, logit in scores.values():
            times = incidents.get(reading["site_id"], ())
            counts[logit > 0, any(dt.timedelta(0) < t - reading["ts"] <= dt.timedelta(hours=1) for t in times)] += 1
        hits, false_alarms, misses, quiet = (counts[key] for key in ((True, True), (True, False), (False, True), (False, False)))
        expected = (hits, false_alarms, misses, quiet, hits / (hits + false_alarms) if hits + false_alarms else None, hits / (hits + misses))
        assert tuple(rows[version])[1:] == expected


def test_a_model_without_a_baseline_for_a_sensor_is_refused(spark):
    rows = [(1, "v", "temperature", 15.0, 1.0, 14.0, 16.0), (2, "v", "gas", None, 1.0, 1.0, 1.0)]
    with pytest.raises(ValueError, match="humidity, gas"):
        M.load_baseline(spark.createDataFrame(rows, MODEL_BASELINES), "v")


def test_chart_documents_are_json_without_nan(spark, sf0001, plain):
    expected = {}
    for row, values, logit in plain[M.DEFAULT_VERSION].values():
        expected.setdefault(row["station_id"], []).append((row, logit))
    found = monitoring.chart_json(spark, sf0001, max_points=40).collect()
    assert {r["station_id"] for r in found} == set(expected)

    def refuse(text):
        raise ValueError(text)

    rules = {r["sensor"]: r for r in Tables(spark, sf0001).threshold_rules.filter("profile = 'live'").collect()}
    for row in found:
        document = json.loads(row["document"], parse_constant=refuse)
        rows = expected[row["station_id"]]
        step = len(rows) // 40 if len(rows) > 40 else 1
        places = range(0, len(rows), step)[:40]
        assert row["n_points"] == len(places) == len(document["timestamps"])
        times = [dt.datetime.fromisoformat(x).timestamp() for x in document["timestamps"]]
        assert times == [rows[i][0]["ts"].replace(tzinfo=dt.timezone.utc).timestamp() for i in places]
        assert all(_close(a, _probability(rows[i][1])) for a, i in zip(document["risk_probability"], places))
        for sensor, name in zip(SENSORS, ("temperature", "humidity", "air_quality")):
            assert document["sensors"][name] == [clean(rows[i][0][sensor]) for i in places]
            for i, mean in zip(places, document["moving_averages"][name]):
                window = [r[sensor] for r, _ in rows[max(0, i - 29) : i + 1] if r[sensor] is not None]
                assert _close(mean, statistics.fmean(window) if window else None)
            assert len(set(document["baselines"][name])) == 1
            assert document["thresholds"][name] == {"max": rules[sensor]["max_value"], "min": rules[sensor]["min_value"]}
