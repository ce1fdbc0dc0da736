"""Plan shapes that matter at scale: stored sequences keep their partitioning,
copies are removed before violations fan out, and sustained alerts match a loop."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from sitewatch import config
from sitewatch.operators import incidents as I
from sitewatch.operators import model as M
from sitewatch.operators import rolling as R
from sitewatch.operators import sequence
from sitewatch.operators import summaries as S
from sitewatch.operators import thresholds as TH
from sitewatch.sources.readings import station_sequence
from sitewatch.sources.tables import INCIDENTS, READINGS
from tests.compare import data_dir
from tests.test_edge_cases import T0, secs, series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chunk_summary_reuses_stored_partitioning(spark):
    r = spark.read.parquet(f"{data_dir('sf0.001')}/readings.parquet")
    seq = station_sequence(r, num_chunks=4)
    plan = _plan(seq.rows.groupBy(seq.key, "_chunk").agg(F.count(F.lit(1))))
    assert "Exchange" not in plan, plan
    windowed = seq.rows.withColumn("_prev", F.lag("ts").over(seq.chunk_window()))
    assert "Exchange" not in _plan(windowed)


def test_violations_deduplicate_readings_before_exploding(spark):
    r = spark.read.parquet(f"{data_dir('sf0.001')}/readings.parquet")
    rules = TH.load_rules(spark.read.parquet(f"{data_dir('sf0.001')}/threshold_rules.parquet"), "batch")
    plan = _plan(TH.distinct_violations(r, rules))
    # The generator runs after the one exchange, on distinct readings only.
    assert plan.index("Generate") < plan.index("Exchange"), plan


def test_sustained_alerts_match_a_plain_loop(spark):
    rnd = random.Random(11)
    preds = [1 if rnd.random() < 0.7 else 0 for _ in range(400)]
    r = series(spark, [float(i) for i in range(len(preds))])
    seq = station_sequence(r, num_chunks=7)
    rows = seq.rows.withColumn(
        "risk_prediction", F.element_at(F.array(*[F.lit(p) for p in preds]), F.col("reading_id").cast("int"))
    ).withColumn("risk_probability", F.lit(0.9))
    got = sorted(int(secs(h["alert_trigger_time"]) / 30) for h in M.sustained_risk_alerts(seq, rows).collect())
    expected, run = [], 0
    for i, p in enumerate(preds):
        run = run + 1 if p == 1 else 0
        if run == 3:
            expected.append(i)
    assert got == expected


def test_more_rows_make_more_chunks(spark, monkeypatch):
    monkeypatch.setattr(sequence, "CHUNK_ROWS", 10)
    seq = station_sequence(series(spark, [float(i) for i in range(100)]))
    assert seq.partitions == 10


def test_more_readings_spread_incident_pairs_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sequence, "CHUNK_ROWS", 10)
    readings = series(spark, [float(i) for i in range(100)])
    log = spark.createDataFrame([], INCIDENTS)
    plan = _plan(I.incident_conditions(readings, log))
    assert "hashpartitioning(incident_id" in plan and ", 10), REPARTITION_BY_NUM" in plan, plan
    # The statistics of an incident are taken where its pairs are.
    assert plan.count("Exchange hashpartitioning(incident_id") == 1, plan


def test_readings_are_exchanged_once_for_all_their_incidents(spark):
    readings = series(spark, [float(i) for i in range(100)])
    site = readings.first()["site_id"]
    times = [(f"I{i}", site, T0 + dt.timedelta(minutes=40, seconds=i)) for i in range(5)]
    log = spark.createDataFrame(times, "incident_id string, site_id string, occurred_at timestamp")
    log = log.select(*(F.col(f.name) if f.name in log.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in INCIDENTS))
    pairs = I.pre_incident_pairs(readings.union(readings), log.union(log))
    plan = _plan(pairs)
    # Readings are paired with incidents after their exchange, so what moves doesn't grow with the pairs.
    assert "hashpartitioning(site_id" in plan and "Exchange hashpartitioning(incident_id" not in plan, plan
    expected = {(name, r["reading_id"]) for name, _, t in times for r in readings.collect() if 1 <= secs(t) - secs(r["ts"]) <= 3600}
    assert len(expected) > 300
    assert sorted((r["incident_id"], r["reading_id"]) for r in pairs.collect()) == sorted(expected)


def test_late_readings_are_left_out_before_the_first_ones_are_ranked(spark):
    rnd = random.Random(5)
    hours = [("A", rnd.randrange(300)) for _ in range(2000)] + [("B", rnd.randrange(300)) for _ in range(9)]
    rows = [(i, s, s, dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h), None, float(i), None, None) for i, (s, h) in enumerate(hours)]
    readings = spark.createDataFrame(rows + rows[::3], READINGS)
    first = S.first_rows(readings, 10)
    # The ranking sorts rows below its limit only after the filter by time.
    assert "_until" in _plan(first).rpartition("WindowGroupLimit")[2], _plan(first)
    expected = [r[0] for s in "AB" for r in sorted((r for r in rows if r[1] == s), key=lambda r: (r[3], r[0]))[:10]]
    assert sorted(r["reading_id"] for r in first.collect()) == sorted(expected)


def test_features_need_no_exchange_of_the_rows(spark):
    seq = station_sequence(series(spark, [float(i) for i in range(100)]), num_chunks=4)
    plan = _plan(R.rolling_features(seq))
    assert "Exchange hashpartitioning" not in plan, plan


def test_scores_are_stored_once_without_the_features(spark):
    seq = station_sequence(series(spark, [1.0, 2.0, 4.0]), num_chunks=2)
    scored = seq.rows.withColumns({f: F.lit(0.0) for f in config.FEATURE_NAMES}).withColumn("risk_probability", F.lit(0.9))
    stored = M.scored_sequence(seq, scored)
    assert "risk_probability" in stored.rows.columns and not set(config.FEATURE_NAMES) & set(stored.rows.columns)
    assert stored.derive(stored.rows) is stored


@pytest.fixture
def static_plans(spark):
    """Plans that show before they run which parts are compiled."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def test_drift_is_aggregated_by_compiled_code(spark, static_plans):
    names = config.FEATURE_NAMES
    rows = spark.range(8).select(F.timestamp_seconds("id").alias("ts"), *(F.col("id").cast("double").alias(f) for f in names))
    trained = spark.createDataFrame([("v", f, 1.5, 2.0) for f in names], "model_version string, feature string, center double, scale double")
    drift = M.weekly_drift(rows, trained)
    aggregates = re.findall(r"(\*\(\d+\) )?HashAggregate", _plan(drift))
    assert aggregates and all(aggregates), _plan(drift)
    found = {r["feature"]: (r["n_readings"], r["shift"]) for r in drift.collect()}
    assert found == {f: (8, 1.0) for f in names}


def test_scoring_stays_short_enough_to_be_compiled(spark, static_plans):
    names = config.FEATURE_NAMES
    seq = M.feature_sequence(series(spark, [1.0, 2.0, 4.0]), num_chunks=2)
    ones = (1.0,) * len(names)
    baseline = M.Baseline(dict.fromkeys(config.SENSORS, 1.5), dict.fromkeys(config.SENSORS, 2.0))
    scored = M.score(M.feature_table(seq, baseline), M.RiskModel("v", names, ones, ones, ones, 0.5, 1.0))
    code = spark._jvm.PythonSQLUtils.explainString(scored.select("reading_id", "risk_probability")._jdf.queryExecution(), "codegen")
    # The JVM leaves methods above 8,000 bytes to its interpreter.
    assert max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)) < 8000


def test_features_that_are_no_finite_number_become_zero(spark):
    rows = spark.createDataFrame([(v,) for v in (None, float("nan"), float("inf"), float("-inf"), -2.5, 1.7e308)], "x double")
    assert [r["x"] for r in M._sanitize(rows, ["x"]).collect()] == [0.0, 0.0, 0.0, 0.0, -2.5, 1.7e308]
