"""Readings upsert: one row per reading id, whatever the redeliveries and merges."""

import tempfile
from sitewatch.sources.ingest import merge_readings, stored_readings
from tests.compare import data_dir
from tests.test_edge_cases import readings


def test_merging_a_batch_twice_changes_nothing(spark):
    batch = readings(
        spark,
        [
            (1, "ST-1", 0, 15.0, float("nan"), 400.0),
            (1, "ST-1", 0, 15.0, float("nan"), 400.0),
            (2, "ST-1", 90_000, float("inf"), 60.0, 410.0),
        ],
    )
    path = tempfile.mkdtemp(prefix="upsert-") + "/table"
    merge_readings(spark, batch, path)
    merge_readings(spark, batch, path)
    rows = sorted(spark.read.parquet(path).select("reading_id", "temperature", "humidity").collect())
    assert [tuple(r) for r in rows] == [(1, 15.0, None), (2, None, 60.0)]


def test_a_second_load_keeps_what_is_stored(spark):
    rows = [(i, "ST-1", i * 60, 15.0, 60.0, 400.0) for i in range(130)]
    path = tempfile.mkdtemp(prefix="upsert-") + "/table"
    first, second = readings(spark, rows[:100]), readings(spark, rows[100:])
    for batch in (first, second, first, second):
        merge_readings(spark, batch, path)
    assert sorted(r[0] for r in spark.read.parquet(path).select("reading_id").collect()) == list(range(130))


def test_a_large_day_is_written_by_several_tasks(spark):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    path = tempfile.mkdtemp(prefix="upsert-") + "/table"
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        merge_readings(spark, readings(spark, [(i, "ST-1", 0, i / 7, 60.0, 400.0) for i in range(5_000)]), path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(spark.read.parquet(path).inputFiles()) > 1


def test_merges_go_on_after_a_stop_in_the_first_one(spark, tmp_path):
    for name, inside in (("missing", None), ("empty", ""), ("unfinished", "_temporary/0/day=2025-01-06")):
        if inside is not None:
            (tmp_path / name / inside).mkdir(parents=True)
        merge_readings(spark, readings(spark, [(1, "ST-1", 0, 15.0, 60.0, 400.0)]), str(tmp_path / name))
        assert stored_readings(spark, str(tmp_path / name)).count() == 1
