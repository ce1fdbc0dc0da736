"""Readings as the analyses see them: finite values, one row per reading id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitewatch import config
from sitewatch.functions.columns import finite_sensors
from sitewatch.operators.sequence import KeyedSequence

STATION = "station_id"
READING_ORDER = ("ts", "reading_id")


def clean_readings(readings: DataFrame, sensors=config.SENSORS) -> DataFrame:
    """NaN and infinite sensor values become NULL; nothing else changes."""
    return finite_sensors(readings, sensors)


def distinct_readings(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per reading id, holding ``reading_id`` and ``columns``.

    Redelivered copies are identical rows, so a hash ``distinct`` over the
    needed columns is exact.  It exchanges only those columns and aggregates
    partially before the shuffle, where ``dropDuplicates`` on the id alone
    keeps every other column as a sort-based ``first`` aggregate.
    """
    cols = list(readings.columns) if columns is None else ["reading_id", *[c for c in columns if c != "reading_id"]]
    sensors = [s for s in config.SENSORS if s in cols]
    return clean_readings(readings.select(*cols), sensors).distinct()


def station_sequence(readings: DataFrame, num_chunks: int | None = None) -> KeyedSequence:
    """Distinct, cleaned readings chunked per station in (ts, reading_id) order."""
    return KeyedSequence.build(
        clean_readings(readings),
        STATION,
        READING_ORDER,
        distinct_on="reading_id",
        num_chunks=num_chunks,
    )
