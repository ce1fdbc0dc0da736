"""Condition of the sensors: silent and stuck ones, and how far they are off.

A station's rows are spread over chunks (see ``KeyedSequence``), so a busy station doesn't
land in one task. Each chunk is reduced to a few facts about its borders, and only these
are compared across chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewatch import config
from sitewatch.functions.columns import finite_sensors, seconds_between
from sitewatch.operators.sequence import CHUNK, LIDX, KeyedSequence
from sitewatch.operators.summaries import unpivot_sensors
from sitewatch.sources.readings import clean_readings

SERIES = ["station_id", "sensor"]


def _longest(runs: Column, since: Column) -> Column:
    """The run with most values; of equally long ones, the earliest."""
    return F.max_by(F.struct(runs.alias("n"), since.alias("since")), F.struct(runs, -F.unix_micros(since)))


def _runs_by_chunk(seq: KeyedSequence) -> DataFrame:
    """Per chunk and sensor with values: its first, last and longest run of equal values, and its widest gap."""
    values = unpivot_sensors(seq.rows, ["station_id", CHUNK, LIDX, "ts"]).where(F.col("value").isNotNull())
    w = Window.partitionBy("station_id", CHUNK, "sensor").orderBy(LIDX)
    before, before_ts = F.lag("value").over(w), F.lag("ts").over(w)
    values = values.withColumns(
        {
            "_new": F.when(before == F.col("value"), 0).otherwise(1),
            "_gap": F.coalesce(seconds_between(F.col("ts"), before_ts), F.lit(0.0)),
        }
    )
    values = values.withColumn("_run", F.sum("_new").over(w))
    runs = values.groupBy("station_id", CHUNK, "sensor", "_run").agg(
        F.count("*").alias("n"),
        F.min("value").alias("value"),
        F.min("ts").alias("since"),
        F.max("ts").alias("until"),
        F.max("_gap").alias("_gap"),
    )
    run = F.struct("value", "n", "since")
    return runs.groupBy("station_id", CHUNK, "sensor").agg(
        F.min_by(run, "_run").alias("_first"),
        F.max_by(run, "_run").alias("_last"),
        F.count("*").alias("_runs"),
        _longest(F.col("n"), F.col("since")).alias("_longest"),
        F.min("since").alias("_from"),
        F.max("until").alias("_to"),
        F.max("_gap").alias("_gap"),
    )


def _longest_runs(chunks: DataFrame) -> DataFrame:
    """Per station and sensor, the longest run of equal values, also across chunks."""
    first = F.struct(F.lit(0).alias("end"), "_first.*")
    last = F.struct(F.lit(1).alias("end"), "_last.*")
    ends = F.when(F.col("_runs") > 1, F.array(first, last)).otherwise(F.array(first))
    borders = chunks.select(*SERIES, CHUNK, F.explode(ends).alias("r")).select(*SERIES, CHUNK, "r.*")
    w = Window.partitionBy(*SERIES).orderBy(CHUNK, "end")
    # Only the first run of a chunk can go on from the chunk before.
    goes_on = (F.col("end") == 0) & (F.lag("value").over(w) == F.col("value"))
    borders = borders.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(w))
    joined = borders.groupBy(*SERIES, "_run").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
    runs = joined.select(*SERIES, "n", "since").unionByName(chunks.select(*SERIES, "_longest.*"))
    return runs.groupBy(*SERIES).agg(_longest(F.col("n"), F.col("since")).alias("_r")).select(
        *SERIES, F.col("_r.n").alias("longest_stuck"), F.col("_r.since").alias("stuck_since")
    )


def sensor_health(seq: KeyedSequence) -> DataFrame:
    """Per station and sensor: missing values, the longest time without a value, the longest stuck run.

    ``seq`` holds a station's distinct readings in order of time. Missing values neither end
    a run nor count in it. The time without a value also counts from the station's first
    reading and to its last. A sensor without any value gets a row, too.
    """
    stations = seq.rows.groupBy("station_id").agg(
        F.count("*").alias("n_readings"), F.min("ts").alias("_start"), F.max("ts").alias("_end"), *(F.count(s).alias(s) for s in config.SENSORS)
    )
    sensors = unpivot_sensors(stations, ["station_id", "n_readings", "_start", "_end"])
    chunks = _runs_by_chunk(seq).checkpoint()
    to_last = F.lag("_to").over(Window.partitionBy(*SERIES).orderBy(CHUNK))
    gaps = chunks.withColumn("_between", F.coalesce(seconds_between(F.col("_from"), to_last), F.lit(0.0)))
    gaps = gaps.groupBy(*SERIES).agg(
        F.max(F.greatest("_gap", "_between")).alias("_gap"), F.min("_from").alias("_from"), F.max("_to").alias("_to")
    )
    found = sensors.join(gaps, SERIES, "left").join(_longest_runs(chunks), SERIES, "left")
    ends = (seconds_between(F.col("_from"), F.col("_start")), seconds_between(F.col("_end"), F.col("_to")))
    silent = seconds_between(F.col("_end"), F.col("_start"))
    return found.select(
        *SERIES,
        "n_readings",
        (F.col("n_readings") - F.col("value")).cast("long").alias("n_missing"),
        F.when(F.col("_from").isNull(), silent).otherwise(F.greatest("_gap", *ends)).alias("longest_gap_seconds"),
        F.coalesce("longest_stuck", F.lit(0)).cast("long").alias("longest_stuck"),
        "stuck_since",
    )


# --------------------------------------------------------------- calibration
def nearest_values(probes: DataFrame, readings: DataFrame, within_seconds: int, num_chunks: int | None = None) -> DataFrame:
    """Each probe value with the station's value nearest in time, null if none is near enough.

    Columns: station_id, sensor, probe_id, probe_value, value. Of equally near values the
    earlier wins, then the one with the lowest reading id.
    """
    sensors = config.SENSORS
    # One row per station and time: many readings at one time can't crowd a chunk.
    by_id = {s: F.min_by(s, F.when(F.col(s).isNotNull(), F.col("reading_id"))) for s in sensors}
    measured = clean_readings(readings).groupBy("station_id", "ts").agg(*(v.alias(s) for s, v in by_id.items()))
    seen = {s: F.when(F.col(s).isNotNull(), F.struct(F.unix_micros("ts").alias("t"), F.col(s).alias("value"))) for s in sensors}
    measured = measured.select("station_id", "ts", *(v.alias(f"_{s}") for s, v in seen.items()))
    probed = finite_sensors(probes).select("station_id", "ts", "probe_id", *sensors)
    both = measured.unionByName(probed, allowMissingColumns=True)
    seq = KeyedSequence.build(both, "station_id", ["ts", "probe_id"], num_chunks=num_chunks)
    names = [f"_{s}" for s in sensors]
    carried = seq.carries(last=names, first=names)
    back, ahead = seq.chunk_window(), seq.reverse_chunk_window()
    rows = seq.rows.withColumns(
        {f"{end}{n}": F.last(n, ignorenulls=True).over(w) for n in names for end, w in (("_earlier", back), ("_later", ahead))}
    )
    rows = rows.where(F.col("probe_id").isNotNull()).join(carried, ["station_id", CHUNK], "left")
    at = F.unix_micros("ts")

    def nearest(sensor: str) -> Column:
        earlier = F.coalesce(f"_earlier_{sensor}", f"_before__{sensor}")
        later = F.coalesce(f"_later_{sensor}", f"_after__{sensor}")
        best = F.when(later["t"].isNull() | (at - earlier["t"] <= later["t"] - at), earlier).otherwise(later)
        return F.when(F.abs(best["t"] - at) <= within_seconds * 1_000_000, best["value"])

    pairs = F.array(*(F.struct(F.lit(s).alias("sensor"), F.col(s).alias("probe_value"), nearest(s).alias("value")) for s in sensors))
    pairs = rows.select("station_id", "probe_id", F.explode(pairs).alias("p")).select("station_id", "probe_id", "p.*")
    return pairs.where(F.col("probe_value").isNotNull())


def probe_calibration(pairs: DataFrame) -> DataFrame:
    """Per station and sensor, the median of what ``nearest_values`` found the sensor to be off."""
    # Without the noise of subtraction, the median has to keep only as many different
    # values as the sensors' resolution allows.
    off = F.round(F.col("probe_value") - F.col("value"), 9)
    return pairs.groupBy(*SERIES).agg(
        F.count("*").alias("n_probes"), F.count("value").alias("n_pairs"), F.round(F.median(off), 6).alias("correction")
    )
