"""Per-station summaries: extent, daily means and trends, correlations,
latest values, the recent buffer and chart downsampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewatch import config
from sitewatch.functions.columns import utc_format
from sitewatch.operators.sequence import POS, KeyedSequence, size_checked_broadcast
from sitewatch.sources.readings import clean_readings, distinct_readings


def unpivot_sensors(df: DataFrame, ids: list[str], sensors=config.SENSORS) -> DataFrame:
    """Long form: one row per id row and sensor, with ``sensor`` and ``value``."""
    return df.unpivot(ids, list(sensors), "sensor", "value")


def series_extent(readings: DataFrame) -> DataFrame:
    """Per station: distinct readings, first and last ts, and the span in seconds."""
    counts = readings.select("station_id", "reading_id").distinct().groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_readings")
    )
    ext = readings.groupBy("station_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return ext.join(counts, "station_id").select(
        "station_id",
        "n_readings",
        "first_ts",
        "last_ts",
        ((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)).alias("span_seconds"),
    )


def daily_means(readings: DataFrame, sensors=config.SENSORS) -> DataFrame:
    """Mean and count of each sensor per station and UTC day, days with values only."""
    long = unpivot_sensors(distinct_readings(readings, ["station_id", "ts", *sensors]), ["station_id", "ts"], sensors)
    return (
        long.filter(F.col("value").isNotNull())
        .groupBy("station_id", "sensor", F.to_date("ts").alias("day"))
        .agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n_values"))
    )


def trend_lines(daily: DataFrame, cfg: config.TrendConfig = config.DEFAULT_TRENDS) -> DataFrame:
    """Least-squares line through each (station, sensor)'s daily means.

    The regressor is the position among days that have values, so missing
    days are skipped.  R squared is 0 for means that differ by rounding only.
    """
    w = Window.partitionBy("station_id", "sensor").orderBy("day")
    numbered = daily.withColumn("_x", (F.row_number().over(w) - 1).cast("double"))
    fit = numbered.groupBy("station_id", "sensor").agg(
        F.regr_slope("mean", "_x").alias("slope_per_day"),
        F.regr_intercept("mean", "_x").alias("intercept"),
        F.regr_r2("mean", "_x").alias("_r2"),
        (F.max("mean") - F.min("mean") <= cfg.constant_within * F.max(F.abs("mean"))).alias("_constant"),
        F.count(F.lit(1)).alias("data_points"),
    ).filter(F.col("data_points") >= cfg.min_days)
    slope = F.col("slope_per_day")
    r2 = F.when(F.col("_constant"), F.lit(0.0)).otherwise(F.col("_r2"))
    return fit.select(
        "station_id",
        "sensor",
        "slope_per_day",
        "intercept",
        r2.alias("r_squared"),
        "data_points",
        F.when(slope > cfg.direction_slope, "increasing")
        .when(slope < -cfg.direction_slope, "decreasing")
        .otherwise("stable")
        .alias("direction"),
        F.when((F.abs(slope) > cfg.notable_slope) & (r2 > cfg.notable_r2), "notable").otherwise("minimal").alias("strength"),
    )


def daily_trends(readings: DataFrame, cfg: config.TrendConfig = config.DEFAULT_TRENDS) -> DataFrame:
    """Trend lines for stations whose readings span at least 36 hours."""
    span = readings.groupBy("station_id").agg(
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / F.lit(1_000_000.0)).alias("_span")
    )
    ok = span.filter(F.col("_span") >= cfg.min_span_seconds).select("station_id")
    daily = daily_means(readings).join(ok, "station_id", "left_semi")
    return trend_lines(daily, cfg)


def daily_trend_forecast(readings: DataFrame, cfg: config.TrendConfig = config.DEFAULT_TRENDS) -> DataFrame:
    """Value of each daily trend line one day past its last day with values."""
    last = daily_means(readings).groupBy("station_id", "sensor").agg(F.max("day").alias("last_day"))
    return daily_trends(readings, cfg).join(last, ["station_id", "sensor"]).select(
        "station_id",
        "sensor",
        "last_day",
        F.date_add("last_day", 1).alias("forecast_day"),
        (F.col("intercept") + F.col("slope_per_day") * F.col("data_points")).alias("forecast"),
    )


def sensor_correlation(readings: DataFrame, sensors=config.SENSORS) -> DataFrame:
    """Pearson correlation of each sensor pair per station over complete pairs."""
    r = distinct_readings(readings, ["station_id", *sensors])
    pairs = [(a, b) for i, a in enumerate(sensors) for b in sensors[i + 1 :]]
    aggs = []
    for a, b in pairs:
        aggs += [
            F.regr_count(b, a).alias(f"{a}__{b}__n"),
            F.regr_sxy(b, a).alias(f"{a}__{b}__sxy"),
            F.regr_sxx(b, a).alias(f"{a}__{b}__sxx"),
            F.regr_syy(b, a).alias(f"{a}__{b}__syy"),
        ]
    per = r.groupBy("station_id").agg(*aggs)
    rows = []
    for a, b in pairs:
        n, sxy, sxx, syy = (F.col(f"{a}__{b}__{k}") for k in ("n", "sxy", "sxx", "syy"))
        corr = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        rows.append(F.struct(F.lit(a).alias("sensor_a"), F.lit(b).alias("sensor_b"), n.alias("n_pairs"), corr.alias("correlation")))
    return per.select("station_id", F.explode(F.array(*rows)).alias("c")).select("station_id", "c.*")


def latest_readings(readings: DataFrame, sensors=config.SENSORS) -> DataFrame:
    """Last non-null value of each sensor per station by (ts, reading_id).

    ``max_by`` aggregates partially on the map side, so only one candidate per
    station and task is exchanged; copies are identical and need no dedup.
    """
    long = unpivot_sensors(clean_readings(readings), ["station_id", "ts", "reading_id"], sensors).filter(
        F.col("value").isNotNull()
    )
    best = long.groupBy("station_id", "sensor").agg(
        F.max_by(F.struct("value", "ts", "reading_id"), F.struct("ts", "reading_id")).alias("b")
    )
    return best.select(
        "station_id",
        "sensor",
        "b.value",
        "b.ts",
        "b.reading_id",
        utc_format(F.col("b.ts"), config.LAST_UPDATED_FORMAT).alias("last_updated"),
    )


def recent_buffer(readings: DataFrame, size: int = 50) -> DataFrame:
    """The newest ``size`` distinct readings per station, recency 1 = newest.

    ``dense_rank`` gives copies one rank, so the per-station limit is planned
    as a partial top-k before the exchange and only copies inside the buffer
    are deduplicated.
    """
    w = Window.partitionBy("station_id").orderBy(F.col("ts").desc(), F.col("reading_id").desc())
    top = (
        clean_readings(readings)
        .withColumn("_r", F.dense_rank().over(w))
        .filter(F.col("_r") <= size)
        .select("station_id", "_r", "reading_id", "ts", *config.SENSORS)
        .distinct()
    )
    return top.select(
        "station_id",
        F.col("_r").cast("int").alias("recency"),
        "reading_id",
        "ts",
        *config.SENSORS,
    )


def first_rows(readings: DataFrame, size: int) -> DataFrame:
    """The first ``size`` distinct readings per station by (ts, reading_id).

    Ranking sorts its rows, so readings that come too late are left out before. A station's
    readings are dealt into groups by id; once ``size`` groups have begun, so have ``size`` readings.
    """
    group = F.pmod(F.xxhash64("reading_id"), F.lit(4 * size)).alias("_group")
    begun = readings.groupBy("station_id", group).agg(F.min("ts").alias("_until"))
    in_order = Window.partitionBy("station_id").orderBy("_until")
    until = begun.withColumn("_r", F.row_number().over(in_order)).filter(F.col("_r") == size).drop("_r", "_group")
    early = clean_readings(readings).join(size_checked_broadcast(until), "station_id", "left")
    # A station with fewer groups has no such time.
    early = early.filter(F.coalesce(F.col("ts") <= F.col("_until"), F.lit(True))).select(*readings.columns)
    w = Window.partitionBy("station_id").orderBy("ts", "reading_id")
    return early.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= size).distinct()


def downsample_positions(seq: KeyedSequence, max_points: int = config.DEFAULT_CHART.max_points) -> DataFrame:
    """Rows of a sequence kept for charting, with ``position`` (0-based).

    With n rows per key: all rows if n <= max_points, else every
    (n div max_points)-th row from position 0, and of those the first
    max_points (so the newest rows may be cut, as the dashboard does).
    """
    totals = seq.offsets.groupBy(seq.key).agg(F.sum("_n").alias("_total"))
    rows = seq.with_positions().join(size_checked_broadcast(totals), seq.key)
    stride = F.when(F.col("_total") > max_points, F.floor(F.col("_total") / max_points)).otherwise(F.lit(1))
    keep = (F.col(POS) % stride == 0) & (F.floor(F.col(POS) / stride) < max_points)
    return rows.filter(keep).withColumnRenamed(POS, "position").drop("_total", "_chunk", "_lidx")
