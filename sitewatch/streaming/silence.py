"""Alerts for stations that stop sending, kept current while readings arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewatch.sources.serving import ServingTable
from sitewatch.sources.tables import Tables
from sitewatch.streaming.replay import new_run, replay


class SilentStations:
    """Serving table with one row for each time a station sent nothing for ``after_seconds``.

    An alert is raised by the first batch, of whatever station, that shows the time to be
    over. The batch in which the station reports again adds ``back_at``. Readings must come
    in order of arrival; older ones than the station's last change nothing.
    """

    def __init__(self, spark: SparkSession, path: str, after_seconds: int = 3600):
        self.after = after_seconds
        self.alerts = ServingTable(
            spark, f"{path}/alerts", "station_id string, silent_since timestamp, alert_at timestamp, back_at timestamp", ["station_id", "silent_since"]
        )
        self.stations = ServingTable(spark, f"{path}/stations", "station_id string, last timestamp", ["station_id"])

    def _alert_at(self, since: str) -> Column:
        return F.timestamp_micros(F.unix_micros(since) + self.after * 1_000_000)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the arrivals of a batch. It may be repeated after a stop."""
        # Arrivals in one period of this length are never far enough apart, so its first
        # and last one will do, however many readings a station sends.
        period = F.floor(F.unix_micros("received_at") / (self.after * 1_000_000))
        arrived = batch.groupBy("station_id", period.alias("_period")).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        arrived = arrived.persist()
        try:
            known = self.stations.read().withColumnRenamed("last", "_known")
            fresh = arrived.join(known, "station_id", "left").where(F.col("_known").isNull() | (F.col("last") > F.col("_known")))
            fresh = fresh.select("station_id", F.greatest("first", "_known").alias("first"), "last")
            seen = known.select("station_id", F.col("_known").alias("first"), F.col("_known").alias("last")).unionByName(fresh)
            pauses = seen.withColumn("back_at", F.lead("first").over(Window.partitionBy("station_id").orderBy("last")))
            newest = seen.agg(F.max("last")).first()[0]
            silences = pauses.select("station_id", F.col("last").alias("silent_since"), self._alert_at("last").alias("alert_at"), "back_at")
            silences = silences.where(F.col("alert_at") <= F.coalesce("back_at", F.lit(newest)))
            # The stations' last arrivals go last: a repeated batch still finds the old ones.
            self.alerts.update(batch_id, silences)
            self.stations.update(batch_id, fresh.groupBy("station_id").agg(F.max("last").alias("last")))
        finally:
            arrived.unpersist()


def silent_station_alerts(spark: SparkSession, data_dir: str, slices: int = 3, after_seconds: int = 3600) -> DataFrame:
    """Every time a station was silent for an hour, and when it reported again."""
    run = new_run(spark, "silent_stations")
    silent = SilentStations(spark, run.out("silent"), after_seconds)
    arrivals = Tables(spark, data_dir).readings.select("station_id", "received_at")
    replay(spark, run, arrivals, "received_at", lambda stream: stream.writeStream.foreachBatch(silent.update), slices)
    return silent.alerts.read()
