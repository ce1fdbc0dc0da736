"""Ingest of raw device data: gas converter counts and the readings upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sitewatch import config
from sitewatch.functions.columns import finite_sensors
from sitewatch.sources.sinks import read_stored
from sitewatch.sources.tables import READINGS

#: The stored table: readings by day of measurement.
TABLE = StructType([*READINGS.fields, StructField("day", DateType())])


def calibrate_gas(samples: DataFrame) -> DataFrame:
    """Converter counts to millivolts and CO2 ppm, flagging preheating samples."""
    mv = F.col("adc").cast("double") * F.lit(config.ADC_REFERENCE_MV) / F.lit(float(config.ADC_STEPS))
    ppm = F.when(mv < config.GAS_FLOOR_MV, F.lit(0.0)).otherwise((mv - F.lit(config.GAS_FLOOR_MV)) * F.lit(config.GAS_PPM_PER_MV))
    return samples.select(
        "sample_id",
        "station_id",
        "ts",
        mv.alias("mv"),
        ppm.alias("ppm"),
        ((mv > 0) & (mv < config.GAS_FLOOR_MV)).alias("preheating"),
    )


def merge_readings(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Upsert a batch of readings into a table partitioned by reading day.

    Creates the table if there is none, also after a stop in the first merge. Only the days that the batch touches are
    read and rewritten (dynamic partition overwrite): their stored rows and the
    batch rows are unioned and reduced to one row per reading id with a hash
    ``distinct``, since redeliveries are identical rows. Merging a batch twice, or
    again after a restart, leaves the same table. Large days are written by several
    tasks.
    """
    merged = finite_sensors(batch).withColumn("day", F.to_date("ts")).select(*TABLE.names)
    # One value per calendar day in the batch, as a filter on the table's folders.
    days = [day for day, in merged.select("day").distinct().collect()]
    stored = read_stored(spark, table_path, TABLE).filter(F.col("day").isin(days))
    merged = stored.unionByName(merged).distinct().checkpoint(eager=True)
    (
        merged.hint("rebalance", F.col("day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_path)
    )


def stored_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """The readings that ``merge_readings`` keeps at this path."""
    return read_stored(spark, table_path, TABLE).select(*READINGS.names)
