"""Sinks: tables written to the shared checkpoint location, and text exports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitewatch.session import scratch_path


def write_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (a fresh folder unless ``path`` is given) and read it back.

    Returning the stored copy means later steps read the written table instead
    of recomputing the plan that produced it.
    """
    target = path or scratch_path(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``. Without a folder, or without a finished file in it, it is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
