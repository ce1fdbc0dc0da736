"""Explicit schemas of the stored tables, and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("gas", T.DoubleType()),
    ]
)

SENSOR_MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("retained", T.BooleanType()),
    ]
)

GAS_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("adc", T.IntegerType()),
    ]
)

CSV_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

INCIDENTS = T.StructType(
    [
        T.StructField("incident_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

ALERT_ACTIONS = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("alert_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("acted_at", T.TimestampType()),
    ]
)

THRESHOLD_RULES = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("profile", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("min_text", T.StringType()),
        T.StructField("max_text", T.StringType()),
    ]
)

RISK_MODELS = T.StructType(
    [
        T.StructField("param_id", T.IntegerType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("pct_scale", T.DoubleType()),
    ]
)

MODEL_BASELINES = T.StructType(
    [
        T.StructField("baseline_id", T.IntegerType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)

RISK_LABELS = T.StructType([T.StructField("reading_id", T.LongType()), T.StructField("label", T.IntegerType())])

PROBE_READINGS = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("gas", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "readings": READINGS,
    "sensor_messages": SENSOR_MESSAGES,
    "gas_samples": GAS_SAMPLES,
    "csv_lines": CSV_LINES,
    "incidents": INCIDENTS,
    "alert_actions": ALERT_ACTIONS,
    "risk_labels": RISK_LABELS,
    "probe_readings": PROBE_READINGS,
    "threshold_rules": THRESHOLD_RULES,
    "risk_models": RISK_MODELS,
    "model_baselines": MODEL_BASELINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    The declared schema is passed to the reader, so no schema inference runs
    and a drifted file fails loudly instead of silently changing types.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
