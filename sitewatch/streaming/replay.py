"""Running Structured Streaming queries over arrivals of a stored table.

``replay`` lands a table's rows in arrival-time slices under a landing folder
and, after each slice, (re)starts the same streaming query from its
checkpoint with an ``availableNow`` trigger.  Every slice after the first is a
restart, so the query's state, sinks and exactly-once bookkeeping are
exercised across restarts exactly as on a long-running cluster job.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sitewatch.session import scratch_path


@dataclass(frozen=True)
class StreamRun:
    """Folders of one streaming run."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def out(self, name: str) -> str:
        return f"{self.root}/out/{name}"


def new_run(spark: SparkSession, name: str) -> StreamRun:
    return StreamRun(scratch_path(spark, name))


def arrival_slices(df: DataFrame, time_col: str, slices: int) -> list:
    """Filters that split ``df`` into ``slices`` consecutive arrival-time ranges."""
    b = df.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    if b["lo"] is None:
        return [F.lit(False)]
    lo, hi = b["lo"], b["hi"]
    step = (hi - lo) / slices
    conds = []
    for i in range(slices):
        c = F.col(time_col) >= F.lit(lo + step * i)
        if i < slices - 1:
            c = c & (F.col(time_col) < F.lit(lo + step * (i + 1)))
        conds.append(c)
    return conds


def stream_of(spark: SparkSession, df_schema, folder: str, files_per_batch: int = 64) -> DataFrame:
    """Rows of all Parquet files under ``folder``, and of those that land there later."""
    reader = spark.readStream.schema(df_schema).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started here keep their state in RocksDB, which spills to disk and has timers."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (one restart of the query).

    Warns when rows came later than the query allows and were left out.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    late = sum(op.numRowsDroppedByWatermark for progress in q.recentProgress for op in progress.stateOperators)
    if late:
        warnings.warn(f"{late} rows came too late for their watermark and were left out", stacklevel=2)


def replay(
    spark: SparkSession,
    run: StreamRun,
    table: DataFrame,
    time_col: str,
    build: Callable[[DataFrame], DataStreamWriter],
    slices: int = 3,
    checkpoint: str | None = None,
) -> None:
    """Land ``table`` slice by slice in arrival order and run ``build`` after each."""
    schema = table.schema
    for i, cond in enumerate(arrival_slices(table, time_col, slices)):
        table.filter(cond).write.mode("overwrite").parquet(f"{run.landing}/slice_{i:05d}")
        run_available(build(stream_of(spark, schema, run.landing)), checkpoint or run.checkpoint)


def replay_in_order(
    spark: SparkSession,
    run: StreamRun,
    parts: list[DataFrame],
    time: str,
    lateness: str,
    build: Callable[[DataFrame, DataFrame], DataStreamWriter],
) -> None:
    """Land ``parts`` in turn and run ``build`` after each, then once more when all rows are due.

    ``build`` gets the stream and its clock, which at last shows the newest ``time`` of all
    rows plus ``lateness``.
    """
    clock, schema = run.out("clock"), parts[0].schema
    newest = None
    for i, part in enumerate([*parts, None]):
        if part is not None:
            part.write.mode("overwrite").parquet(f"{run.landing}/slice_{i:05d}")
            last = part.agg(F.max(time)).first()[0]
            newest = max(filter(None, [newest, last]), default=None)
            ticks = []
        else:
            ticks = [(newest,)]
        tick = spark.createDataFrame(ticks, "time timestamp")
        tick.select((F.col("time") + F.expr(f"INTERVAL {lateness}") + F.expr("INTERVAL 1 SECOND")).alias("time")).write.parquet(f"{clock}/{i}")
        with state_on_disk(spark):
            stream = stream_of(spark, schema, run.landing)
            run_available(build(stream, stream_of(spark, "time timestamp", clock)), run.checkpoint)
