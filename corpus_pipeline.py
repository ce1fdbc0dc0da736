"""Clean a text corpus and pack it into training batches.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame``. Its result is stored
and read back as the next stage's ``docs``. All stages but the last return the columns
of ``documents``. The classifiers learn from the ``labels`` table of ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.llm import decontamination, packing, quality, similarity, token_files, toxicity
from sitewatch.llm.text import utf8
from sitewatch.sources.sinks import write_table

TOXIC_FROM = 0.5
GOOD_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity is below ``TOXIC_FROM``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels, F.lit(True))
    return docs.where(toxicity.toxicity_scorer(docs, model)(utf8("text")) < TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose quality is at least ``GOOD_FROM``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality.fit_quality(docs, labels, F.lit(True))
    return docs.where(quality.quality_scorer(docs, model)(utf8("text")) >= GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    return similarity.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that quote no test item of ``benchmark``."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put all remaining documents into training batches of similar lengths."""
    lengths = packing.token_lengths(docs.select("doc_id", "text"), token_files.word_tokenizer_file())
    return packing.pack_batches(write_table(spark, lengths.select("doc_id", "n_tokens"), "token-lengths"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``, each to what the one before kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
