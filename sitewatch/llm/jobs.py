"""Corpus queries of ``(spark, data_dir)``: each applies one operator to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.llm import (
    decontamination,
    lattice,
    licenses,
    packing,
    periods,
    quality,
    resampling,
    sharding,
    simhash,
    similarity,
    token_files,
    topk,
    toxicity,
)
from sitewatch.llm.text import training_rows, utf8
from sitewatch.session import scratch_path
from sitewatch.sources.sinks import write_table


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(utf8("text")) + 1).cast("long").alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors with the highest quantised inner product for every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return topk.top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of all documents, learnt from six of seven parts of them."""
    docs = _table(spark, data_dir, "documents")
    scored = lattice.score_texts(docs, training_rows(docs, "doc_id", 7, 2), lattice.piece_model_file())
    return scored.select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and identifier tags of all documents."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files and index what they hold."""
    path = scratch_path(spark, "token-ids")
    docs = _table(spark, data_dir, "documents")
    token_files.write_token_files(docs, path, token_files.word_tokenizer_file(), end_id=1)
    return token_files.token_index(spark, path)


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of all documents, padded as little as 16 length buckets allow."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    lengths = packing.token_lengths(docs, token_files.word_tokenizer_file()).select("doc_id", "n_tokens")
    return packing.pack_batches(write_table(spark, lengths, "token-lengths"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return similarity.near_duplicates(_table(spark, data_dir, "documents"))


def _classified(docs: DataFrame, score, threshold: float) -> DataFrame:
    """Whole texts with their score; one of five parts is held out from the labels."""
    held_out = ~training_rows(docs, "doc_id", 5, 0)
    scored = docs.select("doc_id", held_out.alias("held_out"), score(utf8("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from labels outside the held-out fifth."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels, training_rows(labels, "doc_id", 5, 0))
    return _classified(docs, quality.quality_scorer(docs, model), 0.3)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from labels outside the held-out fifth."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels, training_rows(labels, "doc_id", 5, 0))
    return _classified(docs, toxicity.toxicity_scorer(docs, model), 0.5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with every benchmark item that it quotes."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its longest periodic run, and digests of all runs and of the text without repeats."""
    found = periods.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("_longest", longest).select("*", "_longest.*")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("col2")).alias("start"),
        "length",
        "period",
        F.floor(1000 * F.col("length") / F.col("period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all longer documents, drawn by how much their words resemble the benchmark's."""
    return resampling.draw_like(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_with_close_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in four bits at most."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))
