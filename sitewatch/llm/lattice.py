"""Log-likelihood of texts under a subword lattice model.

A token is a word, or the end of a text. The model gives a word the share it has among
the training tokens, and keeps a share for new words, which it spells with the pieces of
an existing subword vocabulary. A new word's probability is the sum over all its
segmentations into pieces, worked out by a forward recursion in log space.

The vocabulary stays as it is. Its piece probabilities are counted over the distinct
training words. Each distinct word of the corpus is scored once; texts add up the scores
of their words. The most frequent words, a fixed number, go to every task; the scores of
all others reach the texts through a join.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.text import row_batches, spaced_words, utf8
from sitewatch.sources.sinks import write_table

#: Frequent words whose scores every task gets. Changes speed only, never results.
FREQUENT_WORDS = 100_000
#: Distinct words that a task counts before it passes its counts on.
COUNTED_AT_ONCE = 500_000
#: Stands for the end of a text; no word holds white space.
END = b"\n"


def piece_model_file() -> str:
    """The subword vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_words(df: DataFrame, text: str, train: Column) -> DataFrame:
    """Every distinct ``word`` of all texts with ``n``, its count in training texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in row_batches(frames, 500):
            for content, learn in zip(frame["_text"], frame["_train"]):
                words = [*spaced_words(content), END]
                if learn:
                    counts.update(words)
                else:
                    counts.update(dict.fromkeys(words, 0))
            if len(counts) > COUNTED_AT_ONCE:
                yield pd.DataFrame({"word": counts.keys(), "n": counts.values()})
                counts.clear()
        yield pd.DataFrame({"word": list(counts.keys()), "n": np.array(list(counts.values()), np.int64)})

    texts = df.select(utf8(text).alias("_text"), F.coalesce(train, F.lit(False)).alias("_train"))
    return texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_scores(counts: DataFrame, model: bytes) -> tuple[dict[str, float], float]:
    """Log probability of each vocabulary piece, and of a word's end, over new words.

    Each distinct training word counts once, as new words do.
    """

    def used(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        total, words = np.zeros(pieces.get_piece_size(), np.int64), 0
        for frame in frames:
            encoded = pieces.encode([w.decode("utf-8", "replace") for w in frame["word"]], num_threads=1)
            total += np.bincount(np.fromiter((i for ids in encoded for i in ids), np.int64), minlength=len(total))
            words += len(frame)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"piece": [*seen, -1], "n": [*total[seen], words]})

    spelled = counts.where((F.col("n") > 0) & (F.col("word") != F.lit(END)))
    found = dict(map(tuple, spelled.select("word").mapInPandas(used, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect()))
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = pieces.get_piece_size()
    total = math.log(sum(found.values()) + size + 1)
    scores = {
        pieces.id_to_piece(i): math.log(found.get(i, 0) + 1) - total
        for i in range(size)
        if not (pieces.is_control(i) or pieces.is_unknown(i))
    }
    return scores, math.log(found.get(-1, 0) + 1) - total


class Speller:
    """Marginal log probability of words over all their segmentations into pieces."""

    def __init__(self, scores: dict[str, float], stop: float):
        self.scores, self.stop = scores, stop
        self.endings = {piece[i:] for piece in scores for i in range(len(piece))}
        self.text, self.forward = "", [0.0]

    def score(self, word: str) -> float:
        """Words in sorted order go fastest: what two in a row start with is kept."""
        text, forward = "▁" + word, self.forward
        same = len(os.path.commonprefix((text, self.text)))
        del forward[same + 1 :]
        for end in range(same + 1, len(text) + 1):
            paths, start = [], end - 1
            while start >= 0 and (piece := text[start:end]) in self.endings:
                if piece in self.scores:
                    paths.append(forward[start] + self.scores[piece])
                start -= 1
            if text[end - 1] not in self.scores:
                spelled = sum(self.scores[f"<0x{b:02X}>"] for b in text[end - 1].encode("utf-8", "replace"))
                paths.append(forward[end - 1] + spelled)
            most = max(paths)
            forward.append(most + math.log(sum(math.exp(p - most) for p in paths)))
        self.text = text
        return forward[-1] + self.stop


def word_scores(counts: DataFrame, pieces: dict[str, float], stop: float, tokens: int, distinct: int) -> DataFrame:
    """Per word ``n`` and the log10 probabilities ``base`` (add-one) and ``score`` (lattice)."""
    shared = counts.sparkSession.sparkContext.broadcast(pieces)
    total, new_share = math.log(tokens + distinct + 1), math.log(distinct + 1)

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        speller = Speller(shared.value, stop)
        for frame in frames:
            n = frame["n"].to_numpy(np.float64)
            # The end of a text is never new; it gets one count more instead.
            new = [-new_share if w == END else speller.score(w.decode("utf-8", "replace")) for w in frame["word"]]
            with np.errstate(divide="ignore"):
                log_likelihood = np.logaddexp(np.log(n), new_share + np.array(new)) - total
            yield frame.assign(base=(np.log(n + 1) - total) / math.log(10), score=log_likelihood / math.log(10))

    ordered = counts.sortWithinPartitions("word")
    return ordered.mapInPandas(scored, "word binary, n long, base double, score double")


def score_texts(
    df: DataFrame, train: Column, model_file: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Log10 probability of every text under the lattice model and an add-one word model.

    Both learn from the rows where ``train`` holds. Returns the key, ``train``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``. A null text is empty and has its end
    only. Without training rows every token is new. Repeated rows each get their
    result; other columns are left out. An empty table gives no rows. Words of any
    length are scored whole.
    """
    spark = df.sparkSession
    counts = write_table(spark, count_words(df, text, train), "word-counts")
    tokens, distinct = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))
    ).first()
    pieces, stop = piece_scores(counts, Path(model_file).read_bytes())
    scores = write_table(spark, word_scores(counts, pieces, stop, tokens, distinct), "word-scores")
    top = scores.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    frequent = spark.sparkContext.broadcast({bytes(w): (base, score, n > 0) for w, n, base, score in top})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums of each text's frequent words, then one per rarer word."""
        known = frequent.value
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                words, times, sums, owners = [], [], [], []
                for row, content in enumerate(batch.column(0).to_pylist()):
                    tokens_here = [*spaced_words(content), END]
                    n_known, base, score, before = 0, 0.0, 0.0, len(words)
                    # A key with white space is no word, so this row meets no score.
                    words.append(b" %d %d" % (start, row))
                    times.append(0)
                    for word, n in Counter(tokens_here).items():
                        if value := known.get(word):
                            base, score, n_known = base + n * value[0], score + n * value[1], n_known + n * value[2]
                        else:
                            words.append(word)
                            times.append(n)
                    sums.append((before, len(tokens_here), n_known, base, score))
                    owners.append(np.full(len(words) - before, row))
                at = [x[0] for x in sums]
                columns = [batch.column(i).take(pa.array(np.concatenate(owners))) for i in range(1, batch.num_columns)]
                columns += [pa.array(words, pa.binary()), pa.array(times, pa.int64())]
                for i, kind in enumerate((np.int64, np.int64, np.float64, np.float64), 1):
                    values = np.zeros(len(words), kind)
                    values[at] = [x[i] for x in sums]
                    columns.append(pa.array(values))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["_row", "_key", "_train", "word", "_times", "_tokens", "_known", "_base", "_score"]
    kind = dict(df.dtypes)[key]
    rows = df.select(
        utf8(text).alias("_text"),
        F.monotonically_increasing_id().alias("_row"),
        F.col(key).alias("_key"),
        F.coalesce(train, F.lit(False)).alias("_train"),
    ).mapInArrow(
        partial,
        f"_row long, _key {kind}, _train boolean, word binary, _times long,"
        " _tokens long, _known long, _base double, _score double",
    )
    joined = rows.join(scores, "word", "left")
    times = F.col("_times")
    return (
        joined.groupBy("_row", "_key", "_train")
        .agg(
            F.sum("_tokens").alias("n_tokens"),
            F.sum(F.col("_known") + F.when(F.col("n") > 0, times).otherwise(0)).alias("n_known"),
            F.sum(F.col("_base") + F.coalesce(times * F.col("base"), F.lit(0.0))).alias("base_score"),
            F.sum(F.col("_score") + F.coalesce(times * F.col("score"), F.lit(0.0))).alias("score"),
        )
        .select(
            F.col("_key").alias(key),
            F.col("_train").alias("train"),
            "n_tokens",
            "n_known",
            F.lit(tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
    )
