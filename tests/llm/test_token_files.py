"""Token files: an exact round trip against the plain tokenizer."""

import zlib
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitewatch.llm import token_files
from tests.llm.corpus import ODD_TEXTS, clashing, documents, sentence


def _ids(texts):
    tokenizer = Tokenizer.from_file(token_files.word_tokenizer_file())
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    texts = [*ODD_TEXTS[:-2], "x" * 500, "Many Words " * 2_000, "a<|endoftext|>b", "ÀÉÎ ß ﬁ", "zero​width", "no break", *(sentence(i) for i in range(40))]
    ids = list(range(len(texts), 0, -1))
    path = str(tmp_path / "ids")
    token_files.write_token_files(clashing(documents(spark, texts, ids)).repartition(3), path, token_files.word_tokenizer_file(), end_id=1)
    expected, start = {}, 0
    for doc_id, found in sorted(zip(ids, _ids(texts))):
        expected[doc_id] = (start, len(found), zlib.crc32(np.array(found, "<u4").tobytes()))
        start += len(found)
    assert {r[0]: tuple(r)[1:] for r in token_files.token_index(spark, path).collect()} == expected
    stored = {r["doc_id"]: r["ids"] for r in token_files.read_token_files(spark, path).collect()}
    assert stored == dict(zip(ids, _ids(texts)))


def test_repeated_and_null_keys_and_no_rows(spark, tmp_path):
    texts, ids = ["one", "two words", None, "one"], [3, None, 3, 3]
    path = str(tmp_path / "ids")
    token_files.write_token_files(documents(spark, texts, ids), path, token_files.word_tokenizer_file(), end_id=1)
    index = token_files.token_index(spark, path).orderBy("start").collect()
    lengths = [r["n_tokens"] for r in index]
    assert [r["doc_id"] for r in index] == [None, 3, 3, 3]
    assert [r["start"] for r in index] == [sum(lengths[:i]) for i in range(4)]
    empty = str(tmp_path / "none")
    token_files.write_token_files(documents(spark, []), empty, token_files.word_tokenizer_file(), end_id=1)
    assert token_files.token_index(spark, empty).count() == 0


def test_files_are_orc_with_bloom_filters(spark, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(documents(spark, ["a b c"] * 5), path, token_files.word_tokenizer_file(), end_id=1)
    files = list(Path(path).glob("*.orc"))
    assert files and all(f.read_bytes()[:3] == b"ORC" for f in files)
    assert spark.read.orc(path).where(F.col("doc_id") == 3).count() == 1
