"""The corpus pipeline: every stage takes effect and keeps clean documents."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import ODD_TEXTS, documents, sentence


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts, made-up insults, junk, near copies and a quoted test item."""
    folder, pick = tmp_path_factory.mktemp("corpus"), random.Random(6)
    item = sentence(9_000, 30)
    texts, kinds = [], []
    for i in range(300):
        kind = ("clean", "clean", "clean", "toxic", "junk")[i % 5]
        text = sentence(i, 60).capitalize() + "."
        if kind == "toxic":
            text = text.replace(" ", f" {pick.choice(['snorfhead', 'sn0rfh3ad', 's.n.o.r.f.h.e.a.d'])} ", 1)
        texts.append(f"BUY NOW!!! {i} $$$ " * 20 if kind == "junk" else text)
        kinds.append(kind)
    labels = [(i, int(k != "junk"), int(k == "toxic")) for i, k in enumerate(kinds) if i % 7]
    texts += [f"{texts[i]} more" for i in range(0, 50, 5)] + [f"{sentence(8_000)} {item}."]
    kinds += ["copy"] * 10 + ["leak"]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), kinds


def test_clean_documents_reach_the_batches_and_others_go(spark, corpus):
    folder, kinds = corpus
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {i for i, k in enumerate(kinds) if k == "clean"}
    assert len(kept & clean) >= 0.98 * len(clean)
    assert len(kept - clean) <= 3


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0])
def test_stages_take_odd_rows_and_no_rows(spark, corpus, stage):
    folder, _ = corpus
    _, function = stage
    odd = documents(spark, [*ODD_TEXTS, "same", "same", "no id"], [*range(9), 7, 7, None])
    result = function(spark, odd, folder)
    assert result.count() <= odd.count()
    assert function(spark, odd.limit(0), folder).count() == 0
    if stage is not corpus_pipeline.STAGES[-1]:
        assert result.schema.names == odd.columns
