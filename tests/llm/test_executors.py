"""Executors that don't have the package: its code travels with the tasks."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

# All texts are made up.
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession, functions as F
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
from sitewatch.llm import periods, quality, similarity, simhash, toxicity
from sitewatch.llm.text import utf8
texts = ["you total idiot number %d" % i if i % 2 else "a pleasant day number %d" % i for i in range(60)]
docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
labels = spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(60)], "doc_id long, toxic int, quality int")
good = quality.quality_scorer(docs, quality.fit_quality(docs, labels, F.lit(True)))
toxic = toxicity.toxicity_scorer(docs, toxicity.fit_toxicity(docs, labels, F.lit(True)))
assert docs.select(good(utf8("text")), toxic(utf8("text"))).count() == 60
assert docs.where(good(utf8("text")) + toxic(utf8("text")) >= 0).count() == 60
for found in (periods.periodic_runs(docs), similarity.near_duplicates(docs), simhash.near_duplicates(docs)):
    assert found.count() == 60
"""


def test_corpus_operators_run_without_the_package_on_executors(tmp_path):
    settings = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, ROOT], cwd=tmp_path, env=settings, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
