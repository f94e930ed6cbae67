"""The corpus pipeline on a small table built for it."""

import os
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    random.seed(4)
    word = lambda: "".join(random.choice("abcdefghijklmnop") for _ in range(random.randint(2, 8)))
    prose = lambda: "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(8))
    item = prose().split("\n")[0]
    texts = [prose() for _ in range(5)]
    # A made-up credential.
    texts += [texts[0], texts[0] + "\nOne more line.", texts[1] + "\n" + item, prose() + "\npassword=abcdefgh1", None, "", "short"]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)] + [(2, texts[2], "en", "made up", 9), (None, prose(), None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        left.append(sorted((r.doc_id for r in docs.collect()), key=lambda k: (k is None, k)))
    assert left[0] == [0, 1, 2, 2, 3, 4, 5, 6, 7, 8, None]
    assert left[1] == [0, 1, 2, 3, 4, 8, None] or left[1] == [0, 1, 2, 3, 4, 7, 8, None]
    assert left[2] == left[3] == [0, 1, 2, 3, 4, 8, None]
    assert [r.text.endswith("\n[SECRET]") for r in docs.collect() if r.doc_id == 8] == [True]


def test_run_encodes_the_rest(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert got.count() == 7 and got.where("n_tokens < 20").count() == 0


def test_run_on_an_empty_table(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, os.fspath(tmp_path)).count() == 0


def test_one_copy_is_kept_whatever_the_ids(spark):
    words = [[f"{name}{i}" for i in range(60)] for name in "abc"]
    a, b, c = (" ".join(w) for w in words)
    rows = [(None, a), (None, a + " end"), (None, b), (1, b + " end"), (2, c), (2, b), (2, c + " end")]
    docs = spark.createDataFrame([(k, t, "en", "made up", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "a"), (1, "b"), (2, "c")]
