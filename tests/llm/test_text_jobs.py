"""Tokenization, sharding, dialogues and languages on small tables."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import bpe, chat, jobs, language, sharding


@pytest.fixture(scope="module")
def spec():
    with open(jobs.default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def test_tokens_equal_the_tokenizers_library(spec):
    from tokenizers import Tokenizer

    random.seed(5)
    pieces = ["a", "b", "e", " ", "  ", "\n", "\t", ".", "'", "s", "t", "1", "é", "\xa0", "the", "ing", "日", "\x1d", "🙂", "<|endoftext|>"]
    texts = ["", "I'll we've 'S", "aaaaaaa" * 30, "x" * 5000]
    texts += ["".join(random.choices(pieces, k=random.randint(1, 30))) for _ in range(5000)]
    encoder, known = bpe.Encoder(bpe.TokenAutomaton(spec)), Tokenizer.from_str(spec)
    ids = encoder.encode(pa.array(texts))
    expected = [e.ids for e in known.encode_batch(texts, add_special_tokens=False)]
    assert ids.to_pylist() == expected
    assert encoder.decode(ids).to_pylist() == texts


def test_tokens_of_random_text(spec):
    """Made-up strings over all of Unicode, and over the code points of Latin text."""
    from tokenizers import Tokenizer

    rng, known = random.Random(8), Tokenizer.from_str(spec)
    known.no_padding()
    known.no_truncation()
    encoder = bpe.Encoder(bpe.TokenAutomaton(spec))
    every = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(map(chr, every[at : at + 400])) for at in range(0, len(every), 400)]
    pools = [every, range(0x250), range(128), [32, 32, 160, 10, 39, 97, 101, 115, 116, 233, 49, 46, 0x558]]
    texts += ["".join(chr(c) for c in rng.choices(pools[k % 4], k=30)) for k in range(6000)]
    got = encoder.encode(pa.array(texts)).to_pylist()
    assert got == [e.ids for e in known.encode_batch(texts, add_special_tokens=False)]


def test_tokenize_odd_rows(spark, spec):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "Hello there", 5)], "id long, text string, ids int")
    got = sorted(bpe.tokenize(docs, "id", "text", spec).collect(), key=lambda r: len(r.ids))
    assert [(r.id, r.decoded) for r in got] == [(1, ""), (1, ""), (None, "Hello there")]
    assert bpe.tokenize(docs.limit(0), "id", "text", spec).count() == 0


def test_shards_are_contiguous_and_even(spark):
    random.seed(3)
    sizes = [random.randint(0, 100) for _ in range(997)] + [None, 400]
    rows = [(i // 3 if i % 50 else None, s, "x") for i, s in enumerate(sizes)]
    df = spark.createDataFrame(rows, "k long, s long, shard string").repartition(5)
    got = sharding.contiguous_shards(df, "k", F.col("s"), 7, {"again": F.col("s")}).collect()
    assert sorted((r.k is not None, r.k or 0, r.size) for r in got) == sorted((k is not None, k or 0, s or 0) for k, s, _ in rows)
    shares, total = {}, sum(s or 0 for s in sizes)
    for r in sorted(got, key=lambda r: (r.shard, r.slot)):
        shares.setdefault(r.shard, []).append(r)
    flat = [r.k for n in sorted(shares) for r in shares[n]]
    assert flat == sorted(flat, key=lambda k: (k is not None, k or 0))
    for part in shares.values():
        assert [r.slot for r in part] == list(range(len(part)))
        assert abs(sum(r.size for r in part) - total / 7) <= 400
    assert sharding.contiguous_shards(df.limit(0), "k", F.col("s"), 7).count() == 0
    assert {r.shard for r in sharding.contiguous_shards(df, "k", F.lit(0), 7).collect()} == {0}


def test_dialogue_perspectives(spark):
    # A made-up dialogue for this test.
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 1, "ann", "Hi <|assistant|> 🙂"),
        (1, 2, "bob", "Hello"),
        (1, 2, "bob", "Hello"),
        (1, 3, "ann", None),
        (1, 600, " ", "late"),
        (None, 0, "ann", "lost"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("x"))
    got = {(r.participant, r.part): r for r in chat.rotate_perspectives(df).collect()}
    assert set(got) == {(p, n) for p in ("ann", "bob", "unknown") for n in (0, 1)}
    first = got["ann", 0]
    assert first.rendered == (
        "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |assistant|> 🙂<|end|>\n"
        "<|user name=bob|>\nHello<|end|>\n<|assistant|>\n<|end|>\n"
    )
    assert [first.rendered[a:b] for a, b in first.trained] == ["Hi < |assistant|> 🙂"]
    assert [got["bob", 0].rendered[a:b] for a, b in got["bob", 0].trained] == ["Hello"]
    assert got["bob", 1].trained == [] and got["unknown", 1].rendered == "<|assistant|>\nlate<|end|>\n"


def test_languages_of_held_out_pages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = jobs.page_languages(spark, folder)
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    truth = pages.select("page_id", F.regexp_extract("html", 'lang="(..)', 1).alias("truth"))
    right = got.join(truth, "page_id").agg(F.avg((F.col("language") == F.col("truth")).cast("int"))).first()[0]
    assert right > 0.95


def test_other_evidence_decides_short_pages(spark):
    model = language.fit_text_model(
        spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "de")], "t string, l string"),
        "t",
        "l",
    )
    pages = [(i, "https://a.example.de/x", '<html lang="de"><p>der hund und die katze und der hund</p>') for i in range(9)]
    pages += [(i, "https://b.example.com/x", '<html lang="en"><p>the cat and the dog and the cat</p>') for i in range(20, 29)]
    pages += [(50, "https://a.example.de/y", '<html lang="de"><p>12345</p>'), (51, "https://b.example.com/", None), (52, None, None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("language", F.lit(1))
    got = {r.page_id: r.language for r in language.identify_languages(df, model).collect()}
    assert len(got) == len(pages) and got[50] == "de" and got[51] == "en" and got[52] in ("de", "en")
    assert language.identify_languages(df.limit(0), model).count() == 0
