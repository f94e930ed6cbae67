"""Spelling variants compared with a plain comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from marketlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, shortest=6, least=5, factor=5):
    counts = Counter()
    for text in texts:
        runs = re.findall(r"[A-Za-zÀ-ÿ]+", text or "")
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs)
    words = {w: n for w, n in counts.items() if n >= least and len(w) >= shortest}
    near = {w: sorted((-n, v) for v, n in words.items() if one_edit(v, w)) for w in words}
    form = {w: v[0][1] if v and -v[0][0] >= factor * words[w] else None for w, v in near.items()}
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows


def made_up_texts():
    """Words invented from few letters, so that many are one edit apart, with odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abÀé") for _ in range(rng.choice([5, 6, 6, 7, 8]))) for _ in range(700)]
    frequent = rng.sample(words, 60)
    texts = [" ".join(rng.choices(words, k=40) + rng.choices(frequent, k=60)) for _ in range(150)]
    chain = ["Vergleich "] * 1000 + ["Vergleih, "] * 150 + ["Verglei "] * 0 + ["vergleh-"] * 25 + ["verleh_"] * 5
    return [*texts, "".join(chain), None, "", "x" * 3000 + " " + "x" * 2999 + "Ānaïve一naïve×s 12", "é" * 6, texts[0]]


@pytest.mark.parametrize("block", [2048, 7])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    texts = made_up_texts()
    monkeypatch.setattr(spelling.near_words, "__defaults__", (block,))
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    got = spelling.group_variants(docs, "text").collect()
    want = expected(texts)
    assert len(got) == len(want) > 300
    assert {tuple(r) for r in got} == want
    assert ("verleh", "vergleh", "vergleich", 5, 1, 25) in want


def test_long_and_rare_words(spark):
    texts = ["x" * 3000 + " " + "x" * 2999 + " " + "x" * 2998 + "y", "rare"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {tuple(r) for r in spelling.group_variants(docs, "text", shortest=2, least=1).collect()}
    assert got == expected(texts, shortest=2, least=1)


def test_no_documents(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string"), "text").count() == 0
