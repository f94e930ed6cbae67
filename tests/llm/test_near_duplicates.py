"""Near-duplicate groups compared with all pairs of full shingle sets."""

import random
import re

import numpy as np

from marketlens.llm.components import connected_components
from marketlens.llm.near_duplicates import fill_sketches, near_duplicates


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets.append(shingles or ({tuple(words)} if words else set()))
    label = {k: k for k, _ in rows}
    changed = True
    links = [
        (rows[i][0], rows[j][0])
        for i in range(len(rows))
        for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return sorted((k, len(s), label[k], label[k] == k) for (k, _), s in zip(rows, sets))


def test_equals_brute_force(spark):
    random.seed(2)
    word = lambda: random.choice("abcdefgh") * random.randint(1, 3) + str(random.randint(0, 40))
    shared = [word() for _ in range(60)]
    texts = [None, "", " \n", "one", "One", "two words", "two  WORDS", "two words more"]
    for _ in range(12):
        base = [word() for _ in range(random.choice([12, 80, 150]))]
        for _ in range(random.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(random.randint(0, 7)):
                copy[random.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(shared + [word() for _ in range(40)]) for _ in range(20)]
    keys = random.sample(range(1000), len(texts))
    rows = list(zip(keys, texts))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as kept").repartition(5)
    for size, percent in ((3, 85), (5, 80)):
        got = near_duplicates(df, "doc_id", "text", size, percent).collect()
        assert sorted(map(tuple, got)) == brute_force(rows, size, percent)


def test_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, None)], "doc_id long, text string")
    got = near_duplicates(df, "doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 4, False), (4, 4, True), (4, 4, True)]
    assert near_duplicates(df.limit(0), "doc_id", "text").count() == 0


def test_near_copies_without_a_key_are_linked(spark):
    text = " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(5, text), (None, text + " end")], "doc_id long, text string")
    got = near_duplicates(df, "doc_id", "text").collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(5, 5, True), (None, 5, False)}


def test_sketches_estimate_similarity():
    random.seed(8)
    pool = np.array([random.getrandbits(64) for _ in range(300)], dtype=np.uint64)
    a, b = pool[:200], pool[50:250]
    rows = np.repeat([0, 1, 2], [200, 200, 1])
    sketch = fill_sketches(rows, np.concatenate([a, b, pool[:1]]), 3, 1000)
    assert (sketch > 0).all()
    assert abs((sketch[0] == sketch[1]).mean() - 150 / 250) < 0.06


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(8, 30)] + [(3, 3), (5, None), (29, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{k: 4 for k in [4, *range(7, 30)]}}
