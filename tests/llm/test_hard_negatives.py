"""Hard negatives compared with a full comparison of all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows):
    usable = {}
    for i, v, label, _ in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = ([math.floor(256 * x) for x in v], label)
    out = set()
    for a, (vector, label) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out |= {(a, positive, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fits[:10])}
    return out


def made_up_rows():
    """Random vectors on a coarse grid, so that scores tie, with equal and odd rows."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.4) for _ in range(8)] for _ in range(6)]
    vectors = [[round((c + rng.gauss(0, 0.15)) * 8) / 8 for c in rng.choice(centres)] for _ in range(900)]
    rows = [(i, v, rng.randrange(4), "x") for i, v in enumerate(vectors)]
    rows += [(i, vectors[3], i % 2, "x") for i in range(900, 1100)]
    rows += [(1100, None, 1, "x"), (1110, vectors[0], None, "x"), (1120, [0.0] * 8, 2, "x"), (1130, [], 2, "x")]
    rows += [(1140, [float("nan")] + [0.1] * 7, 1, "x"), (1150, [None] + [0.1] * 7, 1, "x"), (1160, [float("inf")] * 8, 1, "x")]
    return rows + [(1170, [-x for x in vectors[5]], 3, "x"), (1180, vectors[7], 77, "x")]


@pytest.mark.parametrize("shard_rows, scored_rows", [(1 << 17, 4096), (100, 16)])
def test_negatives_equal_full_comparison(spark, monkeypatch, shard_rows, scored_rows):
    monkeypatch.setattr(hard_negatives, "_SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "_SCORED_ROWS", scored_rows)
    rows = made_up_rows()
    table = spark.createDataFrame(rows + rows[:5], SCHEMA)
    got = hard_negatives.mine_hard_negatives(table, "vec_id", "embedding", "label", F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len({tuple(r) for r in got}) > 1000
    assert {tuple(r) for r in got} == expected(rows)


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, "vec_id", "embedding", "label", F.lit(True)).count() == 0


def test_search_stops_early():
    """Rows far from an anchor are never scored once its windows are full."""
    import numpy as np

    rng = np.random.default_rng(1)
    centres = rng.normal(0, 100, (16, 8))
    vectors = np.floor(np.repeat(centres, 200, axis=0) + rng.normal(0, 2, (3200, 8)))
    books = tuple(hard_negatives.fit_codebook(part) for part in (vectors[:, :4], vectors[:, 4:]))
    index = hard_negatives.MultiIndex(vectors, books)
    bounds = [(bound, len(rows), (vectors[rows] @ vectors[0]).max()) for bound, rows in index.cells(vectors[:1])]
    assert sum(n for _, n, _ in bounds) == len(vectors)
    assert all(bound + 1 >= best for bound, _, best in bounds)
    assert [b for b, _, _ in bounds] == sorted((b for b, _, _ in bounds), reverse=True)
    tenth = np.sort(vectors @ vectors[0])[-10]
    assert sum(n for bound, n, _ in bounds if bound >= tenth) < len(vectors) / 2
