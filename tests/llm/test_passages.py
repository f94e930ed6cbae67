"""Removal of repeated passages compared with a dictionary of all windows."""

import random

from marketlens.llm import passages


def brute_force(rows, width):
    first = {}
    for k, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            window = data[i : i + width]
            first[window] = min(first.get(window, k), k)
    out = []
    for k, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - width + 1):
            if first[data[i : i + width]] < k:
                gone[i : i + width] = [True] * width
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((k, len(data), kept, spans))
    return sorted(out)


def test_equals_brute_force(spark):
    random.seed(11)
    sentence = lambda: " ".join(random.choice(["the", "über", "cat", "sat", "on", "a", "mat", "日本", "and", "ran"]) for _ in range(25))
    shared = [sentence() for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "a" * 300), (4, "a" * 120), (5, "ab" * 100)]
    for k in range(6, 150):
        parts = [random.choice(shared)[random.randint(0, 30) :] if random.random() < 0.5 else sentence() for _ in range(3)]
        rows.append((random.choice([k, k, k, 20]), " ".join(parts)))
    rows.append((200, rows[30][1]))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as kept").repartition(6)
    for pack_bytes in (1 << 10, 4 << 20):
        got = passages.remove_repeated_passages(df, "doc_id", "text", pack_bytes=pack_bytes).collect()
        assert sorted((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in got) == brute_force(rows, 50)
    assert passages.remove_repeated_passages(df.limit(0), "doc_id", "text").count() == 0
