"""Counting terms of many rows at once."""

import tracemalloc

import pyarrow as pa

from marketlens.functions.text import count_terms


def test_few_rows_are_python_objects_at_a_time():
    rows = [[f"w{row}x{at}" for at in range(50)] for row in range(5000)]
    tokens = pa.array(rows)
    tracemalloc.start()
    counted = count_terms.func(tokens)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000_000
    assert len(counted) == 5000 and counted[4999].as_py() == {
        "terms": sorted(rows[4999] + [f"{a} {b}" for a, b in zip(rows[4999], rows[4999][1:])]), "tfs": [1] * 99}
