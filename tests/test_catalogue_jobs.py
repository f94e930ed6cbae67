"""Catalogue maintenance on the odd tables: merge, stream restarts, numbering, exports."""

import pytest
from pyspark.sql import functions as F
from marketlens.sources.catalogue import load_listings, number_rows


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_number_rows_dense_and_stable(spark, odd_dir):
    cat = load_listings(spark, f"{odd_dir}/listings.parquet")
    a = number_rows(cat, ["posted_at", "listing_id"])
    b = number_rows(cat.repartition(7), ["posted_at", "listing_id"])
    ids = [r["row_id"] for r in a.collect()]
    assert sorted(ids) == list(range(cat.count()))
    assert rows(a) == rows(b)
