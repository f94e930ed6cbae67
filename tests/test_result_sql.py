"""Each job with a SQL statement of its result equals DuckDB's answer on the same tables."""

import math

import duckdb
import pytest

from marketlens.plans import jobs
from marketlens.plans.result_sql import QUERY_SQL

TABLES = ("listings", "segment_labels", "detail_views")
JOB_NAMES = {"attach_segment_labels": "attach_segment_labels_job", "attach_listing_columns": "attach_listing_columns_job"}


def normalize(rows):
    def cell(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_matches_duckdb(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = normalize(con.execute(QUERY_SQL[name]).fetchall())
    got = normalize(tuple(r) for r in getattr(jobs, JOB_NAMES.get(name, name))(spark, folder).collect())
    assert got == expected
