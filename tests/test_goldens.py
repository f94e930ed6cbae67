"""Hand-computed answers on the eight-row catalogue (tolerance 1e-6)."""

import pytest

from marketlens.operators import reports, stats
from marketlens.operators.features import robust_scaler
from marketlens.operators.search import tfidf_search
from tests.tiny import tiny


def scores(df, score_col):
    return [(r["listing_id"], round(r[score_col], 6)) for r in df.orderBy("rank").collect()]


def test_robust_scaler(spark):
    sc = {r["column"]: (r["center"], r["scale"]) for r in robust_scaler(tiny(spark)).collect()}
    assert sc["price"] == pytest.approx((32.5, 45.0))
    assert sc["km_driven"] == pytest.approx((15000.0, 20250.0))
    assert sc["age"] == pytest.approx((3.0, 3.5))


def test_tfidf_search(spark):
    got = scores(tfidf_search(tiny(spark), "Ducati"), "search_score")
    assert got == [(6, 0.414984)]
    got = scores(tfidf_search(tiny(spark), "Honda SH"), "search_score")
    assert got == [(1, 0.422512), (0, 0.389497), (2, 0.183178), (7, 0.183178), (3, 0.080867)]


def test_market_kpis(spark):
    r = reports.market_kpis(tiny(spark)).first()
    assert r["listing_count"] == 8
    assert r["mean_price"] == pytest.approx(99.1875)
    assert r["median_price"] == pytest.approx(32.5)
    assert r["total_price"] == pytest.approx(793.5)
    assert r["mean_km"] == pytest.approx(26625)
    assert r["mean_age"] == pytest.approx(4.25)


def test_age_histogram_four_bins(spark):
    rows = stats.histogram(tiny(spark), "age", 4).orderBy("bin").collect()
    assert [r["lo"] for r in rows] == pytest.approx([0, 3, 6, 9])
    assert [r["listing_count"] for r in rows] == [3, 3, 0, 2]


def test_bands(spark):
    assert [r["listing_count"] for r in stats.price_bands(tiny(spark)).collect()] == [2, 0, 2, 1, 2, 0]
    assert [r["listing_count"] for r in stats.km_bands(tiny(spark)).collect()] == [1, 2, 2, 1, 1, 0]
    assert sum(r["listing_count"] for r in stats.price_bands(tiny(spark), open_ends=True).collect()) == 8


def test_correlation(spark):
    m = {(r["col_a"], r["col_b"]): r["corr"] for r in stats.correlation_matrix(tiny(spark)).collect()}
    assert m[("price", "km_driven")] == pytest.approx(-0.327991, abs=1e-6)
    assert m[("price", "age")] == pytest.approx(-0.139413, abs=1e-6)
    assert m[("km_driven", "age")] == pytest.approx(0.953641, abs=1e-6)
    assert m[("age", "km_driven")] == m[("km_driven", "age")]


def test_polynomial_trend(spark):
    r = stats.polynomial_trend(tiny(spark)).first()
    assert r["a"] == pytest.approx(3.31118901e-08, rel=1e-6)
    assert r["b"] == pytest.approx(-5.01221251e-03, rel=1e-6)
    assert r["c"] == pytest.approx(176.806873, rel=1e-6)


def test_describe_price(spark):
    r = stats.describe_numeric(tiny(spark)).where("column_name = 'price'").first()
    assert r["std"] == pytest.approx(172.582059)
    assert (r["min"], r["q25"], r["q50"], r["q75"], r["max"]) == pytest.approx((8.5, 25, 32.5, 70, 520))
