"""Views, prices and the market over time, against plain Python on small and odd tables."""

import datetime as dt
from collections import defaultdict
from statistics import mean, median

import pytest

from marketlens.operators import cleaning, history, search
from marketlens.session import output_path
from marketlens.sources.catalogue import load_listings, read_table

UTC = dt.timezone.utc


def utc(t):
    return t.astimezone(UTC)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def test_views_without_double_clicks(spark, folder):
    midnight = dt.datetime(2025, 1, 2, tzinfo=UTC)
    second = dt.timedelta(seconds=1)
    made = [(1, 7, midnight - second), (2, 7, midnight + second), (3, 7, midnight + 3 * second), (4, 7, midnight + 9 * second),
            (5, 8, midnight + second), (6, 9, midnight), (7, 9, midnight), (8, 9, midnight + 60 * second)]
    tables = [spark.createDataFrame(made, "view_id long, listing_id long, viewed_at timestamp"), read_table(spark, folder, "detail_views")]
    for views in tables:
        counts, last = defaultdict(int), {}
        for at, _, listing in sorted((utc(r.viewed_at), r.view_id, r.listing_id) for r in views.collect()):
            if listing not in last or at - last[listing] > 2 * second:
                counts[at.date(), listing] += 1
            last[listing] = at
        want, rank = [], defaultdict(int)
        for (day, listing), n in sorted(counts.items(), key=lambda c: (c[0][0], -c[1], c[0][1])):
            rank[day] += 1
            want.append((listing, day, n, rank[day]))
        assert sorted(want) == sorted(tuple(r) for r in history.view_popularity(views).collect())


def test_price_steps(spark, folder):
    updates = read_table(spark, folder, "listing_updates")
    rows = defaultdict(list)
    for r in updates.collect():
        if r.op == "upsert" and r.price is not None and r.price == r.price:
            rows[r.listing_id].append((r.crawled_at, r.ingested_at, r.price))
    want = []
    for listing, changes in rows.items():
        steps = []
        for at, _, price in sorted(changes):
            if steps and steps[-1][0] == price:
                steps[-1][2] = at
            else:
                steps.append([price, at, at, price - steps[-1][0] if steps else None])
        want += [(listing, i, *s) for i, s in enumerate(steps, 1)]
    assert sorted(want) == sorted(tuple(r) for r in history.price_changes(updates).collect())


def test_market_day_by_day(spark, folder):
    catalogue, updates = load_listings(spark, f"{folder}/listings.parquet"), read_table(spark, folder, "listing_updates")
    state = {r.listing_id: (r.price, r.vehicle_type_display) for r in catalogue.collect()}
    by_day = defaultdict(lambda: defaultdict(list))
    first = lambda v: (v is not None, v if v is not None else 0)
    for r in updates.collect():
        order = (-utc(r.crawled_at).timestamp(), -utc(r.ingested_at).timestamp(), r.op, first(r.price), (r.vehicle_type_display is not None, r.vehicle_type_display or ""))
        by_day[utc(r.crawled_at).date()][r.listing_id].append((order, r.op, r.price, r.vehicle_type_display))
    want, day = {}, min(by_day)
    while day <= max(by_day):
        for listing, changes in by_day[day].items() if day in by_day else ():
            _, op, price, kind = min(changes, key=lambda c: c[0])
            state.pop(listing, None)
            if op == "upsert":
                state[listing] = (price, kind)
        prices = defaultdict(list)
        for price, kind in state.values():
            prices[kind].append(price)
        for kind, found in prices.items():
            real = [p for p in found if p is not None and p == p]
            want[day, kind] = (len(found), mean(real) if real else None, median(real) if real else None)
        day += dt.timedelta(days=1)
    got = {(r[0], r[1]): tuple(r[2:]) for r in history.market_history(catalogue, updates).collect()}
    assert got.keys() == want.keys()
    for key, figures in want.items():
        assert got[key] == pytest.approx(figures), key


def test_cleaning(spark, folder):
    at = dt.datetime(2025, 1, 1)
    made = [(1, "Kaito", 5.0, at), (2, " kaito ", 5.0, at), (3, "Kaito", 0.5, at), (4, "KAITO", None, at), (5, " ", 10_000.0, at), (6, None, 10_000.0, at - dt.timedelta(1))]
    path = output_path(spark, "test-clean")
    df = spark.createDataFrame(made, "listing_id long, brand string, price double, posted_at timestamp")
    df = df.selectExpr("*", "brand model", "brand location")
    got = cleaning.clean_catalogue(df, path)
    assert sorted((r.listing_id, r.brand, r.price) for r in got.collect()) == [(1, "Kaito", 5.0), (4, "Kaito", None), (6, None, 10_000.0)]
    assert [(r.listing_id, r.reason) for r in spark.read.parquet(f"{path}/quarantined").collect()] == [(3, "price")]
    assert sorted((r.listing_id, r.kept_id) for r in spark.read.parquet(f"{path}/reposts").collect()) == [(2, 1), (5, 6)]
    once = cleaning.clean_catalogue(load_listings(spark, f"{folder}/listings.parquet"), output_path(spark, "test-clean"))
    again = cleaning.clean_catalogue(once, output_path(spark, "test-clean"))
    assert once.count() == again.count() and once.exceptAll(again).count() == 0
