"""Price alerts against a plain walk through every listing's updates."""

import datetime as dt
from collections import defaultdict

from marketlens.operators.alerts import price_drop_alerts
from marketlens.session import output_path
from marketlens.sources.catalogue import load_listings, read_table


def plain_alerts(views, updates, catalogue):
    def fits(price):
        return price is not None and 1 <= price <= 10_000

    feed, listed = defaultdict(set), {}
    for r in updates.collect():
        if r.op == "upsert" and fits(r.price):
            feed[r.listing_id].add((r.crawled_at, r.ingested_at, r.price))
    for r in catalogue.select("listing_id", "price").collect():
        if fits(r.price):
            listed[r.listing_id] = min(r.price, listed.get(r.listing_id, r.price))
    out = set()
    for v in views.collect():
        if v.viewed_at is None:
            continue
        rows = sorted(feed[v.listing_id])
        before = [p for at, _, p in rows if at <= v.viewed_at]
        seen = before[-1] if before else listed.get(v.listing_id)
        later = [(p, at) for at, _, p in rows if seen is not None and at > v.viewed_at and p < seen]
        if later:
            out.add((v.view_id, v.session_id, v.listing_id, seen, *later[0]))
    return sorted(out)


def test_first_lower_price(spark):
    start = dt.datetime(2025, 1, 1, 12)
    after = lambda **kw: start + dt.timedelta(**kw)
    feed = [(1, "upsert", start, start, 50.0), (1, "upsert", after(seconds=9), start, 60.0), (1, "upsert", after(seconds=20), start, 55.0),
            (1, "delete", after(hours=1), start, None), (1, "upsert", after(hours=2), start, 0.0), (1, "upsert", after(hours=3), start, 49.0),
            (1, "upsert", after(days=3), start, float("nan")), (1, "upsert", after(days=4), start, 70.0),
            (1, "upsert", after(days=4, seconds=1), start, 48.0), (1, "upsert", after(days=4, seconds=1), start, 48.0),
            (2, "upsert", after(days=1), start, 20.0), (3, "upsert", after(days=1), start, 20.0)]
    updates = spark.createDataFrame(feed, "listing_id long, op string, crawled_at timestamp, ingested_at timestamp, price double")
    seen = [(1, 1, start), (2, 1, after(seconds=10)), (3, 1, after(seconds=30)), (4, 1, after(hours=3)), (5, 1, after(days=5)),
            (6, 2, start), (7, 3, start), (8, 4, start), (9, 1, None), (1, 1, start)]
    views = spark.createDataFrame([(v, "s", i, at) for v, i, at in seen], "view_id long, session_id string, listing_id long, viewed_at timestamp")
    catalogue = spark.createDataFrame([(2, 21.0), (3, None), (4, 9.0)], "listing_id long, price double")
    got = sorted(tuple(r) for r in price_drop_alerts(views, updates, catalogue, output_path(spark, "test")).collect())
    assert got == [(1, "s", 1, 50.0, 49.0, after(hours=3)), (2, "s", 1, 60.0, 55.0, after(seconds=20)),
                   (3, "s", 1, 55.0, 49.0, after(hours=3)), (4, "s", 1, 49.0, 48.0, after(days=4, seconds=1)),
                   (6, "s", 2, 21.0, 20.0, after(days=1))]
    assert got == plain_alerts(views, updates, catalogue)


def test_whole_tables(spark, data_root):
    for folder in (f"{data_root}/odd", f"{data_root}/sf0.01"):
        tables = (read_table(spark, folder, "detail_views"), read_table(spark, folder, "listing_updates"),
                  load_listings(spark, f"{folder}/listings.parquet"))
        got = sorted(tuple(r) for r in price_drop_alerts(*tables, output_path(spark, "test")).collect())
        assert got and got == plain_alerts(*tables)


def test_views_take_no_lists_along(spark, data_root):
    """A listing may have millions of views: none may carry the listing's history into a join."""
    folder = f"{data_root}/sf0.001"
    alerts = price_drop_alerts(read_table(spark, folder, "detail_views"), read_table(spark, folder, "listing_updates"),
                               load_listings(spark, f"{folder}/listings.parquet"), output_path(spark, "test"))
    nodes, joined = [alerts._jdf.queryExecution().optimizedPlan()], []
    while nodes:
        node = nodes.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        nodes += children
        if node.nodeName() == "Join":
            output = children[0].output()
            joined.append({output.apply(i).name(): output.apply(i).dataType().typeName() for i in range(output.size())})
    assert len(joined) > 5 and all("view_id" in side and "array" not in side.values() for side in joined)
