"""Market reports: exact aggregates over the catalogue.

Each report is one lazy DataFrame built from partial + final aggregations.
Catalogue-wide totals (the percent denominators) are scalar subqueries, so a
report never pulls rows to the driver and never cross-joins.  Ranking windows
without a partition run only on the few rows left after a ``limit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.labels import attach_segment_labels, keep_top_categories, top_categories


def round_half_even(c: Column, digits: int) -> Column:
    """Round the binary value half-to-even at ``digits`` decimals (as pandas does)."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def _total_rows(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1))).scalar()


def catalogue_overview(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.avg("price").alias("mean_price"),
        F.count_distinct("cluster").alias("segment_count"),
        F.count_distinct("brand").alias("brand_count"),
        F.avg("age").alias("mean_age"),
    )


def market_kpis(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.avg("price").alias("mean_price"),
        F.median("price").cast("double").alias("median_price"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_price"),
        F.avg("km_driven").alias("mean_km"),
        F.avg("age").alias("mean_age"),
    )


def segment_profile(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled segment, empty ones included (count 0, null means)."""
    stats = (
        df.where(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.avg("price").alias("mean_price"),
            F.avg("km_driven").alias("mean_km"),
            F.avg("age").alias("mean_age"),
        )
    )
    return (
        labels.select("cluster", "cluster_name")
        .join(stats, "cluster", "left")
        .select(
            "cluster",
            "cluster_name",
            F.coalesce("listing_count", F.lit(0)).cast("bigint").alias("listing_count"),
            "mean_price",
            "mean_km",
            "mean_age",
        )
    )


def segment_price_stats(df: DataFrame, labels: DataFrame | None) -> DataFrame:
    stats = (
        df.where(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.median("price").cast("double").alias("median_price"),
        )
    )
    return attach_segment_labels(stats, labels).select(
        "cluster", "cluster_name", "listing_count", "mean_price", "min_price", "max_price", "median_price"
    )


def segment_distribution(df: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Share of all rows per non-null segment, ordered by segment id."""
    total = _total_rows(df)
    stats = (
        df.where(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("listing_count"), F.avg("price").alias("mean_price"))
    )
    return (
        attach_segment_labels(stats, labels)
        .select(
            "cluster",
            "cluster_name",
            "listing_count",
            (F.lit(100.0) * F.col("listing_count") / total).alias("percent"),
            "mean_price",
        )
        .orderBy("cluster")
    )


def top_brands(df: DataFrame, n: int = 10) -> DataFrame:
    return top_categories(df, "brand", n).select("brand", "listing_count", "rank")


def top_locations(df: DataFrame, n: int = 15) -> DataFrame:
    return top_categories(df, "location", n).select("location", "listing_count", "rank")


def top_by_mean_price(df: DataFrame, column: str = "brand", n: int = 15) -> DataFrame:
    """Groups with the highest mean price (groups without a price are left out)."""
    means = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.avg("price").alias("mean_price"))
        .where(F.col("mean_price").isNotNull())
    )
    top = means.orderBy(F.desc("mean_price"), F.asc(column)).limit(n)
    return top.select(
        column,
        "mean_price",
        F.row_number().over(Window.orderBy(F.desc("mean_price"), F.asc(column))).cast("int").alias("rank"),
    )


def brand_share_top(df: DataFrame, n: int = 10) -> DataFrame:
    """Share of each top brand relative to the top ``n`` brands only."""
    top = top_categories(df, "brand", n)
    return top.select(
        "brand",
        "listing_count",
        (F.lit(100.0) * F.col("listing_count") / F.sum("listing_count").over(Window.partitionBy())).alias(
            "share_percent"
        ),
    )


def brand_stats(df: DataFrame, n: int = 10) -> DataFrame:
    """Count and mean measures of the ``n`` most listed brands, in one aggregation."""
    stats = (
        df.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.avg("price").alias("mean_price"),
            F.avg("km_driven").alias("mean_km"),
            F.avg("age").alias("mean_age"),
        )
    )
    return stats.orderBy(F.desc("listing_count"), F.asc("brand")).limit(n)


def location_stats(df: DataFrame, n: int = 20, digits: int = 1) -> DataFrame:
    stats = (
        df.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count("price").alias("priced_count"),
            F.avg("price").alias("mean_price"),
            F.median("price").cast("double").alias("median_price"),
            F.avg("km_driven").alias("mean_km"),
            F.avg("age").alias("mean_age"),
        )
    )
    top = stats.orderBy(F.desc("priced_count"), F.asc("location")).limit(n)
    return top.select(
        "location",
        "priced_count",
        *[round_half_even(F.col(c), digits).alias(c) for c in ("mean_price", "median_price", "mean_km", "mean_age")],
    )


def _leaderboard(df: DataFrame, column: str, n: int) -> DataFrame:
    total = _total_rows(df)
    stats = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("listing_count"), F.avg("price").alias("mean_price"))
    )
    top = stats.orderBy(F.desc("listing_count"), F.asc(column)).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("listing_count"), F.asc(column))).cast("int").alias("rank"),
        column,
        "listing_count",
        (F.lit(100.0) * F.col("listing_count") / total).alias("percent"),
        "mean_price",
    )


def brand_leaderboard(df: DataFrame, n: int = 10) -> DataFrame:
    return _leaderboard(df, "brand", n)


def location_leaderboard(df: DataFrame, n: int = 15) -> DataFrame:
    board = _leaderboard(df, "location", n)
    tier = F.when(F.col("percent") >= 10, "high").when(F.col("percent") >= 5, "mid").otherwise("low")
    return board.withColumn("tier", tier)


def brand_insights(df: DataFrame) -> DataFrame:
    """Most listed and dearest brand, from a second aggregation over per-brand groups."""
    per_brand = (
        df.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"))
    )
    top = F.min_by(F.struct("brand", "n"), F.struct(-F.col("n"), F.col("brand")))
    priced = F.when(F.col("mean_price").isNotNull(), F.struct(-F.col("mean_price"), F.col("brand")))
    dear = F.min_by(F.when(F.col("mean_price").isNotNull(), F.struct("brand", "mean_price")), priced)
    return per_brand.agg(top.alias("t"), dear.alias("d"), F.count(F.lit(1)).alias("brand_count")).select(
        F.col("t.brand").alias("top_brand"),
        F.col("t.n").alias("top_count"),
        F.col("d.brand").alias("priciest_brand"),
        F.col("d.mean_price").alias("priciest_mean_price"),
        F.when(F.col("brand_count") > 0, F.col("brand_count")).alias("brand_count"),
    )


def location_insights(df: DataFrame, n: int = 15) -> DataFrame:
    top = top_categories(df, "location", n)
    distinct = df.agg(F.count_distinct("location")).scalar()
    return top.agg(
        F.min_by(F.struct("location", "listing_count"), F.col("rank")).alias("b"),
        F.max_by(F.struct("location", "listing_count"), F.col("rank")).alias("q"),
    ).select(
        F.col("b.location").alias("busiest_location"),
        F.col("b.listing_count").alias("busiest_count"),
        F.col("q.location").alias("quietest_location"),
        F.col("q.listing_count").alias("quietest_count"),
        distinct.alias("location_count"),
    )


def category_segment_crosstab(df: DataFrame, column: str, n: int) -> DataFrame:
    """Counts of the top ``n`` values of ``column`` by segment, zero-filled.

    Every one of the top values gets a row for every segment seen among the
    kept rows, also a value that has no listing with a segment at all.
    """
    kept = keep_top_categories(df, column, n)
    counts = kept.where(F.col("cluster").isNotNull()).groupBy(column, "cluster").agg(F.count(F.lit(1)).alias("n"))
    seen = [r["cluster"] for r in counts.select("cluster").distinct().orderBy("cluster").collect()]
    segments = F.array(*[F.lit(c) for c in seen]).cast("array<int>")
    grid = kept.select(column).distinct().select(column, F.explode(segments).alias("cluster"))
    return grid.join(counts, [column, "cluster"], "left").select(
        column, "cluster", F.coalesce("n", F.lit(0)).cast("bigint").alias("listing_count")
    )


def facet_values(df: DataFrame, facets: tuple[str, ...] = (
        "brand", "vehicle_type_display", "engine_capacity_num", "location", "cluster")) -> DataFrame:
    """Distinct non-null values of each facet as text, numbered in code-point order.

    One scan: the facet columns are unpivoted to (facet, value) and made
    distinct (partial aggregation per partition), then numbered per facet.
    """
    present = [f for f in facets if f in df.columns]
    exprs = []
    for f in present:
        dtype = dict(df.dtypes)[f]
        v = F.col(f).cast("long").cast("string") if dtype in ("int", "bigint", "smallint", "tinyint") else F.col(f).cast("string")
        exprs.append(F.struct(F.lit(f).alias("facet"), v.alias("value")))
    pairs = df.select(F.explode(F.array(*exprs)).alias("p")).select("p.facet", "p.value")
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("facet").orderBy("value")
    return distinct.select("facet", "value", (F.row_number().over(w) - 1).cast("int").alias("position"))


def dependent_values(df: DataFrame, parent: str, values, child: str) -> DataFrame:
    from marketlens.operators.filters import filter_values

    return filter_values(df, parent, values).where(F.col(child).isNotNull()).select(child).distinct()


def range_bounds(df: DataFrame) -> DataFrame:
    agg = df.agg(
        F.min("price").alias("price_lo"),
        F.max("price").alias("price_hi"),
        F.max("km_driven").alias("km_hi"),
        F.max("age").alias("age_hi"),
    )
    return agg.select(
        "price_lo",
        "price_hi",
        F.when(F.col("km_hi").isNotNull(), F.lit(0.0)).alias("km_lo"),
        "km_hi",
        F.when(F.col("age_hi").isNotNull(), F.lit(0.0)).alias("age_lo"),
        "age_hi",
    )


def price_summary(hits: DataFrame, key: str = "query_id") -> DataFrame:
    """Per group of hits: count and mean, min, max of the non-null prices."""
    return hits.groupBy(key).agg(
        F.count(F.lit(1)).alias("hit_count"),
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def seller_activity(df: DataFrame) -> DataFrame:
    """Listings, reposts and mean price per seller, to tell dealers from private sellers.

    A repost has the content of another listing of the same seller: all columns
    but the id and the posting time, nulls equal to each other. Equal contents
    are counted first, so a dealer's listings are spread over many tasks.
    """
    content = [c for c in df.columns if c not in ("seller_id", "listing_id", "posted_at")]
    contents = df.groupBy("seller_id", *content).agg(F.count(F.lit(1)).alias("_n"))
    priced = F.when(F.col("price").isNotNull(), F.col("_n"))
    return contents.groupBy("seller_id").agg(
        F.sum("_n").alias("listings"),
        (F.sum("_n") - F.count(F.lit(1))).alias("reposts"),
        (F.sum(F.col("price") * F.col("_n")) / F.sum(priced)).alias("mean_price"),
    )
