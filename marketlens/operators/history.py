"""What happened over time: views per day, price steps, the market day by day.

One listing can hold a tenth of the crawl feed or of all views.  Every window
over raw rows is therefore kept within one listing and one UTC day, and what a
day needs from earlier ones travels in a table with one row per listing and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.catalogue import nan_to_null, number_rows

DAY_MICROS = 86_400_000_000
DOUBLE_CLICK_MICROS = 2_000_000


def day_number(at: Column) -> Column:
    """UTC days since 1970-01-01, whatever the session's time zone."""
    return F.floor(F.unix_micros(at) / F.lit(DAY_MICROS)).cast("int")


def view_popularity(views: DataFrame) -> DataFrame:
    """Views per listing and UTC day, double clicks collapsed, with the day's ranking.

    A view at most two seconds after an earlier view of the same listing is a
    double click.  A day's last two seconds are also shown to the next day, so
    clicks around midnight are recognised.  Ranks come from one distributed sort
    less the day's first position, so no task ranks a whole day.
    """
    at = F.unix_micros("viewed_at")
    seen = views.select("listing_id", "view_id", at.alias("at"), day_number(F.col("viewed_at")).alias("own_day"))
    next_day = day_number(F.timestamp_micros(F.col("at") + DOUBLE_CLICK_MICROS))
    days = seen.select("*", F.explode(F.array_distinct(F.array("own_day", next_day))).alias("day"))
    order = Window.partitionBy("listing_id", "day").orderBy("at", "view_id")
    gap = F.col("at") - F.lag("at").over(order)
    counted = days.select("listing_id", "day", "own_day", gap.alias("gap")).where(
        (F.col("day") == F.col("own_day")) & (F.col("gap").isNull() | (F.col("gap") > DOUBLE_CLICK_MICROS)))
    # Fewer views sort later: the negated count makes the order ascending.
    counts = counted.groupBy("listing_id", "day").agg((-F.count(F.lit(1))).alias("fewer"))
    placed = number_rows(counts, ["day", "fewer", "listing_id"], "listing_id", "place", keep=("day", "fewer"))
    first = placed.groupBy("day").agg(F.min("place").alias("first"))
    return placed.join(first, "day").select(
        "listing_id", F.date_from_unix_date("day").alias("day"), (-F.col("fewer")).alias("views"),
        (F.col("place") - F.col("first") + 1).cast("int").alias("rank"))


def priced_updates(updates: DataFrame) -> DataFrame:
    """The feed's upserts that state a price."""
    price = nan_to_null(F.col("price"))
    return updates.where((F.col("op") == "upsert") & price.isNotNull()).select(
        "listing_id", "crawled_at", "ingested_at", "price", day_number(F.col("crawled_at")).alias("day"))


def price_changes(updates: DataFrame) -> DataFrame:
    """The sequence of prices of every listing: one row per step, with its change.

    Steps are found within each day.  A day's first step continues the step
    before it when the price is the same, and the two are then joined.
    """
    rows = Window.partitionBy("listing_id", "day").orderBy("crawled_at", "ingested_at", "price")
    before = F.lag("price").over(rows)
    marked = priced_updates(updates).select("*", before.alias("before"))
    starts = F.col("before").isNull() | (F.col("before") != F.col("price"))
    numbered = marked.select("*", F.sum(starts.cast("long")).over(
        rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("step"))
    steps = numbered.groupBy("listing_id", "day", "step").agg(
        F.max("price").alias("price"), F.min("crawled_at").alias("first"), F.max("crawled_at").alias("last"),
        F.max(F.when(starts, F.col("before"))).alias("before"))
    days = steps.groupBy("listing_id", "day").agg(
        F.max("step").alias("n"), F.min_by("price", "step").alias("opening"), F.max_by("price", "step").alias("closing"))
    by_day = Window.partitionBy("listing_id").orderBy("day")
    days = days.select("listing_id", "day", "n", "opening", F.lag("closing").over(by_day).alias("previous"))
    days = days.withColumn("continued", F.coalesce(F.col("opening") == F.col("previous"), F.lit(False)).cast("long"))
    new_steps = F.sum(F.col("n") - F.col("continued")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = days.select("listing_id", "day", "previous", (new_steps - F.col("n")).alias("offset"))
    whole = steps.join(days, ["listing_id", "day"])
    # A continued step has its own price before it, which says nothing of its start.
    earlier = F.when(F.col("step") == 1, F.col("previous")).otherwise(F.col("before"))
    return whole.groupBy("listing_id", (F.col("offset") + F.col("step")).alias("seq")).agg(
        F.max("price").alias("price"), F.min("first").alias("first_seen_at"), F.max("last").alias("last_seen_at"),
        F.max(F.when(earlier != F.col("price"), F.col("price") - earlier)).alias("change"))


def market_history(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Listings and prices per vehicle type at the end of every day of the crawl.

    ``catalogue`` is the state before the first update.  Each listing becomes a
    few spans of days with one type and price; spans are counted per type and
    price, so the work per day grows with the different prices, not the listings.
    """
    first, last = updates.agg(F.min("crawled_at"), F.max("crawled_at")).select(
        *[day_number(F.col(c)) for c in ("min(crawled_at)", "max(crawled_at)")]).first()
    if first is None:
        first, last = 0, -1
    fields = [F.col("price"), F.col("vehicle_type_display").alias("type")]
    # The latest change of a day is the smallest once both times are negated.
    change = F.struct((-F.unix_micros("crawled_at")).alias("c"), (-F.unix_micros("ingested_at")).alias("i"), "op", *fields)
    closing = updates.groupBy("listing_id", day_number(F.col("crawled_at")).alias("day")).agg(F.min(change).alias("s"))
    states = closing.select("listing_id", "day", (F.col("s.op") == "upsert").alias("listed"), "s.price", "s.type").union(
        catalogue.select("listing_id", F.lit(first - 1), F.lit(True), *fields))
    until = F.lead("day", 1, last + 1).over(Window.partitionBy("listing_id").orderBy("day"))
    spans = states.select("*", until.alias("until")).where("listed").select(
        nan_to_null(F.col("price")).alias("price"), "type", F.greatest("day", F.lit(first)).alias("from"), "until")
    ends = F.array(F.struct(F.col("from").alias("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))
    moves = spans.where(F.col("from") < F.col("until")).select("price", "type", F.inline(ends)).groupBy("type", "price", "day").agg(F.sum("n").alias("n"))
    by_day = Window.partitionBy("type", "price").orderBy("day")
    held = moves.select("type", "price", "day", F.sum("n").over(by_day).alias("n"), F.lead("day").over(by_day).alias("until"))
    daily = held.where("n > 0").select("type", "price", "n", F.explode(F.sequence("day", F.col("until") - 1)).alias("day"))
    priced = F.when(F.col("price").isNotNull(), F.col("n"))
    return daily.groupBy("day", "type").agg(
        F.sum("n").alias("listings"), (F.sum(F.col("price") * F.col("n")) / F.sum(priced)).alias("mean_price"),
        F.percentile("price", 0.5, F.col("n")).alias("median_price"),
    ).select(F.date_from_unix_date("day").alias("day"), F.col("type").alias("vehicle_type"), "listings", "mean_price", "median_price")

