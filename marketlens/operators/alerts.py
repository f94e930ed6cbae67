"""Price alerts: buyers who saw a listing hear of the first lower price after it.

One listing can hold a tenth of the feed, so its history is never one group of
raw rows.  Updates are gathered per minute, minutes per day and days per
listing; each list is bounded by the calendar.  A view looks for the first lower
price in its own minute, then its day, then the later days, and follows the day
or minute it finds down to the update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import write_and_reload

MINUTE_MICROS = 60_000_000
DAY_MINUTES = 1440
PLAUSIBLE_PRICES = (1.0, 10_000.0)


def _last(items: Column, test) -> Column:
    return F.try_element_at(F.filter(items, test), F.lit(-1))


def _first(items: Column, test) -> Column:
    return F.get(F.filter(items, test), F.lit(0))


def price_drop_alerts(views: DataFrame, updates: DataFrame, catalogue: DataFrame, path: str) -> DataFrame:
    """For each view, the first later price below the one the buyer saw.

    The price seen is that of the last update up to the view, else the one in
    ``catalogue`` (the lowest, should an id repeat).  Missing and implausible
    prices are skipped, copies of rows change nothing, and views without a price
    or a drop give no row.  Working tables are written below ``path``.
    """
    plausible = F.col("price").between(*PLAUSIBLE_PRICES)
    minute = F.floor(F.col("at") / MINUTE_MICROS)
    day = F.floor(F.col("minute") / DAY_MINUTES)
    change = F.struct("at", "ingested", "price")
    priced = updates.where((F.col("op") == "upsert") & plausible).select(
        "listing_id", F.unix_micros("crawled_at").alias("at"), F.unix_micros("ingested_at").alias("ingested"), "price")
    minutes = write_and_reload(priced.groupBy("listing_id", minute.alias("minute")).agg(
        F.sort_array(F.collect_set(change)).alias("changes"), F.min("price").alias("low"),
        F.max_by("price", change).alias("close")), f"{path}/minutes")
    days = write_and_reload(minutes.groupBy("listing_id", day.alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("minute", "low", "close"))).alias("minutes"), F.min("low").alias("low"),
        F.max_by("close", "minute").alias("close")), f"{path}/days")
    histories = days.groupBy("listing_id").agg(F.sort_array(F.collect_list(F.struct("day", "low", "close"))).alias("days"))
    listed = catalogue.where(plausible).groupBy("listing_id").agg(F.min("price").alias("listed_price"))

    seen = views.select("view_id", "session_id", "listing_id", F.unix_micros("viewed_at").alias("at")).distinct()
    seen = seen.withColumn("minute", minute).withColumn("day", day)
    view = ["view_id", "session_id", "listing_id", "at", "minute", "day"]
    in_minute, in_day = minutes.select("listing_id", "minute", "changes"), days.select("listing_id", "day", "minutes")

    def lower(time: str, price: str):
        return lambda x: (x[time] > F.col(time)) & (x[price] < F.col("seen_price"))

    # Each join leaves one value of the list it brought, so no view carries a list into the next exchange.
    seen = seen.join(in_minute, ["listing_id", "minute"], "left").select(
        *view, _last(F.col("changes"), lambda c: c["at"] <= F.col("at"))["price"].alias("seen_price"))
    seen = seen.join(in_day, ["listing_id", "day"], "left").select(*view, F.coalesce(
        "seen_price", _last(F.col("minutes"), lambda m: m["minute"] < F.col("minute"))["close"]).alias("seen_price"))
    seen = seen.join(listed, "listing_id", "left").join(histories, "listing_id").withColumn("seen_price", F.coalesce(
        "seen_price", _last(F.col("days"), lambda d: d["day"] < F.col("day"))["close"], "listed_price"))
    seen = seen.select(*view, "seen_price", _first(F.col("days"), lower("day", "low"))["day"].alias("later_day"))
    seen = seen.join(in_day, ["listing_id", "day"], "left").select(
        *view, "seen_price", "later_day", _first(F.col("minutes"), lower("minute", "low"))["minute"].alias("same_day"))

    kept = ["view_id", "session_id", "listing_id", "seen_price"]
    found = seen.join(in_minute, ["listing_id", "minute"], "left").select(
        *kept, _first(F.col("changes"), lower("at", "price")).alias("soon"), "same_day", F.col("later_day").alias("day"),
    ).where("soon is not null or same_day is not null or day is not null")
    below = F.col("seen_price")
    found = found.join(in_day, ["listing_id", "day"], "left").select(
        *kept, "soon", F.coalesce("same_day", _first(F.col("minutes"), lambda m: m["low"] < below)["minute"]).alias("minute"))
    drop = F.coalesce("soon", _first(F.col("changes"), lambda c: c["price"] < below))
    found = found.join(in_minute, ["listing_id", "minute"], "left").select(
        *kept, drop.alias("drop"))
    return found.select(*kept, F.col("drop.price").alias("new_price"), F.timestamp_micros("drop.at").alias("dropped_at"))
