"""Contiguous shards of near-equal byte size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import output_path, write_and_reload


def contiguous_shards(
    rows: DataFrame, key: str, size: Column, shards: int, carry: dict[str, Column] | None = None
) -> DataFrame:
    """Cut the rows, in ``key`` order, into ``shards`` runs of near-equal size.

    Rows are range-partitioned by key; each partition's total gives the bytes
    before it, a running sum inside the partition gives the bytes before each
    row, and a row belongs to the shard whose equal share of the grand total
    holds the row's middle byte. Only the key, the size and the ``carry``
    columns move, never the payload. Totals are one row per partition.

    Returns ``key``, ``size`` (null counts as 0), the carried columns, ``shard``
    (from 0) and ``slot`` (the row's gapless position in its shard). Every input
    row appears once: null keys come first, rows with equal keys keep an
    arbitrary but fixed order, and an empty table gives an empty result. When
    all sizes are 0, every row is in shard 0.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = rows.sparkSession
    carry = carry or {}
    narrow = rows.select(
        rows[key].alias("k"),
        F.coalesce(size, F.lit(0)).cast("long").alias("b"),
        F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in carry.items()]).alias("c"),
        F.monotonically_increasing_id().alias("r"),
    )
    # Sampled range borders may differ between two runs of the plan, so the
    # partition of each row is written down once.
    ranged = write_and_reload(
        narrow.repartitionByRange("k", "r").withColumn("p", F.spark_partition_id()),
        output_path(spark, "shard-ranges"),
    )
    totals = ranged.groupBy("p").agg(F.sum("b").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "p",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("total"),
    )
    inside = Window.partitionBy("p").orderBy("k", "r").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        ranged.withColumn("sum", F.sum("b").over(inside))
        .withColumn("n", F.count("*").over(inside))
        .join(F.broadcast(offsets), "p")
        .withColumn("index", F.col("rows_before") + F.col("n") - 1)
        .withColumn("middle", F.col("bytes_before") + F.col("sum") - F.col("b") / 2)
        .withColumn(
            "shard",
            F.when(F.col("total") == 0, 0)
            .otherwise(F.least(F.floor(F.col("middle") / F.col("total") * shards), F.lit(shards - 1)))
            .cast("int"),
        )
    )
    first = placed.groupBy("shard").agg(F.min("index").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("k").alias(key),
        F.col("b").alias("size"),
        *[F.col("c")[n].alias(n) for n in carry],
        "shard",
        (F.col("index") - F.col("first")).alias("slot"),
    )
