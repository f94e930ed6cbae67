"""Connected components of link tables that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import output_path, write_and_reload


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every linked node.

    ``links`` has two columns of ids. Rounds alternate between hanging every
    node's larger neighbours, then its smaller ones, on its smallest neighbour,
    until the links form stars; that takes about as many rounds as the
    logarithm of the longest chain. Each round is written to the shared folder.

    Returns ``node`` and ``component``; nodes without a link to another node
    are absent. Links with a null are ignored.
    """
    spark = links.sparkSession
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = edges.where(links[a].isNotNull() & links[b].isNotNull()).where("u > v").distinct()
    edges, seen = write_and_reload(edges, output_path(spark, "links")), None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen = mark
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        edges = smaller.union(least).distinct()
        edges = write_and_reload(edges, output_path(spark, "links"))
