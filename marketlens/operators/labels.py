"""Segment labels, column roles and top-category selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.config import DEFAULT_SEGMENT_LABELS

LABELS_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType(), False), T.StructField("cluster_name", T.StringType())]
)

# Column roles and the physical names that can play them, in preference order.
COLUMN_ROLES = {
    "vehicle_type": ("vehicle_type_display", "vehicle_type"),
    "engine_capacity": ("engine_capacity_num", "engine_capacity"),
    "origin": ("origin_num", "origin"),
}


def default_labels(spark: SparkSession) -> DataFrame:
    """The built-in segment names as a labels table."""
    return spark.createDataFrame(sorted(DEFAULT_SEGMENT_LABELS.items()), LABELS_SCHEMA)


def attach_segment_labels(df: DataFrame, labels: DataFrame | None = None,
                          default: str | None = None, out_col: str = "cluster_name") -> DataFrame:
    """Left-join segment names by cluster id; unknown or null ids get ``default``.

    The labels table holds one row per segment, so it is broadcast; no listing
    is dropped or repeated (labels are unique by cluster).
    """
    if labels is None:
        labels = default_labels(df.sparkSession)
    lab = labels.select(F.col("cluster").alias("_lab_cluster"), F.col("cluster_name").alias("_lab_name"))
    joined = df.join(F.broadcast(lab), F.col("cluster") == F.col("_lab_cluster"), "left")
    name = F.col("_lab_name") if default is None else F.coalesce(F.col("_lab_name"), F.lit(default))
    return joined.withColumn(out_col, name).drop("_lab_cluster", "_lab_name")


def resolve_columns(df: DataFrame) -> dict[str, str]:
    """For each role, the first candidate column present in the schema."""
    present = set(df.columns)
    out = {}
    for role, names in COLUMN_ROLES.items():
        for name in names:
            if name in present:
                out[role] = name
                break
    return out


def top_categories(df: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` most frequent non-null values of ``column`` with their counts and rank.

    Ties break on the value, ascending (code-point order).  Counting is a
    partial + final aggregation, and the top-n is a ``TakeOrderedAndProject``.
    """
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )
    top = counts.orderBy(F.desc("listing_count"), F.asc(column)).limit(n)
    return top.withColumn(
        "rank", F.row_number().over(_rank_window("listing_count", column)).cast("int")
    )


def _rank_window(metric: str, key: str):
    from pyspark.sql import Window

    # Applied to at most n rows (after the limit), so one partition is fine.
    return Window.orderBy(F.desc(metric), F.asc(key))


def keep_top_categories(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """Rows whose ``column`` value is among the ``n`` most frequent (n rows broadcast)."""
    top = top_categories(df, column, n).select(column)
    return df.join(F.broadcast(top), column, "left_semi")
