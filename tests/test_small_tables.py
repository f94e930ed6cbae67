"""Operators on hand-made tables with expected rows written out."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.functions import display
from marketlens.operators import filters, reports, segments
from marketlens.session import output_path
from marketlens.sources import catalogue
from tiny import tiny


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_crosstab_keeps_top_values_without_segments(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 1), ("b", None), ("b", None), ("c", 1)], "brand string, cluster int")
    got = rows(reports.category_segment_crosstab(df, "brand", 2))
    assert sorted(got) == [("a", 1, 2), ("a", 2, 1), ("b", 1, 0), ("b", 2, 0)]


def test_fitted_centroids_are_means_of_their_nearest_rows(spark):
    points = [(i, float(c * 100 + i % 7), float(c * 1000 + i % 5), float(c + i % 3)) for i, c in enumerate([0, 1, 5] * 20)]
    df = spark.createDataFrame(points + [(99, None, 1.0, 1.0)], "listing_id long, price double, km_driven double, age double")
    model, table = segments.fit_segments(df, k=3)
    assigned = {r.listing_id: r.cluster for r in segments.assign_segments(df, model).collect()}
    assert assigned.pop(99) is None
    scaled = {p[0]: [(x - model.scaler[m][0]) / model.scaler[m][1] for x, m in zip(p[1:], segments.MEASURES)] for p in points}
    for cluster, centre in model.centroids:
        own = [z for i, z in scaled.items() if assigned[i] == cluster]
        assert centre == pytest.approx([sum(axis) / len(own) for axis in zip(*own)])
    distance = lambda z, c: sum((a - b) ** 2 for a, b in zip(z, c))
    for i, z in scaled.items():
        assert assigned[i] == min(model.centroids, key=lambda c: distance(z, c[1]))[0]
    with pytest.raises(RuntimeError):
        segments.fit_segments(df, k=3, max_iter=1)


def test_csv_with_swapped_columns_fails(spark):
    path = output_path(spark, "test-csv")
    names = [f.name for f in catalogue.CATALOGUE_SCHEMA.fields]
    df = spark.createDataFrame([], catalogue.CATALOGUE_SCHEMA).union(
        spark.range(1).select(*[F.lit(None).cast(f.dataType) for f in catalogue.CATALOGUE_SCHEMA.fields])
    )
    catalogue.write_catalogue_csv(df, path)
    assert catalogue.read_catalogue_csv(spark, path).count() == 1
    a, b = names.index("brand"), names.index("model")
    names[a], names[b] = names[b], names[a]
    catalogue.write_catalogue_csv(df.select(*names), path)
    with pytest.raises(Exception, match="header|schema"):
        catalogue.read_catalogue_csv(spark, path).collect()


def test_list_filters_reach_the_scan(spark):
    path = output_path(spark, "test-listings")
    tiny(spark).write.parquet(path)
    found = filters.filter_values(spark.read.parquet(path), "brand", ["Yamaha", "Ducati"])
    assert sorted(r.listing_id for r in found.collect()) == [4, 5, 6]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "In(brand" in plan.split("PushedFilters")[1].split("]")[0]


def test_display_texts(spark):
    df = spark.createDataFrame(
        [(0.25, 1234567.9, "  Hello  "), (1234.0, 0.0, "nan"), (float("nan"), None, None), (None, float("nan"), "x" * 81)],
        "p double, k double, t string",
    )
    got = rows(df.select(display.format_price(F.col("p")), display.format_km(F.col("k")), display.description_preview(F.col("t"))))
    unit = display.PRICE_UNIT
    assert got == [("0.2" + unit, "1,234,567 km", "Hello"), ("1234.0" + unit, "0 km", ""), (None, None, ""), (None, None, "x" * 80 + "...")]
    texts = spark.createDataFrame([("a", "B"), (" ", "B"), (None, " "), (None, None)], "n string, r string")
    assert rows(texts.select(display.best_description(F.col("n"), F.col("r")))) == [("a",), ("B",), ("",), ("",)]


def test_seller_activity(spark):
    listed = [(1, 7, "a", 2.0), (2, 7, "a", 2.0), (3, 7, "a", None), (4, 7, "A", 5.0), (5, 8, "a", None), (6, 8, "a", None), (7, None, "a", 1.0)]
    df = spark.createDataFrame(listed, "listing_id long, seller_id long, brand string, price double")
    assert sorted(rows(reports.seller_activity(df)), key=str) == [(7, 4, 1, 3.0), (8, 2, 1, None), (None, 1, 0, 1.0)]


def test_csv_files_stay_small(spark):
    """A larger delivery has more files, not larger ones: each is read by one task."""
    path = output_path(spark, "test")
    catalogue.write_catalogue_csv(spark.range(10).coalesce(1), path, rows_per_file=4)
    assert sorted(spark.read.option("header", True).csv(path).groupBy(F.input_file_name()).count().toPandas()["count"]) == [2, 4, 4]
