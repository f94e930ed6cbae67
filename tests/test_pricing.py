"""Fair prices are accurate on listings whose prices the model did not see."""

from pyspark.sql import functions as F

from marketlens.operators.pricing import fair_prices
from marketlens.session import output_path
from marketlens.sources.catalogue import load_listings


def test_fair_prices(spark, data_root):
    catalogue = load_listings(spark, f"{data_root}/sf0.01/listings.parquet")
    got = fair_prices(catalogue, output_path(spark, "test-prices"))
    assert got.count() == catalogue.count()
    assert got.where("fair_price is null or fair_price <= 0").count() == 0
    error = got.where("price between 1 and 10000").agg(F.median(F.abs(F.col("fair_price") / F.col("price") - 1))).first()[0]
    assert error <= 0.2

    # A listing's own price has no say in its estimate.
    one = got.agg(F.min("listing_id")).first()[0]
    dearer = catalogue.withColumn("price", F.when(F.col("listing_id") == one, 9_000.0).otherwise(F.col("price")))
    again = fair_prices(dearer, output_path(spark, "test-prices")).where(F.col("listing_id") == one).first()
    before = got.where(F.col("listing_id") == one).first()
    assert abs(again.fair_price / before.fair_price - 1) < 1e-6 and again.price == 9_000.0
