"""Fair prices: what listings of the same kind, age and mileage cost."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.cleaning import PLAUSIBLE
from marketlens.session import write_and_reload

FOLDS = 5
# Width of the hashed feature vector: the model's size, whatever the number of names.
WIDTH = 1 << 14


def _features(catalogue: DataFrame) -> DataFrame:
    """Hashed features of every listing; a missing or impossible measure is a feature of its own."""

    def name(column: str):
        return F.lower(F.trim(F.coalesce(F.col(column).cast("string"), F.lit(""))))

    def measure(column: str):
        return F.when(F.col(column).between(*PLAUSIBLE[column]), F.col(column))

    age, km = measure("age"), measure("km_driven")
    inputs = {
        "name": F.concat_ws("|", name("brand"), name("model")),
        "maker": name("brand"),
        "series": name("model"),
        "kind": F.concat_ws("|", name("vehicle_type_display"), name("engine_capacity_num")),
        "years": F.coalesce(F.least(F.floor(age), F.lit(30)).cast("string"), F.lit("unknown")),
        "years_old": age,
        "distance": F.log1p(km),
        "no_distance": km.isNull().cast("string"),
    }
    rows = catalogue.select(
        "listing_id", "price", F.pmod("listing_id", F.lit(FOLDS)).cast("int").alias("fold"),
        F.log(measure("price")).alias("label"), *[c.alias(n) for n, c in inputs.items()])
    hashed = FeatureHasher(inputCols=list(inputs), outputCol="features", numFeatures=WIDTH).transform(rows)
    return hashed.select("listing_id", "price", "fold", "label", "features")


def fair_prices(catalogue: DataFrame, path: str) -> DataFrame:
    """Each listing's fair price, and how far its own price is from it.

    Listings are dealt into five groups by id.  A group's estimates come from a
    regression on log prices that saw none of the group's prices, so an asking
    price never supports itself.  Impossible prices are not learned from.  The
    models are stored below ``path`` as ``model-0`` to ``model-4``, the estimates
    as ``estimates``.  At least one believable price is needed outside each group.
    """
    rows = write_and_reload(_features(catalogue), f"{path}/features")
    regression = LinearRegression(solver="l-bfgs", regParam=1e-3, maxIter=60)
    parts = []
    for fold in range(FOLDS):
        model = regression.fit(rows.where((F.col("fold") != fold) & F.col("label").isNotNull()).select("features", "label"))
        model.write().save(f"{path}/model-{fold}")
        parts.append(model.transform(rows.where(F.col("fold") == fold)))
    low, high = (F.lit(p) for p in PLAUSIBLE["price"])
    fair = F.least(F.greatest(F.exp("prediction"), low), high)
    estimates = reduce(DataFrame.union, parts).select("listing_id", "price", fair.alias("fair_price"))
    gap = F.col("price") / F.col("fair_price") - 1
    return write_and_reload(estimates.withColumn("price_gap", gap), f"{path}/estimates")
