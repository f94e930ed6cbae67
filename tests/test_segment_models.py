"""Compared segment models keep the laws of K-Means."""

import numpy as np

from marketlens.operators import segments
from marketlens.operators.segments import compare_segment_models, moved_segments, refit_segments
from marketlens.sources.catalogue import load_listings


def test_compared_models(spark, data_root):
    catalogue = load_listings(spark, f"{data_root}/sf0.001/listings.parquet")
    got = compare_segment_models(catalogue, largest=5).toPandas()
    x = catalogue.where("price between 1 and 10000 and km_driven between 0 and 1000000 and age between 0 and 100")
    x = x.select("price", "km_driven", "age").toPandas().to_numpy()
    quartiles = np.quantile(x, [0.25, 0.5, 0.75], axis=0)
    scaled = {"standard": (x - x.mean(0)) / x.std(0), "robust": (x - quartiles[1]) / (quartiles[2] - quartiles[0])}
    for name, z in scaled.items():
        last = 0.0
        for k in range(2, 6):
            model = got[(got.scaler == name) & (got.k == k)].sort_values("cluster")
            centres = model[["price", "km_driven", "age"]].to_numpy()
            assert list(model.cluster) == list(range(k)) and (np.diff(centres[:, 0]) >= 0).all()
            d2 = ((z[:, None] - centres) ** 2).sum(2)
            nearest = d2.argmin(1)
            assert list(np.bincount(nearest, minlength=k)) == list(model["size"]) and model["size"].min() > 0
            for c in range(k):
                assert np.abs(z[nearest == c].mean(0) - centres[c]).max() < 1e-3
            explained = 1 - d2.min(1).sum() / ((z - z.mean(0)) ** 2).sum()
            assert np.allclose(model.explained, explained) and explained >= last
            last = explained


def test_no_rows(spark):
    empty = spark.createDataFrame([(0.5, 1.0, 1.0)], "price double, km_driven double, age double")
    assert compare_segment_models(empty).count() == 0


def test_refitted_model(spark, data_root):
    catalogue = load_listings(spark, f"{data_root}/sf0.001/listings.parquet")
    model = refit_segments(catalogue, 4)
    rows = moved_segments(catalogue, model, model).join(catalogue.drop("cluster"), "listing_id").toPandas()
    measures = ["price", "km_driven", "age"]
    assert rows.cluster.equals(rows.old_cluster) and rows.cluster.isna().equals(rows[measures].isna().any(axis=1))
    x = rows[rows.price.between(1, 10000) & rows.km_driven.between(0, 1_000_000) & rows.age.between(0, 100)]
    quartiles = np.quantile(x[measures], [0.25, 0.5, 0.75], axis=0)
    z = (x[measures].to_numpy() - quartiles[1]) / (quartiles[2] - quartiles[0])
    centres = np.array([c for _, c in model.centroids])
    assert [i for i, _ in model.centroids] == [0, 1, 2, 3] and (np.diff(centres[:, 0]) >= 0).all()
    for segment in range(4):
        assert np.abs(z[x.old_cluster == segment].mean(0) - centres[segment]).max() < 1e-3


def test_few_passes_over_the_rows(spark, monkeypatch):
    """Centroids go where a summary of all rows foresees them to rest, not one small step a pass."""
    rng = np.random.default_rng(0)
    rows = np.column_stack([rng.uniform(10, 90, 4000), rng.uniform(0, 90000, 4000), rng.uniform(0, 20, 4000)])
    passes = []
    serve = segments._served
    monkeypatch.setattr(segments, "_served", lambda centroids: passes.append(len(centroids)) or serve(centroids))
    catalogue = spark.createDataFrame(rows.tolist(), "price double, km_driven double, age double")
    refit_segments(catalogue, 5)
    assert set(passes) == {1, 2, 3, 4, 5} and len(passes) <= 40
