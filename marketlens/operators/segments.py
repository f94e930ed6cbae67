"""K-Means market segments on standardized price, mileage and age.

``fit_segments`` seeds with Spark ML's k-means|| and then runs exact Lloyd
steps as DataFrame aggregations until no row changes segment, so the stored
centroids are exactly the means of their rows.  Only the k centroids (model
sized) reach the driver.  ``assign_segments`` scores every listing against
the centroids in one projection: the nearest is the minimum of k
(distance, id) structs, so ties go to the lower id.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import MEASURES
from marketlens.operators.cleaning import PLAUSIBLE
from marketlens.operators.features import robust_scaler, standard_scaler
from marketlens.session import cut_lineage

CENTROID_SCHEMA = "cluster int, price double, km_driven double, age double"
COMPARISON_SCHEMA = ("scaler string, k int, cluster int, price double, km_driven double, age double, "
                     "size long, explained double")
# A fit is finished when no centroid is farther than this from the mean of its rows (scaled units).
SETTLED = 5e-4
# The summary of all rows cuts each measure at so many quantiles and at so many equal steps.
CUTS = 31
SERVED_SCHEMA = ("cluster long, size long, error double, price double, km_driven double, age double, "
                 "farthest array<double>")
SCALER_SCHEMA = "feature string, center double, scale double"


@dataclass
class SegmentModel:
    centroids: list[tuple[int, tuple[float, ...]]]  # (cluster id, standardized centroid)
    scaler: dict[str, tuple[float, float]]  # feature -> (center, scale)

    @classmethod
    def from_tables(cls, centroids: DataFrame, scaler: DataFrame) -> "SegmentModel":
        cents = [(int(r["cluster"]), tuple(float(r[m]) for m in MEASURES))
                 for r in centroids.orderBy("cluster").collect()]
        sc = {r["feature"]: (float(r["center"]), float(r["scale"])) for r in scaler.collect()}
        missing = [m for m in MEASURES if m not in sc]
        if missing:
            raise ValueError(f"segment scaler lacks {missing}")
        return cls(cents, sc)

    def centroid_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(c, *v) for c, v in self.centroids], CENTROID_SCHEMA)

    def scaler_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(f, c, s) for f, (c, s) in self.scaler.items()], SCALER_SCHEMA)


def standardized(df: DataFrame, scaler: dict[str, tuple[float, float]]) -> list[Column]:
    return [(F.col(m) - F.lit(scaler[m][0])) / F.lit(scaler[m][1]) for m in MEASURES]


def nearest_centroid(z: list[Column], centroids: list[tuple[int, tuple[float, ...]]]) -> Column:
    """struct(d2, cluster) of the nearest centroid (ties to the lower id); null if a z is null."""
    cands = []
    for cid, cen in centroids:
        d2 = None
        for zc, cc in zip(z, cen):
            term = (zc - F.lit(cc)) * (zc - F.lit(cc))
            d2 = term if d2 is None else d2 + term
        cands.append(F.struct(d2.alias("d2"), F.lit(cid).alias("cluster")))
    any_null = None
    for zc in z:
        cond = zc.isNull() | F.isnan(zc)
        any_null = cond if any_null is None else any_null | cond
    return F.when(~any_null, F.array_min(F.array(*cands)))


def assign_segments(df: DataFrame, model: SegmentModel) -> DataFrame:
    """listing_id, nearest cluster and its (Euclidean) distance; null for incomplete rows."""
    best = nearest_centroid(standardized(df, model.scaler), model.centroids)
    return df.select(
        "listing_id",
        best.getField("cluster").cast("int").alias("cluster"),
        F.sqrt(best.getField("d2")).alias("distance"),
    )


def fit_segments(df: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 100) -> tuple[SegmentModel, DataFrame]:
    """Fit k segments on the rows with all three measures.

    Returns the model (centroids numbered by ascending centroid price, ties by
    km) and a table of centroids with their sizes. The fit ends when no row
    changes its segment; a ``RuntimeError`` says if ``max_iter`` passes are not
    enough for that.
    """
    rows = df.where(F.col("price").isNotNull() & F.col("km_driven").isNotNull() & F.col("age").isNotNull())
    sc = {r["column"]: (float(r["center"]), float(r["scale"])) for r in standard_scaler(rows).collect()}
    z = standardized(rows, sc)
    points = cut_lineage(rows.select(*[c.alias(m) for c, m in zip(z, MEASURES)]))
    init = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(
        points.select(array_to_vector(F.array(*MEASURES)).alias("features"))
    )
    cents = [(i, tuple(float(v) for v in c)) for i, c in enumerate(init.clusterCenters())]
    sizes: dict[int, int] = {}
    previous = None
    for _ in range(max_iter):
        best = nearest_centroid([F.col(m) for m in MEASURES], cents)
        before = best if previous is None else nearest_centroid([F.col(m) for m in MEASURES], previous)
        moved = F.count_if(F.col("cluster") != F.col("before"))
        stats = (
            points.select(best.getField("cluster").alias("cluster"), before.getField("cluster").alias("before"), *MEASURES)
            .groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n"), moved.alias("moved"), *[F.avg(m).alias(m) for m in MEASURES])
            .collect()
        )
        new = dict(cents)
        sizes = {}
        for r in stats:
            new[r["cluster"]] = tuple(float(r[m]) for m in MEASURES)
            sizes[r["cluster"]] = int(r["n"])
        settled = previous is not None and not any(r["moved"] for r in stats)
        previous, cents = cents, sorted(new.items())
        if settled:
            break
    else:
        raise RuntimeError(f"segments still change after {max_iter} passes")
    order = sorted(cents, key=lambda c: (c[1][0], c[1][1]))
    renum = {old: new_id for new_id, (old, _) in enumerate(order)}
    model = SegmentModel([(renum[c], v) for c, v in sorted(cents, key=lambda c: renum[c[0]])], sc)
    spark = df.sparkSession
    table = spark.createDataFrame(
        [(cid, *v, sizes.get(old, 0)) for (old, v), cid in ((c, renum[c[0]]) for c in cents)],
        CENTROID_SCHEMA + ", size long",
    ).orderBy("cluster")
    return model, table


def _summary(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All rows as groups of near ones: their sizes and their means.

    There are at most ``(2 * CUTS + 1) ** 3`` groups, however many rows. Quantiles
    divide the many common rows, equal steps the few extreme ones.
    """
    names = list(MEASURES)
    ends = points.agg(*[f(m).alias(f"{f.__name__}_{m}") for m in names for f in (F.min, F.max)]).first()
    quantiles = points.approxQuantile(names, np.linspace(0, 1, CUTS + 2)[1:-1].tolist(), 0.002)
    splits = [[-math.inf, *np.union1d(q, np.linspace(ends[f"min_{m}"], ends[f"max_{m}"], CUTS + 2)[1:-1]).tolist(), math.inf]
              for m, q in zip(names, quantiles)]
    groups = [f"{m}_group" for m in names]
    rows = Bucketizer(splitsArray=splits, inputCols=names, outputCols=groups).transform(points).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(m).alias(m) for m in names]).orderBy(*groups).toPandas()
    return rows["size"].to_numpy(np.float64), rows[names].to_numpy()


def _means(summary: tuple[np.ndarray, np.ndarray], centroids: np.ndarray) -> np.ndarray:
    """The mean of the groups nearest to each centroid; NaN for a centroid without any."""
    sizes, groups = summary
    nearest = sum((groups[:, at, None] - centroids[:, at]) ** 2 for at in range(groups.shape[1])).argmin(axis=1)
    total = np.bincount(nearest, sizes, len(centroids))[:, None]
    sums = np.stack([np.bincount(nearest, sizes * x, len(centroids)) for x in groups.T], axis=1)
    return np.divide(sums, total, out=np.full_like(sums, np.nan), where=total > 0)


def _ahead(summary: tuple[np.ndarray, np.ndarray], centroids: np.ndarray, means: np.ndarray, max_iter: int) -> np.ndarray:
    """Where the centroids will come to rest, foreseen from the summary.

    ``means`` are the exact means of the centroids' rows. What the summary gets wrong
    about them is corrected in every step, so the forecast only rests where the rows do.
    """
    missed = means - _means(summary, centroids)
    for _ in range(max_iter):
        moved = _means(summary, means) + missed
        if np.isnan(moved).any():
            return means
        still = np.abs(moved - means).max() <= SETTLED / 100
        means = moved
        if still:
            break
    return means


def _served(centroids: list[tuple[float, ...]]):
    """A function that sums up a batch of rows by their nearest centroid (ties to the lower number)."""
    centres = np.array(centroids)

    def serve(batches):
        for batch in batches:
            rows = np.column_stack([batch[m].to_numpy() for m in MEASURES])
            d2 = sum((rows[:, at, None] - centres[:, at]) ** 2 for at in range(rows.shape[1]))
            nearest, d2 = d2.argmin(axis=1), d2.min(axis=1)
            parts = []
            for cluster in np.unique(nearest):
                own, far = rows[nearest == cluster], d2[nearest == cluster]
                farthest = max(map(tuple, own[far == far.max()].tolist()))
                parts.append((int(cluster), len(own), far.sum(), *own.sum(axis=0), [far.max(), *farthest]))
            names = ("cluster", "size", "error", *MEASURES, "farthest")
            yield pa.RecordBatch.from_pylist([dict(zip(names, part)) for part in parts])

    return serve


def _settle(points: DataFrame, summary: tuple[np.ndarray, np.ndarray], centroids: list[tuple[float, ...]], max_iter: int,
            foresee: bool = True):
    """Move centroids to the means of their rows until they stay; with per-segment figures.

    Every pass reads all rows. Between passes the centroids go where the summary foresees
    them to rest, as long as that brings them nearer to it; else to the means themselves.
    A centroid that loses all its rows goes to the row that is worst served.
    """
    last = math.inf
    for _ in range(max_iter):
        centroids = sorted(centroids)
        parts = points.mapInArrow(_served(centroids), SERVED_SCHEMA).groupBy("cluster").agg(
            F.sum("size").alias("size"), F.sum("error").alias("error"), F.max("farthest").alias("farthest"),
            F.array(*[F.sum(m) / F.sum("size") for m in MEASURES]).alias("mean")).collect()
        parts.sort(key=lambda p: p.cluster)
        lost = len(centroids) - len(parts)
        drift = max(math.dist(centroids[p.cluster], p["mean"]) for p in parts)
        if not lost and drift <= SETTLED:
            return centroids, parts
        means = [tuple(p["mean"]) for p in parts]
        if lost:
            worst = sorted((tuple(p.farthest) for p in parts), reverse=True)[:lost]
            centroids = means + [w[1:] for w in worst]
            continue
        foresee, last = foresee and drift < last, drift
        if foresee:
            means = [tuple(c) for c in _ahead(summary, np.array(centroids), np.array(means), max_iter).tolist()]
        centroids = means
    raise RuntimeError(f"segments still move after {max_iter} passes")


def _growing_models(df: DataFrame, fit_scaler: Callable[[DataFrame], DataFrame], largest: int, max_iter: int):
    """Models of the plausible rows with one segment, then two, and so on: scaler, centroids, figures.

    Each starts from the one before it plus the row farthest from its centroid
    in the loosest segment, so no segment is empty. It ends early where there
    are fewer different rows than segments.
    """
    rows = df.select(*MEASURES)
    for measure, bounds in PLAUSIBLE.items():
        rows = rows.where(F.col(measure).between(*bounds))
    if rows.isEmpty():
        return
    scaler = {r["column"]: (float(r["center"]), float(r["scale"])) for r in fit_scaler(rows).collect()}
    points = cut_lineage(rows.select(*[c.alias(m) for c, m in zip(standardized(rows, scaler), MEASURES)]))
    summary = _summary(points)
    centroids, parts = _settle(points, summary, [(0.0, 0.0, 0.0)], max_iter)
    yield scaler, centroids, parts
    for _ in range(1, largest):
        loosest = max(parts, key=lambda p: p.error)
        if loosest.error == 0:
            return
        error, start = sum(p.error for p in parts), [*centroids, tuple(loosest.farthest)[1:]]
        centroids, parts = _settle(points, summary, start, max_iter)
        if sum(p.error for p in parts) > error:  # Plain steps never make a model worse.
            centroids, parts = _settle(points, summary, start, max_iter, foresee=False)
        yield scaler, centroids, parts


SCALERS = {"standard": standard_scaler, "robust": robust_scaler}


def compare_segment_models(df: DataFrame, largest: int = 8, max_iter: int = 1000) -> DataFrame:
    """Segment models with 2 to ``largest`` segments under both scalers, one row per centroid.

    ``explained`` is the share of the squared distances to the overall mean that
    the segments remove; a model never explains less than a smaller one.
    Impossible measures are left out.  With fewer different rows than segments
    the larger models are missing.
    """
    out = []
    for name, fit_scaler in SCALERS.items():
        for _, centroids, parts in _growing_models(df, fit_scaler, largest, max_iter):
            error = sum(p.error for p in parts)
            if len(parts) == 1:
                total = error
                continue
            out += [(name, len(parts), p.cluster, *centroids[p.cluster], p["size"], 1 - error / total) for p in parts]
    return df.sparkSession.createDataFrame(out, COMPARISON_SCHEMA)


def refit_segments(df: DataFrame, k: int = 5, scaler: str = "robust", max_iter: int = 1000) -> SegmentModel:
    """Fit ``k`` segments, none of them empty, with either scaler and without impossible measures.

    The fit ends when every centroid is within ``SETTLED`` of the mean of its
    rows, so a large catalogue in which single rows keep moving still ends.
    Segments are numbered by ascending price. Fewer different rows than ``k``
    give fewer segments; no plausible row raises a ``ValueError``.
    """
    model = None
    for model in _growing_models(df, SCALERS[scaler], k, max_iter):
        pass
    if model is None:
        raise ValueError("no listing has plausible measures to fit segments on")
    fitted, centroids, _ = model
    return SegmentModel(list(enumerate(centroids)), fitted)


def moved_segments(df: DataFrame, old: SegmentModel, new: SegmentModel) -> DataFrame:
    """(listing_id, old_cluster, cluster): each listing's segment in both models, null for incomplete rows."""
    segment = lambda model: nearest_centroid(standardized(df, model.scaler), model.centroids)["cluster"].cast("int")
    return df.select("listing_id", segment(old).alias("old_cluster"), segment(new).alias("cluster"))


def segment_statistics(assigned: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per assigned segment: size and mean measures (stored with a model)."""
    return (
        assigned.join(catalogue.select("listing_id", *MEASURES), "listing_id")
        .where(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("size"), *[F.avg(m).alias(f"mean_{m}") for m in MEASURES])
    )


def save_segment_model(model: SegmentModel, labels: DataFrame | None, stats: DataFrame | None, path: str) -> None:
    spark = (labels or stats).sparkSession if (labels is not None or stats is not None) else SparkSession.active()
    model.centroid_table(spark).write.mode("overwrite").parquet(f"{path}/centroids")
    model.scaler_table(spark).write.mode("overwrite").parquet(f"{path}/scaler")
    if labels is not None:
        labels.write.mode("overwrite").parquet(f"{path}/labels")
    if stats is not None:
        stats.write.mode("overwrite").parquet(f"{path}/statistics")


def load_segment_model(spark: SparkSession, path: str) -> tuple[SegmentModel, DataFrame | None]:
    model = SegmentModel.from_tables(spark.read.parquet(f"{path}/centroids"), spark.read.parquet(f"{path}/scaler"))
    try:
        labels = spark.read.parquet(f"{path}/labels")
    except Exception:
        labels = None
    return model, labels


def labels_by_price(new_model: SegmentModel, old_centroids: DataFrame, old_labels: DataFrame) -> DataFrame:
    """Names for refitted segments: the i-th cheapest new segment takes the name of
    the i-th cheapest stored segment (segment ids are already in price order)."""
    spark = old_labels.sparkSession
    old = old_centroids.join(old_labels, "cluster").orderBy("price", "km_driven").select("cluster_name").collect()
    names = [r["cluster_name"] for r in old]
    rows = [(cid, names[i] if i < len(names) else f"Nhóm {cid}") for i, (cid, _) in enumerate(new_model.centroids)]
    return spark.createDataFrame(rows, "cluster int, cluster_name string")
