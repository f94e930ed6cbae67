"""Hard negatives: rows of other labels that score nearly as high as a row of the same label."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.arrays import text_bytes
from marketlens.session import output_path, write_and_reload

CODES = 16
SAMPLE_ROWS = 20_000
_SHARD_ROWS = 1 << 17
_ANCHOR_GROUP = 64
_SCORED_ROWS = 4096


def integer_vectors(rows: DataFrame, key: str, vector: str, label: str, anchor: Column, scale: int) -> DataFrame:
    """Usable rows as ``id``, ``label``, ``anchor`` and ``vector``, the bytes of 32-bit integers.

    Each component becomes ``floor(scale * x)``. Rows with a null label or
    vector, or with a null or non-finite component, are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            # A null component reads as NaN, like one that is not a number.
            flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
            fine = pa.array(bad[ends] == bad[ends - sizes])
            whole = np.floor(scale * np.where(np.isfinite(flat), flat, 0.0))
            if len(whole) and np.abs(whole).max() >= 2**31:
                raise ValueError("scaled components must fit into 32 bits")
            offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
            data = pa.Array.from_buffers(
                pa.binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(whole.astype("<i4"))]
            )
            columns = [batch.column("id"), batch.column("label"), batch.column("anchor"), data]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "anchor", "vector"]).filter(fine)

    named = rows.select(
        rows[key].cast("long").alias("id"),
        rows[label].cast("long").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
        rows[vector].cast("array<double>").alias("vector"),
    )
    named = named.where("id is not null and label is not null and vector is not null")
    return named.mapInArrow(convert, "id long, label long, anchor boolean, vector binary")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of a matrix; shorter ones end in zeros."""
    data, offsets = text_bytes(vectors)
    values, at = data.view("<i4"), offsets // 4
    sizes = np.diff(at)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def fit_codebook(points: np.ndarray, codes: int = CODES, rounds: int = 12) -> np.ndarray:
    """Centres of at most ``codes`` groups of points (k-means, always with the same result)."""
    rng = np.random.default_rng(7)
    centres = points[rng.choice(len(points), min(codes, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        used = np.unique(nearest)
        centres = np.stack([points[nearest == c].mean(axis=0) for c in used])
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class MultiIndex:
    """Rows in cells: each half of a vector has the nearest centre of its own codebook."""

    def __init__(self, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        self.half = codebooks[0].shape[1]
        self.codebooks = codebooks
        codes, self.radii = [], []
        for part, centres in zip(self.halves(vectors), codebooks):
            code = _nearest(part, centres)
            radius = np.full(len(centres), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(part - centres[code], axis=1))
            codes.append(code)
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half :]

    def cells(self, anchors: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Cells with rows, by falling bound of the score that any anchor can reach there.

        A half's score is at most that of its centre plus the anchor's length
        times the radius around the centre. The halves' bounds are sorted, and
        a heap walks the sums of both lists from the highest.
        """
        bounds = []
        for part, centres, radius in zip(self.halves(anchors), self.codebooks, self.radii):
            length = np.linalg.norm(part, axis=1)[:, None]
            reach = np.where(np.isfinite(radius), part @ centres.T + length * np.maximum(radius, 0), -np.inf)
            bounds.append(reach.max(axis=0))
        first, second = (np.argsort(-b, kind="stable") for b in bounds)
        total = lambda p, q: -(bounds[0][first[p]] + bounds[1][second[q]])
        heap = [(total(0, 0), 0, 0)]
        while heap:
            bound, p, q = heapq.heappop(heap)
            if math.isinf(bound):
                return
            cell = first[p] * len(second) + second[q]
            rows = self.order[self.starts[cell] : self.starts[cell + 1]]
            if len(rows):
                yield -bound, rows
            # Each cell has one predecessor, so none enters the heap twice.
            if q + 1 < len(second):
                heapq.heappush(heap, (total(p, q + 1), p, q + 1))
            if q == 0 and p + 1 < len(first):
                heapq.heappush(heap, (total(p + 1, 0), p + 1, 0))


@dataclass
class Side:
    """Ids, labels and vectors of one side of a tile."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Side:
        return cls(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"], width))

    def take(self, rows: np.ndarray) -> Side:
        return Side(self.ids[rows], self.labels[rows], self.vectors[rows])


def best_in_windows(
    anchors: Side, low: np.ndarray, high: np.ndarray, rows: Side, index: MultiIndex, most: int, same: bool
) -> tuple[np.ndarray, ...]:
    """The best ``most`` rows within each score window of each anchor.

    ``low`` and ``high`` have a row per anchor and a column per window. Rows
    have the anchor's label if ``same``, else another one. The search ends once
    no unvisited cell can reach what every window already holds, or its lower
    end. Returns anchor and window numbers, row ids and scores.
    """
    found = [np.zeros(0, np.int64)] * 4
    floor = np.where(low <= high, low, np.inf)
    pending: list[np.ndarray] = []

    def score() -> None:
        nonlocal found
        some = rows.take(np.concatenate(pending))
        pending.clear()
        scores = anchors.vectors @ some.vectors.T
        fits = (anchors.labels[:, None] == some.labels) == same
        fits &= anchors.ids[:, None] != some.ids
        for w in range(low.shape[1]):
            inside = fits & (scores >= floor[:, w, None]) & (scores <= high[:, w, None])
            a, r = np.nonzero(inside)
            new = (a, np.full(len(a), w), some.ids[r], scores[a, r].astype(np.int64))
            found = [np.concatenate(pair) for pair in zip(found, new)]
        order = np.lexsort((found[2], -found[3], found[1], found[0]))
        found = [column[order] for column in found]
        group = found[0] * low.shape[1] + found[1]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        last = place == most - 1
        floor[found[0][last], found[1][last]] = found[3][last]
        found = [column[place < most] for column in found]

    for bound, cell in index.cells(anchors.vectors):
        # Scores are whole numbers; the added one covers rounding of the bound.
        if bound + 1 < floor.min():
            break
        pending.append(cell)
        if sum(map(len, pending)) >= _SCORED_ROWS:
            score()
    if pending:
        score()
    return tuple(found)


def _search(
    anchors: DataFrame, rows: DataFrame, shards: int, blocks: int, codebooks: tuple[np.ndarray, np.ndarray], most: int, same: bool
) -> DataFrame:
    """The best rows for each (anchor, window): ``id``, ``window``, ``other`` and ``score``, with a ``rank``.

    Every block of anchors meets every shard of rows in one task, which holds
    only these two; the best of all shards are then chosen per window.
    """
    width = codebooks[0].shape[1] + codebooks[1].shape[1]

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        results = []
        if len(left) and len(right):
            side, others = Side.of(left, width), Side.of(right, width)
            index = MultiIndex(others.vectors, codebooks)
            low, high = (np.stack(left[c].to_numpy()) for c in ("low", "high"))
            # Similar anchors share a search, as they visit the same cells first.
            order = MultiIndex(side.vectors, codebooks).order
            for at in range(0, len(order), _ANCHOR_GROUP):
                some = order[at : at + _ANCHOR_GROUP]
                a, w, other, score = best_in_windows(side.take(some), low[some], high[some], others, index, most, same)
                results.append((side.ids[some][a], w, other, score))
        columns = [np.concatenate(c) for c in zip(*results)] if results else [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["id", "window", "other", "score"])

    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = anchors.withColumn("block", deal(blocks)).withColumn("shard", spread(shards))
    right = rows.withColumn("shard", deal(shards)).withColumn("block", spread(blocks))
    keys = ["shard", "block"]
    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(tile, "id long, window long, other long, score long")
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "other")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    rows: DataFrame,
    key: str,
    vector: str,
    label: str,
    anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels.

    Vectors become whole numbers (see :func:`integer_vectors`) and a row's
    score is its inner product with the anchor. The positives of an anchor are
    its ``positives`` best other rows of the same label. For each, the result
    has the first ``negatives`` rows of other labels whose score lies between
    ``window[0]`` and ``window[1]`` percent of the positive's. Higher scores
    come first, then smaller ids. All results are exact.

    Rows are searched through an inverted multi-index. Its two codebooks are
    fitted on ``SAMPLE_ROWS`` rows chosen by hash, which decides only how soon
    a search may stop.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label or
    vector, or a null or non-finite component, take no part; shorter vectors
    count as ending in zeros; rows repeated in full count once; anchors without
    a positive, and empty tables, give no rows; other columns are ignored.
    """
    spark = rows.sparkSession
    known = write_and_reload(
        integer_vectors(rows, key, vector, label, anchor, scale).distinct(), output_path(spark, "integer-vectors")
    )
    # Equal vectors of one label tie everywhere, so only their smallest ids can be among the best.
    equal = Window.partitionBy("vector", "label").orderBy("id")
    searched = known.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= max(positives + 1, negatives))
    searched = write_and_reload(searched.select("id", "label", "vector"), output_path(spark, "searched-vectors"))
    total = searched.agg(F.count("*"), F.max(F.octet_length("vector"))).first()
    width = max(2, (total[1] or 0) // 4)
    sample = searched.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    points = _matrix(sample["vector"], width) if len(sample) else np.zeros((1, width))
    codebooks = fit_codebook(points[:, : width // 2]), fit_codebook(points[:, width // 2 :])

    anchors = known.where("anchor").select("id", "label", "vector")
    layout = {
        "shards": _parts(total[0], spark.sparkContext.defaultParallelism),
        "blocks": _parts(anchors.count(), 1),
        "codebooks": codebooks,
    }
    everything = F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high")
    best = _search(anchors.select("*", *everything), searched, **layout, most=positives, same=True)
    best = write_and_reload(best, output_path(spark, "positives"))

    # Window w belongs to the positive of rank w + 1.
    scores = best.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("p"))
    scores = scores.withColumn("p", F.concat("p", F.array_repeat(F.lit(None).cast("struct<rank:int,score:bigint>"), positives)))
    scores = scores.withColumn("p", F.slice("p", 1, positives))
    # Whole numbers in the window: its lower end is rounded up and its upper end down.
    low = F.transform("p", lambda p: F.coalesce(-F.floor(-window[0] * p["score"] / 100), F.lit(float("inf"))).cast("double"))
    high = F.transform("p", lambda p: F.coalesce(F.floor(window[1] * p["score"] / 100), F.lit(float("-inf"))).cast("double"))
    asked = anchors.join(scores.select("id", low.alias("low"), high.alias("high")), "id")
    found = _search(asked, searched, **layout, most=negatives, same=False)
    pairs = best.select("id", (F.col("rank") - 1).cast("long").alias("window"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["id", "window"]).select(
        F.col("id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("other").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _parts(rows: int, least: int) -> int:
    """Equal parts of bounded size, as many as ``least`` unless they would be tiny."""
    return max(1, math.ceil(rows / _SHARD_ROWS), min(least, rows // 1024))
