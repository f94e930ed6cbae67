"""Near-duplicate documents by fast similarity sketches and exact verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import packs
from marketlens.llm.arrays import blocks, mix, shingle_hashes, text_bytes, word_hashes
from marketlens.llm.components import connected_components
from marketlens.llm.membership import KeyFilter
from marketlens.session import output_path, write_and_reload

BANDS, BAND_ROWS = 25, 5
_BLOCK = 1 << 20


def fill_sketches(rows: np.ndarray, items: np.ndarray, n: int, size: int) -> np.ndarray:
    """Fast similarity sketches of ``n`` sets, ``size`` coordinates each.

    Round after round every item of a set falls into one hashed bin, and an
    empty bin keeps the lowest value that reaches it. After ``size`` random
    rounds, ``size`` more visit each bin in turn, so every coordinate of every
    set with an item is filled. Two sets agree in each coordinate with a
    probability equal to their similarity, and the share of equal coordinates
    concentrates as it would under sampling without replacement.
    """
    sketch = np.zeros((n, size), dtype=np.uint64)
    full = np.zeros((n, size), dtype=bool)
    for turn in range(2 * size):
        if not len(rows):
            break
        value = mix(items, turn + 1)
        bins = value % np.uint64(size) if turn < size else np.uint64(turn - size)
        cell = rows.astype(np.uint64) * np.uint64(size) + bins
        order = np.sort((cell << np.uint64(40)) | (value >> np.uint64(24)))
        cell = (order >> np.uint64(40)).astype(np.int64)
        first = np.append(True, cell[1:] != cell[:-1])
        cell, value = cell[first], order[first] & np.uint64((1 << 40) - 1)
        empty = ~full.ravel()[cell]
        sketch.ravel()[cell[empty]] = value[empty] | np.uint64((turn + 1) << 40)
        full.ravel()[cell] = True
        open_rows = ~full.all(axis=1)
        going = open_rows[rows]
        rows, items = rows[going], items[going]
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One hash per band of neighbouring coordinates."""
    parts = sketch.reshape(len(sketch), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(3) + parts[:, :, k], k)
    return keys


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Shingle sets of row ranges: first row, last row, rows, shingles, cuts."""
    data, offsets = text_bytes(texts)
    for a, b in blocks(offsets, _BLOCK):
        words, first = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        rows, shingles = shingle_hashes(words, first, size)
        yield a, b, rows, shingles, np.searchsorted(rows, np.arange(b - a + 1))


def _digest(shingles: np.ndarray) -> int:
    """A 64-bit name for a set, equal for equal sets."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _links(names: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Exact links between the sets: each with the later ones it is similar to."""
    sizes = np.array([len(s) for s in sets])
    _, items = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(items, kind="stable")
    holders, counts = owner[order], np.bincount(items)
    begin = np.cumsum(counts) - counts
    cuts = np.append(0, np.cumsum(sizes))
    for i in range(len(sets)):
        own = items[cuts[i] : cuts[i + 1]]
        own = own[counts[own] > 1]
        lengths = counts[own]
        at = np.repeat(begin[own] - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))
        others = holders[at]
        both = np.bincount(others[others > i], minlength=1)
        near = np.flatnonzero(both)
        common = both[near]
        linked = near[100 * common >= percent * (sizes[i] + sizes[near] - common)]
        for j in linked:
            if names[i] != names[j]:
                yield int(names[i]), int(names[j])


def _band_groups(classes: DataFrame) -> DataFrame:
    """Links from every set to the first set that shares a band with it."""
    banded = classes.select("c", F.posexplode("bands").alias("band", "key"))
    firsts = banded.groupBy("band", "key").agg(F.min("c").alias("first"), F.count("*").alias("n")).where("n > 1")
    return banded.join(firsts.drop("n"), ["band", "key"]).select("c", "first").distinct()


def near_duplicates(docs: DataFrame, key: str, text: str, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are similar, directly or through others.

    Two documents are linked when their sets of ``shingle_words``-word shingles
    (A-Z lower-cased, split at ASCII white space; a shorter text is one
    shingle) have at least ``percent`` percent of their union in common.

    1. Every text gets a sketch and its bands; equal sets become one class.
    2. Classes that share a band with another are candidates. A candidate of
       whose shingles fewer than ``percent`` percent occur in any other
       candidate cannot be linked and drops out, which clears away documents
       that merely share a passage.
    3. The rest are compared exactly, on full sets, within groups connected by
       bands. Groups are split into blocks, and each pair of blocks is one
       unit of work that reports links found, so no group has to fit in a task.

    Returns ``key`` (an integer), ``n_shingles``, ``component_id`` (the
    smallest key reachable) and ``kept`` (whether the row has that key). Null,
    empty and blank texts are linked with nothing, not even each other. Every
    row comes back; rows with equal keys count as one document's versions. A
    null key is never the smallest unless its group has no other. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[key].cast("long").alias("k"), docs[text].cast("string").alias("t"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, owners, shingles, cuts in _sets(batch.column(1), shingle_words):
                sizes = np.diff(cuts)
                keys = band_keys(fill_sketches(owners, shingles, b - a, BANDS * BAND_ROWS))
                offsets = np.append(0, np.cumsum(np.where(sizes > 0, BANDS, 0))).astype(np.int32)
                names = [_digest(shingles[x:y]) if y > x else None for x, y in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        pa.array(sizes, pa.int64()),
                        pa.array(names, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[sizes > 0].ravel().view(np.int64))),
                    ],
                    ["k", "n", "c", "bands"],
                )

    sketches = write_and_reload(
        rows.mapInArrow(sketch, "k long, n long, c long, bands array<long>"), output_path(spark, "sketches")
    )
    full = sketches.where("c is not null")
    classes = full.select("c", "bands").dropDuplicates(["c"])
    smallest = full.groupBy("c").agg(F.min("k").alias("k"))
    candidates = _band_groups(classes).where("c <> first")
    candidates = candidates.select("c").union(candidates.select("first")).distinct()
    wanted = write_and_reload(smallest.join(candidates, "c").select("k").distinct(), output_path(spark, "candidates"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                for a, b, _, shingles, cuts in _sets(batch.column(1), shingle_words):
                    names = np.array([_digest(shingles[x:y]) for x, y in zip(cuts, cuts[1:])], dtype=np.int64)
                    yield names, cuts * 8, shingles.view(np.uint8)

        return packs.make_packs(parts(), _BLOCK)

    # Most texts have no candidate's key and stay out of the exchange.
    chosen = rows.where(KeyFilter(wanted).may_hold(F.col("k"))).join(wanted.hint("shuffle_hash"), "k", "left_semi")
    # No join finds a null key, and all rows without one would meet in one task.
    chosen = chosen.union(rows.where("k is null"))
    parts = packs.partitions(spark)
    sets = write_and_reload(chosen.mapInArrow(collect, packs.PACK), output_path(spark, "shingle-sets"))
    sets = sets.repartition(parts, "pack")

    def shingles_of(row: dict) -> np.ndarray:
        return np.unique(packs.open_pack(row)[2].view(np.uint64))

    marks = packs.marks_by_pack(packs.repeated_keys(sets, shingles_of, sets.columns), "repeated")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in packs.rows_of(batches):
            names, offsets, data = packs.open_pack(row)
            shingles, cuts = data.view(np.uint64), offsets // 8
            distinct, inverse, often = np.unique(shingles, return_inverse=True, return_counts=True)
            flags = packs.read_marks(row["repeated"], np.diff(packs.bucket_cuts(distinct, parts))) | (often > 1)
            shared = np.append(0, np.cumsum(flags[inverse]))[cuts]
            sizes = np.diff(cuts)
            use = np.flatnonzero((100 * np.diff(shared) >= percent * sizes) & (sizes > 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[use]), pa.array([shingles[cuts[i] : cuts[i + 1]].tobytes() for i in use], pa.binary())],
                ["c", "set"],
            )

    likely = sets.join(marks, "pack", "left").mapInArrow(sift, "c long, set binary")
    likely = write_and_reload(likely, output_path(spark, "likely-copies"))
    groups = connected_components(_band_groups(classes.join(likely.select("c").distinct(), "c", "left_semi")))
    # Up to 16 blocks of at least 128 sets; only beyond a million sets, more blocks.
    sizes = groups.groupBy("component").agg(F.count("*").alias("m"))
    split = F.greatest(F.least(F.ceil(F.col("m") / 128), F.lit(16)), F.ceil(F.col("m") / 65536))
    placed = (
        groups.join(sizes.select("component", split.alias("blocks")), "component")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            F.col("node").alias("c"),
            F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
        )
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def units():
            """Whole units, several together while they are small."""
            held: list[tuple[int, int, bytes]] = []
            size = 0
            for batch in batches:
                for unit, name, data in zip(*(c.to_pylist() for c in batch.columns)):
                    if size > 4 << 20 and unit != held[-1][0]:
                        yield held
                        held, size = [], 0
                    held.append((unit, name, data))
                    size += len(data)
            if held:
                yield held

        for unit in units():
            # A set that is in several of the units counts once.
            distinct = {name: data for _, name, data in unit}
            names = np.array(list(distinct), dtype=np.int64)
            links = list(_links(names, [np.frombuffer(d, dtype=np.uint64) for d in distinct.values()], percent))
            # A spanning forest says as much as all the links.
            root = {}

            def top(x: int) -> int:
                while root.get(x, x) != x:
                    root[x] = root.get(root[x], root[x])
                    x = root[x]
                return x

            forest = []
            for a, b in links:
                a_top, b_top = top(a), top(b)
                if a_top != b_top:
                    root[max(a_top, b_top)] = min(a_top, b_top)
                    forest.append((a, b))
            if forest:
                a, b = zip(*forest)
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    compared = placed.join(likely.dropDuplicates(["c"]), "c").select("unit", "c", "set")
    links = compared.repartition(parts, "unit").sortWithinPartitions("unit").mapInArrow(verify, "a long, b long")
    linked = connected_components(links).select(F.col("node").alias("c"), "component")
    reach = smallest.join(linked, "c", "left").withColumn("component", F.coalesce("component", "c"))
    least = reach.groupBy("component").agg(F.min("k").alias("least"))
    names = reach.join(least, "component").select("c", "least")
    return sketches.join(names, "c", "left").select(
        F.col("k").alias(key),
        F.col("n").alias("n_shingles"),
        F.when(F.col("c").isNull(), F.col("k")).otherwise(F.col("least")).alias("component_id"),
        F.when(F.col("c").isNull(), True).otherwise(F.col("k").eqNullSafe(F.col("least"))).alias("kept"),
    )
