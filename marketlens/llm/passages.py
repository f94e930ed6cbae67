"""Removal of byte strings that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import packs
from marketlens.llm.arrays import mix, slice_hashes, text_bytes

GRAM = 24
_LAST = np.iinfo(np.int64).max


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes at every position, as one number each."""
    return np.ndarray((max(0, len(data) - 7),), dtype="<u8", buffer=data, strides=(1,))


def shared_start_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that have the same lowest-hashed gram.

    Equal windows have the same lowest gram wherever they stand, so its hash
    is a first digit that every copy of a window shares, while a run has only
    one. Returns each run's first window, its number of windows and its digit.
    No window crosses a row's end.
    """
    windows = len(data) - width + 1
    if windows <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    span, block, loads = width - GRAM + 1, 1 << 17, _words(data)
    cuts, digits = [], []
    for first in range(0, windows, block):
        last = min(first + block, windows)
        x = loads[first : last + width - 8].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(32)
        n = last - first + span - 1
        h = x[:n] * np.uint64(0xBF58476D1CE4E5B9) + x[8 : 8 + n] * np.uint64(0x94D049BB133111EB) + x[16 : 16 + n]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xD6E8FEB86659FD93)
        reach = 1
        while reach * 2 <= span:
            h = np.minimum(h[:-reach], h[reach:])
            reach *= 2
        if reach < span:
            h = np.minimum(h[: reach - span], h[span - reach :])
        at = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
        cuts.append(at + first)
        digits.append(h[at])
    starts, lowest = np.concatenate(cuts), np.concatenate(digits)
    # Rows end runs too; windows that begin in a row's last bytes do not exist.
    ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    cut = np.unique(np.concatenate([starts, offsets[:-1], ends]))
    cut = cut[cut < windows]
    lowest = lowest[np.searchsorted(starts, cut, side="right") - 1]
    counts = np.diff(np.append(cut, windows))
    row = np.searchsorted(offsets, cut, side="right") - 1
    real = (cut + width <= offsets[row + 1]) & (counts > 0)
    return cut[real], counts[real], mix(lowest[real])


def copies_of_earlier(text: np.ndarray, starts: np.ndarray, owners: np.ndarray, width: int) -> np.ndarray:
    """Which windows equal one of a smaller owner, by a radix sort from the front.

    Each pass orders the windows by their next eight bytes within the groups
    made so far and drops those that stand alone; the last pass ends at
    ``width`` bytes. The groups left are exactly the repeated windows.
    """
    result = np.zeros(len(starts), dtype=bool)
    active = np.arange(len(starts))
    group = np.zeros(len(starts), dtype=np.uint64)
    loads = _words(text)
    for depth in [*range(0, width - 8, 8), width - 8]:
        digit = loads[starts[active] + depth].astype(np.uint64)
        joined = mix(digit ^ (group * np.uint64(0x9E3779B97F4A7C15)))
        order = np.argsort(joined)
        same = joined[order][1:] == joined[order][:-1]
        g, d = group[order], digit[order]
        equal = (g[1:] == g[:-1]) & (d[1:] == d[:-1])
        if (same != equal).any():  # two pairs with one hash: order by the pairs themselves
            order = np.lexsort((digit, group))
            g, d = group[order], digit[order]
            equal = (g[1:] == g[:-1]) & (d[1:] == d[:-1])
        fresh = np.append(True, ~equal)
        alone = fresh & np.append(fresh[1:], True)
        active, group = active[order][~alone], np.cumsum(fresh)[~alone].astype(np.uint64)
        if not len(active):
            return result
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    least = np.minimum.reduceat(owners[active], heads)
    result[active] = owners[active] > np.repeat(least, np.diff(np.append(heads, len(active))))
    return result


class _Candidates:
    """A pack's runs whose digit occurs elsewhere, equal strings taken together."""

    def __init__(self, row: dict, width: int, buckets: int):
        self.ids, self.offsets, self.data = packs.open_pack(row)
        starts, counts, digits = shared_start_runs(self.data, self.offsets, width)
        keys, inverse, often = np.unique(digits, return_inverse=True, return_counts=True)
        repeated = packs.read_marks(row.get("repeated"), np.diff(packs.bucket_cuts(keys, buckets))) | (often > 1)
        use = repeated[inverse]
        self.starts, self.counts, digits = starts[use], counts[use], digits[use]
        self.owners = self.ids[np.searchsorted(self.offsets, self.starts, side="right") - 1]
        content = slice_hashes(self.data, self.starts, self.starts + self.counts + width - 1)
        order = np.lexsort((self.counts, content, digits))
        change = (digits[order][1:] != digits[order][:-1]) | (content[order][1:] != content[order][:-1])
        change |= self.counts[order][1:] != self.counts[order][:-1]
        heads = np.flatnonzero(np.append(True, change)) if len(order) else order
        self.string = np.empty(len(order), dtype=np.int64)
        self.string[order] = np.cumsum(np.append(True, change)) - 1 if len(order) else order
        self.first = order[heads]
        self.least = np.minimum.reduceat(self.owners[order], heads) if len(order) else self.owners
        self.digits = digits[self.first]
        self.cuts = packs.bucket_cuts(self.digits, buckets)


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all slices, one slice after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def remove_repeated_passages(docs: DataFrame, key: str, text: str, width: int = 50, pack_bytes: int = 4 << 20) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that starts in an earlier document too.

    Texts are UTF-8 bytes, documents are ordered by their integer ``key``, and
    all strings are judged on the input. The radix sort of all windows runs in
    two exchanges. In the first, packs of documents compare the first digit of
    each run of windows, and digits that occur once drop out. In the second,
    the windows left go, by that digit, to tasks that sort them through
    ``width`` bytes. A string travels once per pack, so a passage that most
    documents share does not pile up in one task.

    Returns ``key``, ``n_bytes``, ``kept`` (the remaining bytes, which may
    split a character) and ``removed`` (start and end of each removed run, in
    bytes). Null and short texts keep everything, rows with the same key don't
    count as earlier than each other, null keys are the last document, and
    every row comes back. Other columns are ignored.
    """
    if width < GRAM + 8:
        raise ValueError(f"width must be at least {GRAM + 8} bytes")
    spark = docs.sparkSession
    buckets = packs.partitions(spark)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                data, offsets = text_bytes(batch.column(1))
                yield batch.column(0).to_numpy(zero_copy_only=False), offsets, data

        return packs.make_packs(parts(), pack_bytes)

    rows = docs.select(F.coalesce(docs[key].cast("long"), F.lit(_LAST)).alias("k"), docs[text].cast("string").alias("t"))
    packed = rows.mapInArrow(pack, packs.PACK).repartition(buckets, "pack")

    def digits(row: dict) -> np.ndarray:
        _, offsets, data = packs.open_pack(row)
        return np.unique(shared_start_runs(data, offsets, width)[2])

    marks = packs.repeated_keys(packed, digits, packed.columns)
    marked = packed.join(packs.marks_by_pack(marks, "repeated"), "pack", "left")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in packs.rows_of(batches):
            c = _Candidates(row, width, buckets)
            for b in np.flatnonzero(np.diff(c.cuts)):
                part = slice(c.cuts[b], c.cuts[b + 1])
                run = c.first[part]
                strings = c.data[_gather(c.starts[run], c.counts[run] + width - 1)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "pack": pa.array([row["pack"]], pa.int64()),
                        "bucket": pa.array([b], pa.int32()),
                        "digits": [c.digits[part].tobytes()],
                        "counts": [c.counts[run].tobytes()],
                        "owners": [c.least[part].tobytes()],
                        "size": pa.array([len(strings)], pa.int64()),
                        "strings": [pa.compress(strings, codec="zstd", asbytes=True)],
                    }
                )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(packs.rows_of(batches))
        if not rows:
            return
        column = lambda name, kind: np.concatenate([np.frombuffer(r[name], dtype=kind) for r in rows])
        digits, counts, owners = column("digits", np.uint64), column("counts", np.int64), column("owners", np.int64)
        text = np.concatenate([np.frombuffer(pa.decompress(r.pop("strings"), r["size"], codec="zstd"), dtype=np.uint8) for r in rows])
        at = np.cumsum(counts + width - 1) - (counts + width - 1)
        first = np.cumsum(counts) - counts
        flags = np.zeros(int(counts.sum()), dtype=bool)
        order = np.argsort(digits, kind="stable")
        heads = np.flatnonzero(np.append(True, digits[order][1:] != digits[order][:-1]))
        ends = np.append(heads[1:], len(order))
        total = np.cumsum(counts[order])
        begin = 0
        while begin < len(heads):  # whole digits, about a million windows at a time
            done = total[heads[begin] - 1] if heads[begin] else 0
            stop = max(begin + 1, int(np.searchsorted(total[ends - 1], done + (1 << 20), side="right")))
            part = order[heads[begin] : ends[stop - 1]]
            where = _gather(first[part], counts[part])
            flags[where] = copies_of_earlier(
                text, _gather(at[part], counts[part]), np.repeat(owners[part], counts[part]), width
            )
            begin = stop
        done = 0
        for r in rows:
            n = int(np.frombuffer(r["counts"], dtype=np.int64).sum())
            yield pa.RecordBatch.from_pydict(
                {
                    "pack": pa.array([r["pack"]], pa.int64()),
                    "bucket": pa.array([r["bucket"]], pa.int32()),
                    "bits": [np.packbits(flags[done : done + n]).tobytes()],
                }
            )
            done += n

    sent = marked.mapInArrow(
        send, "pack long, bucket int, digits binary, counts binary, owners binary, size long, strings binary"
    )
    found = sent.repartitionById(buckets, F.col("bucket")).mapInArrow(sort, packs.MARKS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in packs.rows_of(batches):
            c = _Candidates(row, width, buckets)
            windows = c.counts[c.first]
            total = np.append(0, np.cumsum(windows))
            flags = packs.read_marks(row.get("copied"), np.diff(total[c.cuts]))
            # A string's flags hold for its smallest owner; all others copy that one.
            hit = flags[_gather(total[c.string], c.counts)] | np.repeat(c.owners > c.least[c.string], c.counts)
            begun = np.zeros(len(c.data) + 1, dtype=np.int32)
            begun[_gather(c.starts, c.counts)[hit] + 1] = 1
            np.cumsum(begun, out=begun)
            covered = begun[1:].copy()
            covered[width:] -= begun[1:-width]
            covered = covered > 0
            kept, spans = [], []
            for a, b in zip(c.offsets, c.offsets[1:]):
                gone = covered[a:b]
                if gone.any():
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                    spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                    kept.append(c.data[a:b][~gone].tobytes())
                else:
                    spans.append([])
                    kept.append(c.data[a:b].tobytes())
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.ids), pa.array(np.diff(c.offsets)), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(span))],
                ["k", "n_bytes", "kept", "removed"],
            )

    both = marked.join(packs.marks_by_pack(found, "copied"), "pack", "left")
    out = both.mapInArrow(cut, "k long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
    return out.select(F.nullif("k", F.lit(_LAST)).alias(key), "n_bytes", "kept", "removed")
