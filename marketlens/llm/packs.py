"""Exchange of hashed keys between packs of documents.

Some questions need every key of a corpus ("does this one occur elsewhere?")
but their answers are needed where the keys came from. Rows per key would cost
far more than the keys themselves, so documents are grouped into packs, packs
send arrays of keys to buckets, and buckets send back one bit per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACK = "pack long, ids binary, offsets binary, size long, data binary"
MARKS = "pack long, bucket int, bits binary"


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def make_packs(batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], most: int) -> Iterator[pa.RecordBatch]:
    """Pack rows given as (ids, offsets in bytes, data) into compressed units of about ``most`` bytes."""
    number = TaskContext.get().partitionId() << 32
    for ids, offsets, data in batches:
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
            last = min(last, len(ids))
            part = np.ascontiguousarray(data[offsets[first] : offsets[last]])
            yield pa.RecordBatch.from_pydict(
                {
                    "pack": pa.array([number], pa.int64()),
                    "ids": [ids[first:last].tobytes()],
                    "offsets": [(offsets[first : last + 1] - offsets[first]).tobytes()],
                    "size": pa.array([len(part)], pa.int64()),
                    "data": [pa.compress(part, codec="zstd", asbytes=True)],
                }
            )
            number, first = number + 1, last


def open_pack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, offsets and bytes of a pack."""
    data = pa.decompress(row["data"], row["size"], codec="zstd") if row["size"] else b""
    return (
        np.frombuffer(row["ids"], dtype=np.int64),
        np.frombuffer(row["offsets"], dtype=np.int64),
        np.frombuffer(data, dtype=np.uint8),
    )


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def bucket_cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted keys; buckets are equal ranges of 64-bit values."""
    borders = np.array([(b << 64) // buckets for b in range(buckets)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, borders), len(keys))


def send_keys(pack: int, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket with the pack's sorted, distinct keys of that range."""
    cuts = bucket_cuts(keys, buckets)
    full = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_pydict(
        {
            "pack": pa.array(np.full(len(full), pack), pa.int64()),
            "bucket": pa.array(full, pa.int32()),
            "keys": pa.array([keys[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
        }
    )


def marks_by_pack(marks: DataFrame, name: str) -> DataFrame:
    """All bits of a pack in one row, by bucket."""
    grouped = marks.groupBy("pack").agg(F.array_sort(F.collect_list(F.struct("bucket", "bits"))).alias(name))
    return grouped.hint("shuffle_hash")


def read_marks(marks: list[dict] | None, sizes: np.ndarray) -> np.ndarray:
    """One flag per item sent; ``sizes`` has the number of items sent to each bucket."""
    flags = np.zeros(int(sizes.sum()), dtype=bool)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for mark in marks or []:
        b = mark["bucket"]
        bits = np.unpackbits(np.frombuffer(mark["bits"], dtype=np.uint8), count=int(sizes[b]))
        flags[starts[b] : starts[b + 1]] = bits
    return flags


def repeated_keys(packs: DataFrame, keys_of: Callable[[dict], np.ndarray], columns: list[str]) -> DataFrame:
    """Which of each pack's keys another pack has too.

    ``keys_of`` gives a pack's sorted, distinct, well-mixed 64-bit keys. A key
    reaches its bucket once per pack, however many documents hold it. The
    result has a row of bits per pack and bucket, see :func:`read_marks`;
    buckets without a repeated key send none.
    """
    buckets = partitions(packs.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            yield send_keys(row["pack"], keys_of(row), buckets)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(p, b, np.frombuffer(k, dtype=np.uint64)) for batch in batches for p, b, k in zip(*(c.to_pylist() for c in batch.columns))]
        if not rows:
            return
        keys = np.concatenate([k for _, _, k in rows])
        order = np.sort(keys)
        twice = order[1:][order[1:] == order[:-1]]
        twice = twice[np.append(True, twice[1:] != twice[:-1])] if len(twice) else twice
        if not len(twice):
            return
        for pack, bucket, own in rows:
            at = np.minimum(np.searchsorted(twice, own), len(twice) - 1)
            flags = twice[at] == own
            if flags.any():
                yield pa.RecordBatch.from_pydict(
                    {
                        "pack": pa.array([pack], pa.int64()),
                        "bucket": pa.array([bucket], pa.int32()),
                        "bits": [np.packbits(flags).tobytes()],
                    }
                )

    sent = packs.select(*columns).mapInArrow(send, "pack long, bucket int, keys binary")
    return sent.repartitionById(buckets, F.col("bucket")).mapInArrow(compare, MARKS)
