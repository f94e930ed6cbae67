"""Spelling variants: words one edit apart, found by comparing blocks of words densely."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import output_path, write_and_reload

# Latin-1 bytes: A-Z become small, other letters (and all of U+00C0-U+00FF) stay, the rest become blanks.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256)
)
_DISTINCT_WORDS = 400_000
_CELLS = 1 << 23


def letter_runs(text: str) -> bytes:
    """The text with one Latin-1 byte per code point: small letters, and blanks for all else."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """How often every run of Latin letters occurs in all texts, as ``word`` and ``n``.

    Runs are of A-Z, a-z and U+00C0 to U+00FF; A-Z count as small letters.
    Null texts have no words. Tasks count before the exchange.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(letter_runs(value.as_py() or "").split())
                if len(found) >= _DISTINCT_WORDS:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    partial = docs.select(docs[text].cast("string").alias("t")).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(found: Counter[bytes]) -> pa.RecordBatch:
    words = pa.array([w.decode("latin-1") for w in found], pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])


def _tiles(words: DataFrame, block: int) -> DataFrame:
    """Groups of words that any near pair must share, cut into pairs of blocks.

    An edit lies in the front or the rear half of a word, so two near words
    whose shorter one has ``m`` letters share their first or their last
    ``m // 2`` letters. A group above ``block`` words is dealt into blocks by
    hash, and every pair of its blocks is a tile of its own.
    """
    length = F.length("word")
    role = lambda m, longer: F.struct(m.alias("m"), F.lit(longer).alias("longer"))
    keyed = (
        words.select("word", "n", F.explode(F.array(role(length, False), role(length - 1, True))).alias("r"))
        .select("word", "n", "r.*", F.explode(F.array(F.lit(False), F.lit(True))).alias("rear"))
        .withColumn("part", F.expr("if(rear, right(word, m div 2), left(word, m div 2))"))
    )
    group = ["m", "rear", "part"]
    large = keyed.groupBy(*group).count().where(F.col("count") > block)
    large = large.select(*group, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = keyed.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    member = F.struct("longer", "word", "n", (F.col("own") > F.col("other")).alias("second"))
    tiles = dealt.groupBy(*group, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    # Shorter words first: each is compared with all members behind it.
    return tiles.agg(F.array_sort(F.collect_list(member)).alias("words")).where(F.size("words") > 1)


def _padded(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, filled up with zeros behind, and in front once reversed."""
    text = [w.as_py() for w in words]
    ahead = np.array(text, dtype=f"<U{width}").view(np.uint32).reshape(len(text), width)
    back = np.array([w[::-1] for w in text], dtype=f"<U{width}").view(np.uint32).reshape(len(text), width)
    return ahead, back


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading code points each pair of rows has in common."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _pairs(starts: np.ndarray, ends: np.ndarray, short: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every shorter word of each group with every member behind it, about ``most`` pairs at a time."""
    end = np.repeat(ends, ends - starts)
    first = np.flatnonzero(short)
    partners = end[first] - first - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    at = 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(total, total[at] + most, side="right")) - 1)
        n = partners[at:to]
        left = np.repeat(first[at:to], n)
        yield left, left + 1 + np.arange(total[to] - total[at]) - np.repeat(total[at:to] - total[at], n)
        at = to


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of every tile, added up for each word."""
    for batch in batches:
        sizes = batch.column("m").to_numpy()
        order = np.argsort(sizes, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            if len(rows):
                yield _compare_tiles(batch.take(pa.array(rows)), int(sizes[rows[0]]))


def _compare_tiles(tiles: pa.RecordBatch, m: int) -> pa.RecordBatch:
    """Compare tiles whose words have ``m`` or ``m + 1`` letters."""
    members = tiles.column("words")
    flat, ends = members.flatten(), np.cumsum(members.value_lengths().to_numpy())
    starts = np.concatenate([[0], ends[:-1]])
    sizes = ends - starts
    words, n = flat.field("word"), flat.field("n").to_numpy()
    longer = flat.field("longer").to_numpy(zero_copy_only=False)
    second = flat.field("second").to_numpy(zero_copy_only=False)
    mixed = np.repeat(tiles.column("i").to_numpy() != tiles.column("j").to_numpy(), sizes)
    rear = np.repeat(tiles.column("rear").to_numpy(zero_copy_only=False), sizes)
    ahead, back = _padded(words, m + 1)
    near: list[tuple[np.ndarray, np.ndarray]] = []
    for a, b in _pairs(starts, ends, ~longer, max(1, _CELLS // (m + 1))):
        once = ~mixed[a] | (second[a] != second[b])
        a, b = a[once], b[once]
        front = _shared(ahead[a], ahead[b])
        fits = front + _shared(back[a], back[b]) >= m - 1 + longer[b]
        # Pairs that share both halves meet in both groups and count in the first.
        fits &= ~rear[a] | (front < m // 2)
        near.append((a[fits], b[fits]))
    left, right = (np.concatenate(side) if near else np.zeros(0, np.int64) for side in (zip(*near) if near else ((), ())))
    word = pa.array(np.concatenate([left, right]))
    form = pa.array(np.concatenate([right, left]))
    return pa.RecordBatch.from_arrays([words.take(word), words.take(form), pa.array(n).take(form)], ["word", "form", "form_n"])


def near_words(words: DataFrame, block: int = 2048) -> DataFrame:
    """For every word with near words: their number and the most frequent of them.

    Two words are near if one inserted, deleted or replaced code point turns
    one into the other. ``words`` has distinct ``word`` values of two code points or more,
    and ``n``. Returns ``word``, ``n_near``, ``form`` and ``form_n``; of equally
    frequent near words the smallest in code-point order is the form.
    """
    pairs = _tiles(words, block).mapInArrow(_compare, "word string, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    found = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))


def group_variants(docs: DataFrame, text: str, shortest: int = 6, least: int = 5, factor: int = 5) -> DataFrame:
    """Group rare spellings with the frequent word they are one edit away from.

    Words are the runs of Latin letters (see :func:`count_words`) of at least
    ``shortest`` code points that occur ``least`` times or more in all texts.
    Blocks of words that share a half are compared as padded matrices of code
    points: a common prefix and suffix that together reach the longer length
    less one show a single edit. A word's ``form`` is its most frequent near
    word if that occurs ``factor`` times as often or more, else null; ``root``
    follows forms to the last.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``, one
    row per word. Null and empty texts have no words, a repeated row counts as
    often as it occurs, equally frequent near words give way to the smallest,
    an empty table gives an empty result, and other columns are ignored.
    """
    if shortest < 2 or factor < 2:
        raise ValueError("words need two letters or more, and forms must be at least twice as frequent")
    spark = docs.sparkSession
    words = count_words(docs, text).where((F.col("n") >= least) & (F.length("word") >= shortest))
    words = write_and_reload(words, output_path(spark, "words"))
    near = words.join(near_words(words), "word", "left")
    accepted = F.col("form_n") >= factor * F.col("n")
    near = near.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(accepted, F.col("form")).alias("form"),
        F.when(accepted, F.col("form_n")).alias("form_n"),
    )
    near = write_and_reload(near, output_path(spark, "near-words"))
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``factor`` times as frequent as its word, which bounds the
    # chain; every pass doubles the distance that a word has followed.
    most = near.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, factor))))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots = write_and_reload(roots, output_path(spark, "word-roots"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
