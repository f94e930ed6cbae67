"""Find test items inside training texts, allowing for a few edits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def folded(text: str | None) -> str:
    """Lower case with single blanks, so that layout and capitals don't hide a copy."""
    return " ".join((text or "").lower().split())


class EditSearch:
    """Finds patterns in a text within each pattern's budget of edits.

    A pattern with budget ``k`` is cut into ``k + 1`` pieces; whatever matches
    it within ``k`` edits holds one piece unchanged. All pieces of all patterns
    are looked up in one pass, and each hit is verified by Myers' bit-parallel
    edit distance around the place it points to.
    """

    def __init__(self, patterns: dict[int, str], error_rate: float):
        self.patterns = patterns
        self.budget = {i: int(error_rate * len(p)) for i, p in patterns.items()}
        self.masks: dict[int, dict[str, int]] = {}
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, pattern in patterns.items():
            masks: dict[str, int] = defaultdict(int)
            for at, char in enumerate(pattern):
                masks[char] |= 1 << at
            self.masks[i] = dict(masks)
            n = self.budget[i] + 1
            cuts = [len(pattern) * k // n for k in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[pattern[a:b]].append((i, a))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def distance(self, pattern: int, window: str) -> int:
        """Fewest edits between the pattern and any part of the window."""
        masks, size = self.masks[pattern], len(self.patterns[pattern])
        ones, top = (1 << size) - 1, 1 << (size - 1)
        up, down, score, best = ones, 0, size, size
        for char in window:
            equal = masks.get(char, 0)
            vertical = equal | down
            horizontal = (((equal & up) + up) ^ up) | equal
            rise = (down | ~(horizontal | up)) & ones
            fall = up & horizontal
            score += bool(rise & top) - bool(fall & top)
            best = min(best, score)
            rise, fall = (rise << 1) & ones, (fall << 1) & ones
            up = (fall | ~(vertical | rise)) & ones
            down = rise & vertical
        return best

    def search(self, text: str) -> dict[int, int]:
        """Patterns found in a folded text, with their fewest edits."""
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (length, uses) in self.automaton.iter(text):
            for i, offset in uses:
                starts[i].add(end + 1 - length - offset)
        found = {}
        for i, places in starts.items():
            budget, size, best, checked = self.budget[i], len(self.patterns[i]), None, None
            for start in sorted(places):
                if start == checked:
                    continue
                checked = start
                edits = self.distance(i, text[max(0, start - budget) : max(0, start + size + budget)])
                if edits <= budget and (best is None or edits < best):
                    best = edits
                if best == 0:
                    break
            if best is not None:
                found[i] = best
        return found


def _pattern_groups(items: DataFrame, key: str, text: str, group_bytes: int) -> Iterator[Broadcast]:
    """Ids and folded texts of the items, in broadcasts of about ``group_bytes``."""
    wanted = items.select(items[key].cast("long").alias("i"), items[text].alias("t"))
    wanted = wanted.where("trim(t) <> ''")
    # Texts that differ in layout only share a group, so that repeats meet.
    plain = F.lower(F.regexp_replace("t", r"(?U)\s+", ""))
    groups = 1 + (wanted.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // group_bytes
    for group in range(groups):
        members = wanted.where(F.pmod(F.xxhash64(plain), F.lit(groups)) == group).distinct().collect()
        # Several texts may share an id, so patterns are numbered afresh.
        patterns = {n: folded(r["t"]) for n, r in enumerate(members) if folded(r["t"])}
        named = {p for n, p in patterns.items() if members[n]["i"] is not None}
        patterns = {n: p for n, p in patterns.items() if members[n]["i"] is not None or p not in named}
        if patterns:
            yield items.sparkSession.sparkContext.broadcast(([r["i"] for r in members], patterns))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    error_rate: float = 0.05,
    group_bytes: int = 16 << 20,
) -> DataFrame:
    """Pairs of a document and a test item that it contains.

    An item counts as contained when some part of the document differs from it
    by at most ``error_rate`` of its characters, after both are lower-cased and
    their white space is evened out. Documents stay where they are; the items
    go to every task in groups of at most about ``group_bytes``, one scan of
    the documents per group, so no broadcast grows with the test sets.

    Returns ``key``, ``item_key`` and ``edits``, one row per document row and
    item. Null, empty and blank documents or items match nothing, and repeated
    items count once. An item without an id is returned with a null one, unless
    it repeats the text of an item that has an id. Other columns are ignored.
    """
    rows = docs.select(docs[key].alias("k"), docs[text].cast("string").alias("t"))
    kind = rows.schema["k"].dataType.simpleString()
    found = None
    for search in _pattern_groups(items, item_key, item_text, group_bytes):

        def scan(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            names, patterns = search.value
            matcher = EditSearch(patterns, error_rate)
            for batch in batches:
                hits: list[tuple[int, int | None, int]] = []
                for row, value in enumerate(batch.column(1)):
                    best: dict[tuple[int | None, str | None], int] = {}
                    for n, edits in matcher.search(folded(value.as_py())).items():
                        # Without an id, the text tells items apart.
                        item = (names[n], patterns[n] if names[n] is None else None)
                        best[item] = min(edits, best.get(item, edits))
                    hits += [(row, i, edits) for (i, _), edits in best.items()]
                if hits:
                    at, ids, edits = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array(ids, pa.int64()), pa.array(edits, pa.int32())],
                        ["k", "i", "edits"],
                    )

        part = rows.mapInArrow(scan, f"k {kind}, i long, edits int")
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"k {kind}, i long, edits int")
    return found.select(F.col("k").alias(key), F.col("i").alias(item_key), "edits")


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    error_rate: float = 0.05,
    group_bytes: int = 16 << 20,
) -> DataFrame:
    """The documents that contain no test item, as :func:`find_leaks` defines it.

    Rows pass through whole, with all their columns, and nothing is shuffled.
    """
    at = docs.columns.index(text)
    for search in _pattern_groups(items, item_key, item_text, group_bytes):

        def sift(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            matcher = EditSearch(search.value[1], error_rate)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.search(folded(t.as_py())) for t in batch.column(at)], pa.bool_()))

        docs = docs.mapInArrow(sift, docs.schema)
    return docs
