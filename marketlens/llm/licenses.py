"""Licence detection by rare words, their relative positions and key phrases."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Wording that shows a licence; ``key`` must stand in it word for word.

    ``places`` marks names whose every occurrence is reported.
    """

    label: str
    text: str
    key: str
    places: bool = False


# Names of licences, and opening sentences of their published notices.
TEMPLATES = (
    Template("mit", "mit license", "mit license", places=True),
    Template("apache", "apache license", "apache license", places=True),
    Template("gpl", "general public license", "general public license", places=True),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files the software to deal in the software without restriction",
        "permission is hereby granted free of charge",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu",
        "this program is free software",
    ),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
)

# A-Z become small, other ASCII signs become blanks, all other bytes stay.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


def licence_word_counts(docs: DataFrame, text: str, templates: tuple[Template, ...] = TEMPLATES) -> dict[str, int]:
    """In how many documents each word of the templates occurs, over all documents."""
    vocabulary = {w for t in templates for w in words_of(t.text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(vocabulary.intersection(words_of(value.as_py())))
        yield pa.RecordBatch.from_pydict(
            {"word": [w.decode() for w in found], "n": pa.array(found.values(), pa.int64())}
        )

    partial = docs.select(docs[text].cast("string").alias("t")).mapInArrow(count, "word string, n long")
    return {r["word"]: r["n"] for r in partial.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class PositionalIndex:
    """For every template, its rarest words and where in it they stand."""

    def __init__(self, templates: tuple[Template, ...], counts: dict[str, int], rare: int = 3):
        self.templates = templates
        self.words = [words_of(t.text) for t in templates]
        self.keys = [words_of(t.key) for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, key in enumerate(self.keys):
            # A template can only stand where its key phrase does, so looking
            # up the rarest words of that phrase misses nothing.
            ranked = sorted(set(key), key=lambda w: (counts.get(w.decode(), 0), w))
            start = next(
                i for i in range(len(self.words[number])) if self.words[number][i : i + len(key)] == key
            )
            for word in ranked[:rare]:
                for at, other in enumerate(key):
                    if other == word:
                        self.postings[word].append((number, start + at))
        self.rare = {n: len({w for w, p in self.postings.items() for m, _ in p if m == n}) for n in range(len(templates))}

    def search(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(template, place of its key phrase, share of its words in place) of each find."""
        votes: dict[tuple[int, int], set[bytes]] = defaultdict(set)
        for at, word in enumerate(words):
            if word in self.postings:
                for number, offset in self.postings[word]:
                    votes[number, at - offset].add(word)
        found = []
        for (number, start), seen in votes.items():
            whole, key = self.words[number], self.keys[number]
            if len(seen) < self.rare[number]:
                continue
            at = start + next(i for i in range(len(whole)) if whole[i : i + len(key)] == key)
            if at >= 0 and words[at : at + len(key)] == key:
                near = Counter(words[max(0, start - 3) : start + len(whole) + 3])
                share = sum((near & Counter(whole)).values()) / len(whole)
                found.append((number, at, share))
        return found


def scan_licenses(
    docs: DataFrame, key: str, text: str, templates: tuple[Template, ...] = TEMPLATES, least: float = 0.6
) -> DataFrame:
    """Find licence names and notices in every text.

    A first pass counts in how many texts each licence word occurs. The second
    looks up the rarest words of each template's key phrase, keeps templates
    whose words agree on one relative position, verifies the key phrase there
    word for word, and accepts the template when at least ``least`` of its
    words stand around it.

    Returns ``key``, ``n_words``, ``places`` (label, first word, share of every
    accepted find, by position, words counted from 0), where names of licences
    are marked by ``named``. Null and empty texts have no words and no places;
    repeated rows come back as often as they came; other columns are ignored.
    """
    index = PositionalIndex(templates, licence_word_counts(docs, text, templates))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places = [], []
            for value in batch.column(1):
                words = words_of(value.as_py())
                counts.append(len(words))
                places.append(
                    [
                        {"word": at, "label": templates[n].label, "share": share, "named": templates[n].places}
                        for n, at, share in sorted(index.search(words), key=lambda f: (f[1], f[0]))
                        if share >= least
                    ]
                )
            kind = pa.struct([("word", pa.int64()), ("label", pa.string()), ("share", pa.float64()), ("named", pa.bool_())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(kind))],
                ["k", "n_words", "places"],
            )

    rows = docs.select(docs[key].alias("k"), docs[text].cast("string").alias("t"))
    kind = rows.schema["k"].dataType.simpleString()
    place = "struct<word:long,label:string,share:double,named:boolean>"
    return rows.mapInArrow(scan, f"k {kind}, n_words long, places array<{place}>").withColumnRenamed("k", key)
