"""The main text of web pages: trees judge each element, and one choice per page fits them together."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.boosting import BoostedTrees, fit_boosted_trees
from marketlens.llm.page_layouts import Layouts
from marketlens.llm.page_tree import PageTree, features

SAMPLE_PAGES = 200
SAMPLE_WORDS = 500
TRAINING_PAGES = 900
# What it costs to enter an article, or to leave out a part of it.
CHANGE = 3.0
_BATCH_CHARS = 1 << 22


@dataclass
class PageModel:
    """Log-odds of names to stand in an article, and trees over the features of elements."""

    evidence: dict[str, float]
    trees: BoostedTrees


def fit_page_model(words: list[str], pages: int = TRAINING_PAGES) -> PageModel:
    """Learn from made-up pages filled with the given words."""
    layouts = Layouts(words)
    made = [PageTree(layouts.page()) for _ in range(pages)]
    # Names are weighed on one half of the pages and the trees fitted on the
    # other, which shows them how far to trust a name.
    seen = {truth: Counter() for truth in "01"}
    for page in made[::2]:
        for tokens, truth in zip(page.tokens, page.truth):
            seen[truth].update(set(tokens))
    evidence = {t: math.log((seen["1"][t] + 1) / (seen["0"][t] + 1)) for t in seen["0"] | seen["1"] if seen["0"][t] + seen["1"][t] >= 5}
    x = np.concatenate([features(page, evidence) for page in made[1::2]])
    y = np.concatenate([[float(t) for t in page.truth] for page in made[1::2]])
    return PageModel(evidence, fit_boosted_trees(x, y))


def choose_elements(parent: list[int], log_odds: np.ndarray) -> np.ndarray:
    """Which elements belong to the main text, judged together.

    From the root down, an element is outside the article, in it, or in a part
    left out of it, and can only move on in this order. So nothing below a
    part that was left out comes back, and an article has no second one inside.
    The choice has the greatest sum of log-odds less ``CHANGE`` for each move.
    """
    gain = np.clip(log_odds, -4, 4)
    best = np.zeros((len(parent), 3))
    best[:, 1] = gain
    move = np.zeros((len(parent), 2), dtype=bool)
    for i in range(len(parent) - 1, 0, -1):
        outside, inside, left_out = best[i]
        move[i] = inside - CHANGE > outside, left_out - CHANGE > inside
        best[parent[i]] += max(outside, inside - CHANGE), max(inside, left_out - CHANGE), left_out
    state = np.zeros(len(parent), dtype=int)
    for i in range(1, len(parent)):
        state[i] = state[parent[i]]
        if state[i] < 2:
            state[i] += move[i, state[i]]
    return state == 1


def main_texts(pages: list[str], model: PageModel) -> list[str]:
    """The main text of each page, a line per block."""
    trees = [PageTree(html) for html in pages]
    odds = model.trees.log_odds(np.concatenate([features(t, model.evidence) for t in trees]))
    ends = np.cumsum([len(t.parent) for t in trees])
    texts = []
    for tree, own in zip(trees, np.split(odds, ends[:-1])):
        chosen = choose_elements(tree.parent, own)
        texts.append("\n".join(text for node, text, _ in tree.blocks if chosen[node]))
    return texts


def sample_words(pages: DataFrame, html: str) -> list[str]:
    """Words to fill training pages with: up to ``SAMPLE_WORDS`` from each of about ``SAMPLE_PAGES`` pages."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                found = [w for _, text, _ in PageTree(value.as_py()).blocks for w in text.split()]
                step = max(1, len(found) // SAMPLE_WORDS)
                yield pa.RecordBatch.from_pydict({"words": [" ".join(w[:40] for w in found[::step][:SAMPLE_WORDS])]})

    texts = pages.select(pages[html].cast("string").alias("html")).where("html is not null")
    every = max(1, texts.count() // SAMPLE_PAGES)
    chosen = texts.where(F.pmod(F.xxhash64("html"), F.lit(every)) == 0).limit(2 * SAMPLE_PAGES)
    return sorted(w for row in chosen.mapInArrow(words, "words string").collect() for w in row["words"].split())


def extract_main_text(pages: DataFrame, html: str, keep: tuple[str, ...]) -> DataFrame:
    """The article of every page without menus, adverts, forms, comments and other furniture.

    Gradient-boosted trees judge every block element of a page by its tag and
    names, the text, links and punctuation below it, its depth and its
    siblings; :func:`choose_elements` settles contradictions between elements
    inside one another. The trees are fitted anew in each run, on
    ``TRAINING_PAGES`` made-up pages filled with words of the given ones.

    Returns the ``keep`` columns and ``text``: blocks in page order joined by
    line breaks, white space inside a block as one blank, character references
    decoded. Null, empty and text-free pages, and pages without an article,
    have an empty text. A page is read whole. One row comes back per input
    row, repeated or not; other columns are ignored.
    """
    model = fit_page_model(sample_words(pages, html))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, some, size = [], [], 0
            for value in batch.column("html"):
                some.append(value.as_py() or "")
                size += len(some[-1])
                if size >= _BATCH_CHARS:
                    texts += main_texts(some, model)
                    some, size = [], 0
            texts += main_texts(some, model) if some else []
            yield pa.RecordBatch.from_arrays([batch.column("c"), pa.array(texts, pa.string())], ["c", "text"])

    rows = pages.select(F.struct(F.lit(0).alias("_"), *[pages[c] for c in keep]).alias("c"), pages[html].cast("string").alias("html"))
    kind = rows.schema["c"].dataType.simpleString()
    found = rows.mapInArrow(extract, f"c {kind}, text string")
    return found.select(*[F.col("c")[c].alias(c) for c in keep], F.col("text"))
