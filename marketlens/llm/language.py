"""Languages of web pages from text, markup, address and host taken together."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import output_path, write_and_reload

BUCKETS = 1 << 16
_HIDDEN = re.compile(r"(?is)<(script|style|noscript)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#\w]+;")


def _grams(text: str) -> np.ndarray:
    """Hashed byte trigrams of a lower-cased text, a blank at either end."""
    b = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), dtype=np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, dtype=np.int64)
    packed = b[:-2] | (b[1:-1] << np.uint32(8)) | (b[2:] << np.uint32(16))
    return ((packed * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def fit_text_model(
    labelled: DataFrame, text: str, language: str, sample_rows: int = 1000
) -> tuple[list[str], np.ndarray]:
    """Trigram log-probabilities per language from a bounded sample of labelled texts.

    At most ``sample_rows`` texts of each language, chosen by hash, are used in
    full. Returns the languages and an array (language, bucket). The model has
    a fixed size, whatever the corpus.
    """
    rows = labelled.select(labelled[language].alias("l"), labelled[text].alias("t")).where(
        "l is not null and trim(t) <> ''"
    )
    order = Window.partitionBy("l").orderBy(F.xxhash64("t"))
    sample = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = np.bincount(_grams(value.as_py()), minlength=BUCKETS)
                sums[name] = sums[name] + grams if name in sums else grams
        yield pa.RecordBatch.from_pydict(
            {"l": pa.array(sums, pa.string()), "c": pa.array([c.tobytes() for c in sums.values()], pa.binary())}
        )

    totals: dict[str, np.ndarray] = {}
    for row in sample.select("l", "t").mapInArrow(count, "l string, c binary").toLocalIterator():
        grams = np.frombuffer(row["c"], dtype=np.int64)
        totals[row["l"]] = totals.get(row["l"], 0) + grams
    names = sorted(totals)
    if not names:
        raise ValueError("no labelled text to learn from")
    counts = np.stack([totals[n] for n in names]) + 0.1
    return names, np.log(counts / counts.sum(axis=1, keepdims=True))


def _normalized(weights: Column) -> Column:
    """Log weights to probabilities."""
    top = F.array_max(weights)
    raised = F.transform(weights, lambda x: F.exp(x - top))
    total = F.aggregate(raised, F.lit(0.0), lambda a, x: a + x)
    return F.transform(F.transform(F.array(F.struct(raised.alias("r"), total.alias("t"))),
                                   lambda p: F.transform(p["r"], lambda x: x / p["t"]))[0], lambda x: x)


def _added(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def identify_languages(
    pages: DataFrame,
    model: tuple[list[str], np.ndarray],
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    strength: float = 5.0,
    text_weight: float = 0.1,
) -> DataFrame:
    """The most probable language of every page, with its probability.

    Four kinds of evidence multiply: the likelihood of the visible text (its
    trigrams overlap and repeat, hence ``text_weight``), and what the declared
    markup language, the address suffix and the host say. Those three are
    learnt from the pages themselves: grouped sums of the text's verdicts per
    declared language, per suffix, per domain and per host. A domain's counts
    are smoothed by those of all pages, a host's by its domain's, ``strength``
    pages each, and a page never counts as evidence for itself.

    Returns ``key``, ``language``, ``probability`` and ``from_text`` (what the
    text alone suggests). Null or empty pages are judged by the other evidence;
    a page without any gets the commonest language. Repeated rows come back as
    often as they came; other columns are ignored.
    """
    names, logs = model
    shared = pages.sparkSession.sparkContext.broadcast(logs)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = shared.value
        for batch in batches:
            scores = []
            for value in batch.column(4):
                grams = _grams(_HIDDEN.sub(" ", value.as_py() or ""))
                scores.append((logs[:, grams].sum(axis=1) * text_weight).tolist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(scores, pa.list_(pa.float64()))], ["k", "host", "suffix", "declared", "text"]
            )

    host = F.lower(F.regexp_extract(F.coalesce(pages[url], F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(pages[html], F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    rows = pages.select(
        pages[key].alias("k"),
        host.alias("host"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
        declared.alias("declared"),
        pages[html].alias("html"),
    )
    kind = rows.schema["k"].dataType.simpleString()
    scored = write_and_reload(
        rows.mapInArrow(read, f"k {kind}, host string, suffix string, declared string, text array<double>")
        .withColumn("p", _normalized(F.col("text")))
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)),
        output_path(pages.sparkSession, "page-languages"),
    )
    sums = [F.sum(F.col("p")[i]) for i in range(len(names))]
    overall = scored.agg(F.array(*sums)).first()[0]
    total = sum(x or 0.0 for x in overall) or 1.0
    base = F.array(*[F.lit(((x or 0.0) + 1 / len(names)) / (total + 1)) for x in overall])

    def smoothed(counts: Column, prior: Column) -> Column:
        """Shares of the counts without the page itself, mixed with a prior."""
        others = F.zip_with(counts, F.col("p"), lambda c, p: F.greatest(c - p, F.lit(0.0)))
        mixed = F.zip_with(others, prior, lambda c, q: F.log(c + q * strength))
        return _normalized(mixed)

    out = scored
    for column in ("declared", "suffix", "domain", "host"):
        groups = scored.groupBy(column).agg(F.array(*sums).alias(f"{column}_sums"))
        out = out.join(groups, column)
    out = out.withColumn("domain_prior", smoothed(F.col("domain_sums"), base)).withColumn(
        "host_prior", smoothed(F.col("host_sums"), F.col("domain_prior"))
    )
    log = lambda weights: F.transform(weights, lambda x: F.log(x))
    evidence = _added(F.col("text"), log(F.col("host_prior")))
    for column in ("declared", "suffix"):
        # How much likelier each language is among pages that share the mark than among all.
        ratio = F.zip_with(smoothed(F.col(f"{column}_sums"), base), base, lambda p, q: F.log(p / q))
        evidence = _added(evidence, ratio)
    labels = F.array(*[F.lit(n) for n in names])
    best = lambda p: labels[F.array_position(p, F.array_max(p)).cast("int") - 1]
    return out.withColumn("posterior", _normalized(evidence)).select(
        F.col("k").alias(key),
        best(F.col("posterior")).alias("language"),
        F.array_max("posterior").alias("probability"),
        best(F.col("p")).alias("from_text"),
    )
