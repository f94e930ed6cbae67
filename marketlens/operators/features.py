"""Hybrid item features: TF-IDF text, scaled measures and weighted flags.

Term counting happens inside each row (``term_frequencies``), so per-listing
counts need no shuffle.  The vocabulary is one partial + final aggregation
by term, capped at ``max_features`` rows; that cap is what makes it safe to
broadcast into every later join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import (
    CRITICAL_FLAG,
    CRITICAL_FLAG_WEIGHT,
    FLAG_WEIGHT,
    MEASURES,
    NUMERIC_WEIGHT,
    TEXT_WEIGHT,
)
from marketlens.functions.display import integer_text
from marketlens.functions.text import nfc, term_frequencies
from marketlens.operators.labels import resolve_columns

NEVER_FLAGS = ("listing_id", "cluster", "price", "km_driven", "age")


def search_document(df: DataFrame, boost: int = 5) -> Column:
    """'brand model ' repeated ``boost`` times, then description, type, capacity,
    origin and location, joined by single spaces; nulls are empty."""
    roles = resolve_columns(df)

    def text_of(name: str | None) -> Column:
        if name is None:
            return F.lit("")
        dtype = dict(df.dtypes)[name]
        c = integer_text(F.col(name)) if dtype in ("int", "bigint", "smallint", "tinyint", "double", "float") else F.col(name)
        return F.coalesce(c.cast("string"), F.lit(""))

    bm = F.concat(F.coalesce(F.col("brand"), F.lit("")), F.lit(" "), F.coalesce(F.col("model"), F.lit("")), F.lit(" "))
    desc = F.coalesce(F.col("description"), F.lit("")) if "description" in df.columns else F.lit("")
    return F.concat_ws(
        " ",
        F.repeat(bm, boost),
        desc,
        text_of(roles.get("vehicle_type")),
        text_of(roles.get("engine_capacity")),
        text_of(roles.get("origin")),
        text_of("location" if "location" in df.columns else None),
    )


def term_counts_of(df: DataFrame, text: Column, key: str) -> DataFrame:
    """(key, term, tf) rows of a text column: unigrams + adjacent bigrams.

    NFC runs in its own projection (a Python UDF cannot feed a lambda); the
    tokenizing and counting after it are JVM-side array functions.
    """
    normalized = df.select(F.col(key), nfc(text).alias("_nfc"))
    return term_frequencies(normalized, key, "_nfc")


def term_counts(df: DataFrame, boost: int = 5) -> DataFrame:
    return term_counts_of(df, search_document(df, boost), "listing_id")


def fit_vocabulary(counts: DataFrame, n_docs: Column, min_df: int = 2, max_df: float = 0.9,
                   max_features: int = 5000) -> DataFrame:
    """Terms with ``min_df <= df <= max_df * N``, the ``max_features`` most frequent
    by total count (ties by term), with smooth IDF ``ln((1+N)/(1+df)) + 1``."""
    stats = counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").cast("bigint").alias("corpus_freq")
    )
    kept = stats.where((F.col("doc_freq") >= min_df) & (F.col("doc_freq") <= F.lit(max_df) * n_docs))
    top = kept.orderBy(F.desc("corpus_freq"), F.asc("term")).limit(max_features)
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    return top.select("term", "doc_freq", "corpus_freq", idf.alias("idf"))


def unit_weights(counts: DataFrame, vocabulary: DataFrame, key: str, sublinear: bool = True) -> DataFrame:
    """Unit-length TF-IDF weights per ``key`` over the vocabulary.

    The vocabulary is capped (``max_features``) so it is broadcast; the norm
    is a window over ``key``, which leaves the result hash-partitioned by key.
    """
    tfw = (F.lit(1.0) + F.log(F.col("tf").cast("double"))) if sublinear else F.col("tf").cast("double")
    raw = counts.join(F.broadcast(vocabulary.select("term", "idf")), "term").select(
        key, "term", (tfw * F.col("idf")).alias("raw")
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight"))


def robust_scaler(df: DataFrame, cols=MEASURES) -> DataFrame:
    """One row per column: median and IQR of the values with nulls taken as 0."""
    parts = []
    for c in cols:
        v = F.coalesce(F.col(c), F.lit(0.0))
        q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        iqr = q[2] - q[0]
        parts.append(F.struct(F.lit(c).alias("column"), q[1].alias("center"),
                              F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale")))
    return df.agg(F.array(*parts).alias("s")).select(F.explode("s").alias("r")).select("r.*")


def standard_scaler(df: DataFrame, cols=MEASURES) -> DataFrame:
    """One row per column: mean and population std of non-null values (std 0 -> 1)."""
    parts = []
    for c in cols:
        sd = F.stddev_pop(c)
        parts.append(F.struct(F.lit(c).alias("column"), F.avg(c).alias("center"),
                              F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("scale")))
    return df.agg(F.array(*parts).alias("s")).select(F.explode("s").alias("r")).select("r.*")


def scaled_columns(scaler: DataFrame, cols=MEASURES, fill_null: float | None = None) -> list[Column]:
    """``(x - center) / scale`` per column, reading the one-row-per-column scaler
    as scalar subqueries."""
    out = []
    for c in cols:
        row = scaler.where(F.col("column") == c).select(F.struct("center", "scale").alias("s")).scalar()
        x = F.col(c) if fill_null is None else F.coalesce(F.col(c), F.lit(fill_null))
        out.append((x - row.getField("center")) / row.getField("scale"))
    return out


def robust_scale(df: DataFrame, cols=MEASURES) -> list[Column]:
    return scaled_columns(robust_scaler(df, cols), cols, fill_null=0.0)


def standard_scale(df: DataFrame, cols=MEASURES) -> list[Column]:
    return scaled_columns(standard_scaler(df, cols), cols)


def detect_flag_columns(df: DataFrame, candidates: list[str] | None = None) -> list[tuple[str, float]]:
    """(column, weight) of the 0/1 flag columns: numeric or boolean, some non-null
    value, every non-null value 0/1/true/false.  The critical flag comes first
    with weight 3.  One aggregation; only the flag names reach the driver.
    """
    numeric = ("tinyint", "smallint", "int", "bigint", "float", "double", "boolean")
    cols = candidates or [n for n, t in df.dtypes if (t in numeric or t.startswith("decimal")) and n not in NEVER_FLAGS]
    if not cols:
        return []
    checks = []
    for c in cols:
        v = F.col(c).cast("double")
        checks.append(F.struct(
            (F.count(F.col(c)) > 0).alias("some"),
            F.coalesce(F.bool_and(F.when(F.col(c).isNotNull(), v.isin(0.0, 1.0))), F.lit(True)).alias("all01"),
        ))
    row = df.agg(*[x.alias(f"c{i}") for i, x in enumerate(checks)]).first()
    flags = [c for i, c in enumerate(cols) if row[f"c{i}"]["some"] and row[f"c{i}"]["all01"]]
    ordered = ([CRITICAL_FLAG] if CRITICAL_FLAG in flags else []) + [c for c in flags if c != CRITICAL_FLAG]
    return [(c, CRITICAL_FLAG_WEIGHT if c == CRITICAL_FLAG else 1.0) for c in ordered]


def flag_vector(flags: list[tuple[str, float]]) -> Column:
    """``array<double>`` of weighted flags (null flag = 0)."""
    if not flags:
        return F.array().cast("array<double>")
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) * F.lit(w) for c, w in flags])
