"""Cleaning the catalogue: one spelling per name, impossible values and reposts set apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import collapse_spaces
from marketlens.session import write_and_reload

NAMES = ("brand", "model", "location")
# Closed bounds of believable measures: millions of VND, kilometres, years.
PLAUSIBLE = {"price": (1.0, 10_000.0), "km_driven": (0.0, 1_000_000.0), "age": (0.0, 100.0)}


def unify_names(df: DataFrame, columns=NAMES) -> DataFrame:
    """Write values that differ only in case, spaces or accent encoding in one way: the most frequent."""
    order = df.columns
    spaced = {c: F.when(collapse_spaces(F.col(c)) != "", collapse_spaces(F.col(c))) for c in columns}
    out = df.withColumns(spaced)
    for name in columns:
        spellings = out.where(F.col(name).isNotNull()).groupBy(name).agg((-F.count(F.lit(1))).alias("rarity"))
        best = spellings.groupBy(F.lower(name).alias("_key")).agg(F.min_by(name, F.struct("rarity", name)).alias("_best"))
        out = out.join(best, F.lower(name) == F.col("_key"), "left").withColumn(name, F.col("_best")).drop("_key", "_best")
    return out.select(*order)


def implausible(df: DataFrame):
    """Names of a listing's measures that cannot be true, comma-joined; null if there are none."""
    wrong = [F.when(~F.col(c).between(lo, hi), F.lit(c)) for c, (lo, hi) in PLAUSIBLE.items() if c in df.columns]
    reason = F.concat_ws(",", *wrong)
    return F.when(reason != "", reason)


def clean_catalogue(catalogue: DataFrame, path: str) -> DataFrame:
    """Write the tables ``clean``, ``quarantined`` and ``reposts`` below ``path``; return the first.

    ``quarantined`` has the ``reason``, ``reposts`` the ``kept_id`` of the
    earliest listing with equal content.
    """
    named = unify_names(catalogue)
    content = F.to_json(F.struct(*[c for c in catalogue.columns if c not in ("listing_id", "posted_at")]))
    judged = write_and_reload(named.select("*", implausible(named).alias("reason"), F.sha2(content, 256).alias("content")), f"{path}/judged")
    judged.where("reason is not null").drop("content").write.parquet(f"{path}/quarantined")
    good = judged.where("reason is null").drop("reason")
    # Earliest listings are found before the join, so a content posted very often is one row there.
    kept = good.groupBy("content").agg(F.min_by("listing_id", F.struct("posted_at", "listing_id")).alias("kept_id"))
    marked = good.join(kept, "content").drop("content")
    marked.where("listing_id != kept_id").write.parquet(f"{path}/reposts")
    return write_and_reload(marked.where("listing_id = kept_id").drop("kept_id"), f"{path}/clean")
