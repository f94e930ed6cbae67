"""From raw documents to token ids: clean, de-duplicate, decontaminate, mask, encode.

Every stage takes ``(spark, docs, data_dir)``, gets what the previous stage
kept, and returns a DataFrame that is written to the shared folder and read
back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, decontaminate, jobs, near_duplicates, quality, secrets
from marketlens.llm.membership import KeyFilter
from marketlens.session import output_path, write_and_reload

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_clean_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that are not prose, and documents that are hardly any."""
    judged = quality.clean_lines(docs, "doc_id", "text", keep=("lang", "source"))
    # Written before it is filtered: Spark would move the filter below the
    # measures and work them out anew for every line and word.
    judged = write_and_reload(judged, output_path(spark, "judged"))
    text = F.col("clean_text")
    return judged.where("kept").select("doc_id", text.alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    key = "doc_id"
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").head(1):
        # Ids that don't tell rows apart give way to row numbers in the same order.
        key = "row"
        ordered = docs.orderBy(F.asc_nulls_last("doc_id"), "text").withColumn(key, F.monotonically_increasing_id())
        docs = write_and_reload(ordered, output_path(spark, "numbered"))
    judged = write_and_reload(near_duplicates.near_duplicates(docs, key, "text").select(key, "kept"), output_path(spark, "judged"))
    # Only texts whose key may belong to a copy are exchanged to look it up.
    suspect = KeyFilter(judged.where("not kept").select(key)).may_hold(F.col(key))
    copies = docs.where(suspect).join(judged.where("kept").select(key).hint("shuffle_hash"), key, "left_semi")
    return docs.where(~suspect).unionByName(copies).select(*COLUMNS)


def remove_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return decontaminate.drop_leaks(docs.select(*COLUMNS), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    found = secrets.scan_history(docs.withColumn("original", F.col("text")), "text", output_path(spark, "secret-ledger"))
    text = secrets.mask_spans(F.col("original"), F.col("spans"))
    return found.select("doc_id", text.alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    with open(jobs.default_tokenizer(), encoding="utf-8") as file:
        tokens = bpe.tokenize(docs, "doc_id", "text", file.read())
    return tokens.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_clean_text),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", remove_leaks),
    ("secret scans", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, data_dir), output_path(spark, "corpus", name.replace(" ", "-")))
    return docs
