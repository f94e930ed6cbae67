"""Corpus jobs over a folder of Parquet tables: ``documents``, ``benchmark``,
``pages`` and ``conversations``. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, chat, decontaminate, hard_negatives, language, licenses, main_text, near_duplicates, passages, quality, secrets, sharding, spelling
from marketlens.session import output_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, nearly word for word."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind and all their positions."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.scan_history(docs, "text", output_path(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is fit for training."""
    judged = quality.clean_lines(_table(spark, data_dir, "documents"), "doc_id", "text")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "n_lines", "n_dropped_lines", "lost_share")


def participant_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once per participant, with loss masks."""
    return chat.rotate_perspectives(_table(spark, data_dir, "conversations"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document, and where."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents"), "doc_id", "text")
    named = F.filter("places", lambda p: p["named"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform(named, lambda p: p["word"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, learnt from labelled documents and the pages."""
    model = language.fit_text_model(_table(spark, data_dir, "documents"), "text", "lang")
    return language.identify_languages(_table(spark, data_dir, "pages"), model)


def default_tokenizer() -> str:
    """The byte-level BPE description in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded text."""
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        tokens = bpe.tokenize(_table(spark, data_dir, "documents"), "doc_id", "text", file.read())
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Contiguous shards of the documents with near-equal bytes."""
    docs = _table(spark, data_dir, "documents")
    placed = sharding.contiguous_shards(
        docs,
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)) + 16,
        shards,
        carry={"text_crc32": F.crc32(F.coalesce("text", F.lit("")))},
    )
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages that earlier ones hold."""
    cut = passages.remove_repeated_passages(_table(spark, data_dir, "documents"), "doc_id", "text")
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same three-word shingles."""
    docs = _table(spark, data_dir, "documents")
    return near_duplicates.near_duplicates(docs, "doc_id", "text", shingle_words=3, percent=85)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Frequent words of the documents with the words they may be misspellings of."""
    return spelling.group_variants(docs, "text")


def label_negatives(embeddings: DataFrame) -> DataFrame:
    """For every hundredth vector, rows of other labels that score nearly as high as its own kind."""
    return hard_negatives.mine_hard_negatives(embeddings, "vec_id", "embedding", "label", F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page, without the rest of the page."""
    found = main_text.extract_main_text(_table(spark, data_dir, "pages"), "html", keep=("page_id", "url"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
