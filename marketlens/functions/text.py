"""Text expressions: Unicode normalization, stripping, tokenizing and term counts.

NFC normalization, for which Spark has no function, and counting the terms of a
row are small Arrow-batched Pandas UDFs; all else is a JVM-side ``Column`` expression.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain, pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python's str.strip() and str.isspace() treat as white space:
# separators (Z*), ASCII controls \t \n \v \f \r, \x1c-\x1f and NEL (\x85).
WHITESPACE_CLASS = r"\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}"
_LEADING_TRAILING_WS = rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
_HAS_NON_WS = rf"[^{WHITESPACE_CLASS}]"

# A token is a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition, so decomposed accents do not split words."""
    return s.str.normalize("NFC")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space, newlines included."""
    return F.regexp_replace(c, _LEADING_TRAILING_WS, "")


def collapse_spaces(c: Column) -> Column:
    """NFC, white-space runs made one space, trimmed (null stays null)."""
    return strip_ws(F.regexp_replace(nfc(c), f"[{WHITESPACE_CLASS}]+", " "))


def normalize_text(c: Column) -> Column:
    """``collapse_spaces`` in lower case."""
    return F.lower(collapse_spaces(c))


def has_text(c: Column) -> Column:
    """True when the string is non-null and holds a non-white-space character."""
    return F.coalesce(c.rlike(_HAS_NON_WS), F.lit(False))


def tokens(nfc_text: Column) -> Column:
    """``array<string>`` of lower-cased tokens, in order, of text already in NFC."""
    return F.regexp_extract_all(F.lower(F.coalesce(nfc_text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


@F.arrow_udf(T.StructType([T.StructField("terms", T.ArrayType(T.StringType())), T.StructField("tfs", T.ArrayType(T.IntegerType()))]))
def count_terms(toks: pa.Array) -> pa.Array:
    """The distinct terms of each token list in code-point order, with their counts.

    Only a few rows at a time are Python objects, which take far more memory than Arrow's.
    """
    parts = []
    for at in range(0, max(1, len(toks)), 256):
        counted = [sorted(Counter(chain(row, map(" ".join, pairwise(row)))).items()) for row in toks.slice(at, 256).to_pylist()]
        parts.append(pa.StructArray.from_arrays([
            pa.array([[term for term, _ in row] for row in counted], pa.list_(pa.string())),
            pa.array([[tf for _, tf in row] for row in counted], pa.list_(pa.int32()))], ["terms", "tfs"]))
    return pa.concat_arrays(parts)


def term_frequencies(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """(key, term, tf): each distinct term of a row's NFC text with its count.

    Counted inside the row, so per-document counts need no shuffle.
    """
    counted = df.select(key, count_terms(tokens(F.col(text_col))).alias("_t"))
    each = counted.select(key, F.explode(F.arrays_zip("_t.terms", "_t.tfs")).alias("_t"))
    return each.select(key, F.col("_t.terms").alias("term"), F.col("_t.tfs").cast("bigint").alias("tf"))
