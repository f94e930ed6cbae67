"""Line-first cleaning: judge lines, drop the failing ones, then judge the text."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\t-\r ]+"
# Phrases of web page furniture; a line holding one of them is not prose.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "privacy policy",
    "terms of service",
    "terms of use",
    "enable javascript",
    "click here to",
    "sign up for our newsletter",
    "skip to content",
)

# Words at distances 0, 4 and 7 are equal wherever two 8-word windows are, so
# texts in which no such triple repeats need no closer look.
_MAY_REPEAT = """
transform(array(transform(w, (x, i) -> xxhash64(x, get(w, i + 4), get(w, i + 7)))),
  h -> size(array_distinct(h)) < size(h))[0]
"""
# Words covered by windows that occur twice or more: sort (hash, start), keep
# the starts whose neighbour has the same hash, and add up what they cover.
_REPEATED = """
transform(array(transform(w, x -> xxhash64(x))), h ->
  transform(array(array_sort(transform(sequence(0, size(h) - 8), i -> named_struct(
      'h', xxhash64(h[i], h[i+1], h[i+2], h[i+3], h[i+4], h[i+5], h[i+6], h[i+7]), 'i', i)))), s ->
    aggregate(
      array_sort(transform(
        filter(s, (x, k) -> x.h = if(k = 0, null, get(s, k - 1).h) or x.h = get(s, k + 1).h), x -> x.i)),
      named_struct('n', 0, 'end', 0),
      (a, i) -> named_struct('n', a.n + i + 8 - greatest(i, a.end), 'end', i + 8),
      a -> a.n))[0])[0]
"""


def line_passes(line: Column) -> Column:
    """Whether a line is prose: punctuation, navigation and boilerplate rules.

    Blank lines pass. A line fails when symbols or doubled exclamation or
    question marks stand at one word in five or more (punctuation), when three
    or more separators (``|``, ``»``, ``›``, ``•``) between blanks make up a
    tenth of its words or more (navigation), or when it holds a stock phrase
    of page furniture (boilerplate).
    """
    words = F.size(F.split(F.trim(line), " "))
    punctuation = F.regexp_count(line, F.lit(r"[#*$%&<>]+|[!?]{2,}")) * 5 >= F.greatest(words, F.lit(5))
    separators = F.regexp_count(line, F.lit(r"(?<=^| )[|»›•](?= |$)"))
    navigation = (separators >= 3) & (separators * 10 >= words)
    return ~punctuation & ~navigation & ~_holds_boilerplate(line)


def _holds_boilerplate(text: Column) -> Column:
    lower = F.lower(text)
    return reduce(or_, [F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE])


def clean_lines(docs: DataFrame, key: str, text: str, max_lost: float = 0.3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop failing lines, then reject texts that lose too much or repeat themselves.

    A text is rejected (``kept`` false) when it has under 20 words, when more
    than 30 percent of its words lie in 8-word windows found twice or more, or
    when the dropped lines (those failing :func:`line_passes` and later copies
    of an earlier line) hold more than ``max_lost`` of its characters.

    Returns ``key``, the ``keep`` columns, ``clean_text`` (the remaining lines)
    and the measures ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_lines``, ``n_dropped_lines``,
    ``lost_share``, ``base_failed`` and ``kept``. One row comes back per input
    row, repeated or not. A null or empty text has no words: it is rejected and
    its ``clean_text`` is empty. Words are separated by ASCII white space.

    Write the result before filtering on it: a filter would be pushed below the
    measures and repeat their work for every word.
    """
    measured = (
        docs.select(
            docs[key].alias("k"),
            F.struct(F.lit(0).alias("_"), *[docs[c] for c in keep]).alias("c"),
            F.coalesce(docs[text], F.lit("")).alias("t"),
        )
        .withColumn("w", F.array_remove(F.split("t", SPACE), ""))
        .withColumn("lines", F.split("t", "\n"))
        .withColumn("full", F.filter("lines", lambda x: x.rlike(r"[^\t-\r ]")))
        .withColumn("distinct", F.array_distinct("full"))
        # Most texts hold nothing that a line rule could object to.
        .withColumn("suspect", F.col("t").rlike(r"[#*$%&<>|»›•]|[!?]{2}") | _holds_boilerplate(F.col("t")))
        .withColumn("good", F.when(F.col("suspect"), F.filter("lines", line_passes)).otherwise(F.col("lines")))
        .withColumn("fine", F.when(F.col("suspect"), F.filter("distinct", line_passes)).otherwise(F.col("distinct")))
    )
    chars = F.length(F.array_join("w", ""))
    left = F.length(F.regexp_replace(F.array_join("fine", ""), SPACE, ""))
    out = measured.select(
        "k",
        "c",
        F.when(F.col("suspect"), F.array_join("good", "\n")).otherwise(F.col("t")).alias("clean_text"),
        F.size("w").cast("long").alias("n_words"),
        chars.cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("full") - F.size("distinct")).cast("long").alias("n_dup_lines"),
        F.expr(f"if(size(w) > 8 and {_MAY_REPEAT}, {_REPEATED}, 0)").cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("good")).cast("long").alias("n_dropped_lines"),
        F.when(F.size("fine") == F.size("full"), 0.0)
        .otherwise(1 - left / F.greatest(chars, F.lit(1)))
        .alias("lost_share"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    out = out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost_share") <= max_lost))
    return out.select(F.col("k").alias(key), *[F.col("c")[n].alias(n) for n in keep], *out.columns[2:])
