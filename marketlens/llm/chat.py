"""Training dialogues from the point of view of each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = "system"


def _clean(text: Column) -> Column:
    """Break up control marks that a speaker's own words may hold."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(
    turns: DataFrame,
    dialogue: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each dialogue once per participant, with that speaker as assistant.

    The chosen participant's turns are marked ``<|assistant|>``, everyone
    else's ``<|user name=...|>``, and the speaker ``system`` stays
    ``<|system|>`` and never takes the assistant's place. ``trained`` lists the
    code-point ranges (end exclusive) of the assistant's words, which alone
    should count in training. Turns are dealt to parts by their number,
    ``turns_per_part`` numbers each, so that no dialogue has to fit in one task
    or one training example.

    Returns ``dialogue``, ``participant``, ``part`` (from 0), ``n_turns``,
    ``rendered`` and ``trained``. A part without a turn of its participant has
    an empty mask. Exact copies of a turn count once; turns that share a number
    follow each other by speaker and text; turns without a number come first.
    A null text is an empty turn, a null or blank speaker is ``unknown``, and
    turns without a dialogue id form no dialogue. Other columns are ignored.
    """
    said = (
        turns.where(turns[dialogue].isNotNull())
        .select(
            turns[dialogue].alias("d"),
            turns[turn].cast("long").alias("n"),
            F.coalesce(F.nullif(F.trim(turns[speaker]), F.lit("")), F.lit("unknown")).alias("who"),
            _clean(F.coalesce(turns[text], F.lit(""))).alias("t"),
        )
        .distinct()
        .withColumn("part", F.floor(F.coalesce("n", F.lit(0)) / turns_per_part))
    )
    people = said.where(F.col("who") != CONTEXT).select("d", F.col("who").alias("participant")).distinct()
    parts = said.groupBy("d", "part").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("n", F.lit(-(2**62))).alias("n"), "who", "t"))).alias("turns"))

    def mark(x: Column) -> Column:
        return (
            F.when(x["who"] == F.col("participant"), "<|assistant|>\n")
            .when(x["who"] == CONTEXT, "<|system|>\n")
            .otherwise(F.concat(F.lit("<|user name="), _clean(x["who"]), F.lit("|>\n")))
        )

    def mask(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(mark(x))
        end = start + F.length(x["t"])
        own = (x["who"] == F.col("participant")) & (F.length(x["t"]) > 0)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            (end + len("<|end|>\n")).alias("at"),
            F.when(own, F.concat(a["spans"], F.array(span))).otherwise(a["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return parts.join(people, "d").select(
        F.col("d").alias(dialogue),
        "participant",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda x: F.concat(mark(x), x["t"], F.lit("<|end|>\n"))), "").alias("rendered"),
        F.aggregate("turns", nothing, mask, lambda a: a["spans"]).alias("trained"),
    )
