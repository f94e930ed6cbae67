"""A filter of fixed size that lets few rows outside a set of keys into a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import output_path, write_and_reload

_WORDS = 1 << 18


class KeyFilter:
    """A bitmap of hashed keys: 2 MB, however many keys there are.

    It never denies a key of the set. The more keys, the more others pass as
    well, so whatever passes still has to go through a join; the rest is spared
    the exchange.
    """

    def __init__(self, keys: DataFrame):
        """``keys`` has one column. Nulls are not part of the set."""
        spot = self._spot(F.col(keys.columns[0]))
        marks = keys.where(F.col(keys.columns[0]).isNotNull()).select(F.shiftright(spot, 6).alias("word"), (spot % 64).cast("int").alias("bit"))
        marks = marks.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
        every = keys.sparkSession.range(_WORDS).withColumnRenamed("id", "word").join(marks, "word", "left")
        bits = F.transform(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))), lambda w: w["bits"])
        self._bits = write_and_reload(every.agg(bits.alias("bits")), output_path(keys.sparkSession, "key-filter"))

    @staticmethod
    def _spot(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(_WORDS * 64))

    def may_hold(self, key: Column) -> Column:
        """False only for keys outside the set, and for null."""
        spot = self._spot(key)
        word = F.get(self._bits.scalar(), F.shiftright(spot, 6).cast("int"))
        return key.isNotNull() & (F.getbit(word, (spot % 64).cast("int")) == 1)
