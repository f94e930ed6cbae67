"""Search-page and export filters, expressed as one Column predicate each.

A list criterion is unset when the list is empty or contains the "all"
sentinel; a range is unset when both bounds are None.  Unset criteria add no
predicate at all, so Catalyst pushes only real filters to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import ALL_SENTINEL
from marketlens.functions.display import integer_text


def list_is_set(values: Sequence[str] | None) -> bool:
    return bool(values) and ALL_SENTINEL not in values


def values_predicate(c: Column, values: Sequence[str] | None) -> Column | None:
    """Exact, case-sensitive membership; None when the criterion is unset."""
    if not list_is_set(values):
        return None
    return c.isin(sorted(set(values)))


def range_predicate(c: Column, lo: float | None, hi: float | None) -> Column | None:
    """Closed range; a null or NaN value fails; None when both bounds are unset."""
    if lo is None and hi is None:
        return None
    parts = [c.isNotNull(), ~F.isnan(c)]
    if lo is not None:
        parts.append(c >= F.lit(float(lo)))
    if hi is not None:
        parts.append(c <= F.lit(float(hi)))
    return reduce(lambda a, b: a & b, parts)


def apply_predicates(df: DataFrame, preds: Sequence[Column | None]) -> DataFrame:
    real = [p for p in preds if p is not None]
    if not real:
        return df
    return df.where(reduce(lambda a, b: a & b, real))


def filter_values(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values``; no-op if unset or absent."""
    if column not in df.columns:
        return df
    return apply_predicates(df, [values_predicate(F.col(column), values)])


def filter_engine_capacity(df: DataFrame, values: Sequence[str] | None,
                           column: str = "engine_capacity_num") -> DataFrame:
    """Keep rows whose capacity written as integer text is in ``values``."""
    if column not in df.columns:
        return df
    return apply_predicates(df, [values_predicate(integer_text(F.col(column)), values)])


def filter_range(df: DataFrame, column: str, lo: float | None, hi: float | None) -> DataFrame:
    """Keep rows with ``lo <= column <= hi``; nulls and NaN fail a set range."""
    return apply_predicates(df, [range_predicate(F.col(column), lo, hi)])


@dataclass(frozen=True)
class ListingFilters:
    """The eight search-page criteria."""

    brands: Sequence[str] = ()
    models: Sequence[str] = ()
    vehicle_types: Sequence[str] = ()
    capacities: Sequence[str] = ()
    locations: Sequence[str] = ()
    price: tuple[float | None, float | None] | None = None
    km: tuple[float | None, float | None] | None = None
    age: tuple[float | None, float | None] | None = None

    def predicates(self, df: DataFrame) -> list[Column | None]:
        cols = set(df.columns)
        preds: list[Column | None] = [
            values_predicate(F.col("brand"), self.brands),
            values_predicate(F.col("model"), self.models),
            values_predicate(F.col("location"), self.locations),
        ]
        if "vehicle_type_display" in cols:
            preds.append(values_predicate(F.col("vehicle_type_display"), self.vehicle_types))
        if "engine_capacity_num" in cols:
            preds.append(values_predicate(integer_text(F.col("engine_capacity_num")), self.capacities))
        return preds + self.ranges()

    def ranges(self) -> list[Column | None]:
        """The criteria on price, distance and age alone."""
        measures = (("price", self.price), ("km_driven", self.km), ("age", self.age))
        return [range_predicate(F.col(name), *bounds) for name, bounds in measures if bounds is not None]

    def apply(self, df: DataFrame) -> DataFrame:
        return apply_predicates(df, self.predicates(df))


def filter_listings(df: DataFrame, filters: ListingFilters) -> DataFrame:
    """AND of every set criterion of ``filters``, as one pushed-down ``where``."""
    return filters.apply(df)


def array_filter_predicate(values: Column, c: Column) -> Column:
    """Per-row list criterion held in an ``array<string>`` column (e.g. a search log).

    Null, empty or containing the "all" sentinel means no filter; otherwise the
    value must be in the array, and a null value fails.
    """
    unset = values.isNull() | (F.size(values) == 0) | F.array_contains(values, ALL_SENTINEL)
    return unset | F.coalesce(F.array_contains(values, c), F.lit(False))


def bound_predicate(c: Column, lo: Column | None, hi: Column | None) -> Column:
    """Per-row closed bounds held in columns; a null bound is unset."""
    ok_value = c.isNotNull() & ~F.isnan(c)
    pred = F.lit(True)
    if lo is not None:
        lo_set = lo.isNotNull() & ~F.isnan(lo)
        pred = pred & (~lo_set | (ok_value & (c >= lo)))
    if hi is not None:
        hi_set = hi.isNotNull() & ~F.isnan(hi)
        pred = pred & (~hi_set | (ok_value & (c <= hi)))
    return F.coalesce(pred, F.lit(False))


def filter_by_segment_label(df: DataFrame, labels: DataFrame, brands: Sequence[str] | None,
                            segment_names: Sequence[str] | None) -> DataFrame:
    """Export selection: brand in ``brands`` and cluster among the ids whose name was chosen.

    The chosen ids are a semi-join against the labels table, which is one row
    per segment.
    """
    out = filter_values(df, "brand", brands)
    if list_is_set(segment_names):
        chosen = labels.where(F.col("cluster_name").isin(sorted(set(segment_names)))).select("cluster")
        out = out.join(F.broadcast(chosen), "cluster", "left_semi")
    return out
