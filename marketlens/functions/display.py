"""Display expressions for result cards and detail pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.config import AGE_UNIT, KM_UNIT, PRICE_UNIT
from marketlens.functions.text import has_text, strip_ws


def _not_nan(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def format_price(price: Column) -> Column:
    """One decimal, rounded half-to-even from the stored double, then the unit.

    ``format_number`` rounds the exact binary value half-to-even (as Python's
    ``:.1f`` does); its thousands separators are removed.
    """
    text = F.regexp_replace(F.format_number(price, 1), ",", "")
    return F.when(_not_nan(price), F.concat(text, F.lit(PRICE_UNIT)))


def format_km(km: Column) -> Column:
    """Mileage truncated toward zero, with ',' thousands separators, then ' km'."""
    return F.when(
        _not_nan(km), F.concat(F.format_number(km.cast("long"), 0), F.lit(KM_UNIT))
    )


def description_preview(text: Column, width: int = 80) -> Column:
    """Stripped text cut to ``width`` code points plus '...'; blank or 'nan' gives ''."""
    s = strip_ws(text)
    return (
        F.when(text.isNull() | (s == "") | (F.lower(s) == "nan"), F.lit(""))
        .when(F.length(s) > width, F.concat(F.substring(s, 1, width), F.lit("...")))
        .otherwise(s)
    )


def best_description(norm: Column | None, raw: Column) -> Column:
    """Normalized text if it has a non-blank character, else the raw text, else ''."""
    options = []
    if norm is not None:
        options.append(F.when(has_text(norm), norm))
    options.append(F.when(has_text(raw), raw))
    options.append(F.lit(""))
    return F.coalesce(*options)


def title(brand: Column, model: Column) -> Column:
    """'brand model' with nulls as empty, stripped of surrounding white space."""
    return strip_ws(F.concat(F.coalesce(brand, F.lit("")), F.lit(" "), F.coalesce(model, F.lit(""))))


def age_text(age: Column) -> Column:
    """Age truncated toward zero followed by ' năm'."""
    return F.when(_not_nan(age), F.concat(age.cast("long").cast("string"), F.lit(AGE_UNIT)))


def match_text(similarity: Column) -> Column:
    """A similarity as percent with one decimal: '97.3% tương tự'."""
    return F.concat(F.format_number(similarity * 100, 1), F.lit("% tương tự"))


def integer_text(c: Column) -> Column:
    """A numeric value written as a plain integer string (no decimals)."""
    return c.cast("long").cast("string")
