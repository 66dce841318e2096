"""Numeric Column helpers: rupee prices, price pairs, discounts and rounding.

All helpers return ``Column`` expressions, so they run inside whole-stage
codegen on the executors; nothing here calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pillbox.functions.text import WS_CLASS

# A rupee price as written on the shop's pages: 'Rs.' (case matters), any
# white space, then a run of digits and commas. A run without a digit is a match
# without a price. Decimals after the run are not part of it.
PRICE_PATTERN = rf"Rs\.{WS_CLASS}*([0-9,]+)"


def price_value(run: Column) -> Column:
    """A matched digit-and-comma run as a number, commas removed."""
    return F.regexp_replace(run, ",", "").try_cast("double")


def all_prices(text: Column) -> Column:
    """Every price written in ``text``, left to right, as ARRAY<DOUBLE>."""
    runs = F.regexp_extract_all(text, F.lit(PRICE_PATTERN), 1)
    return F.filter(F.transform(runs, price_value), lambda p: p.isNotNull())


def first_price(text: Column) -> Column:
    """The first price written in ``text``, or NULL."""
    run = F.regexp_extract(text, PRICE_PATTERN, 1)
    # Most texts hold no price; a plain search spares them the pattern.
    return F.when(F.contains(text, F.lit("Rs.")) & (run != ""), price_value(run))


def price_pair(prices: Column, distinct: bool = True) -> tuple[Column, Column]:
    """(current, original) from a price array: lowest is current, highest is
    original when there are two or more (distinct) values, else NULL."""
    values = F.array_distinct(prices) if distinct else prices
    current = F.array_min(values)
    original = F.when(F.size(values) > 1, F.array_max(values))
    return current, original


def raw_discount(current: Column, original: Column) -> Column:
    """(orig - cur) / orig * 100 when both are known and orig > cur, unrounded."""
    return F.when(
        current.isNotNull() & original.isNotNull() & (original > current),
        (original - current) / original * F.lit(100.0),
    )


def saved_discount(current: Column, original: Column) -> Column:
    """Discount as the product upsert stores it: unrounded, NULL when either
    price is zero or missing, or the original is not above the current."""
    return F.when(
        current.isNotNull() & original.isNotNull() & (current != 0) & (original != 0)
        & (original > current),
        (original - current) / original * F.lit(100.0),
    )


def cleaned_discount(current: Column, original: Column) -> Column:
    """Discount as catalogue cleaning recomputes it: rounded to two places,
    halves away from zero, when both prices are positive and orig > cur."""
    return F.when(
        (current > 0) & (original > 0) & (original > current),
        F.round((original - current) * F.lit(100.0) / original, 2),
    )


def round_half_even(x: Column, ndigits: int = 2) -> Column:
    """Round a DOUBLE to ``ndigits`` places, halves to even, judged on the exact
    binary value (so 2.675, stored just below the half, rounds down to 2.67,
    while 3.125, stored exactly, rounds to 3.12).

    ``bround`` judges the shortest decimal form instead; the two only differ
    when that form is an exact half at ``ndigits + 1`` places but the binary
    value is not. Those rows are detected and settled with an exact
    comparison: the product ``x * 10^(ndigits+1)`` is split (Veltkamp) into
    two parts whose products with the scale are exact, so the sign of
    ``x - half`` is computed without rounding error.
    """
    scale = float(10 ** (ndigits + 1))
    dyadic = float(2 ** (ndigits + 1))
    n = F.rint(x * F.lit(scale))
    looks_half = (n / F.lit(scale) == x) & (F.abs(n) % 10 == 5)
    exact_half = F.floor(x * F.lit(dyadic)) == x * F.lit(dyadic)
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    diff = (hi * F.lit(scale) - n) + lo * F.lit(scale)
    settled = F.when(diff > 0, (n + 5) / F.lit(scale)).otherwise((n - 5) / F.lit(scale))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        looks_half & ~exact_half, settled
    ).otherwise(F.bround(x, ndigits))


def extracted_discount(current: Column, original: Column) -> Column:
    """Discount as the extractors report it: raw discount rounded to two
    places, halves to even on the binary value."""
    return round_half_even(raw_discount(current, original), 2)
