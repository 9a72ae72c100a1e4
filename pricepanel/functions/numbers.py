"""Exact means and number parsing.

A plain ``avg`` over doubles depends on summation order, which differs
between runs and partitionings. The change flag of the inflation mart
compares monthly means with ``!=``, so summation noise would invent price
changes. Means of prices are therefore taken over prices rounded to
millionths and summed as integers: the sum is exact and the mean is one
correctly rounded division, identical on every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000.0
# Millionths of prices below this add up within 64 bits, hundreds of millions of them.
LONG_LIMIT = 1e4
# Millionths of prices below this add up within 38 digits, a hundred million of them.
EXACT_LIMIT = 1e24

# A number as printed in a report, between blanks: optional sign, digits with optional
# ',' thousands separators, optional fraction.
PRICE_TEXT = r"^[\s\u00a0]*([+-]?(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]*)?)[\s\u00a0]*\z"


def micros(price: Column | str) -> Column:
    """The price rounded to millionths, as a long."""
    p = F.col(price) if isinstance(price, str) else price
    return F.floor(p * F.lit(MICRO) + F.lit(0.5))


def exact_mean(price: Column | str) -> Column:
    """Aggregate: mean of the non-NULL staged prices, each rounded to millionths.

    NULL when every price is NULL. Works with partial (map-side) aggregation
    because it is a ratio of a sum and a count. The 64-bit sum suits prices
    within the staged range; see :func:`exact_mean_unbounded` for others.
    """
    p = F.col(price) if isinstance(price, str) else price
    return mean_of(F.sum(micros(p)), F.count(p))


def mean_of(total: Column, n: Column) -> Column:
    """The mean of ``n`` prices whose millionths add up to ``total``."""
    return F.when(n > 0, total.cast("double") / (n.cast("double") * F.lit(MICRO)))


def exact_mean_unbounded(price: Column | str) -> Column:
    """:func:`exact_mean` for prices as printed, however large.

    Usual prices are summed as longs, larger ones with 38 digits. Where a price is
    too large for that, as a garbled cell may be, the mean is the ordinary one of doubles.
    """
    p = F.col(price) if isinstance(price, str) else price
    usual = F.abs(p) < LONG_LIMIT
    total = F.sum(F.when(usual, F.when(p < 0, -micros(-p)).otherwise(micros(p))))
    large = F.try_sum(F.when(~usual, F.round(p * F.lit(MICRO)).try_cast("decimal(38,0)")))
    both = F.try_add(large, F.coalesce(total, F.lit(0)).cast("decimal(38,0)"))
    most = F.max(F.abs(p))
    return (
        F.when(most < LONG_LIMIT, mean_of(total, F.count(p)))
        .when(most < EXACT_LIMIT, mean_of(both, F.count(p)))
        .otherwise(F.avg(p))
    )


def parse_price(text: Column | str) -> Column:
    """Read report cell text as a double; anything else becomes NULL.

    ``1,020.50`` reads as 1020.5; ``ND``, ``NaN``, ``inf`` and ``12d`` are NULL.
    """
    number = F.regexp_extract(F.col(text) if isinstance(text, str) else text, PRICE_TEXT, 1)
    return F.replace(number, F.lit(","), F.lit("")).try_cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` when ``den`` is positive, else NULL."""
    return F.when(den.isNotNull() & (den > 0), num / den)
