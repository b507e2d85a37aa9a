"""Money as whole cents.

Amounts carry at most two decimals.  Summing doubles depends on the order
in which partitions are combined, which can move a total across a
threshold such as "over 5000"; summing whole cents as BIGINT is exact and
order-independent.  Alert amounts are DECIMAL(18,2) and alert texts print
money rounded to cents with one trailing zero dropped (``5000.5``,
``100000.0``), never in exponent form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """Whole cents of a money amount (BIGINT); null stays null."""
    return F.round(amount * F.lit(100)).cast("bigint")


def sum_cents(amount: Column) -> Column:
    """Exact total of an amount column in whole cents, as DECIMAL(30,0).

    A BIGINT total would overflow past about 9.2e18 cents, which a busy
    sender's or a whole type's total can reach on very large tables; the
    decimal accumulator stays exact far beyond that.
    """
    return F.sum(cents(amount).cast("decimal(20,0)"))


def from_cents(c: Column) -> Column:
    """Cents back to a DOUBLE amount."""
    return c.cast("double") / F.lit(100.0)


def cents_to_decimal(c: Column) -> Column:
    """Cents as an exact DECIMAL(18,2)."""
    return (c.cast("decimal(38,0)") / F.lit(100)).cast("decimal(18,2)")


def money_decimal(amount: Column) -> Column:
    """A DOUBLE amount rounded half away from zero to cents, as DECIMAL(18,2)."""
    return cents_to_decimal(cents(amount))


def money_text_from_cents(c: Column) -> Column:
    """Alert text for an amount in cents: two decimals, one trailing zero dropped."""
    return F.regexp_replace(cents_to_decimal(c).cast("string"), "0$", "")


def money_text(amount: Column) -> Column:
    """Alert text for a DOUBLE amount, rounded to cents first."""
    return money_text_from_cents(cents(amount))


def round_half_away(x: Column, places: int) -> Column:
    """Round a DOUBLE to ``places`` decimals, halves away from zero.

    Scales to a whole number first, so the result depends only on the
    binary value and agrees with other SQL engines' ``round``.
    """
    factor = float(10**places)
    return F.round(x * F.lit(factor)) / F.lit(factor)
