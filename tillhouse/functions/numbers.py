"""Monetary arithmetic that stays exact where rounding errors could change an amount or a label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from tillhouse.model import LINE_TOTAL


def line_total(quantity: str = "qtde", price: str = "valor_unitario") -> Column:
    """Multiply quantity by unit price."""
    return expr(f"CAST({quantity} * {price} AS {LINE_TOTAL})")


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero or null."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def amount_per_unit(total: str = "vl_total", quantity: str = "qtde") -> Column:
    """Return the amount paid per unit, or null if the quantity is zero or null.

    Whole cents are divided in a single step, so 59.97 for three units gives exactly the same value as
    19.99 for one, and both fall on the same side of any threshold.
    """
    return expr(
        f"try_divide(rint(double({total}) * 100), double({quantity}) * 100) + 0D"
    )


def rounded_quotient(numerator: str, count: str) -> Column:
    """Divide a number with at most two decimal places by a count, rounding half-to-even to two places.

    Spark's decimal division already rounds once, which can turn a near tie into an exact tie. Using the
    remainder avoids this double rounding. The result is null if the count is zero.
    """
    cents = f"CAST(({numerator}) * 100 AS decimal(38,0))"
    divisor = f"nullif({count}, 0)"
    remainder = f"pmod({cents}, {divisor})"
    floor = f"CAST(({cents} - {remainder}) / {divisor} AS decimal(32,0))"
    round_up = f"CASE WHEN 2 * {remainder} > {divisor} THEN 1 WHEN 2 * {remainder} = {divisor} THEN int(pmod({floor}, 2)) ELSE 0 END"
    return expr(f"CAST(({floor} + {round_up}) * 0.01 AS decimal(38,2))")


def percentage(count: str, total: str) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half-to-even to two places; 0 if ``total`` is 0."""
    return coalesce(rounded_quotient(f"{count} * 100", total), lit(0)).cast(
        "decimal(5,2)"
    )


def sum_or_zero(column: str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return expr(f"coalesce(sum({column}), 0)")
