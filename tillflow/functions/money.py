"""Money arithmetic the way the tills do it, and exact cent sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money type for sums: cents fit in 18 digits at any realistic scale.
CENTS = "decimal(18,2)"


def to_fixed(x: Column, digits: int = 2) -> Column:
    """Round half away from zero after scaling in binary floating point.

    ``trunc(x * 10^digits + 0.5 * sign(x)) / 10^digits``, every step in IEEE
    double. Unlike ``F.round`` this takes 1.005 to 1.0, as the tills do. Values
    too large for a 64-bit integer give NULL.
    """
    scale = float(10**digits)
    scaled = x * F.lit(scale) + F.lit(0.5) * F.signum(x)
    return scaled.try_cast("bigint").cast("double") / F.lit(scale)


def line_amount(price: Column, quantity: Column) -> Column:
    """price x quantity in double; NULL if either is NULL."""
    return price * quantity.cast("double")


def items_nett(items: Column) -> Column:
    """Sum of price x quantity over an item array, added in item order in double.

    A line with a NULL price or quantity adds 0; NULL or empty arrays give 0.
    """
    summed = F.aggregate(
        items,
        F.lit(0.0),
        lambda acc, it: acc + F.coalesce(line_amount(it["price"], it["quantity"]), F.lit(0.0)),
    )
    return F.coalesce(summed, F.lit(0.0))


def price_lines(items: Column, vat_rate: float = 0.14) -> tuple[Column, Column, Column]:
    """nett, VAT and total of an item array, each rounded with :func:`to_fixed`."""
    nett = to_fixed(items_nett(items))
    vat = to_fixed(nett * F.lit(float(vat_rate)))
    total = to_fixed(nett + vat)
    return nett, vat, total


def cents(x: Column) -> Column:
    """A money amount as exact decimal cents."""
    return x.cast(CENTS)


def exact_sum(x: Column) -> Column:
    """Sum of money amounts, exact in cents, returned as double."""
    return F.sum(cents(x)).cast("double")
