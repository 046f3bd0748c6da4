"""Exact line revenue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Narrow exact types: the double inputs become decimals before any product, so
# the result is exact and rounds half away from zero like a ledger would.
PRICE_TYPE = "decimal(16,6)"
QUANTITY_TYPE = "decimal(11,0)"
DISCOUNT_TYPE = "decimal(8,6)"
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def line_amount(price: Column | str, quantity: Column | str, discount: Column | str) -> Column:
    """round(price x quantity x (1 - discount), 2) in exact decimals.

    Null if any input is null or too large for its type, so one mistyped value
    does not stop a job.
    """
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    d = F.col(discount) if isinstance(discount, str) else discount
    exact = p.try_cast(PRICE_TYPE) * q.try_cast(QUANTITY_TYPE) * (F.lit(1) - d.try_cast(DISCOUNT_TYPE))
    return F.round(exact, 2).try_cast(AMOUNT_TYPE)


def total(col: Column | str) -> Column:
    """Sum of amounts as ``decimal(28,2)``; nulls skipped, null if all are null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(TOTAL_TYPE)
