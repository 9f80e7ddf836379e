"""Repair and validate sales lines against the rule amount = quantity * unit price.

Both repairs depend on the three original values, so apply them in a single ``select``. All
arithmetic is 64-bit, so the product of two source values cannot overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullifzero, when


def repair_sales(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``quantity * abs(price)``. If that is null, fall back to ``amount`` when positive."""
    derived_amount = quantity * F.abs(price.cast("bigint"))
    return coalesce(derived_amount, when(amount > 0, amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``price`` if positive, otherwise ``amount / quantity`` truncated toward zero."""
    derived_price = call_function("div", amount.cast("bigint"), nullifzero(quantity))
    return when(price > 0, price).otherwise(derived_price)


def is_inconsistent_sale(amount: Column, quantity: Column, price: Column) -> Column:
    """Return true unless all inputs are positive and ``amount == quantity * price``. Never null."""
    is_consistent = (
        (quantity > 0) & (price > 0) & (amount == quantity * price.cast("bigint"))
    )
    return ~coalesce(is_consistent, lit(False))


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(values), lit(0))
