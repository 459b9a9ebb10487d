"""Validation and repair rules for order line amount, quantity and unit price. Money is in whole currency units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, raise_error, when


def checked_int(value: Column, label: str) -> Column:
    """Cast a 64-bit value to 32 bits, failing the job on overflow regardless of ANSI mode."""
    overflow_error = when(
        value.isNotNull(), raise_error(f"{label} does not fit in 32 bits")
    )
    return coalesce(value.try_cast("int"), overflow_error)


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return `quantity * abs(price)` if both are non-null, otherwise `amount` if positive, otherwise null."""
    expected_amount = checked_int(
        quantity * F.abs(price.cast("bigint")), "Sales amount"
    )
    return coalesce(expected_amount, when(amount > 0, amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return `price` if positive, otherwise `amount / quantity` truncated toward zero."""
    derived_price = call_function("div", amount, when(quantity != 0, quantity))
    return when(price > 0, price).otherwise(checked_int(derived_price, "Unit price"))


def is_inconsistent(amount: Column, quantity: Column, price: Column) -> Column:
    """Return true unless all three values are positive and `amount == quantity * price`. Never returns null."""
    is_valid = (
        (quantity > 0) & (price > 0) & (amount == quantity.cast("bigint") * price)
    )
    return ~coalesce(is_valid, lit(False))
