"""Arithmetic on sales measures. Missing values are represented as null throughout the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Check whether the value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < float("inf")


def unit_price(
    amount: Column | str = "sales_amount", units: Column | str = "units_sold"
) -> Column:
    """Return the sales amount per unit sold; null if ``units`` is zero or either input is null."""
    return F.try_divide(amount, units)


def log_demand(demand: Column | str = "demand") -> Column:
    """Return ``ln(1 + demand)`` to reduce the influence of bulk orders; null if demand is null or at most -1."""
    return F.log1p(demand)


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0.0))


def restore_demand(prediction: Column | str, *, clamp: bool = False) -> Column:
    """Convert a log-scale prediction back to units. With ``clamp``, the result is never negative."""
    return F.expm1(clamp_non_negative(prediction) if clamp else prediction)


def round_demand(demand: Column | str) -> Column:
    """Round demand to the nearest integer, with ties to even."""
    return F.rint(demand).try_cast("bigint")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def format_decimal(column: str, decimals: int) -> Column:
    """Format a double column with exactly ``decimals`` decimal places: ties to even, no exponent and no ``-0``.

    Values that overflow 38 digits of precision fall back to Spark's default string format.
    """
    rounded = f"try_cast(bround(`{column}`, {decimals}) AS DECIMAL(38, {decimals}))"
    return F.expr(f"coalesce(string({rounded}), string(`{column}`))")
