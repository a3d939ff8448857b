"""Shipment metrics: unit price and weight in pounds.

Both are plain column expressions, so they run inside whole-stage codegen; the
SQL functions registered by :func:`register_functions` are SQL-bodied and put
no Python worker in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Kilograms in one international pound.
KILOGRAMS_PER_POUND = 0.45359237


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_per_unit(value, quantity, on_zero: str = "error") -> Column:
    """Value per manifest unit, unrounded.

    NULL when either side is NULL. A zero quantity under a present value fails
    the job (``on_zero="error"``) or gives NULL (``on_zero="null"``).
    """
    v, q = _as_column(value), _as_column(quantity)
    zero = v.isNotNull() & (q == 0)
    if on_zero == "null":
        return F.when(~zero, v / q)
    return F.when(zero, F.raise_error(F.lit("manifest quantity is zero"))).otherwise(v / q)


def kg_to_pounds(weight) -> Column:
    """Kilograms to pounds, unrounded; NULL stays NULL."""
    return _as_column(weight) / F.lit(KILOGRAMS_PER_POUND)


PRICE_PER_MANIFEST_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION price_per_manifest(value DOUBLE, quantity DOUBLE)
RETURNS DOUBLE
RETURN CASE
  WHEN value IS NOT NULL AND quantity = 0 THEN raise_error('manifest quantity is zero')
  ELSE value / quantity
END
"""

KG_TO_POUNDS_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION kg_to_pounds(weight DOUBLE)
RETURNS DOUBLE
RETURN weight / {KILOGRAMS_PER_POUND}
"""


def register_functions(spark: SparkSession) -> None:
    """Make ``price_per_manifest(value, quantity)`` and ``kg_to_pounds(weight)``
    callable by name from SQL in this session."""
    spark.sql(PRICE_PER_MANIFEST_FUNCTION)
    spark.sql(KG_TO_POUNDS_FUNCTION)
