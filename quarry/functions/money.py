"""Money arithmetic in exact decimals.

Amounts are stored as doubles holding cents. They are summed as
``DECIMAL(18,2)`` so that totals are exact whatever the order of addition, then
returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def money(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def line_revenue(price="valorunitario", qty="quantidade", discount="desconto") -> Column:
    """``price × quantity − discount amount`` in decimal; null discount gives null."""
    return money(price) * F.col(qty) - money(discount)


def line_gross(price="valorunitario", qty="quantidade") -> Column:
    """``price × quantity`` in decimal."""
    return money(price) * F.col(qty)


def money_sum(expr: Column) -> Column:
    """Exact sum of a decimal or money expression, returned as double."""
    return F.sum(expr).cast("double")


def money_total(col: Column | str) -> Column:
    """Exact sum of a money column stored as double."""
    return F.sum(money(col)).cast("double")
