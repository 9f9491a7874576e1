"""Column expressions for trade side and signed quantity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

SALE = "venda"


def is_sale() -> Column:
    """Return whether the side is exactly `SALE`. Any other value, including null, is a purchase."""
    return col("tipo_negociacao").eqNullSafe(SALE)


def signed_quantity() -> Column:
    """Return the quantity, negated for sales. Uses bigint as negating the minimum int overflows."""
    quantity = col("quantidade").cast("bigint")
    return when(is_sale(), -quantity).otherwise(quantity)
