"""Sales amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: str = "prod_price", qty: str = "prod_qty") -> Column:
    """Value of one transaction line. Null when the price is null, so that
    ``sum`` skips it and a sum over only null prices stays null."""
    return F.col(price) * F.col(qty)


def revenue(price: str = "prod_price", qty: str = "prod_qty") -> Column:
    """Aggregate revenue of a group of lines."""
    return F.sum(line_amount(price, qty))
