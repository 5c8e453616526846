"""Money columns: integer cents in, exact decimal dollars out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(16, 2)
MONEY_SUM = DecimalType(38, 2)


def cents_to_dollars(col: Column | str) -> Column:
    """Exact cents -> dollars: cast first, then divide, so no cent is lost; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast(DecimalType(18, 0)) / F.lit(100)).cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Sum of money, typed ``decimal(38,2)``; NULLs are skipped and all-NULL gives NULL."""
    return F.sum(col).cast(MONEY_SUM)


def money(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY_SUM)
