"""Per-row price change and up flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_change(open_: Column, close: Column) -> Column:
    """Unadjusted close minus open; NaN when either is NaN, null when either is null."""
    return close - open_


def up_flag(open_: Column, close: Column) -> Column:
    """1 when the close is strictly above the open, 0 otherwise, null when a price is null.

    Spark orders NaN above every number, so ``NaN > 0`` is true; ``nanvl``
    turns a NaN change into 0 first so that a NaN price is not up, as in IEEE
    arithmetic. Flat rows are not up and still count in the total.
    """
    change = price_change(open_, close)
    return (F.nanvl(change, F.lit(0.0)) > F.lit(0.0)).cast("int")
