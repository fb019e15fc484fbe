"""What later deliveries changed in prices that had already arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from market_breadth.operators.breadth import flag_rows
from market_breadth.operators.upsert import KEY, PRECEDENCE


def price_corrections(rows: DataFrame) -> DataFrame:
    """One row per price row whose open or close differs from the row of its key that arrived just before it.

    Rows of a key are ordered as the current-row merge orders them, so the last
    change of a key leads to its current prices. Two nulls are equal, and so are
    two NaNs. ``up_changed`` says whether the day turned from up to not up, or back.
    """
    before = Window.partitionBy(*KEY).orderBy(*PRECEDENCE)
    o, c = F.col("stock_price_open"), F.col("stock_price_close")
    previous = F.lag(F.struct(o.alias("open"), c.alias("close"), "is_up")).over(before)
    changed = ~(F.col("old.open").eqNullSafe(o) & F.col("old.close").eqNullSafe(c))
    return (
        flag_rows(rows).withColumn("old", previous).where(F.col("old").isNotNull() & changed)
        .select(
            *("file_name", "line_no", "arrived_at"), *KEY,
            F.col("old.open").alias("old_open"), F.col("old.close").alias("old_close"),
            o.alias("new_open"), c.alias("new_close"),
            (~F.col("old.is_up").eqNullSafe(F.col("is_up"))).alias("up_changed"),
        )
    )
