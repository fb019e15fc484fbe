"""Sketch-based summaries that stay cheap at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_breadth.functions.text import month_key

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def up_pct_quantiles(
    classes: DataFrame, qs: Sequence[float] = DECILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the non-null ``up_pct`` values, one row per ``q``.

    ``percentile_approx`` merges bounded quantile summaries partially per
    task, so no value list is gathered anywhere; each answer is one of the
    values, with a rank error of at most ``n / accuracy``.
    """
    est = classes.agg(F.percentile_approx("up_pct", list(qs), accuracy).alias("v"))
    probs = F.array(*[F.lit(float(q)) for q in qs]).alias("q")
    pairs = est.select(F.explode(F.arrays_zip(probs, F.col("v").alias("up_pct_q"))).alias("p"))
    return pairs.select(F.col("p.q").alias("q"), F.col("p.up_pct_q").alias("up_pct_q"))


def distinct_symbols_per_month(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null symbols per month with a HyperLogLog++ sketch per month.

    The default relative standard deviation of 1% keeps nearly every month
    well inside a 5% error; every month present reports at least 1.
    """
    return rows.groupBy(month_key(F.col("date")).alias("year_month")).agg(
        F.greatest(F.approx_count_distinct("stock_symbol", rsd), F.lit(1)).cast("long").alias("symbol_count")
    )
