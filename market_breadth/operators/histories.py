"""Each symbol's prices over time: versions, streaks, highs and lows, gaps, and the advance-decline line.

A symbol is a pair of exchange and stock_symbol here. Current prices have one row per symbol and date, so a
symbol's history is at most as long as the calendar, however often its files are delivered.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_breadth.operators.upsert import KEY, PRECEDENCE, VALUES

SYMBOL = ("exchange", "stock_symbol")


def price_versions(rows: DataFrame) -> DataFrame:
    """Every state of the price table: per key one row for each arrival, known from then until the next arrival.

    ``rows`` are price rows with file_name, line_no and arrived_at. Of rows that arrived together the one with
    the greatest file name, then line number counts. A later arrival starts a new version even if its prices are equal.
    A key's rows are sorted once: the last row of each arrival is its version, and the row after that one ends it.
    """
    order = Window.partitionBy(*KEY).orderBy(*PRECEDENCE, *VALUES)
    following = F.lead(F.struct("arrived_at")).over(order)
    last_of_arrival = ~F.col("next").eqNullSafe(F.struct("arrived_at"))
    return rows.withColumn("next", following).where(last_of_arrival).select(
        *KEY, F.col("arrived_at").alias("known_from"), F.col("next.arrived_at").alias("known_until"),
        *VALUES, "file_name", "line_no",
    )


def prices_known_at(versions: DataFrame, time: datetime.datetime | Column) -> DataFrame:
    """The price table as it stood at ``time``, from its :func:`price_versions`."""
    at = time if isinstance(time, Column) else F.lit(time)
    return versions.where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at)))


def longest_up_streaks(flagged: DataFrame) -> DataFrame:
    """Each symbol's longest unbroken run of up days: up_days, first_date and last_date; of equally long ones the earliest.

    ``flagged`` holds current prices with ``is_up``, of which only that flag is read. A row that is not up, or of which
    that is unknown, ends a run; a date without a row does not.
    """
    order = Window.partitionBy(*SYMBOL).orderBy("date", "up")
    up = F.coalesce(F.col("is_up") == 1, F.lit(False))
    days = flagged.select(*SYMBOL, "date", up.alias("up")).select(
        "*", F.row_number().over(order).cast("long").alias("number"), F.lag("up", 1, False).over(order).alias("up_before")
    )
    first = F.when(F.col("up") & ~F.col("up_before"), F.struct("date", "number"))
    runs = days.withColumn("first", F.max(first).over(order)).withColumn("length", F.col("number") - F.col("first.number") + 1)
    # The least of these is the longest run, then the earliest; a row that is not up stands for no run.
    run = F.when(F.col("up"), F.struct((-F.col("length")).alias("order"), F.col("first.date").alias("first"), F.col("date").alias("last")))
    best = runs.groupBy(*SYMBOL).agg(F.min(run).alias("best"))
    return best.select(
        *SYMBOL, F.coalesce(-F.col("best.order"), F.lit(0)).alias("up_days"),
        F.col("best.first").alias("first_date"), F.col("best.last").alias("last_date"),
    )


def _with_close(prices: DataFrame) -> DataFrame:
    """Rows with a readable adjusted close, in which splits leave no jump."""
    close = F.col("stock_price_adj_close")
    return prices.where(close.isNotNull() & ~F.isnan(close)).select(*SYMBOL, "date", close.alias("close"))


def yearly_highs_and_lows(prices: DataFrame) -> DataFrame:
    """Per date, how many symbols close above every close of their past year (1 to 365 days earlier), or below every one.

    ``prices`` are current prices. symbol_count are the symbols with a row on the date and one in their past year.
    """
    year = Window.partitionBy(*SYMBOL).orderBy(F.unix_date("date")).rangeBetween(-365, -1)
    compared = _with_close(prices).select("date", "close", F.max("close").over(year).alias("high"), F.min("close").over(year).alias("low"))
    return compared.groupBy("date").agg(
        F.count_if(F.col("close") > F.col("high")).alias("new_highs"),
        F.count_if(F.col("close") < F.col("low")).alias("new_lows"),
        F.count("high").alias("symbol_count"),
    )


def advance_decline_line(prices: DataFrame) -> DataFrame:
    """Per date, the symbols that closed above, below or at their previous close, and the running balance ad_line.

    ``prices`` are current prices. A symbol's first row counts in none of them. The balance is summed over one row per date.
    """
    before = F.lag("close").over(Window.partitionBy(*SYMBOL).orderBy("date"))
    days = _with_close(prices).select("date", "close", before.alias("before")).groupBy("date").agg(
        F.count_if(F.col("close") > F.col("before")).alias("advances"),
        F.count_if(F.col("close") < F.col("before")).alias("declines"),
        F.count_if(F.col("close") == F.col("before")).alias("unchanged"),
    )
    return days.withColumn("ad_line", F.sum(F.col("advances") - F.col("declines")).over(Window.orderBy("date")))


def missing_price_days(rows: DataFrame) -> DataFrame:
    """Per symbol, the stretches of its exchange's trading dates without a row, between its first and its last date.

    A trading date is one on which any symbol of the exchange has a row. Rows without an exchange or a symbol are left out.
    """
    days = rows.where(F.col("exchange").isNotNull() & F.col("stock_symbol").isNotNull()).select(*SYMBOL, "date").distinct()
    order = Window.partitionBy("exchange").orderBy("date")
    calendar = days.select("exchange", "date").distinct().select(
        "exchange", "date", F.row_number().over(order).cast("long").alias("number"),
        F.lag("date").over(order).alias("day_before"), F.lead("date").over(order).alias("day_after"),
    )
    following = F.lead(F.struct("number", "day_before")).over(Window.partitionBy(*SYMBOL).orderBy("date"))
    return (
        days.join(calendar, ["exchange", "date"]).withColumn("next", following)
        .where(F.col("next.number") > F.col("number") + 1)
        .select(
            *SYMBOL, F.col("day_after").alias("first_missing"), F.col("next.day_before").alias("last_missing"),
            (F.col("next.number") - F.col("number") - 1).alias("missing_days"),
        )
    )
