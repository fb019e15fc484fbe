"""Up flags, up counts, shares, classes and the monthly class mix.

Both questions share these steps; only the grouping key and the class cuts
differ:

* per symbol: up rows / rows -> class A, B or C -> symbols per class;
* per date: up rows / rows (market breadth) -> class A to D -> per month, the
  share of its dates in each class.

Every aggregate is algebraic (sum, count), so Spark combines partially on the
map side and ships about one row per key per task through the exchange; a
very frequent symbol or a busy date does not skew the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from market_breadth.functions.bands import DAY_BANDS, SYMBOL_BANDS, Bands, band_flags, band_label, share_pct
from market_breadth.functions.flags import price_change, up_flag
from market_breadth.functions.text import month_key


def flag_rows(prices: DataFrame) -> DataFrame:
    """Adds ``price_change`` (close - open) and ``is_up`` (1 up, 0 not up, null when a price is null)."""
    o, c = F.col("stock_price_open"), F.col("stock_price_close")
    return prices.withColumns({"price_change": price_change(o, c), "is_up": up_flag(o, c)})


def up_counts(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Up rows and all rows per key; ``up_count`` is null when every flag of the key is null.

    Repeated rows count every time; rows with a null flag count in the total.
    A null key is a group of its own.
    """
    return flagged.groupBy(*keys).agg(
        F.sum("is_up").cast("long").alias("up_count"),
        F.count(F.lit(1)).alias("total_count"),
    )


def classify(counts: DataFrame, bands: Bands) -> DataFrame:
    """Adds ``up_pct`` (divide, then scale by 100) and ``class_label`` on the exact ratio."""
    up, total = F.col("up_count"), F.col("total_count")
    return counts.withColumns(
        {"up_pct": share_pct(up, total), "class_label": band_label(up, total, bands)}
    )


def class_totals(classes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Members per class (and per ``keys``); an empty class has no row, a null class has one."""
    return classes.groupBy(*keys, "class_label").agg(F.count(F.lit(1)).alias("symbol_count"))


def symbol_up_counts(flagged: DataFrame) -> DataFrame:
    """Up rows and rows per symbol (exact text; a null symbol is one group)."""
    return up_counts(flagged, ["stock_symbol"])


def symbol_classes(symbol_counts: DataFrame, bands: Bands = SYMBOL_BANDS) -> DataFrame:
    """Each symbol's share of up rows and its class."""
    return classify(symbol_counts, bands)


def daily_up_counts(flagged: DataFrame) -> DataFrame:
    """Up rows and rows per date, across all symbols: the market-breadth counts."""
    return up_counts(flagged, ["date"])


def daily_classes(daily_counts: DataFrame, bands: Bands = DAY_BANDS) -> DataFrame:
    """Each date's month, share of up rows and breadth class."""
    classified = classify(daily_counts, bands)
    return classified.select(
        "date", month_key(F.col("date")).alias("year_month"), "up_count", "total_count", "up_pct", "class_label"
    )


def class_flags(classes: DataFrame, labels: Sequence[str] = DAY_BANDS.labels) -> DataFrame:
    """One 0/1 indicator per class (``is_a`` …) and a constant ``one``; a null class has all zeros."""
    flags = band_flags(F.col("class_label"), labels)
    return classes.select(
        "date",
        "year_month",
        *[f.alias("is_" + x.lower()) for f, x in zip(flags, labels)],
        F.lit(1).alias("one"),
    )


def monthly_class_counts(
    classes: DataFrame, labels: Sequence[str] = DAY_BANDS.labels, keys: Sequence[str] = ("year_month",)
) -> DataFrame:
    """Per month (or per ``keys``), dates per class (0 when none) and all dates, classless ones included."""
    return classes.groupBy(*keys).agg(
        *[F.count_if(F.col("class_label") == F.lit(x)).alias("n_" + x.lower()) for x in labels],
        F.count(F.lit(1)).alias("day_count"),
    )


def class_mix(
    month_counts: DataFrame, labels: Sequence[str] = DAY_BANDS.labels, keys: Sequence[str] = ("year_month",)
) -> DataFrame:
    """Each month's (or ``keys``') share of dates per class, as doubles (divide, then scale; 0.0 when none)."""
    return month_counts.select(
        *keys,
        *[share_pct(F.col("n_" + x.lower()), F.col("day_count")).alias("pct_" + x.lower()) for x in labels],
        "day_count",
    )


def up_share_by_classes(flagged: DataFrame) -> DataFrame:
    """How often symbols of each class rose on dates of each breadth class.

    Rows are first counted per symbol and date, and the dates' classes joined to those
    counts. Then each symbol has at most one row per date class, and its own
    class comes from their sums, so a very frequent symbol is never gathered in one task.
    """
    cells = up_counts(flagged, ["stock_symbol", "date"])
    sums = [F.sum("up_count").alias("up_count"), F.sum("total_count").alias("total_count")]
    days = classify(cells.groupBy("date").agg(*sums), DAY_BANDS).select("date", F.col("class_label").alias("day_class"))
    parts = cells.join(days, "date").groupBy("stock_symbol", "day_class").agg(*sums)
    symbol = Window.partitionBy("stock_symbol")
    label = band_label(F.sum("up_count").over(symbol), F.sum("total_count").over(symbol), SYMBOL_BANDS)
    both = parts.withColumn("symbol_class", label).groupBy("symbol_class", "day_class").agg(*sums)
    up, rows = F.col("up_count"), F.col("total_count")
    return both.select("symbol_class", "day_class", up, rows.alias("row_count"), share_pct(up, rows).alias("up_pct"))


def add_daily_counts(saved: DataFrame, new: DataFrame) -> DataFrame:
    """Counts per date of two sets of files together; a missing or null up count adds nothing."""
    both = saved.select("date", "up_count", "total_count").unionByName(new.select("date", "up_count", "total_count"))
    return both.groupBy("date").agg(F.sum("up_count").alias("up_count"), F.sum("total_count").alias("total_count"))
