"""Lazy chains from price rows to the two answers and their variants.

Each answer is one scan, two exchanges (symbol or date, then class or month)
and a partial plus final hash aggregate around each exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_breadth.functions.bands import DAY_BANDS, SYMBOL_BANDS
from market_breadth.functions.text import month_key
from market_breadth.operators.breadth import (
    class_mix,
    class_totals,
    classify,
    daily_classes,
    daily_up_counts,
    flag_rows,
    monthly_class_counts,
    symbol_up_counts,
    up_counts,
)
from market_breadth.sources.price_lines import parse_price_lines
from market_breadth.functions.text import is_hidden_path

ROW_COLUMNS = (
    "exchange",
    "stock_symbol",
    "date",
    "stock_price_open",
    "stock_price_high",
    "stock_price_low",
    "stock_price_close",
    "stock_volume",
    "stock_price_adj_close",
)


def symbol_class_totals(rows: DataFrame) -> DataFrame:
    """Part 1: symbols per class of up-day share (A above 67%, B above 40%, else C)."""
    return class_totals(classify(symbol_up_counts(flag_rows(rows)), SYMBOL_BANDS))


def monthly_class_mix(rows: DataFrame) -> DataFrame:
    """Part 2: per month, the share of its dates in each breadth class (A to D)."""
    return class_mix(monthly_class_counts(daily_classes(daily_up_counts(flag_rows(rows)))))


def exchange_monthly_class_mix(rows: DataFrame) -> DataFrame:
    """Part 2 per exchange: each exchange's dates classed by its own breadth, mixed per month."""
    days = classify(up_counts(flag_rows(rows), ["exchange", "date"]), DAY_BANDS)
    days = days.withColumn("year_month", month_key(F.col("date")))
    keys = ("exchange", "year_month")
    return class_mix(monthly_class_counts(days, keys=keys), keys=keys)


def weekday_class_mix(rows: DataFrame) -> DataFrame:
    """Part 2 by weekday (1 Monday to 7 Sunday) instead of month: the share of each weekday's dates per class."""
    days = classify(daily_up_counts(flag_rows(rows)), DAY_BANDS)
    days = days.withColumn("weekday", F.weekday("date") + 1)
    keys = ("weekday",)
    return class_mix(monthly_class_counts(days, keys=keys), keys=keys)


def daily_breadth(rows: DataFrame) -> DataFrame:
    """Per date: up rows, rows, share of up rows and breadth class."""
    return classify(daily_up_counts(flag_rows(rows)), DAY_BANDS).select(
        "date", "up_count", "total_count", "up_pct", "class_label"
    )


def symbol_classes_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys`` and symbol: up rows, rows, share and symbol class."""
    return classify(up_counts(flag_rows(rows), [*keys, "stock_symbol"]), SYMBOL_BANDS)


def with_year(rows: DataFrame) -> DataFrame:
    return rows.withColumn("year", F.year("date"))


def with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("year_month", month_key(F.col("date")))


def strict_price_rows(lines: DataFrame, year: int) -> DataFrame:
    """Price rows of ``year``, failing the job on any line the compiled jobs could not parse.

    Visible, non-empty, non-header lines must have a real yyyy-MM-dd date, and
    lines dated in ``year`` a numeric (or NaN) open and close; otherwise the
    action raises and nothing is written. Other columns, extra fields and bad
    prices in other years never fail. The check is a filter ahead of the year
    filter, so it sees every line.
    """
    parsed = parse_price_lines(lines.where(~is_hidden_path(F.col("file_name"))))
    parsed = parsed.where(~F.col("header") & (F.col("line") != ""))
    in_year = F.year("date") == F.lit(year)
    bad_price = in_year & (F.col("stock_price_open").isNull() | F.col("stock_price_close").isNull())
    where = F.concat(F.lit(" at "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    check = (
        F.when(F.col("date").isNull(), F.raise_error(F.concat(F.lit("unreadable date"), where)))
        .when(bad_price, F.raise_error(F.concat(F.lit("unreadable open or close"), where)))
        .otherwise(F.lit(True))
    )
    checked = parsed.where(check).where(in_year)
    return checked.select(
        F.col("raw_exchange").alias("exchange"),
        F.col("raw_stock_symbol").alias("stock_symbol"),
        *ROW_COLUMNS[2:],
    )
