"""Load checks: per-file line audit, repeated symbol-dates and per-date coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_file_audit(parsed_lines: DataFrame) -> DataFrame:
    """One row per file: lines by kind, arrival time and the date range of its rows.

    ``parsed_lines`` is :func:`market_breadth.sources.parse_price_lines` over
    every line, hidden files included. Hidden files report their lines and
    headers but no rows or rejects, because no reader takes them. One
    aggregation over the lines, partial per task, then one row per file.
    """
    hidden = F.col("hidden")
    data = ~hidden & ~F.col("header")
    row = data & F.col("date").isNotNull()
    reject = data & ~F.col("blank") & (
        F.col("date").isNull() | F.col("stock_price_open").isNull() | F.col("stock_price_close").isNull()
    )
    return parsed_lines.groupBy("file_name").agg(
        F.bool_or(hidden).alias("hidden"),
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("header")).alias("header_count"),
        F.count_if(F.col("line") == "").alias("blank_count"),
        F.count_if(row).alias("row_count"),
        F.count_if(reject).alias("reject_count"),
        F.min(F.when(row, F.col("date"))).alias("first_date"),
        F.max(F.when(row, F.col("date"))).alias("last_date"),
    )


def repeated_price_keys(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Symbol-dates with two or more rows: how many rows, from how many files, with how many closes.

    ``close_values`` counts distinct closes with null and NaN as one value
    each. Rows are dealt by symbol and date once, into ``partitions`` parts (default: the
    session's shuffle partitions); a number that grows with the table keeps a task's memory
    the same. Each part then counts its different file names and closes as groups of their own.
    """
    keys = ("stock_symbol", "date")
    narrow = rows.select(*keys, "file_name", "stock_price_close")
    dealt = narrow.repartition(partitions, *keys) if partitions else narrow.repartition(*keys)
    file = F.struct(F.lit(True).alias("is_file"), "file_name", F.lit(None).cast("double").alias("close"))
    close = F.struct(F.lit(False).alias("is_file"), F.lit(None).cast("string").alias("file_name"), F.col("stock_price_close").alias("close"))
    values = dealt.select(*keys, F.inline(F.array(file, close))).groupBy(*keys, "is_file", "file_name", "close").agg(F.count(F.lit(1)).alias("n"))
    counted = values.groupBy(*keys).agg(
        F.sum(F.when(F.col("is_file"), F.col("n"))).alias("row_count"),
        F.count_if("is_file").alias("file_count"),
        F.count_if(~F.col("is_file")).alias("close_values"),
    )
    return counted.where(F.col("row_count") >= 2)


def daily_symbol_coverage(rows: DataFrame) -> DataFrame:
    """Per date: distinct non-null symbols (exact text) and all rows, repeats included."""
    return rows.groupBy("date").agg(
        F.count_distinct("stock_symbol").alias("symbol_count"),
        F.count(F.lit(1)).alias("row_count"),
    )
