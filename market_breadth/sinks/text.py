"""Rendering results as text lines and writing them.

Every writer refuses an existing folder (Spark's ``errorifexists`` mode, as
Hadoop output formats do), so a rerun never mixes old and new files. Spark's
commit protocol publishes files only when the job succeeds and then writes a
``_SUCCESS`` marker, which resuming jobs look for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_breadth.functions.formats import plain_double_text, tsv_line, tuple_line
from market_breadth.schemas import NUMERIC_FIELDS
from market_breadth.sources.saved_counts import MONTH_COUNT_COLUMNS

MIX_COLUMNS = ("pct_a", "pct_b", "pct_c", "pct_d")


def symbol_count_lines(counts: DataFrame) -> DataFrame:
    """``stock_symbol<TAB>up_count<TAB>total_count``; a null is empty text."""
    return counts.select(tsv_line(F.col("stock_symbol"), F.col("up_count"), F.col("total_count")).alias("line"))


def daily_count_lines(counts: DataFrame) -> DataFrame:
    """``yyyy-MM-dd<TAB>up_count<TAB>total_count``; a null is empty text."""
    day = F.date_format("date", "yyyy-MM-dd")
    return counts.select(tsv_line(day, F.col("up_count"), F.col("total_count")).alias("line"))


def month_count_lines(counts: DataFrame) -> DataFrame:
    """``yyyy-MM<TAB>n_a<TAB>n_b<TAB>n_c<TAB>n_d<TAB>day_count``."""
    return counts.select(tsv_line(F.col("year_month"), *[F.col(c) for c in MONTH_COUNT_COLUMNS]).alias("line"))


def class_totals_lines(totals: DataFrame) -> DataFrame:
    """``class_label<TAB>symbol_count``; a null class is empty text."""
    return totals.select(tsv_line(F.col("class_label"), F.col("symbol_count")).alias("line"))


def month_mix_lines(mix: DataFrame) -> DataFrame:
    """``yyyy-MM<TAB>pct_a<TAB>pct_b<TAB>pct_c<TAB>pct_d<TAB>day_count``, shares in shortest plain form."""
    shares = [plain_double_text(F.col(c)) for c in MIX_COLUMNS]
    return mix.select(tsv_line(F.col("year_month"), *shares, F.col("day_count")).alias("line"))


def month_mix_tuple_lines(mix: DataFrame) -> DataFrame:
    """``(yyyy-MM,pct_a,pct_b,pct_c,pct_d,day_count)``: the printed tuple form of the monthly mix."""
    shares = [plain_double_text(F.col(c)) for c in MIX_COLUMNS]
    return mix.select(tuple_line(F.col("year_month"), *shares, F.col("day_count")).alias("line"))


def price_file_lines(prices: DataFrame) -> DataFrame:
    """Price rows as lines of a raw price file: nine fields joined by commas, without quoting or a header.

    A null text is empty. A null number is the word null, since some readers drop empty fields at a line's end. Rows without an open or
    a close are left out, as no strict reader takes them.
    """
    numbers = [F.coalesce(plain_double_text(F.col(c)), F.lit("null")) for c in NUMERIC_FIELDS]
    texts = [F.coalesce(c, F.lit("")) for c in (F.col("exchange"), F.col("stock_symbol"), F.date_format("date", "yyyy-MM-dd"))]
    complete = prices.where(F.col("stock_price_open").isNotNull() & F.col("stock_price_close").isNotNull())
    return complete.select(F.concat_ws(",", *texts, *numbers).alias("line"))


def _rendered(df: DataFrame) -> list:
    """Every column as text: doubles in shortest plain form, dates as yyyy-MM-dd, others as cast."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        out.append(plain_double_text(c) if f.dataType.typeName() in ("double", "float") else c)
    return out


def ordered_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A report gathered into one partition in ascending key order, ready for a single-file sink.

    For small results only (class totals, monthly mixes): every row passes
    through one task.
    """
    return report.repartition(1).sortWithinPartitions(*keys)


def write_tsv(df: DataFrame, path: str, order_by: Sequence[str] | None = None) -> None:
    """Write any DataFrame as headerless tab-separated text, columns in order, nulls as empty text."""
    lines = df.select(tsv_line(*_rendered(df)).alias("line"), *[F.col(k) for k in (order_by or ())])
    write_lines(lines, path, order_by)


def write_tuple_text(df: DataFrame, path: str, order_by: Sequence[str] | None = None) -> None:
    """Write any DataFrame as ``(v1,v2,…)`` lines, nulls as empty text."""
    lines = df.select(tuple_line(*_rendered(df)).alias("line"), *[F.col(k) for k in (order_by or ())])
    write_lines(lines, path, order_by)


def write_lines(lines: DataFrame, path: str, order_by: Sequence[str] | None = None) -> None:
    """Write a one-column ``line`` DataFrame as text files under a new folder.

    With ``order_by``, the lines go to a single file in ascending order of
    those columns (which ``lines`` must carry next to ``line``). Use that only
    for reports: it moves every line through one task.
    """
    if order_by:
        lines = ordered_report(lines, order_by)
    lines.select("line").write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as a Parquet table under a new folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
