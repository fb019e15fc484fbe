"""The typed quote load: rows already split and cast with the declared schema.

Such a load turns an unreadable number into null, so any column may be null;
header rows arrive as rows whose symbol or date is the column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_breadth.functions.parse import parse_decimal, parse_iso_date
from market_breadth.functions.text import is_header, is_hidden_path
from market_breadth.schemas import NUMERIC_FIELDS, PRICE_FIELDS
from market_breadth.sources.text_tables import split_price_lines


def load_typed_quotes(lines: DataFrame) -> DataFrame:
    """The typed load of raw price lines: nine declared columns, numbers cast, nothing dropped.

    Each non-empty line of a visible file is split at every comma; exchange,
    symbol and date stay text, and a number field that is empty or neither a
    decimal number nor NaN arrives as null. Header lines and bad dates are kept for :func:`ingest_daily_quotes`
    and :func:`daily_quote_rejects` to sort out.
    """
    visible = lines.where(~is_hidden_path(F.col("file_name"))).select("file_name", "line_no", "line")
    fields = split_price_lines(visible)
    return fields.select(
        *PRICE_FIELDS[:3], *[parse_decimal(F.col(n)).alias(n) for n in NUMERIC_FIELDS]
    )


def _considered(quotes: DataFrame) -> DataFrame:
    return quotes.where(~is_header(F.col("stock_symbol"), F.col("date")))


def ingest_daily_quotes(quotes: DataFrame, year: int | None = None) -> DataFrame:
    """Price rows from a typed load: header rows and rows without a real yyyy-MM-dd date dropped.

    Every other value is kept as given (exact text, nulls and NaN unchanged),
    and repeated rows stay repeated. With ``year``, only rows of that year.
    """
    typed = _considered(quotes).select(
        "exchange",
        "stock_symbol",
        parse_iso_date(F.col("date")).alias("date"),
        *NUMERIC_FIELDS,
    )
    typed = typed.where(F.col("date").isNotNull())
    if year is not None:
        typed = typed.where(F.year("date") == F.lit(year))
    return typed


def daily_quote_rejects(quotes: DataFrame) -> DataFrame:
    """Rows of a typed load that cannot be used (``bad_date``) or are degraded (``bad_price``).

    Header rows are not considered. All nine input columns are carried
    unchanged, so the rows can be traced to their files and reloaded.
    """
    date = parse_iso_date(F.col("date"))
    reason = F.when(date.isNull(), F.lit("bad_date")).when(
        F.col("stock_price_open").isNull() | F.col("stock_price_close").isNull(), F.lit("bad_price")
    )
    return (
        _considered(quotes)
        .select(*PRICE_FIELDS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
