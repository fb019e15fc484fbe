"""Readers: raw price lines, typed quote loads and counts saved by earlier runs."""

from market_breadth.sources.price_lines import (
    ingest_price_lines,
    parse_price_lines,
    price_line_rejects,
    read_price_files,
    read_price_lines_table,
    read_price_rows,
    scan_price_files,
)
from market_breadth.sources.quotes import daily_quote_rejects, ingest_daily_quotes, load_typed_quotes
from market_breadth.sources.text_tables import cast_price_columns, read_tsv, split_price_lines

__all__ = [
    "cast_price_columns",
    "read_tsv",
    "split_price_lines",
    "daily_quote_rejects",
    "ingest_daily_quotes",
    "ingest_price_lines",
    "load_typed_quotes",
    "parse_price_lines",
    "price_line_rejects",
    "read_price_files",
    "read_price_lines_table",
    "read_price_rows",
    "scan_price_files",
]
