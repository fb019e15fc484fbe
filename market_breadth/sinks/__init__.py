"""Writers: headerless tab-separated counts, printed tuples, ordered reports and tables."""

from market_breadth.sinks.text import (
    class_totals_lines,
    daily_count_lines,
    month_count_lines,
    month_mix_lines,
    month_mix_tuple_lines,
    ordered_report,
    price_file_lines,
    symbol_count_lines,
    write_lines,
    write_table,
    write_tsv,
    write_tuple_text,
)

__all__ = [
    "class_totals_lines",
    "daily_count_lines",
    "month_count_lines",
    "month_mix_lines",
    "month_mix_tuple_lines",
    "ordered_report",
    "price_file_lines",
    "symbol_count_lines",
    "write_lines",
    "write_table",
    "write_tsv",
    "write_tuple_text",
]
