"""Column expressions shared by the sources, operators and sinks.

Each function takes and returns :class:`pyspark.sql.Column` objects, so they
compile into whole-stage generated code and never leave the JVM.
"""

from market_breadth.functions.bands import (
    DAY_BANDS,
    SYMBOL_BANDS,
    Bands,
    band_flags,
    band_label,
    share_pct,
)
from market_breadth.functions.flags import price_change, up_flag
from market_breadth.functions.formats import plain_double_text, tsv_line, tuple_line
from market_breadth.functions.parse import parse_count, parse_decimal, parse_iso_date
from market_breadth.functions.text import (
    field,
    is_blank,
    is_header,
    is_hidden_path,
    month_key,
    split_fields,
)

__all__ = [
    "Bands",
    "DAY_BANDS",
    "SYMBOL_BANDS",
    "band_flags",
    "band_label",
    "field",
    "is_blank",
    "is_header",
    "is_hidden_path",
    "month_key",
    "parse_count",
    "parse_decimal",
    "parse_iso_date",
    "plain_double_text",
    "price_change",
    "share_pct",
    "split_fields",
    "tsv_line",
    "tuple_line",
    "up_flag",
]
