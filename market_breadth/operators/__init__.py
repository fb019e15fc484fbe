"""DataFrame operators: flags, counts, classes, mixes, merges and quality reports."""

from market_breadth.operators.approx import distinct_symbols_per_month, up_pct_quantiles
from market_breadth.operators.breadth import (
    add_daily_counts,
    class_flags,
    class_mix,
    class_totals,
    classify,
    daily_classes,
    daily_up_counts,
    flag_rows,
    monthly_class_counts,
    symbol_classes,
    symbol_up_counts,
    up_counts,
    up_share_by_classes,
)
from market_breadth.operators.corrections import price_corrections
from market_breadth.operators.histories import (
    advance_decline_line,
    longest_up_streaks,
    missing_price_days,
    price_versions,
    prices_known_at,
    yearly_highs_and_lows,
)
from market_breadth.operators.quality import (
    daily_symbol_coverage,
    price_file_audit,
    repeated_price_keys,
)
from market_breadth.operators.transitions import class_transition_counts
from market_breadth.operators.upsert import latest_price_rows, merge_price_rows

__all__ = [
    "add_daily_counts",
    "advance_decline_line",
    "class_flags",
    "class_mix",
    "class_totals",
    "class_transition_counts",
    "classify",
    "daily_classes",
    "daily_symbol_coverage",
    "daily_up_counts",
    "distinct_symbols_per_month",
    "flag_rows",
    "latest_price_rows",
    "longest_up_streaks",
    "merge_price_rows",
    "missing_price_days",
    "monthly_class_counts",
    "price_corrections",
    "price_file_audit",
    "price_versions",
    "prices_known_at",
    "repeated_price_keys",
    "symbol_classes",
    "symbol_up_counts",
    "up_counts",
    "up_pct_quantiles",
    "up_share_by_classes",
    "yearly_highs_and_lows",
]
