"""Structured Streaming versions of the price jobs.

Price files land continuously, late re-deliveries included; these jobs keep
the price table, the rejects and the breadth answers current. Each runs as a
checkpointed streaming query, so a stop and restart at any point neither
loses nor double-counts a line:

* appends (price rows, rejects) use Spark's file sink, whose metadata log
  commits every micro-batch exactly once;
* running counts live in the state store (RocksDB by default, which keeps
  large state on executor disk) with no watermark, so a late file still
  updates an old date or symbol;
* answers keyed by date (a bounded set) are written whole as a new snapshot
  folder per micro-batch, never over an older one; readers take the newest;
* tables keyed by symbol or by price key grow with the data, so each
  micro-batch appends only its changed rows as a change set, and readers
  merge the committed change sets.
"""

from market_breadth.streaming.alerts import class_changes, start_class_change_alerts
from market_breadth.streaming.jobs import (
    compact_change_sets,
    merge_into_price_table,
    read_current_price_rows,
    read_latest_per_key,
    read_latest_snapshot,
    read_symbol_class_totals,
    read_symbol_up_counts,
    start_daily_breadth,
    start_monthly_class_mix,
    start_price_rejects,
    start_price_rows,
    start_price_upsert,
    start_symbol_class_totals,
    start_symbol_up_counts,
)
from market_breadth.streaming.sources import landed_line_stream, price_file_stream

__all__ = [
    "class_changes",
    "compact_change_sets",
    "landed_line_stream",
    "price_file_stream",
    "merge_into_price_table",
    "read_current_price_rows",
    "read_latest_per_key",
    "read_latest_snapshot",
    "read_symbol_class_totals",
    "read_symbol_up_counts",
    "start_class_change_alerts",
    "start_daily_breadth",
    "start_monthly_class_mix",
    "start_price_rejects",
    "start_price_rows",
    "start_price_upsert",
    "start_symbol_class_totals",
    "start_symbol_up_counts",
]
