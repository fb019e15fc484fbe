"""Alerts as newly landed price files move a symbol to another class."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from market_breadth.functions.bands import SYMBOL_BANDS, band_label
from market_breadth.operators.breadth import flag_rows
from market_breadth.sources.price_lines import ingest_price_lines
from market_breadth.streaming.jobs import ROCKSDB_PROVIDER, append_rows, state_settings

_COUNTED = "stock_symbol string, arrived_at timestamp, up_count long, total_count long"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per symbol and arrival, so that a busy symbol leaves each task as a few rows."""
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["stock_symbol", "arrived_at"]).aggregate([("is_up", "sum"), ("is_up", "count"), ([], "count_all")])
        # A sum of unknown flags alone is null.
        yield from counts.select(["stock_symbol", "arrived_at", "is_up_sum", "count_all"]).rename_columns(
            ["stock_symbol", "arrived_at", "up_count", "total_count"]
        ).to_batches()


def _totals_over_time(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A symbol's counts before and after each new arrival; the state holds the latest.

    Plain numbers, as most symbols have few rows here and pandas would take longer to group them than to read them.
    """
    up, known, total = state.get if state.exists else (0, False, 0)
    arrivals: dict[pd.Timestamp, tuple[int | None, int]] = {}
    for part in parts:
        for arrived_at, more, n in zip(part["arrived_at"], part["up_count"], part["total_count"]):
            ups, rows = arrivals.get(arrived_at, (None, 0))
            arrivals[arrived_at] = (ups if pd.isna(more) else (ups or 0) + int(more), rows + int(n))
    changes = []
    for arrived_at, (more, n) in sorted(arrivals.items()):
        before = (up if known else None, total)
        if more is not None:
            up, known = up + more, True
        total += n
        changes.append((arrived_at, *before, up if known else None, total))
    state.update((up, known, total))
    at, old_up, old_total, new_up, new_total = zip(*changes)
    yield pd.DataFrame(
        {
            "stock_symbol": [key[0]] * len(at),
            "arrived_at": at,
            "old_up": pd.array(old_up, "Int64"),
            "old_total": old_total,
            "new_up": pd.array(new_up, "Int64"),
            "new_total": new_total,
        }
    )


def class_changes(lines: DataFrame, year: int = 2009) -> DataFrame:
    """From a stream of landed lines, a row for each arrival that moves a symbol to another class: old_class and new_class.

    A symbol's class after an arrival is that of all its rows of ``year`` until then. Unknown (null) is a class too; a symbol's first
    class is no change. All files that arrived at the same time must be read in one micro-batch, and earlier ones not after later ones.
    """
    rows = flag_rows(ingest_price_lines(lines, year)).select("stock_symbol", "arrived_at", "is_up")
    totals = rows.mapInArrow(_counted, _COUNTED).groupBy("stock_symbol").applyInPandasWithState(
        _totals_over_time,
        "stock_symbol string, arrived_at timestamp, old_up long, old_total long, new_up long, new_total long",
        "up_count long, known boolean, total_count long",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    old, new = (band_label(F.col(f"{when}_up"), F.col(f"{when}_total"), SYMBOL_BANDS) for when in ("old", "new"))
    changes = totals.where("old_total > 0").select("stock_symbol", "arrived_at", old.alias("old_class"), new.alias("new_class"))
    return changes.where(~F.col("old_class").eqNullSafe(F.col("new_class")))


def start_class_change_alerts(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    year: int = 2009,
    trigger: dict | None = None,
    state_store: str | None = ROCKSDB_PROVIDER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append :func:`class_changes` to a Parquet table, each exactly once, also across restarts."""
    with state_settings(lines.sparkSession, state_store, state_partitions):
        return append_rows(class_changes(lines, year), table_path, checkpoint, trigger, "class_change_alerts")
