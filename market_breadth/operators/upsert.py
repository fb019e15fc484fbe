"""One current row per (exchange, symbol, date): a later-arriving file replaces earlier rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_breadth.schemas import NUMERIC_FIELDS

KEY = ("exchange", "stock_symbol", "date")
# Precedence of a row: latest arrival, then greatest file name, then greatest line number.
PRECEDENCE = ("arrived_at", "file_name", "line_no")
VALUES = NUMERIC_FIELDS
ORIGIN = ("file_name", "line_no", "arrived_at")


def latest_price_rows(rows: DataFrame, values: Sequence[str] = VALUES) -> DataFrame:
    """Keep, per key, the row that arrived last (ties: greatest file_name, then line_no).

    Written as ``max`` over a struct that leads with the precedence columns.
    That is an aggregate, not a window: Spark keeps only the running winner
    per key on the map side, so a key repeated across thousands of files
    (one busy symbol re-delivered many times) never lands whole in one task.
    Nulls in the key group together, as the merge requires.

    ``values`` are the columns to keep besides key and origin. All of them
    travel through the shuffle, used later or not, so name only those needed.
    """
    winner = F.max(F.struct(*PRECEDENCE, *values)).alias("w")
    merged = rows.groupBy(*KEY).agg(winner)
    return merged.select(*KEY, *[F.col("w." + c).alias(c) for c in (*values, *ORIGIN)])


def merge_price_rows(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new rows into a current table by the same precedence.

    Associative and idempotent: merging the same file twice, or files one at
    a time in arrival order, gives the same table as merging all at once.
    """
    cols = [*KEY, *VALUES, *ORIGIN]
    return latest_price_rows(current.select(*cols).unionByName(incoming.select(*cols)))
