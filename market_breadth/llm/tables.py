"""Intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_breadth.session import fresh_path

#: Rows of a few numbers each that may be broadcast: about 50 MB in memory.
BROADCAST_ROWS = 1_000_000
#: Folders that :func:`saved` made for the step that now runs in :func:`saved_alone`.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    This cuts lineage: what follows survives lost executors without
    recomputing ``df``, and the planner knows the table's real size.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def saved_alone(step: Callable[[], DataFrame], name: str) -> DataFrame:
    """The result of ``step``, :func:`saved`; the tables that the step itself saved on the way are then removed.

    Several steps in a row so need the disk of the largest one, not of all together.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        result = step()
    finally:
        _made.reset(token)
    kept = saved(result, name)
    context = kept.sparkSession.sparkContext
    for path in made:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    return kept


def broadcast_if_small(narrow: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``narrow`` (saved, a few numbers per row) marked for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(narrow) if narrow.count() <= rows else narrow
