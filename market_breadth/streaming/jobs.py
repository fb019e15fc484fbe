"""Checkpointed streaming jobs over a stream of landed price lines.

Every ``start_*`` function takes a streaming lines DataFrame (see
:mod:`market_breadth.streaming.sources`), an output folder and a checkpoint
folder, and returns the running :class:`StreamingQuery`. Stateful jobs also
take the state store provider and the number of state partitions (default:
the session's shuffle partitions), both fixed by the checkpoint's first
run. ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"processingTime": "1 minute"}`` for a service, ``{"availableNow": True}``
to catch up and stop).
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from market_breadth.functions.bands import DAY_BANDS, SYMBOL_BANDS
from market_breadth.operators.breadth import (
    class_mix,
    class_totals,
    classify,
    daily_classes,
    daily_up_counts,
    flag_rows,
    monthly_class_counts,
    symbol_up_counts,
)
from market_breadth.operators.upsert import latest_price_rows
from market_breadth.sources.price_lines import ingest_price_lines, price_line_rejects

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PRICE_ROW_COLUMNS = (
    "file_name",
    "line_no",
    "exchange",
    "stock_symbol",
    "date",
    "stock_price_open",
    "stock_price_high",
    "stock_price_low",
    "stock_price_close",
    "stock_volume",
    "stock_price_adj_close",
)


@contextlib.contextmanager
def state_settings(spark: SparkSession, provider: str | None, partitions: int | None):
    """Session settings for starting a stateful query, restored once it has started.

    A query copies the session's settings when it starts, and its checkpoint
    keeps the state store provider and the number of state partitions for
    every restart, so both must be right the first time.
    """
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": provider,
        "spark.sql.shuffle.partitions": str(partitions) if partitions else None,
    }
    saved = {k: spark.conf.get(k, None) for k, v in wanted.items() if v}
    for k, v in wanted.items():
        if v:
            spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def append_rows(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    return (
        rows.writeStream.queryName(name)
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(path)
    )


def start_price_rows(
    lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None, columns: Sequence[str] = PRICE_ROW_COLUMNS
) -> StreamingQuery:
    """Append typed price rows to a Parquet table as files land, each line exactly once."""
    return append_rows(ingest_price_lines(lines).select(*columns), table_path, checkpoint, trigger, "price_rows")


def start_price_rejects(
    lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each landing file's unusable lines, with their reason, to a quarantine table."""
    return append_rows(price_line_rejects(lines), table_path, checkpoint, trigger, "price_rejects")


def _snapshot_writer(path: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch's complete answer to a new folder ``batch=<id>/attempt=<uuid>``.

    A replayed batch (after a stop) writes a second attempt beside the first
    instead of overwriting it; both hold the same rows, because the batch's
    input and the state before it are fixed by the checkpoint.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}"
        finish(batch).write.mode("errorifexists").parquet(target)

    return write


def _start_snapshots(
    counts: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    trigger: dict | None,
    name: str,
) -> StreamingQuery:
    return (
        counts.writeStream.queryName(name)
        .outputMode("complete")
        .foreachBatch(_snapshot_writer(path, finish))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _change_set_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Append each micro-batch's changed rows, tagged with the batch id, to a new folder.

    A replayed batch writes a second attempt with the same rows beside the
    first; readers keep the latest batch per key, so duplicates change nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}"
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(target)

    return write


def _start_change_sets(counts: DataFrame, path: str, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    return (
        counts.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(_change_set_writer(path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_symbol_up_counts(
    lines: DataFrame,
    changes_path: str,
    checkpoint: str,
    year: int = 2009,
    trigger: dict | None = None,
    state_store: str | None = ROCKSDB_PROVIDER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-symbol up and total counts of ``year`` current; late files still count.

    The number of symbols grows with the data, so each micro-batch emits only
    the symbols whose counts changed (update mode), as a change set;
    :func:`read_symbol_up_counts` and :func:`read_symbol_class_totals` read
    the current state from them. Serves both Part 1 streams.
    """
    counts = symbol_up_counts(flag_rows(ingest_price_lines(lines, year)))
    with state_settings(lines.sparkSession, state_store, state_partitions):
        return _start_change_sets(counts, changes_path, checkpoint, trigger, "symbol_up_counts")


def start_symbol_class_totals(
    lines: DataFrame,
    changes_path: str,
    checkpoint: str,
    year: int = 2009,
    trigger: dict | None = None,
    state_store: str | None = ROCKSDB_PROVIDER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep Part 1's answer current; read it with :func:`read_symbol_class_totals`.

    Symbols are reclassified as their rows come in: the stream keeps
    per-symbol counts, and the totals are taken over the current counts.
    """
    return start_symbol_up_counts(lines, changes_path, checkpoint, year, trigger, state_store, state_partitions)


def start_daily_breadth(
    lines: DataFrame,
    snapshots_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_store: str | None = ROCKSDB_PROVIDER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the breadth series of every date current: up rows, rows, share and class."""
    counts = daily_up_counts(flag_rows(ingest_price_lines(lines)))

    def finish(df: DataFrame) -> DataFrame:
        return classify(df, DAY_BANDS).select("date", "up_count", "total_count", "up_pct", "class_label")

    with state_settings(lines.sparkSession, state_store, state_partitions):
        return _start_snapshots(counts, finish, snapshots_path, checkpoint, trigger, "daily_breadth")


def start_monthly_class_mix(
    lines: DataFrame,
    snapshots_path: str,
    checkpoint: str,
    year: int = 2009,
    trigger: dict | None = None,
    state_store: str | None = ROCKSDB_PROVIDER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep Part 2's answer current; a late file may change past dates' classes and so past months."""
    counts = daily_up_counts(flag_rows(ingest_price_lines(lines, year)))

    def finish(df: DataFrame) -> DataFrame:
        return class_mix(monthly_class_counts(daily_classes(df)))

    with state_settings(lines.sparkSession, state_store, state_partitions):
        return _start_snapshots(counts, finish, snapshots_path, checkpoint, trigger, "monthly_class_mix")


def start_price_upsert(lines: DataFrame, changes_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain one current row per exchange, symbol and date as files land.

    Each micro-batch is reduced to its latest row per key and appended as a
    change set; :func:`read_current_price_rows` merges the change sets by the
    same rule. Nothing is kept in a state store, so a batch costs what its own
    files cost, however large the table is. Run :func:`compact_change_sets` from
    time to time to keep reads short.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_price_changes(batch, changes_path, batch_id)

    return (
        ingest_price_lines(lines)
        .writeStream.queryName("price_upsert")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _write_price_changes(rows: DataFrame, path: str, batch: int) -> None:
    target = f"{path}/batch={batch:012d}/attempt={uuid.uuid4().hex}"
    latest_price_rows(rows).write.mode("errorifexists").parquet(target)


def merge_into_price_table(rows: DataFrame, path: str) -> None:
    """Merge newly arrived price rows into the current price table at ``path``, made if it is not there.

    Only the new rows are written, as one more change set. Running it again with the
    same rows, after a stop or by mistake, leaves the same table. One writer at a time;
    a table that a stream writes is left to the stream, which numbers its own batches.
    """
    attempts = _committed_attempts(rows.sparkSession, path)
    _write_price_changes(rows, path, attempts[-1][0] + 1 if attempts else 0)


COMPACTED = "compacted-"


def _committed_attempts(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(batch id, folder) of every attempt that finished writing, oldest batch first.

    One glob for the ``_SUCCESS`` markers, so the cost stays one listing
    however many micro-batches have run.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.globStatus(pattern) or []:
        attempt = status.getPath().getParent()
        batch = attempt.getParent().getName()
        found.append((int(batch.split("=", 1)[1]), str(attempt.toString())))
    return sorted(found)


def _live_change_sets(spark: SparkSession, path: str) -> list[str]:
    """The change sets a reader needs: the newest compacted base and every later batch.

    Without a base, every committed change set.
    """
    attempts = _committed_attempts(spark, path)
    if not attempts:
        raise FileNotFoundError(f"no committed change set under {path}")
    bases = [(b, p) for b, p in attempts if p.rsplit("/", 1)[-1].startswith("attempt=" + COMPACTED)]
    if not bases:
        return [p for _, p in attempts]
    base_batch, base = bases[-1]
    return [base] + [p for b, p in attempts if b > base_batch]


def compact_change_sets(spark: SparkSession, changes_path: str, keys: tuple[str, ...] = ("stock_symbol",)) -> str:
    """Write the current state as one compacted base at the newest committed batch.

    Readers then read that base and the batches after it instead of every
    change set since the start. Older change sets are left in place for the
    operator to archive or remove; they are no longer read. Change sets of
    counts (tagged with a batch id) keep, per ``keys``, the latest row and its
    batch id, so later batches still win; change sets of price rows keep the
    row that wins by arrival precedence.
    """
    attempts = _committed_attempts(spark, changes_path)
    if not attempts:
        raise FileNotFoundError(f"no committed change set under {changes_path}")
    last = attempts[-1][0]
    target = f"{changes_path}/batch={last:012d}/attempt={COMPACTED}{uuid.uuid4().hex}"
    changes = spark.read.parquet(*_live_change_sets(spark, changes_path))
    if "batch_id" in changes.columns:
        current = _latest_by_batch(changes, list(keys), keep_batch=True)
    else:
        current = latest_price_rows(changes)
    current.write.mode("errorifexists").parquet(target)
    return target


def _latest_by_batch(changes: DataFrame, keys: list[str], keep_batch: bool = False) -> DataFrame:
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("v")
    )
    out = [*keys, *[F.col("v." + c).alias(c) for c in values]]
    if keep_batch:
        out.append(F.col("v.batch_id").alias("batch_id"))
    return latest.select(*out)


def read_latest_per_key(spark: SparkSession, changes_path: str, keys: list[str]) -> DataFrame:
    """Current rows from change sets: per key, the row of the latest committed batch.

    One aggregation over the live change sets (``max_by`` on the batch id,
    partial per task), so reading costs the size of the changes since the
    last compaction, not of the whole history.
    """
    return _latest_by_batch(spark.read.parquet(*_live_change_sets(spark, changes_path)), keys)


def read_symbol_up_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    """Current per-symbol up and total counts of a :func:`start_symbol_up_counts` stream."""
    return read_latest_per_key(spark, changes_path, ["stock_symbol"])


def read_symbol_class_totals(spark: SparkSession, changes_path: str) -> DataFrame:
    """Current symbols per class, over the current per-symbol counts."""
    return class_totals(classify(read_symbol_up_counts(spark, changes_path), SYMBOL_BANDS))


def read_latest_snapshot(spark: SparkSession, snapshots_path: str) -> DataFrame:
    """The answer after the newest committed micro-batch."""
    attempts = _committed_attempts(spark, snapshots_path)
    if not attempts:
        raise FileNotFoundError(f"no committed snapshot under {snapshots_path}")
    return spark.read.parquet(attempts[-1][1])


def read_current_price_rows(spark: SparkSession, changes_path: str) -> DataFrame:
    """The current price table: committed change sets merged by arrival precedence.

    Merging is idempotent, so a batch committed twice (a replay) changes
    nothing, and a compacted base (see :func:`compact_change_sets`) stands in
    for every change set before it. A single change set already has one row per key.
    """
    live = _live_change_sets(spark, changes_path)
    rows = spark.read.parquet(*live)
    return rows if len(live) == 1 else latest_price_rows(rows)
