"""Run the end-to-end jobs from the command line, e.g. with spark-submit.

    spark-submit -m market_breadth symbol-class-totals \\
        --prices s3://bucket/prices/ --counts .../symbol_counts --output .../class_totals

    python -m market_breadth monthly-class-mix --prices prices/ \\
        --daily-counts out/daily --month-counts out/months --output out/mix

``--prices`` is a folder (or glob) of raw comma-separated price files, or,
with ``--lines-table``, a Parquet table of landed lines, or, with
``--rows-table``, a Parquet table of typed price rows (partitioned by year,
as the ingest job writes it, so only the year's partition is read). A rerun with the
same saved-count folders resumes from the last committed stage.

    python -m market_breadth stream daily-breadth --landing landing/ \\
        --output out/breadth --checkpoint out/breadth_checkpoint

catches up with the price files that have landed and stops (schedule it), or
with ``--every "1 minute"`` keeps running.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from market_breadth import streaming
from market_breadth.plans import jobs
from market_breadth.sources import read_price_files, read_price_lines_table, read_price_rows

STREAM_JOBS = {
    "price-rows": streaming.start_price_rows,
    "price-rejects": streaming.start_price_rejects,
    "price-upsert": streaming.start_price_upsert,
    "symbol-up-counts": streaming.start_symbol_up_counts,
    "class-change-alerts": streaming.start_class_change_alerts,
    "daily-breadth": streaming.start_daily_breadth,
    "monthly-class-mix": streaming.start_monthly_class_mix,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="market_breadth", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("symbol-class-totals", "monthly-class-mix"):
        p = sub.add_parser(name)
        p.add_argument("--prices", required=True)
        p.add_argument("--lines-table", action="store_true", help="--prices is a Parquet table of lines")
        p.add_argument("--rows-table", action="store_true", help="--prices is a Parquet table of typed price rows")
        p.add_argument("--year", type=int, default=2009)
        p.add_argument("--strict", action="store_true", help="fail on unreadable dates and prices")
        p.add_argument("--output", required=True)
        if name == "symbol-class-totals":
            p.add_argument("--counts", required=True)
        else:
            p.add_argument("--daily-counts", required=True)
            p.add_argument("--month-counts", required=True)
    p = sub.add_parser("stream", help="keep a table or answer current as price files land")
    p.add_argument("stream_job", choices=sorted(STREAM_JOBS))
    p.add_argument("--landing", required=True, help="folder where price files land")
    p.add_argument("--line-records", action="store_true", help="files landing are Parquet line records")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--every", help="run continuously, one micro-batch per interval (e.g. '1 minute')")
    p.add_argument("--files-per-trigger", type=int)
    p.add_argument("--state-partitions", type=int, help="state partitions of a stateful job, fixed at its first run")
    p = sub.add_parser("compact", help="write a streamed table's current state as one change set, to keep reads short")
    p.add_argument("--table", required=True, help="output folder of price-upsert or symbol-up-counts")
    return parser


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Catch up with what has landed and stop, or with ``--every`` keep running."""
    if args.line_records:
        lines = streaming.landed_line_stream(spark, args.landing, args.files_per_trigger)
    else:
        lines = streaming.price_file_stream(spark, args.landing, args.files_per_trigger)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    options = {"trigger": trigger}
    if args.state_partitions and args.stream_job not in ("price-rows", "price-rejects", "price-upsert"):
        options["state_partitions"] = args.state_partitions
    query = STREAM_JOBS[args.stream_job](lines, args.output, args.checkpoint, **options)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"market-breadth {args.job}").getOrCreate()
    if args.job == "stream":
        _stream(spark, args)
        return
    if args.job == "compact":
        print(streaming.compact_change_sets(spark, args.table))
        return
    if args.rows_table:
        lines = read_price_rows(spark, args.prices, args.year)
    elif args.lines_table:
        lines = read_price_lines_table(spark, args.prices)
    else:
        lines = read_price_files(spark, args.prices)
    if args.job == "symbol-class-totals":
        result = jobs.run_symbol_class_totals(spark, lines, args.counts, args.output, args.year, args.strict)
    else:
        result = jobs.run_monthly_class_mix(
            spark, lines, args.daily_counts, args.month_counts, args.output, args.year, args.strict
        )
    result.orderBy(result.columns[0]).show(truncate=False)


if __name__ == "__main__":
    main()
