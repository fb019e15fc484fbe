"""Every job of the library, run over a folder of stored tables.

Each function takes a Spark session and a folder holding the input tables as
``<name>.parquet`` (``price_lines``, ``daily_quotes``, ``symbol_count_lines``,
``daily_count_lines``, ``month_count_lines``) and returns the job's result as
a DataFrame. Jobs that write (tables, saved counts, reports) write to a new
folder under the session's checkpoint folder and return what they wrote, read
back, so the result is what a later run would see.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_breadth import operators as ops
from market_breadth import sources as src
from market_breadth import streaming
from market_breadth.functions.bands import SYMBOL_BANDS
from market_breadth.plans import jobs, pipelines
from market_breadth.plans.pipelines import ROW_COLUMNS
from market_breadth.schemas import NUMERIC_FIELDS
from market_breadth.session import fresh_path
from market_breadth.sinks import text as sinks

YEAR = 2009
INGEST_COLUMNS = ("file_name", "line_no", *ROW_COLUMNS)
#: Lines that a task groups in memory, about.
LINES_PER_TASK = 500_000


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return src.read_price_lines_table(spark, f"{tables}/price_lines.parquet")


def _quotes(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/daily_quotes.parquet")


def _saved(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return src.read_saved_lines_table(spark, f"{tables}/{name}.parquet")


def _rows(spark: SparkSession, tables: str, year: int | None = YEAR) -> DataFrame:
    return src.ingest_price_lines(_lines(spark, tables), year)


def _quote_rows(spark: SparkSession, tables: str, year: int | None = YEAR) -> DataFrame:
    return src.ingest_daily_quotes(_quotes(spark, tables), year)


def _saved_text(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    path = fresh_path(spark, name)
    sinks.write_lines(lines, path)
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


# Loading and cleaning


def scan_price_files(spark: SparkSession, tables: str) -> DataFrame:
    """The price files as nine positional text fields per line, headers and junk included."""
    return src.scan_price_files(_lines(spark, tables))


def ingest_price_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Typed price rows from the raw lines, stored as a Parquet table partitioned by year."""
    rows = _rows(spark, tables, None).select(*INGEST_COLUMNS)
    path = fresh_path(spark, "price_rows")
    stored = rows.withColumn("year", F.year("date"))
    sinks.write_table(stored, path, partition_by=["year"])
    return spark.read.schema(stored.schema).parquet(path).select(*INGEST_COLUMNS)


def price_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Unusable data lines with a reason, kept as a table to repair and reload from."""
    path = fresh_path(spark, "price_line_rejects")
    sinks.write_table(src.price_line_rejects(_lines(spark, tables)), path)
    return spark.read.parquet(path)


def ingest_daily_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Price rows from the typed quote load, stored as a Parquet table."""
    path = fresh_path(spark, "quote_rows")
    sinks.write_table(_quote_rows(spark, tables, None), path)
    return spark.read.parquet(path)


def daily_quote_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the typed quote load that are unusable or degraded, with a reason."""
    return src.daily_quote_rejects(_quotes(spark, tables))


def upsert_price_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The current price table after merging every file: one row per exchange, symbol and date, the latest arrival's.

    The files are merged in two deliveries, the second into the table that the first one left.
    """
    path = fresh_path(spark, "current_prices")
    rows = _rows(spark, tables, None)
    middle = _lines(spark, tables).agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.5)).first()[0]
    late = F.coalesce(F.unix_micros("arrived_at") > F.lit(middle), F.lit(False))
    for delivery in (rows.where(~late), rows.where(late)):
        streaming.merge_into_price_table(delivery, path)
    return streaming.read_current_price_rows(spark, path)


def _current_prices(spark: SparkSession, tables: str, values: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """One current row per exchange, symbol and date, with ``values`` of its prices and up flag."""
    return ops.latest_price_rows(ops.flag_rows(_rows(spark, tables, None)), values)


def clean_price_files(spark: SparkSession, tables: str) -> DataFrame:
    """The current prices written out as clean raw price files, which strict jobs read without failing."""
    return _saved_text(spark, sinks.price_file_lines(_current_prices(spark, tables)), "clean_price_files")


def prices_as_known_on(spark: SparkSession, tables: str) -> DataFrame:
    """Every state of the price table, with the time from and until which it held.

    ``operators.prices_known_at`` takes one state out of it.
    """
    return ops.price_versions(_rows(spark, tables, None))


def price_correction_log(spark: SparkSession, tables: str) -> DataFrame:
    """Every change that a later-arriving price row made to an earlier one's open or close."""
    return ops.price_corrections(_rows(spark, tables, None))


def price_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per price file: lines by kind, arrival time and date range."""
    return ops.price_file_audit(src.parse_price_lines(_lines(spark, tables)))


# Saved counts


def read_saved_symbol_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Committed per-symbol counts saved by an earlier run; a malformed committed line fails the read."""
    return src.parse_symbol_counts(_saved(spark, tables, "symbol_count_lines"))


def read_saved_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Committed per-date counts saved by an earlier run; a malformed line or impossible date fails the read."""
    return src.parse_daily_counts(_saved(spark, tables, "daily_count_lines"))


def read_saved_month_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Committed per-month class counts saved by an earlier run; a malformed committed line fails the read."""
    return src.parse_month_counts(_saved(spark, tables, "month_count_lines"))


def save_symbol_counts(spark: SparkSession, tables: str) -> DataFrame:
    """2009 per-symbol counts as saved text lines."""
    return _saved_text(spark, sinks.symbol_count_lines(symbol_up_counts(spark, tables)), "symbol_counts")


def save_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """2009 per-date counts as saved text lines."""
    return _saved_text(spark, sinks.daily_count_lines(daily_up_counts(spark, tables)), "daily_counts")


def save_month_counts(spark: SparkSession, tables: str) -> DataFrame:
    """2009 per-month class counts as saved text lines."""
    counts = ops.monthly_class_counts(daily_classes(spark, tables))
    return _saved_text(spark, sinks.month_count_lines(counts), "month_counts")


def extend_saved_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-date counts of an earlier run plus those of newly delivered price files, saved for the next run.

    The saved counts stay as they are and the sums go to a new folder, so a rerun adds no file twice.
    """
    new = ops.daily_up_counts(ops.flag_rows(_rows(spark, tables, None)))
    counts = ops.add_daily_counts(read_saved_daily_counts(spark, tables), new)
    saved = _saved_text(spark, sinks.daily_count_lines(counts), "daily_counts")
    lines = saved.select(F.lit("daily_counts").alias("file_name"), "line")
    return src.parse_daily_counts(lines)


# Part 1 and Part 2, step by step


def up_share_by_symbol_and_day_class(spark: SparkSession, tables: str) -> DataFrame:
    """How often symbols of each class rose in 2009 on dates of each breadth class."""
    return ops.up_share_by_classes(ops.flag_rows(_rows(spark, tables)))


def longest_up_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Each symbol's longest unbroken run of up days, to tell steady risers from scattered ones."""
    return ops.longest_up_streaks(_current_prices(spark, tables, ["is_up"]))


def yearly_highs_and_lows(spark: SparkSession, tables: str) -> DataFrame:
    """Per date, how many symbols close at a new high or low of the past year."""
    return ops.yearly_highs_and_lows(_current_prices(spark, tables, ["stock_price_adj_close"]))


def advance_decline_line(spark: SparkSession, tables: str) -> DataFrame:
    """Per date, how many symbols advanced or declined since their previous close, and the running balance."""
    return ops.advance_decline_line(_current_prices(spark, tables))


def missing_price_days(spark: SparkSession, tables: str) -> DataFrame:
    """The stretches of trading dates for which a symbol's prices never arrived."""
    return ops.missing_price_days(_rows(spark, tables, None))


def price_up_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Each 2009 price row with its change from open to close and whether it rose."""
    flagged = ops.flag_rows(_rows(spark, tables))
    return flagged.select("file_name", "line_no", "stock_symbol", "date", "price_change", "is_up")


def symbol_up_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol, its 2009 up rows and all its 2009 rows (null up count when every flag is null)."""
    return ops.symbol_up_counts(ops.flag_rows(_rows(spark, tables)))


def symbol_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Each symbol's 2009 share of up rows and its class: A above 67%, B above 40%, else C."""
    return ops.symbol_classes(symbol_up_counts(spark, tables))


def daily_up_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per 2009 date, up rows and all rows across all symbols: the market-breadth counts."""
    return ops.daily_up_counts(ops.flag_rows(_rows(spark, tables)))


def daily_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Each 2009 date's month, share of up rows and breadth class A to D."""
    return ops.daily_classes(daily_up_counts(spark, tables))


def daily_class_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Each 2009 date keyed by its month with one 0/1 indicator per breadth class and a count of one."""
    return ops.class_flags(daily_classes(spark, tables))


def monthly_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """2009 month counts per breadth class, saved as tab-separated text and read back."""
    counts = ops.monthly_class_counts(daily_classes(spark, tables))
    saved = _saved_text(spark, sinks.month_count_lines(counts), "month_counts")
    return src.parse_month_counts(saved.select(F.lit("month_counts").alias("file_name"), "line"))


def symbol_class_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Part 1 end to end, saving per-symbol counts and writing the ordered report."""
    return jobs.run_symbol_class_totals(
        spark, _lines(spark, tables), fresh_path(spark, "symbol_counts"), fresh_path(spark, "class_totals")
    )


def monthly_class_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Part 2 end to end, saving per-date and per-month counts and writing the ordered report."""
    return jobs.run_monthly_class_mix(
        spark,
        _lines(spark, tables),
        fresh_path(spark, "daily_counts"),
        fresh_path(spark, "month_counts"),
        fresh_path(spark, "month_mix"),
    )


def symbol_class_totals_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Part 1 failing on any unreadable date, or unreadable 2009 open or close."""
    return jobs.run_symbol_class_totals(
        spark,
        _lines(spark, tables),
        fresh_path(spark, "symbol_counts"),
        fresh_path(spark, "class_totals"),
        strict=True,
    )


def monthly_class_mix_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Part 2 failing on any unreadable date, or unreadable 2009 open or close."""
    return jobs.run_monthly_class_mix(
        spark,
        _lines(spark, tables),
        fresh_path(spark, "daily_counts"),
        fresh_path(spark, "month_counts"),
        fresh_path(spark, "month_mix"),
        strict=True,
    )


def class_totals_text(spark: SparkSession, tables: str) -> DataFrame:
    """Part 1's answer as its classic report: one file, `class<TAB>count`, class order."""
    path = fresh_path(spark, "class_totals")
    totals = pipelines.symbol_class_totals(_rows(spark, tables))
    sinks.write_lines(sinks.class_totals_lines(totals), path, order_by=["line"])
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def month_mix_tuple_text(spark: SparkSession, tables: str) -> DataFrame:
    """Part 2's answer as printed tuples `(yyyy-MM,pct_a,…,day_count)`, written as text."""
    lines = sinks.month_mix_tuple_lines(pipelines.monthly_class_mix(_rows(spark, tables)))
    return _saved_text(spark, lines, "month_mix_tuples")


# The typed quote load


def symbol_classes_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Each symbol's 2009 share of up rows and class, from the typed quote load."""
    return ops.symbol_classes(ops.symbol_up_counts(ops.flag_rows(_quote_rows(spark, tables))))


def daily_classes_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Each 2009 date's share of up rows and breadth class, from the typed quote load."""
    return ops.daily_classes(ops.daily_up_counts(ops.flag_rows(_quote_rows(spark, tables))))


def symbol_class_totals_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Part 1 over the typed quote load, written as one file in class order."""
    totals = pipelines.symbol_class_totals(_quote_rows(spark, tables))
    path = fresh_path(spark, "class_totals_typed")
    sinks.write_lines(sinks.class_totals_lines(totals), path, order_by=["line"])
    return src.read_tsv(spark, path, totals.schema)


def monthly_class_mix_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Part 2 over the typed quote load, written as one file in month order."""
    mix = pipelines.monthly_class_mix(_quote_rows(spark, tables))
    path = fresh_path(spark, "month_mix_typed")
    sinks.write_lines(sinks.month_mix_lines(mix), path, order_by=["line"])
    return src.read_tsv(spark, path, mix.schema)


def _both_sources(spark: SparkSession, tables: str) -> DataFrame:
    """2009 rows of the raw files and of the typed quote load, as one market."""
    return _rows(spark, tables).select(*ROW_COLUMNS).unionByName(_quote_rows(spark, tables).select(*ROW_COLUMNS))


def symbol_class_totals_all_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Part 1 over the raw files and the typed quote load together, as one market."""
    return pipelines.symbol_class_totals(_both_sources(spark, tables))


def symbol_classes_all_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Each symbol's 2009 share of up rows and class over both sources together."""
    return ops.symbol_classes(ops.symbol_up_counts(ops.flag_rows(_both_sources(spark, tables))))


def daily_breadth_typed(spark: SparkSession, tables: str) -> DataFrame:
    """The breadth series of the typed quote load over every date: up rows, rows, share and class."""
    return pipelines.daily_breadth(_quote_rows(spark, tables, None))


# Resuming from saved counts


def resume_symbol_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Each saved symbol's up share and class, from saved counts without rescanning prices."""
    return ops.symbol_classes(read_saved_symbol_counts(spark, tables))


def resume_symbol_class_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Part 1's second job from saved per-symbol counts, written as one file in class order."""
    return jobs.report_symbol_class_totals(read_saved_symbol_counts(spark, tables), fresh_path(spark, "class_totals"))


def resume_monthly_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Part 2's second job from saved per-date counts (all saved dates), saving month counts."""
    counts = ops.monthly_class_counts(ops.daily_classes(read_saved_daily_counts(spark, tables)))
    saved = _saved_text(spark, sinks.month_count_lines(counts), "month_counts")
    return src.parse_month_counts(saved.select(F.lit("month_counts").alias("file_name"), "line"))


def resume_monthly_class_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Part 2's second and third jobs from saved per-date counts."""
    return jobs.resume_monthly_class_mix(
        spark, read_saved_daily_counts(spark, tables), fresh_path(spark, "month_counts"), fresh_path(spark, "month_mix")
    )


def month_mix_from_saved_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Part 2's third job from saved per-month counts, written as one file in month order."""
    return jobs.report_month_mix(read_saved_month_counts(spark, tables), fresh_path(spark, "month_mix"))


# Every year, other groupings and quality reports


def symbol_classes_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Each symbol's up share and class for every year in which it has rows."""
    classes = pipelines.symbol_classes_by(pipelines.with_year(_rows(spark, tables, None)), ["year"])
    return classes.select("year", "stock_symbol", "up_count", "total_count", "up_pct", "class_label")


def symbol_class_totals_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Part 1 for every year at once: symbols per class, per calendar year."""
    return ops.class_totals(symbol_classes_by_year(spark, tables), ["year"])


def monthly_class_mix_all_years(spark: SparkSession, tables: str) -> DataFrame:
    """Part 2 over every month of every year: each month's shares of dates per breadth class."""
    return pipelines.monthly_class_mix(_rows(spark, tables, None))


def exchange_monthly_class_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Part 2 split by exchange: each exchange's 2009 months' shares of dates per breadth class."""
    return pipelines.exchange_monthly_class_mix(_rows(spark, tables))


def weekday_class_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Part 2 by weekday: the share of each weekday's 2009 dates in each breadth class."""
    return pipelines.weekday_class_mix(_rows(spark, tables))


def daily_breadth(spark: SparkSession, tables: str) -> DataFrame:
    """The breadth series over every date: up rows, rows, share of up rows and class."""
    return pipelines.daily_breadth(_rows(spark, tables, None))


def class_transition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Symbols per pair of classes from 2008 to 2009, for symbols with rows in both years."""
    return ops.class_transition_counts(ops.flag_rows(_rows(spark, tables, None)), 2008, 2009, SYMBOL_BANDS)


def exchange_symbol_class_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Part 1 per exchange: each exchange's 2009 symbols per class."""
    classes = pipelines.symbol_classes_by(_rows(spark, tables), ["exchange"])
    return ops.class_totals(classes, ["exchange"])


def monthly_symbol_class_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Part 1 at monthly grain: per 2009 month, symbols per class of that month's up share."""
    classes = pipelines.symbol_classes_by(pipelines.with_month(_rows(spark, tables)), ["year_month"])
    return ops.class_totals(classes, ["year_month"])


def repeated_price_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Symbol-dates with two or more rows: rows, files and distinct closes among them."""
    partitions = max(spark.sparkContext.defaultParallelism, -(-_lines(spark, tables).count() // LINES_PER_TASK))
    return ops.repeated_price_keys(_rows(spark, tables, None), partitions)


def daily_symbol_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per date, distinct non-null symbols and all rows, repeats included."""
    return ops.daily_symbol_coverage(_rows(spark, tables, None))


def approx_symbol_up_pct_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate deciles of the symbols' 2009 up shares."""
    return ops.up_pct_quantiles(symbol_classes(spark, tables))


def approx_distinct_symbols_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct symbols per month over all years."""
    return ops.distinct_symbols_per_month(_rows(spark, tables, None))

