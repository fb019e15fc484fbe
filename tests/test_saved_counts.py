"""Reading counts saved by an earlier run: committed lines only, malformed lines fail the read."""

import datetime

import pytest
from pyspark.sql.types import StructType

from market_breadth.plans.table_jobs import extend_saved_daily_counts, save_symbol_counts
from market_breadth.schemas import PRICE_LINES, SAVED_LINES
from market_breadth.sinks import daily_count_lines, write_lines
from market_breadth.sources import  read_tsv


def _lines(spark, rows):
    return spark.createDataFrame(rows, SAVED_LINES)


def test_extended_counts_are_extended_again(spark, scratch_dir):
    """Each run starts from the counts that the one before saved, empty up counts included."""
    saved = [("saved/daily_counts/part-r-00000", "2009-01-02\t\t4"), ("saved/daily_counts/part-r-00000", "2009-01-05\t1\t2")]
    prices = ["X,AA,2009-01-02,x,2,1,2,5,2", "X,AA,2009-01-05,1,2,1,2,5,2", "X,AA,2009-01-06,,2,1,2,5,2"]
    stamp = datetime.datetime(2009, 2, 1)
    for run in range(3):
        folder = f"{scratch_dir}/{run}"
        _lines(spark, saved).write.parquet(f"{folder}/daily_count_lines.parquet")
        lines = [(f"drops/{run}.csv", k + 1, line, stamp) for k, line in enumerate(prices)]
        spark.createDataFrame(lines, PRICE_LINES).write.parquet(f"{folder}/price_lines.parquet")
        counts = extend_saved_daily_counts(spark, folder).orderBy("date").collect()
        assert [tuple(r)[1:] for r in counts] == [(None, 5 + run), (2 + run, 3 + run), (None, 1 + run)]
        lines = daily_count_lines(spark.createDataFrame(counts, "date date, up_count long, total_count long"))
        saved = [("saved/daily_counts/part-r-00000", r.line) for r in lines.collect()]


def test_symbols_with_a_carriage_return_stay_one_line(spark, scratch_dir):
    lines = [("drops/a.csv", 1, "X,A\rB,2009-01-02,1,2,1,2,5,2", datetime.datetime(2009, 2, 1))]
    spark.createDataFrame(lines, PRICE_LINES).write.parquet(f"{scratch_dir}/price_lines.parquet")
    assert save_symbol_counts(spark, scratch_dir).collect() == [("A\rB\t1\t1",)]
    write_lines(spark.createDataFrame([("A\rB\t1",)], "line string"), f"{scratch_dir}/saved")
    assert read_tsv(spark, f"{scratch_dir}/saved", StructType().add("symbol", "string").add("n", "long")).collect() == [("A\rB", 1)]
