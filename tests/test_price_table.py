"""The stored price table and the log of corrections, on made-up price files."""

import datetime

from market_breadth import streaming
from market_breadth.operators import add_daily_counts, flag_rows, price_corrections, up_share_by_classes
from market_breadth.sources import ingest_price_lines
from tests.helpers import lines_df, multiset

DAY = datetime.date(2009, 1, 2)
FIRST = datetime.datetime(2009, 2, 1)
FILES = {
    "a.csv": ["EX,A,2009-01-02,10,11,9,11,1,1", "EX,B,2009-01-02,10,11,9,,1,1"],
    "b.csv": ["EX,A,2009-01-02,10,11,9,11,7,1", "EX,B,2009-01-02,10,11,9,,1,1"],
    "c.csv": ["EX,A,2009-01-02,10,11,9,9,1,1", "EX,B,2009-01-02,10,11,9,12,1,1"],
}
ARRIVALS = {name: FIRST + datetime.timedelta(days=k) for k, name in enumerate(FILES)}


def _rows(spark, *names):
    return ingest_price_lines(lines_df(spark, {n: FILES[n] for n in names}, ARRIVALS))


def test_merging_again_after_a_stop_leaves_the_same_table(spark, scratch_dir):
    path = f"{scratch_dir}/prices"
    for names in (["b.csv"], ["c.csv"], ["a.csv"], ["b.csv"]):
        streaming.merge_into_price_table(_rows(spark, *names), path)
    got = streaming.read_current_price_rows(spark, path).collect()
    assert {(r.stock_symbol, r.stock_price_close, r.file_name) for r in got} == {("A", 9.0, "c.csv"), ("B", 12.0, "c.csv")}
    streaming.compact_change_sets(spark, path)
    assert multiset(streaming.read_current_price_rows(spark, path).collect()) == multiset(got)


def test_an_empty_delivery_gives_an_empty_table(spark, scratch_dir):
    path = f"{scratch_dir}/empty"
    streaming.merge_into_price_table(_rows(spark, "a.csv").where("false"), path)
    assert streaming.read_current_price_rows(spark, path).count() == 0


def test_only_changed_prices_are_corrections(spark):
    got = price_corrections(_rows(spark, *FILES)).collect()
    assert {(r.file_name, r.stock_symbol, r.old_close, r.new_close, r.up_changed) for r in got} == {
        ("c.csv", "A", 11.0, 9.0, True),
        ("c.csv", "B", None, 12.0, True),
    }


def test_up_share_of_both_classes(spark):
    # A rose in two of three rows (67% is not above 67, 66.7% is class B), B in its only readable one; the date rose in 3 of 6 (C).
    got = {tuple(r) for r in up_share_by_classes(flag_rows(_rows(spark, *FILES))).collect()}
    assert got == {("B", "C", 2, 3, 2 / 3 * 100), ("C", "C", 1, 3, 1 / 3 * 100)}


def test_missing_up_counts_add_nothing(spark):
    schema = "date date, up_count long, total_count long"
    saved = spark.createDataFrame([(DAY, None, 2), (datetime.date(2009, 1, 5), None, 1)], schema)
    new = spark.createDataFrame([(DAY, 3, 4)], schema)
    got = {tuple(r) for r in add_daily_counts(saved, new).collect()}
    assert got == {(DAY, 3, 6), (datetime.date(2009, 1, 5), None, 1)}
