"""The current-row merge: one row per key, latest arrival wins, and merging is order-free."""

import datetime

from pyspark.sql import functions as F

from market_breadth.operators import latest_price_rows, merge_price_rows
from market_breadth.sources import ingest_price_lines, read_price_lines_table
from tests.helpers import lines_df, multiset

T0 = datetime.datetime(2009, 2, 1)


def test_latest_arrival_then_file_then_line_wins(spark):
    files = {
        "drops/a.csv": ["EX,A,2009-01-02,10,11,9,11,1,1", "EX,A,2009-01-02,10,11,9,12,1,1"],
        "drops/b.csv": ["EX,A,2009-01-02,10,11,9,13,1,1"],
        "drops/late/a_r1.csv": ["EX,A,2009-01-02,10,11,9,14,1,1", "EX,,2009-01-02,10,11,9,15,1,1"],
        "drops/z.csv": ["EX,,2009-01-02,10,11,9,16,1,1"],
    }
    arrivals = {"drops/a.csv": T0, "drops/b.csv": T0, "drops/late/a_r1.csv": T0 + datetime.timedelta(days=30), "drops/z.csv": T0}
    rows = ingest_price_lines(lines_df(spark, files, arrivals))
    got = {(r.stock_symbol, r.stock_price_close, r.file_name, r.line_no) for r in latest_price_rows(rows).collect()}
    assert got == {("A", 14.0, "drops/late/a_r1.csv", 1), (None, 15.0, "drops/late/a_r1.csv", 2)}
    same_time = ingest_price_lines(lines_df(spark, {k: v for k, v in files.items() if "late" not in k}, arrivals))
    got = {(r.stock_symbol, r.stock_price_close) for r in latest_price_rows(same_time).collect()}
    assert got == {("A", 13.0), (None, 16.0)}


def test_merging_files_one_at_a_time_equals_merging_all(spark, data_root):
    rows = ingest_price_lines(read_price_lines_table(spark, f"{data_root}/sf0.001/price_lines.parquet"))
    at_once = latest_price_rows(rows)
    assert at_once.groupBy("exchange", "stock_symbol", "date").count().where("count > 1").count() == 0
    # Merge in arrival order in four steps of whole files; merge one step twice, as a replay would.
    files = rows.select("file_name", "arrived_at").distinct().orderBy("arrived_at", "file_name").collect()
    steps = [files[i::4] for i in range(4)]
    current = None
    for step in steps + [steps[1]]:
        names = [f.file_name for f in step]
        batch = latest_price_rows(rows.where(F.col("file_name").isin(names)))
        current = batch if current is None else merge_price_rows(current, batch)
        current = current.checkpoint(eager=True)
    assert multiset(current.collect()) == multiset(at_once.collect())


def test_fewer_columns_keep_the_same_rows(spark):
    files = {
        "a": ["EX,A,2009-01-02,1,2,1,2,5,7", "EX,A,2009-01-02,9,9,9,9,9,3", "EX,,2009-01-02,1,2,1,2,5,8", ",,2009-01-02,1,2,1,2,5,1"],
        "b": ["EX,A,2009-01-02,0,0,0,0,0,x", "EX,,2009-01-02,0,0,0,0,0,NaN", "EX,B,2009-01-05,1,2,1,2,5,4"],
    }
    lines = lines_df(spark, files, {"a": T0, "b": T0 + datetime.timedelta(days=1)})
    rows = ingest_price_lines(lines.unionAll(lines))
    narrow = latest_price_rows(rows, ["stock_price_adj_close"])
    assert narrow.columns == ["exchange", "stock_symbol", "date", "stock_price_adj_close", "file_name", "line_no", "arrived_at"]
    assert narrow.count() == 4
    assert multiset(narrow.collect()) == multiset(latest_price_rows(rows).select(narrow.columns).collect())
