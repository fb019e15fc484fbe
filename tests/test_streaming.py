"""Streaming jobs over a landing folder of raw price files, stopped and restarted."""

import datetime
import os

from market_breadth import streaming
from market_breadth.operators import flag_rows, latest_price_rows, symbol_up_counts
from market_breadth.plans.pipelines import daily_breadth, symbol_class_totals
from market_breadth.sources import ingest_price_lines, price_line_rejects
from tests.helpers import lines_df, multiset

HEADER = "exchange,stock_symbol,date,stock_price_open,stock_price_high,stock_price_low,stock_price_close,stock_volume,stock_price_adj_close"
# Made-up deliveries: the second leg re-delivers a January file with one close changed.
FIRST = {
    "drops/EX/2009/01/a.csv": [HEADER, "EX,AAA,2009-01-02,10,11,9,11,1,1", "EX,BBB,2009-01-02,10,11,9,9,1,1", ""],
    "drops/EX/2009/02/b.csv": [HEADER, "EX,AAA,2009-02-02,10,11,9,12,1,1", "EX,AAA,2009-02-30,10,11,9,12,1,1"],
}
SECOND = {
    "drops/EX/late/200901_a_r1.csv": [HEADER, "EX,AAA,2009-01-02,10,11,9,11,1,1", "EX,BBB,2009-01-02,10,11,9,12,1,1"],
    "drops/EX/2009/03/c.csv": [HEADER, "EX,CCC,2009-03-02,10,11,9,x,1,1", "EX,CCC,2009-03-03,10,11,9,11,1,1"],
}
HIDDEN = {"drops/EX/2009/03/.c.csv.inprogress": ["EX,ZZZ,2009-03-02,10,11,9,12,1,1"]}


def _land(root, files, when, crlf=False):
    end = "\r\n" if crlf else "\n"
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(end.join(lines) + end)
        stamp = when.timestamp()
        os.utime(path, (stamp, stamp))


def _run_twice(spark, scratch_dir, start):
    landing, out, checkpoint = (os.path.join(scratch_dir, p) for p in ("landing", "out", "checkpoint"))
    _land(landing, FIRST, datetime.datetime(2009, 3, 1))
    _land(landing, HIDDEN, datetime.datetime(2009, 3, 2))
    for leg in (1, 2):
        if leg == 2:
            _land(landing, SECOND, datetime.datetime(2009, 4, 1), crlf=True)
        query = start(streaming.price_file_stream(spark, landing, files_per_trigger=1), out, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    return out


def _batch_lines(spark):
    arrivals = {n: datetime.datetime(2009, 3, 1) for n in FIRST}
    arrivals.update({n: datetime.datetime(2009, 4, 1) for n in SECOND})
    return lines_df(spark, {**FIRST, **SECOND}, arrivals)


def test_price_rows_arrive_exactly_once(spark, scratch_dir):
    out = _run_twice(spark, scratch_dir, lambda s, o, c: streaming.start_price_rows(s, o, c))
    expected = ingest_price_lines(_batch_lines(spark)).drop("arrived_at")
    assert multiset(spark.read.parquet(out).collect()) == multiset(expected.collect())


def test_rejects_arrive_exactly_once(spark, scratch_dir):
    out = _run_twice(spark, scratch_dir, lambda s, o, c: streaming.start_price_rejects(s, o, c))
    got = {(r.file_name, r.line_no, r.reason) for r in spark.read.parquet(out).collect()}
    assert got == {("drops/EX/2009/02/b.csv", 3, "bad_date"), ("drops/EX/2009/03/c.csv", 2, "bad_price")}
    assert multiset(spark.read.parquet(out).collect()) == multiset(price_line_rejects(_batch_lines(spark)).collect())


def test_class_totals_follow_late_files(spark, scratch_dir):
    out = _run_twice(
        spark, scratch_dir, lambda s, o, c: streaming.start_symbol_class_totals(s, o, c, state_store=None)
    )
    got = streaming.read_symbol_class_totals(spark, out)
    expected = symbol_class_totals(ingest_price_lines(_batch_lines(spark), 2009))
    assert multiset(got.collect()) == multiset(expected.collect())
    counts = streaming.read_symbol_up_counts(spark, out)
    expected_counts = symbol_up_counts(flag_rows(ingest_price_lines(_batch_lines(spark), 2009)))
    assert multiset(counts.collect()) == multiset(expected_counts.collect())


def test_breadth_series_follows_late_files(spark, scratch_dir):
    out = _run_twice(spark, scratch_dir, lambda s, o, c: streaming.start_daily_breadth(s, o, c, state_store=None))
    got = streaming.read_latest_snapshot(spark, out)
    expected = daily_breadth(ingest_price_lines(_batch_lines(spark)))
    assert multiset(got.collect()) == multiset(expected.collect())


def test_upsert_keeps_the_latest_delivery(spark, scratch_dir):
    out = _run_twice(spark, scratch_dir, lambda s, o, c: streaming.start_price_upsert(s, o, c))
    got = streaming.read_current_price_rows(spark, out)
    bbb = got.where("stock_symbol = 'BBB'").collect()
    assert [(r.stock_price_close, r.file_name) for r in bbb] == [(12.0, "drops/EX/late/200901_a_r1.csv")]
    got_rows = {tuple(r) for r in got.drop("arrived_at").collect()}
    expected = latest_price_rows(ingest_price_lines(_batch_lines(spark))).drop("arrived_at")
    assert got_rows == {tuple(r) for r in expected.collect()}
    assert flag_rows(got).count() == got.count()


def test_compaction_keeps_the_current_state(spark, scratch_dir):
    out = _run_twice(spark, scratch_dir, lambda s, o, c: streaming.start_symbol_up_counts(s, o, c, state_store=None))
    before = multiset(streaming.read_symbol_up_counts(spark, out).collect())
    base = streaming.compact_change_sets(spark, out)
    assert "attempt=compacted-" in base
    assert multiset(streaming.read_symbol_up_counts(spark, out).collect()) == before
    assert multiset(streaming.read_symbol_class_totals(spark, out).collect()) == multiset(
        symbol_class_totals(ingest_price_lines(_batch_lines(spark), 2009)).collect()
    )


def test_compaction_of_current_price_rows(spark, scratch_dir):
    out = _run_twice(spark, scratch_dir, lambda s, o, c: streaming.start_price_upsert(s, o, c))
    before = multiset(streaming.read_current_price_rows(spark, out).collect())
    streaming.compact_change_sets(spark, out)
    assert multiset(streaming.read_current_price_rows(spark, out).collect()) == before
