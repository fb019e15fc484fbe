"""Price histories on a few made-up rows, with answers worked out by hand."""

import datetime
import os
import random
import time

import pandas as pd
from pyspark.sql import functions as F

from market_breadth import streaming
from market_breadth.operators import (
    advance_decline_line,
    flag_rows,
    latest_price_rows,
    longest_up_streaks,
    missing_price_days,
    price_versions,
    prices_known_at,
    yearly_highs_and_lows,
)
from market_breadth.plans.table_jobs import clean_price_files
from market_breadth.sinks import price_file_lines, write_lines
from market_breadth.sources import ingest_price_lines, read_price_files
from market_breadth.streaming.alerts import _totals_over_time
from tests.helpers import lines_df, multiset


def day(text):
    return datetime.date.fromisoformat(text)


def _rows(spark, prices, arrivals=None):
    """Price rows from {file: [(symbol, date, open, close)]}; the adjusted close is the close."""
    files = {name: [f"EX,{s},{d},{o},9,1,{c},100,{c}" for s, d, o, c in rows] for name, rows in prices.items()}
    return ingest_price_lines(lines_df(spark, files, arrivals))


def test_versions_give_the_table_at_any_time(spark):
    arrivals = {name: datetime.datetime(2009, 1, k) for k, name in ((5, "a"), (7, "b"), (7, "c"), (9, "d"))}
    prices = {"a": [("AA", "2009-01-02", 1, 2), ("BB", "2009-01-02", 1, 2)], "b": [("AA", "2009-01-02", 1, 3)], "c": [("AA", "2009-01-02", 1, 4)], "d": [("AA", "2009-01-02", 1, 4)]}
    rows = _rows(spark, prices, arrivals)
    versions = price_versions(rows)
    found = {(r.stock_symbol, r.known_from.day, r.known_until and r.known_until.day, r.stock_price_close, r.file_name) for r in versions.collect()}
    assert found == {("AA", 5, 7, 2.0, "a"), ("AA", 7, 9, 4.0, "c"), ("AA", 9, None, 4.0, "d"), ("BB", 5, None, 2.0, "a")}
    for at in range(4, 11):
        time = datetime.datetime(2009, 1, at)
        known = prices_known_at(versions, time).withColumnRenamed("known_from", "arrived_at")
        table = latest_price_rows(rows.where(F.col("arrived_at") <= time))
        assert multiset(known.select(table.columns).collect()) == multiset(table.collect())


def test_versions_of_repeated_and_incomplete_rows(spark):
    arrivals = {name: datetime.datetime(2009, 1, k) for k, name in ((5, "a"), (5, "b"), (7, "c"), (3, "unknown"))}
    prices = {
        "a": [("AA", "2009-01-02", 1, 2), ("AA", "2009-01-02", 1, 3), ("", "2009-01-02", 1, 5)],
        "b": [("AA", "2009-01-02", 1, 1), ("", "2009-01-02", 1, "x")],
        "c": [("", "2009-01-02", 1, "NaN"), ("AA", "2009-01-05", 1, 6)],
        "unknown": [("AA", "2009-01-02", 1, 8), ("AA", "2009-01-02", 1, 7)],
    }
    rows = _rows(spark, prices, arrivals)
    arrived = F.when(F.col("file_name") != "unknown", F.col("arrived_at"))
    versions = price_versions(rows.unionAll(rows).withColumn("arrived_at", arrived)).collect()
    found = [(r.stock_symbol, r.date.day, r.known_from and r.known_from.day, r.known_until and r.known_until.day, str(r.stock_price_close), r.file_name, r.line_no) for r in versions]
    assert sorted(found, key=str) == sorted([
        ("AA", 2, None, 5, "7.0", "unknown", 2), ("AA", 2, 5, None, "1.0", "b", 1), ("AA", 5, 7, None, "6.0", "c", 2),
        (None, 2, 5, 7, "None", "b", 2), (None, 2, 7, None, "nan", "c", 1),
    ], key=str)


def test_longest_streaks(spark):
    days = ["2008-12-29", "2008-12-30", "2008-12-31", "2009-01-05", "2009-01-06", "2009-01-07", "2010-03-01"]
    moves = {"over the year": "-uu+u--", "twice": "uu-uu--", "all": "uuuuuuu", "none": "-------", "unknown": "uuxuu--"}
    close = {"u": 2, "+": 2, "-": 1, "x": "x"}
    prices = {"f": [(name, d, 1, close[m]) for name, row in moves.items() for d, m in zip(days, row)]}
    found = {r.stock_symbol: (r.up_days, r.first_date, r.last_date) for r in longest_up_streaks(flag_rows(_rows(spark, prices))).collect()}
    assert found == {
        "over the year": (4, day("2008-12-30"), day("2009-01-06")),
        "twice": (2, day("2008-12-29"), day("2008-12-30")),
        "all": (7, day("2008-12-29"), day("2010-03-01")),
        "none": (0, None, None),
        "unknown": (2, day("2008-12-29"), day("2008-12-30")),
    }


def test_longest_streaks_of_corrected_and_nameless_prices(spark):
    dates = ["2009-01-02", "2009-01-05", "2009-01-06", "2009-01-07"]
    arrivals = {"old": datetime.datetime(2009, 2, 1), "new": datetime.datetime(2009, 3, 1)}
    prices = {
        "old": [(name, d, 1, 2) for name in ("AA", "", "BB") for d in dates] + [("CC", dates[0], 1, "x")],
        "new": [("AA", dates[1], 1, "x"), ("", dates[3], 2, 2), ("BB", dates[0], 1, "NaN"), ("BB", dates[2], 1, 3)],
    }
    rows = _rows(spark, prices, arrivals)
    current = latest_price_rows(flag_rows(rows.unionAll(rows)), ["is_up"])
    streaks = longest_up_streaks(current)
    assert streaks.schema.simpleString() == "struct<exchange:string,stock_symbol:string,up_days:bigint,first_date:date,last_date:date>"
    assert {r.stock_symbol: (r.up_days, r.first_date, r.last_date) for r in streaks.collect()} == {
        "AA": (2, day(dates[2]), day(dates[3])), None: (3, day(dates[0]), day(dates[2])),
        "BB": (3, day(dates[1]), day(dates[3])), "CC": (0, None, None),
    }
    assert multiset(longest_up_streaks(current.unionAll(current.where("is_up = 0"))).collect()) == multiset(streaks.collect())
    assert longest_up_streaks(current.where("is_up > 1")).count() == 0


def test_longest_streaks_equal_a_plain_count(spark):
    random.seed(4)
    start, expected, rows = day("2005-11-01"), {}, []
    for name in range(60):
        best, run = (0, None, None), []
        for k in sorted(random.sample(range(1_500), 200)):
            date, up = start + datetime.timedelta(k), random.random() < 0.1 * (name % 11)
            rows.append(("EX", str(name), date, int(up)))
            run = [*run, date] if up else []
            best = (len(run), run[0], run[-1]) if len(run) > best[0] else best
        expected[str(name)] = best
    flagged = spark.createDataFrame(rows, "exchange string, stock_symbol string, date date, is_up int").repartition(5)
    assert {r.stock_symbol: (r.up_days, r.first_date, r.last_date) for r in longest_up_streaks(flagged).collect()} == expected


def test_highs_and_lows_look_back_one_year(spark):
    prices = {"f": [("AA", "2008-01-01", 1, 5), ("AA", "2008-12-31", 1, 4), ("AA", "2009-01-02", 1, 4.5), ("AA", "2009-01-05", 1, 4.5), ("BB", "2009-01-02", 1, 7), ("BB", "2009-01-05", 1, "NaN")]}
    found = {r.date: (r.new_highs, r.new_lows, r.symbol_count) for r in yearly_highs_and_lows(_rows(spark, prices)).collect()}
    assert found == {day("2008-01-01"): (0, 0, 0), day("2008-12-31"): (0, 1, 1), day("2009-01-02"): (1, 0, 1), day("2009-01-05"): (0, 0, 1)}


def test_advance_decline_line(spark):
    prices = {"f": [("AA", "2009-01-02", 1, 5), ("AA", "2009-01-05", 1, 6), ("AA", "2009-01-07", 1, 6), ("BB", "2009-01-02", 1, 5), ("BB", "2009-01-05", 1, 7), ("BB", "2009-01-06", 1, "x"), ("BB", "2009-01-07", 1, 6)]}
    found = {r.date.day: tuple(r)[1:] for r in advance_decline_line(_rows(spark, prices)).collect()}
    assert found == {2: (0, 0, 0, 0), 5: (2, 0, 0, 2), 7: (0, 1, 1, 1)}


def test_missing_days_follow_the_exchange(spark):
    dates = [f"2009-01-{k:02d}" for k in (2, 5, 6, 7, 8, 9)]
    prices = {"f": [("AA", d, 1, 2) for d in dates] + [("BB", dates[k], 1, 2) for k in (0, 2, 2, 5)] + [("CC", dates[3], 1, 2), ("", dates[4], 1, 2)]}
    found = [tuple(r)[1:] for r in missing_price_days(_rows(spark, prices)).orderBy("first_missing").collect()]
    assert found == [("BB", day("2009-01-05"), day("2009-01-05"), 1), ("BB", day("2009-01-07"), day("2009-01-08"), 2)]


def _alerts(spark, scratch_dir, lines, name):
    """One more micro-batch with these lines."""
    lines.coalesce(1).write.parquet(f"{scratch_dir}/landing/{name}")
    return _caught_up(spark, scratch_dir)


def _caught_up(spark, scratch_dir):
    stream = streaming.landed_line_stream(spark, f"{scratch_dir}/landing")
    streaming.start_class_change_alerts(stream, f"{scratch_dir}/alerts", f"{scratch_dir}/checkpoint", state_partitions=2).awaitTermination()
    return {(r.stock_symbol, r.arrived_at.day, r.old_class, r.new_class) for r in spark.read.parquet(f"{scratch_dir}/alerts").collect()}


def test_alerts_survive_a_stop_between_write_and_commit(spark, scratch_dir):
    def lines(*deliveries):
        files = {f"{k}": [f"EX,{s},2009-01-{k:02d},1,2,1,{c},1,1" for s, c in rows] for k, rows in deliveries}
        return lines_df(spark, files, {name: datetime.datetime(2009, 2, int(name)) for name in files})

    first = lines((2, [("AA", 2), ("BB", "x")]), (3, [("AA", 1), ("BB", "x")]), (4, [("AA", 2), ("AA", 2), ("AA", 2)]))
    assert _alerts(spark, scratch_dir, first, "one") == {("AA", 3, "A", "B"), ("AA", 4, "B", "A")}
    second = {("AA", 3, "A", "B"), ("AA", 4, "B", "A"), ("BB", 5, None, "B"), ("AA", 6, "A", "C")}
    more = lines((5, [("BB", 2), ("AA", 2)]), (6, [("AA", 1)] * 12))
    found = _alerts(spark, scratch_dir, more, "two")
    assert found == {*second} - {("BB", 5, None, "B")} | {("BB", 5, None, "C")}
    # The query wrote its last batch but was stopped before it could say so.
    commits = f"{scratch_dir}/checkpoint/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    assert _caught_up(spark, scratch_dir) == found
    assert spark.read.parquet(f"{scratch_dir}/alerts").count() == len(found)


def test_alerts_count_a_symbol_without_grouping_in_pandas():
    """A market has many symbols with few rows each, so the time that each one takes counts."""

    class State:
        exists = False

        def update(self, value):
            self.get, self.exists = value, True

    day = pd.Timestamp
    part = pd.DataFrame({"arrived_at": [day("2009-02-03"), day("2009-02-02"), day("2009-02-02")], "up_count": [2.0, None, 1.0], "total_count": [3, 2, 1]})

    def seconds(work):
        def once():
            start = time.process_time()
            for _ in range(30):
                work()
            return time.process_time() - start

        return min(once() for _ in range(5))

    state = State()
    (found,) = _totals_over_time(("AA",), iter([part]), state)
    assert state.get == (3, True, 6)
    assert found.drop(columns=["stock_symbol", "arrived_at"]).fillna(-1).values.tolist() == [[-1, 0, 1, 3], [1, 3, 3, 6]]
    grouped = seconds(lambda: part.groupby("arrived_at").agg({"up_count": lambda x: x.sum(min_count=1), "total_count": "sum"}))
    assert seconds(lambda: list(_totals_over_time(("AA",), iter([part]), State()))) < grouped
