"""Generic text steps: split, cast in both modes, header removal, year filter, TSV and tuple writers."""

import datetime
import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T
from market_breadth.plans.pipelines import monthly_class_mix, symbol_class_totals
from market_breadth.sinks import write_tsv, write_tuple_text
from market_breadth.schemas import DAILY_QUOTES
from market_breadth.sources import (
    ingest_daily_quotes,
    load_typed_quotes,
    ingest_price_lines,
    read_price_lines_table,
    read_tsv,
    split_price_lines,
)
from tests.helpers import lines_df, multiset

HEADER = "exchange,stock_symbol,date,stock_price_open,stock_price_high,stock_price_low,stock_price_close,stock_volume,stock_price_adj_close"


def test_split_pads_drops_extra_fields_and_skips_empty_lines(spark):
    lines = lines_df(spark, {"f.csv": ["EX,A", "", "EX,A,2009-01-02,1,2,3,4,5,6,7", "EX,,2009-01-02,,2,3,4,5,6"]})
    got = [tuple(r)[2:] for r in split_price_lines(lines.drop("arrived_at")).orderBy("line_no").collect()]
    assert got == [
        ("EX", "A", None, None, None, None, None, None, None),
        ("EX", "A", "2009-01-02", "1", "2", "3", "4", "5", "6"),
        ("EX", None, "2009-01-02", None, "2", "3", "4", "5", "6"),
    ]


SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("d", T.DateType()),
    ]
)


def test_tsv_round_trip_and_tuple_text(spark, scratch_dir):
    rows = [("a", 1, 0.1, datetime.date(2009, 1, 2)), (None, None, None, None), ("b c", -3, 1e-5, datetime.date(2009, 12, 31))]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(scratch_dir, "tsv")
    write_tsv(df, path)
    assert multiset(read_tsv(spark, path, SCHEMA).collect()) == multiset(rows)
    tuples = os.path.join(scratch_dir, "tuples")
    write_tuple_text(df.where("n = 1"), tuples, order_by=["name"])
    with open(glob.glob(os.path.join(tuples, "part-*"))[0]) as f:
        assert f.read() == "(a,1,0.1,2009-01-02)\n"


@pytest.mark.parametrize("line", ["a\t1\t0.5", "a\t1\t0.5\t2009-01-02\tz", "a\tx\t0.5\t2009-01-02", "a\t1\t0.5\t2009-02-30"])
def test_read_tsv_fails_on_malformed_lines(spark, scratch_dir, line):
    path = os.path.join(scratch_dir, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-00000"), "w") as f:
        f.write(line + "\n")
    with pytest.raises(PySparkException, match="malformed line"):
        read_tsv(spark, path, SCHEMA).collect()


def test_typed_load_of_raw_lines(spark):
    # Made-up lines: a header, a junk price, a short line and a hidden file.
    lines = lines_df(
        spark,
        {
            "quotes/a.csv": [HEADER, "EXB,QQQ,2009-01-02,10,x,9, 11,100,5", "EXB,QQQ", ""],
            "quotes/.b.csv.inprogress": ["EXB,ZZZ,2009-01-02,1,1,1,1,1,1"],
        },
    )
    typed = load_typed_quotes(lines)
    assert typed.columns == list(DAILY_QUOTES.fieldNames())
    got = [tuple(r) for r in typed.collect()]
    assert ("EXB", "QQQ", "2009-01-02", 10.0, None, 9.0, 11.0, 100.0, 5.0) in got
    assert ("EXB", "QQQ", None, None, None, None, None, None, None) in got
    assert len(got) == 3  # the header row stays for the cleaning step
    cleaned = ingest_daily_quotes(typed)
    assert [tuple(r)[:4] for r in cleaned.collect()] == [("EXB", "QQQ", datetime.date(2009, 1, 2), 10.0)]
