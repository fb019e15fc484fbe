"""A small price file whose answers can be checked by hand, read from a table and from raw files."""

import os

import pytest

from market_breadth.operators import symbol_classes, symbol_up_counts, flag_rows
from market_breadth.plans.pipelines import monthly_class_mix, symbol_class_totals
from market_breadth.sinks import month_mix_tuple_lines
from market_breadth.sources import ingest_price_lines, read_price_files
from tests.helpers import lines_df

HEADER = "exchange,stock_symbol,date,stock_price_open,stock_price_high,stock_price_low,stock_price_close,stock_volume,stock_price_adj_close"
# Made-up prices: a repeated header, a flat row and a row on each side of the year.
FILE = [
    HEADER,
    "EX,AAA,2009-01-02,10.00,11.50,9.50,11.00,1000,5.50",
    "EX,BBB,2009-01-02,20.00,21.50,19.50,21.00,2000,10.50",
    "EX,CCC,2009-01-02,30.00,31.50,29.50,31.00,3000,15.50",
    "EX,AAA,2009-01-05,11.00,12.50,10.50,12.00,1000,6.00",
    "EX,BBB,2009-01-05,21.00,22.50,20.50,22.00,2000,11.00",
    "EX,CCC,2009-01-05,31.00,31.50,30.50,31.00,3000,15.50",
    HEADER,
    "EX,AAA,2009-01-06,12.00,13.50,11.50,13.00,1000,6.50",
    "EX,BBB,2009-01-06,22.00,22.50,20.50,21.00,2000,10.50",
    "EX,BBB,2009-02-02,21.00,21.50,19.50,20.00,2000,10.00",
    "EX,CCC,2009-02-02,31.00,31.50,29.50,30.00,3000,15.00",
    "EX,CCC,2008-12-31,29.00,30.50,28.50,30.00,3000,15.00",
    "EX,DDD,2010-01-01,40.00,41.50,39.50,41.00,4000,20.50",
]
EXPECTED_TUPLES = {
    "(2009-01,33.33333333333333,33.33333333333333,33.33333333333333,0.0,3)",
    "(2009-02,0.0,0.0,0.0,100.0,1)",
}


def _check(rows):
    classes = {r.stock_symbol: r.class_label for r in symbol_classes(symbol_up_counts(flag_rows(rows))).collect()}
    assert classes == {"AAA": "A", "BBB": "B", "CCC": "C"}
    assert {tuple(r) for r in symbol_class_totals(rows).collect()} == {("A", 1), ("B", 1), ("C", 1)}
    assert {r.line for r in month_mix_tuple_lines(monthly_class_mix(rows)).collect()} == EXPECTED_TUPLES


def test_from_line_table(spark):
    _check(ingest_price_lines(lines_df(spark, {"prices/f.csv": FILE}), 2009))


@pytest.mark.parametrize("whole_files,split_bytes", [(True, None), (False, None), (False, 256)])
def test_from_raw_files(spark, scratch_dir, whole_files, split_bytes):
    folder = os.path.join(scratch_dir, "prices")
    os.makedirs(os.path.join(folder, "2009"))
    with open(os.path.join(folder, "2009", "a.csv"), "w") as f:
        f.write("\n".join(FILE) + "\n")
    with open(os.path.join(folder, "2009", ".b.csv.inprogress"), "w") as f:
        f.write("EX,ZZZ,2009-01-02,1,1,1,2,1,1\n")
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        for path in (folder, folder + "/*/*"):
            lines = read_price_files(spark, path, whole_files=whole_files)
            got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
            assert got == [("2009/a.csv", i + 1, line) for i, line in enumerate(FILE)]
        _check(ingest_price_lines(lines, 2009))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
