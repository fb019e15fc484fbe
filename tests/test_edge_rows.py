"""One-line price files that exercise the parsing rules, read tolerantly and strictly."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from market_breadth.operators import flag_rows, repeated_price_keys, symbol_up_counts
from market_breadth.plans.pipelines import strict_price_rows
from market_breadth.sources import ingest_price_lines, parse_price_lines, price_line_rejects, scan_price_files
from tests.helpers import lines_df

# Each case is the only data line of its file: (line, tolerant result, strict result).
# A result is (stock_symbol, up_count, total_count), None for no row, or "raises".
CASES = {
    "flat": ("EX,A,2009-01-02,10,12,9,10,100,11", ("A", 0, 1), ("A", 0, 1)),
    "nan_close": ("EX,A,2009-01-02,10,12,9,NaN,100,11", ("A", 0, 1), ("A", 0, 1)),
    "one_cent_large_price": ("EX,A,2009-01-02,131072.01,1,1,131072.02,100,11", ("A", 1, 1), ("A", 1, 1)),
    "empty_symbol": ("EX,,2009-01-02,10,12,9,11,100,11", (None, 1, 1), (None, 1, 1)),
    "bad_open": ("EX,A,2009-01-02,x,12,9,11,100,11", ("A", None, 1), "raises"),
    "empty_open": ("EX,A,2009-01-02,,12,9,11,100,11", ("A", None, 1), "raises"),
    "bad_open_other_year": ("EX,A,2008-01-02,x,12,9,11,100,11", None, None),
    "bad_unused_column": ("EX,A,2009-01-02,10,x,9,11,100,11", ("A", 1, 1), ("A", 1, 1)),
    "seven_fields": ("EX,A,2009-01-02,10,12,9,11", ("A", 1, 1), ("A", 1, 1)),
    "ten_fields": ("EX,A,2009-01-02,10,12,9,11,100,11,z", ("A", 1, 1), ("A", 1, 1)),
    "two_fields": ("EX,A", None, "raises"),
    "stray_quote": ('EX,"A,2009-01-02,10,12,9,11,100,11', ('"A', 1, 1), ('"A', 1, 1)),
    "other_date_format": ("EX,A,01/05/2009,10,12,9,11,100,11", None, "raises"),
    "impossible_date": ("EX,A,2009-02-30,10,12,9,11,100,11", None, "raises"),
    "compact_date": ("EX,A,20090105,10,12,9,11,100,11", None, "raises"),
    "year_zero": ("EX,A,0000-01-05,10,12,9,11,100,11", None, "raises"),
    "date_with_trailing_space": ("EX,A,2009-01-05 ,10,12,9,11,100,11", ("A", 1, 1), ("A", 1, 1)),
    "space_before_price": ("EX,A,2009-01-05, 10,12,9,11,100,11", ("A", 1, 1), ("A", 1, 1)),
    "padded_symbol": ("EX, A ,2009-01-05,10,12,9,11,100,11", (" A ", 1, 1), (" A ", 1, 1)),
    "exponent_price": ("EX,A,2009-01-05,1e1,12,9,11,100,11", ("A", None, 1), "raises"),
    "java_suffix_price": ("EX,A,2009-01-05,10d,12,9,11,100,11", ("A", None, 1), "raises"),
}


def _counts(rows):
    return [tuple(r) for r in symbol_up_counts(flag_rows(rows)).collect()]


@pytest.mark.parametrize("case", sorted(CASES))
def test_tolerant_read(spark, case):
    line, expected, _ = CASES[case]
    lines = lines_df(spark, {"drops/f.csv": [line]})
    assert _counts(ingest_price_lines(lines, 2009)) == ([] if expected is None else [expected])


@pytest.mark.parametrize("case", sorted(CASES))
def test_strict_read(spark, case):
    line, _, expected = CASES[case]
    lines = lines_df(spark, {"drops/f.csv": [line]})
    rows = strict_price_rows(lines, 2009)
    if expected == "raises":
        with pytest.raises(PySparkException, match="unreadable"):
            _counts(rows)
    else:
        assert _counts(rows) == ([] if expected is None else [expected])


def test_headers_blank_lines_and_repeats(spark):
    header = "exchange,stock_symbol,date,stock_price_open,stock_price_high,stock_price_low,stock_price_close,stock_volume,stock_price_adj_close"
    row = "EX,A,2009-01-02,10,12,9,11,100,11"
    lines = lines_df(
        spark,
        {
            "drops/headerless.csv": [row, "", row],
            "drops/header_only.csv": [header],
            "drops/mid_header.csv": [header, row, header, "   "],
        },
    )
    rows = ingest_price_lines(lines)
    assert rows.count() == 3  # the first line of a headerless file is kept; repeats count twice
    assert _counts(ingest_price_lines(lines, 2009)) == [("A", 3, 3)]
    kinds = parse_price_lines(lines).groupBy("header", "blank").count().collect()
    assert {(r.header, r.blank): r["count"] for r in kinds} == {(False, False): 3, (True, False): 3, (False, True): 2}
    # blank and white-space lines are not rejects, and headers are not data
    assert price_line_rejects(lines).count() == 0
    # the scan keeps headers and white space, drops only empty lines
    assert scan_price_files(lines).count() == 7


def test_hidden_files_are_never_read(spark):
    row = "EX,A,2009-01-02,10,12,9,11,100,11"
    lines = lines_df(
        spark,
        {
            "drops/EXA/2009/01/.daily.csv.inprogress": [row],
            "saved/_temporary/0/part-0": [row],
            "drops/EXA/2009/01/daily.csv": [row],
        },
    )
    assert ingest_price_lines(lines).select("file_name").collect()[0][0] == "drops/EXA/2009/01/daily.csv"
    assert scan_price_files(lines).count() == 1
    assert strict_price_rows(lines.union(lines_df(spark, {".hidden/junk.csv": ["junk"]})), 2009).count() == 1


def test_reject_reasons(spark):
    lines = lines_df(
        spark,
        {
            "drops/f.csv": [
                "EX,A,2009-02-30,10,12,9,11,100,11",
                "EX,A,2009-01-02,x,12,9,11,100,11",
                "EX,A,2009-01-02,10,12,9,NaN,100,11",
                "EX,A",
                "ünïcödé junk line, made up for the test",
            ]
        },
    )
    got = {r.line_no: r.reason for r in price_line_rejects(lines).collect()}
    assert got == {1: "bad_date", 2: "bad_price", 4: "bad_date", 5: "bad_date"}


def test_nan_is_not_up_and_null_flag_counts_in_total(spark):
    lines = lines_df(
        spark,
        {"drops/f.csv": ["EX,A,2009-01-02,NaN,12,9,11,100,11", "EX,A,2009-01-05,x,12,9,11,100,11", "EX,A,2009-01-06,10,12,9,11,100,11"]},
    )
    flags = flag_rows(ingest_price_lines(lines, 2009)).orderBy("line_no").select("is_up").collect()
    assert [r.is_up for r in flags] == [0, None, 1]
    assert _counts(ingest_price_lines(lines, 2009)) == [("A", 1, 3)]
    only_null = lines_df(spark, {"drops/g.csv": ["EX,B,2009-01-05,x,12,9,11,100,11"]})
    assert _counts(ingest_price_lines(only_null, 2009)) == [("B", None, 1)]
    assert ingest_price_lines(lines, 2009).where(F.col("stock_price_open").isNull()).count() == 1


def test_repeated_keys_are_counted_in_as_many_parts_as_asked(spark):
    files = {
        "a": ["EX,AA,2009-01-02,1,1,1,0.0,1,1", "EX,AA,2009-01-02,1,1,1,-0.0,1,1", "EX,BB,2009-01-02,1,1,1,NaN,1,1", "EX,,2009-01-02,1,1,1,x,1,1"],
        "b": ["EX,BB,2009-01-02,1,1,1,NaN,1,1", "EX,BB,2009-01-02,1,1,1,x,1,1", "EX,,2009-01-02,1,1,1,3,1,1", "EX,CC,2009-01-02,1,1,1,3,1,1"],
    }
    found = repeated_price_keys(ingest_price_lines(lines_df(spark, files)), partitions=19)
    assert found.rdd.getNumPartitions() == 19
    assert {(r.stock_symbol, r.row_count, r.file_count, r.close_values) for r in found.collect()} == {("AA", 2, 1, 1), ("BB", 3, 2, 2), (None, 2, 2, 2)}
