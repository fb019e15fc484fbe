"""Inputs built to have the counts behind answers recorded by earlier runs on the full price history.

These check cuts, arithmetic and output format against the published
results; they cannot show agreement on that (unpublished) price history.
An up row opens at 10 and closes at 11; any other row closes at 10.
"""

import datetime

from pyspark.sql import functions as F

from market_breadth.plans.pipelines import monthly_class_mix, symbol_class_totals
from market_breadth.sinks import month_mix_tuple_lines
from market_breadth.sources import ingest_price_lines
from tests.helpers import ARRIVAL, lines_df

# Part 1's recorded answer: symbols per class.
RECORDED_CLASS_TOTALS = {("A", 4), ("B", 2675), ("C", 152)}

# Part 2's recorded answer, as printed: (month, %A, %B, %C, %D, dates).
RECORDED_MONTH_MIX = {
    "(2009-01,9.090909090909092,40.909090909090914,9.090909090909092,40.909090909090914,22)",
    "(2009-02,10.0,30.0,35.0,25.0,20)",
    "(2009-03,22.727272727272727,18.181818181818183,40.909090909090914,18.181818181818183,22)",
    "(2009-04,22.727272727272727,50.0,22.727272727272727,4.545454545454546,22)",
    "(2009-05,19.047619047619047,33.33333333333333,33.33333333333333,14.285714285714285,21)",
    "(2009-06,4.545454545454546,40.909090909090914,40.909090909090914,13.636363636363635,22)",
    "(2009-07,21.73913043478261,47.82608695652174,21.73913043478261,8.695652173913043,23)",
    "(2009-08,4.761904761904762,47.61904761904761,38.095238095238095,9.523809523809524,21)",
    "(2009-09,22.727272727272727,31.818181818181817,36.36363636363637,9.090909090909092,22)",
    "(2009-10,4.545454545454546,45.45454545454545,27.27272727272727,22.727272727272727,22)",
    "(2009-11,14.285714285714285,42.857142857142854,33.33333333333333,9.523809523809524,21)",
    "(2009-12,0.0,50.0,40.909090909090914,9.090909090909092,22)",
}

# Dates per breadth class behind each recorded month: A, B, C, D.
MONTH_CLASS_DATES = {
    1: (2, 9, 2, 9), 2: (2, 6, 7, 5), 3: (5, 4, 9, 4), 4: (5, 11, 5, 1),
    5: (4, 7, 7, 3), 6: (1, 9, 9, 3), 7: (5, 11, 5, 2), 8: (1, 10, 8, 2),
    9: (5, 7, 8, 2), 10: (1, 10, 6, 5), 11: (3, 9, 7, 2), 12: (0, 11, 9, 2),
}


def test_symbol_class_totals_reproduce_recorded_answer(spark):
    # 2,831 symbols with 100 dates each; 4 have 68 up dates, 2,675 have 67 and 152 have 40.
    ids = spark.range(2831 * 100)
    symbol, day = F.floor(F.col("id") / 100), F.col("id") - F.floor(F.col("id") / 100) * 100
    ups = F.when(symbol < 4, 68).when(symbol < 4 + 2675, 67).otherwise(40)
    close = F.when(day < ups, F.lit("11")).otherwise(F.lit("10"))
    date = F.date_format(F.date_add(F.lit(datetime.date(2009, 1, 1)), day.cast("int")), "yyyy-MM-dd")
    line = F.concat_ws(",", F.lit("EX"), F.concat(F.lit("S"), symbol.cast("string")), date, F.lit("10"), F.lit("12"), F.lit("9"), close, F.lit("100"), F.lit("10"))
    lines = ids.select(
        F.concat(F.lit("prices/S"), symbol.cast("string"), F.lit(".csv")).alias("file_name"),
        (day + 1).alias("line_no"),
        line.alias("line"),
        F.lit(ARRIVAL).alias("arrived_at"),
    )
    got = {tuple(r) for r in symbol_class_totals(ingest_price_lines(lines, 2009)).collect()}
    assert got == RECORDED_CLASS_TOTALS


def test_monthly_class_mix_reproduces_recorded_answer(spark):
    # Each date has four symbols, of which 4 (A), 3 (B), 2 (C) or 1 (D) rise:
    # B, C and D sit exactly on their cuts.
    rows = []
    for month, per_class in MONTH_CLASS_DATES.items():
        day = 1
        for n_up, n_dates in zip((4, 3, 2, 1), per_class):
            for _ in range(n_dates):
                d = datetime.date(2009, month, day).isoformat()
                for s in range(4):
                    rows.append(f"EX,S{s},{d},10,12,9,{11 if s < n_up else 10},100,10")
                day += 1
    lines = lines_df(spark, {"prices/all.csv": rows})
    got = {r.line for r in month_mix_tuple_lines(monthly_class_mix(ingest_price_lines(lines, 2009))).collect()}
    assert got == RECORDED_MONTH_MIX
