"""Invariants of the two answers on the stored tables."""

import pytest
from pyspark.sql import functions as F

from market_breadth.plans.pipelines import monthly_class_mix, symbol_class_totals
from market_breadth.operators import daily_classes, daily_up_counts, flag_rows
from market_breadth.sources import ingest_price_lines, read_price_lines_table
from tests.helpers import multiset, tables_dir


@pytest.fixture(params=["sf0.001", "odd"])
def lines(request, spark, data_root):
    return read_price_lines_table(spark, f"{tables_dir(data_root, request.param)}/price_lines.parquet")


def test_class_totals_add_up_to_the_symbols(lines):
    rows = ingest_price_lines(lines, 2009)
    symbols = rows.select("stock_symbol").distinct().count()  # a null symbol is one symbol
    assert sum(r.symbol_count for r in symbol_class_totals(rows).collect()) == symbols


def test_shares_add_up_to_100_when_every_date_has_a_class(lines):
    rows = ingest_price_lines(lines, 2009)
    classless = {
        r.year_month
        for r in daily_classes(daily_up_counts(flag_rows(rows))).where(F.col("class_label").isNull()).collect()
    }
    days = rows.select("date").distinct().count()
    mix = monthly_class_mix(rows).collect()
    assert sum(r.day_count for r in mix) == days
    for r in mix:
        total = r.pct_a + r.pct_b + r.pct_c + r.pct_d
        if r.year_month in classless:
            assert total < 100.0 + 1e-9
        else:
            assert abs(total - 100.0) < 1e-9


def test_order_and_partitioning_change_nothing(lines):
    shuffled = lines.repartition(7, "line").orderBy(F.col("line_no").desc(), "file_name")
    for answer in (symbol_class_totals, monthly_class_mix):
        assert multiset(answer(ingest_price_lines(shuffled, 2009)).collect()) == multiset(
            answer(ingest_price_lines(lines, 2009)).collect()
        )
