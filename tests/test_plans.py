"""Physical plans of the two answers: one narrow scan, two exchanges, no Python."""

import re

import pytest

from market_breadth.plans import pipelines, table_jobs
from market_breadth.sources import ingest_price_lines, read_price_lines_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("answer", [pipelines.symbol_class_totals, pipelines.monthly_class_mix])
def test_answer_plan_shape(spark, data_root, answer):
    lines = read_price_lines_table(spark, f"{data_root}/sf0.001/price_lines.parquet")
    plan = _plan(answer(ingest_price_lines(lines, 2009)))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<file_name:string,line:string>" in plan
    assert re.search(r"Contains\(line#\d+, 2009-\)", plan)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan
    # partial aggregation before each exchange
    assert plan.count("partial_") >= 2


def test_upsert_reduces_before_the_exchange(spark, data_root):
    from market_breadth.operators import latest_price_rows

    lines = read_price_lines_table(spark, f"{data_root}/sf0.001/price_lines.parquet")
    plan = _plan(latest_price_rows(ingest_price_lines(lines)))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_typed_rows_match_each_date_twice_at_most(spark, data_root):
    rows = ingest_price_lines(read_price_lines_table(spark, f"{data_root}/sf0.001/price_lines.parquet"))
    # Once to leave out undated lines and once for the date itself.
    assert _plan(rows).count("regexp_extract(") == 2


def test_highs_and_lows_shuffle_only_the_adjusted_close(spark, data_root):
    plan = _plan(table_jobs.yearly_highs_and_lows(spark, f"{data_root}/sf0.001"))
    assert "stock_price_adj_close" in plan
    for unused in ("stock_price_open", "stock_price_high", "stock_price_low", "stock_price_close", "stock_volume"):
        assert unused not in plan


def test_price_versions_shuffle_rows_once(spark, data_root):
    plan = _plan(table_jobs.prices_as_known_on(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1


def test_longest_streaks_shuffle_dates_and_up_flags(spark, data_root):
    plan = _plan(table_jobs.longest_up_streaks(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "collect_list" not in plan
    for unused in ("stock_price_high", "stock_price_low", "stock_volume", "stock_price_adj_close"):
        assert unused not in plan
