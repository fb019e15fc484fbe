"""Sketch-based estimates against exact answers on the stored tables."""

import math

from pyspark.sql import functions as F

from market_breadth.plans import table_jobs as jobs


def test_up_pct_deciles_are_values_within_rank_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    quantiles = [tuple(r) for r in jobs.approx_symbol_up_pct_quantiles(spark, folder).orderBy("q").collect()]
    values = sorted(r.up_pct for r in jobs.symbol_classes(spark, folder).collect() if r.up_pct is not None)
    n = len(values)
    assert [round(q, 1) for q, _ in quantiles] == [round(0.1 * i, 1) for i in range(1, 10)]
    estimates = [v for _, v in quantiles]
    assert estimates == sorted(estimates)
    for q, v in quantiles:
        first_rank = values.index(v) + 1
        last_rank = n - values[::-1].index(v)
        target = math.ceil(q * n)
        assert first_rank - 0.01 * n <= target <= last_rank + 0.01 * n


def test_distinct_symbols_per_month_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.year_month: r.symbol_count for r in jobs.approx_distinct_symbols_per_month(spark, folder).collect()}
    rows = jobs.ingest_price_lines(spark, folder)
    truth = {
        r[0]: r[1]
        for r in rows.groupBy(F.date_format("date", "yyyy-MM")).agg(F.count_distinct("stock_symbol")).collect()
    }
    assert set(got) == set(truth)
    within = sum(abs(got[m] - truth[m]) <= 0.05 * truth[m] for m in got)
    assert within >= 0.95 * len(got)
    assert min(got.values()) >= 1
