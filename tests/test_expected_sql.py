"""Every batch job against its expected-result SQL on DuckDB, over the small and the odd tables."""

import pytest

from market_breadth.plans import expected_sql as sql
from market_breadth.plans import table_jobs as jobs
from tests.helpers import duckdb_rows, multiset, tables_dir

CASES = {
    "scan_price_files": sql.SCANNED_PRICE_FIELDS_SQL,
    "ingest_price_lines": sql.INGESTED_PRICE_ROWS_SQL,
    "price_line_rejects": sql.PRICE_LINE_REJECTS_SQL,
    "ingest_daily_quotes": sql.INGESTED_QUOTE_ROWS_SQL,
    "daily_quote_rejects": sql.DAILY_QUOTE_REJECTS_SQL,
    "upsert_price_rows": sql.LATEST_PRICE_ROWS_SQL,
    "prices_as_known_on": sql.PRICE_VERSIONS_SQL,
    "longest_up_streaks": sql.LONGEST_UP_STREAKS_SQL,
    "yearly_highs_and_lows": sql.YEARLY_HIGHS_AND_LOWS_SQL,
    "advance_decline_line": sql.ADVANCE_DECLINE_LINE_SQL,
    "missing_price_days": sql.MISSING_PRICE_DAYS_SQL,
    "price_correction_log": sql.PRICE_CORRECTIONS_SQL,
    "extend_saved_daily_counts": sql.EXTENDED_DAILY_COUNTS_SQL,
    "up_share_by_symbol_and_day_class": sql.UP_SHARE_BY_CLASSES_SQL,
    "price_file_audit": sql.PRICE_FILE_AUDIT_SQL,
    "read_saved_symbol_counts": sql.SAVED_SYMBOL_COUNTS_SQL,
    "read_saved_daily_counts": sql.SAVED_DAILY_COUNTS_SQL,
    "read_saved_month_counts": sql.SAVED_MONTH_COUNTS_SQL,
    "price_up_flags": sql.PRICE_UP_FLAGS_SQL,
    "symbol_up_counts": sql.SYMBOL_UP_COUNTS_SQL,
    "symbol_classes": sql.SYMBOL_CLASSES_SQL,
    "daily_up_counts": sql.DAILY_UP_COUNTS_SQL,
    "daily_classes": sql.DAILY_CLASSES_SQL,
    "daily_class_flags": sql.DAILY_CLASS_FLAGS_SQL,
    "monthly_class_counts": sql.MONTHLY_CLASS_COUNTS_SQL,
    "save_symbol_counts": sql.SAVED_SYMBOL_COUNT_LINES_SQL,
    "save_daily_counts": sql.SAVED_DAILY_COUNT_LINES_SQL,
    "save_month_counts": sql.SAVED_MONTH_COUNT_LINES_SQL,
    "month_mix_tuple_text": sql.MONTH_MIX_TUPLE_TEXT_SQL,
    "class_totals_text": sql.CLASS_TOTALS_TEXT_SQL,
    "symbol_class_totals": sql.SYMBOL_CLASS_TOTALS_SQL,
    "monthly_class_mix": sql.MONTHLY_CLASS_MIX_SQL,
    "symbol_classes_typed": sql.SYMBOL_CLASSES_TYPED_SQL,
    "daily_classes_typed": sql.DAILY_CLASSES_TYPED_SQL,
    "symbol_class_totals_typed": sql.SYMBOL_CLASS_TOTALS_TYPED_SQL,
    "monthly_class_mix_typed": sql.MONTHLY_CLASS_MIX_TYPED_SQL,
    "symbol_class_totals_all_sources": sql.SYMBOL_CLASS_TOTALS_ALL_SOURCES_SQL,
    "symbol_classes_all_sources": sql.SYMBOL_CLASSES_ALL_SOURCES_SQL,
    "daily_breadth_typed": sql.DAILY_BREADTH_TYPED_SQL,
    "exchange_monthly_class_mix": sql.EXCHANGE_MONTHLY_CLASS_MIX_SQL,
    "weekday_class_mix": sql.WEEKDAY_CLASS_MIX_SQL,
    "resume_symbol_classes": sql.RESUMED_SYMBOL_CLASSES_SQL,
    "resume_symbol_class_totals": sql.RESUMED_SYMBOL_CLASS_TOTALS_SQL,
    "resume_monthly_class_counts": sql.RESUMED_MONTHLY_CLASS_COUNTS_SQL,
    "resume_monthly_class_mix": sql.RESUMED_MONTHLY_CLASS_MIX_SQL,
    "month_mix_from_saved_counts": sql.MONTH_MIX_FROM_SAVED_COUNTS_SQL,
    "symbol_classes_by_year": sql.SYMBOL_CLASSES_BY_YEAR_SQL,
    "symbol_class_totals_by_year": sql.SYMBOL_CLASS_TOTALS_BY_YEAR_SQL,
    "monthly_class_mix_all_years": sql.MONTHLY_CLASS_MIX_ALL_YEARS_SQL,
    "daily_breadth": sql.DAILY_BREADTH_SQL,
    "class_transition_counts": sql.CLASS_TRANSITION_COUNTS_SQL,
    "exchange_symbol_class_totals": sql.EXCHANGE_SYMBOL_CLASS_TOTALS_SQL,
    "monthly_symbol_class_totals": sql.MONTHLY_SYMBOL_CLASS_TOTALS_SQL,
    "repeated_price_keys": sql.REPEATED_PRICE_KEYS_SQL,
    "daily_symbol_coverage": sql.DAILY_SYMBOL_COVERAGE_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_expected_sql(spark, data_root, tables, name):
    folder = tables_dir(data_root, tables)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, CASES[name])
    assert df.columns == cols
    assert multiset(df.collect()) == multiset(expected)
