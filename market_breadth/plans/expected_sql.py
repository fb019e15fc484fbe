"""Expected-result SQL for the batch jobs, written for DuckDB over the same tables.

Each constant states, independently of the DataFrame code, what one job
returns. The tests run it on DuckDB with the input tables registered as views
under their names (``price_lines``, ``daily_quotes``, ``symbol_count_lines``,
``daily_count_lines``, ``month_count_lines``) and compare the multisets of
rows. Jobs whose result is an estimate or an error have no constant.
"""

# Lines of price files, split and typed. Hidden files have a path component
# starting with '.' or '_'; a header has 'stock_symbol' as its second field or
# 'date' as its third; dates must be real yyyy-MM-dd days; prices must be
# decimal numbers or NaN, with white space around them allowed.
PARSED_PRICE_LINES_CTE = r"""
WITH split_lines AS (
  SELECT file_name, line_no, line, arrived_at,
         regexp_matches(file_name, '(^|/)[._]') AS hidden,
         regexp_full_match(line, '\s*') AS blank,
         string_split(line, ',') AS p
  FROM price_lines
), fields AS (
  SELECT *,
         nullif(p[1], '') AS f_exchange, nullif(p[2], '') AS f_symbol, nullif(p[3], '') AS f_date,
         nullif(p[4], '') AS f_open, nullif(p[5], '') AS f_high, nullif(p[6], '') AS f_low,
         nullif(p[7], '') AS f_close, nullif(p[8], '') AS f_volume, nullif(p[9], '') AS f_adj,
         CAST(try_strptime(nullif(regexp_extract(nullif(p[3], ''), '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), ''), '%Y-%m-%d') AS DATE) AS d0
  FROM split_lines
), parsed AS (
  SELECT *,
         coalesce(f_symbol = 'stock_symbol', false) OR coalesce(f_date = 'date', false) AS header,
         CASE WHEN year(d0) >= 1 THEN d0 END AS d,
         CASE WHEN regexp_full_match(f_open, '\s*([+-]?(\d+(\.\d*)?|\.\d+)|NaN)\s*') THEN TRY_CAST(trim(f_open) AS DOUBLE) END AS v_open,
         CASE WHEN regexp_full_match(f_high, '\s*([+-]?(\d+(\.\d*)?|\.\d+)|NaN)\s*') THEN TRY_CAST(trim(f_high) AS DOUBLE) END AS v_high,
         CASE WHEN regexp_full_match(f_low, '\s*([+-]?(\d+(\.\d*)?|\.\d+)|NaN)\s*') THEN TRY_CAST(trim(f_low) AS DOUBLE) END AS v_low,
         CASE WHEN regexp_full_match(f_close, '\s*([+-]?(\d+(\.\d*)?|\.\d+)|NaN)\s*') THEN TRY_CAST(trim(f_close) AS DOUBLE) END AS v_close,
         CASE WHEN regexp_full_match(f_volume, '\s*([+-]?(\d+(\.\d*)?|\.\d+)|NaN)\s*') THEN TRY_CAST(trim(f_volume) AS DOUBLE) END AS v_volume,
         CASE WHEN regexp_full_match(f_adj, '\s*([+-]?(\d+(\.\d*)?|\.\d+)|NaN)\s*') THEN TRY_CAST(trim(f_adj) AS DOUBLE) END AS v_adj
  FROM fields
), price_rows AS (
  SELECT file_name, line_no, arrived_at,
         f_exchange AS exchange, f_symbol AS stock_symbol, d AS date,
         v_open AS stock_price_open, v_high AS stock_price_high, v_low AS stock_price_low,
         v_close AS stock_price_close, v_volume AS stock_volume,
         v_adj AS stock_price_adj_close
  FROM parsed
  WHERE NOT hidden AND NOT header AND d IS NOT NULL
), flagged AS (
  SELECT *,
         stock_price_close - stock_price_open AS price_change,
         CASE WHEN stock_price_open IS NULL OR stock_price_close IS NULL THEN NULL
              WHEN isnan(stock_price_close - stock_price_open) THEN 0
              WHEN stock_price_close - stock_price_open > 0 THEN 1 ELSE 0 END AS is_up
  FROM price_rows
)
"""

# Rows of the typed quote load with a real date, header rows removed.
QUOTE_ROWS_CTE = r"""
WITH quote_dates AS (
  SELECT exchange, stock_symbol,
         CAST(try_strptime(nullif(regexp_extract(date, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), ''), '%Y-%m-%d') AS DATE) AS d0,
         stock_price_open, stock_price_high, stock_price_low, stock_price_close, stock_volume, stock_price_adj_close
  FROM daily_quotes
  WHERE NOT (coalesce(stock_symbol = 'stock_symbol', false) OR coalesce(date = 'date', false))
), quote_rows AS (
  SELECT exchange, stock_symbol, CASE WHEN year(d0) >= 1 THEN d0 END AS date,
         stock_price_open, stock_price_high, stock_price_low, stock_price_close, stock_volume, stock_price_adj_close
  FROM quote_dates
), quote_flagged AS (
  SELECT *,
         CASE WHEN stock_price_open IS NULL OR stock_price_close IS NULL THEN NULL
              WHEN isnan(stock_price_close - stock_price_open) THEN 0
              WHEN stock_price_close - stock_price_open > 0 THEN 1 ELSE 0 END AS is_up
  FROM quote_rows WHERE date IS NOT NULL
)
"""

SYMBOL_CLASS = "CASE WHEN up IS NULL THEN NULL WHEN up * 100 > 67 * total THEN 'A' WHEN up * 100 > 40 * total THEN 'B' ELSE 'C' END"
DAY_CLASS = (
    "CASE WHEN up IS NULL THEN NULL WHEN up * 100 > 75 * total THEN 'A' WHEN up * 100 > 50 * total THEN 'B' "
    "WHEN up * 100 > 25 * total THEN 'C' ELSE 'D' END"
)
PCT = "CAST(up AS DOUBLE) / CAST(total AS DOUBLE) * 100"

SCANNED_PRICE_FIELDS_SQL = PARSED_PRICE_LINES_CTE + """
SELECT file_name, line_no, f_exchange AS exchange, f_symbol AS stock_symbol, f_date AS date,
       f_open AS stock_price_open, f_high AS stock_price_high, f_low AS stock_price_low,
       f_close AS stock_price_close, f_volume AS stock_volume, f_adj AS stock_price_adj_close
FROM parsed WHERE NOT hidden AND line <> ''
"""

INGESTED_PRICE_ROWS_SQL = PARSED_PRICE_LINES_CTE + """
SELECT file_name, line_no, exchange, stock_symbol, date, stock_price_open, stock_price_high,
       stock_price_low, stock_price_close, stock_volume, stock_price_adj_close
FROM price_rows
"""

PRICE_LINE_REJECTS_SQL = PARSED_PRICE_LINES_CTE + """
SELECT file_name, line_no, line,
       CASE WHEN d IS NULL THEN 'bad_date' ELSE 'bad_price' END AS reason
FROM parsed
WHERE NOT hidden AND NOT header AND NOT blank
  AND (d IS NULL OR v_open IS NULL OR v_close IS NULL)
"""

INGESTED_QUOTE_ROWS_SQL = QUOTE_ROWS_CTE + """
SELECT * FROM quote_rows WHERE date IS NOT NULL
"""

DAILY_QUOTE_REJECTS_SQL = r"""
WITH considered AS (
  SELECT *,
         CAST(try_strptime(nullif(regexp_extract(date, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), ''), '%Y-%m-%d') AS DATE) AS d0
  FROM daily_quotes
  WHERE NOT (coalesce(stock_symbol = 'stock_symbol', false) OR coalesce(date = 'date', false))
), checked AS (
  SELECT *, CASE WHEN year(d0) >= 1 THEN d0 END AS d FROM considered
)
SELECT exchange, stock_symbol, date, stock_price_open, stock_price_high, stock_price_low,
       stock_price_close, stock_volume, stock_price_adj_close,
       CASE WHEN d IS NULL THEN 'bad_date' ELSE 'bad_price' END AS reason
FROM checked
WHERE d IS NULL OR stock_price_open IS NULL OR stock_price_close IS NULL
"""

LATEST_PRICE_ROWS_SQL = PARSED_PRICE_LINES_CTE + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY exchange, stock_symbol, date
                               ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
  FROM price_rows
)
SELECT exchange, stock_symbol, date, stock_price_open, stock_price_high, stock_price_low,
       stock_price_close, stock_volume, stock_price_adj_close, file_name, line_no, arrived_at
FROM ranked WHERE rn = 1
"""

_CURRENT_PRICES_CTE = LATEST_PRICE_ROWS_SQL.replace("SELECT exchange, stock_symbol, date, stock_price_open", ", current_prices AS (SELECT exchange, stock_symbol, date, stock_price_open") + ")"

PRICE_VERSIONS_SQL = PARSED_PRICE_LINES_CTE + """
, arrivals AS (
  SELECT *, row_number() OVER (PARTITION BY exchange, stock_symbol, date, arrived_at ORDER BY file_name DESC, line_no DESC) AS rn
  FROM price_rows
)
SELECT exchange, stock_symbol, date, arrived_at AS known_from,
       lead(arrived_at) OVER (PARTITION BY exchange, stock_symbol, date ORDER BY arrived_at) AS known_until,
       stock_price_open, stock_price_high, stock_price_low, stock_price_close, stock_volume, stock_price_adj_close, file_name, line_no
FROM arrivals WHERE rn = 1
"""

LONGEST_UP_STREAKS_SQL = _CURRENT_PRICES_CTE + """
, numbered AS (
  SELECT exchange, stock_symbol, date, coalesce(stock_price_close - stock_price_open > 0 AND NOT isnan(stock_price_close - stock_price_open), false) AS up,
         row_number() OVER (PARTITION BY exchange, stock_symbol ORDER BY date) AS place
  FROM current_prices
), runs AS (
  SELECT exchange, stock_symbol, count(*) AS days, min(date) AS first_date, max(date) AS last_date
  FROM (SELECT *, place - row_number() OVER (PARTITION BY exchange, stock_symbol ORDER BY date) AS run FROM numbered WHERE up)
  GROUP BY exchange, stock_symbol, run
), ranked_runs AS (
  SELECT *, row_number() OVER (PARTITION BY exchange, stock_symbol ORDER BY days DESC, first_date) AS place FROM runs
)
SELECT s.exchange, s.stock_symbol, coalesce(r.days, 0) AS up_days, r.first_date, r.last_date
FROM (SELECT DISTINCT exchange, stock_symbol FROM current_prices) s LEFT JOIN ranked_runs r
  ON r.exchange IS NOT DISTINCT FROM s.exchange AND r.stock_symbol IS NOT DISTINCT FROM s.stock_symbol AND r.place = 1
"""

_CLOSES_CTE = _CURRENT_PRICES_CTE + """
, closes AS (
  SELECT exchange, stock_symbol, date, stock_price_adj_close AS price FROM current_prices
  WHERE stock_price_adj_close IS NOT NULL AND NOT isnan(stock_price_adj_close)
)
"""

YEARLY_HIGHS_AND_LOWS_SQL = _CLOSES_CTE + """
, compared AS (
  SELECT date, price, max(price) OVER past_year AS high, min(price) OVER past_year AS low FROM closes
  WINDOW past_year AS (PARTITION BY exchange, stock_symbol ORDER BY date RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)
SELECT date, count(*) FILTER (WHERE price > high) AS new_highs, count(*) FILTER (WHERE price < low) AS new_lows, count(high) AS symbol_count
FROM compared GROUP BY date
"""

ADVANCE_DECLINE_LINE_SQL = _CLOSES_CTE + """
, moves AS (
  SELECT date, sign(price - lag(price) OVER (PARTITION BY exchange, stock_symbol ORDER BY date)) AS move FROM closes
), days AS (
  SELECT date, count(*) FILTER (WHERE move = 1) AS advances, count(*) FILTER (WHERE move = -1) AS declines,
         count(*) FILTER (WHERE move = 0) AS unchanged
  FROM moves GROUP BY date
)
SELECT *, CAST(sum(advances - declines) OVER (ORDER BY date) AS BIGINT) AS ad_line FROM days
"""

MISSING_PRICE_DAYS_SQL = PARSED_PRICE_LINES_CTE + """
, held AS (SELECT DISTINCT exchange, stock_symbol, date FROM price_rows WHERE exchange IS NOT NULL AND stock_symbol IS NOT NULL)
, trading AS (SELECT exchange, date, row_number() OVER (PARTITION BY exchange ORDER BY date) AS number FROM (SELECT DISTINCT exchange, date FROM held))
, spans AS (SELECT exchange, stock_symbol, min(date) AS first_date, max(date) AS last_date FROM held GROUP BY exchange, stock_symbol)
, missed AS (
  SELECT s.exchange, s.stock_symbol, t.date, t.number - row_number() OVER (PARTITION BY s.exchange, s.stock_symbol ORDER BY t.date) AS run
  FROM spans s JOIN trading t ON t.exchange = s.exchange AND t.date BETWEEN s.first_date AND s.last_date
  ANTI JOIN held h ON h.exchange = s.exchange AND h.stock_symbol = s.stock_symbol AND h.date = t.date
)
SELECT exchange, stock_symbol, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing_days
FROM missed GROUP BY exchange, stock_symbol, run
"""

PRICE_FILE_AUDIT_SQL = PARSED_PRICE_LINES_CTE + """
SELECT file_name,
       bool_or(hidden) AS hidden,
       max(arrived_at) AS arrived_at,
       count(*) AS line_count,
       count(*) FILTER (WHERE header) AS header_count,
       count(*) FILTER (WHERE line = '') AS blank_count,
       count(*) FILTER (WHERE NOT hidden AND NOT header AND d IS NOT NULL) AS row_count,
       count(*) FILTER (WHERE NOT hidden AND NOT header AND NOT blank
                          AND (d IS NULL OR v_open IS NULL OR v_close IS NULL)) AS reject_count,
       min(d) FILTER (WHERE NOT hidden AND NOT header) AS first_date,
       max(d) FILTER (WHERE NOT hidden AND NOT header) AS last_date
FROM parsed GROUP BY file_name
"""

PRICE_UP_FLAGS_SQL = PARSED_PRICE_LINES_CTE + """
SELECT file_name, line_no, stock_symbol, date, price_change, CAST(is_up AS INTEGER) AS is_up
FROM flagged WHERE year(date) = 2009
"""

SYMBOL_UP_COUNTS_SQL = PARSED_PRICE_LINES_CTE + """
SELECT stock_symbol, CAST(sum(is_up) AS BIGINT) AS up_count, count(*) AS total_count
FROM flagged WHERE year(date) = 2009 GROUP BY stock_symbol
"""

CLASS_CHANGES_SQL = PARSED_PRICE_LINES_CTE + f"""
, arrivals AS (
  SELECT stock_symbol, arrived_at, sum(is_up) AS up, count(*) AS total
  FROM flagged WHERE year(date) = 2009 GROUP BY stock_symbol, arrived_at
), counts AS (
  SELECT stock_symbol, arrived_at, sum(up) OVER so_far AS up, sum(total) OVER so_far AS total
  FROM arrivals WINDOW so_far AS (PARTITION BY stock_symbol ORDER BY arrived_at)
), classes AS (
  SELECT stock_symbol, arrived_at, {SYMBOL_CLASS} AS new_class FROM counts
), changes AS (
  SELECT *, lag(new_class) OVER arrival AS old_class, row_number() OVER arrival AS number
  FROM classes WINDOW arrival AS (PARTITION BY stock_symbol ORDER BY arrived_at)
)
SELECT stock_symbol, arrived_at, old_class, new_class FROM changes WHERE number > 1 AND old_class IS DISTINCT FROM new_class
"""

SYMBOL_CLASSES_SQL = PARSED_PRICE_LINES_CTE + f"""
, counts AS (
  SELECT stock_symbol, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged WHERE year(date) = 2009 GROUP BY stock_symbol
)
SELECT stock_symbol, up AS up_count, total AS total_count, {PCT} AS up_pct, {SYMBOL_CLASS} AS class_label
FROM counts
"""

SYMBOL_CLASS_TOTALS_SQL = PARSED_PRICE_LINES_CTE + f"""
, counts AS (
  SELECT stock_symbol, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged WHERE year(date) = 2009 GROUP BY stock_symbol
)
SELECT {SYMBOL_CLASS} AS class_label, count(*) AS symbol_count FROM counts GROUP BY 1
"""

CLASS_TOTALS_TEXT_SQL = PARSED_PRICE_LINES_CTE + f"""
, counts AS (
  SELECT stock_symbol, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged WHERE year(date) = 2009 GROUP BY stock_symbol
), totals AS (
  SELECT {SYMBOL_CLASS} AS class_label, count(*) AS symbol_count FROM counts GROUP BY 1
)
SELECT coalesce(class_label, '') || chr(9) || CAST(symbol_count AS VARCHAR) AS line FROM totals
"""

DAILY_UP_COUNTS_SQL = PARSED_PRICE_LINES_CTE + """
SELECT date, CAST(sum(is_up) AS BIGINT) AS up_count, count(*) AS total_count
FROM flagged WHERE year(date) = 2009 GROUP BY date
"""

DAILY_CLASSES_SQL = PARSED_PRICE_LINES_CTE + f"""
, counts AS (
  SELECT date, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged WHERE year(date) = 2009 GROUP BY date
)
SELECT date, strftime(date, '%Y-%m') AS year_month, up AS up_count, total AS total_count,
       {PCT} AS up_pct, {DAY_CLASS} AS class_label
FROM counts
"""

DAILY_CLASS_FLAGS_SQL = PARSED_PRICE_LINES_CTE + f"""
, counts AS (
  SELECT date, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged WHERE year(date) = 2009 GROUP BY date
), classes AS (SELECT date, {DAY_CLASS} AS c FROM counts)
SELECT date, strftime(date, '%Y-%m') AS year_month,
       CAST(coalesce(c = 'A', false) AS INTEGER) AS is_a, CAST(coalesce(c = 'B', false) AS INTEGER) AS is_b,
       CAST(coalesce(c = 'C', false) AS INTEGER) AS is_c, CAST(coalesce(c = 'D', false) AS INTEGER) AS is_d,
       1 AS one
FROM classes
"""


def _month_counts(rows_filter: str, source: str = "flagged") -> str:
    return f"""
, counts AS (
  SELECT date, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM {source} WHERE {rows_filter} GROUP BY date
), classes AS (SELECT strftime(date, '%Y-%m') AS year_month, {DAY_CLASS} AS c FROM counts)
, month_counts AS (
  SELECT year_month,
         count(*) FILTER (WHERE c = 'A') AS n_a, count(*) FILTER (WHERE c = 'B') AS n_b,
         count(*) FILTER (WHERE c = 'C') AS n_c, count(*) FILTER (WHERE c = 'D') AS n_d,
         count(*) AS day_count
  FROM classes GROUP BY year_month
)
"""


MIX = """
SELECT year_month,
       CAST(n_a AS DOUBLE) / day_count * 100 AS pct_a, CAST(n_b AS DOUBLE) / day_count * 100 AS pct_b,
       CAST(n_c AS DOUBLE) / day_count * 100 AS pct_c, CAST(n_d AS DOUBLE) / day_count * 100 AS pct_d,
       day_count
FROM month_counts
"""

MONTHLY_CLASS_COUNTS_SQL = PARSED_PRICE_LINES_CTE + _month_counts("year(date) = 2009") + "SELECT * FROM month_counts\n"

MONTHLY_CLASS_MIX_SQL = PARSED_PRICE_LINES_CTE + _month_counts("year(date) = 2009") + MIX

MONTHLY_CLASS_MIX_ALL_YEARS_SQL = PARSED_PRICE_LINES_CTE + _month_counts("true") + MIX

MONTHLY_CLASS_MIX_TYPED_SQL = QUOTE_ROWS_CTE + _month_counts("year(date) = 2009", "quote_flagged") + MIX

MONTH_MIX_TUPLE_TEXT_SQL = PARSED_PRICE_LINES_CTE + _month_counts("year(date) = 2009") + """
SELECT '(' || year_month || ',' || CAST(CAST(n_a AS DOUBLE) / day_count * 100 AS VARCHAR)
       || ',' || CAST(CAST(n_b AS DOUBLE) / day_count * 100 AS VARCHAR)
       || ',' || CAST(CAST(n_c AS DOUBLE) / day_count * 100 AS VARCHAR)
       || ',' || CAST(CAST(n_d AS DOUBLE) / day_count * 100 AS VARCHAR)
       || ',' || CAST(day_count AS VARCHAR) || ')' AS line
FROM month_counts
"""

SAVED_SYMBOL_COUNT_LINES_SQL = PARSED_PRICE_LINES_CTE + """
, counts AS (
  SELECT stock_symbol, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged WHERE year(date) = 2009 GROUP BY stock_symbol
)
SELECT coalesce(stock_symbol, '') || chr(9) || coalesce(CAST(up AS VARCHAR), '') || chr(9) || CAST(total AS VARCHAR) AS line
FROM counts
"""

SAVED_DAILY_COUNT_LINES_SQL = PARSED_PRICE_LINES_CTE + """
, counts AS (
  SELECT date, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged WHERE year(date) = 2009 GROUP BY date
)
SELECT strftime(date, '%Y-%m-%d') || chr(9) || coalesce(CAST(up AS VARCHAR), '') || chr(9) || CAST(total AS VARCHAR) AS line
FROM counts
"""

SAVED_MONTH_COUNT_LINES_SQL = PARSED_PRICE_LINES_CTE + _month_counts("year(date) = 2009") + """
SELECT concat_ws(chr(9), year_month, CAST(n_a AS VARCHAR), CAST(n_b AS VARCHAR), CAST(n_c AS VARCHAR),
                 CAST(n_d AS VARCHAR), CAST(day_count AS VARCHAR)) AS line
FROM month_counts
"""

SYMBOL_CLASSES_TYPED_SQL = QUOTE_ROWS_CTE + f"""
, counts AS (
  SELECT stock_symbol, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM quote_flagged WHERE year(date) = 2009 GROUP BY stock_symbol
)
SELECT stock_symbol, up AS up_count, total AS total_count, {PCT} AS up_pct, {SYMBOL_CLASS} AS class_label
FROM counts
"""

SYMBOL_CLASS_TOTALS_TYPED_SQL = QUOTE_ROWS_CTE + f"""
, counts AS (
  SELECT stock_symbol, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM quote_flagged WHERE year(date) = 2009 GROUP BY stock_symbol
)
SELECT {SYMBOL_CLASS} AS class_label, count(*) AS symbol_count FROM counts GROUP BY 1
"""

DAILY_CLASSES_TYPED_SQL = QUOTE_ROWS_CTE + f"""
, counts AS (
  SELECT date, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM quote_flagged WHERE year(date) = 2009 GROUP BY date
)
SELECT date, strftime(date, '%Y-%m') AS year_month, up AS up_count, total AS total_count,
       {PCT} AS up_pct, {DAY_CLASS} AS class_label
FROM counts
"""

SYMBOL_CLASS_TOTALS_ALL_SOURCES_SQL = (
    PARSED_PRICE_LINES_CTE
    + QUOTE_ROWS_CTE.replace("WITH quote_dates", ", quote_dates", 1)
    + f"""
, both_sources AS (
  SELECT stock_symbol, is_up FROM flagged WHERE year(date) = 2009
  UNION ALL
  SELECT stock_symbol, is_up FROM quote_flagged WHERE year(date) = 2009
), counts AS (
  SELECT stock_symbol, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total FROM both_sources GROUP BY stock_symbol
)
SELECT {SYMBOL_CLASS} AS class_label, count(*) AS symbol_count FROM counts GROUP BY 1
"""
)

SYMBOL_CLASSES_ALL_SOURCES_SQL = (
    PARSED_PRICE_LINES_CTE
    + QUOTE_ROWS_CTE.replace("WITH quote_dates", ", quote_dates", 1)
    + f"""
, both_sources AS (
  SELECT stock_symbol, is_up FROM flagged WHERE year(date) = 2009
  UNION ALL
  SELECT stock_symbol, is_up FROM quote_flagged WHERE year(date) = 2009
), counts AS (
  SELECT stock_symbol, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total FROM both_sources GROUP BY stock_symbol
)
SELECT stock_symbol, up AS up_count, total AS total_count, {PCT} AS up_pct, {SYMBOL_CLASS} AS class_label
FROM counts
"""
)

DAILY_BREADTH_TYPED_SQL = QUOTE_ROWS_CTE + f"""
, counts AS (
  SELECT date, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total FROM quote_flagged GROUP BY date
)
SELECT date, up AS up_count, total AS total_count, {PCT} AS up_pct, {DAY_CLASS} AS class_label
FROM counts
"""

SYMBOL_CLASSES_BY_YEAR_SQL = PARSED_PRICE_LINES_CTE + f"""
, counts AS (
  SELECT CAST(year(date) AS INTEGER) AS year, stock_symbol, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged GROUP BY 1, 2
)
SELECT year, stock_symbol, up AS up_count, total AS total_count, {PCT} AS up_pct, {SYMBOL_CLASS} AS class_label
FROM counts
"""

SYMBOL_CLASS_TOTALS_BY_YEAR_SQL = PARSED_PRICE_LINES_CTE + f"""
, counts AS (
  SELECT CAST(year(date) AS INTEGER) AS year, stock_symbol, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged GROUP BY 1, 2
)
SELECT year, {SYMBOL_CLASS} AS class_label, count(*) AS symbol_count FROM counts GROUP BY 1, 2
"""

EXCHANGE_SYMBOL_CLASS_TOTALS_SQL = PARSED_PRICE_LINES_CTE + f"""
, counts AS (
  SELECT exchange, stock_symbol, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged WHERE year(date) = 2009 GROUP BY 1, 2
)
SELECT exchange, {SYMBOL_CLASS} AS class_label, count(*) AS symbol_count FROM counts GROUP BY 1, 2
"""

MONTHLY_SYMBOL_CLASS_TOTALS_SQL = PARSED_PRICE_LINES_CTE + f"""
, counts AS (
  SELECT strftime(date, '%Y-%m') AS year_month, stock_symbol, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged WHERE year(date) = 2009 GROUP BY 1, 2
)
SELECT year_month, {SYMBOL_CLASS} AS class_label, count(*) AS symbol_count FROM counts GROUP BY 1, 2
"""

CLASS_TRANSITION_COUNTS_SQL = PARSED_PRICE_LINES_CTE + """
, counts AS (
  SELECT year(date) AS year, stock_symbol, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged WHERE year(date) IN (2008, 2009) GROUP BY 1, 2
), classes AS (
  SELECT year, stock_symbol,
         CASE WHEN up IS NULL THEN NULL WHEN up * 100 > 67 * total THEN 'A'
              WHEN up * 100 > 40 * total THEN 'B' ELSE 'C' END AS c
  FROM counts
)
SELECT a.c AS class_2008, b.c AS class_2009, count(*) AS symbol_count
FROM classes a JOIN classes b ON a.stock_symbol IS NOT DISTINCT FROM b.stock_symbol
WHERE a.year = 2008 AND b.year = 2009
GROUP BY 1, 2
"""

EXCHANGE_MONTHLY_CLASS_MIX_SQL = PARSED_PRICE_LINES_CTE + f"""
, counts AS (
  SELECT exchange, date, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged WHERE year(date) = 2009 GROUP BY exchange, date
), classes AS (SELECT exchange, strftime(date, '%Y-%m') AS year_month, {DAY_CLASS} AS c FROM counts)
, month_counts AS (
  SELECT exchange, year_month,
         count(*) FILTER (WHERE c = 'A') AS n_a, count(*) FILTER (WHERE c = 'B') AS n_b,
         count(*) FILTER (WHERE c = 'C') AS n_c, count(*) FILTER (WHERE c = 'D') AS n_d,
         count(*) AS day_count
  FROM classes GROUP BY exchange, year_month
)
SELECT exchange, year_month,
       CAST(n_a AS DOUBLE) / day_count * 100 AS pct_a, CAST(n_b AS DOUBLE) / day_count * 100 AS pct_b,
       CAST(n_c AS DOUBLE) / day_count * 100 AS pct_c, CAST(n_d AS DOUBLE) / day_count * 100 AS pct_d,
       day_count
FROM month_counts
"""

WEEKDAY_CLASS_MIX_SQL = PARSED_PRICE_LINES_CTE + f"""
, counts AS (
  SELECT date, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM flagged WHERE year(date) = 2009 GROUP BY date
), classes AS (SELECT CAST(isodow(date) AS INTEGER) AS weekday, {DAY_CLASS} AS c FROM counts)
, day_counts AS (
  SELECT weekday,
         count(*) FILTER (WHERE c = 'A') AS n_a, count(*) FILTER (WHERE c = 'B') AS n_b,
         count(*) FILTER (WHERE c = 'C') AS n_c, count(*) FILTER (WHERE c = 'D') AS n_d,
         count(*) AS day_count
  FROM classes GROUP BY weekday
)
SELECT weekday,
       CAST(n_a AS DOUBLE) / day_count * 100 AS pct_a, CAST(n_b AS DOUBLE) / day_count * 100 AS pct_b,
       CAST(n_c AS DOUBLE) / day_count * 100 AS pct_c, CAST(n_d AS DOUBLE) / day_count * 100 AS pct_d,
       day_count
FROM day_counts
"""

DAILY_BREADTH_SQL = PARSED_PRICE_LINES_CTE + f"""
, counts AS (
  SELECT date, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total FROM flagged GROUP BY date
)
SELECT date, up AS up_count, total AS total_count, {PCT} AS up_pct, {DAY_CLASS} AS class_label
FROM counts
"""

REPEATED_PRICE_KEYS_SQL = PARSED_PRICE_LINES_CTE + """
SELECT stock_symbol, date, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
       count(DISTINCT stock_price_close) + max(CASE WHEN stock_price_close IS NULL THEN 1 ELSE 0 END) AS close_values
FROM price_rows GROUP BY stock_symbol, date HAVING count(*) >= 2
"""

DAILY_SYMBOL_COVERAGE_SQL = PARSED_PRICE_LINES_CTE + """
SELECT date, count(DISTINCT stock_symbol) AS symbol_count, count(*) AS row_count
FROM price_rows GROUP BY date
"""

# Saved counts: committed lines only, split at tabs.
_SAVED = r"""
WITH committed AS (
  SELECT string_split(line, chr(9)) AS p FROM {table}
  WHERE NOT regexp_matches(file_name, '(^|/)[._]')
)
"""

SAVED_SYMBOL_COUNTS_SQL = _SAVED.format(table="symbol_count_lines") + """
SELECT nullif(p[1], '') AS stock_symbol, CAST(p[2] AS BIGINT) AS up_count, CAST(p[3] AS BIGINT) AS total_count
FROM committed
"""

SAVED_DAILY_COUNTS_SQL = _SAVED.format(table="daily_count_lines") + """
SELECT CAST(p[1] AS DATE) AS date, CAST(p[2] AS BIGINT) AS up_count, CAST(p[3] AS BIGINT) AS total_count
FROM committed
"""

SAVED_MONTH_COUNTS_SQL = _SAVED.format(table="month_count_lines") + """
SELECT p[1] AS year_month, CAST(p[2] AS BIGINT) AS n_a, CAST(p[3] AS BIGINT) AS n_b, CAST(p[4] AS BIGINT) AS n_c,
       CAST(p[5] AS BIGINT) AS n_d, CAST(p[6] AS BIGINT) AS day_count
FROM committed
"""

RESUMED_SYMBOL_CLASSES_SQL = _SAVED.format(table="symbol_count_lines") + f"""
, counts AS (SELECT nullif(p[1], '') AS stock_symbol, CAST(p[2] AS BIGINT) AS up, CAST(p[3] AS BIGINT) AS total FROM committed)
SELECT stock_symbol, up AS up_count, total AS total_count, {PCT} AS up_pct, {SYMBOL_CLASS} AS class_label
FROM counts
"""

RESUMED_SYMBOL_CLASS_TOTALS_SQL = _SAVED.format(table="symbol_count_lines") + f"""
, counts AS (SELECT CAST(p[2] AS BIGINT) AS up, CAST(p[3] AS BIGINT) AS total FROM committed)
SELECT {SYMBOL_CLASS} AS class_label, count(*) AS symbol_count FROM counts GROUP BY 1
"""

_RESUMED_MONTH_COUNTS = _SAVED.format(table="daily_count_lines") + f"""
, counts AS (SELECT CAST(p[1] AS DATE) AS date, CAST(p[2] AS BIGINT) AS up, CAST(p[3] AS BIGINT) AS total FROM committed)
, classes AS (SELECT strftime(date, '%Y-%m') AS year_month, {DAY_CLASS} AS c FROM counts)
, month_counts AS (
  SELECT year_month,
         count(*) FILTER (WHERE c = 'A') AS n_a, count(*) FILTER (WHERE c = 'B') AS n_b,
         count(*) FILTER (WHERE c = 'C') AS n_c, count(*) FILTER (WHERE c = 'D') AS n_d,
         count(*) AS day_count
  FROM classes GROUP BY year_month
)
"""

RESUMED_MONTHLY_CLASS_COUNTS_SQL = _RESUMED_MONTH_COUNTS + "SELECT * FROM month_counts\n"

RESUMED_MONTHLY_CLASS_MIX_SQL = _RESUMED_MONTH_COUNTS + MIX

MONTH_MIX_FROM_SAVED_COUNTS_SQL = _SAVED.format(table="month_count_lines") + """
, month_counts AS (
  SELECT p[1] AS year_month, CAST(p[2] AS BIGINT) AS n_a, CAST(p[3] AS BIGINT) AS n_b, CAST(p[4] AS BIGINT) AS n_c,
         CAST(p[5] AS BIGINT) AS n_d, CAST(p[6] AS BIGINT) AS day_count
  FROM committed
)
""" + MIX

EXTENDED_DAILY_COUNTS_SQL = PARSED_PRICE_LINES_CTE + _SAVED.format(table="daily_count_lines").replace("WITH", ",", 1) + """
, counts AS (
  SELECT CAST(p[1] AS DATE) AS date, CAST(p[2] AS BIGINT) AS up, CAST(p[3] AS BIGINT) AS total FROM committed
  UNION ALL SELECT date, sum(is_up), count(*) FROM flagged GROUP BY date
)
SELECT date, CAST(sum(up) AS BIGINT) AS up_count, CAST(sum(total) AS BIGINT) AS total_count FROM counts GROUP BY date
"""

PRICE_CORRECTIONS_SQL = PARSED_PRICE_LINES_CTE + """
, ordered AS (
  SELECT *, row_number() OVER w AS n, lag(is_up) OVER w AS old_up,
         lag(stock_price_open) OVER w AS old_open, lag(stock_price_close) OVER w AS old_close
  FROM flagged
  WINDOW w AS (PARTITION BY exchange, stock_symbol, date ORDER BY arrived_at, file_name, line_no)
)
SELECT file_name, line_no, arrived_at, exchange, stock_symbol, date, old_open, old_close,
       stock_price_open AS new_open, stock_price_close AS new_close, is_up IS DISTINCT FROM old_up AS up_changed
FROM ordered
WHERE n > 1 AND (stock_price_open IS DISTINCT FROM old_open OR stock_price_close IS DISTINCT FROM old_close)
"""

UP_SHARE_BY_CLASSES_SQL = PARSED_PRICE_LINES_CTE + f"""
, year_rows AS (SELECT stock_symbol, date, is_up FROM flagged WHERE year(date) = 2009)
, symbols AS (
  SELECT stock_symbol, {SYMBOL_CLASS} AS symbol_class
  FROM (SELECT stock_symbol, sum(is_up) AS up, count(*) AS total FROM year_rows GROUP BY stock_symbol)
), days AS (
  SELECT date, {DAY_CLASS} AS day_class
  FROM (SELECT date, sum(is_up) AS up, count(*) AS total FROM year_rows GROUP BY date)
), counts AS (
  SELECT symbol_class, day_class, CAST(sum(is_up) AS BIGINT) AS up, count(*) AS total
  FROM year_rows r JOIN symbols s ON r.stock_symbol IS NOT DISTINCT FROM s.stock_symbol JOIN days d ON r.date = d.date
  GROUP BY symbol_class, day_class
)
SELECT symbol_class, day_class, up AS up_count, total AS row_count, {PCT} AS up_pct FROM counts
"""
