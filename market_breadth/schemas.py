"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# One row per line of a price file, as it landed.
PRICE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
    ]
)

# The nine positional fields of a price line, in file order.
PRICE_FIELDS = (
    "exchange",
    "stock_symbol",
    "date",
    "stock_price_open",
    "stock_price_high",
    "stock_price_low",
    "stock_price_close",
    "stock_volume",
    "stock_price_adj_close",
)
NUMERIC_FIELDS = PRICE_FIELDS[3:]

# Rows of a typed load: the declared schema, date still text.
DAILY_QUOTES = T.StructType(
    [T.StructField(n, T.StringType()) for n in PRICE_FIELDS[:3]]
    + [T.StructField(n, T.DoubleType()) for n in NUMERIC_FIELDS]
)

# Typed price rows: the date parsed.
PRICE_ROWS = T.StructType(
    [T.StructField(n, T.StringType()) for n in PRICE_FIELDS[:2]]
    + [T.StructField("date", T.DateType())]
    + [T.StructField(n, T.DoubleType()) for n in NUMERIC_FIELDS]
)

# Saved text lines of an earlier run's counts.
SAVED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

SYMBOL_COUNTS = T.StructType(
    [
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("up_count", T.LongType()),
        T.StructField("total_count", T.LongType()),
    ]
)

DAILY_COUNTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("up_count", T.LongType()),
        T.StructField("total_count", T.LongType()),
    ]
)

MONTH_COUNTS = T.StructType(
    [T.StructField("year_month", T.StringType())]
    + [T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_c", "n_d", "day_count")]
)
