"""Generic steps on positional text: split lines into fields, type them, read typed tab-separated text.

These are the building blocks for price data that does not arrive as the
landed-lines table: a text DataFrame from any reader, or a CSV load with an
all-string schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_breadth.functions.parse import parse_count, parse_decimal, parse_iso_date
from market_breadth.functions.text import WHITE_SPACE, field, split_fields
from market_breadth.schemas import NUMERIC_FIELDS, PRICE_FIELDS


def split_price_lines(lines: DataFrame, sep: str = ",", line_col: str = "line") -> DataFrame:
    """The nine positional text fields of each non-empty line; other columns are kept.

    Split at every separator, no quoting, no white space removed; a missing
    or empty field is null and fields past the ninth are ignored.
    """
    parts = split_fields(F.col(line_col), sep)
    keep = [c for c in lines.columns if c != line_col]
    return lines.where(F.col(line_col) != F.lit("")).select(
        *keep, *[field(parts, i).alias(n) for i, n in enumerate(PRICE_FIELDS)]
    )


def _date(text: Column, date_format: str) -> Column:
    if date_format == "yyyy-MM-dd":
        return parse_iso_date(text)
    return F.try_to_date(F.trim(text, F.lit(WHITE_SPACE)), date_format)


def cast_price_columns(
    fields: DataFrame,
    on_malformed: str = "null",
    year: int | None = None,
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Type the nine text fields: the date as a date, the six numbers as doubles.

    ``on_malformed="null"`` turns an unreadable value into null.
    ``on_malformed="fail"`` fails the job on an unreadable date, and on an
    unreadable open or close (in ``year`` only, when given); other numeric
    columns still become null. Header rows must be dropped first.
    """
    if on_malformed not in ("null", "fail"):
        raise ValueError("on_malformed must be 'null' or 'fail'")
    date = _date(F.col("date"), date_format)
    typed = {"date": date, **{n: parse_decimal(F.col(n)) for n in NUMERIC_FIELDS}}
    if on_malformed == "fail":
        in_scope = F.lit(True) if year is None else (F.year(date) == F.lit(year))
        bad_price = typed["stock_price_open"].isNull() | typed["stock_price_close"].isNull()
        row = F.concat_ws(",", *[F.coalesce(F.col(n), F.lit("")) for n in PRICE_FIELDS])
        check = (
            F.when(date.isNull(), F.raise_error(F.concat(F.lit("unreadable date: "), row)))
            .when(in_scope & bad_price, F.raise_error(F.concat(F.lit("unreadable open or close: "), row)))
            .otherwise(F.lit(True))
        )
        fields = fields.where(check)
    return fields.withColumns(typed)


_CASTS = {
    T.StringType: lambda c: c,
    T.LongType: parse_count,
    T.IntegerType: lambda c: parse_count(c).try_cast("int"),
    T.DoubleType: parse_decimal,
    T.DateType: parse_iso_date,
}


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless tab-separated text under ``path`` as typed rows; a malformed line fails the read.

    Every line must have exactly one field per schema column. An empty field
    is null; any other field that does not read as its column's type (decimal
    integers, decimal numbers or NaN, yyyy-MM-dd dates) fails the job.
    """
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))
    parts = split_fields(F.col("line"), "\t")
    typed, ok = [], F.size(parts) == F.lit(len(schema.fields))
    for i, f in enumerate(schema.fields):
        raw = field(parts, i)
        value = _CASTS[type(f.dataType)](raw)
        ok = ok & (raw.isNull() | value.isNotNull())
        typed.append(value.cast(f.dataType).alias(f.name))
    checked = lines.where(
        F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("malformed line in " + path + ": "), F.col("line"))))
    )
    return checked.select(*typed)
