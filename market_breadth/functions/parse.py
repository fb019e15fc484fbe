"""Strict parsing of dates, prices and saved counts from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd with optional surrounding white space. The pattern fixes the
# digit counts; try_to_date then rejects days that do not exist (2009-02-30).
ISO_DATE_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})\s*$"

# A plain decimal number or NaN, white space allowed around it. Anything else
# (`x`, `N/A`, `-`, `null`, exponents, Java suffixes such as `1d`) is not a
# price, although a bare cast would accept some of them.
DECIMAL_PATTERN = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)|NaN)\s*$"

# The third comma-separated field of a line when it is yyyy-MM-dd with
# optional white space around it; the match stops at the third field. Year 0,
# which no calendar has, is left out here, so that the match is needed only once.
LINE_DATE_PATTERN = r"^[^,]*,[^,]*,\s*((?!0000)\d{4}-\d{2}-\d{2})\s*(?:,|$)"

# Text that is cast to a number; the cast rejects malformed ones such as `1.2.3` or `-`.
DECIMAL_SIGNS_PATTERN = r"^\s*(?:[0-9.+-]+|NaN)\s*$"

# A decimal integer, as written by a counting job.
COUNT_PATTERN = r"^[+-]?\d+$"


def real_day(date: Column) -> Column:
    """The date, or null for year 0, which the proleptic calendar allows but no calendar has."""
    return F.when(F.year(date) >= F.lit(1), date)


def parse_iso_date(text: Column) -> Column:
    """A real calendar day written yyyy-MM-dd, else null.

    The pattern fixes the shape; the cast rejects days that do not exist and
    yields null for the empty text of a non-match.
    """
    return real_day(F.regexp_extract(text, ISO_DATE_PATTERN, 1).try_cast("date"))


def parse_line_date(line: Column) -> Column:
    """The date in the third field of a comma-separated line, as :func:`parse_iso_date`.

    Reads it straight from the line, without splitting, so that filters on
    the date stay cheap.
    """
    return F.regexp_extract(line, LINE_DATE_PATTERN, 1).try_cast("date")


def parse_decimal(text: Column) -> Column:
    """A decimal number or NaN as a double, else null.

    Equivalent to matching :data:`DECIMAL_PATTERN` and casting, but cheaper:
    only text made of digits, signs and points is cast, so exponents,
    `Infinity` and Java's `1d` suffix never get through. The cast itself
    ignores white space around the number.
    """
    return F.when(text.rlike(DECIMAL_SIGNS_PATTERN), text.try_cast("double"))


def parse_count(text: Column) -> Column:
    """A decimal integer as a bigint, else null (also on overflow)."""
    return F.when(text.rlike(COUNT_PATTERN), text.try_cast("bigint"))
