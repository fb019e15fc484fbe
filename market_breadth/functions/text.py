"""Splitting raw lines and recognising header, blank and hidden lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's regular expressions define it (\s).
WHITE_SPACE = " \t\n\r\f\u000b"


def is_hidden_path(path: Column) -> Column:
    """True when any component of ``path`` starts with '.' or '_'.

    Such names mark hidden files and leftovers of stopped attempts
    (`_temporary`, `.x.inprogress`), which file systems and job readers skip.
    Written as prefix and substring tests, which cost a fraction of a regular
    expression on every line.
    """
    return (
        path.startswith(".")
        | path.startswith("_")
        | path.contains("/.")
        | path.contains("/_")
    )


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split a line at every separator; quotes are ordinary characters.

    The limit of -1 keeps trailing empty fields, so `a,b,` has three fields.
    """
    return F.split(line, _regex_literal(sep), -1)


def field(parts: Column, index: int) -> Column:
    """The field at 0-based ``index``, null when missing or empty.

    ``F.get`` returns null past the end of the array instead of raising under
    ANSI mode, which pads short lines with nulls.
    """
    return F.nullif(F.get(parts, index), F.lit(""))


def is_header(stock_symbol: Column, date: Column) -> Column:
    """A header line, wherever it sits: its symbol or date field is the column name.

    Null-safe, so a row with a null symbol or date is never taken for a header.
    """
    return stock_symbol.eqNullSafe(F.lit("stock_symbol")) | date.eqNullSafe(F.lit("date"))


def is_header_line(line: Column, sep: str = ",") -> Column:
    """A header line: its second field is exactly 'stock_symbol' or its third exactly 'date'.

    A substring test rules out almost every data line before the line is split.
    """
    maybe = line.contains(sep + "stock_symbol") | line.contains(sep + "date")
    parts = split_fields(line, sep)
    return F.when(maybe, is_header(field(parts, 1), field(parts, 2))).otherwise(F.lit(False))


def is_blank(line: Column) -> Column:
    """An empty line or one of white space only."""
    return line.rlike(r"^\s*$")


def month_key(date: Column) -> Column:
    """The calendar month of a date as `yyyy-MM` text."""
    return F.date_format(date, "yyyy-MM")


def _regex_literal(sep: str) -> str:
    return "".join("\\" + c if c in r"\^$.|?*+()[]{}" else c for c in sep)
