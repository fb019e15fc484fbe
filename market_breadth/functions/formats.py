"""Text renderings of result rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    """A value as text, null as empty text (``concat_ws`` would drop it)."""
    return F.coalesce(c.cast("string"), F.lit(""))


def tsv_line(*cols: Column) -> Column:
    """Values joined by single tabs, no quoting, nulls as empty text."""
    return F.concat_ws("\t", *[_text(c) for c in cols])


def _expand(digits: Column, point: Column) -> Column:
    """``0.<digits> × 10^point`` written out in plain notation with at least one digit after the point."""
    n = F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    mid = F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n))
    return F.when(point <= 0, small).when(point >= n, whole).otherwise(mid)


def _let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` bound once to ``v`` (keeps repeated uses from copying the expression)."""
    return F.transform(F.array(value), body)[0]


def _shortest(digits: Column, point: Column, target: Column) -> Column:
    """The shortest (c, e) with ``c × 10^e`` reading back as ``target``, from the digits of a correct decimal."""

    def candidate(k: Column) -> Column:
        down = F.substring(digits, F.lit(1), k).cast("long")
        exp = point - k

        def reads_back(c: Column) -> Column:
            return F.concat(c.cast("string"), F.lit("E"), exp.cast("string")).try_cast("double") == target

        up_first = F.substring(digits, k + 1, F.lit(1)) >= F.lit("5")
        first = F.when(up_first, down + 1).otherwise(down)
        second = F.when(up_first, down).otherwise(down + 1)
        pick = F.when(reads_back(first), first).when(reads_back(second), second)
        return F.struct(pick.alias("c"), exp.alias("e"))

    lengths = F.sequence(F.lit(1), F.length(digits))
    return F.filter(F.transform(lengths, candidate), lambda c: c["c"].isNotNull())[0]


def plain_double_text(x: Column) -> Column:
    """The shortest decimal that reads back as the same double, never in exponent form.

    ``0.0``, ``50.0``, ``9.090909090909092``, ``0.00001``. Spark's cast to
    text is a correct decimal for the double but, before Java 19, sometimes
    longer than needed (``3.5082696423202528E16``). Starting from its digits,
    for each length k the two k-digit neighbours (truncated and rounded up)
    are cast back, and the first length at which one reads back as the same
    double wins, the nearer neighbour first. Every digit string that reads
    back lies in one interval around the double that also holds the cast's
    digits, so the shortest one is always one of those neighbours. That search runs
    interpreted. Most numbers go without it: no two decimals of up to 15 digits
    read as the same double, so one that short is the shortest already.
    """
    e_form, p_form = r"^(\d)\.(\d+)E(-?\d+)$", r"^(\d+)\.(\d+)$"

    def from_text(t: Column) -> Column:
        is_e = t.rlike(e_form)
        plain_all = F.concat(F.regexp_extract(t, p_form, 1), F.regexp_extract(t, p_form, 2))
        e_digits = F.concat(F.regexp_extract(t, e_form, 1), F.regexp_extract(t, e_form, 2))
        raw = F.when(is_e, e_digits).otherwise(F.regexp_replace(plain_all, "^0+", ""))
        leading = F.when(is_e, F.lit(0)).otherwise(F.length(plain_all) - F.length(F.regexp_replace(plain_all, "^0+", "")))
        point = F.when(is_e, F.regexp_extract(t, e_form, 3).cast("int") + 1).otherwise(
            F.length(F.regexp_extract(t, p_form, 1)) - leading
        )
        return F.struct(F.regexp_replace(raw, "0+$", "").alias("d"), point.alias("p"))

    def render(ax: Column) -> Column:
        def from_parts(parts: Column) -> Column:
            def from_choice(ch: Column) -> Column:
                c_text = ch["c"].cast("string")
                c_digits = F.regexp_replace(c_text, "0+$", "")
                return _expand(c_digits, F.length(c_text) + ch["e"])

            return _let(_shortest(parts["d"], parts["p"], ax), from_choice)

        return _let(from_text(ax.cast("string")), from_parts)

    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    special = F.isnan(x) | (F.abs(x) == F.lit(float("inf"))) | (x == 0)
    text = x.cast("string")
    # In this range the cast has no exponent; 16 characters hold a point and at most 15 digits.
    short = F.abs(x).between(1e-3, 9_999_999.0) & (F.length(text) <= 16) & ~text.endswith("0")
    whole = (F.abs(x) < 1e15) & (x == F.floor(x))
    return (
        F.when(special, text)
        .when(whole, F.concat(x.cast("long").cast("string"), F.lit(".0")))
        .when(short, text)
        .otherwise(F.concat(sign, _let(F.abs(x), render)))
    )


def tuple_line(*cols: Column) -> Column:
    """``(v1,v2,…)`` with no spaces; doubles in plain shortest form, nulls as empty text."""
    return F.concat(F.lit("("), F.concat_ws(",", *[_text(c) for c in cols]), F.lit(")"))
