"""Column functions against brute-force Python versions on generated inputs."""

import decimal
import math
import re
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from market_breadth.functions import DAY_BANDS, SYMBOL_BANDS, band_label, parse_decimal, plain_double_text

DECIMAL = re.compile(r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)|NaN)\s*$", re.ASCII)


def _digits(text: str) -> str:
    """Significant digits of a decimal or exponent-form number."""
    mantissa = text.lower().split("e")[0].lstrip("-").replace(".", "")
    return mantissa.lstrip("0").rstrip("0") or "0"


HARD_DOUBLES = [
    3.508269642320253e16,
    2.82879384806159e17,
    1e23,
    5e-324,
    1.7976931348623157e308,
    2.2250738585072014e-308,
    9.999999999999999e22,
    0.1,
    0.3,
    123456789012345680.0,
    -0.0,
    1 / 3,
    2 / 3 * 100,
]


def test_plain_double_text_of_short_and_whole_numbers(spark):
    """Also the bounds between numbers whose cast is kept and those that are searched."""
    values = [0.001, 0.00099, 0.1, 26.1, -26.1, 9999998.5, 9999999.5, 10000000.25, 12345678.0, -93300.0, 1e15, 999999999999999.0, 0.1 + 0.2, 123456.789012345, 2.0**53]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", plain_double_text(F.col("x")).alias("t")).collect()
    assert all(float(r.t) == r.x and "E" not in r.t for r in rows)
    assert [r.t for r in rows] == [np.format_float_positional(r.x, unique=True, trim="0") for r in rows]


def test_plain_double_text_on_known_hard_values(spark):
    _check_plain(spark, HARD_DOUBLES)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=300))
def test_plain_double_text_is_shortest_and_exact(spark, values):
    _check_plain(spark, values)


def _check_plain(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for (x, text) in df.select("x", plain_double_text(F.col("x"))).collect():
        assert "E" not in text and "e" not in text
        assert "." in text and text.split(".")[1] != ""
        assert float(text) == x
        assert decimal.Decimal(text) == decimal.Decimal(repr(x))
        assert _digits(text) == _digits(repr(x))


def _exact_band(up, total, bands):
    if up is None:
        return None
    share = Fraction(up, total) * 100
    for label, cut in bands.cuts:
        if share > Fraction(cut):
            return label
    return bands.last


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.integers(min_value=1, max_value=10**9).flatmap(
            lambda total: st.tuples(st.one_of(st.none(), st.integers(min_value=0, max_value=total)), st.just(total))
        ),
        min_size=1,
        max_size=200,
    )
)
def test_bands_match_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "up long, total long")
    got = df.select(
        "up",
        "total",
        band_label(F.col("up"), F.col("total"), SYMBOL_BANDS).alias("s"),
        band_label(F.col("up"), F.col("total"), DAY_BANDS).alias("d"),
    ).collect()
    for up, total, s, d in got:
        assert s == _exact_band(up, total, SYMBOL_BANDS)
        assert d == _exact_band(up, total, DAY_BANDS)


def _python_decimal(text):
    if text is None or not DECIMAL.match(text):
        return None
    return float(text.strip(" \t\n\r\f\v"))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-.eENaNx \t", max_size=8)), min_size=1, max_size=300))
def test_price_parse_matches_the_decimal_pattern(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for t, v in df.select("t", parse_decimal(F.col("t"))).collect():
        expected = _python_decimal(t)
        if expected is None:
            assert v is None, t
        elif math.isnan(expected):
            assert v is not None and math.isnan(v), t
        else:
            assert v == expected, t
