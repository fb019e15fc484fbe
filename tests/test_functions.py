"""Column functions: class cuts on the exact ratio, share arithmetic and double rendering."""

import pytest
from pyspark.sql import functions as F

from market_breadth.functions import DAY_BANDS, SYMBOL_BANDS, Bands, band_label, plain_double_text, share_pct


@pytest.mark.parametrize(
    "up,total,bands,label",
    [
        (67, 100, SYMBOL_BANDS, "B"),
        (68, 100, SYMBOL_BANDS, "A"),
        (40, 100, SYMBOL_BANDS, "C"),
        (2, 5, SYMBOL_BANDS, "C"),
        (1, 1, SYMBOL_BANDS, "A"),
        (0, 7, SYMBOL_BANDS, "C"),
        (None, 7, SYMBOL_BANDS, None),
        (2250, 3000, DAY_BANDS, "B"),
        (1500, 3000, DAY_BANDS, "C"),
        (750, 3000, DAY_BANDS, "D"),
        (751, 3000, DAY_BANDS, "C"),
        (3, 4, DAY_BANDS, "B"),
        (None, 4, DAY_BANDS, None),
        (333, 1000, Bands(cuts=(("HI", 33.3),), last="LO"), "LO"),
        (334, 1000, Bands(cuts=(("HI", 33.3),), last="LO"), "HI"),
    ],
)
def test_band_on_exact_ratio(spark, up, total, bands, label):
    df = spark.createDataFrame([(up, total)], "up long, total long")
    assert df.select(band_label(F.col("up"), F.col("total"), bands)).first()[0] == label


def test_share_divides_first(spark):
    df = spark.createDataFrame([(9, 22), (7, 21), (0, 5), (None, 5), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(share_pct(F.col("n"), F.col("d"))).collect()]
    assert got == [9 / 22 * 100, 7 / 21 * 100, 0.0, None, None]


@pytest.mark.parametrize(
    "value,text",
    [
        (0.0, "0.0"),
        (50.0, "50.0"),
        (100.0, "100.0"),
        (9.090909090909092, "9.090909090909092"),
        (33.33333333333333, "33.33333333333333"),
        (1e-4, "0.0001"),
        (1.25e-5, "0.0000125"),
        (1.5e7, "15000000.0"),
        (123456789.125, "123456789.125"),
        (1e22, "10000000000000000000000.0"),
        (-2.5e-4, "-0.00025"),
        (float("nan"), "NaN"),
    ],
)
def test_plain_double_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    got = df.select(plain_double_text(F.col("x"))).first()[0]
    assert got == text
    if value == value:
        assert float(got) == value
