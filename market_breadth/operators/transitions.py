"""How symbols move between classes from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_breadth.functions.bands import SYMBOL_BANDS, Bands, band_label


def class_transition_counts(
    flagged: DataFrame, from_year: int = 2008, to_year: int = 2009, bands: Bands = SYMBOL_BANDS
) -> DataFrame:
    """Symbols per (class in ``from_year``, class in ``to_year``), for symbols with rows in both.

    Both years' counts come out of one aggregation per symbol with
    conditional sums, so there is no join and a single exchange on the
    symbol. A null symbol is one symbol; a null class is a value of its own.
    """
    year = F.year("date")
    is_up = F.col("is_up")
    per_symbol = (
        flagged.where(year.isin(from_year, to_year))
        .groupBy("stock_symbol")
        .agg(
            F.sum(F.when(year == from_year, is_up)).cast("long").alias("up_from"),
            F.count_if(year == from_year).alias("n_from"),
            F.sum(F.when(year == to_year, is_up)).cast("long").alias("up_to"),
            F.count_if(year == to_year).alias("n_to"),
        )
        .where((F.col("n_from") > 0) & (F.col("n_to") > 0))
    )
    pairs = per_symbol.select(
        band_label(F.col("up_from"), F.col("n_from"), bands).alias(f"class_{from_year}"),
        band_label(F.col("up_to"), F.col("n_to"), bands).alias(f"class_{to_year}"),
    )
    return pairs.groupBy(f"class_{from_year}", f"class_{to_year}").agg(F.count(F.lit(1)).alias("symbol_count"))
