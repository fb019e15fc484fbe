"""Shares of up rows and the classes ("bands") they fall into."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Ordered class cuts: a share strictly above a cut takes that class.

    ``cuts`` runs from the highest cut down; ``last`` is the class of every
    share at or below the lowest cut. A share exactly on a cut therefore takes
    the lower class.
    """

    cuts: tuple[tuple[str, int | float | Fraction], ...]
    last: str

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(label for label, _ in self.cuts) + (self.last,)


# Symbols by their share of up days: A above 67%, B above 40%, otherwise C.
SYMBOL_BANDS = Bands(cuts=(("A", 67), ("B", 40)), last="C")

# Dates by their share of rising rows: A above 75%, B above 50%, C above 25%, otherwise D.
DAY_BANDS = Bands(cuts=(("A", 75), ("B", 50), ("C", 25)), last="D")


def share_pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double: divide first, then scale.

    Dividing first gives the long-established printed digits (9.090909090909092 for 2/22); null
    when either side is null or the whole is zero.
    """
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def band_label(part: Column, whole: Column, bands: Bands) -> Column:
    """The class of the share ``part / whole``, decided on the exact ratio.

    ``part * 100 * den > num * whole`` compares integers, so a share exactly on
    a cut (67/100, 2/5, 2250/3000) is never pushed over it by floating point
    rounding. Null when ``part`` or ``whole`` is null.
    """
    known = part.isNotNull() & whole.isNotNull()
    expr = None
    for label, cut in bands.cuts:
        ratio = Fraction(cut).limit_denominator(10**9)
        above = part.cast("long") * F.lit(100 * ratio.denominator) > whole.cast("long") * F.lit(ratio.numerator)
        cond = known & above
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(known, F.lit(bands.last))


def band_flags(label: Column, labels: Sequence[str]) -> list[Column]:
    """One 0/1 int column per class; all zero for a null class."""
    return [F.coalesce((label == F.lit(x)).cast("int"), F.lit(0)) for x in labels]
