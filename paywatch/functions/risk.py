"""Risk bands: ordered (label, lower bound) lists turned into column expressions.

A score takes the first band whose lower bound it reaches; the last band's
bound is ``None`` and catches everything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bands of the listed model alerts, applied to the score rounded to 4 places.
ALERT_BANDS = (("Critical", 0.8), ("High", 0.6), ("Medium", None))
# Exclusive bands of the overview chart, for scores of at least 0.3.
OVERVIEW_BANDS = (("Critical", 0.8), ("High", 0.6), ("Medium", 0.4), ("Low", None))
# The documented bands for stored scores.
DOCUMENTED_BANDS = (("High", 0.7), ("Medium", 0.5), ("Normal", None))


def band(score: Column, bands: Sequence[tuple[str, float | None]]) -> Column:
    """The label of the first band whose lower bound ``score`` reaches."""
    expr = None
    for label, low in bands:
        if low is None:
            return expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
        cond = score >= F.lit(low)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_order(label: Column, bands: Sequence[tuple[str, float | None]]) -> Column:
    """Position of a band label in ``bands``, for presenting bands in their order."""
    expr = F.when(F.lit(False), F.lit(0))
    for i, (name, _) in enumerate(bands):
        expr = expr.when(label == F.lit(name), F.lit(i))
    return expr.otherwise(F.lit(len(bands)))
