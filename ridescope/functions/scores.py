"""Score expressions: rounding as reports show it, and risk bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk bands of a late-cancellation probability: (lower bound, label), checked
# from the top; anything below the last bound is Low.
RISK_BANDS = ((0.7, "High"), (0.4, "Moderate"))
LOW_RISK = "Low"


def round_half_even(x: Column, places: int) -> Column:
    """Scale by 10**places, round half to even, scale back."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def risk_level(prediction: Column) -> Column:
    """High, Moderate or Low; NULL stays NULL."""
    expr = None
    for bound, label in RISK_BANDS:
        cond = prediction >= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(prediction.isNotNull(), LOW_RISK)
