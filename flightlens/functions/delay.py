"""Delay classes and their display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.util import as_col

# Class edges in minutes of arrival delay: (-inf, -15), [-15, 0), [0, 30), [30, inf).
DELAY_SPLITS = [float("-inf"), -15.0, 0.0, 30.0, float("inf")]

# Display names of the four delay classes, by class number.
DELAY_LABELS = {
    0: "Early (15+ Minutes Early)",
    1: "Slightly Early (0-15 Minute Early)",
    2: "Slightly Late (0-30 Minute Delay)",
    3: "Very Late (30+ Minutes Late)",
}


def delay_class(minutes) -> Column:
    """The four-class label of a delay in minutes, as a double; null stays null."""
    m = as_col(minutes)
    return (F.when(m < -15, F.lit(0.0))
            .when(m < 0, F.lit(1.0))
            .when(m < 30, F.lit(2.0))
            .when(m >= 30, F.lit(3.0))
            .cast("double"))


def delay_label(prediction) -> Column:
    """Words for a delay class; null or unknown classes give null."""
    p = as_col(prediction)
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for cls, text in DELAY_LABELS.items():
        expr = expr.when(p == float(cls), F.lit(text))
    return expr
