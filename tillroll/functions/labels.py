"""Churn-risk labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two churn labels, exactly as stored and displayed.
HIGH = "High"
LOW = "Low"

# Days without a purchase after which a customer counts as high churn risk.
DEFAULT_CHURN_DAYS = 90


def churn_label(recency_days: Column | str, days: int = DEFAULT_CHURN_DAYS) -> Column:
    """``High`` when recency is strictly above ``days``, otherwise ``Low``.

    A NULL recency is ``Low``: only a known, long absence raises the flag.
    """
    r = F.col(recency_days) if isinstance(recency_days, str) else recency_days
    return F.when(r > F.lit(days), F.lit(HIGH)).otherwise(F.lit(LOW))


def exact_label_is(label: Column | str, value: str = HIGH) -> Column:
    """True only where the label text is exactly ``value``; case and blanks matter."""
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(c == F.lit(value), F.lit(False))
