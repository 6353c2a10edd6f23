"""Formatting of shares and percentages as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_share(percent: Column, count: Column, digits: int = 1) -> Column:
    """``12.3%`` when the share is above one percent, else the raw count.

    The percentage is rounded half-to-even before formatting, so ties give
    the same text whatever the caller's formatting library.
    """
    text = F.format_string(f"%.{digits}f%%", F.bround(percent, digits))
    return F.when(percent > 1, text).otherwise(count.cast("string"))


def format_percent(percent: Column, digits: int = 2) -> Column:
    """A percentage with a fixed number of decimals and a ``%`` sign; NULL stays NULL."""
    text = F.format_string(f"%.{digits}f%%", F.bround(percent, digits))
    return F.when(percent.isNotNull(), text)
