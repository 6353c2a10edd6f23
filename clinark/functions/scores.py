"""Positional symptom scores packed as ``name:score;name:score;...``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SYMPTOM_NAMES = ("rash", "joint_pain", "fatigue", "fever")

_EDGE_WHITESPACE = "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$"


def symptom_score(packed: Column | str, position: int) -> Column:
    """Integer score of entry ``position`` (0-based), names ignored.

    The entry's second ``:`` field is trimmed, any decimal tail from ``.``
    on is dropped, and the rest is read as an integer.  A missing entry or
    field, or text that is not an integer, gives NULL.
    """
    c = F.col(packed) if isinstance(packed, str) else packed
    entry = F.get(F.split(c, ";"), position)
    field = F.get(F.split(entry, ":"), 1)
    digits = F.regexp_replace(F.regexp_replace(field, _EDGE_WHITESPACE, ""), "\\..*$", "")
    return digits.try_cast("int")


def symptom_scores(packed: Column | str, names: tuple[str, ...] = SYMPTOM_NAMES) -> list[Column]:
    return [symptom_score(packed, i).alias(name) for i, name in enumerate(names)]


def all_at_least(cols: list[Column], threshold: int | float) -> Column:
    """Three-valued test: false if any value is below, else NULL if any is NULL, else true."""
    result = None
    for c in cols:
        test = c >= F.lit(threshold)
        result = test if result is None else (result & test)
    return result
