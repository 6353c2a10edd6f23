"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, newline, vertical tab, form feed, carriage return.  Non-breaking
# spaces are deliberately not white space here.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

UUID_PATTERN = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_id(col: Column | str) -> Column:
    """Lower-case an identifier without trimming it."""
    return F.lower(_col(col))


def pack_id(col: Column | str) -> Column:
    """An identifier as bytes: 17 for a lower-case UUID, otherwise its text and one more.

    Random digits hardly compress, so UUIDs take half the room in a shuffle.
    Equal identifiers have equal bytes, and :func:`unpack_id` restores any text.
    """
    c = _col(col)
    return F.when(c.rlike(UUID_PATTERN), F.unhex(F.concat(F.lit("01"), F.replace(c, F.lit("-"), F.lit(""))))).otherwise(
        F.concat(F.lit(b"\x00"), c.cast("binary")))


def unpack_id(col: Column | str) -> Column:
    """The identifier that :func:`pack_id` made these bytes of."""
    c = _col(col)
    uuid = F.lower(F.concat_ws("-", *[F.hex(F.substring(c, at, n)) for at, n in ((2, 4), (6, 2), (8, 2), (10, 2), (12, 6))]))
    return F.when(F.substring(c, 1, 1) == F.lit(b"\x01"), uuid).otherwise(F.substring(c, F.lit(2), F.octet_length(c)).cast("string"))


def title_case_spaces(col: Column | str) -> Column:
    """Lower-case, strip U+0020 at both ends, capitalise after every U+0020.

    Only the plain space counts as a separator, so a word after a tab keeps
    its lower-case first letter.
    """
    return F.initcap(F.trim(F.lower(_col(col))))


def collapse_whitespace(col: Column | str) -> Column:
    """Replace each run of ASCII white space by one space."""
    return F.regexp_replace(_col(col), WHITESPACE_RUN, " ")


def concat_label(*cols: Column | str, sep: str = " - ") -> Column:
    """Join parts with a separator; NULL when any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)
