"""Date and timestamp parsing."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Raw date-times accepted as ISO-8601: date, 'T', time, optional 'Z' (UTC).
ISO_DATETIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)Z?\z"


def lenient_date(col: Column | str) -> Column:
    """The date at the start of a string, or NULL when there is none.

    Accepts a leading ``y``, ``y-m`` or ``y-m-d`` part (one or two digit month
    and day, missing parts taken as 1), optionally followed by ``T`` or a space
    and anything else; surrounding white space is ignored and no time zone
    shift applies.  Malformed text and impossible dates give NULL instead of
    failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    # The cast takes more text after a full date only, so it is cut off after y or y-m.
    short = F.regexp_replace(c, r"(?s)^(\s*\d{4}(?:-\d{1,2})?)[T ].*$", "$1")
    return F.coalesce(c.try_cast("date"), short.try_cast("date"))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    days = F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def strict_iso_timestamp(col: Column | str, name: str | None = None) -> Column:
    """Parse ``yyyy-mm-ddThh:mm:ss[Z]`` as a UTC instant; anything else fails the job.

    NULL stays NULL.  A value that is not such a date-time (empty text and
    impossible dates included) raises an error that names the column, so a
    join keyed on these timestamps never silently loses rows.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(_is_iso(c, name or (col if isinstance(col, str) else "value")), _iso_instant(c))


def _iso_instant(c: Column) -> Column:
    part = [F.regexp_extract(c, ISO_DATETIME_PATTERN, i).try_cast("int") for i in range(1, 7)]
    return F.try_make_timestamp(*part[:5], part[5].cast("decimal(8,6)"), F.lit("UTC"))


def _is_iso(c: Column, label: str) -> Column:
    """True, or an error that names the column and the value; NULL counts as true."""
    valid = c.isNull() | (c.rlike(ISO_DATETIME_PATTERN) & _iso_instant(c).isNotNull())
    message = F.concat(F.lit(f"{label} holds a value that is not an ISO-8601 date-time: '"), c, F.lit("'"))
    return F.assert_true(valid, message).isNull()


def require_iso_timestamps(df: DataFrame, *names: str) -> DataFrame:
    """The same rows; any malformed date-time fails the job, whichever columns are read afterwards."""
    return df.where(reduce(and_, [_is_iso(F.col(name), name) for name in names]))
