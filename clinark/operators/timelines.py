"""Joins and merges along time: days within periods, the latest event so far, unbroken periods.

All of them work per key (a patient, say), and any key may own a large share
of the rows.  None needs a key's rows in one task: days are joined by key and
time slot, and what is ordered per key is first brought down to one row a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days of a time slot.  A period is repeated for each slot that it touches.
SLOT_DAYS = 16
#: Day number of periods that never end.
NEVER = 1 << 40


def join_covering_periods(rows: DataFrame, periods: DataFrame, keys: Sequence[str], day: str, start: str, end: str) -> DataFrame:
    """Left join of ``rows`` with the periods of the same keys that cover their ``day``, first and last day included.

    A row without such a period appears once with NULLs; NULL keys and days
    match nothing, nor do periods without a start or end or that end before
    they start.  Apart from the keys, column names of the two must differ.
    """
    slot = lambda c: F.floor(F.unix_date(c) / SLOT_DAYS)
    # Slots without any row need no copy of a period, however long it lasts.
    first, last = rows.agg(F.min(slot(day)), F.max(slot(day))).first()
    if first is None:
        first, last = 0, 0
    low, high = F.greatest(slot(start), F.lit(first)), F.least(slot(end), F.lit(last))
    spread = (periods.where((F.col(end) >= F.col(start)) & (low <= high))
              .withColumn("__slot", F.explode(F.sequence(low, high))))
    left, right = rows.withColumn("__slot", slot(day)).alias("l"), spread.alias("r")
    same = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in [*keys, "__slot"]]
    joined = left.join(right, [*same, F.col(day).between(F.col(start), F.col(end))], "left")
    return joined.select("l.*", *[f"r.{c}" for c in periods.columns if c not in keys]).drop("__slot")


def join_latest(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, event_at: str) -> DataFrame:
    """Left join of ``rows`` with the event of the same keys that has the greatest ``event_at`` up to their ``at``.

    Among events at the same time the smallest wins, compared by the other
    columns of ``events`` in order (a NULL is smaller than any value).  Every
    row appears once, with NULLs where there is no event; repeated events
    change nothing.  Apart from the keys, column names of the two must differ.
    """
    chosen = events.groupBy(*keys, event_at).agg(
        F.min(F.struct(*[c for c in events.columns if c not in (*keys, event_at)])).alias("__event"))
    marks = chosen.where(F.col(event_at).isNotNull()).select(
        *keys, F.col(event_at).alias(at), F.lit(0).alias("__asks"), F.struct(event_at, "__event.*").alias("__event"))
    asked = rows.select(*keys, at).distinct().withColumn("__asks", F.lit(1))
    so_far = Window.partitionBy(*keys).orderBy(at, "__asks").rowsBetween(Window.unboundedPreceding, 0)
    found = (marks.unionByName(asked, allowMissingColumns=True)
             .withColumn("__event", F.last("__event", ignorenulls=True).over(so_far))
             .where("__asks = 1").select(*keys, at, "__event"))
    return rows.join(found, [*keys, at], "left").select(
        *rows.columns, *[F.col(f"__event.{c}").alias(c) for c in events.columns if c not in keys])


def merge_periods(periods: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Merge periods of the same keys that overlap or follow each other without a free day.

    Returns the keys, period_start, period_end (NULL if it never ends) and
    merged, the number of periods in it.  Both end days belong to a period; a
    NULL ``end`` means that it never ends.  Periods without a start, or that
    end before it, cover no day and are left out.
    """
    by_start = (periods.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start))))
                .groupBy(*keys, F.unix_date(start).cast("long").alias("__first"))
                .agg(F.max(F.coalesce(F.unix_date(end).cast("long"), F.lit(NEVER))).alias("__last"), F.count("*").alias("__n")))
    in_order = Window.partitionBy(*keys).orderBy("__first")
    covered = F.max("__last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("__first") > covered + 1, F.lit(True)).cast("int")
    run = F.sum("__opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    merged = by_start.withColumn("__opens", opens).withColumn("__run", run).groupBy(*keys, "__run").agg(
        F.min("__first").alias("__first"), F.max("__last").alias("__last"), F.sum("__n").alias("merged"))
    day = lambda c: F.date_from_unix_date(F.col(c).cast("int"))
    return merged.select(*keys, day("__first").alias("period_start"),
                         F.when(F.col("__last") < NEVER, day("__last")).alias("period_end"), "merged")
