"""Joins on time: the last event before each row, and the events that fall within each interval.

Neither compares all pairs, and neither gathers all rows of one key in a task: time is cut into slots, and rows
only meet those of their own slot. What must reach beyond a slot is carried over as one row for each slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_slot(time: str | Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(time) / seconds)


def last_before(rows: DataFrame, events: DataFrame, by: Sequence[str], time: str, ties: Sequence[str] = (), slot_seconds: int = 3600
                ) -> DataFrame:
    """Each row beside the last event with the same values of ``by`` whose ``time`` is not after the row's own.

    Of events at one time, that with the greatest ``ties`` is the last. Adds the column ``last``, a struct of the event's
    columns without ``by``, null if there is none. Null values of ``by`` match nothing, and events without a time are ignored.
    """
    rest = [c for c in events.columns if c not in (*by, time, *ties)]
    known = events.where(" and ".join(f"`{c}` is not null" for c in (*by, time)))
    event = F.struct(time, *ties, *rest)
    marks = known.select(*by, time_slot(F.col(time), slot_seconds).alias("_slot"), F.col(time).alias("_at"), event.alias("_event"))
    asking = rows.select(*by, time_slot(F.col(time), slot_seconds).alias("_slot"), F.col(time).alias("_at"), F.struct(*rows.columns).alias("_row"))
    together = marks.unionByName(asking, allowMissingColumns=True)
    # The last event of each slot, carried over to the slots after it.
    slots = together.groupBy(*by, "_slot").agg(F.max("_event").alias("_event"))
    earlier = Window.partitionBy(*by).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select(*by, "_slot", F.last("_event", ignorenulls=True).over(earlier).alias("_carried")).where("_carried is not null")
    so_far = Window.partitionBy(*by, "_slot").orderBy("_at", F.col("_row").isNotNull(), "_event").rowsBetween(Window.unboundedPreceding, 0)
    found = together.withColumn("_event", F.last("_event", ignorenulls=True).over(so_far)).where("_row is not null")
    keyed = F.lit(True)
    for c in by:
        keyed = keyed & F.col(c).isNotNull()
    return found.join(carried, [*by, "_slot"], "left").select(
        "_row.*", F.when(keyed & F.col("_at").isNotNull(), F.coalesce("_event", "_carried")).alias("last"))


def within(intervals: DataFrame, events: DataFrame, start: str, end: str, time: str, slot_seconds: int = 3600) -> DataFrame:
    """Every interval beside each event with ``start <= time <= end``; the columns of both must have different names.

    A long interval is cut into its slots. Rows without a time or an end match nothing.
    """
    slots = F.sequence(time_slot(F.col(start), slot_seconds), time_slot(F.col(end), slot_seconds))
    cut = intervals.where(F.col(start) <= F.col(end)).withColumn("_slot", F.explode(slots))
    return (cut.join(events.withColumn("_slot", time_slot(F.col(time), slot_seconds)), "_slot")
            .where(F.col(time).between(F.col(start), F.col(end))).drop("_slot"))
