"""As-of lookup: the latest earlier value of another kind of row, without joining rows to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_slot(time: str, seconds: int):
    """Number of the slot of so many seconds, counted from 1970, that a time falls into."""
    return F.floor(F.unix_micros(time) / F.lit(1_000_000 * seconds)).cast("bigint")


def with_latest(events: DataFrame, key: str, time: str, ties: Sequence[str], value: str, out: str, slot_seconds: int = 3600) -> DataFrame:
    """``events`` with ``out``: the last ``value`` that is not null among the rows of the key up to this one.

    Rows stand by ``time``, then ``ties``.  They are put in order only within slots of time.  What earlier
    slots leave behind is carried over by one row a slot, so a key that holds a third of all rows is spread
    over as many tasks as it has slots.
    """
    slot, end, before = f"_{out}_slot", f"_{out}_end", f"_{out}_before"
    slotted = events.withColumn(slot, time_slot(time, slot_seconds))
    last_of_slot = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(time, *ties)))
    earlier = Window.partitionBy(key).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    carried = (slotted.groupBy(key, slot).agg(last_of_slot.alias(end))
               .select(key, slot, F.last(end, ignorenulls=True).over(earlier).alias(before)))
    own = F.last(value, ignorenulls=True).over(Window.partitionBy(key, slot).orderBy(time, *ties).rowsBetween(Window.unboundedPreceding, 0))
    return slotted.join(carried, [key, slot]).withColumn(out, F.coalesce(own, before)).drop(slot, before)
