"""Running totals and maxima over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running(rows: DataFrame, keys: Sequence[str], place: str, value: str, out: str, slot_size: int, total: bool = True) -> DataFrame:
    """``rows`` with ``out``: the sum (or maximum) of ``value`` over the group's rows whose ``place`` is no higher.

    ``place`` is a whole number.  Rows are put in order only within slots of ``slot_size`` places; sums of
    whole slots are carried over, so no task sorts a large group.
    """
    slot, whole, before = f"_{out}_slot", f"_{out}_whole", f"_{out}_before"
    combine = F.sum if total else F.max
    slotted = rows.withColumn(slot, F.floor(F.col(place) / F.lit(slot_size)).cast("bigint"))
    earlier = Window.partitionBy(*keys).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    carried = slotted.groupBy(*keys, slot).agg(combine(value).alias(whole)).select(*keys, slot, combine(whole).over(earlier).alias(before))
    own = combine(value).over(Window.partitionBy(*keys, slot).orderBy(place).rangeBetween(Window.unboundedPreceding, 0))
    both = F.coalesce(own + F.col(before), own, before) if total else F.greatest(own, before)
    return slotted.join(carried, [*keys, slot]).withColumn(out, both).drop(slot, before)
