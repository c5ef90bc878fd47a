"""Event-time window counts on streams (or tables), kept in Spark's state store and emitted in update mode.

Windows start at whole multiples of the slide since the epoch, so an event
belongs to ``size / slide`` windows (two or three for 5 s windows sliding
every 2 s).  Without a watermark no row is ever dropped as late and the
state keeps every window; pass ``late_tolerance`` to bound the state on an
endless stream, at the price of dropping rows later than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.streaming.batch_tables import batch_sink, read_updates
from kestrel.streaming.runner import run


def windowed_counts(events: DataFrame, time_col: str, items: Column, size: str,
                    slide: str | None = None, item_name: str = "word",
                    late_tolerance: str | None = None) -> DataFrame:
    """Count of each item per window: window_start, window_end, <item_name>, n."""
    src = events.withWatermark(time_col, late_tolerance) if late_tolerance else events
    exploded = src.select(F.col(time_col).alias("_t"), F.explode(items).alias(item_name))
    win = F.window("_t", size, slide) if slide else F.window("_t", size)
    return (exploded.groupBy(win.alias("w"), item_name).agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    item_name, "n"))


def run_updates(counts: DataFrame, out_dir: str, checkpoint: str, *, show_rows: int = 0,
                until_drained: bool = True, interval: str = "1 second"):
    """Run an aggregating stream in update mode, appending each batch's updated rows to ``out_dir``."""
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(batch_sink(counts.sparkSession, out_dir, checkpoint, show_rows=show_rows)))
    return run(writer, checkpoint, until_drained=until_drained, interval=interval)


def current_counts(spark, out_dir: str, keys) -> DataFrame:
    """Latest count of every key written by ``run_updates``."""
    return read_updates(spark, out_dir, keys)
