"""Starting streaming queries: drain what is available, or trigger on an interval until stopped."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run(writer: DataStreamWriter, checkpoint: str, *, until_drained: bool = True,
        interval: str = "5 seconds", query_name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint.

    ``until_drained`` processes everything available now (in as many
    micro-batches as the source's limits give) and returns when done;
    otherwise the query triggers every ``interval`` until ``stop()`` and the
    running query is returned.  Restarting with the same checkpoint resumes
    where the last committed batch ended.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if until_drained:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.trigger(processingTime=interval).start()
