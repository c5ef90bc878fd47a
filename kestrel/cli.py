"""Command line for the streaming jobs: ``python -m kestrel.cli <job> [source] [options]``.

Every job reads one stream source and runs until stopped (Ctrl-C), or with
``--drain`` until everything available now has been processed.  Sources:

- ``--socket HOST:PORT``      lines from a TCP socket, stamped on arrival
- ``--kafka BROKERS --topics T1,T2``   a Kafka log (needs the spark-sql-kafka package)
- ``--http URL``              lines of a long-lived HTTP GET response
- ``--log-folder DIR``        a folder of text log files, followed from its beginning
- ``--table FOLDER NAME``     the Parquet files of a table, followed as a stream

``resume-log`` and ``resume-count`` start a Kafka log at the saved positions when
``--partitions`` gives each topic's number of partitions, as in ``orders=4,chat=2``;
without it they read the log from its start and skip what was read before.
``replay-log --starts orders=1000`` reads topics from chosen offsets.

``--late-tolerance`` and ``--dedupe-within`` (such as "1 hour") bound the state of
window counts and of deduplication on an endless stream.

Output, checkpoints and position stores go under ``--work`` (default: a new
folder under ``spark.checkpoint.dir``).  ``compact --updates DIR --keys K1,K2``
snapshots an update table (windowed or running counts) so readers skip its
older batch folders; ``compact --store DIR --consumer NAME`` snapshots one
consumer's positions in a position store.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import build_session, scratch_dir
from kestrel.sources import http_feed, live
from kestrel.sources.tables import read_table, stream_table
from kestrel.streaming import event_table, feed_streams, log_consumers, posts, profiles, quotes, socket_jobs, visits, windows
from kestrel.streaming.batch_tables import compact_updates
from kestrel.streaming.position_store import PositionStore


def _numbers(text: str) -> dict[str, int]:
    """``a=1,b=2`` as a dictionary."""
    return {name: int(n) for name, n in (pair.split("=") for pair in text.split(","))}


def _log(spark: SparkSession, args: argparse.Namespace, store: PositionStore | None = None) -> DataFrame:
    if not args.kafka:
        return _source(spark, args)
    if args.job == "replay-log" and args.partitions:
        starts = _numbers(args.starts)
        return live.log_assign(spark, args.kafka, {(t, p): starts[t] for t, n in _numbers(args.partitions).items() for p in range(n)})
    if store is not None and args.partitions:
        saved = store.ensure().positions(args.consumer)
        return live.log_assign(spark, args.kafka, live.starts_after(saved, _numbers(args.partitions)))
    return live.log_subscribe(spark, args.kafka, args.topics.split(","), args.starting)


def _posts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.kafka:
        return _source(spark, args)
    return live.json_values(_log(spark, args), read_table(spark, *args.schema_from).schema)


def _source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The chosen source as lines (``arrived_at``, ``line``), or a table as it is."""
    if args.table:
        return stream_table(spark, args.table[0], args.table[1])
    if args.kafka:
        return _log(spark, args).select(F.col("ts").alias("arrived_at"), F.col("value").alias("line"))
    if args.socket:
        host, port = args.socket.rsplit(":", 1)
        return live.socket_lines(spark, host, int(port))
    if args.http:
        return http_feed.http_lines(spark, args.http).withColumnRenamed("received_at", "arrived_at")
    if args.log_folder:
        return live.follow_text_log(spark, args.log_folder).withColumnRenamed("received_at", "arrived_at")
    raise SystemExit("choose a source: --table, --kafka, --socket, --http or --log-folder")


def _socket_words(spark, args, work, drained):
    counts = socket_jobs.window_word_counts(_source(spark, args), late_tolerance=args.late_tolerance)
    return windows.run_updates(counts, f"{work}/counts", f"{work}/checkpoint", show_rows=20, until_drained=drained)


def _socket_pairs(spark, args, work, drained):
    return socket_jobs.run_pair_archive(_source(spark, args), f"{work}/archive", f"{work}/checkpoint", until_drained=drained)


def _filter_posts(spark, args, work, drained):
    return posts.run_console(_posts(spark, args), f"{work}/checkpoint", until_drained=drained)


def _archive_posts(spark, args, work, drained):
    query = posts.run_archives(_posts(spark, args), f"{work}/archives", f"{work}/checkpoint", until_drained=drained)
    if drained:
        posts.audit_archives(spark, f"{work}/archives").show(truncate=False)
    return query


def _dedup_posts(spark, args, work, drained):
    return posts.run_parquet_sink(posts.distinct_posts(_posts(spark, args), args.dedupe_within), f"{work}/posts",
                                  f"{work}/checkpoint", until_drained=drained)


def _hashtags(spark, args, work, drained):
    counts = posts.hashtag_counts(_posts(spark, args), late_tolerance=args.late_tolerance, dedupe_within=args.dedupe_within)
    return windows.run_updates(counts, f"{work}/counts", f"{work}/checkpoint", show_rows=20, until_drained=drained)


def _parse_feed(spark, args, work, drained):
    return feed_streams.run_parse(_source(spark, args).withColumnRenamed("arrived_at", "received_at"), f"{work}/parsed",
                                  f"{work}/checkpoint", until_drained=drained)


def _ship_log(spark, args, work, drained):
    """To a file-backed topic, or with ``--publish-to`` to a topic of a Kafka log."""
    target = {"kafka.bootstrap.servers": args.publish_to} if args.publish_to else f"{work}/topic"
    return feed_streams.run_ship(_source(spark, args).withColumnRenamed("arrived_at", "received_at"), f"{work}/events",
                                 args.publish_topic, target, f"{work}/checkpoint", until_drained=drained)


def _reading(args, drained) -> dict:
    return {"until_drained": drained, "dedupe_within": args.dedupe_within, "redelivers": not args.kafka}


def _consume_log(spark, args, work, drained):
    return log_consumers.run_consume(_log(spark, args), f"{work}/out", f"{work}/checkpoint", show_rows=20, **_reading(args, drained))


def _replay_log(spark, args, work, drained):
    return log_consumers.run_consume(log_consumers.from_assigned(_log(spark, args), _numbers(args.starts)), f"{work}/out",
                                     f"{work}/checkpoint", show_rows=20, **_reading(args, drained))


def _resume(run):
    def job(spark, args, work, drained):
        store = PositionStore(spark, args.store or f"{work}/store")
        return run(_log(spark, args, store), store, args.consumer, work, **_reading(args, drained))
    return job


def _chat_words(spark, args, work, drained):
    counts = log_consumers.chat_word_counts(_log(spark, args), late_tolerance=args.late_tolerance,
                                            dedupe_within=args.dedupe_within, redelivers=not args.kafka)
    return windows.run_updates(counts, f"{work}/counts", f"{work}/checkpoint", show_rows=20, until_drained=drained)


def _visits(spark, args, work, drained):
    query = visits.run_page_views(_log(spark, args), f"{work}/slots", f"{work}/checkpoint", **_reading(args, drained))
    if drained:
        visits.visits(spark, f"{work}/slots").show(truncate=False)
    return query


def _profiles(spark, args, work, drained):
    query = profiles.run_profiles(_log(spark, args), f"{work}/profiles", f"{work}/checkpoint", until_drained=drained)
    if drained:
        profiles.current_profiles(spark, f"{work}/profiles").show(truncate=False)
    return query


def _load_events(spark, args, work, drained):
    return event_table.run_loader(_log(spark, args), f"{work}/events", f"{work}/checkpoint", **_reading(args, drained))


def _join_quotes(spark, args, work, drained):
    return quotes.run_quotes(_posts(spark, args), _posts(spark, args), f"{work}/quotes", f"{work}/checkpoint",
                             late=args.late_tolerance or quotes.LATE, until_drained=drained)


JOBS = {
    "socket-words": _socket_words, "socket-pairs": _socket_pairs, "filter-posts": _filter_posts,
    "archive-posts": _archive_posts, "dedup-posts": _dedup_posts, "hashtags": _hashtags, "parse-feed": _parse_feed,
    "ship-log": _ship_log, "consume-log": _consume_log, "replay-log": _replay_log,
    "resume-log": _resume(log_consumers.run_resume_after_last), "resume-count": _resume(log_consumers.run_resume_from_count),
    "count-log": _resume(log_consumers.run_message_counter), "chat-words": _chat_words,
    "visits": _visits, "profiles": _profiles, "load-events": _load_events, "join-quotes": _join_quotes,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel.cli", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=[*JOBS, "compact"])
    parser.add_argument("--table", nargs=2, metavar=("FOLDER", "NAME"))
    parser.add_argument("--kafka", metavar="BROKERS")
    parser.add_argument("--topics", default="")
    parser.add_argument("--starting", default="earliest")
    parser.add_argument("--partitions", metavar="TOPIC=N,...", help="partitions of each topic (resume-log, resume-count, replay-log)")
    parser.add_argument("--starts", metavar="TOPIC=OFFSET,...", help="first offset of each topic (replay-log)")
    parser.add_argument("--schema-from", nargs=2, metavar=("FOLDER", "NAME"),
                        help="table whose schema the JSON posts in Kafka values follow")
    parser.add_argument("--socket", metavar="HOST:PORT")
    parser.add_argument("--http", metavar="URL")
    parser.add_argument("--log-folder", metavar="DIR")
    parser.add_argument("--work", help="folder for output, checkpoint and position store")
    parser.add_argument("--store", help="position store folder (resume-log, resume-count, count-log)")
    parser.add_argument("--consumer", default="archiver")
    parser.add_argument("--publish-to", metavar="BROKERS", help="Kafka log that gets the events (ship-log)")
    parser.add_argument("--publish-topic", default="events")
    parser.add_argument("--late-tolerance", help="how late a row may come and still be counted")
    parser.add_argument("--dedupe-within", help="how far apart repeated deliveries may lie")
    parser.add_argument("--drain", action="store_true", help="stop once everything available is processed")
    parser.add_argument("--updates", help="update table to compact (compact)")
    parser.add_argument("--keys", help="comma-separated key columns of the update table (compact)")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"kestrel {args.job}")
    if args.job == "compact" and args.store:
        mark = PositionStore(spark, args.store).compact(args.consumer)
        print("no saves to compact" if mark is None else f"positions snapshot up to saved_at {mark} us")
    elif args.job == "compact":
        mark = compact_updates(spark, args.updates, args.keys.split(","))
        print("nothing new to compact" if mark is None else f"snapshot covers batches up to {mark}")
    else:
        work = args.work or scratch_dir(spark, args.job)
        query = JOBS[args.job](spark, args, work, args.drain)
        if not args.drain:
            query.awaitTermination()
        print(f"output and checkpoint under {work}")


if __name__ == "__main__":
    main()
