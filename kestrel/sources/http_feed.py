"""Stream source for the lines of a long-lived HTTP GET response (Python data source API).

A background thread on the driver holds the connection, reads lines as they
arrive and reconnects with exponential back-off after an error or the end of
the response.  Lines are numbered in arrival order; a micro-batch is a range
of line numbers, kept in memory until Spark commits it so a failed batch can
be read again.  Lines sent while the connection is down are lost: a live feed
cannot be replayed.  Parsing is left to the query (``kestrel.plans.feed``),
so it runs on executors.

Options: ``url`` (required), ``max_reconnects`` (default unlimited, -1),
``backoff_seconds`` (first wait, default 1), ``timeout_seconds`` (socket
timeout, default 60).
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import urllib.request

from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

SCHEMA = "received_at timestamp, line string"


class _Feed:
    """Reads lines from the URL into a numbered buffer until stopped."""

    def __init__(self, url: str, max_reconnects: int, backoff: float, timeout: float):
        self.url, self.max_reconnects, self.backoff, self.timeout = url, max_reconnects, backoff, timeout
        self.lock = threading.Lock()
        self.lines: list[tuple[dt.datetime, str]] = []
        self.first = 0          # number of the first line still buffered
        self.done = False
        self.stopping = threading.Event()
        self.thread = threading.Thread(target=self._loop, daemon=True)
        self.thread.start()

    def _loop(self) -> None:
        attempts = 0
        while not self.stopping.is_set():
            try:
                with urllib.request.urlopen(self.url, timeout=self.timeout) as resp:
                    for raw in resp:
                        line = raw.decode("utf-8", errors="replace").rstrip("\r\n")
                        with self.lock:
                            self.lines.append((dt.datetime.now(dt.timezone.utc), line))
                        attempts = 0
                        if self.stopping.is_set():
                            return
            except Exception:
                pass
            if 0 <= self.max_reconnects <= attempts:
                break
            time.sleep(min(self.backoff * 2 ** attempts, 60.0))
            attempts += 1
        self.done = True

    def end(self) -> int:
        with self.lock:
            return self.first + len(self.lines)

    def between(self, start: int, end: int) -> list[tuple[dt.datetime, str]]:
        with self.lock:
            return self.lines[max(start - self.first, 0):max(end - self.first, 0)]

    def release(self, upto: int) -> None:
        with self.lock:
            drop = max(min(upto - self.first, len(self.lines)), 0)
            del self.lines[:drop]
            self.first += drop

    def stop(self) -> None:
        self.stopping.set()


class HttpLinesReader(SimpleDataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = options
        self.feed: _Feed | None = None

    def _feed(self) -> _Feed:
        if self.feed is None:
            o = self.options
            self.feed = _Feed(o["url"], int(o.get("max_reconnects", -1)),
                              float(o.get("backoff_seconds", 1)), float(o.get("timeout_seconds", 60)))
        return self.feed

    def initialOffset(self) -> dict:
        return {"line": 0}

    def read(self, start: dict):
        feed = self._feed()
        end = feed.end()
        return iter(feed.between(start["line"], end)), {"line": end}

    def readBetweenOffsets(self, start: dict, end: dict):
        return iter(self._feed().between(start["line"], end["line"]))

    def commit(self, end: dict) -> None:
        self._feed().release(end["line"])

    def stop(self) -> None:
        if self.feed is not None:
            self.feed.stop()


class HttpLinesSource(DataSource):
    """``spark.readStream.format("http_lines").option("url", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "http_lines"

    def schema(self) -> str:
        return SCHEMA

    def simpleStreamReader(self, schema):
        return HttpLinesReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(HttpLinesSource)


def http_lines(spark, url: str, **options):
    register(spark)
    reader = spark.readStream.format("http_lines").option("url", url)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
