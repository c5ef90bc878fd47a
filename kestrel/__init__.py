"""kestrel: text, delimited-file, JSON and message-log analytics on Spark DataFrames.

Every job is a lazy ``DataFrame -> DataFrame`` plan (or a Structured Streaming
query built from one).  Column expressions live in ``kestrel.functions``,
readers and writers in ``kestrel.sources``, reusable relational building
blocks in ``kestrel.operators``, batch jobs in ``kestrel.plans`` and streaming
jobs in ``kestrel.streaming``.
"""

__version__ = "0.1.0"
