"""Loaders and reports on files and tables that are malformed or empty."""

import pytest

from kestrel.functions import json as J
from kestrel.session import setting


def test_repeated_member_names_are_valid_in_any_session(spark):
    lines = spark.createDataFrame([('{"a": 1, "a": 2}',), ('{"a": 1} x',)], "line string")
    with setting(spark, "spark.sql.variant.allowDuplicateKeys", "false"):
        parsed = J.with_parsed(lines, "line")
        assert [r.a for r in parsed.select(J.as_integer(parsed.v, "$.a").alias("a")).collect()] == [2, None]
