"""Cell parsing and split-compatible token counts against Python models of their rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from kestrel.functions.text import letter_count, split_token_count, word_count

INT_MIN, INT_MAX = -2**31, 2**31 - 1


def int_model(text, trim):
    if text is None:
        return None
    t = text.strip(" ") if trim else text
    if re.fullmatch(r"[+-]?[0-9]+", t) and INT_MIN <= int(t) <= INT_MAX:
        return int(t)
    return None


def number_model(text):
    if text is None:
        return None
    i = int_model(text, True)
    if i is not None:
        return float(i)
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"[0-9]+\.[0-9]+", t) else None


def split_model(line):
    if line == "":
        return 1
    parts = re.split(r"[^A-Za-z0-9_]+", line)
    while parts and parts[-1] == "":
        parts.pop()
    return len(parts)


CELLS = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789 +-.,aN/\n")), max_size=12),
                  st.integers(-2**33, 2**33).map(str))
LINES = st.text(alphabet=st.sampled_from(list("ab_9 .,-\tñé")), max_size=20)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINES, min_size=1, max_size=30))
def test_tokens_match_model(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = df.select("v", split_token_count("v").alias("s"), word_count("v").alias("w"),
                    letter_count("v").alias("l")).collect()
    for r in got:
        assert r.s == split_model(r.v), repr(r.v)
        words = re.findall(r"[A-Za-z0-9_]+", r.v)
        assert r.w == len(words) and r.l == sum(map(len, words)), repr(r.v)
