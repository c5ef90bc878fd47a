"""Strict JSON validity and kinds agree with Python's json module on generated lines."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions import json as J

SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                    st.floats(allow_nan=False, allow_infinity=False, width=32),
                    st.text(alphabet=st.sampled_from(list('ab "\\/é\n\t{}[],:')), max_size=6))
VALUES = st.recursive(SCALARS, lambda inner: st.one_of(
    st.lists(inner, max_size=3),
    st.dictionaries(st.text(alphabet="abc", min_size=1, max_size=3), inner, max_size=3)), max_leaves=8)


@st.composite
def lines(draw):
    text = json.dumps(draw(VALUES), ensure_ascii=draw(st.booleans()))
    how = draw(st.sampled_from(["keep", "pad", "cut", "junk", "quotes", "two"]))
    if how == "pad":
        text = draw(st.sampled_from([" ", "\t", "\r\n"])) + text + " "
    elif how == "cut" and len(text) > 1:
        text = text[:draw(st.integers(0, len(text) - 1))]
    elif how == "junk":
        text = text + draw(st.sampled_from([" x", "]", "}", ",1", " {}", "]]}"]))
    elif how == "quotes":
        text = text.replace('"', "'")
    elif how == "two":
        text = text + " " + text
    return text


def _python_kind(text):
    def no_constants(name):
        raise ValueError(name)
    try:
        v = json.loads(text, parse_constant=no_constants)
    except ValueError:
        return None
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines(), min_size=1, max_size=40))
def test_validity_matches_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "line string")
    parsed = J.with_parsed(df, "line", "v")
    got = parsed.select("line", J.top_kind("line", F.col("v")).alias("k")).collect()
    for row in got:
        assert row.k == _python_kind(row.line), row.line


MEMBER_VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-10**15, 10**15),
    st.floats(allow_nan=False, allow_infinity=False).filter(lambda f: abs(f) < 1e15),
    st.text(alphabet=st.sampled_from(list('ab "\\/é€\n\t\x01')), max_size=8),
    st.dictionaries(st.sampled_from(["z", "a", "m", "member_id"]),
                    st.one_of(st.integers(-99, 99), st.text(alphabet="xyé\"", max_size=3)), max_size=3))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(objs=st.lists(st.dictionaries(st.sampled_from(["rsvp_id", "response", "guests", "member", "other"]),
                                     MEMBER_VALUES, max_size=5), min_size=1, max_size=15),
       ascii_only=st.booleans())
def test_export_gives_back_members(spark, objs, ascii_only):
    from kestrel.plans import feed
    lines = [(None, json.dumps(o, ensure_ascii=ascii_only)) for o in objs]
    df = spark.createDataFrame(lines, "received_at timestamp, line string")
    got = [r.json for r in feed.export_replies(df).collect()]
    assert len(got) == len(objs)
    originals = sorted((json.dumps([o.get(k) for k in feed.EXPORT_MEMBERS]) for o in objs))
    exported = []
    for text in got:
        back = json.loads(text, object_pairs_hook=lambda pairs: dict(pairs))
        assert list(back) == list(feed.EXPORT_MEMBERS)
        exported.append(json.dumps([back[k] for k in feed.EXPORT_MEMBERS]))
    assert sorted(exported) == originals
