"""Properties: results do not depend on partitioning, and related counts agree."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.plans import medals as md
from kestrel.plans import text_stats as ts

TEXT = st.text(alphabet=st.sampled_from(list("ab_ Z9.,\n\r\tñé-")), max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(contents=st.lists(TEXT, min_size=1, max_size=12), parts=st.integers(1, 5))
def test_text_counts_agree_and_ignore_partitioning(spark, contents, parts):
    rows = [(i, f"f{i}", c) for i, c in enumerate(contents)]
    files = spark.createDataFrame(rows, "file_id bigint, path string, content string").repartition(parts)
    total = ts.total_words(files).first().n_words
    assert ts.words_per_line(files).agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0] == total
    assert ts.word_frequency(files).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] == total
    letters = ts.total_letters(files).first().n_letters
    assert ts.letters_per_line(files).agg(F.coalesce(F.sum("n_letters"), F.lit(0))).first()[0] == letters
    n_lines = ts.line_count(files).first().n_lines
    assert ts.file_lines(files).count() == n_lines
    expected_lines = sum(0 if c == "" else len(c[:-1].split("\n")) if c.endswith("\n") else len(c.split("\n"))
                         for c in contents)
    assert n_lines == expected_lines


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(entries=st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(1990, 1992),
                                  st.integers(0, 3), st.integers(0, 3), st.integers(0, 3)),
                        min_size=1, max_size=30),
       parts=st.integers(1, 6))
def test_leaders_do_not_depend_on_partitioning(spark, entries, parts):
    rows = [(a, 20, "X", g, "", "s", x, y, z) for a, g, x, y, z in entries]
    schema = ("athlete string, age int, country string, games int, ceremony_date string, sport string, "
              "gold int, silver int, bronze int")
    one = spark.createDataFrame(rows, schema).coalesce(1)
    many = spark.createDataFrame(rows, schema).repartition(parts)
    assert md.games_leaders(one).collect() == md.games_leaders(many).collect()
    brute = {}
    for a, g, x, y, z in entries:
        brute.setdefault(g, []).append((-(x + y + z), a))
    expected = [(g, i + 1, a, -m) for g in sorted(brute) for i, (m, a) in enumerate(sorted(brute[g])[:3])]
    assert [tuple(r) for r in md.games_leaders(many).collect()] == expected


LINE_WORDS = st.lists(st.sampled_from(["a", "b", "Tick", "", "x,y"]), min_size=0, max_size=4)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(st.tuples(st.integers(0, 40), LINE_WORDS), min_size=1, max_size=30),
       n_files=st.integers(1, 4), data=st.data())
def test_streamed_window_counts_equal_batch(spark, tmp_path_factory, events, n_files, data):
    import datetime as dt

    from kestrel.streaming import socket_jobs
    from kestrel.streaming.windows import current_counts

    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = [(base + dt.timedelta(seconds=s), " ".join(ws)) for s, ws in events]
    work = tmp_path_factory.mktemp("win")
    src = work / "src"
    # rows go to files in a random order, so later files hold earlier times (late rows)
    order = data.draw(st.permutations(list(range(len(rows)))))
    for i in range(n_files):
        part = [rows[j] for j in order[i::n_files]]
        if part:
            spark.createDataFrame(part, "arrived_at timestamp, line string").coalesce(1) \
                .write.parquet(str(src / f"f{i}"))
    stream = (spark.readStream.schema("arrived_at timestamp, line string")
              .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(str(src)))
    socket_jobs.run_window_word_counts(stream, str(work / "out"), str(work / "cp"), show_rows=0)
    got = current_counts(spark, str(work / "out"), ["window_start", "word"])
    expected = socket_jobs.window_word_counts(spark.createDataFrame(rows, "arrived_at timestamp, line string"))
    assert sorted(got.collect()) == sorted(expected.collect())
