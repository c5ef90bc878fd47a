import random

from corpus_pipeline import STAGES, blank_secrets, drop_benchmark_texts, keep_one_of_each_group, keep_sound_texts, run


def rows():
    rng = random.Random(4)
    words = [f"word{i}" for i in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    question = text(20)
    near = text(200)
    docs = [(i, text(120), "en", "a") for i in range(130)]
    docs += [(200, near, "en", "a"), (201, near + " end", "en", "a"), (201, near + " end", "en", "a"),
             (202, text(80) + " " + question + " " + text(80), "en", "a"), (203, None, None, None), (204, "", "en", "a"),
             (205, text(90) + " token = abcdef123456", "en", "a"),  # made-up credential
             (206, "same words here " * 90, "en", "a"), (None, text(5000), "en", "a")]
    return [(i, t, lang, s, len(t or "")) for i, t, lang, s in docs], [(1, question)]


def test_every_decision_takes_effect(spark, tmp_path):
    docs, items = rows()
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, table, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        after = spark.read.parquet(f"{tmp_path}/{i}")
        assert after.columns == table.columns
        table = after
        left.append(sorted(str(r.doc_id) for r in table.select("doc_id").collect()))
    plain = [str(i) for i in range(130)]
    assert left[0] == sorted([*plain, "200", "201", "201", "202", "205", "None"])
    assert left[1] == sorted([*plain, "200", "202", "205", "None"])
    assert left[2] == left[3] == sorted([*plain, "200", "205", "None"])
    assert table.where("doc_id = 205").first().text.endswith("[SECRET]")
    packed = STAGES[-1][1](spark, table, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == len(left[3])


def test_no_documents(spark, tmp_path):
    docs, items = rows()
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert run(spark, str(tmp_path)).count() == 0


def test_rows_with_equal_or_no_ids_are_judged_by_their_own_text(spark, tmp_path):
    rng = random.Random(5)
    text = lambda n: " ".join(f"word{rng.randrange(3000)}" for _ in range(n))
    question, near = text(20), text(200)
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, text(50)), (None, text(50)), (7, text(50))]
    table = lambda rows: spark.createDataFrame(rows, "doc_id bigint, text string")
    texts = lambda docs: sorted(r.text for r in docs.collect())
    asked = [(None, text(40) + " " + question), (7, question + " " + text(40))]
    assert texts(drop_benchmark_texts(spark, table(clean + asked), str(tmp_path))) == sorted(t for _, t in clean)
    for doc_id in (None, 7):
        left = texts(keep_one_of_each_group(spark, table([*clean, (doc_id, near), (doc_id, near + " end")]), str(tmp_path)))
        assert len(left) == 4 and {t for _, t in clean} < set(left)


def test_columns_named_like_the_stages_own_stay(spark, tmp_path):
    names = ["lines", "symbols", "repeats", "marks", "kept", "text_hash", "n_words", "found", "secrets", "blob"]
    rng = random.Random(6)
    # made-up credential
    text = " ".join(f"word{rng.randrange(3000)}" for _ in range(80)) + " token = abcdef123456"
    docs = spark.createDataFrame([(1, text, "en", "a", *range(len(names)))], "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{n} int" for n in names))
    for stage in (keep_sound_texts, blank_secrets):
        row = stage(spark, docs, str(tmp_path)).first()
        assert row.__fields__ == docs.columns and tuple(row)[4:] == tuple(range(len(names)))
