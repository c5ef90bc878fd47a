from kestrel.llm.decontamination import document_contamination, find_contamination

QUESTION = "If Anna walks 12 km in 3 hours and then rests for 12 minutes, how far from home is Anna now?"
CHANGED = "if Boris walks 45 miles in 7 days and then rests for 45 weeks, how far from home is Boris now?"
MIXED_UP = "If Boris walks 45 miles in 7 days and then rests for 99 weeks, how far from home is Clara now?"


def find(spark, docs, items):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id bigint, text string, item_id int, window string")
    items = spark.createDataFrame([(i, t, 2) for i, t in items], "item_id bigint, text string, doc_id int")
    return {(r.doc_id, r.item_id, r.same_values) for r in find_contamination(docs, items).collect()}


def test_copies_and_new_parameters(spark):
    filler = "other words fill the rest of this long text " * 3000
    docs = [(1, filler + QUESTION + " " + filler), (2, CHANGED), (3, MIXED_UP), (4, None), (5, ""), (6, "walks in the park"),
            (7, QUESTION), (7, QUESTION), (None, QUESTION), (8, "What is the capital of France?"), (9, "the capital of")]
    items = [(10, QUESTION), (11, None), (12, ""), (13, "of the"), (14, "What is the capital of Peru?"), (10, QUESTION)]
    got = find(spark, docs, items)
    assert got == {(1, 10, True), (2, 10, False), (7, 10, True), (None, 10, True), (8, 14, False)}


def test_one_changed_value_or_two_that_meet_hide_no_copy(spark):
    twice = "When Tom has eaten the cake that was baked for Tom by his aunt, who is still hungry?"
    sums = "a box holds 3 red balls and 5 blue balls and then someone takes 3 of them away"
    docs = [(1, twice.replace("for Tom", "for Tim")), (2, sums.replace("3", "4").replace("5", "4"))]
    assert find(spark, docs, [(10, twice), (11, sums)]) == {(1, 10, False), (2, 11, False)}


def test_changed_copies_in_lower_case_and_short_texts(spark):
    # made-up questions
    item = "Peter has 5 apples and Jan gives her 3 apples. Rosa eats 5 of them. How many are left?"
    docs = [(1, "peter has 9 apples and jan gives her 4 apples. rosa eats 9 of them. how many are left?"),
            (2, "tom has 9 apples and eve gives her 4 apples. lena eats 9 of them. how many are left?"),
            (3, "she has 9 apples in a bag and 4 of them are red"), (4, "Two words"), (5, "only two words here"), (6, "so two words")]
    assert find(spark, docs, [(10, item), (11, "two words")]) == {(1, 10, False), (2, 10, False), (4, 11, True)}


def test_texts_of_names_and_numbers_are_found_by_their_values(spark):
    units = "12 km 5 hours 30 minutes 7 kg 45 miles 3 days"
    docs = [(1, "someone asked: Who painted Mona Lisa? and left"), (2, "who painted mona lisa"), (3, "Who painted Green Doors?"),
            (4, f"a b {units} c"), (5, units.replace("7", "8").replace("5", "6"))]
    assert find(spark, docs, [(10, "Who painted Mona Lisa?"), (11, units)]) == {(1, 10, True), (2, 10, True), (4, 11, True)}


def test_empty_tables(spark):
    assert find(spark, [], [(1, QUESTION)]) == set()
    assert find(spark, [(1, QUESTION)], []) == set()


def test_documents_with_whole_questions(spark, tables_dir):
    items = [(r.item_id, " ".join(r.text.lower().split())) for r in spark.read.parquet(f"{tables_dir}/benchmark.parquet").collect()]
    docs = [(r.doc_id, " ".join((r.text or "").lower().split())) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()]
    planted = {(d, i) for d, text in docs for i, item in items if item in text}
    found = {(r.doc_id, r.item_id) for r in document_contamination(spark, tables_dir).collect()}
    assert planted and planted <= found
    assert len(found) <= 1.1 * len(planted)
