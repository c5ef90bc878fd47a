from kestrel.llm.language_id import training_texts
from kestrel.llm.toxicity import fit_toxicity, score_toxicity

BANNER = "green river stone " * 1800


def test_models_learn_from_what_follows_a_common_opening(spark):
    # "nastyword" stands for an insult; made up for the test
    rows = [(i, BANNER + ("nastyword" if i % 2 else "music") + " at the end", "en", i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    docs, labels = table.drop("toxic"), table.select("doc_id", "toxic")
    assert "at the end" in training_texts(docs)["en"]
    scores = {r.doc_id: r.score for r in score_toxicity(docs.where("doc_id < 2"), fit_toxicity(docs, labels)).collect()}
    assert scores[1] > scores[0]
