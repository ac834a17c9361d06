"""The stages that lead from raw documents to token ids."""

import corpus_pipeline


def test_documents_without_a_language(spark):
    # made up for the test
    german, english = "Der Hund und die Katze gehen nicht in das Haus.", "The dog and the cat do not go into the house."
    schema = "doc_id long, text string, lang string"
    rows = [(1, german, "de"), (2, english, "en"), (3, german, None), (4, "12 + 3", None), (5, None, None), (6, "", "en")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, schema), "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, "de"), (2, "en"), (3, "de")]
    rows = [(i, text, None) for i, text, _ in rows] + [(7, "\u732b", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, schema), "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (2, None), (3, None), (7, None)]
