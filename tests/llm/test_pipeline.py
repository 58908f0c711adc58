"""The stages from raw documents to batches, on rows that repeat ids."""

import corpus_pipeline
from tallyrank.llm.tables import written

SCHEMA = "doc_id long, text string, lang string"
ONE = "the miller walks to the old bridge and waits there for the evening ferry"
TWO = "nobody in this village has ever seen snow fall so early in the year"


def kept(spark, folder, rows):
    """What is left before packing, and the packed ids."""
    spark.createDataFrame([(1, "which river runs through the capital of the northern province today")],
                          "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, written(stage(spark, docs, str(folder)), "stage")
    return sorted((r.doc_id, r.text) for r in before.collect()), sorted(r.doc_id for r in docs.collect())


def test_rows_that_repeat_an_id_are_judged_one_by_one(spark, tmp_path):
    near = " ".join(f"n{i}" for i in range(100))
    rows = [(5, ONE, "en"), (5, TWO, "en"), (9, ONE, "en"), (9, ONE, "en"), (9, None, "en"),
            (3, near, "en"), (3, near + " end", "en"), (7, near + " stop", "en")]
    texts, packed = kept(spark, tmp_path, rows)
    assert [i for i, _ in texts] == packed == [3, 5, 9]
    assert texts[1:] == [(5, TWO), (9, ONE)] and texts[0][1] in (near, near + " end")


def test_documents_without_any_language_label_stay(spark, tmp_path):
    rows = [(1, ONE, None), (2, TWO, None), (3, None, None), (4, "12 !?", None), (5, "é", None)]
    assert kept(spark, tmp_path, rows)[1] == [1, 2, 5]


def test_a_column_that_is_named_like_the_row_key_is_only_data(spark, tmp_path):
    docs = spark.createDataFrame([(1, ONE, "en", 0), (2, ONE, "en", 0), (3, TWO, "en", 0)], SCHEMA + ", _row_key long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = written(stage(spark, docs, str(tmp_path)), "stage")
    assert sorted((r.doc_id, r._row_key) for r in docs.collect()) == [(2, 0), (3, 0)]


def test_missing_languages_are_named(spark, tmp_path):
    german = "der alte Müller geht am Abend über die Brücke und wartet dort auf die letzte Fähre"
    rows = [(1, ONE, "en"), (2, german, "de"), (3, TWO, None), (4, "der Müller wartet über der Brücke", None), (5, german, "en")]
    named = corpus_pipeline.with_language(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert {r.doc_id: r.lang for r in named.collect()} == {1: "en", 2: "de", 3: "en", 4: "de", 5: "en"}
