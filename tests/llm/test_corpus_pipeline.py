"""Stages from raw documents to packed sequences on small built tables."""

import corpus_pipeline
from staylens.llm.common import written

SCHEMA = "doc_id long, text string, lang string"


def test_exact_copies_go_however_files_are_split(spark):
    rows = [(i, f"text {i % 20}", "en") for i in range(60)]
    docs = written(spark.createDataFrame(rows, SCHEMA).repartition(12), "test_documents")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # later scans cut the files into small pieces
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert sorted(r.text for r in kept.collect()) == sorted(f"text {i}" for i in range(20))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_unlabelled_documents_stay(spark):
    texts = ["Some words", "Ein Satz", "日本語", "12 -- 34", "", None]
    for lang in (None, "und"):
        docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], SCHEMA)
        rows = corpus_pipeline.identify_languages(spark, docs, "").collect()
        assert sorted((r.doc_id, r.text, r.lang) for r in rows) == [(i, texts[i], lang) for i in range(3)]


def test_only_copies_go(spark):
    words = [f"w{i}" for i in range(60)]  # made-up texts, of which some are copies or nearly so
    texts = {"a": " ".join(words), "a copy": "  ".join(words), "near a": " ".join(words[:-1]), "b": " ".join(words[::-1])}
    rows = [(1, texts["a"], "en", 7, 8), (2, texts["a copy"], "en", 7, 8), (2, texts["b"], "en", 7, 8),
            (3, texts["near a"], "en", 7, 8), (3, "something else", "en", 7, 8), (None, "no id", "en", 7, 8), (None, None, "en", 7, 8)]
    docs = spark.createDataFrame(rows, SCHEMA + ", row int, detected int")
    known = corpus_pipeline.identify_languages(spark, docs, "")
    assert known.columns == docs.columns and sorted(known.collect(), key=str) == sorted(docs.where("text is not null").collect(), key=str)
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert exact.columns == docs.columns and exact.count() == 6 and exact.where("text like '%w59 w58%'").count() == 1
    near = [r.text for r in corpus_pipeline.drop_near_copies(spark, exact, "").collect()]
    assert len(near) == 5 and {texts["b"], "something else", "no id", None} < set(near)  # and one of those like a


def test_all_stages_run_on_odd_documents(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert {"doc_id", "piece", "sequence_id", "offset"} <= set(packed.columns) and packed.count() > 500
