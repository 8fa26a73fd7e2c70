"""The whole pipeline over a few made-up documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import ODD_TEXTS, documents, prose
from trapline.llm import language_id


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    item = prose(900, 30)
    texts = [prose(i) for i in range(30)] + [prose(0), item + " " + prose(50), "Write to jo@mail.example.com " + prose(60), *ODD_TEXTS[:4]]
    root = str(tmp_path)
    docs = documents(spark, texts)
    docs.write.parquet(os.path.join(root, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(root, "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root)
        assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(1, 31), 33]
    tokens = corpus_pipeline.run(spark, root)
    assert tokens.count() == 31 and tokens.filter("n_tokens = 0").count() == 0


def test_language_stage_keeps_unlabelled_and_mixed_texts(spark):
    docs = documents(spark, [prose(i) for i in range(10)] + ["日本語", "?!", "", None])
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(1, 12)]
    # Made-up words of four languages, about a quarter of the letters each.
    greek, cyrillic = str.maketrans("adehinort", "αδεηινορτ"), str.maketrans("adehinort", "адехинорт")
    parts = [[prose(i, 60), prose(i, 44, "fr"), prose(i, 33).translate(greek), prose(i, 33).translate(cyrillic)] for i in range(60)]
    rows = [(4 * i + k, text, lang) for i, texts in enumerate(parts) for k, (text, lang) in enumerate(zip(texts, ("en", "fr", "el", "ru")))]
    mixed = [(1000 + i, " ".join(texts), None) for i, texts in enumerate(parts)]
    docs = spark.createDataFrame(rows + mixed, "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").filter("doc_id >= 1000").count() == len(mixed)
    found = language_id.identify(docs, language_id.train(docs)).filter("doc_id >= 1000")
    assert found.agg(F.max("score")).first()[0] < language_id.LEAST_SCORE
