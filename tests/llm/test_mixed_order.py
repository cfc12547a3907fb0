"""The pipeline's mixed documents come in the order of the mix."""

import corpus_pipeline
from spinlog.llm import mixing


def test_mixed_documents_are_sorted(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en", f"s{i % 7 == 0}") for i in range(500)], "doc_id long, text string, lang string, source string")
    expected = [r.doc_id for r in sorted(mixing.mix(docs).collect(), key=lambda r: (r["pass"], r.place))]
    assert [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()] == expected
