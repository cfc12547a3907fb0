"""The language model takes a byte's context from the words before it."""

import pytest
from pyspark.sql import functions as F

from spinlog.llm import language_model


def test_order_of_words_changes_the_score(spark):
    rows = [(i, "red cow blue pig " * 20) for i in range(5)] + [(8, "red cow blue pig " * 4), (9, "red pig blue cow " * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") < 5).collect()}
    assert got[8].base_score == pytest.approx(got[9].base_score)
    assert got[8].score > got[9].score + 1
