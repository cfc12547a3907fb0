"""The classifier learns from whole texts."""

import numpy as np

from spinlog.llm import toxicity


def test_late_passages_are_learned(spark):
    rng = np.random.default_rng(0)
    # Made-up texts: the word that makes them toxic comes after 3,200 others.
    make = lambda bad: " ".join([f"w{k}" for k in rng.integers(0, 300, 3200)] + ["vilest" if bad else "kindest"] * 3)
    docs = spark.createDataFrame([(i, make(i % 2), i % 2) for i in range(240)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 160"))
    scored = toxicity.score(docs.where("doc_id >= 160"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in scored]) > 0.95


def test_language_is_that_of_the_whole_text():
    assert toxicity.LANGUAGES[toxicity.language("a" * 5000 + "ä" * 500)] == "de"
