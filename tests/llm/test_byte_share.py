"""Bare bytes are judged by what is usual in a text's language or script."""

import numpy as np

from spinlog.llm import fertility, queries

ENGLISH = "the old town lay quiet under grey rain while people walked home from work and talked about their day over tea".split()
AMHARIC = "ሰላም ለዓለም ዛሬ ጥሩ ቀን ነው እኛ ወደ ቤት እንሄዳለን ልጆች በትምህርት ቤት ይማራሉ ውሃ እና ምግብ አለ".split()


def test_byte_share_has_a_band_for_each_script(spark):
    rng = np.random.default_rng(2)
    text = lambda words: " ".join(rng.choice(words, 24))
    # The last English text is made up: a word of another script stands in it.
    texts = [text(ENGLISH) for _ in range(40)] + [text(AMHARIC) for _ in range(40)] + [text(ENGLISH) + " ሰላም"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in fertility.quality(docs, queries.vocabulary("piece_bpe_32k.model")).collect()}
    assert got[50].band == "Ethiopic" and got[50].byte_share > 0.3 and got[80].byte_share < 0.3
    assert sum(got[i].kept for i in range(40, 80)) >= 38 and not got[80].kept


def test_script_is_that_of_the_whole_text():
    assert fertility.script("a" * 2500 + "я" * 5000) == "Cyrillic" and fertility.script("12 !") == "other"
