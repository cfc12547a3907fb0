"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from spinlog.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes two words equal."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def brute_force(counts):
    out, form = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best is not None and counts[best] >= 5 * n else None
        out[word] = len(others)
    root = lambda w: root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, out[w], counts[form[w]] if form[w] else None) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    # Made-up words of few letters, so that many lie one edit apart, with long runs of one letter and longer ones.
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(600)} | {"a" * n for n in range(1, 40)}
    words |= {"x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499, "straße", "strasse", "strase", "straßen"}
    counts = {w: rng.choice([1, 1, 2, 5, 6, 25, 30, 130]) for w in words}
    rows = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)], "word string")
    for length, count in ((1, 1), (6, 5)):
        got = [tuple(r) for r in spelling.variants(rows, least_length=length, least_count=count).collect()]
        kept = {w: n for w, n in counts.items() if len(w) >= length and n >= count}
        assert len(got) == len(kept) and set(got) == brute_force(kept)


def test_runs_of_letters(spark):
    texts = ["Hello WORLD, ÉCOLEs ÷abcdef×", None, "", "abcde abcdef1abcdefg", "Кино naïveté-x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = Counter((r.doc_id, r.word) for r in spelling.letter_runs(docs, 6).collect())
    lower = lambda w: re.sub("[A-Z]+", lambda m: m[0].lower(), w)
    assert got == Counter((i, lower(w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).collect() == []
