"""The similarity join on made-up texts that share passages, repeat ids or differ much in length."""

import random
from fractions import Fraction

import numpy as np

from spinlog.llm import jaccard


def groups(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, jaccard.similar_groups(docs, width=4, similarity=Fraction(85, 100)).collect()), key=str)


def test_passage_shared_by_all_links_only_close_copies(spark):
    rng = random.Random(3)
    shared = " ".join(f"common{i}" for i in range(40))
    own = [" ".join(rng.choice("abcdefgh") * 2 + str(rng.randrange(900)) for _ in range(60)) for _ in range(60)]
    rows = [(i, f"{shared} {t}") for i, t in enumerate(own)]
    rows += [(100 + i, f"{shared} {t} end") for i, t in enumerate(own[:20])]
    got = {r[0]: r[2] for r in groups(spark, rows)}
    assert got == {i: i % 100 for i, _ in rows}


def test_very_long_text_and_its_near_copy(spark):
    words = [f"w{i * i % 99991}" for i in range(100_000)]
    rows = [(7, " ".join(words)), (3, " ".join(words[500:])), (1, " ".join(words[:60_000])), (2, "w0 w1")]
    assert {r[0]: r[2] for r in groups(spark, rows)} == {7: 3, 3: 3, 1: 1, 2: 2}


def test_repeated_and_null_ids_are_judged_by_their_own_texts(spark):
    one, two = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    rows = [(5, one), (5, one), (5, two), (4, two), (None, one), (None, "only here"), (6, None), (8, " \t"), (9, "Only Here")]
    want = [(5, 47, 4), (5, 47, 5), (5, 47, 5), (4, 47, 4), (None, 47, 5), (None, 1, 9), (9, 1, 9), (6, 0, 6), (8, 0, 8)]
    assert groups(spark, rows) == sorted(want, key=str)


def test_sketches_never_differ_in_more_bits_than_sets():
    rng = np.random.default_rng(5)
    for a, b, common in ((3, 900, 2), (500, 520, 400), (40, 40, 40), (5000, 100, 0)):
        values = rng.integers(0, 2**63, a + b - common, dtype=np.uint64)
        x, y = values[:a], values[a - common:]
        assert jaccard.sketch_distance(jaccard.sketch(x), jaccard.sketch(y)) <= a + b - 2 * common


def test_pairs_do_not_grow_with_the_sets_of_a_component(spark):
    similarity = Fraction(17, 20)
    # Sets 0 to 39 are one component, 100 to 109 are alone; all share the list of shingle 7.
    ids = [*range(40), *range(100, 110)]
    entries = spark.createDataFrame([(i, 0, 7, 20) for i in ids], "id long, place int, shingle long, block long")
    sets = spark.createDataFrame([(i, 50, 0 if i < 40 else i, [0 if i < 40 else (1 << (i - 99)) - 1, 0, 0, 0], 40 if i < 40 else 1) for i in ids],
                                 "id long, n long, component long, short array<long>, sets long")
    pairs = jaccard.candidates(entries, sets, similarity)
    # Each single set meets the component once. Single sets meet unless they differ in over 8 of 100 shingles.
    assert sorted((r.low, r.high) for r in pairs.collect()) == sorted(
        [(0, i) for i in range(100, 110)] + [(i, j) for i in range(100, 110) for j in range(i + 1, 110) if j - i <= 8])
    # Without a link so far, all sets of the component that are close enough are compared with the single ones.
    others = jaccard.other_pairs(pairs, spark.createDataFrame([], "a long, b long"), sets, similarity)
    assert {(r.a, r.b) for r in others.collect()} == {(i, j) for i in range(100, 108) for j in range(40)}
