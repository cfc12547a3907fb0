"""The corpus operators on small made-up rows, against brute force, round trips and literal values."""

import math
import os
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from spinlog.llm import bpe, fertility, jaccard, language_model, mixing, near_vectors, queries, sharding, toxicity, urls, warc
from spinlog.session import work_folder

BASE = "the cat sat on the mat and looked at the grey rain over the old town while nobody came home for tea that day"
TEXTS = [BASE, BASE, BASE + " at all", "", None, "one", "one", "x " * 300, "日本語 text <|endoftext|> \u0378", "a" * 3000,
         "A B\tC\nA B\tC\n\n", BASE.replace("cat", "dog").replace("tea", "ale"), "\x1c \x85 \u2003 it's  "]


def documents(spark, texts=TEXTS):
    """Rows with a null id and language, and columns whose names operators use themselves."""
    rows = [(i if i != 5 else None, t, "en" if i % 3 else None, f"s{i % 2}" if i else None, i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id long, n long")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    from tokenizers import Tokenizer

    path = queries.vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.encode(documents(spark), path, columns=("n_tokens", "ids", "decoded")).collect()}
    for i, text in enumerate(TEXTS):
        row = got[i if i != 5 else None]
        assert list(row.ids) == library.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == (text or "") and row.n_tokens == len(row.ids)


def test_base_quality_counts(spark):
    got = {r.doc_id: r for r in fertility.quality(documents(spark), queries.vocabulary("piece_bpe_32k.model")).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own, row = words(text), got[i if i != 5 else None]
        windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        repeated = {j for k, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(k, k + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert row.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))
        assert not (row.base_failed and row.kept)
    assert got[10].n_dup_lines == 1 and got[0].kept


@pytest.mark.parametrize("width, similarity", [(5, Fraction(4, 5)), (4, Fraction(85, 100))])
def test_similar_groups_equal_brute_force(spark, width, similarity):
    texts = [" ".join(f"w{(k * k + (k // (9 + i % 5) == i)) % 97}" for k in range(30 + i % 4)) for i in range(40)] + ["", None, "a b", "A b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    own = [words(lower(t)) for t in texts]
    sets = [{tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set() for w in own]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and common >= similarity * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = jaccard.similar_groups(docs, width=width, similarity=similarity).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 8))
    good = [(centres[i % 5] + rng.normal(size=8) * 0.2).tolist() for i in range(150)]
    rows = good + [good[3], [x * 7 for x in good[4]], None, [], [0.0] * 8, [math.nan] * 8, [1.0, None] * 4]
    got = near_vectors.near_groups(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    unit = np.array(rows[:152]) / np.linalg.norm(rows[:152], axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    label = near_vectors.join_labels(np.arange(152), *np.nonzero(linked))
    expected = [(i, int(linked[i].sum()) - 1, int(label[i]), int(label[i]) == i) for i in range(152)]
    assert sorted(map(tuple, got)) == expected + [(i, 0, i, True) for i in range(152, len(rows))]


def test_archive_round_trip(spark):
    html = ["é" * 60, "é" * 60, "short", "short", None, "z" * 200, "é" * 60]
    pages = spark.createDataFrame([(9 - i, f"http://a/{i}\r\nx", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = work_folder(spark, "archive-test")
    warc.write_archive(pages, folder)
    got = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    assert {9 - i: (h or "").encode() for i, h in enumerate(html)} == {k: bytes(r.payload) for k, r in got.items()}
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {9: 3, 8: 3}
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    head = got[9].header.split("\r\n")
    assert head[1] == "WARC-Type: revisit" and head[3] == "WARC-Target-URI: http://a/0%20%20x" and "Content-Length: 120" in head


def test_url_rules(spark):
    rows = [("http://A.Example.com/en/x?q", "a.example.com", "/en/x", "example.com/en/", "block"),
            ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
            ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
            ("http://a.com", "a.com", "", None, None), ("nothing", "", "", None, None), (None, "", "", None, None),
            ("x://n.net/fr/a#b", "n.net", "/fr/a", "net/fr/", "block")]
    pages = spark.createDataFrame([(i, r[0], "x") for i, r in enumerate(rows)], "page_id long, url string, host string")
    for r in urls.judge(pages, queries.URL_RULES).collect():
        assert (r.host, r.path, r.rule) == rows[r.page_id][1:4]
        assert r.verdict == (rows[r.page_id][4] or r.verdict) and r.verdict in ("allow", "block")


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table, fewer = sharding.lookup_table(names, 5003), sharding.lookup_table(names[:-1], 5003)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.1 * 5003
    got = sharding.place(documents(spark), names).collect()
    assert len(got) == len(TEXTS) and all(r.shard in names for r in got)


def test_mix_meets_its_limits(spark):
    plan = mixing.plan({"a": 1000, "b": 100, None: 10}, max_repeats=3)
    assert min(plan.repeats.values()) == pytest.approx(1) and max(plan.repeats.values()) == pytest.approx(3, rel=1e-6)
    even = mixing.plan({"a": 1000, "b": 100}, entropy=0.9).weights
    assert -sum(w * math.log2(w) for w in even.values()) == pytest.approx(0.9)
    got = Counter(r.id for r in mixing.mix(documents(spark), max_repeats=2).collect())
    assert set(got) == set(range(len(TEXTS))) and max(got.values()) <= 2


def test_classifier_learns_words_it_has_seen():
    rng = np.random.default_rng(0)
    make = lambda bad: " ".join(rng.permutation([f"w{k}" for k in rng.integers(0, 300, 40)] + ["vilest"] * bad))
    labels = [i % 4 == 0 for i in range(600)]
    texts = [make(x) for x in labels]
    model = toxicity.train(texts[:400], [int(x) for x in labels[:400]])
    right = (model.scores(texts[400:]) >= 0.5) == np.array(labels[400:])
    assert right.mean() > 0.97 and 0 <= model.scores([""])[0] <= 1


def test_language_model_counts_and_probabilities(spark):
    from pyspark.sql import functions as F

    docs = documents(spark)
    got = {r.doc_id: r for r in language_model.score(docs, F.col("id") % 2 == 0).collect()}
    tokens = [words(lower(t)) + [None] for t in TEXTS]
    counts = Counter(w for i, own in enumerate(tokens) if i % 2 == 0 for w in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        row = got[i if i != 5 else None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert row.score < 0


def test_language_model_scores_one_long_text(spark):
    from pyspark.sql import functions as F

    text = " ".join(f"w{k % 50}" for k in range(100_000))
    row, = language_model.score(spark.createDataFrame([(1, text)], "doc_id long, text string"), F.lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (100_001, 100_001, 100_001)


def test_byte_sequences_are_scored_by_their_exact_contexts(spark):
    rng = np.random.default_rng(3)
    counts = {int.from_bytes(rng.integers(97, 109, language_model.DEPTH + 1).astype(np.uint8).tobytes()): int(rng.integers(0, 9)) for _ in range(3000)}
    seen = Counter()
    spelled = lambda s: [((s >> 8), (256 + s % 256) >> (8 - k), (s >> (7 - k)) & 1) for k in range(8)]
    for s, n in counts.items():
        for before, node, bit in spelled(s):
            for depth in range(language_model.DEPTH + 1):
                seen[depth, before % 256**depth, node, bit] += n
    nodes = {k[:3] for k, n in seen.items() if n}
    own = {k: math.lgamma(seen[*k, 0] + 0.5) + math.lgamma(seen[*k, 1] + 0.5) - math.lgamma(seen[*k, 0] + seen[*k, 1] + 1) - math.log(math.pi) for k in nodes}
    below, weight = Counter(), {}
    for depth, before, node in sorted(nodes, reverse=True):
        k = depth, before, node
        weight[k] = 1 if depth == language_model.DEPTH else 1 / (1 + math.exp(min(700, below[k] - own[k])))
        weighted = own[k] if depth == language_model.DEPTH else np.logaddexp(own[k], below[k]) - math.log(2)
        below[depth - 1, before % 256 ** max(0, depth - 1), node] += weighted

    def expected(s):
        total = 0
        for before, node, bit in spelled(s):
            one, left, last = 0, 1, 0.5
            for depth in range(language_model.DEPTH + 1):
                k = depth, before % 256**depth, node
                if k in nodes:
                    last = (seen[*k, 1] + 0.5) / (seen[*k, 0] + seen[*k, 1] + 1)
                    one, left = one + left * weight[k] * last, left * (1 - weight[k])
            one += left * last
            total += math.log10(one if bit else 1 - one)
        return total

    counted = spark.createDataFrame([(s, n + 1, n) for s, n in counts.items()], "sequence long, n long, n_training long")
    got = {r.sequence: r.model for r in language_model.sequence_scores(counted).collect()}
    assert got == pytest.approx({s: expected(s) for s in counts}, abs=1e-6)


def test_empty_tables(spark):
    none = documents(spark).where("false")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    path = os.environ["TOKENIZER_DIR"]
    for result in (bpe.encode(none, f"{path}/byte_bpe_50k.json"), fertility.quality(none, f"{path}/piece_bpe_32k.model"),
                   jaccard.similar_groups(none), mixing.mix(none), urls.judge(pages, queries.URL_RULES),
                   near_vectors.near_groups(vectors), toxicity.score(none, toxicity.train([], []))):
        assert result.count() == 0
