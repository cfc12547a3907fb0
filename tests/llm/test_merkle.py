"""Merkle proofs against trees that are built by the definition."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spinlog.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root and each leaf's siblings, by the definition."""
    proofs, over, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, at in enumerate(over):
            run = range(at - at % 8, min(at - at % 8 + 8, len(nodes)))
            proofs[leaf] += [nodes[i] for i in run if i != at]
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        over = [at // 8 for at in over]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_the_definition(spark, levels):
    sizes = {None: 9, "": 1, "de": 8, "en": 581, "é": 65}
    # Made-up rows, with repeated ids and a column named like one that the tree uses.
    rows = [(i // 2 if lang == "de" else i, lang, f"{lang} {i}", i) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, place long").repartition(7)
    docs = docs.withColumn("leaf", merkle.leaf(*map(F.col, ("doc_id", "lang", "text"))))
    got = (merkle.prove(docs, levels=levels).withColumn("sum", merkle.proof_digest(F.col("proof"))).withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof")))
           .withColumn("altered", merkle.folded(F.sha2("text", 256), F.col("proof"))).collect())
    assert sorted(r.text for r in got) == sorted(r[2] for r in rows)

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: sorted((r[0], h(*map(field, r[:3]))) for r in rows if r[1] == lang) for lang in order}
    trees = {lang: tree([leaf for _, leaf in leaves[lang]]) for lang in order}
    root, above = tree([trees[lang][0] for lang in order])
    want = {leaf: (trees[lang][0], h(*proof, *above[i])) for i, lang in enumerate(order) for (_, leaf), proof in zip(leaves[lang], trees[lang][1])}
    for r in got:
        assert (r.subroot, r.sum) == want[r.leaf] and r.root == r.folded == root != r.altered


def test_few_rows(spark):
    docs = spark.createDataFrame([(None, None, "x")], "doc_id long, lang string, leaf string")
    assert [tuple(r) for r in merkle.prove(docs).collect()] == [(None, None, "x", "x", "x", [])]
    assert merkle.prove(docs.where("false")).collect() == []


def test_leaves_keep_values_apart(spark):
    row = spark.range(1).select(merkle.leaf(F.lit("é"), F.lit(None), F.lit(12), F.lit("")).alias("leaf")).first()
    assert row.leaf == h("2:é", "-", "2:12", "0:")
