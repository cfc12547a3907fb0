"""Scoring texts with a context tree over bytes, weighted over all depths.

A text is its bytes and an end.  Each byte is spelled bit by bit; what is known of
a bit is the bits before it and up to ``DEPTH`` bytes before these.  Every such
context counts its zeros and ones over all training texts.  The estimates of all
depths are mixed by how well each explains what it has seen, with the shorter
contexts standing in for rare ones.

A byte's probability depends on the ``DEPTH`` bytes before it alone.  So the tree
is grown and read on the table of different byte sequences of that length and one
more, its contexts being rows of tables, and texts get the sums by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.llm.texts import ascii_lower, map_texts, mixed, numbered, word_hashes
from spinlog.session import materialize

#: Bytes of context.  A sequence of one more byte fits into 64 bits up to a depth of 6.
DEPTH = 4
#: Words and sequences that make up at least this part of all are looked up without a join; so there are at most as many.
FREQUENT, FREQUENT_SEQUENCES = 1 << 16, 1 << 20
#: Begins and ends each text; UTF-8 doesn't use it.
_EDGE = b"\xff"
#: Positions of a text that are worked on at once.
_PIECE = 1 << 21


def sequences(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of some texts and their ends, with the bytes before it in the higher places; and the text of each."""
    raw = [_EDGE * DEPTH + t.encode() + _EDGE for t in texts]
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    ends, text = np.cumsum(lengths), np.frombuffer(b"".join(raw), np.uint8)
    begins = ends - lengths
    for start in range(DEPTH, len(text), _PIECE):
        stop = min(start + _PIECE, len(text))
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        some = slice(first, last + 1)
        owner = np.repeat(np.arange(first, last + 1), np.minimum(ends[some], stop) - np.maximum(begins[some], start))
        found = text[start:stop].astype(np.uint64)
        for k in range(1, DEPTH + 1):
            before = text[start - k : stop - k]
            found |= before.astype(np.uint64) << np.uint64(8 * k)
        inside = np.arange(start, stop) - begins[owner] >= DEPTH
        yield owner[inside], found[inside].view(np.int64)


def log_gamma(x: Column) -> Column:
    """Stirling's series, after a shift to where it is exact enough."""
    y = x + 8
    shift = F.log(reduce(lambda a, b: a * b, (x + k for k in range(8))))
    return (y - 0.5) * F.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - shift


def count_words(docs: DataFrame, text_col: str, training: Column) -> DataFrame:
    """Every word of the corpus with its hash and its number in all and in training texts; the empty word stands for ends."""
    def make():
        def work(ids, texts, more):
            words, ends, distinct = numbered([ascii_lower(t) for t in texts])
            use = np.repeat(np.array(more["training"], bool), np.diff(ends, prepend=0))
            return {"word": [*distinct, ""], "hash": _word_keys([*distinct, ""]),
                    "n": np.append(np.bincount(words, minlength=len(distinct)), len(texts)),
                    "n_training": np.append(np.bincount(words[use], minlength=len(distinct)), sum(more["training"]))}

        return work

    counted = map_texts(_rows(docs, F.lit(0), text_col, training), "id", "text", "word string, hash long, n long, n_training long",
                        make, {"training": F.col("training")})
    return counted.groupBy("word", "hash").agg(F.sum("n").alias("n"), F.sum("n_training").alias("n_training"))


def count_sequences(docs: DataFrame, text_col: str, training: Column) -> DataFrame:
    """Every sequence of ``DEPTH`` bytes and one more with its number in all and in training texts."""
    def make():
        def work(ids, texts, more):
            use = np.array(more["training"], bool)
            for owner, found in sequences([ascii_lower(t) for t in texts]):
                for part in (True, False):
                    distinct, n = np.unique(found[use[owner] == part], return_counts=True)
                    yield {"sequence": distinct, "n": n, "n_training": n * part}

        return work

    counted = map_texts(_rows(docs, F.lit(0), text_col, training), "id", "text", "sequence long, n long, n_training long",
                        make, {"training": F.col("training")})
    return counted.groupBy("sequence").agg(F.sum("n").alias("n"), F.sum("n_training").alias("n_training"))


def _rows(docs: DataFrame, key: Column, text_col: str, training: Column) -> DataFrame:
    return docs.select(key.alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))


def _word_keys(words: list[str]) -> np.ndarray:
    """Hashes below zero, where no byte sequence is."""
    return (word_hashes(words) | np.uint64(1 << 63)).view(np.int64)


def _spelled(counted: DataFrame) -> DataFrame:
    """Each sequence's last byte bit by bit: ``context`` has the bytes before it, then a one and its bits so far."""
    byte, place = F.col("sequence").bitwiseAND(255), F.explode(F.sequence(F.lit(0), F.lit(7))).alias("place")
    shifted = lambda by: F.expr(f"shiftright(256 + (sequence & 255), {by})")
    return counted.select("*", place).select(
        "sequence", "n_training", (F.col("sequence") - byte + shifted("8 - place")).alias("context"),
        shifted("7 - place").bitwiseAND(1).alias("bit"))


def grow_tree(counted: DataFrame) -> list[DataFrame]:
    """The contexts of each depth, from none on, with their own estimate of a one and its weight against longer contexts.

    The weight is the probability that the context's own estimate gives to all
    its bits, against that which its longer contexts give to them.  Contexts
    that no training text has are not ``seen``.
    """
    a, b = F.col("zeros"), F.col("ones")
    seen = a + b > 0
    own = F.when(seen, log_gamma(a + 0.5) + log_gamma(b + 0.5) - log_gamma(a + b + 1) - np.log(np.pi)).otherwise(0.0)
    bits = [F.sum(F.when(F.col("bit") == k, F.col("n_training")).otherwise(0)).cast("double").alias(n) for k, n in enumerate(("zeros", "ones"))]
    level = _spelled(counted).groupBy("context").agg(*bits).withColumn("own", own).withColumn("weight", F.lit(1.0)).withColumn("weighted", F.col("own"))
    levels = [materialize(level)]
    for depth in range(DEPTH - 1, -1, -1):
        # Without its first byte, a context is one of those a byte shorter.
        shorter = F.col("context").bitwiseAND((1 << 8 * (depth + 1)) - 1).alias("context")
        level = levels[0].groupBy(shorter).agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("below"))
        apart = F.col("below") - F.col("own")
        larger = F.greatest("own", "below") + F.log1p(F.exp(-F.abs(apart)))
        levels.insert(0, materialize(
            level.withColumn("own", own).withColumn("weight", 1 / (1 + F.exp(F.least(apart, F.lit(700.0)))))
            .withColumn("weighted", larger - np.log(2)).drop("below")))
    return [x.select("context", seen.alias("seen"), ((b + 0.5) / (a + b + 1)).alias("estimate"), "weight") for x in levels]


def sequence_scores(counted: DataFrame) -> DataFrame:
    """The logarithm to base 10 of the probability of each sequence's last byte after those before it.

    From the shortest context on, each takes its weight of what is left, and the
    longest that training has seen takes the rest.
    """
    mixture = None
    for depth, level in enumerate(grow_tree(counted)):
        if mixture is None:
            level = level.select("*", F.lit(0.0).alias("one"), F.lit(1.0).alias("left"), F.lit(0.5).alias("last"))
        else:
            level = level.withColumn("shorter", F.col("context").bitwiseAND((1 << 8 * depth) - 1)).join(
                mixture.withColumnRenamed("context", "shorter"), "shorter")
        share = F.when(F.col("seen"), F.col("left") * F.col("weight")).otherwise(0.0)
        mixture = level.select("context", (F.col("one") + share * F.col("estimate")).alias("one"), (F.col("left") - share).alias("left"),
                               F.when(F.col("seen"), F.col("estimate")).otherwise(F.col("last")).alias("last"))
    one = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("one") + F.col("left") * F.col("last")))
    spelled = _spelled(counted).join(mixture.select("context", one.alias("one")), "context")
    return spelled.groupBy("sequence").agg(F.sum(F.log10(F.when(F.col("bit") == 1, F.col("one")).otherwise(1 - F.col("one")))).alias("model"))


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by the context tree and by plain word counts.

    ``training`` says which rows to learn from.  Returns the id, ``training``,
    the number of tokens (words and the end) and of those known from training,
    the number of all training tokens, and as logarithms to base 10 the text's
    probability by smoothed word counts (``base_score``) and by the tree
    (``score``).  Divide the latter by the text's bytes for a code length.  A
    null or empty text has the end alone.  Repeated rows get equal scores;
    without training texts every bit has probability one half.  Other columns
    are not read.
    """
    spark = docs.sparkSession
    words = materialize(count_words(docs, text_col, training))
    totals = words.agg(F.sum("n"), F.sum("n_training"), F.count_if(F.col("n_training") > 0)).first()
    n_all, n_training, different = (x or 0 for x in totals)
    counted = materialize(count_sequences(docs, text_col, training))
    n_sequences = counted.agg(F.sum("n")).first()[0] or 0
    modelled = materialize(counted.select("sequence", "n").join(sequence_scores(counted), "sequence"))

    base = F.log10((F.col("n_training") + 1) / F.lit(float(n_training + different + 1)))
    scored = words.withColumn("base", base).withColumn("known", (F.col("n_training") > 0).cast("int"))
    # The end is in every text, however small its share of the tokens is.
    frequent = scored.where((F.col("n") * FREQUENT >= n_all) | (F.col("word") == "")).select("word", "known", "base").toArrow().to_pydict()
    usual = modelled.where(F.col("n") * FREQUENT_SEQUENCES >= n_sequences).orderBy("sequence").select("sequence", "model").toArrow()
    common = spark.sparkContext.broadcast((frequent, usual["sequence"].to_numpy(), usual["model"].to_numpy()))

    def make():
        frequent, usual, model = common.value
        table = {w: i for i, w in enumerate(frequent["word"])}
        # A last entry above all sequences, so that every search ends inside.
        usual, model = np.append(usual, np.iinfo(np.int64).max), np.append(model, 0)
        known, plain = (np.append(np.array(frequent[c], float), 0) for c in ("known", "base"))
        end = table.get("", -1)  # missing only if there are no texts

        def work(ids, texts, more):
            lowered = [ascii_lower(t) for t in texts]
            numbers, ends, distinct = numbered(lowered)
            place = np.fromiter((table.get(w, -1) for w in distinct), np.int64, len(distinct))
            sums = []
            for values in (known, plain):
                running = np.concatenate([[0], np.cumsum(values[place][numbers] if len(distinct) else [])])
                sums.append(np.diff(running[np.concatenate([[0], ends])]) + values[end])
            text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
            rare = place[numbers] < 0 if len(distinct) else np.zeros(0, bool)
            pairs, times = np.unique(text[rare] * len(distinct) + numbers[rare], return_counts=True)
            owner, word = pairs // max(1, len(distinct)), pairs % max(1, len(distinct))
            total, owners, keys, often = np.zeros(len(texts)), [owner], [_word_keys(distinct)[word]], [times]
            for text, found in sequences(lowered):
                at = np.searchsorted(usual, found)
                hit = usual[at] == found
                total += np.bincount(text, weights=np.where(hit, model[at], 0), minlength=len(texts))
                order = np.lexsort((found[~hit], text[~hit]))
                text, found = text[~hit][order], found[~hit][order]
                new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(found, prepend=-1) != 0))
                owners.append(text[new])
                keys.append(found[new])
                often.append(np.diff(new, append=len(text)))
            owner, keys, times = map(np.concatenate, (owners, keys, often))
            # Rows of one text: its rare words and sequences to look up, and one row of its own with all else.
            checks = (word_hashes(texts) >> np.uint64(33)).astype(np.int32)
            own = np.array(ids, dtype=object)
            n, none = len(texts), [None] * len(owner)
            return {"id": [*own[owner], *ids], "check": np.concatenate([checks[owner], checks]),
                   "hash": np.concatenate([keys, mixed(word_hashes(texts) + np.uint64(1)).view(np.int64)]),
                   "times": np.concatenate([times, np.zeros(n, np.int64)]).astype(np.int32),
                   "own": [*none, *({"n": int(c), "known": k, "base": b, "model": m, "training": t} for c, k, b, m, t in zip(
                       np.diff(ends, prepend=0) + 1, *sums, total, more["training"]))]}

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    parts = map_texts(_rows(docs, F.col(id_col), text_col, training), "id", "text", f"id {kind}, check int, hash long, times int, "
                      "own struct<n: long, known: double, base: double, model: double, training: boolean>", make, {"training": F.col("training")})
    values = scored.select("hash", "known", "base", F.lit(0.0).alias("model")).union(
        modelled.select("sequence", F.lit(0), F.lit(0.0), "model"))
    looked_up = parts.join(values, "hash", "left")
    whole = lambda name: F.sum(F.coalesce(f"own.{name}", F.col("times") * F.col(name), F.lit(0.0)))
    summed = looked_up.groupBy("id", "check").agg(
        F.count("own").alias("copies"), F.max("own.training").alias("training"), F.sum("own.n").alias("n_tokens"),
        whole("known").alias("n_known"), whole("base").alias("base_score"), whole("model").alias("score"))
    each = lambda name: F.col(name) / F.col("copies")
    return (summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("id").alias(id_col), "training", each("n_tokens").cast("long").alias("n_tokens"),
                    F.round(each("n_known")).cast("long").alias("n_known"), F.lit(n_training).cast("long").alias("train_tokens"),
                    each("base_score").alias("base_score"), each("score").alias("score")))
