"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 and 1 and
normalised: at 1 the mix stays as it is, at 0 all sources weigh the same.  The
exponent is found by bisection, so that the mix meets a target entropy or so that
no source is repeated more often than allowed.  Each source then gives its share
of the token budget as whole passes over its documents and a part of one more,
each pass in an order of its own: blocks are permuted, and rows within them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of each source; the unit in which passes are shuffled and cut.
BLOCKS = 1024


@dataclass
class Mix:
    """``repeats`` says how often each source's tokens are taken."""

    exponent: float
    weights: dict[str | None, float]
    repeats: dict[str | None, float]


def _weights(tokens: dict, exponent: float) -> dict:
    total = sum(tokens.values())
    raised = {s: (n / total) ** exponent for s, n in tokens.items()}
    return {s: r / sum(raised.values()) for s, r in raised.items()}


def plan(tokens: dict[str | None, int], max_repeats: float | None = None, entropy: float | None = None,
         budget: int | None = None) -> Mix:
    """Find the exponent and how often to take each source.

    ``entropy`` is the target in bits; with ``max_repeats`` instead, the mix is
    as even as that limit lets it be.  Without a ``budget``, it is the smallest
    that takes every source once at least, so that no document is left out.
    """
    tokens = {s: n for s, n in tokens.items() if n > 0}
    if not tokens:
        return Mix(1.0, {}, {})

    def repeats(exponent: float) -> dict:
        rates = {s: w / tokens[s] for s, w in _weights(tokens, exponent).items()}
        size = budget if budget is not None else 1 / min(rates.values())
        return {s: size * r for s, r in rates.items()}

    def too_even(exponent: float) -> bool:
        if entropy is not None:
            return -sum(w * math.log2(w) for w in _weights(tokens, exponent).values() if w) > entropy
        return max_repeats is not None and max(repeats(exponent).values()) > max_repeats

    low, high = 0.0, 1.0
    if not too_even(low):
        high = low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return Mix(high, _weights(tokens, high), repeats(high))


def mix(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
        max_repeats: float | None = 1.5, entropy: float | None = None, budget: int | None = None, seed: int = 0) -> DataFrame:
    """Take each source's documents as often as its weight asks.

    Returns the rows of ``docs``, repeated where needed, with ``pass`` (from 0)
    and ``place``, by which to read them.  Tokens are words, at least one for
    each document, so null and empty texts are drawn too.  A null source is a source of its own.
    The last pass of a source takes whole blocks up to its share, and documents
    of one more block as far as they fit.  The number of sources must suit the
    driver; nothing else passes through it.  Columns named ``pass`` or ``place``
    are replaced.
    """
    words = F.greatest(F.lit(1), F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")
    names = [c for c in docs.columns if c not in ("pass", "place")]
    key = F.xxhash64(F.col(id_col).cast("string"), F.lit(seed))
    small = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), words.alias("_tokens"),
                        F.pmod(key, F.lit(BLOCKS)).alias("_block"))
    blocks = small.groupBy("_source", "_block").agg(F.sum("_tokens").alias("_size"))
    totals = {r[0]: r[1] for r in blocks.groupBy("_source").agg(F.sum("_size")).collect()}
    planned = plan(totals, max_repeats, entropy, budget)
    whole = {s: int(r + 1e-9) for s, r in planned.repeats.items()}
    rest = {s: (r - whole[s]) * totals[s] if r - whole[s] > 1e-9 else 0.0 for s, r in planned.repeats.items()}

    spark = docs.sparkSession
    kind = docs.schema[source_col].dataType.simpleString()
    shares = spark.createDataFrame([(s, whole[s], rest[s]) for s in whole], f"_s {kind}, _whole int, _rest double")
    # Where each block begins in its source's last, partial pass.
    order = F.xxhash64("_block", "_pass", F.lit(seed))
    ahead = Window.partitionBy("_source").orderBy("_order", "_block")
    last = (blocks.join(shares, F.col("_source").eqNullSafe(F.col("_s")))
            .withColumn("_pass", F.col("_whole")).withColumn("_order", order)
            .withColumn("_start", F.sum("_size").over(ahead) - F.col("_size"))
            .select("_s", F.col("_block").alias("_b"), "_whole", "_rest", "_start", "_size"))
    rows = docs.select(*names, words.alias("_tokens"), F.pmod(key, F.lit(BLOCKS)).alias("_block"))
    rows = rows.join(last, rows[source_col].eqNullSafe(last["_s"]) & (rows["_block"] == last["_b"]))
    # Of the block that the share ends in, a document is taken as often as the rest of the share covers the block,
    # decided by its own hash, so no ordering of rows is needed.
    covered = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("_rest") - F.col("_start")) / F.col("_size")))
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit(seed + 1)), F.lit(1 << 30)) / float(1 << 30)
    times = F.col("_whole") + F.when(draw < covered, 1).otherwise(0)
    taken = rows.withColumn("_times", times).where("_times > 0").withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
    spread = F.pmod(order, F.lit(1 << 20)) * F.lit(1 << 40)
    inner = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.col("_pass"), F.lit(seed)), F.lit(1 << 40))
    return taken.select(*(F.col(n) for n in names), F.col("_pass").alias("pass"), (spread + inner).alias("place"))
