"""Exact similarity join of documents by their word shingles.

The shingles of each text are put in one common order: by their hashes, but
those that many documents share come last.  Two sets that are similar enough
share one of their first shingles, so lists of these find all candidates.  Two
sets of a list become a pair only if their sizes, their positions in the list's
order and short bit sketches allow it.  A longer sketch then rules out most other
candidates before any text is compared.

Groups of close copies would fill the lists with pairs.  So each set is compared
with a leader first, one that shares its very first shingles.  Sets that are
linked through leaders have the same answer from then on, and no pair within
such a component is looked at again.  Then each set meets the leaders of some of
its lists, which joins what is left of large groups.  Then two components meet
with one set each for every list that they share, the most promising pair first;
if it links, the answers of all their other pairs follow from it.  That settles
components of one set.  Of larger ones, only those other sets are paired whose
sketches, folded to one short size, are close enough.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.llm.components import components
from spinlog.llm.texts import WORD, ascii_lower, map_texts, mixed, numbered, on_workers, window_hashes, word_hashes
from spinlog.session import materialize

#: A shingle is frequent if it occurs this often for each document read together, and at least FREQUENT_MIN times.
FREQUENT_SHARE, FREQUENT_MIN = 1 / 500, 8
#: How many frequent shingles are known to every task. They only set an order, so results don't depend on them.
FREQUENT_MOST = 200_000
#: Texts are described in slices of about this many bytes, as their descriptions take several times that.
DESCRIBED_BYTES = 2_000_000
#: How often a set meets a leader, each time in another order of hashes.
LEADERS = 2
#: In how many of its lists a set then meets the list's own leader.
MEETINGS = 16
#: How many 64-bit numbers a short sketch has; no sketch is smaller.
SHORT = 4


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of one text's words, sorted; a shorter text is one shingle."""
    if not len(hashes):
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(hashes, min(width, len(hashes))))


def sketch(values: np.ndarray) -> bytes:
    """One bit for each residue: whether the number of shingles there is odd.

    Sets can't differ in more bits than in shingles.  There are one or two bits
    for each shingle, a power of two, so that sketches of two sizes can be compared.
    """
    bits = max(64 * SHORT, 1 << len(values).bit_length())
    odd = np.bincount((mixed(values) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def sketch_distance(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ, the larger one folded to the size of the other."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    if len(x) < len(y):
        y = np.bitwise_xor.reduce(y.reshape(-1, len(x)))
    return int(np.bitwise_count(x.view(np.uint64) ^ y.view(np.uint64)).sum())


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """The set of each text, A-Z lower-cased."""
    words, ends, distinct = numbered([ascii_lower(t) for t in texts])
    hashes = word_hashes(distinct)[words] if distinct else np.empty(0, np.uint64)
    return [shingles(hashes[start:end], width) for start, end in zip(np.concatenate([[0], ends[:-1]]), ends)]


def frequent_shingles(docs: DataFrame, id_col: str, text_col: str, width: int) -> np.ndarray:
    """Shingles that many documents share, sorted, at most ``FREQUENT_MOST``.

    All texts are read.  What is frequent over all documents is so in at least one
    slice of them, so each slice reports only its own frequent ones.
    """
    def make():
        def work(ids, texts):
            words, _, distinct = numbered([ascii_lower(t) for t in texts])
            # Counted over the slice as one text: windows across two texts are too rare to matter for an order.
            held = window_hashes(word_hashes(distinct)[words], width) if distinct else np.empty(0, np.uint64)
            place = (held & np.uint64(2**22 - 1)).astype(np.int64)
            held, counts = np.unique(held[np.bincount(place, minlength=1)[place] >= FREQUENT_MIN], return_counts=True)
            often = counts >= max(FREQUENT_MIN, FREQUENT_SHARE * len(texts))
            return {"shingle": held[often].view(np.int64), "held": counts[often]}

        return work

    counts = map_texts(docs, id_col, text_col, "shingle long, held long", make).groupBy("shingle").agg(F.sum("held").alias("held"))
    top = counts.orderBy(F.desc("held"), "shingle").limit(FREQUENT_MOST).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def describe(docs: DataFrame, id_col: str, text_col: str, width: int, similarity: Fraction) -> DataFrame:
    """Each text's set size and digest, its first shingles, its sketch, whole and folded, its leaders' keys and its packed words."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, id_col, text_col, width))

    def make():
        from zstandard import ZstdCompressor

        pack, last = ZstdCompressor(level=1), frequent.value

        def work(ids, texts):
            out = {c: [] for c in ("n", "digest", "first", "sketch", "short", "keys")}
            for own in shingle_sets(texts, width):
                n = len(own)
                # A partner shares at least this many, so one of them is among the first others.
                first = n - math.ceil(similarity * n) + 1 if n else 0
                keys = []
                for turn in range(LEADERS if n else 0):
                    order = own if not turn else np.sort(mixed(own + np.uint64(turn)))
                    keys.append(int((mixed(order[:1]) + order[min(1, n - 1)]).view(np.int64)[0]) ^ turn)
                often = last[np.searchsorted(last, own).clip(max=len(last) - 1)] == own if len(last) else np.zeros(n, bool)
                out["n"].append(n)
                out["digest"].append(int((mixed(own + np.uint64(77)).sum(dtype=np.uint64) ^ np.uint64(n)).view(np.int64)) if n else None)
                out["first"].append(np.concatenate([own[~often], own[often]])[:first].view(np.int64))
                out["sketch"].append(sketch(own))
                out["short"].append(np.bitwise_xor.reduce(np.frombuffer(out["sketch"][-1], np.int64).reshape(-1, SHORT)))
                out["keys"].append(keys)
            return out | {"id": ids, "packed": [pack.compress(ascii_lower(t).encode()) for t in texts]}

        return work

    return map_texts(docs, id_col, text_col, (
        f"id {docs.schema[id_col].dataType.simpleString()}, n long, digest long, first array<long>, sketch binary, "
        "short array<long>, keys array<long>, packed binary"), make, limit=DESCRIBED_BYTES)


def with_both(pairs: DataFrame, described: DataFrame, *columns: str) -> DataFrame:
    """Pairs ``a``, ``b`` with columns of both documents; only rows of documents in a pair are moved."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
    own = described.select("id", *columns).join(ids, "id", "left_semi")
    for side in ("a", "b"):
        pairs = pairs.join(own.withColumnsRenamed({"id": side} | {c: f"{c}_{side}" for c in columns}), side)
    return pairs


def may_link(differ, sizes, similarity: Fraction):
    """Whether two sets of these sizes together can be similar enough if they differ in so many shingles at least."""
    return differ * (similarity.denominator + similarity.numerator) <= sizes * (similarity.denominator - similarity.numerator)


def screen(pairs: DataFrame, described: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs that may be similar enough by their sketches, with ``differ``, a lower bound of what they don't share."""
    on_workers(pairs.sparkSession)
    names = pairs.columns

    def check(batches):
        for batch in batches:
            sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            differ = np.fromiter((sketch_distance(a.as_py(), b.as_py()) for a, b in zip(batch.column("sketch_a"), batch.column("sketch_b"))),
                                 np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(differ)], [*names, "differ"]).filter(
                pa.array(may_link(differ, sizes, similarity)))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pairs.schema)
    return with_both(pairs, described, "n", "sketch").mapInArrow(check, f"{schema}, differ long")


def verify(pairs: DataFrame, described: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar enough, by their whole sets."""
    on_workers(pairs.sparkSession)
    both = with_both(pairs.select("a", "b"), described, "packed")

    def check(batches):
        from zstandard import ZstdDecompressor

        unpack = ZstdDecompressor()

        def whole(packed: bytes) -> np.ndarray:
            if packed not in seen:
                words = WORD.findall(unpack.decompress(packed).decode())
                seen[packed] = shingles(word_hashes(words), width)
            return seen[packed]

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part, seen = batch.slice(start, 1000), {}
                good = []
                for a, b in zip(part.column("packed_a").to_pylist(), part.column("packed_b").to_pylist()):
                    x, y = whole(a), whole(b)
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(common * similarity.denominator >= similarity.numerator * (len(x) + len(y) - common))
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return both.mapInArrow(check, f"a {kind}, b {kind}")


def in_open_lists(entries: DataFrame) -> DataFrame:
    """Entries of lists that hold sets of several components; only these can tell anything new.

    Most shingles are in one set only, so looking for them before the shuffle would save nothing.
    """
    whole = Window.partitionBy("shingle")
    ends = {"low": F.min("component").over(whole), "high": F.max("component").over(whole)}
    return entries.withColumns(ends).where("low <> high").drop("low", "high")


def index(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The lists of first shingles, from ``id``, ``n``, ``first`` and ``component``, with each entry's block by size."""
    entries = sets.select("id", "component", "n", F.posexplode("first").alias("place", "shingle"))
    size_class = F.floor(F.log(F.col("n").cast("double")) / -math.log(similarity) + 1e-9)
    return materialize(in_open_lists(entries).withColumn("block", size_class))


def meetings(entries: DataFrame) -> DataFrame:
    """Pairs of each set with the leaders of its first lists.

    Each list picks its leader anew, so the sets of a large group meet many of
    their own and grow together, with a number of pairs in proportion to the sets.
    """
    early = entries.where(F.col("place") < MEETINGS)
    leaders = early.groupBy("shingle", "block").agg(F.min(F.struct(F.xxhash64("id", "shingle"), "id", "component")).alias("leader"))
    return (early.join(leaders, ["shingle", "block"]).where(F.col("component") != F.col("leader.component"))
            .select(F.col("id").alias("a"), F.col("leader.id").alias("b")).distinct())


def placed(classes: DataFrame, known: DataFrame, described: DataFrame) -> DataFrame:
    """Each set's size, short sketch and component by the known links, and whether that holds ``several`` sets."""
    sets = materialize(labelled(classes.select("id", "n"), known))
    several = sets.groupBy("component").agg(F.count("*").alias("sets")).where("sets > 1")
    return materialize(sets.join(several, "component", "left").join(described.select("id", "short"), "id")
                       .select("id", "n", "component", "short", F.coalesce("sets", F.lit(1)).alias("sets")))


def short_distance(a: str, b: str) -> Column:
    """In how many bits two columns of short sketches differ."""
    return sum(F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(SHORT))


def candidates(entries: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Pairs of different components that may hold similar sets by size, position and short sketch.

    ``entries`` are those of ``index``, ``sets`` those of ``placed``.  Returns the
    components ``low`` and ``high`` with a set of each, ``a`` and ``b``, for every list
    that they share.  So the number of pairs doesn't grow with the number of sets in
    a component.  Components of one set each only make a pair if they may link.
    """
    top, bottom = similarity.denominator - similarity.numerator, similarity.denominator + similarity.numerator
    own = in_open_lists(entries.select("id", "place", "shingle", "block").join(sets, "id"))
    lists = own.groupBy("shingle", "block", "component").agg(
        F.min(F.struct("place", "id", "short", "sets")).alias("early"), F.min("n").alias("least"), F.max("n").alias("most"))
    lists = lists.select("shingle", "component", "early.*", "least", "most")
    others = lists.withColumnsRenamed({c: f"{c}_b" for c in lists.columns if c != "shingle"})
    sizes = F.col("most") + F.col("most_b")
    # Both lists are dealt by shingle already, so this join moves nothing.
    pairs = lists.join(others, "shingle").where(
        (F.col("component") < F.col("component_b"))
        & (F.col("most") * similarity.denominator >= F.col("least_b") * similarity.numerator)
        & (F.col("most_b") * similarity.denominator >= F.col("least") * similarity.numerator)
        # Each pair is found by the first shingle that it shares: all before that are in one set only.
        & ((F.col("place") + F.col("place_b")) * bottom <= sizes * top)
        & ((F.col("sets") > 1) | (F.col("sets_b") > 1) | may_link(short_distance("short", "short_b"), sizes, similarity)))
    return pairs.select(F.col("id").alias("a"), F.col("id_b").alias("b"), F.col("component").alias("low"), F.col("component_b").alias("high"),
                        "sets", "sets_b").distinct()


def other_pairs(pairs: DataFrame, links: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """All pairs of sets that may still link two components of ``candidates``, by size and short sketch.

    Components of one set each have been compared already, and so have those that
    a link joined.  Sets of the smaller component come first, so that no pair is
    made before it is judged.
    """
    joined = pairs.join(links, ["a", "b"], "left_semi").select("low", "high")
    rest = pairs.where("sets > 1 or sets_b > 1").select("low", "high", "sets", "sets_b").distinct().join(joined, ["low", "high"], "left_anti")
    turn = F.col("sets") > F.col("sets_b")
    rest = materialize(rest.select("low", "high", F.when(turn, F.col("high")).otherwise(F.col("low")).alias("few"),
                                   F.when(turn, F.col("low")).otherwise(F.col("high")).alias("many")))
    asked = rest.select(F.col("few").alias("component")).union(rest.select("many")).distinct()
    members = materialize(sets.select("component", "id", "n", "short").join(asked, "component", "left_semi"))
    few = members.withColumnsRenamed({"component": "few", "id": "a", "n": "n_a", "short": "short_a"})
    many = members.withColumnsRenamed({"component": "many", "id": "b", "n": "n_b", "short": "short_b"})
    n_a, n_b = F.col("n_a"), F.col("n_b")
    return rest.join(few, "few").join(many, "many").where(
        (F.least(n_a, n_b) * similarity.denominator >= F.greatest(n_a, n_b) * similarity.numerator)
        & may_link(short_distance("short_a", "short_b"), n_a + n_b, similarity)).select("a", "b", "low", "high")


def links_between(pairs: DataFrame, described: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Links that join the components of candidate pairs as all links among these would.

    Of each two components the pair with the closest sketches is compared first.
    Where it links, the other pairs of the two need no comparison.
    """
    ordered = F.struct("differ", "a", "b")
    best = pairs.groupBy("low", "high").agg(F.min(ordered).alias("best")).select("low", "high", "best.a", "best.b")
    links = materialize(verify(best, described, width, similarity))
    answered = best.join(links, ["a", "b"], "left_semi").select("low", "high")
    rest = pairs.join(answered, ["low", "high"], "left_anti").join(best, ["a", "b"], "left_anti")
    return links.union(verify(materialize(rest), described, width, similarity))


def labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Rows with the component that their ``id`` has by the links, itself without one."""
    return rows.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                   similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """Group documents that are linked by similar sets of shingles.

    A-Z are lower-cased; a set holds the distinct shingles of ``width`` words, or
    the whole sequence of a shorter text.  Two documents link if their sets'
    Jaccard index is at least ``similarity``.  Returns the id, ``n_shingles``
    and ``component_id``, the smallest id reachable by links.  Null and empty
    texts have no shingles and link with nothing.  Rows with a repeated or null
    id are judged by their own texts; a null id never names a group.  Other
    columns are not read.
    """
    described = materialize(describe(docs, id_col, text_col, width, similarity).withColumnRenamed("id", "doc")
                            .withColumn("id", F.monotonically_increasing_id()))
    # One row stands for all that have the same set.
    classes = materialize(described.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("id"), F.min("doc").alias("smallest")))
    sets = described.select("id", "n", "first", "keys").join(classes.select("id"), "id", "left_semi")
    keyed = sets.select("id", F.explode("keys").alias("key")).distinct()
    leaders = keyed.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("size")).where("size > 1")
    pairs = materialize(keyed.join(leaders, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct())
    known = materialize(verify(materialize(screen(pairs, described, similarity)), described, width, similarity))
    entries = index(labelled(sets.drop("keys"), known), similarity)
    met = materialize(screen(materialize(meetings(entries)), described, similarity))
    known = materialize(known.union(verify(met, described, width, similarity)))
    own = placed(classes, known, described)
    pairs = materialize(candidates(entries, own, similarity))
    more = materialize(links_between(materialize(screen(pairs.drop("sets", "sets_b"), described, similarity)), described, width, similarity))
    others = materialize(screen(materialize(other_pairs(pairs, more, own, similarity)), described, similarity))
    joined = labelled(classes, known.union(more).union(links_between(others, described, width, similarity)))
    names = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    members = described.select("doc", "n", "digest").join(
        joined.join(names, "component").select("digest", "n", "component_id"), ["digest", "n"], "left")
    return members.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
                          F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"))
