"""All pairs of vectors above a cosine threshold, found by walking cover trees in pairs.

On the unit sphere a cosine is a distance.  Vectors are dealt to blocks around a
few centres.  Each pair of blocks that may hold a link goes to one task, which
covers every block with balls, these with balls of half the radius, and so on.
Both trees are then walked together: two balls whose centres lie further apart
than their covering radii and the threshold allow are dropped with all that is in
them.  The remaining leaves are compared exactly.

Equal vectors are compared once, as one vector with a weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.llm.components import components
from spinlog.llm.texts import on_workers
from spinlog.session import materialize

#: Centres of blocks, the rows that they are chosen from, and vectors of a block.
CENTRES, SAMPLE, BLOCK = 12, 2000, 6000
#: Vectors of a tree's leaf.
LEAF = 64


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that neither huge nor tiny values leave the range of squares.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_centres(vectors: np.ndarray) -> np.ndarray:
    """Vectors far from one another: each next one is that furthest from those before."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(CENTRES, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


class CoverTree:
    """Nested balls over unit vectors; ``order`` puts the vectors of each ball side by side."""

    def __init__(self, vectors: np.ndarray):
        self.starts, self.ends, self.middles, self.radii, self.children = [], [], [], [], []
        self.order = np.empty(0, np.int64)
        parts = []
        self._grow(vectors, np.arange(len(vectors)), 0, 1.0, parts)
        self.order = np.concatenate(parts)
        self.starts, self.ends, self.radii = map(np.array, (self.starts, self.ends, self.radii))
        self.middles = np.array(self.middles)
        self.leaf = np.array([not c for c in self.children])

    def _grow(self, vectors, members, start, radius, parts) -> int:
        node, middle = len(self.starts), vectors[members[0]]
        own = np.sqrt(np.maximum(0, 2 - 2 * (vectors[members] @ middle)))
        for values, value in ((self.starts, start), (self.ends, start + len(members)), (self.middles, middle), (self.radii, own.max() + 1e-7), (self.children, [])):
            values.append(value)
        if len(members) <= LEAF or own.max() < 1e-6:
            parts.append(members)
            return node
        while own.max() <= radius:
            radius /= 2
        rest, groups = members, []
        while len(rest):
            # Small rests aren't worth balls of their own.
            near = 2 - 2 * (vectors[rest] @ vectors[rest[0]]) <= radius**2 if len(rest) > LEAF else np.ones(len(rest), bool)
            if near.sum() < 8 and len(groups) >= 64:
                near[:] = False
                near[:LEAF] = True
            groups.append(rest[near])
            rest = rest[~near]
        for group in groups:
            self.children[node].append(self._grow(vectors, group, start, radius / 2, parts) if len(groups) > 1 else self._leaf(vectors, group, start, parts))
            start += len(group)
        return node

    def _leaf(self, vectors, members, start, parts) -> int:
        own = np.sqrt(np.maximum(0, 2 - 2 * (vectors[members] @ vectors[members[0]])))
        for values, value in ((self.starts, start), (self.ends, start + len(members)), (self.middles, vectors[members[0]]), (self.radii, own.max() + 1e-7), (self.children, [])):
            values.append(value)
        parts.append(members)
        return len(self.starts) - 1


def near_leaves(a: CoverTree, b: CoverTree, reach: float) -> np.ndarray:
    """Pairs of leaves that may hold vectors no further apart than ``reach``."""
    pairs, found = np.array([[0, 0]]), []
    while len(pairs):
        x, y = pairs.T
        apart = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", a.middles[x], b.middles[y])))
        pairs = pairs[apart <= a.radii[x] + b.radii[y] + reach]
        done = a.leaf[pairs[:, 0]] & b.leaf[pairs[:, 1]]
        found.append(pairs[done])
        pairs = np.array([(i, j) for x, y in pairs[~done].tolist()
                          for i in (a.children[x] or [x]) for j in (b.children[y] or [y])], np.int64).reshape(-1, 2)
    return np.concatenate(found)


def links(left: np.ndarray, right: np.ndarray, cosine: float, same: bool):
    """Positions of all linked vectors, for one leaf of ``left`` after the other.

    With ``same``, both sides are one block, and each pair comes in both directions.
    """
    a = CoverTree(left)
    b = a if same else CoverTree(right)
    pairs = near_leaves(a, b, np.sqrt(2 - 2 * cosine) + 1e-7)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    for own in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1) if len(pairs) else ():
        x = a.order[a.starts[own[0, 0]] : a.ends[own[0, 0]]]
        y = np.concatenate([b.order[b.starts[j] : b.ends[j]] for j in own[:, 1]])
        i, j = np.nonzero(left[x] @ right[y].T >= cosine)
        yield x[i], y[j]


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge groups along some links; a group's label is its smallest position."""
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while (label[label] != label).any():
            label = label[label]


def near_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine``, in double precision.

    Returns the id, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept`` (whether that is its own).
    Vectors that are null, empty or zero, or hold a null or non-finite number,
    link with nothing, and neither do vectors of different lengths with one
    another.  Repeated rows count as different vectors of equal content.  Other
    columns are not read.
    """
    spark = vectors.sparkSession
    on_workers(spark)
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(fine, F.col("v")))
    distinct = materialize(rows.where("v is not null").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
                           .withColumn("size", F.size("v")))
    ordered = distinct.orderBy(F.xxhash64(F.col("id").cast("string")), "id")
    centres = {}
    # Lengths too rare for one sample get their centres from the next, taken without the lengths that have some.
    while (sample := ordered.where(~F.col("size").isin(list(centres))).limit(SAMPLE).toArrow()).num_rows:
        values, sizes = sample["v"].to_pylist(), sample["size"].to_pylist()
        centres |= {size: choose_centres(unit(np.array([v for v, s in zip(values, sizes) if s == size]))) for size in set(sizes)}

    def deal(batches):
        for batch in batches:
            values, sizes = batch.column("v").to_pylist(), np.array(batch.column("size"))
            centre, apart = np.zeros(len(sizes), np.int32), np.full(len(sizes), 2.0)
            for size in set(sizes.tolist()) & set(centres):
                at = np.flatnonzero(sizes == size)
                near = unit(np.array([values[i] for i in at])) @ centres[size].T
                centre[at] = near.argmax(axis=1)
                apart[at] = np.sqrt(np.maximum(0, 2 - 2 * near.max(axis=1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(centre), pa.array(apart)], ["v", "id", "weight", "size", "centre", "apart"])

    dealt = materialize(distinct.select("v", "id", "weight", "size").mapInArrow(
        deal, f"v array<double>, id {kind}, weight long, size int, centre int, apart double"))
    balls = dealt.groupBy("size", "centre").agg(F.count("*").alias("n"), F.max("apart").alias("radius"))
    balls = balls.withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int"))
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    # The blocks that each block is compared with: those of balls within reach, once for each pair.
    apart = {(size, i, j): float(np.sqrt(max(0, 2 - 2 * c[i] @ c[j]))) for size, c in centres.items() for i in range(len(c)) for j in range(len(c))}
    gaps = spark.createDataFrame([(*k, g) for k, g in apart.items()] or [(0, 0, 0, 0.0)], "size int, centre int, other int, gap double")
    others = balls.select("size", F.col("centre").alias("other"), F.col("radius").alias("other_radius"), F.col("parts").alias("other_parts"))
    near = (balls.join(gaps, ["size", "centre"]).join(others, ["size", "other"])
            .where(F.col("gap") <= F.col("radius") + F.col("other_radius") + reach)
            .select("size", "centre", "parts", "other", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)).alias("other_part"))
            .groupBy("size", "centre", "parts").agg(F.collect_list(F.struct("other", "other_part")).alias("others")))
    placed = dealt.join(near, ["size", "centre"]).withColumn("part", F.pmod(F.xxhash64(F.col("id").cast("string")), F.col("parts")).cast("int"))
    own = F.struct(F.col("centre").alias("other"), F.col("part").alias("other_part"))
    sent = placed.withColumn("other", F.explode("others")).select(
        "id", "weight", "v", "size", F.least(own, "other").alias("first"), F.greatest(own, "other").alias("second"), (own <= F.col("other")).alias("is_first"))

    def compare(table: pa.Table) -> pa.Table:
        ids, weight, first = np.array(table["id"].to_pylist(), object), table["weight"].to_numpy(), table["is_first"].to_numpy(zero_copy_only=False)
        points = unit(table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        sides = np.flatnonzero(first), np.flatnonzero(~first)
        same = table["first"][0].as_py() == table["second"][0].as_py()
        count, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if same or all(map(len, sides)):
            x, y = (sides[0], sides[0]) if same else sides
            for i, j in links(points[x], points[y], cosine, same):
                np.add.at(count, x[i], weight[y[j]])
                if not same:
                    np.add.at(count, y[j], weight[x[i]])
                label = join_labels(label, x[i], y[j])
        least = np.array(ids[label], object)
        some = (count > 0)
        return pa.table({"id": pa.array(ids[some].tolist(), table["id"].type), "n": count[some], "b": pa.array(least[some].tolist(), table["id"].type)})

    found = materialize(sent.groupBy("size", "first", "second").applyInArrow(compare, f"id {kind}, n long, b {kind}"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    joined = components(found.select(F.col("id").alias("a"), "b")).withColumnRenamed("id", "joined_id")
    classes = (distinct.select("v", F.col("id").alias("class")).join(counts, F.col("class") == counts["id"], "left").drop("id")
               .join(joined, F.col("class") == F.col("joined_id"), "left")
               .select("v", "class", "n", F.coalesce("component", "class").alias("component")))
    known = rows.where("v is not null").join(classes, "v").select("id", (F.col("n") - 1).alias("n_links"), F.col("component").alias("component_id"))
    alone = rows.where("v is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
