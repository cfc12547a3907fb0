"""A Merkle tree over a table's rows, with a proof for every row.

Rows become leaves in order; every ``FAN`` consecutive nodes become their parent,
whose digest is that of theirs joined.  Each group of rows has a tree of its own,
and the roots of these trees are the leaves of one more.

The trees are worked through as time-forward processing.  A node's label comes
after its children's; digests wait in a queue ordered by label until their parent's
turn, and a sweep in reversed order hands each node the part of its proof that lies
above it.  A task does this for one subtree of a few levels.  What leaves a subtree waits in a
table, which Spark shuffles to the subtrees above or below, so no task holds more
than one subtree.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.llm.texts import on_workers
from spinlog.operators.charts import number_in_order
from spinlog.session import materialize

FAN = 8
#: Levels of the subtrees that tasks work on: 4,096 nodes at most enter one.
LEVELS = 4
#: The siblings before and after a node on each level up to the root, their digests joined.
PROOF = "array<struct<before:string,after:string>>"

Step = tuple[str, str]


def leaf(*values: Column) -> Column:
    """The digest of some values, each as its length in bytes and its text, or as a dash if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf and a proof give."""
    return F.aggregate(proof, node, lambda below, step: F.sha2(F.concat(step.before, below, step.after), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root of consecutive nodes, and the nodes of each level below it."""
    queue = [(0, place, node) for place, node in enumerate(leaves)]
    rows: list[list[str]] = []
    while len(queue) > 1:
        level, parent, run = queue[0][0], queue[0][1] // FAN, []
        while queue and queue[0][0] == level and queue[0][1] // FAN == parent:
            run.append(heapq.heappop(queue)[2])
        if level == len(rows):
            rows.append([])
        rows[level] += run
        heapq.heappush(queue, (level + 1, parent, _digest("".join(run))))
    return queue[0][2], rows


def descend(rows: list[list[str]], above: list[Step]) -> list[list[Step]]:
    """The proof of each node of the lowest level: its own step, then those of the nodes over it."""
    proofs = [above]
    for row in reversed(rows):
        runs = [row[i : i + FAN] for i in range(0, len(row), FAN)]
        proofs = [[("".join(run[:i]), "".join(run[i + 1 :])), *over] for run, over in zip(runs, proofs) for i in range(len(run))]
    return proofs


def _climb_block(levels: int) -> Callable[[pa.Table], pa.Table]:
    def work(nodes: pa.Table) -> pa.Table:
        root, rows = climb(nodes.sort_by("place")["node"].to_pylist())
        tall = root
        for _ in range(levels - len(rows)):
            tall = _digest(tall)
        return pa.table({"tree": nodes["tree"][:1], "place": nodes["block"][:1], "root": [root], "tall": [tall]})

    return work


def _descend_block(levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def work(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, (top,) = nodes.sort_by("place"), above.to_pylist()
        root, rows = climb(nodes["node"].to_pylist())
        while len(rows) < levels and not top["whole"]:
            rows.append([root])
            root = _digest(root)
        proofs = descend(rows, [(s["before"], s["after"]) for s in top["proof"]])
        steps = pa.StructArray.from_arrays([pa.array([s[side] for p in proofs for s in p], pa.string()) for side in (0, 1)], ["before", "after"])
        ends = np.cumsum([0, *map(len, proofs)]).astype(np.int32)
        columns = {"proof": pa.ListArray.from_arrays(ends, steps), **{c: pa.array([top[c]] * len(nodes), pa.string()) for c in ("subroot", "root")}}
        return pa.table([*nodes.columns, *columns.values()], [*nodes.column_names, *columns])

    return work


def grow(leaves: DataFrame, levels: int = LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """Build the tree of each ``tree`` from its leaves (``place`` from 0, ``node``).

    Returns the nodes at which subtrees start, pass by pass, and the roots.
    ``whole`` tells of a node that nothing stands beside or above in its tree:
    the subtree under it ends where a single node remains, others have all levels.
    """
    passes, nodes = [], leaves
    while True:
        passes.append(materialize(nodes.withColumn("block", F.floor(F.col("place") / FAN**levels))))
        up = materialize(passes[-1].select("tree", "block", "place", "node").groupBy("tree", "block")
                         .applyInArrow(_climb_block(levels), "tree string, place long, root string, tall string"))
        last = up.groupBy("tree").agg((F.max("place") == 0).alias("whole"))
        nodes = up.join(last, "tree").select("tree", "place", F.when(F.col("whole"), F.col("root")).otherwise(F.col("tall")).alias("node"), "whole")
        if last.where("not whole").isEmpty():
            return passes, nodes


def hand_down(passes: list[DataFrame], roots: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The leaves of ``grow`` with their ``proof``, ``subroot`` and ``root``, those of the roots being given."""
    above = roots
    for nodes in reversed(passes):
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema), f"proof {PROOF}, subroot string, root string"])
        tops = above.select("tree", F.col("place").alias("block"), "whole", "proof", "subroot", "root")
        above = nodes.groupBy("tree", "block").cogroup(tops.groupBy("tree", "block")).applyInArrow(_descend_block(levels), schema)
        if nodes is not passes[0]:
            above = materialize(above)
    return above


def prove(rows: DataFrame, group_col: str = "lang", id_col: str = "doc_id", leaf_col: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """Every row with the root of its group (``subroot``), that of all groups (``root``) and its ``proof``.

    A group's leaves stand in ascending order of the ids, those with equal ids in
    the order of their digests; a null id comes first.  Groups are ordered by
    their names as bytes, null being a group of its own and the first.  A group of
    one row has that leaf as its root.  An empty table gives no rows.  The other
    columns are returned as they are; none is named like an added column.
    """
    on_workers(rows.sparkSession)
    name = F.col(group_col).cast("string")
    # The prefix keeps null apart from every name, and before it.
    held = rows.select(F.struct(*map(F.col, rows.columns)).alias("row"), F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"),
                       F.col(id_col).alias("id"), F.col(leaf_col).alias("node"))
    placed = number_in_order(materialize(held), ["tree"], [F.col("id").asc_nulls_first(), F.col("node")], "place")
    passes, subroots = grow(placed.select("tree", F.expr("place - 1").alias("place"), "node", "row"), levels)
    subroots = materialize(subroots)
    top = number_in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["tree"], [F.col("name")], "place")
    top_passes, root = grow(top.select("tree", F.expr("place - 1").alias("place"), "node", "name"), levels)
    proven = hand_down(top_passes, root.select("*", F.array().cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root")), levels)
    tops = proven.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.lit(True).alias("whole"), "proof", F.col("node").alias("subroot"), "root")
    return hand_down(passes, materialize(tops), levels).select("row.*", "subroot", "root", "proof")
