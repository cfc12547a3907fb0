"""Spelling variants: words that differ by one letter, tied to the common one among them.

Neighbours are found in a trie kept as a table of edges.  A frontier of states
(word, node, rest of the word) starts where another word leaves a word's own path,
spends the one allowed edit there, and then follows the edges level by level for as
long as the rest of the word agrees.  States that end on a whole word are neighbours.

Edges span all letters up to the next place where words part, so the number of levels
doesn't follow the length of the words.  Near its root a trie branches everywhere.
Two words one edit apart share either their first or their last half, though, so each
word searches the lower half of two tries, one of words and one of reversed words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.session import materialize

LETTERS = "A-Za-zÀ-ÿ"


def letter_runs(docs: DataFrame, least_length: int = 6, text_col: str = "text") -> DataFrame:
    """A row for every run of at least so many Latin letters, as ``word`` with A-Z lower-cased; other columns stay.

    Null and empty texts have none.
    """
    found = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{least_length},}}"), 0)
    rows = docs.select(*(c for c in docs.columns if c not in (text_col, "word")), F.explode(found).alias("word"))
    return rows.withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def _node(side: Column, prefix: Column) -> Column:
    return F.xxhash64(side, prefix)


def _after(text: Column, letters: Column | int) -> Column:
    """A text without its first letters."""
    return F.substring(text, letters + F.lit(1), F.length(text))


def trie(spelt: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges of the lower halves of both tries, and the places on each word's path where words part or end.

    ``spelt`` has each word as ``side`` 0 and reversed as ``side`` 1.
    """
    path = spelt.select("side", "text", F.expr("explode(sequence(greatest(int(length(text) / 2) - 1, 0), length(text)))").alias("depth"))
    path = materialize(path.select("side", "text", "depth", _node(F.col("side"), F.expr("substring(text, 1, depth)")).alias("node"),
                                   F.expr("substring(text, depth + 1, 1)").alias("letter")))
    parting = path.groupBy("node").agg((F.min("letter") != F.max("letter")).alias("parts")).where("parts")
    stops = path.join(parting, "node", "left").where("parts or letter = ''")
    onward = "over (partition by side, text order by depth)"
    stops = materialize(stops.select("side", "text", "depth", "node", F.expr(f"lead(depth) {onward}").alias("to"), F.expr(f"lead(node) {onward}").alias("child")))
    edges = (stops.where("child is not null").select("node", "child", F.expr("substring(text, depth + 1, to - depth)").alias("label"), (F.col("to") == F.length("text")).alias("ends"))
             .groupBy("node", "child", "label").agg(F.max("ends").alias("ends")))
    return materialize(edges.withColumn("letter", F.substring("label", 1, 1))), stops.select("side", "text", "depth", "node")


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (``word``, ``near``) that differ by one inserted, deleted or replaced letter, both ways round."""
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("text")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("text"))))
    spelt = materialize(words.select("word", sides.alias("s")).select("word", "s.*"))
    edges, stops = trie(spelt)
    rest, label = F.col("rest"), F.col("label")
    begun = stops.where(F.col("depth") >= F.floor(F.length("text") / 2)).select("side", "text", "node", F.expr("substring(text, depth + 1)").alias("rest"))
    # The edit stands at the first letter of the edge: replaced, inserted before the rest, or the rest's own first letter deleted.
    edits = F.array(
        F.when((rest != "") & F.startswith(_after(rest, 1), _after(label, 1)), _after(rest, F.length(label))),
        F.when(F.startswith(rest, _after(label, 1)), _after(rest, F.length(label) - 1)),
        F.when((rest != "") & F.startswith(_after(rest, 1), label), _after(rest, F.length(label) + 1)))
    edited = (begun.join(edges, "node").where(~F.startswith(rest, F.col("letter")))
              .select("side", "text", F.col("child").alias("node"), "ends", F.explode(F.array_compact(edits)).alias("rest")))
    frontier = materialize(edited)
    # A word that goes on by one letter after another one ended.
    found = [begun.where(F.length("rest") == 1).select("side", "text", "node"), frontier.where("rest = '' and ends").select("side", "text", "node")]
    while not (open_states := frontier.where("rest <> ''")).isEmpty():
        onward = open_states.select("side", "text", "node", "rest", F.substring("rest", 1, 1).alias("letter")).join(edges, ["node", "letter"])
        frontier = materialize(onward.where(F.startswith(rest, label)).select("side", "text", F.col("child").alias("node"), "ends", _after(rest, F.length(label)).alias("rest")))
        found.append(frontier.where("rest = '' and ends").select("side", "text", "node"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    whole = spelt.select(_node(F.col("side"), F.col("text")).alias("node"), F.col("word").alias("near"))
    pairs = pairs.join(whole, "node").select(F.when(F.col("side") == 0, F.col("text")).otherwise(F.reverse("text")).alias("word"), "near").distinct()
    # Nodes are hashes, so the pairs are compared once more.
    return pairs.where(F.levenshtein("word", "near") == 1)


def follow(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` reaches from ``form`` to form, as ``root``.

    Each round doubles the steps taken.  The forms mustn't lead in a circle.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = materialize(reached.select("word", "root").join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")


def variants(rows: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent ``word`` of the rows with its number of rows, its neighbours and its common form.

    Words of fewer letters or rows are left out.  ``form`` is the neighbour with
    the most rows (``form_n``), the first by code points of several, if it has at
    least ``ratio`` times those of the word; else it is null.  ``root`` is reached by
    going on from form to form, or is the word itself.  Null words are not counted,
    and a table without words gives no rows.
    """
    counts = rows.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    words = materialize(counts)
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("k"), F.col("near").alias("form"))).alias("b"))
    joined = words.join(best, "word", "left")
    common = -F.col("b.k") >= ratio * F.col("n")
    judged = materialize(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("b.form")).alias("form"), F.when(common, -F.col("b.k")).alias("form_n")))
    roots = follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
