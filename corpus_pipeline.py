"""From raw documents to training tokens: filter, remove near duplicates, mix sources and encode.

Each stage takes the documents that the one before it kept.  All but the last
return documents with their columns as they were; the last returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.llm import bpe, fertility, jaccard, mixing, queries, toxicity
from spinlog.session import work_folder


def keep(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents whose ``row_key`` is among those that ``choose`` returns.

    The key is a hash of the id, text, language and source, so rows with the same
    id are judged apart, and exactly repeated rows together.
    """
    keyed = docs.withColumn("row_key", F.xxhash64(*(F.struct(c) for c in ("doc_id", "text", "lang", "source"))))
    return keyed.join(choose(keyed).select("row_key").distinct(), "row_key", "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and fit the vocabulary's bands."""
    model = queries.vocabulary("piece_bpe_32k.model")
    return keep(docs, lambda d: fertility.quality(d, model, id_col="row_key").where("kept")).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier doesn't hold for toxic; it learns from those of them that have a label."""
    labels = queries.toxicity_labels(spark, sf_dir)
    model = toxicity.fit(docs, labels)
    return keep(docs, lambda d: toxicity.score(d, model, labels, id_col="row_key").where("score < 0.5")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    kept = keep(docs, lambda d: jaccard.similar_groups(d, id_col="row_key").where("row_key = component_id"))
    return kept.dropDuplicates(["row_key"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once at least, those of small sources partly twice, in the order of the mix."""
    return mixing.mix(docs).orderBy("pass", "place").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, queries.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder, each stage's result being a table of its own."""
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = work_folder(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
