"""The corpus operators over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.llm import bpe, fertility, jaccard, language_model, mixing, near_vectors, packed_tokens, sharding, toxicity, urls, warc
from spinlog.session import work_folder

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]
SHARDS = [f"shard-{i:03d}" for i in range(256)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vocabulary_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts and whether its text fits the vocabulary's bands."""
    return fertility.quality(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and describe each record."""
    archive = work_folder(spark, "archive")
    warc.write_archive(table(spark, folder, "pages"), archive)
    records = warc.read_archive(spark, archive)
    return records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        "record_type", "refers_to", F.octet_length("record").cast("long").alias("record_bytes"))


def training_fold(folds: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that may be learned from: those outside the held-out fifth."""
    return table(spark, folder, "labels").where(training_fold(5) != 0).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a classifier that never saw the held-out fifth."""
    docs, labels = table(spark, folder, "documents"), toxicity_labels(spark, folder)
    scored = toxicity.score(docs, toxicity.fit(docs, labels), labels)
    return scored.select("doc_id", (training_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the URL models."""
    return urls.judge(table(spark, folder, "pages"), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn so that small sources weigh more, none being repeated over one and a half times."""
    return mixing.mix(table(spark, folder, "documents")).select("doc_id", "source", "pass", "place")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the text decoded from them."""
    return bpe.encode(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"),
                      columns=("n_tokens", "ids_sha256", "decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document to its shard and return the places read back from the shards."""
    docs, shards = table(spark, folder, "documents"), work_folder(spark, "shards")
    sharding.write_shards(docs, shards, SHARDS)
    return spark.read.schema(sharding.place(docs, SHARDS).schema).parquet(shards).select("doc_id", "slot", "shard")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability by a model that never saw the held-out seventh."""
    scored = language_model.score(table(spark, folder, "documents"), training_fold(7) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 85 percent of their four-word shingles."""
    return jaccard.similar_groups(table(spark, folder, "documents"), width=4, similarity=Fraction(85, 100))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links of cosine 0.95 or more and the group that they form."""
    return near_vectors.near_groups(table(spark, folder, "embeddings"))


def packed_token_places(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids in packed form, and return each one's place and checksum as read back."""
    packed = work_folder(spark, "packed-tokens")
    packed_tokens.write_tokens(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), packed, end_id=1)
    return packed_tokens.read_tokens(spark, packed, columns=("n_tokens", "ids_crc32"))
