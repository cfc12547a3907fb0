"""A content-addressed web archive: payloads are stored once, record headers each as they are.

Every page becomes a WARC record.  The exact header text goes to one table; the
payload goes to another, once for each SHA-256 digest.  Records are rebuilt by
joining the two, and the rebuilt payload is checked against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEADERS, PAYLOADS = "headers", "payloads"


def header(kind: Column, url: Column, record: Column, date: str, digest: Column, length: Column, refers_to: Column) -> Column:
    """The header block of a record, up to and with its empty line."""
    # Control characters can't stand in a header line.
    target = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x1f\x7f]", "%20")
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), F.coalesce(name(record), F.lit("<urn:page:>")),
        F.lit("\r\nWARC-Target-URI: "), target, F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha256:"), digest,
        F.when(kind == "revisit", F.concat(
            F.lit("\r\nWARC-Refers-To: "), name(refers_to), F.lit(f"\r\nWARC-Profile: {profile}"))).otherwise(""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), length.cast("string"), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive every page into ``folder``.

    Of the records with equal payloads of at least ``least_bytes``, that with the
    smallest page id is the response, and the others are revisits that refer to
    it.  A null html is an empty payload.  Repeated rows of one page are records
    of the same kind, since a page doesn't revisit itself; a null id comes after
    all others.
    """
    records = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))
    digests = records.select("page_id", "url", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("length"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    shared = (F.col("length") >= least_bytes) & (F.col("first_id") != F.col("page_id"))
    shared = F.coalesce(shared, F.col("first_id").isNotNull() & (F.col("length") >= least_bytes))
    kinds = digests.join(firsts, "digest").withColumn("kind", F.when(shared, "revisit").otherwise("response"))
    refers_to = F.when(F.col("kind") == "revisit", F.col("first_id"))
    (kinds.select("page_id", "digest", F.col("kind").alias("record_type"), refers_to.alias("refers_to"), header(
        F.col("kind"), F.col("url"), F.col("page_id"), date, F.col("digest"), F.col("length"), refers_to).alias("header"))
     .write.parquet(f"{folder}/{HEADERS}"))
    # Only one row of each digest keeps its payload, so copies never travel.
    key = lambda page: F.coalesce(page.cast("string"), F.lit("")).alias("key")
    keepers = firsts.select(key(F.col("first_id")), "digest")
    stored = records.select(key(F.col("page_id")), F.sha2("payload", 256).alias("digest"), "payload")
    (stored.join(keepers, ["key", "digest"], "left_semi").dropDuplicates(["key", "digest"]).select("digest", "payload")
     .write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "9").parquet(f"{folder}/{PAYLOADS}"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all records of an archive: header columns, payload and the whole record as bytes.

    A payload that is missing or no longer fits its digest raises an error.
    """
    headers = spark.read.parquet(f"{folder}/{HEADERS}")
    payloads = spark.read.parquet(f"{folder}/{PAYLOADS}")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    checked = payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged))
    missing = F.raise_error(F.concat(F.lit("missing payload "), F.col("digest")))
    return headers.join(checked, "digest", "left").withColumn("payload", F.coalesce("payload", missing)).withColumn(
        "record", F.concat(F.encode("header", "UTF-8"), F.col("payload"), F.encode(F.lit("\r\n\r\n"), "UTF-8")))
