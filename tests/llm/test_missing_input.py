"""Empty tables and payloads that are gone."""

import pytest
from pyspark.sql import functions as F

from spinlog.llm import language_model, warc
from spinlog.session import work_folder


def test_language_model_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score(none, F.lit(True)).collect() == []


def test_a_missing_payload_is_an_error(spark):
    folder = work_folder(spark, "archive-test")
    pages = spark.createDataFrame([(1, "http://a/", "x" * 200), (2, "http://b/", "y" * 200)], "page_id long, url string, html string")
    warc.write_archive(pages, folder)
    payloads = f"{folder}/{warc.PAYLOADS}"
    assert {r.page_id: bytes(r.payload) for r in warc.read_archive(spark, folder).collect()} == {1: b"x" * 200, 2: b"y" * 200}
    kept = spark.createDataFrame(spark.read.parquet(payloads).limit(1).collect(), "digest string, payload binary")
    kept.write.mode("overwrite").parquet(payloads)
    with pytest.raises(Exception, match="missing payload"):
        warc.read_archive(spark, folder).collect()
