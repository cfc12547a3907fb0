"""Shards hold whole rows, and no file holds a whole shard."""

from pyspark.sql import functions as F

from spinlog.llm import queries, sharding
from spinlog.session import work_folder


def test_documents_are_written_to_their_shards(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", "en", "web") for i in range(300)], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    placed = queries.document_shards(spark, str(tmp_path))
    assert all("/shard=" in f for f in placed.inputFiles())
    assert sorted(map(tuple, placed.collect())) == sorted(map(tuple, sharding.place(docs.select("doc_id"), queries.SHARDS).collect()))


def test_rows_of_one_key_are_dealt_over_files(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "web") for i in range(300)], "doc_id long, text string, source string")
    folder = work_folder(spark, "shards-test")
    sharding.write_shards(docs, folder, ["a", "b", "c"], key_col="source")
    written = spark.read.parquet(folder)
    assert sorted(map(tuple, written.select(docs.columns).collect())) == sorted(map(tuple, docs.collect()))
    assert written.select("shard").distinct().count() == 1 and written.select(F.input_file_name()).distinct().count() > 1
