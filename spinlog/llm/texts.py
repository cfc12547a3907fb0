"""Helpers shared by the operators that read whole texts in Arrow batches."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white-space characters.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Texts are worked on in slices of about this many bytes, so a task's memory
#: doesn't follow the size of Spark's batches.
SLICE_BYTES = 8_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def ascii_lower(text: str) -> str:
    """Lower-case A-Z only; other letters stay as they are."""
    return text.encode().lower().decode()


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of ``column``, at least one row."""
    if batch.num_rows == 0:
        return
    lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def on_workers(spark: SparkSession) -> None:
    """Let local Python workers import this library from where the calling process has it."""
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              make: Callable[[], Callable[[list, list[str]], dict]], extra: dict | None = None,
              limit: int = SLICE_BYTES) -> DataFrame:
    """Run a function over ``(ids, texts)`` slices of every row; nulls reach it as empty texts.

    ``make`` is called once per task and returns the function, which gives a
    dict of equally long columns in the order of ``schema``.  ``extra`` names
    further columns to pass, as ``{name: expression}``; they come as third
    argument, a dict of lists.  A slice has about ``limit`` bytes of text.
    """
    extra = extra or {}
    on_workers(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *(c.alias(n) for n, c in extra.items()))
    arrow_schema = _arrow_schema(docs, schema)
    names = list(extra)

    def run(batches):
        work = make()
        for batch in batches:
            for part in slices(batch, "text", limit):
                ids, texts = part.column("id").to_pylist(), part.column("text").to_pylist()
                more = [{n: part.column(n).to_pylist() for n in names}] if names else []
                for out in _as_list(work(ids, texts, *more)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(out[f.name], type=f.type) for f in arrow_schema], schema=arrow_schema)

    return rows.mapInArrow(run, schema)


def _as_list(out):
    return [out] if isinstance(out, dict) else out


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


class Numbering(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def numbered(texts: list[str], words_of=WORD.findall) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """All words of some texts as numbers.

    Returns the word numbers of all texts one after another, where each text
    ends in them, and the distinct words by number.
    """
    numbers, parts = Numbering(), []
    for text in texts:
        words = words_of(text)
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    return (np.concatenate(parts) if parts else np.empty(0, np.int32)), ends, list(numbers)


def word_hashes(words: list[str]) -> np.ndarray:
    """A stable 64-bit hash of each word."""
    from xxhash import xxh3_64_intdigest

    return np.fromiter((xxh3_64_intdigest(w) for w in words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    values = values ^ (values >> np.uint64(31))
    values = values * _MIX
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive entries, position by position."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = mixed(out) + hashes[k : k + n]
    return mixed(out)
