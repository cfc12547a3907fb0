"""Token ids of a corpus in fixed-width bits, for readers that jump to any place.

Texts are encoded in the order of their ids and written as blocks.  A block holds
the ids of whole texts, one after another, each in as few bits as the vocabulary
needs, so the place of an id follows from its number and a reader unpacks any
stretch of it with numpy.  Beside the ids lie the texts' own ids and where each
text ends.

A folder of packed tokens holds two tables.  ``blocks`` has the blocks, numbered
within the segment that one task wrote; ``segments`` says how many ids come before
each segment.  Both are written by Spark, so a repeated task leaves no half block.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinlog.llm.bpe import LATIN, _LETTER, _NUMBER, _SPACE
from spinlog.llm.texts import WORD, on_workers, slices

BLOCKS, SEGMENTS = "blocks", "segments"
#: A block is closed once it holds so many ids; one very long text may make it longer.
BLOCK_IDS = 1 << 20
#: Distinct pieces that a worker remembers; beyond it the memory starts anew.
REMEMBERED = 800_000


def width(vocabulary_size: int) -> int:
    """The bits that hold every id of a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits`` bits each, lowest bit first; eight ids fill ``bits`` bytes."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.ravel()[: len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)
    for lane in range(8):
        first, shift = divmod(lane * bits, 8)
        value = rows[:, lane] << np.uint64(shift)
        for byte in range(first, (lane * bits + bits - 1) // 8 + 1):
            out[:, byte] |= (value & np.uint64(255)).astype(np.uint8)
            value >>= np.uint64(8)
    return out.tobytes()


def unpack(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on; only the bytes that hold them are touched."""
    if count <= 0:
        return np.empty(0, np.uint32)
    first, last = start // 8, (start + count - 1) // 8 + 1
    rows = np.frombuffer(payload, np.uint8, (last - first) * bits, first * bits).reshape(-1, bits)
    out = np.empty((len(rows), 8), np.uint32)
    for lane in range(8):
        at, shift = divmod(lane * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for n, byte in enumerate(range(at, (lane * bits + bits - 1) // 8 + 1)):
            value |= rows[:, byte].astype(np.uint64) << np.uint64(8 * n)
        out[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.ravel()[start - 8 * first :][:count]


# Pieces that the vocabulary never joins, in lower-cased texts of Latin letters and common punctuation.
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^{_SPACE}{_LETTER}{_NUMBER}]+")


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces it has met.

    For vocabularies that fold case and drop white space, as no token of theirs
    spans two pieces.  Texts with rarer characters or special tokens are cut at
    white space only, and the tokenizers library splits them further.
    """

    def __init__(self, content: str):
        # Spark already keeps every core busy with a task of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def split(self, text: str) -> list[str]:
        if LATIN.fullmatch(text) and not any(s in text for s in self.special):
            return PIECES.findall(text.lower())
        return WORD.findall(text)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        split = [self.split(t) for t in texts]
        new = list(set().union(*split) - self.numbers.keys())
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            coded = [e.ids for e in self.library.encode_batch_fast(part, add_special_tokens=False)]
            sizes = np.fromiter(map(len, coded), np.int64, len(coded))
            self.numbers.update(zip(part, range(len(self.numbers), len(self.numbers) + len(part))))
            self.ids = np.concatenate([self.ids, np.fromiter((i for c in coded for i in c), np.uint32, int(sizes.sum()))])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        last_piece = np.cumsum([0, *map(len, split)])
        pieces = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64, last_piece[-1])
        sizes = self.starts[pieces + 1] - self.starts[pieces]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[pieces] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[at], np.diff(ends[last_piece])


@lru_cache(maxsize=1)
def encoder(content: str) -> PieceEncoder:
    """The Python worker's encoder, which its later tasks go on using."""
    return PieceEncoder(content)


def write_tokens(docs: DataFrame, vocabulary_path: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and pack the ids into ``folder``, in ascending order of the text ids.

    The vocabulary is a file of the tokenizers library that folds case and drops white space.
    ``end_id`` follows each text, so a null or empty text has one id.  Rows with
    equal ids come in the order of a hash of their texts; a null id comes first.
    An empty table gives a folder without blocks.  Other columns are not read.
    """
    spark = docs.sparkSession
    on_workers(spark)
    with open(vocabulary_path, encoding="utf-8") as file:
        text = file.read()
    from tokenizers import Tokenizer

    bits, content = width(max(Tokenizer.from_str(text).get_vocab_size(), end_id + 1)), spark.sparkContext.broadcast(text)
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    schema = f"segment int, first long, n_ids long, bits int, doc_ids array<{id_type.simpleString()}>, ends array<long>, payload binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, segment = encoder(content.value), TaskContext.get().partitionId()
        first, held, ids, sizes = 0, 0, [], []

        def block() -> pa.RecordBatch:
            nonlocal first, held, ids, sizes
            ends, tokens = np.cumsum(np.concatenate(sizes)), np.concatenate(ids[1::2])
            columns = [pa.array([segment], pa.int32()), pa.array([first], pa.int64()), pa.array([len(tokens)], pa.int64()), pa.array([bits], pa.int32()),
                       pa.ListArray.from_arrays([0, len(ends)], pa.concat_arrays(ids[::2])), pa.array([ends], pa.list_(pa.int64())),
                       pa.array([pack(tokens, bits)], pa.binary())]
            first, held, ids, sizes = first + len(tokens), 0, [], []
            return pa.RecordBatch.from_arrays(columns, ["segment", "first", "n_ids", "bits", "doc_ids", "ends", "payload"])

        for batch in batches:
            for part in slices(batch, "text"):
                tokens, lengths = coder.encode(part.column("text").to_pylist())
                tokens = np.insert(tokens, np.cumsum(lengths), end_id)
                ids += [part.column("id"), tokens]
                sizes.append(lengths + 1)
                held += len(tokens)
                if held >= BLOCK_IDS:
                    yield block()
        if held:
            yield block()

    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    ordered.mapInArrow(run, schema).write.parquet(f"{folder}/{BLOCKS}")
    # One row for each writing task, so a single window may add them up.
    sizes = spark.read.schema("segment int, n_ids long").parquet(f"{folder}/{BLOCKS}").groupBy("segment").agg(F.sum("n_ids").alias("n_ids"))
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes.select("segment", before.alias("before")).write.parquet(f"{folder}/{SEGMENTS}")


def placed_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """All blocks, ``start`` being the number of ids before each in the whole corpus."""
    segments = spark.read.schema("segment int, before long").parquet(f"{folder}/{SEGMENTS}")
    return spark.read.parquet(f"{folder}/{BLOCKS}").join(segments, "segment").withColumn("start", F.col("before") + F.col("first")).drop("before")


COLUMNS = {"n_tokens": "long", "ids": "array<int>", "ids_crc32": "long"}


def read_tokens(spark: SparkSession, folder: str, id_col: str = "doc_id", columns: tuple[str, ...] = ("n_tokens", "ids")) -> DataFrame:
    """Every text's id, the number of ids before it (``start``) and the chosen columns.

    ``ids`` are its token ids with the end id, ``ids_crc32`` their CRC-32 as
    little-endian unsigned 32-bit integers.
    """
    on_workers(spark)
    blocks = placed_blocks(spark, folder)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = ", ".join(f"`{n}` {t}" for n, t in [(id_col, id_type), ("start", "long"), *((c, COLUMNS[c]) for c in columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                ends = row["ends"].values.to_numpy()
                starts, bits = np.concatenate([[0], ends[:-1]]), row["bits"].as_py()
                out = {id_col: row["doc_ids"].values, "start": pa.array(starts + row["start"].as_py()), "n_tokens": pa.array(ends - starts)}
                if "ids" in columns or "ids_crc32" in columns:
                    tokens = unpack(row["payload"].as_buffer(), bits, 0, int(ends[-1]))
                    out["ids"] = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(tokens.astype(np.int32)))
                    if "ids_crc32" in columns:
                        raw = memoryview(tokens.astype("<u4")).cast("B")
                        out["ids_crc32"] = pa.array([crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64())
                names = [id_col, "start", *columns]
                yield pa.RecordBatch.from_arrays([out[n] for n in names], names)

    return blocks.select("start", "bits", "doc_ids", "ends", "payload").mapInArrow(run, schema)


def ids_at(spark: SparkSession, folder: str, start: int, count: int) -> np.ndarray:
    """``count`` ids of the whole corpus from the ``start``-th on, as for one training sequence; fewer at its end."""
    blocks = placed_blocks(spark, folder).where((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start))
    parts = []
    for block in blocks.select("start", "n_ids", "bits", "payload").orderBy("start").toLocalIterator():
        first = max(0, start - block.start)
        parts.append(unpack(block.payload, block.bits, first, min(block.n_ids, start + count - block.start) - first))
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)
