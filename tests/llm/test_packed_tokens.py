"""Packed token ids come back as the tokenizers library gives them."""

from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from spinlog.llm import packed_tokens, queries
from spinlog.session import work_folder

# Made-up texts: nulls, blanks, special tokens inside words, combining marks, other scripts and rare white space.
TEXTS = [None, "", " \t\n", "Hello, World's 42 dogs!", "a<|endoftext|>b <|startoftext|>", "été É ́x", "ΣΟΦΟΣ ΣΑΣ Σ",
         "椎名林檎 Кино и x", "x" * 5000, "ab\x1ccd\x85ef", "don't we'll I'd", "the same words\nthe same words"] + [f"text number {i}" for i in range(60)]


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 31])
def test_any_stretch_can_be_unpacked(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 101).astype(np.uint32)
    packed = packed_tokens.pack(ids, bits)
    assert len(packed) == 13 * bits
    for start, count in [(0, 101), (0, 0), (7, 3), (8, 8), (93, 8), (100, 1)]:
        assert packed_tokens.unpack(packed, bits, start, count).tolist() == ids[start : start + count].tolist()


def test_width_is_the_least_that_fits():
    assert [packed_tokens.width(n) for n in (1, 2, 3, 49408, 65536, 65537)] == [1, 1, 2, 16, 16, 17]


def test_round_trip_equals_the_library(spark, monkeypatch):
    rows = [(900 - i, t, "extra") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, segment string").repartition(5)
    path, folder = queries.vocabulary("word_bpe_49k.json"), work_folder(spark, "packed-test")
    packed_tokens.write_tokens(docs, path, folder, end_id=1)
    got = [tuple(r) for r in packed_tokens.read_tokens(spark, folder, columns=("n_tokens", "ids", "ids_crc32")).orderBy("start").collect()]
    library, start, flat = Tokenizer.from_file(path), 0, []
    for (doc_id, text, _), row in zip(sorted(rows), got, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert row == (doc_id, start, len(ids), ids, crc32(np.array(ids, "<u4").tobytes()))
        start, flat = start + len(ids), flat + ids
    assert packed_tokens.ids_at(spark, folder, 40, 70).tolist() == flat[40:110]
    assert packed_tokens.ids_at(spark, folder, len(flat) - 2, 70).tolist() == flat[-2:]


def test_repeated_rows_and_empty_tables(spark):
    path = queries.vocabulary("word_bpe_49k.json")
    for rows in ([], [(None, "a b"), (3, "a"), (3, "a"), (3, "b c")]):
        docs, folder = spark.createDataFrame(rows, "doc_id int, text string"), work_folder(spark, "packed-odd")
        packed_tokens.write_tokens(docs, path, folder, end_id=1)
        got = packed_tokens.read_tokens(spark, folder).orderBy("start").collect()
        assert [r.doc_id for r in got] == sorted([r[0] for r in rows], key=lambda i: (i is not None, i))
        assert [r.start for r in got] == [sum(g.n_tokens for g in got[:i]) for i in range(len(got))]
