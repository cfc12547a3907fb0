"""Quality rules from a public vocabulary: texts that it splits unusually are rejected.

A subword vocabulary made for ordinary text needs more tokens for noise.  Three
figures tell how well it fits a text: characters per token, the share of tokens
that are bare bytes, and how evenly the tokens are used (their entropy against
that of equally many different tokens).  Each language, or each script where no
language is given, gets its own band of accepted figures, from the median and
the spread over all its documents.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.llm.texts import map_texts, numbered, window_hashes, word_hashes
from spinlog.session import materialize

SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated when it's found twice in a text.
WINDOW = 8
FIGURES = ("chars_per_token", "byte_share", "token_evenness")

_SPACE = " \t\n\v\f\r"
SCRIPTS = {"Latin": "A-Za-zÀ-ɏ", "Greek": "Ͱ-Ͽ", "Cyrillic": "Ѐ-ԯ", "Hebrew": "֐-׿", "Arabic": "؀-ۿ",
           "Devanagari": "ऀ-ॿ", "Kana": "぀-ヿ", "Han": "一-鿿", "Hangul": "가-힣",
           "Armenian": "\u0531-\u058a", "Bengali": "\u0980-\u09ff", "Gurmukhi": "\u0a00-\u0a7f", "Gujarati": "\u0a80-\u0aff",
           "Tamil": "\u0b80-\u0bff", "Telugu": "\u0c00-\u0c7f", "Kannada": "\u0c80-\u0cff", "Malayalam": "\u0d00-\u0d7f",
           "Sinhala": "\u0d80-\u0dff", "Thai": "\u0e00-\u0e7f", "Lao": "\u0e80-\u0eff", "Tibetan": "\u0f00-\u0fff",
           "Myanmar": "\u1000-\u109f", "Georgian": "\u10a0-\u10ff", "Ethiopic": "\u1200-\u139f", "Khmer": "\u1780-\u17ff"}
_LETTERS = {name: re.compile(f"[{letters}]") for name, letters in SCRIPTS.items()}


@lru_cache(maxsize=1 << 16)
def _letter_script(letter: str) -> str | None:
    return next((name for name, pattern in _LETTERS.items() if pattern.match(letter)), None)


def script(text: str) -> str:
    """The script of most of a text's letters; ``other`` without any known."""
    counts = Counter()
    for letter, n in Counter(text).items():
        counts[_letter_script(letter)] += n
    del counts[None]
    return max(SCRIPTS, key=lambda name: counts[name]) if counts else "other"


def repeated_words(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window found at least twice in it."""
    n, width = len(hashes), WINDOW
    starts = np.concatenate([[0], ends[:-1]])
    if n < width:
        return np.zeros(len(ends), np.int64)
    windows = window_hashes(hashes, width)
    text = np.repeat(np.arange(len(ends)), ends - starts)
    inside = np.flatnonzero(text[: n - width + 1] == text[width - 1 :])
    keys = windows[inside] ^ (text[inside].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    cover = np.zeros(n + 1, np.int64)
    at = inside[twice]
    cover[at] += 1
    np.subtract.at(cover, at + width, 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    return covered[ends] - covered[starts]


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang") -> DataFrame:
    """Word counts and vocabulary figures of every text, with the group whose bands apply."""
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def make():
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model.value)
        is_byte = np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())])

        def work(ids, texts, more):
            words, ends, distinct = numbered(texts)
            starts = np.concatenate([[0], ends[:-1]])
            coded = pieces.encode(distinct, num_threads=1) if distinct else []
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            tokens = np.fromiter((t for c in coded for t in c), np.int32, int(lengths.sum()))
            first = np.cumsum(lengths) - lengths
            byte_tokens = np.add.reduceat(np.append(is_byte[tokens], False), first) * (lengths > 0) if len(first) else first
            chars = np.fromiter(map(len, distinct), np.int64, len(distinct))
            total = lambda per_word: np.diff(np.concatenate([[0], np.cumsum(per_word[words])])[np.concatenate([[0], ends])])
            n_tokens, word_chars = total(lengths), total(chars)
            evenness = np.ones(len(texts))
            for i, (a, b) in enumerate(zip(starts, ends)):
                if n_tokens[i] > 1:
                    own, size = words[a:b], lengths[words[a:b]]
                    at = np.repeat(first[own] - np.cumsum(size) + size, size) + np.arange(n_tokens[i])
                    counts = np.bincount(tokens[at])
                    counts = counts[counts > 1]
                    evenness[i] = 1 - (counts * np.log2(counts)).sum() / (n_tokens[i] * np.log2(n_tokens[i]))
            some = np.maximum(n_tokens, 1)
            return {
                "id": ids, "n_words": ends - starts, "word_chars": word_chars,
                "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
                "n_dup_lines": list(map(repeated_lines, texts)),
                "n_repeat_words": repeated_words(word_hashes(distinct)[words] if distinct else np.empty(0, np.uint64), ends),
                "chars_per_token": word_chars / some, "byte_share": total(byte_tokens) / some, "token_evenness": evenness,
                "band": [lang or script(text) for lang, text in zip(more["lang"], texts)],
            }

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    lang = F.col(lang_col).cast("string") if lang_col in docs.columns else F.lit(None).cast("string")
    return map_texts(docs, id_col, text_col, (
        f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "chars_per_token double, byte_share double, token_evenness double, band string"), make, {"lang": lang})


#: The smallest spread from median to upper quartile that a band assumes, so that
#: a large group of copies can't narrow it.
LEAST_SPREAD = {"chars_per_token": 0.02, "token_evenness": 0.012, "byte_share": 0.02}


def bands(measured: DataFrame) -> DataFrame:
    """Median and spread of the figures by language or script and by length class, over all distinct figures.

    Lengths are classed by powers of two, as longer texts use their tokens less evenly.
    """
    figures = measured.select("band", "length_class", *LEAST_SPREAD).distinct()
    spread = figures.groupBy("band", "length_class").agg(
        *(F.percentile_approx(f, [0.5, 0.75], 1000).alias(f) for f in LEAST_SPREAD))
    return spread.select("band", "length_class", *(
        c for f, least in LEAST_SPREAD.items() for c in (
            F.col(f)[0].alias(f"{f}_median"),
            F.greatest(F.col(f)[1] - F.col(f)[0], F.lit(least)).alias(f"{f}_spread"))))


def quality(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
            min_words: int = 20, max_repeated: int = 30, max_distance: float = 7.0,
            min_uneven: float = 2.0) -> DataFrame:
    """Judge every text by base rules and by the bands of its language and length.

    ``base_failed`` marks texts of fewer than ``min_words`` words, or with more
    than ``max_repeated`` percent of their words in repeated windows.  Others
    are rejected if the share of bare bytes among their tokens lies more than
    ``max_distance`` spreads above the median of their band, or if characters per
    token and token evenness lie together as far below theirs, evenness itself at
    least ``min_uneven``.  Null and empty texts have no words and fail the base
    rules.  Repeated rows are judged alike; other columns are not read.
    """
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    measured = materialize(measure(docs, model_path, id_col, text_col, lang_col)
                           .withColumn("base_failed", base)
                           .withColumn("length_class", F.floor(F.log2(F.greatest("n_words", F.lit(1))))))
    distance = {f: (F.col(f) - F.col(f"{f}_median")) / F.col(f"{f}_spread") for f in LEAST_SPREAD}
    fits = (distance["byte_share"] <= max_distance) & ~(
        (distance["chars_per_token"] + distance["token_evenness"] < -max_distance) & (distance["token_evenness"] < -min_uneven))
    judged = measured.join(bands(measured.where(~F.col("base_failed"))), ["band", "length_class"], "left")
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(fits, F.lit(True))).alias("kept"), *FIGURES, "band")
