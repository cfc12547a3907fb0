"""Byte-level BPE encoding that guesses first and merges only where the guess fails.

A longest-match walk proposes tokens for each distinct word.  The proposal is
the true encoding exactly when no two neighbouring tokens would have been joined
across their border earlier than the merges that built them.  That test runs on
arrays of token pairs.  Words with a failing pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame

from spinlog.llm.texts import map_texts

# How byte-level vocabularies split a text before merging, for texts of Latin letters and common punctuation.  Texts
# with other characters are split by the tokenizers library, whose Unicode version decides their classes.
_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN = re.compile(r"[\x00-ɏ‐-‧€]*+")
SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
                   rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

NONE = 1 << 40
NEVER = np.int64(NONE)
#: Words of up to so many bytes are merged together in arrays.
SHORT = 40
#: Distinct words remembered by a Python worker; beyond it the memory starts anew.
REMEMBERED = 800_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level BPE vocabulary in the tokenizers library's JSON form."""

    def __init__(self, content: str):
        self.content = content
        data = json.loads(content)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(t): i for t, i in data["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        size = max(self.ids.values()) + 1
        self.rank_of: dict[tuple[int, int], int] = {}
        self.joined: list[int] = []
        left, right, made = np.full(size, -1), np.full(size, -1), np.full(size, -1, np.int64)
        for rank, merge in enumerate(data["model"]["merges"]):
            a, b = (self.ids[as_bytes(x)] for x in (merge if isinstance(merge, list) else merge.split(" ")))
            joined = self.ids[self.bytes_of[a] + self.bytes_of[b]]
            self.rank_of[a, b] = rank
            self.joined.append(joined)
            if made[joined] < 0:
                left[joined], right[joined], made[joined] = a, b, rank
        self.left, self.right, self.made, self.size = left, right, made, size
        keys = np.fromiter((a * size + b for a, b in self.rank_of), np.int64, len(self.rank_of))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.key_ranks = np.append(np.fromiter(self.rank_of.values(), np.int64, len(keys))[order], NEVER)
        self.letter_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self.joined_ids = np.array(self.joined, np.int64)
        # A token that its own merges can't produce is never proposed.
        tokens = np.flatnonzero(made >= 0)
        whole = np.ones(size, bool)
        whole[tokens] = self.first_join(left[tokens], right[tokens], made[tokens]) >= NEVER
        for t in tokens[np.argsort(made[tokens])]:
            whole[t] &= whole[left[t]] and whole[right[t]]
        self.proposed = {t: i for t, i in self.ids.items() if whole[i]}
        self.longest: dict[bytes, int] = {}  # by a token's first two bytes
        for t in self.proposed:
            self.longest[t[:2]] = max(self.longest.get(t[:2], 1), len(t))

    def first_join(self, a: np.ndarray, b: np.ndarray, below: np.ndarray | None = None) -> np.ndarray:
        """The rank of a merge that joins two neighbours across their border, or ``NEVER``.

        While ``a`` is built, its last part grows through the pieces on its
        right edge; likewise the first part of ``b`` on its left edge.  Each
        piece exists until the merge that uses it.  Two edge pieces are joined
        if their own merge comes before both of these; at equal rank the merge
        further left wins.  ``below`` limits the search to merges of lower rank.
        """
        found = np.full(len(a), NEVER)
        limit = np.full(len(a), NEVER) if below is None else below
        at = np.arange(len(a))
        u, u_until = a.copy(), np.full(len(a), NEVER)
        while len(at):
            rows, v, v_until = np.arange(len(at)), b[at], np.full(len(at), NEVER)
            while len(rows):
                rank = self.ranks_of(u[rows], v)
                joined = (rank < u_until[rows]) & (rank <= v_until) & (rank < limit[at[rows]])
                found[at[rows[joined]]] = rank[joined]
                go = (self.made[v] >= 0) & ~joined
                rows, v, v_until = rows[go], self.left[v[go]], self.made[v[go]]
            go = (self.made[u] >= 0) & (found[at] >= NEVER)
            at, u, u_until = at[go], self.right[u[go]], self.made[u[go]]
        return found

    def propose(self, word: bytes) -> list[int] | None:
        """Longest-match tokens from left to right."""
        tokens, start, n, known, longest = [], 0, len(word), self.proposed, self.longest
        while start < n:
            end = min(n, start + longest.get(word[start : start + 2], 1))
            while (token := known.get(word[start:end])) is None:
                end -= 1
            tokens.append(token)
            start = end
        return tokens

    def merge(self, word: bytes) -> list[int]:
        """The encoding by definition: always join the pair of lowest rank, leftmost first."""
        tokens = [self.ids[word[i : i + 1]] for i in range(len(word))]
        rank_of = self.rank_of
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue = [(rank_of[p], i, p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in rank_of]
        heapq.heapify(queue)
        while queue:
            rank, i, pair = heapq.heappop(queue)
            j = after[i] if tokens[i] >= 0 else len(tokens)
            if j >= len(tokens) or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j] = self.joined[rank], -1
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(tokens) and (p := (tokens[k], tokens[after[k]])) in rank_of:
                    heapq.heappush(queue, (rank_of[p], k, p))
        return [t for t in tokens if t >= 0]

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """``merge`` for many short words at once: each pass joins one pair in every word."""
        n, width = len(words), max(map(len, words)) + 1
        letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        lengths = np.fromiter(map(len, words), np.int64, n)
        tokens = self.letter_ids[letters].ravel()
        place = np.arange(width)
        after = np.tile(place + 1, (n, 1)).ravel()
        before = np.tile(place - 1, (n, 1)).ravel()
        ranks = self.ranks_of(tokens, np.roll(tokens, -1)).reshape(n, width)
        ranks[place >= lengths[:, None] - 1] = NEVER
        flat, row = ranks.ravel(), np.arange(n)
        live = (place < lengths[:, None]).ravel()
        while len(row):
            i = ranks[row].argmin(axis=1) + row * width
            best = flat[i]
            go = best < NEVER
            row, i, best = row[go], i[go], best[go]
            start, end = row * width, lengths[row]
            j = start + after[i]
            tokens[i], live[j], flat[j] = self.joined_ids[best], False, NEVER
            after[i] = after[j]
            k, last = start + after[i], after[i] >= end
            before[k] = i - start
            flat[i] = np.where(last, NEVER, self.ranks_of(tokens[i], tokens[k]))
            first = before[i] < 0
            h = np.where(first, i, start + before[i])
            flat[h] = np.where(first, flat[h], self.ranks_of(tokens[h], tokens[i]))
        kept, ends = tokens[live].tolist(), np.cumsum(live.reshape(n, width).sum(axis=1)).tolist()
        return [kept[a:b] for a, b in zip([0, *ends], ends)]

    def ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        spot = np.searchsorted(self.keys, keys)
        return np.where(self.keys[spot] == keys, self.key_ranks[spot], NEVER)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode distinct words: propose, test all neighbouring pairs at once, merge the words that fail."""
        raw = [w.encode() for w in words]
        out = [self.propose(w) for w in raw]
        lengths = np.fromiter(map(len, out), np.int64, len(out))
        flat = np.fromiter((t for tokens in out for t in tokens), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(out)), lengths)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        bad = self.first_join(pairs // self.size, pairs % self.size) < NEVER
        failed = np.unique(owner[inner[bad[which]]]).tolist()
        short = [i for i in failed if len(raw[i]) <= SHORT]
        for start in range(0, len(short), 20_000):
            part = short[start : start + 20_000]
            for i, tokens in zip(part, self.merge_all([raw[i] for i in part])):
                out[i] = tokens
        for i in failed:
            if len(raw[i]) > SHORT:
                out[i] = self.merge(raw[i])
        return out


class Encoder:
    """Encodes and decodes whole texts, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        from tokenizers import Tokenizer

        self.vocabulary = vocabulary
        self.library = Tokenizer.from_str(vocabulary.content)
        self.known: dict[str, tuple[str, bytes]] = {}

    def split(self, text: str) -> list[str]:
        if LATIN.fullmatch(text):
            return SPLIT.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def words(self, text: str) -> list[str]:
        special = self.vocabulary.special
        if not any(s in text for s in special):
            return self.split(text)
        out = []
        for part in self.vocabulary.special_split.split(text):
            out += [part] if part in special else self.split(part)
        return out

    def encode(self, texts: list[str]) -> list[tuple[str, bytes]]:
        """For each text its ids, as decimals joined by commas, and the bytes that they decode to."""
        split = [self.words(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        known, v = self.known, self.vocabulary
        new = list(set().union(*split) - known.keys())
        plain = [w for w in new if w not in v.special]
        for word, ids in [*zip(plain, v.encode_words(plain)), *((w, [v.special[w]]) for w in new if w in v.special)]:
            known[word] = ",".join(map(str, ids)), b"".join([v.bytes_of[i] for i in ids])
        out = []
        for words in split:
            ids, decoded = zip(*map(known.__getitem__, words)) if words else ((), ())
            out.append((",".join(ids), b"".join(decoded)))
        return out


_encoders: dict[str, Encoder] = {}


def encoder(content: str) -> Encoder:
    """The worker's encoder for a vocabulary, made once per Python process."""
    key = sha256(content.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = Encoder(Vocabulary(content))
    return _encoders[key]


COLUMNS = {"n_tokens": "long", "ids": "array<int>", "ids_sha256": "string", "decoded": "string", "decoded_sha256": "string"}


def encode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
           columns: tuple[str, ...] = ("n_tokens", "ids")) -> DataFrame:
    """Encode every text and decode it again; returns the id and the chosen columns.

    ``ids`` are the token ids and ``decoded`` the text that they give back; the
    two digests are SHA-256 of the comma-joined ids and of the decoded text.
    A null or empty text has no tokens.  Repeated rows give repeated results,
    and other columns are not read.  The vocabulary file is read by the driver
    alone and travels with the job (a few MB).
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        coder = encoder(content.value)

        def work(ids, texts):
            coded = coder.encode(texts)
            out = {id_col: ids}
            if "n_tokens" in columns:
                out["n_tokens"] = [c.count(",") + 1 if c else 0 for c, _ in coded]
            if "ids" in columns:
                out["ids"] = [np.array(c.split(","), np.int32) if c else np.empty(0, np.int32) for c, _ in coded]
            if "ids_sha256" in columns:
                out["ids_sha256"] = [sha256(c.encode()).hexdigest() for c, _ in coded]
            if "decoded" in columns:
                out["decoded"] = [d.decode(errors="replace") for _, d in coded]
            if "decoded_sha256" in columns:
                out["decoded_sha256"] = [sha256(d.decode(errors="replace").encode()).hexdigest() for _, d in coded]
            return out

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join(f"`{n}` {t}" for n, t in [(id_col, kind), *((c, COLUMNS[c]) for c in columns)])
    return map_texts(docs, id_col, text_col, schema, make)
