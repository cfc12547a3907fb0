"""A small convolutional text classifier for toxic documents, trained with numpy.

Each word gets a vector: the sum of hashed embeddings of the word itself and of
its first letters, so that inflected forms share most of it.  Filters of several
widths slide over the text, each keeps its largest response, and a logistic
layer weighs them.  The embeddings start from how much oftener a hashed feature
occurs in toxic than in other documents; training then adjusts everything.
The decision threshold is calibrated for each language, which is guessed from
the letters of the text itself, and becomes a score of one half.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from itertools import tee

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.llm.texts import WORD, Numbering, ascii_lower, map_texts, numbered, word_hashes
from spinlog.session import materialize

#: Letters that tell languages of the Latin script apart, and further scripts.
LANGUAGE_LETTERS = {"de": "äöüß", "fr": "éèêçàùœ", "es": "ñóíáú¿¡", "cyrillic": "аеионт", "greek": "αεηιοτ", "kana": "のにはをたが"}
OTHER = "plain"
LANGUAGES = [OTHER, *LANGUAGE_LETTERS]
#: Beginnings of a word that have embeddings of their own, in letters.
PREFIXES = (4, 5)
#: Texts of each label that a language needs for a threshold of its own.
FEWEST = 30
_EDGE = ".,;:!?\"'()[]{}*#$%&<>|-_"


def language(text: str) -> int:
    """The number in LANGUAGES of the language whose letters are most frequent in a text."""
    lowered = text.lower()
    counts = [sum(map(lowered.count, letters)) for letters in LANGUAGE_LETTERS.values()]
    best = int(np.argmax(counts))
    return best + 1 if counts[best] * 200 > len(lowered) else 0


@dataclass
class Settings:
    """``max_rows`` bounds the labelled rows that training uses, per label."""

    max_rows: int = 5000
    slots: int = 1 << 18
    size: int = 6
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 6
    passes: int = 4
    rate: float = 0.02
    seed: int = 7


@dataclass
class Model:
    settings: Settings
    embeddings: np.ndarray
    filters: list[np.ndarray] = field(default_factory=list)  # by width: (width, size, filters)
    biases: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray | None = None
    bias: float = 0.0
    thresholds: np.ndarray | None = None  # by language
    learned: tuple[int | None, int | None] | None = None  # the last hash of each label in the sample

    def features(self, words: list[str]) -> np.ndarray:
        """Slots of the embeddings of each word: the word and its beginnings."""
        bare = [ascii_lower(w).strip(_EDGE) for w in words]
        parts = [word_hashes(bare)] + [word_hashes([f"{n}^{w[:n]}" for w in bare]) for n in PREFIXES]
        return (np.stack(parts, axis=1) % np.uint64(self.settings.slots)).astype(np.int64)

    def respond(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of every filter over one text's word vectors, and where it is."""
        top, places = [], []
        for kernel, bias in zip(self.filters, self.biases):
            width = len(kernel)
            padded = vectors if len(vectors) >= width else np.vstack([vectors, np.zeros((width - len(vectors), vectors.shape[1]))])
            n = len(padded) - width + 1
            out = sum(padded[k : k + n] @ kernel[k] for k in range(width))
            place = out.argmax(axis=0)
            top.append(np.maximum(out[place, np.arange(out.shape[1])] + bias, 0))
            places.append(place)
        return np.concatenate(top), places

    def logits(self, texts: list[str]) -> np.ndarray:
        """Scores before calibration; each distinct word's vector is made once."""
        words, ends, distinct = numbered(texts)
        size = self.settings.size
        vectors = self.embeddings[self.features(distinct)].sum(axis=1) if distinct else np.zeros((0, size), np.float32)
        # What each distinct word adds to each filter at each of its places.
        adds = [[vectors @ kernel[k] for k in range(len(kernel))] for kernel in self.filters]
        top = np.zeros((len(texts), len(self.weights)))
        start = 0
        for i, end in enumerate(ends):
            own, at = words[start:end], 0
            for parts, bias in zip(adds, self.biases):
                f = len(bias)
                if len(own) >= len(parts):
                    n = len(own) - len(parts) + 1
                    out = parts[0][own[:n]]
                    for k in range(1, len(parts)):
                        out = out + parts[k][own[k : k + n]]
                    top[i, at : at + f] = np.maximum(out.max(axis=0) + bias, 0)
                elif len(own):
                    top[i, at : at + f] = np.maximum(sum(parts[k][w] for k, w in enumerate(own)) + bias, 0)
                else:
                    top[i, at : at + f] = np.maximum(bias, 0)
                at += f
            start = end
        return top @ self.weights + self.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        """Between 0 and 1; one half is the threshold of the text's language."""
        shift = self.thresholds[[language(t) for t in texts]] if texts else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.logits(texts) - shift, -30, 30)))


def best_threshold(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """The middle between neighbouring scores where most labels are right; ``default`` with few examples of a label.

    ``clean`` and ``toxic`` are the numbers of texts with each score.
    """
    if toxic.sum() < FEWEST or clean.sum() < FEWEST:
        return default
    order = np.argsort(logits)
    x, good, bad = logits[order], clean[order], toxic[order]
    right = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(bad[::-1])[::-1], [0]])
    edges = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
    best = np.flatnonzero(right == right.max())
    return float(edges[best[len(best) // 2]])


def thresholds(spoken: np.ndarray, logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The threshold of each language; that of all texts for languages with few examples."""
    overall = best_threshold(logits, clean, toxic, 0.0)
    return np.array([best_threshold(logits[own], clean[own], toxic[own], overall) for own in (spoken == k for k in range(len(LANGUAGES)))])


def train(texts: Iterable[str], labels: Iterable[int], settings: Settings = Settings()) -> Model:
    """Fit the network on labelled texts by stochastic gradient descent with adaptive steps.

    The texts may be read from an iterator; each is kept as the numbers of its words.
    """
    s, rng = settings, np.random.default_rng(settings.seed)
    model = Model(s, np.zeros((s.slots, s.size), np.float32))
    vocabulary, docs, spoken, y = Numbering(), [], [], []
    for text, label in zip(texts, labels):
        words = WORD.findall(text)
        docs.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
        spoken.append(language(text))
        y.append(label)
    y = np.array(y, float)
    features = model.features(list(vocabulary)) if vocabulary else np.zeros((0, 1 + len(PREFIXES)), np.int64)
    del vocabulary

    # Embeddings start from the log-odds of each slot occurring in a toxic document, shrunk for rare slots.
    seen = np.zeros((2, s.slots))
    for doc, label in zip(docs, y):
        seen[int(label), np.unique(features[doc])] += 1
    totals = np.array([[max(1, (1 - y).sum())], [max(1, y.sum())]])
    odds = np.log((seen[1] + 0.3) / (totals[1] + 0.6)) - np.log((seen[0] + 0.3) / (totals[0] + 0.6))
    odds *= 1 - np.exp(-seen.sum(axis=0) / 3)
    odds[seen.sum(axis=0) == 0] = 0
    model.embeddings[:, 0] = np.clip(odds, -2, 6) / 3
    model.embeddings[:, 1:] = rng.normal(0, 0.03, (s.slots, s.size - 1))
    for width in s.widths:
        kernel = rng.normal(0, 0.1, (width, s.size, s.filters))
        kernel[:, 0] += 1 / width
        model.filters.append(kernel.astype(np.float32))
        model.biases.append(np.zeros(s.filters))
    model.weights = np.full(s.filters * len(s.widths), 2 / (s.filters * len(s.widths)))
    model.bias = -2.0
    model.thresholds = np.zeros(len(LANGUAGES))
    if not len(docs) or y.min() == y.max():
        model.bias = 0.0 if not len(docs) else (4.0 if y.max() else -4.0)
        model.weights[:] = 0
        return model

    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    step = {}

    def move(name, value, slope, rate=s.rate):
        step[name] = 0.95 * step.get(name, 0) + 0.05 * slope**2
        value -= (rate * slope / (np.sqrt(step[name]) + 1e-4)).astype(value.dtype)

    size, batch = s.filters, 32
    bias = np.array([model.bias])
    for epoch in range(s.passes):
        rate = s.rate / (1 + epoch)
        for rows in np.array_split(rng.permutation(len(docs)), max(1, len(docs) // batch)):
            slope_w, slope_b = np.zeros_like(model.weights), 0.0
            slope_k = [np.zeros(k.shape) for k in model.filters]
            slope_c = [np.zeros(len(b)) for b in model.biases]
            for i in rows:
                doc = docs[i] if len(docs[i]) else np.empty(0, np.int64)
                vectors = model.embeddings[features[doc]].sum(axis=1)
                top, places = model.respond(vectors)
                error = balance[i] * (1 / (1 + np.exp(-np.clip(top @ model.weights + bias[0], -30, 30))) - y[i]) / len(rows)
                slope_w += error * top
                slope_b += error
                for g, place in enumerate(places):
                    part = slice(g * size, (g + 1) * size)
                    back = error * model.weights[part] * (top[part] > 0)
                    slope_c[g] += back
                    for k in range(s.widths[g]):
                        at = place + k
                        some = at < len(doc)
                        slope_k[g][k][:, some] += vectors[at[some]].T * back[some]
                        if some.any():
                            pull = back[some, None] * model.filters[g][k][:, some].T
                            np.subtract.at(model.embeddings, features[doc[at[some]]].ravel(),
                                           np.repeat(10 * rate * pull, features.shape[1], axis=0).astype(np.float32))
            move("w", model.weights, slope_w, rate)
            move("b", bias, np.array([slope_b]), rate)
            for g in range(len(s.widths)):
                move(f"k{g}", model.filters[g], slope_k[g], rate)
                move(f"c{g}", model.biases[g], slope_c[g], rate)
    model.bias = float(bias[0])
    logits = np.array([model.respond(model.embeddings[features[doc]].sum(axis=1))[0] @ model.weights + model.bias for doc in docs])
    model.thresholds = thresholds(np.array(spoken), logits, 1 - y, y)
    return model


def sample(labels: DataFrame, id_col: str, label_col: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` ids of each label (``id``, ``label``, ``order``), those with the least hashes."""
    rows = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), _order(F.col(id_col)).alias("order"))
    first, second = (rows.where(F.col("label") == label).orderBy("order").limit(max_rows) for label in (0, 1))
    return first.union(second)


def _order(id_: Column) -> Column:
    return F.xxhash64(id_.cast("string"))


def fit(docs: DataFrame, labels: DataFrame | None = None, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
        settings: Settings = Settings()) -> Model:
    """Train on a bounded sample of labelled texts: up to ``settings.max_rows`` whole texts of each label.

    ``labels`` has the ids and labels; without it they are read from ``docs``.
    The sample is chosen from them alone, so no other text leaves its place.
    """
    chosen = materialize(sample(docs if labels is None else labels, id_col, label_col, settings.max_rows))
    # The sample's bound makes it safe to broadcast.
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(chosen), "id")
            .dropDuplicates(["id", "label"]).select("text", "label", "order").orderBy("order", "label"))
    texts, labels = tee(rows.toLocalIterator())
    model = train((r.text for r in texts), (r.label for r in labels), settings)
    last = dict(chosen.groupBy("label").agg(F.max("order")).collect())
    return replace(model, learned=(last.get(0), last.get(1)))


def calibrate(model: Model, measured: DataFrame) -> Model:
    """Set each language's threshold by all labelled texts of ``measured`` (``id``, ``logit``, ``language``, ``label``).

    Texts that the model learned from count only where too few others have the language.
    """
    last = [F.lit(n) for n in (model.learned or (None, None))]
    learned = F.coalesce(_order(F.col("id")) <= F.when(F.col("label") == 0, last[0]).otherwise(last[1]), F.lit(False))
    # Scores are counted in steps of a thousandth.
    step = F.round(F.greatest(F.least("logit", F.lit(30)), F.lit(-30)) * 1000).cast("int")
    counts = measured.groupBy("language", step.alias("step"), learned.alias("learned")).agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")).toArrow()
    spoken, steps, known, clean, toxic = (counts[c].to_numpy() for c in ("language", "step", "learned", "clean", "toxic"))
    # Without both labels there is nothing to tell apart, and the model's own thresholds stay.
    if not (clean.sum() and toxic.sum()):
        return model
    new = ~known.astype(bool)

    def threshold(own: np.ndarray, default: float) -> float:
        unseen = own & new
        used = unseen if min(clean[unseen].sum(), toxic[unseen].sum()) >= FEWEST else own
        return best_threshold(steps[used] / 1000, clean[used], toxic[used], default)

    overall = threshold(np.ones(len(steps), bool), 0.0)
    return replace(model, thresholds=np.array([threshold(spoken == k, overall) for k in range(len(LANGUAGES))]))


def score(docs: DataFrame, model: Model, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", label_id: str = "doc_id") -> DataFrame:
    """Score every whole text between 0 and 1.

    With ``labels`` (``label_id`` and ``label_col``) the thresholds are set by the
    documents that have one.  Null and empty texts get the score of a text without
    any response.  Repeated rows get equal scores; other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    extra = {} if labels is None else {"label_id": F.col(label_id)}

    def make():
        def work(ids, texts, more=None):
            return {"id": ids, "logit": sent.value.logits(texts), "language": [language(t) for t in texts], **(more or {})}

        return work

    kind = lambda c: docs.schema[c].dataType.simpleString()
    schema = f"id {kind(id_col)}, logit double, language int" + (f", label_id {kind(label_id)}" if extra else "")
    measured = map_texts(docs, id_col, text_col, schema, make, extra)
    if labels is not None:
        # Texts are read once; labels then meet the small scores.
        measured = materialize(measured)
        known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(label_id).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
        model = calibrate(model, measured.select(F.col("label_id").alias("id"), "logit", "language").join(known, "id"))
    shift = F.element_at(F.array(*(F.lit(float(t)) for t in model.thresholds)), F.col("language") + 1)
    chance = 1 / (1 + F.exp(-F.greatest(F.least(F.col("logit") - shift, F.lit(30)), F.lit(-30))))
    return measured.select(F.col("id").alias(id_col), chance.alias("score"))
