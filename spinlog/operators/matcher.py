"""A learned scorer that picks catalogue tracks for names the prefix rule misses.

Training pairs come from the name cache: a cached (artist_key, song_key) whose
song_id is in the catalogue is a known answer.  Candidates for a name are the
catalogue tracks of the same artist (compared stripped and lower-cased) that
share at least one title word with it; they are found by an equi-join on
(artist, word), so no name is compared with tracks it shares nothing with.
Each (name, candidate) pair gets features from built-in column functions, and
a logistic regression (Spark ML, trained distributed) learns which candidate
is the cached answer.  A name's pick is its best-scoring candidate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.functions.text import artist_key, match_form, name_form, title_key
from spinlog.session import materialize

NAME = ["artist_key", "song_key"]


def _latin_letters() -> tuple[str, str]:
    """Accented Latin letters (U+00C0 to U+024F) and the ASCII letter each decomposes to."""
    import unicodedata
    src, dst = [], []
    for cp in range(0xC0, 0x250):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    # Letters with a stroke have no decomposition; map them to their base letter.
    src.extend("ØøĐđŁłĦħŦŧı")
    dst.extend("OoDdLlHhTti")
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _latin_letters()


def transliterate(c: Column) -> Column:
    """Replace accented Latin letters by their base letter ('Ørbît' keeps 'rbit', 'Café' -> 'Cafe')."""
    return F.translate(c, ACCENTED, UNACCENTED)


FEATURES = ["edit_similarity", "word_jaccard", "exact_title", "name_is_prefix",
            "candidate_is_prefix", "same_artist_case", "length_ratio", "popularity_share"]


def _words(c: Column) -> Column:
    return F.array_distinct(F.filter(F.split(c, r"[^a-z0-9]+"), lambda w: F.length(w) > 0))


def catalog_forms(catalog: DataFrame, transliterated: bool = False) -> DataFrame:
    """Catalogue tracks with their cleaned, compared forms and title words.

    Cached names were stored with non-ASCII letters deleted, so training
    compares catalogue names cleaned the same way; played names are compared
    transliterated on both sides.
    """
    prep = transliterate if transliterated else (lambda c: c)
    return catalog.select(
        "song_id", "popularity",
        artist_key(F.col("artist")).alias("c_artist_key"),
        match_form(artist_key(prep(F.col("artist")))).alias("m_artist"),
        match_form(title_key(prep(F.col("title")))).alias("c_title")
    ).withColumn("c_words", _words(F.col("c_title")))


def name_forms(names: DataFrame) -> DataFrame:
    """Names (artist_key, song_key) with their compared forms and title words.

    When the names carry the played ``artist`` and ``song``, those are
    transliterated and cleaned for comparison, so accented names are not
    reduced to the letters that survive ASCII deletion.
    """
    if "artist" in names.columns and "song" in names.columns:
        a = artist_key(transliterate(F.col("artist")))
        t = title_key(transliterate(F.col("song")))
    else:
        a, t = F.col("artist_key"), F.col("song_key")
    return names.select(*NAME, match_form(a).alias("m_artist"), match_form(t).alias("m_title")) \
        .distinct().withColumn("m_words", _words(F.col("m_title")))


def candidates(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """(name form, track) pairs of one artist sharing a title word, each pair once.

    Names carrying the played artist and song are compared transliterated.
    """
    n = name_forms(names)
    c = catalog_forms(catalog, transliterated="artist" in names.columns)
    form = NAME + ["m_artist", "m_title"]
    n_words = n.select(*form, F.explode("m_words").alias("word"))
    c_words = c.select("song_id", "m_artist", F.explode("c_words").alias("word"))
    pairs = n_words.join(c_words, ["m_artist", "word"]).select(*form, "song_id").distinct()
    return pairs.join(n, form).join(c.drop("m_artist"), "song_id")


def with_features(pairs: DataFrame) -> DataFrame:
    a, b = F.col("m_title"), F.col("c_title")
    longest = F.greatest(F.length(a), F.length(b), F.lit(1))
    union = F.size(F.array_union("m_words", "c_words"))
    return pairs.select(
        "*",
        (F.lit(1.0) - F.levenshtein(a, b) / longest).alias("edit_similarity"),
        F.when(union > 0, F.size(F.array_intersect("m_words", "c_words")) / union)
         .otherwise(0.0).alias("word_jaccard"),
        (a == b).cast("double").alias("exact_title"),
        b.startswith(a).cast("double").alias("name_is_prefix"),
        a.startswith(b).cast("double").alias("candidate_is_prefix"),
        (F.col("artist_key") == F.col("c_artist_key")).cast("double").alias("same_artist_case"),
        (F.least(F.length(a), F.length(b)) / longest).alias("length_ratio"),
        (F.coalesce(F.col("popularity"), F.lit(0)) / 100.0).alias("popularity_share"))


def training_pairs(cache: DataFrame, catalog: DataFrame) -> DataFrame:
    """Candidate pairs of cached names whose answer is in the catalogue, labelled.

    A name cached under several ids keeps all of them as answers.
    """
    known = cache.join(catalog.select("song_id"), "song_id", "left_semi")
    answers = known.groupBy(*NAME).agg(F.collect_set("song_id").alias("answers"))
    pairs = with_features(candidates(answers.select(*NAME), catalog)).join(answers, NAME)
    return pairs.withColumn("label", F.array_contains("answers", F.col("song_id")).cast("double"))


def held_out(df: DataFrame, share: float = 0.2) -> Column:
    """A stable split of names: the same name always falls on the same side."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in NAME]), F.lit(1000))
    return bucket < F.lit(int(share * 1000))


def fit_scorer(train: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label",
                               featuresCol="features")
    return Pipeline(stages=[assembler, model]).fit(train)


def score(model, pairs: DataFrame) -> DataFrame:
    out = model.transform(pairs)
    return out.withColumn("score", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def best_pick(names: DataFrame, scored: DataFrame, min_score: float = 0.5) -> DataFrame:
    """One row per name: its best candidate and score, and the pick when it scores enough.

    Ties go to the smaller song_id.  Names without any candidate keep a row
    with NULL candidate and zero candidates.
    """
    best = F.min_by(F.struct("song_id", "score"), F.struct(-F.col("score"), F.col("song_id")))
    g = scored.groupBy(*NAME).agg(best.alias("b"), F.count(F.lit(1)).alias("n_candidates"))
    out = names.select(*NAME).join(g, NAME, "left")
    picked = F.coalesce(F.col("b.score") >= F.lit(min_score), F.lit(False))
    return out.select(*NAME, F.when(picked, F.col("b.song_id")).alias("song_id"),
                      F.col("b.song_id").alias("best_candidate"), F.col("b.score").alias("score"),
                      F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"),
                      picked.alias("picked"))


def top1_accuracy(scored: DataFrame) -> DataFrame:
    """Share of names whose best-scoring candidate is a known answer."""
    best = F.min_by(F.col("label"), F.struct(-F.col("score"), F.col("song_id")))
    per_name = scored.groupBy(*NAME).agg(best.alias("hit"))
    return per_name.agg(F.count(F.lit(1)).alias("names"), F.avg("hit").alias("accuracy"))


def one_letter_out(c: Column) -> Column:
    """Hashes of a text and of each text that one letter less gives; texts one edit apart share one."""
    cut = F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.xxhash64(F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c)))))
    return F.array_distinct(F.array_append(cut, F.xxhash64(c)))


def same_name_pairs(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of a played name (artist, song) and a track that are the same name in another spelling.

    Names are compared without case, accents, punctuation and version notes, in
    any script.  They may differ by one letter if the played word in question
    occurs nowhere in the catalogue: it is then a misspelling, not another word.
    Both are looked up by equal keys, so no name meets a track unlike it.
    """
    form = lambda artist, title: F.concat_ws("\n", name_form(transliterate(F.col(artist))), name_form(transliterate(F.col(title))))
    played = materialize(names.select("artist", "song", form("artist", "song").alias("name")).where("artist is not null and song is not null and trim(name) <> ''"))
    tracks = materialize(catalog.select("song_id", form("artist", "title").alias("track")))
    keys = tracks.select("song_id", "track", F.explode(one_letter_out(F.col("track"))).alias("key"))
    pairs = played.select("*", F.explode(one_letter_out(F.col("name"))).alias("key")).join(keys, "key").drop("key").distinct()
    pairs = materialize(pairs.where(F.levenshtein("name", "track") <= 1))
    words = lambda c: F.split(c, r"[ \n]")
    known = tracks.select(F.explode(words(F.col("track"))).alias("word")).distinct()
    odd = pairs.where("name <> track").select("artist", "song", "song_id", F.explode_outer(F.array_except(words(F.col("name")), words(F.col("track")))).alias("word"))
    misspelt = odd.join(known, "word", "left_anti").where("word is not null").select("artist", "song", "song_id").distinct()
    return pairs.where("name = track").select("artist", "song", "song_id").unionByName(misspelt)


def pick_tracks(model, names: DataFrame, catalog: DataFrame) -> DataFrame:
    """The track that the scorer prefers among those of the same name, for each played (artist, song) that has any.

    A track whose names are equal but for case and outer white space comes before all others.
    """
    pairs = same_name_pairs(names, catalog)
    a = pairs.withColumn("m_title", match_form(title_key(transliterate(F.col("song"))))).select(
        "artist", "song", "song_id", artist_key(F.col("artist")).alias("artist_key"), title_key(F.col("song")).alias("song_key"), "m_title", _words(F.col("m_title")).alias("m_words"))
    scored = score(model, with_features(a.join(catalog_forms(catalog, transliterated=True), "song_id")))
    given = catalog.select("song_id", match_form(F.col("artist")).alias("t_artist"), match_form(F.col("title")).alias("t_title"))
    exact = (match_form(F.col("artist")) == F.col("t_artist")) & (match_form(F.col("song")) == F.col("t_title"))
    best = F.min_by("song_id", F.struct(~exact, -F.col("score"), F.col("song_id")))
    return scored.join(given, "song_id").groupBy("artist", "song").agg(best.alias("song_id"))
