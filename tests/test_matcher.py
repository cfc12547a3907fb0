"""The learned track matcher: held-out accuracy and a small built case."""

from spinlog.operators import matcher as M
from spinlog.plans import publish
from spinlog.sources.tables import TableFolder


def test_held_out_accuracy(spark, sf_dir):
    row = publish.learned_matcher_accuracy(spark, sf_dir).first()
    assert row["names"] >= 10
    assert row["accuracy"] >= 0.85


def test_transliteration_table():
    assert len(M.ACCENTED) == len(M.UNACCENTED)
    table = dict(zip(M.ACCENTED, M.UNACCENTED))
    assert table["é"] == "e" and table["Ø"] == "O" and table["ł"] == "l"
    assert set(M.UNACCENTED) <= set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


def test_picks_within_artist_and_rejects_strangers(spark):
    # Invented names and ids, made up for this test.
    catalog = spark.createDataFrame(
        [("id_glass", "Mira", "Glass Harbor", 50), ("id_glass_remix", "Mira", "Glass Harbor - Remix", 70),
         ("id_other", "Mira", "Neon Night", 40), ("id_broken", "Dano", "Orbit Broken", 30),
         ("id_stranger", "Otto", "Orbit Broken", 90)],
        "song_id string, artist string, title string, popularity long")
    cache = spark.createDataFrame(
        [("id_glass", "Mira", "Glass Harbor"), ("id_other", "Mira", "Neon Night"),
         ("id_broken", "Dano", "Orbit Broken")],
        "song_id string, artist_key string, song_key string")
    train = M.training_pairs(cache, catalog)
    model = M.fit_scorer(train)
    played = spark.createDataFrame(
        [("Dano", "Orbt Brkn", "Dano", "Orbït Brøkén"), ("Zed", "Nowhere", "Zed", "Nowhere")],
        "artist_key string, song_key string, artist string, song string")
    scored = M.score(model, M.with_features(M.candidates(played, catalog)))
    picks = {(r.artist_key, r.song_key): r for r in
             M.best_pick(played.select("artist_key", "song_key"), scored, 0.0).collect()}
    assert picks[("Dano", "Orbt Brkn")].best_candidate == "id_broken"
    assert picks[("Zed", "Nowhere")].n_candidates == 0
    assert picks[("Zed", "Nowhere")].song_id is None


def test_names_are_found_in_other_spellings_and_scripts(spark, small_dir):
    t = TableFolder(spark, small_dir)
    model = M.fit_scorer(M.training_pairs(t.track_cache, t.track_catalog))
    # Made-up tracks and played names; the last four played names are other songs.
    tracks = [("k", "Кино", "Группа крови"), ("s", "椎名林檎", "丸の内サディスティック"), ("l", "Abra", "Last River"), ("m", "Abra", "Lost Rivers"), ("g", "Zoë", "Glow - Remix"), ("i", "Zoë", "(Intro)")]
    played = {("КИНО", "Группа крови (Live)"): "k", ("椎名林檎", "丸の内サディスティック"): "s", ("abra", "Last Rivver"): "l", ("Zoe", "Glow!"): "g", ("zoë ", "(intro)"): "i",
              ("椎名林檎", "Группа крови"): None, ("Abra", "Lost River"): None, (None, "Glow"): None, ("Zoë", " "): None}
    catalog = spark.createDataFrame([(*r, 5) for r in tracks], "song_id string, artist string, title string, popularity long")
    names = spark.createDataFrame(list(played), "artist string, song string")
    assert {(r.artist, r.song): r.song_id for r in M.pick_tracks(model, names, catalog).collect()} == {k: v for k, v in played.items() if v}


def test_picks_fill_playlists_but_not_the_cache(spark, sf_dir, tmp_path):
    rows = publish.matcher_picks_applied(spark, sf_dir, out=str(tmp_path)).collect()
    learned = {r.song_id for r in rows if r.source == "learned"}
    targets = publish.PublishTargets(spark, str(tmp_path))
    placed = [r for r in rows if r.position is not None]
    lists = {r.playlist_id: r.track_ids for r in targets.contents.read().collect()}
    assert learned and len(placed) == sum(map(len, lists.values())) and all((r.song_id is None) == (r.source is None) for r in rows)
    names = {(r.song_id, r.song_key) for r in targets.cache.read().collect()} - {(r.song_id, r.song_key) for r in TableFolder(spark, sf_dir).track_cache.collect()}
    assert not learned & {i for i, _ in names} - {r.song_id for r in rows if r.source == "search"}
