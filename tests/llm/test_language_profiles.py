"""Language profiles against vectors built letter by letter, and held-out accuracy on made-up languages."""

import random

import numpy as np

from invoicelens.llm import language_profiles as profiles

SYLLABLES = {"north": ["ka", "tor", "ünd", "sk", "ra", "en"], "south": ["lo", "mia", "que", "ña", "ra", "en"],
             "east": ["пра", "во", "на", "сть", "ка"]}


def text_in(language, rng, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def vector(text, letters):
    """The bundle of a text's bound runs, one run at a time."""
    total = np.zeros(letters.shape[1])
    padded = [0, *profiles.letter_classes()[[ord(c) for c in text]], 0]
    for a, b, c in zip(padded, padded[1:], padded[2:]):
        if b:
            total += np.roll(letters[a], 2) * np.roll(letters[b], 1) * letters[c]
    return total


def test_equals_cosines_of_built_vectors():
    rng = random.Random(2)
    made = {name: text_in(name, rng, 60) for name in SYLLABLES}
    counts = {}
    for name, text in made.items():
        (owners, held), = profiles.pieces([text.encode()])
        counts[name] = np.bincount(profiles.letter_runs(owners, held)[0], minlength=profiles.RUNS)
    model = profiles.profiles_from(counts, dimensions=512)
    letters = np.random.default_rng(7).choice(np.float32([-1, 1]), (profiles.CLASSES, 512))
    unit = lambda v: v / np.linalg.norm(v)
    prototypes = np.array([unit(vector(made[name], letters)) for name in model.languages])
    prototypes = np.array([unit(p) for p in prototypes - prototypes.mean(axis=0)])
    texts = ["Kator, ra ünd", "x", "", "ПРАВО на 12 que"]
    got, runs = model.similarities([t.encode() for t in texts])
    want = np.array([prototypes @ vector(t, letters) for t in texts]) / 512 ** 0.5
    assert np.allclose(got, want, atol=1e-3) and runs.tolist() == [10, 1, 0, 10]


def test_long_texts_are_read_whole(monkeypatch):
    text = text_in("north", random.Random(1), 500).encode()
    whole = np.bincount(profiles.letter_runs([0], [text])[0])
    monkeypatch.setattr(profiles, "PIECE", 100)
    parts = [profiles.letter_runs(*group)[0] for group in profiles.pieces([text])]
    assert len(parts) > 10 and np.array_equal(np.bincount(np.concatenate(parts)), whole)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, text_in(name, rng, rng.randint(5, 40)), name) for i in range(100) for name in SYLLABLES]
    odd = [(-1, None, "north"), (-2, "12 ?!", "south"), (-3, text_in("east", rng, 20_000), None), (-4, "", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "doc_id long, text string, lang string, score double")
    model = profiles.fit_language_profiles(docs.where("doc_id < 50"))
    found = profiles.identify_languages(docs.drop("lang"), model)
    assert found.columns == ["doc_id", "text", "lang_pred", "score"]
    got = found.select("doc_id", "text", "lang_pred", "score").collect()
    named = {text: name for i, text, name in rows if i >= 50}
    right = [r.lang_pred == named[r.text] for r in got if r.text in named]
    assert sum(right) / len(right) > 0.97 and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id < 0} == {-1: "und", -2: "und", -3: "east", -4: "und"}


def test_nothing_learnt(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = profiles.fit_language_profiles(spark.createDataFrame([], "text string, lang string"))
    assert [tuple(r) for r in profiles.identify_languages(docs, model).collect()] == [(1, "some text", "und", 0.0)]
    assert profiles.identify_languages(docs.limit(0), model).count() == 0
