"""Language prediction on held-out texts, on sentences that are made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from panier.llm.languages import text_language, train_on_documents

WORDS = {
    "en": "the house with which they thought of their weather should have been there before nothing through".split(),
    "de": "das Haus mit welchem sie über ihr Wetter dachten sollte schon vorher dort gewesen sein nichts durch für".split(),
    "fr": "la maison avec laquelle ils pensaient à leur météo aurait dû être là auparavant rien n'était où".split(),
    "es": "la casa con la que pensaban en su tiempo debería haber estado allí antes nada mañana según niño".split(),
    "fi": "talo jonka kanssa he ajattelivat säätään olisi pitänyt olla siellä ennen mitään läpi yöllä".split(),
}


def _texts(rng, n, words):
    return [(lang, " ".join(rng.choice(own) for _ in range(words))) for _ in range(n) for lang in WORDS for own in [WORDS[lang]]]


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(4)
    schema = "doc_id long, text string, lang string, language int"
    odd = [("en", None), ("en", ""), (None, "la maison"), ("de", "12 !?")]
    known = spark.createDataFrame([(i, t, lang, 0) for i, (lang, t) in enumerate([*_texts(rng, 40, 30), *odd])], schema)
    model = train_on_documents(known)
    assert sorted(map(sorted, model.families)) == [["de", "en"], ["es", "fr"], ["fi"]] and model.weights.shape[1] == 5
    new = _texts(rng, 30, 12)
    asked = [*new, ("und", None), ("und", ""), ("und", "12 €?\n"), ("en", f"{new[0][1]} " * 20_000)]
    table = spark.createDataFrame([(i, t, lang, 0) for i, (lang, t) in enumerate(asked)], schema)
    got = table.select("lang", text_language(F.col("text"), model).alias("found")).collect()
    assert all(r.found.language == r.lang and 0 <= r.found.score <= 1 for r in got)
    foreign = spark.createDataFrame([(1, "Дом", "ru", 0)], schema).select(text_language(F.col("text"), model).alias("found"))
    assert foreign.first().found.language in WORDS


def test_one_or_no_known_language(spark):
    rows = spark.createDataFrame([(1, "the house", "en"), (1, "the house", "en")], "doc_id long, text string, lang string")
    for known, language in ((rows, "en"), (rows.limit(0), "und")):
        model = train_on_documents(known)
        assert {r[0].language for r in rows.select(text_language(F.col("text"), model)).collect()} == {language}
