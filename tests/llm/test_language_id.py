"""Language codes: accuracy on texts not learned from, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigistar.llm.language_id import LanguageCode, codewords, held_out, identify_languages, learn_languages

# Made up for the test: typical words of six languages.
WORDS = {
    "de": "der die und nicht mit ist auch Straße über schön machen zwischen möchte Entwicklung",
    "en": "the and with that which would through having people should thought weather something",
    "es": "los las que para también está niño señor corazón nosotros siempre ciudad trabajo",
    "fr": "les des est avec être très leçon toujours garçon aujourd'hui beaucoup maison après",
    "pt": "não uma são também você coração então amanhã trabalho muito obrigado cidade",
    "el": "και το της που είναι αυτό για δεν άνθρωπος σήμερα καλημέρα θάλασσα",
}


def _texts(languages, n, seed, length=12):
    rng = np.random.default_rng(seed)
    return [(" ".join(rng.choice(WORDS[lang].split(), length)), lang) for lang in languages for _ in range(n)]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 6, 40])
def test_codewords_differ_in_several_bits(n):
    code = codewords(n)
    assert code.shape[0] == n and set(np.unique(code)) <= {-1, 1}
    apart = [(a != b).sum() for k, a in enumerate(code) for b in code[:k]]
    assert n < 2 or min(apart) >= (1 if n == 2 else 2 if n == 3 else 4)


@pytest.mark.parametrize("languages", [["en", "fr"], list(WORDS)])
def test_unseen_texts_are_identified(spark, languages):
    code = learn_languages(spark.createDataFrame(_texts(languages, 60, 1), "text string, lang string"))
    unseen = spark.createDataFrame(_texts(languages, 30, 2), "text string, lang string")
    rows = identify_languages(unseen, code).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert all(0 <= r.lang_score <= 1 for r in rows) and np.mean([r.lang_ambiguous for r in rows]) < 0.1


def test_mixed_texts_are_flagged(spark):
    code = learn_languages(spark.createDataFrame(_texts(list(WORDS), 60, 1), "text string, lang string"))
    mixed = [(" ".join(t for t, _ in _texts(["de", "en"], 1, seed, 40)),) for seed in range(20)]
    rows = identify_languages(spark.createDataFrame(mixed, "text string"), code).collect()
    assert np.mean([r.lang_ambiguous for r in rows]) > 0.8


def test_odd_rows(spark, docs):
    code = learn_languages(spark.createDataFrame(
        [*_texts(["en", "de"], 20, 3), (None, "en"), ("the", None), ("", "xx"), ("123 456", "yy")],
        "text string, lang string"))
    assert code.languages == ["de", "en"]
    long_text = "the people with 7 " * 300_000
    odd = docs.withColumn("lang_pred", F.lit("own")).union(spark.createDataFrame(
        [(20, long_text, None, "x", 1, "own"), (21, "... 123 !", None, "x", 1, "own"), (1, "the people", "s", "x", 1, "own")],
        "doc_id long, text string, source string, kept string, size int, lang_pred string"))
    rows = identify_languages(odd, code).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == odd.count() and found[20].lang_pred == "en" and found[20].kept == "x"
    assert all(found[i].lang_pred == "und" and found[i].lang_score == 0 for i in (3, 4, 5, 21))


def test_nothing_to_learn_from_or_to_identify(spark, docs):
    empty = spark.createDataFrame([], "text string, lang string")
    code = learn_languages(empty)
    assert {r.lang_pred for r in identify_languages(docs, code).collect()} == {"und"}
    assert identify_languages(docs.limit(0), code).count() == 0
    one = LanguageCode({"en": np.ones(3 << 15, np.int64)})
    assert {r.lang_pred for r in identify_languages(docs, one).collect()} == {"und", "en"}


def test_answers_do_not_depend_on_partitions(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    code = learn_languages(docs.filter(~held_out()))
    again = learn_languages(docs.filter(~held_out()).repartition(5))
    assert np.array_equal(code.weights, again.weights)
    first, second = (sorted(map(tuple, identify_languages(d.select("doc_id", "text"), code).collect()), key=str)
                     for d in (docs, docs.repartition(7)))
    assert first == second
    judged = identify_languages(docs.filter(held_out()).filter("lang is not null and text rlike '[a-z]'"), code)
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
