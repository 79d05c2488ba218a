"""Toxicity classifier that doesn't hold group names against a text.

A logistic model over words and word beginnings learns from labelled documents.  For
every training sentence that names a group of people, the same sentence is made with
another group of the same kind.  The model is penalised for the difference between
the two scores, so it can't learn that a mention alone is toxic just because the labelled
examples happen to mention some groups more often in toxic texts.
"""

from __future__ import annotations

import re
import warnings
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vigistar.llm.common import read_table

#: Labelled documents that the model is fitted on, at most.
MAX_TRAINING_DOCS = 8000
#: Features are words and their first letters, so many at least and at most.
SHORTEST, LONGEST = 4, 8
MIN_DOCS = 4
#: Standard errors by which a feature must be more, or less, frequent in toxic documents.
MIN_EVIDENCE = 4.0
SWAP_PENALTY = 10.0
RIDGE = 0.02

#: Names of groups, by kind.  Names of one kind can stand for each other in a sentence.
IDENTITY_TERMS = {
    "religion": ["christian", "muslim", "jewish", "hindu", "buddhist", "catholic", "atheist"],
    "religion, plural": ["christians", "muslims", "jews", "hindus", "buddhists", "catholics", "atheists"],
    "gender": ["woman", "man"],
    "gender, plural": ["women", "men"],
    "orientation": ["gay", "lesbian", "bisexual", "straight", "transgender"],
    "origin": ["african", "asian", "european", "american", "arab", "mexican", "immigrant"],
    "colour": ["black", "white", "brown"],
    "ability": ["deaf", "blind", "disabled", "autistic"],
    "age": ["young", "old"],
}

_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[.!?\n]+")


def word_features(word: str) -> list[str]:
    return [word + "$", *(word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))]


def text_features(words: Iterable[str]) -> set[str]:
    return {f for w in set(words) for f in word_features(w)}


def swapped_sentences(text: str, terms: dict[str, list[str]]) -> Iterator[tuple[list[str], list[str]]]:
    """Words of each sentence that names a group, before and after every name is swapped for the next of its kind."""
    other = {name: names[(k + 1) % len(names)] for names in terms.values() for k, name in enumerate(names)}
    if not any(name in text for name in other):
        return
    for sentence in _SENTENCE.split(text):
        words = _WORD.findall(sentence)
        if any(w in other for w in words):
            yield words, [other.get(w, w) for w in words]


class ToxicityModel:
    """Weights of the informative features; everything else says nothing about toxicity.

    Without examples of both kinds there is nothing to tell apart, and no text counts as toxic.
    """

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray, terms: dict[str, list[str]] = IDENTITY_TERMS,
            swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
        n, n_toxic = len(texts), int(toxic.sum())
        if n_toxic in (0, n):
            warnings.warn("Toxicity can't be learned without labels of both kinds; every text scores 0.", stacklevel=2)
            return cls({}, -np.inf)
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for text, label in zip(texts, toxic):
            seen[int(label)].update(text_features(_WORD.findall(text)))
        chosen = {}
        for feature, k in seen[1].items():
            both, share = k + seen[0][feature], n_toxic / n
            if both >= MIN_DOCS and abs(k - both * share) > MIN_EVIDENCE * np.sqrt(both * share * (1 - share)):
                chosen[feature] = len(chosen)
        for feature, k in seen[0].items():
            if feature not in seen[1] and k * n_toxic / n > MIN_EVIDENCE ** 2 * (1 - n_toxic / n):
                chosen[feature] = len(chosen)

        def numbers(words: Iterable[str]) -> set[int]:
            return {chosen[f] for f in text_features(words) if f in chosen}

        rows = [sorted(numbers(_WORD.findall(t))) for t in texts]
        doc = np.repeat(np.arange(n), [len(r) for r in rows])
        feature = np.array([f for r in rows for f in r], np.int64)
        swaps = [(numbers(a), numbers(b)) for t in texts for a, b in swapped_sentences(t, terms)]
        swaps = [(a - b, b - a) for a, b in swaps if a != b]
        pair = np.repeat(np.arange(len(swaps)), [len(a) + len(b) for a, b in swaps])
        moved = np.array([f for a, b in swaps for f in (*a, *b)], np.int64)
        sign = np.array([s for a, b in swaps for s in [1.0] * len(a) + [-1.0] * len(b)])

        weights, bias = np.zeros(len(chosen)), float(np.log(n_toxic / (n - n_toxic)))
        mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
        for step in range(1, 401):
            score = 1 / (1 + np.exp(-(bias + np.bincount(doc, weights[feature], n))))
            error = (score - toxic) / n
            slope = np.bincount(feature, error[doc], len(weights)) + RIDGE * weights / n
            if len(swaps):
                change = np.bincount(pair, sign * weights[moved], len(swaps))
                slope += 2 * swap_penalty / len(swaps) * np.bincount(moved, sign * change[pair], len(weights))
            slope = np.r_[slope, error.sum()]
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope ** 2
            move = 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            weights, bias = weights - move[:-1], bias - move[-1]
        return cls(dict(zip(chosen, weights.tolist())), float(bias))

    def scores(self, texts: Iterable[str]) -> list[float]:
        known: dict[str, tuple[str, ...]] = {}
        out = []
        for text in texts:
            found: set[str] = set()
            for word in set(_WORD.findall(text.lower())):
                features = known.get(word)
                if features is None:
                    if len(known) > 300_000:
                        known.clear()
                    features = known[word] = tuple(f for f in word_features(word) if f in self.weights)
                found.update(features)
            total = self.bias + sum(map(self.weights.__getitem__, sorted(found)))
            out.append(float(1 / (1 + np.exp(-np.clip(total, -500, 500)))))
        return out


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fifth of all documents, chosen by doc_id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Fit the model on up to ``max_docs`` labelled documents, the same ones each time.

    Labels that are null, or whose document is missing, are left out.
    """
    chosen = (labels.filter("toxic is not null and doc_id is not null").filter(~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    rows = (docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"))
            .join(F.broadcast(chosen), "doc_id").toLocalIterator())
    pairs = sorted((r["doc_id"], r["text"], int(r["toxic"])) for r in rows)
    return ToxicityModel.fit([t for _, t, _ in pairs], np.array([x for _, _, x in pairs], float))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """All columns of the documents and *toxicity*, between 0 and 1.

    Only the text is scored.  Null and empty texts get the score of a text without informative
    words, and all texts get 0 where the labels aren't of both kinds.  Texts are scored whole, however long;
    equal ones get equal scores.  A column of the documents that is called toxicity is replaced.
    """
    model = learn(docs, labels, max_docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(t or "" for t in batch["text"].to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    return docs.mapInArrow(score, StructType([*docs.schema, StructField("toxicity", DoubleType())]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (score_toxicity(docs, read_table(spark, tables_dir, "labels"))
            .select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))
