"""The language model against plain counts, on held-out texts, and on odd tables."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vigistar.llm.language_model import _add_up, _parts, score_texts


def test_counts_and_base_scores_equal_plain_counts(docs, texts):
    held_out = {2, 8, 10}
    rows = {r.doc_id: r for r in score_texts(docs.withColumn("train", ~F.col("doc_id").isin(*held_out))).collect()}
    tokens = {i: [*t.encode().lower().split(), None] for i, t in texts.items()}
    count = Counter(w for i, ws in tokens.items() if i not in held_out for w in ws)
    assert rows.keys() == texts.keys()
    for i, words in tokens.items():
        base = sum(math.log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in words)
        found = rows[i]
        assert (found.held_out, found.n_tokens, found.n_known, found.train_tokens) == \
            (i in held_out, len(words), sum(count[w] > 0 for w in words), count.total())
        assert abs(found.base_score - base) < 1e-6 and found.score < 0


def test_context_helps_on_held_out_texts_and_reruns_agree(spark):
    # Made-up texts: each word is followed by one of three others.
    draw = random.Random(5)
    texts = []
    for i in range(600):
        words = [draw.randrange(300)]
        while len(words) < 100:
            words.append((words[-1] * 7 + draw.choice((1, 50, 120))) % 300)
        texts.append((i, " ".join(f"longish{w}ending" for w in words), i % 5 != 0))
    docs = spark.createDataFrame(texts, "doc_id long, text string, train boolean")
    first, again = ({r.doc_id: r for r in score_texts(docs).collect()} for _ in range(2))
    unseen = [r for r in first.values() if r.held_out]
    assert sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen) > 0.3
    assert {i: r.score for i, r in first.items()} == {i: r.score for i, r in again.items()}


def test_empty_tables_untrained_models_and_very_long_texts(spark):
    schema = "doc_id long, text string, train boolean, words string, piece int"
    assert score_texts(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b " * 50_000, False, "x", 1), (1, "a b", False, None, 2), (None, None, False, "y", 3)]
    found = score_texts(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.n_tokens for r in found) == [1, 3, 100_001]
    assert all(r.n_known == r.train_tokens == 0 and math.isfinite(r.score) for r in found)


def test_sums_travel_small_and_whole(spark):
    sums = np.random.default_rng(3).normal(0, 20_000, 100_000).round().astype(np.int64)
    sums[:4] = 0, -1, np.iinfo(np.int64).max, np.iinfo(np.int64).min
    sent = _parts(sums).to_pylist()
    assert sum(len(pa.compress(part["sums"], codec="lz4_raw", asbytes=True)) for part in sent) < 3 * len(sums)
    frame = spark.createDataFrame([(part["part"], part["sums"]) for part in sent], "part int, sums binary")
    assert (_add_up(frame, len(sums)) == sums).all()
