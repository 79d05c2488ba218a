"""Periodic runs against a search that tries every period at every place."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigistar.llm.periodic_runs import CommonExtensions, collapse_runs, describe_runs, find_runs


def plain_runs(words):
    """Start, length and smallest period of every run, by start, then period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(12, 2 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng, n, letters):
    words = rng.integers(0, letters, n)
    if n > 4 and rng.random() < 0.6:
        start = int(rng.integers(0, n - 1))
        period = int(rng.integers(1, (n - start) // 2 + 1))
        words[start:] = words[start:start + period][np.arange(n - start) % period]
    return words


def test_common_extensions():
    rng = np.random.default_rng(5)
    for n in (1, 2, 8, 50, 400):
        codes = looping(rng, n, 2).astype(np.int64)
        a, b = (x.ravel() for x in np.meshgrid(np.arange(n), np.arange(n)))
        a, b = a[a != b], b[a != b]
        expected = []
        for i, j in zip(a.tolist(), b.tolist()):
            k = 0
            while max(i, j) + k < n and codes[i + k] == codes[j + k]:
                k += 1
            expected.append(k)
        assert CommonExtensions(codes).of(a, b).tolist() == expected


@pytest.mark.parametrize("seed", range(5))
def test_runs_of_many_documents_at_once(seed):
    rng = np.random.default_rng(seed)
    for _ in range(60):
        docs = [looping(rng, int(rng.integers(0, 90)), int(rng.integers(1, 5))) for _ in range(rng.integers(1, 6))]
        lengths = np.array([len(d) for d in docs])
        ends = np.cumsum(lengths)
        codes = np.concatenate([d + 10 * k for k, d in enumerate(docs)])
        expected = [(s + end - len(d), n, q) for d, end in zip(docs, ends.tolist()) for s, n, q in plain_runs(d.tolist())]
        assert list(map(tuple, find_runs(codes, lengths).tolist())) == expected


def test_texts_are_collapsed(spark, docs, texts):
    # Made up for the test: loops of one word and of a sentence, and a very long text.
    loops = {20: "start " + "again and again " * 9 + "end", 21: "x " * 90_000 + "y", 22: "one two " * 5,
             23: "a b c d e f g h i j k l " * 2 + "a b"}
    rows = docs.select("doc_id", "text", F.lit(1).alias("runs")).union(
        spark.createDataFrame([(i, t, 1) for i, t in [*loops.items(), (None, "b " * 12), (20, loops[20])]],
                              "doc_id long, text string, runs int"))
    found = collapse_runs(rows)
    assert found.count() == rows.count() and collapse_runs(rows.limit(0)).count() == 0
    for row in found.filter("doc_id <> 21").collect():
        words = {**texts, **loops}[row.doc_id].encode().split()
        expected = plain_runs(words)
        assert [tuple(r) for r in row.runs] == expected and row.n_words == len(words)
        gone = {k for s, n, q in expected for k in range(s + q, s + n)}
        assert row.text == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    told = {r.doc_id: r for r in describe_runs(found).collect()}
    assert told[21][1:6] == (1, 0, 90_000, 1, 90_000_000) and told[3][1:6] == (0, None, None, None, None)
    assert told[None][1:6] == (1, 0, 12, 1, 12_000) and all(told[3][6:])
