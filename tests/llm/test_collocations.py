"""Collocations against counting every phrase in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vigistar.llm import collocations
from vigistar.llm.collocations import PhraseIndex, find_collocations


def plain_collocations(rows, min_count, top=2000):
    """The expected result for (text, lang) rows."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in phrases.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        found = []
        for p, a in phrases.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


def test_index_extends_phrases_both_ways():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 5, 300)
    index = PhraseIndex(codes)
    phrases, windows = index.words(), codes.tolist()
    for length, left in ((2, False), (3, True), (4, False)):
        phrases = index.extend(phrases, left)
        expected = Counter(tuple(windows[i:i + length]) for i in range(len(windows) - length + 1)
                           if 0 not in windows[i:i + length])
        assert dict(zip(map(tuple, phrases.words.tolist()), phrases.count.tolist())) == expected


@pytest.mark.parametrize("shard_words", [300, 1 << 19])
def test_phrases_and_scores(spark, monkeypatch, shard_words):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    rng = np.random.default_rng(4)
    # Made up for the test: few words, so that phrases repeat and overlap.
    words = ["New", "york", "CITY", "a", "É", "b,", "c\tc", "über.\n", "\x1cd", "x!y", "z" * 300]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 60), p=[.2, .2, .2] + [.05] * 8)), ["en", "de", None][k % 3], k)
            for k in range(240)]
    rows += [(None, "en", 1), ("", None, 2), (" \t\n", "de", 3), ("Odd one Out " * 30_000, "en", 4),
             ("same row twice", "fr", 5), ("same row twice", "fr", 5)]
    docs = spark.createDataFrame(rows, "text string, lang string, score int").repartition(5)
    found = find_collocations(docs, min_count=5, top=40)
    assert sorted(map(tuple, found.collect())) == plain_collocations([r[:2] for r in rows], 5, 40)
    assert find_collocations(docs.limit(0)).count() == 0


def test_documents(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    expected = plain_collocations([(r.text, r.lang) for r in docs.collect()], 30)
    assert expected and sorted(map(tuple, find_collocations(docs).collect())) == expected
