"""Deduplication operators against brute-force versions on small, odd documents."""

import numpy as np
from pyspark.sql import functions as F

from vigistar.llm import simhash
from vigistar.llm.byte_passages import RunLengthIndex, remove_repeated_bytes
from vigistar.llm.exact_dedup import mark_copies
from vigistar.llm.line_dedup import CuckooFilter, LineIndex, dedup_lines, line_keys
from vigistar.llm.word_passages import remove_repeated_words


def test_exact_copies(docs, texts):
    for keep, best in (("largest", max), ("smallest", min)):
        for row in mark_copies(docs, keep).collect():
            group = [i for i, t in texts.items() if t == texts[row.doc_id]]
            assert (row.keep_id, row.group_size, row.kept) == (best(group), len(group), row.doc_id == best(group))


def test_cuckoo_filter_finds_all_its_keys_and_forgets_removed_ones():
    keys = np.random.default_rng(1).integers(0, 2 ** 62, 5000).astype(np.uint64) * np.uint64(3)
    known = CuckooFilter(len(keys))
    known.add(keys)
    known = CuckooFilter.load(known.dump())
    assert known.contains(keys).all()
    known.remove(keys[:2500])
    assert known.contains(keys[2500:]).all() and known.contains(keys[:2500]).mean() < 0.01


def test_lines_stay_in_the_first_document(docs, texts):
    rows = {r.doc_id: r for r in dedup_lines(docs).collect()}
    assert rows[8].text == texts[8] and rows[9].text == "other\ny" and rows[9].n_dropped == 1
    assert rows[6].text == "" and (rows[3].n_lines, rows[3].n_dropped) == (1, 0)


def test_deleting_the_keeper_of_a_line_gives_it_back(spark, docs):
    index = LineIndex.empty(spark, 3).insert(docs.filter("doc_id < 7")).insert(docs.filter("doc_id >= 7"))
    assert {r.doc_id for r in index.lost_lines().collect()} == {2, 6, 9}
    index = index.delete(spark.createDataFrame([(1,), (8,)], "doc_id long"))
    assert {r.doc_id for r in index.lost_lines().collect()} == {6}


def _alike_in_small_filters_only():
    """Two lines that a filter of few keys takes for each other, and a filter of 101 keys doesn't."""
    seen = {}
    for line in (f"made-up line {n}" for n in range(100_000)):
        high, low = np.frombuffer(line_keys(line)[1][0], ">u8").astype(np.uint64)
        key = np.array([high ^ (low << np.uint64(1))])
        other, known = seen.setdefault((int(key[0]) >> 48, int(key[0]) & 15), (line, key))
        large = CuckooFilter(101)
        if other != line:
            large.add(key)
            if not large.contains(known)[0]:
                return other, line


def test_deleting_a_line_keeps_another_with_the_same_fingerprint(spark):
    def docs(*rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    kept, deleted = _alike_in_small_filters_only()
    index = LineIndex.empty(spark, 1).insert(docs((1, kept)))
    index = index.insert(docs((2, "\n".join([deleted, *[f"filling line {n}" for n in range(100)]]))))
    index = index.delete(spark.createDataFrame([(2,)], "doc_id long")).insert(docs((3, kept)))
    assert [r.doc_id for r in index.lost_lines().collect()] == [3]


def _covered(seqs, n, first_stays):
    seen, out = {}, {}
    for i in sorted(seqs):
        for p in range(len(seqs[i]) - n + 1):
            seen.setdefault(tuple(seqs[i][p:p + n]), []).append((i, p))
    for i, seq in seqs.items():
        gone = set()
        for p in range(len(seq) - n + 1):
            at = seen[tuple(seq[p:p + n])]
            if len(at) > 1 and not (first_stays and at[0] == (i, p)):
                gone.update(range(p, p + n))
        out[i] = [x for k, x in enumerate(seq) if k not in gone]
    return out


def test_repeated_bytes(docs, texts):
    expected = _covered({i: t.encode() for i, t in texts.items()}, 100, True)
    assert {r.doc_id: list(r.kept) for r in remove_repeated_bytes(docs).collect()} == expected


def test_repeated_words(docs, texts):
    expected = _covered({i: t.encode().split() for i, t in texts.items()}, 35, False)
    assert {r.doc_id: r.text.encode().split() for r in remove_repeated_words(docs).collect()} == expected


def test_run_length_index_finds_repeats():
    texts = [b"banana", b"bandana", b"an", b""]
    marked = RunLengthIndex(texts).not_first(3)
    joined = b"\0".join(texts) + b"\0"
    expected = [b"\0" not in joined[p:p + 3] and joined.find(joined[p:p + 3]) < p and p + 3 <= len(joined)
                for p in range(len(joined))]
    assert marked.tolist() == expected


def test_near_copies_are_grouped_by_all_links(docs, texts):
    prints = {i: simhash.fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4)
    rows = simhash.group_near_copies(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == group


def test_empty_tables(docs):
    none = docs.filter(F.lit(False))
    for job in (mark_copies, dedup_lines, remove_repeated_bytes, remove_repeated_words, simhash.group_near_copies):
        assert job(none).count() == 0
