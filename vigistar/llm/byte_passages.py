"""Remove byte passages that occur earlier in the corpus, with a run-length suffix index.

Windows of the wanted length are grouped by anchors (see ``passages``).  Where repeated
passages begin and end, runs of windows agree in part.  These stretches are indexed:
their Burrows-Wheeler transform is cut into runs of equal letters, and match lengths are
measured only at the sampled ends of runs.  Inside a run a match is one shorter than the
match one position before, so all other match lengths follow from a single pass over the text.
Positions whose matches are long enough and which aren't the first of their kind are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar.llm import passages
from vigistar.llm.common import read_table, shuffle_partitions, stored
from vigistar.llm.grouped import whole_groups

WINDOW = 100
#: Bytes that an anchor is chosen by.
ANCHOR = 24
#: Stretches in one index.
STRETCHES = 1_000


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of several texts, each closed by a mark of its own."""

    def __init__(self, texts: list[bytes]):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.text = np.empty(int(lengths.sum()) + len(texts), np.int64)
        marks = self.starts + lengths
        body = np.ones(len(self.text), bool)
        body[marks] = False
        # Marks are smaller than letters and ordered like the texts, so equal endings sort by text.
        self.text[marks] = np.arange(len(texts))
        self.text[body] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + len(texts)
        self.order = self._sorted_suffixes()
        before = self.text[self.order - 1]
        self.run_starts = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])

    def _sorted_suffixes(self) -> np.ndarray:
        """Sort by the first four letters, then by twice as many each turn, where suffixes are still equal."""
        n, base = len(self.text), int(self.text.max(initial=0)) + 2
        padded = np.r_[self.text + 1, np.zeros(4, np.int64)]
        key = ((padded[:n] * base + padded[1:n + 1]) * base + padded[2:n + 2]) * base + padded[3:n + 3]
        order = np.argsort(key)
        key = key[order]
        new = np.r_[True, key[1:] != key[:-1]]
        group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank = np.empty(n + 1, np.int64)
        rank[order], rank[n] = group, -1
        span = 4
        open_ = np.flatnonzero(~(new & np.r_[new[1:], True]))  # places whose suffix isn't alone in its group
        while len(open_):
            suffix = order[open_]
            key = rank[suffix] * (n + 1) + rank[np.minimum(suffix + span, n)] + 1
            by = np.argsort(key)
            suffix, key = suffix[by], key[by]
            order[open_] = suffix
            new = np.r_[True, key[1:] != key[:-1]]
            rank[suffix] = open_[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
            open_ = open_[~(new & np.r_[new[1:], True])]
            span *= 2
        return order

    def match_lengths(self) -> np.ndarray:
        """For each position the length it shares with the suffix sorted just before it."""
        n = len(self.text)
        ends = self.run_starts[self.run_starts > 0]
        here, there = self.order[ends], self.order[ends - 1]
        shared = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        padded = np.r_[self.text, -1]
        while len(active):
            at = shared[active]
            same = padded[here[active] + at] == padded[there[active] + at]
            active = active[same]
            shared[active] += 1
        sample = np.zeros(n, np.int64)
        known = np.zeros(n, bool)
        sample[here], known[here] = shared, True
        known[self.order[0]] = True
        last = np.maximum.accumulate(np.where(known, np.arange(n), 0))
        return np.maximum(sample[last] - (np.arange(n) - last), 0)

    def not_first(self, length: int) -> np.ndarray:
        """Positions whose next ``length`` letters also start at an earlier position."""
        matches = self.match_lengths()[self.order]
        groups = np.flatnonzero(np.r_[True, matches[1:] < length])
        first = np.minimum.reduceat(self.order, groups)
        out = np.zeros(len(self.text), bool)
        out[self.order] = self.order != np.repeat(first, np.diff(np.r_[groups, len(self.order)]))
        return out


def _grams(raw: bytes, n: int) -> np.ndarray:
    """The eight bytes from each of the first ``n`` positions as scrambled numbers."""
    return passages.mix(np.ndarray((n,), "<u8", raw, strides=(1,)).copy())


def _runs(window: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch["doc_id"].is_valid()
            ids = batch["doc_id"].filter(known).to_numpy()
            texts = [(t or "").encode() for t in batch["text"].filter(known).to_pylist()]
            raw = b"".join(texts)
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            doc_starts = np.cumsum(lengths) - lengths
            found = []
            for at, stop, ends in passages.slices(lengths, window):
                n = stop - at
                gram = _grams(raw[at:stop] + bytes(ANCHOR + 8), n + ANCHOR)
                name = passages.mix(gram[:n] + gram[8:n + 8] * np.uint64(3) + gram[16:n + 16] * np.uint64(5))
                doc, start, count, names, extents = passages.runs(
                    passages.Units(name, name, gram[:n], 8), ends, window, 0, window - ANCHOR)
                found.append((ids[doc], start + at - doc_starts[doc], count, names, extents))
            if found:
                yield passages.run_rows(*map(np.concatenate, zip(*found)))
    return read


def _stretches(window: int):
    """Cut the bytes that border runs cover out of the texts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(),
                                           batch["runs"].to_pylist()):
                raw = (text or "").encode()
                rows.extend((r["name"], doc_id, r["start"], raw[r["start"]:r["start"] + r["count"] + window - 1])
                            for r in found or ())
            name, ids, start, stretch = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(name, pa.int64()), pa.array(ids, pa.int64()),
                                              pa.array(start, pa.int64()), pa.array(stretch, pa.binary())],
                                             ["name", "doc_id", "start", "stretch"])
    return read


def _marked(window: int):
    """Runs of windows in the stretches that also start earlier."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "name", STRETCHES):
            table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            index = RunLengthIndex(table["stretch"].to_pylist())
            marked = index.not_first(window)
            first = np.flatnonzero(marked & np.r_[True, ~marked[:-1]])
            last = np.flatnonzero(marked & np.r_[~marked[1:], True])
            text = np.searchsorted(index.starts, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(table["doc_id"].to_numpy()[text]),
                 pa.array(table["start"].to_numpy()[text] + first - index.starts[text]),
                 pa.array(last - first + 1)], ["doc_id", "start", "count"])
    return search


def _kept(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_bytes, n_removed, n_spans = [], [], [], []
            for text, found in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
                raw = (text or "").encode()
                gone = np.zeros(len(raw), bool)
                if found:
                    gone = passages.covered(len(raw), np.array([r["start"] for r in found]),
                                            np.array([r["count"] for r in found]), window)
                    kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
                else:
                    kept.append(raw)
                n_bytes.append(len(raw))
                n_removed.append(len(raw) - len(kept[-1]))
                n_spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()) if found else 0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(n_bytes, pa.int64()),
                 pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])
    return cut


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove bytes covered by any ``window``-byte string that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or an earlier place in the same document.  Returns
    doc_id, kept (the remaining bytes, which may end inside a character), n_bytes,
    n_removed and n_spans.  Null texts are empty.  Rows without doc_id keep everything;
    rows that share a doc_id count as versions of one document and lose the same places.
    """
    parts = shuffle_partitions(docs.sparkSession)
    rows = docs.select("doc_id", "text").mapInArrow(_runs(window), passages.RUNS)
    found = stored(passages.compare_runs(rows), "byte-runs")
    border = passages.per_document(found.filter("border"), "name", "start", "count")
    marked = (passages.with_text(docs, border, parts)
              .mapInArrow(_stretches(window), "name long, doc_id long, start long, stretch binary")
              .repartition(parts, "name").sortWithinPartitions("name")
              .mapInArrow(_marked(window), "doc_id long, start long, count long"))
    gone = found.filter("again").select("doc_id", "start", "count").union(marked)
    return (passages.with_text(docs, passages.per_document(gone, "start", "count"), parts)
            .mapInArrow(_kept(window), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated byte passages of all documents: counts and a digest of what is kept."""
    return (remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
