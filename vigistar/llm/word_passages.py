"""Remove word passages that occur more than once, by recompression.

Texts are compressed in rounds.  A round first gives each run of equal symbols one name,
then each pair of neighbours of which the left has tails and the right has heads; the coin
of a symbol is a bit of its name.  A name is a hash of what it stands for, so all
executors give the same name to the same words without exchanging a dictionary.  What
happens to a symbol depends only on its neighbours.  Therefore equal passages
get equal symbols everywhere but near their ends, and a window that contains no
symbol known from elsewhere is unique.

Symbols that are shared reveal where passages may repeat (see ``passages``); the words
of these windows are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar.llm import passages
from vigistar.llm.common import read_table, shuffle_partitions, stored
from vigistar.llm.grouped import whole_groups

WINDOW = 35
#: Longer runs of one word are cut, so that a symbol never depends on words far away.
LONGEST_RUN = 2
_NO_SYMBOL = np.uint64(0xFFFFFFFFFFFFFFFF)


def recompress(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Positions and names of the last round's symbols, and how far a symbol depends on words around it.

    There are as many rounds as leave a whole symbol in the middle of every window that nothing
    outside the window can change.  The last two values count the words before and from a symbol's start.
    """
    equal = np.r_[False, words[1:] == words[:-1]]
    long_run = equal.copy()
    for back in range(1, LONGEST_RUN):
        long_run &= np.r_[np.zeros(min(back, len(words)), bool), equal[:-back]][:len(words)]
    at = np.flatnonzero(~equal | long_run)
    names = passages.mix(words[at] + np.diff(at, append=len(words)).astype(np.uint64))
    before, after, longest = LONGEST_RUN, LONGEST_RUN + 1, LONGEST_RUN
    while window - (before + longest) - (after + 3 * longest) + 1 >= 2 * longest:
        heads = (names >> np.uint64(40)) & np.uint64(1) == 1
        joins = np.flatnonzero(~heads[:-1] & heads[1:])
        names[joins] = passages.mix(names[joins] * np.uint64(3) + names[joins + 1])
        stays = np.ones(len(at), bool)
        stays[joins + 1] = False
        at, names = at[stays], names[stays]
        before, after, longest = before + longest, after + longest, 2 * longest
    # A symbol together with its successor is rare outside repeated passages, even if it is a common word.
    names = passages.mix(names * np.uint64(5) + np.r_[names[1:], np.zeros(1, np.uint64)][:len(names)])
    after += longest
    return at, names, before, after


def _word_hashes(words: list[bytes]) -> list[int]:
    digest = xxhash.xxh3_64_intdigest
    return [digest(w) for w in words]


def _runs(window: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch["doc_id"].is_valid()
            ids = batch["doc_id"].filter(known).to_numpy()
            texts = [(t or "").encode().split() for t in batch["text"].filter(known).to_pylist()]
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            hashes = np.fromiter((h for t in texts for h in _word_hashes(t)), np.uint64, int(lengths.sum()))
            doc_starts = np.cumsum(lengths) - lengths
            found = []
            for at, stop, ends in passages.slices(lengths, window):
                words = hashes[at:stop]
                starts, symbols, before, after = recompress(words, window)
                names = np.full(len(words), _NO_SYMBOL)
                names[starts] = symbols
                doc, start, count, name, extent = passages.runs(
                    passages.Units(names, names, words), ends, window, before, window - after)
                found.append((ids[doc], start + at - doc_starts[doc], count, name, extent))
            if found:
                yield passages.run_rows(*map(np.concatenate, zip(*found)))
    return read


def _windows(window: int):
    """A hash of the words of each window in the border runs."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(),
                                           batch["runs"].to_pylist()):
                if not found:
                    continue
                words = np.array(_word_hashes((text or "").encode().split()), np.uint64)
                spans = passages.SpanHash(words)
                for run in found:
                    start = np.arange(run["start"], min(run["start"] + run["count"], len(words) - window + 1))
                    rows.append((run["name"], doc_id, run["start"], spans.of(start, start + window).tobytes()))
            name, ids, start, hashes = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(name, pa.int64()), pa.array(ids, pa.int64()),
                                              pa.array(start, pa.int64()), pa.array(hashes, pa.binary())],
                                             ["name", "doc_id", "start", "hashes"])
    return read


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of border runs whose words another run under the same symbol has too."""
    for table in whole_groups(batches, "name", 20_000):
        hashes = table["hashes"].to_pylist()
        counts = np.fromiter(map(len, hashes), np.int64, len(hashes)) // 8
        words = np.frombuffer(b"".join(hashes), np.uint64)
        row = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(row)) - (np.cumsum(counts) - counts)[row] + table["start"].to_numpy()[row]
        name = table["name"].to_numpy()[row]
        order = np.lexsort((words, name))
        same = (words[order][1:] == words[order][:-1]) & (name[order][1:] == name[order][:-1])
        found = np.zeros(len(row) + 1, bool)
        found[order] = np.r_[same, False][:len(order)] | np.r_[False, same][:len(order)]
        # Neighbouring windows of one stretch leave as one run.
        joined = found[1:-1] & found[:-2] & (row[1:] == row[:-1])
        first = np.flatnonzero(found[:-1] & ~np.r_[False, joined][:len(row)])
        last = np.flatnonzero(found[:-1] & ~np.r_[joined, False][:len(row)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(table["doc_id"].to_numpy()[row[first]]), pa.array(place[first]),
             pa.array(last - first + 1)], ["doc_id", "start", "count"])


def _kept(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, found in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
                words = (text or "").encode().split()
                n_words.append(len(words))
                if found:
                    gone = passages.covered(len(words), np.array([r["start"] for r in found]),
                                            np.array([r["count"] for r in found]), window)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])
    return cut


def remove_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove words covered by any ``window`` consecutive words that also start elsewhere.

    All occurrences go, also within one document.  Returns doc_id, text (the kept words,
    joined by single spaces), n_words and n_removed.  Null texts have no words.  Rows without
    doc_id keep everything; rows that share a doc_id count as versions of one
    document and lose the same places.
    """
    parts = shuffle_partitions(docs.sparkSession)
    rows = docs.select("doc_id", "text").mapInArrow(_runs(window), passages.RUNS)
    found = stored(passages.compare_runs(rows), "word-runs")
    border = passages.per_document(found.filter("border"), "name", "start", "count")
    verified = (passages.with_text(docs, border, parts)
                .mapInArrow(_windows(window), "name long, doc_id long, start long, hashes binary")
                .repartition(parts, "name").sortWithinPartitions("name")
                .mapInArrow(_verified, "doc_id long, start long, count long"))
    gone = found.filter("repeated").select("doc_id", "start", "count").union(verified)
    return (passages.with_text(docs, passages.per_document(gone, "start", "count"), parts)
            .mapInArrow(_kept(window), "doc_id long, text string, n_words long, n_removed long"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated word passages of all documents: counts and a digest of what is kept."""
    return (remove_repeated_words(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
