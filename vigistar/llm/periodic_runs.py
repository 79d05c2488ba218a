"""Find stretches of text that repeat themselves, such as looping boilerplate or stuck generators.

A *run* is a stretch of words with a period: words that many places apart are the same, and no
neighbouring word continues it.  A run of period q that is at least 2q long covers two neighbouring points
of the grid 0, q, 2q, ...  So it's enough to ask, for every q and every pair of neighbouring grid points, how far
the text after both points agrees.  All grids of a document together have n log n points.

``CommonExtensions`` answers these questions.  It sorts only the suffixes at the places of a difference cover:
any two places reach sorted ones after the same few words.  These words are compared directly, the
rest is the smallest common prefix between two ranks, read from a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Runs are at least so many words long.
SHORTEST = 12
#: Any difference of two places modulo CYCLE is one of two members of COVER.
CYCLE, COVER = 7, (0, 1, 3)
#: Words of documents that are searched together, and grid points that are looked at together.
CHUNK, POINTS = 1 << 18, 1 << 20


class CommonExtensions:
    """How far a sequence of numbers goes on alike after two of its places."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.codes = np.r_[codes, np.arange(-1, -CYCLE - 1, -1)]
        residues = np.arange(CYCLE)
        sampled = np.isin(residues, COVER)
        #: Words until both places are sampled, by their residues.
        self.steps = np.array([[next(d for d in range(CYCLE) if sampled[(a + d) % CYCLE] and sampled[(b + d) % CYCLE])
                                for b in residues] for a in residues])
        places = np.flatnonzero(sampled[np.arange(n) % CYCLE])
        names = self._sort(places, n)
        self.rank = names[-1]
        order = np.empty(len(places), np.int64)
        order[self.rank[places]] = places
        self.table = self._minima(self._prefixes(order, names))

    def _sort(self, places: np.ndarray, n: int) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 7, 14, 28, ... words, until all differ."""
        width = max(int(self.codes.max(initial=0)) + CYCLE + 1, 2).bit_length()
        each = 63 // width
        keys = []
        for at in range(0, CYCLE, each):
            key = np.zeros(len(places), np.int64)
            for k in range(at, min(at + each, CYCLE)):
                key = (key << width) | (self.codes[places + k] + CYCLE)
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(places), bool)
        new[:1] = True
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        rank = np.full(n + 1, -1, np.int32)  # the end comes before everything else
        starts = np.flatnonzero(new)
        rank[places[order]] = np.repeat(starts, np.diff(starts, append=len(places)))
        names, length = [rank], CYCLE
        open_places = self._shared(places[order], rank)
        while len(open_places):
            after = open_places + length
            key = (rank[open_places].astype(np.int64) << 32) | (rank[after] + 1)
            order = np.argsort(key, kind="stable")
            places, key = open_places[order], key[order]
            group = key >> 32
            first = np.flatnonzero(np.diff(group, prepend=-1))
            new = np.flatnonzero(np.diff(key, prepend=-1))
            start = np.repeat(first, np.diff(first, append=len(key)))
            rank = rank.copy()
            rank[places] = group + np.repeat(new, np.diff(new, append=len(key))) - start
            names.append(rank)
            length *= 2
            open_places = self._shared(places, rank)
        return names

    @staticmethod
    def _shared(places: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Of places in the order of their ranks, those whose rank another one has."""
        same = np.diff(rank[places]) == 0
        return places[np.r_[same, False][:len(places)] | np.r_[False, same][:len(places)]]

    def _prefixes(self, order: np.ndarray, names: list[np.ndarray]) -> np.ndarray:
        """Length of the common prefix of each sampled suffix and the next one in order."""
        a, b = order[:-1].copy(), order[1:].copy()
        for k in range(len(names) - 1, -1, -1):
            same = names[k][a] == names[k][b]
            a[same] += CYCLE << k
            b[same] += CYCLE << k
        self._compare(a, b, np.full(len(a), CYCLE))
        return a - order[:-1]

    def _compare(self, a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Move both places on while their words agree, ``steps`` at most; say which ones got that far."""
        active = np.arange(len(a))
        reached = np.zeros(len(a), bool)
        for k in range(CYCLE + 1):
            done = steps[active] == k
            reached[active[done]] = True
            active = active[~done]
            active = active[self.codes[a[active]] == self.codes[b[active]]]
            if not len(active):
                break
            a[active] += 1
            b[active] += 1
        return reached

    @staticmethod
    def _minima(lengths: np.ndarray) -> list[np.ndarray]:
        table = [lengths]
        while (1 << len(table)) <= len(lengths):
            last, half = table[-1], 1 << (len(table) - 1)
            table.append(np.minimum(last[:-half], last[half:]))
        return table

    def of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Number of words for which the sequence goes on alike after each pair of different places."""
        a, b = first.copy(), second.copy()
        far = np.flatnonzero(self._compare(a, b, self.steps[a % CYCLE, b % CYCLE]))
        found = a - first
        far = far[np.maximum(a[far], b[far]) < len(self.rank) - 1]
        low, high = self.rank[a[far]], self.rank[b[far]]
        low, high = np.minimum(low, high), np.maximum(low, high)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level).tolist():
            at = level == k
            minima = self.table[k]
            found[far[at]] += np.minimum(minima[low[at]], minima[high[at] - (1 << k)])
        return found


def _grid_pairs(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Neighbouring grid points with equal words, as place and period, for all periods of all documents."""
    periods = lengths // 2
    doc = np.repeat(np.arange(len(lengths)), periods)
    period = np.arange(len(doc)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    pairs = (lengths[doc] - 1) // period
    block = np.cumsum(pairs) // POINTS
    cuts = np.flatnonzero(np.diff(block, prepend=0)).tolist()
    for at, stop in zip([0, *cuts], [*cuts, len(doc)]):
        n = pairs[at:stop]
        q = np.repeat(period[at:stop], n)
        k = np.arange(len(q)) - np.repeat(np.cumsum(n) - n, n)
        place = np.repeat(starts[doc[at:stop]], n) + k * q
        same = codes[place] == codes[place + q]
        yield place[same], q[same]


def _promising(codes: np.ndarray, place: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Pairs around which at least as many words agree as the shortest run needs."""
    need = SHORTEST // 2
    agreed = np.ones(len(place), np.int64)
    for direction in (1, -1):
        active = np.arange(len(place))
        for k in range(1, need):
            at = place[active] + direction * k
            inside = (at >= 0) & (at + period[active] < len(codes))
            active, at = active[inside], at[inside]
            active = active[codes[at] == codes[at + period[active]]]
            if not len(active):
                break
            agreed[active] += 1
    return agreed >= need


def find_runs(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs in documents that follow each other: rows of start, length and smallest period.

    ``codes`` numbers the words; different documents share no number.
    """
    starts = np.cumsum(lengths) - lengths
    found = [pair[:, _promising(codes, *pair)] for pair in map(np.array, _grid_pairs(codes, starts, lengths))]
    place, period = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
    if not len(place):
        return np.zeros((0, 3), np.int64)

    # Only documents with such pairs are indexed.
    doc = np.searchsorted(starts + lengths, place, "right")
    kept = np.zeros(len(lengths), bool)
    kept[doc] = True
    word_kept = np.repeat(kept, lengths)
    moved = np.cumsum(~word_kept)
    place, first = place - moved[place], starts[doc] - moved[starts[doc]]
    shift = moved[starts[doc]]
    extensions = CommonExtensions(codes[word_kept])

    after = extensions.of(place, place + period)
    # The run must reach back far enough to be long enough, but not to the grid point before.
    back = np.maximum(np.maximum(period, SHORTEST - period) - after, 0)
    room = np.minimum(period, place - first)

    def agrees(at: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return extensions.of(place[at] - steps, place[at] - steps + period[at]) >= steps

    # A shortest run of small period may begin several grid points back; its first point finds it.
    at = np.flatnonzero(back <= room)
    at = at[agrees(at, back[at])]
    low, high = back[at], room[at]
    while (low < high).any():
        middle = (low + high + 1) // 2
        good = agrees(at, middle)
        low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
    first_point = low < period[at]
    at, low = at[first_point], low[first_point]
    runs = np.stack([place[at] - low + shift[at], low + after[at] + period[at], period[at]], 1)
    # A multiple of a run's period gives the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)][:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


_SCHEMA = ("doc_id long, text string, n_words long, "
           "runs array<struct<start: long, length: long, period: long>>")


def _collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [(t or "").encode().split() for t in batch["text"].to_pylist()]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.empty(int(lengths.sum()), np.int64)
    at = used = 0
    for words in texts:
        number: dict[bytes, int] = {}
        codes[at:at + len(words)] = [number.setdefault(w, len(number)) for w in words]
        codes[at:at + len(words)] += used
        at, used = at + len(words), used + len(number)
    runs = find_runs(codes, lengths)
    ends = np.cumsum(lengths)
    doc = np.searchsorted(ends, runs[:, 0], "right")
    # Everything in a run but its first period is a repeat.
    change = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(codes) + 1)
    change -= np.bincount(runs[:, 0] + runs[:, 1], minlength=len(codes) + 1)
    repeat = np.cumsum(change) > 0
    for k in np.unique(doc).tolist():
        gone = repeat[ends[k] - lengths[k]:ends[k]].tolist()
        texts[k] = [w for w, g in zip(texts[k], gone) if not g]
    offsets = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32))
    rows = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - (ends - lengths)[doc]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
        ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array([b" ".join(t).decode() for t in texts], pa.string()), pa.array(lengths),
         pa.ListArray.from_arrays(offsets, rows)], ["doc_id", "text", "n_words", "runs"])


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # A word takes about eight bytes.  A longer document is searched alone.
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)) // (8 * CHUNK)
        cuts = np.flatnonzero(np.diff(size, prepend=0)).tolist()
        for at, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            if stop > at:
                yield _collapse(batch.slice(at, stop - at))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every run of each text and drop all of it but its first period.

    Returns doc_id, text (the kept words, joined by single spaces), n_words (before dropping) and runs:
    start (word number from 0), length and smallest period of each, by start, then period.  Null and empty texts have no
    words and an empty text.  Every row stands for itself, so repeated rows give equal results, and rows without
    doc_id are searched too.  Texts are searched whole; memory follows the longest one.  Other columns
    are left out, whatever their names, and an empty table gives an empty one.
    """
    return docs.select("doc_id", "text").mapInArrow(_collapsed, _SCHEMA)


def describe_runs(found: DataFrame) -> DataFrame:
    """One line on each text searched by ``collapse_runs``: its longest run, and digests of all runs and of what is kept.

    Of equally long runs the one that starts first counts.  The exponent says how often the period fits in the run.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.select("doc_id", "text", "runs", longest.alias("best"))
    start, length, period = -F.col("best.before"), F.col("best.length"), -F.col("best.shorter")
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
