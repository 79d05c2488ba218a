"""Find repeated windows of fixed length without listing every window.

A window is a number of consecutive units (bytes or words) of one document.  Each
window picks one of its own positions as its *anchor*, by a rule that looks at
nothing outside the window.  Equal windows therefore pick the same place, and the
anchors' names tell which windows can be equal at all.

Neighbouring windows mostly pick the same anchor.  They form a *run*, and
travel as one row: the anchor's name, a hash of everything the run covers, and where it
lies.  Runs that agree in both are equal as a whole.  Only runs that share their
anchor but differ in extent, which happens where repeated passages begin and end,
are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigistar.llm.common import shuffle_partitions
from vigistar.llm.grouped import whole_groups

#: Windows that are looked at together.
SLICE = 1 << 15
#: Flags in the last bits of a run's place.
SETTLED, TWICE = 1, 2
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

RUNS = "name long, extent long, doc_id long, place long"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_POWERS: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if (base, n) not in _POWERS:
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        _POWERS[base, n] = np.multiply.accumulate(powers)
    return _POWERS[base, n]


class SpanHash:
    """Hashes of any span of a sequence of 64-bit units, from one pass over it."""

    def __init__(self, units: np.ndarray):
        n = len(units)
        size = 1 << (n + 1).bit_length()
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(units * _powers(_BASE, size)[:n], out=self.sums[1:])
        self.shift = _powers(_BASE_INVERSE, size)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])


@dataclass
class Units:
    """The units of several documents in one row, as an anchor rule sees them.

    ``priority`` orders the positions; ``names`` says what lies there; ``content``
    has a hash per unit, which may cover the following ``reach - 1`` units as well.
    """

    priority: np.ndarray
    names: np.ndarray
    content: np.ndarray
    reach: int = 1


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum over each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - width + span], values[width - span:]) if span < width else values


def runs(units: Units, ends: np.ndarray, window: int, first: int, last: int) -> tuple[np.ndarray, ...]:
    """document, start, number of windows, name and extent hash of each run.

    ``ends`` has the end of each document.  A window takes the position with the lowest
    priority between its positions ``first`` and ``last``, the leftmost of equals.
    """
    n = len(units.priority)
    if n < window:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    ranked = (units.priority & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    anchor = (_lowest(ranked[first:], last - first + 1)[:n - window + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:n - window + 1]
    inside = np.arange(n - window + 1) + window <= ends[doc]
    start = np.flatnonzero(inside & np.r_[True, (anchor[1:] != anchor[:-1]) | ~inside[:-1]])
    stop = np.flatnonzero(inside & np.r_[(anchor[1:] != anchor[:-1]) | ~inside[1:], True])
    count = stop - start + 1
    extent = SpanHash(units.content).of(start, stop + window - units.reach + 1)
    return doc[start], start, count, units.names[anchor[start]], extent


def slices(lengths: np.ndarray, window: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Cut documents laid end to end into pieces that share ``window - 1`` units, so no window is lost.

    Yields start and end of a piece and the ends of the documents in it, from its start.
    """
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    for at in range(0, total, SLICE):
        stop = min(total, at + SLICE + window - 1)
        yield at, stop, np.clip(ends, at, stop) - at


def run_rows(doc_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, names: np.ndarray,
             extents: np.ndarray) -> pa.RecordBatch:
    """Rows of runs, in which equal runs are settled already.

    Of equal runs the first in order of document and place goes on under their name, marked
    if there are several.  The others are marked as settled and get names of their own, so
    that a passage which very many documents share doesn't gather in one task.
    """
    order = np.lexsort((starts, doc_ids, extents, names))
    doc_ids, starts, counts, names, extents = (x[order] for x in (doc_ids, starts, counts, names, extents))
    again = np.zeros(len(order), bool)
    again[1:] = (names[1:] == names[:-1]) & (extents[1:] == extents[:-1])
    several = np.r_[again[1:], False][:len(order)]
    place = (starts << 20) | (counts << 2) | np.where(again, SETTLED, 0) | np.where(several & ~again, TWICE, 0)
    own = mix(doc_ids.view(np.uint64) ^ mix(starts.view(np.uint64)))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(again, own, names).view(np.int64)), pa.array(extents.view(np.int64)),
         pa.array(doc_ids), pa.array(place)], ["name", "extent", "doc_id", "place"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "name"):
        name = table["name"].to_numpy()
        shared = np.r_[False, name[1:] == name[:-1]]
        shared |= np.r_[shared[1:], False]
        place = table["place"].to_numpy()
        kept = np.flatnonzero(shared | (place & (SETTLED | TWICE) != 0))
        name, extent, doc_id, place = (table[c].to_numpy()[kept] for c in ("name", "extent", "doc_id", "place"))
        order = np.lexsort((place, doc_id, extent, name))
        name, extent, doc_id, place = name[order], extent[order], doc_id[order], place[order]
        same_name = np.r_[False, name[1:] == name[:-1]][:len(name)]
        same = same_name & np.r_[False, extent[1:] == extent[:-1]][:len(name)]
        again = same | (place & SETTLED != 0)
        repeated = again | np.r_[same[1:], False][:len(name)] | (place & TWICE != 0)
        # A group has several extents if a run in it starts one anew without starting the group.
        group = np.cumsum(~same_name)
        several = np.bincount(group[same_name & ~same], minlength=len(name) + 1)[group] > 0
        border = several & ~again
        out = repeated | border
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[out]) for x in (name, doc_id, place >> 20, (place >> 2) & ((1 << 18) - 1),
                                        again, repeated, border)],
            ["name", "doc_id", "start", "count", "again", "repeated", "border"])


def compare_runs(rows: DataFrame) -> DataFrame:
    """Runs that are equal to others, or share their anchor with different ones.

    Adds *again* (an earlier run is equal), *repeated* (any other run is equal) and
    *border* (other extents share the anchor, and this is the first run of its own).
    """
    return (rows.repartition(shuffle_partitions(rows.sparkSession), "name").sortWithinPartitions("name")
            .mapInArrow(_compare, "name long, doc_id long, start long, count long, "
                                  "again boolean, repeated boolean, border boolean"))


def per_document(found: DataFrame, *columns: str) -> DataFrame:
    """One row per document with its runs; a document has no more of them than units."""
    return found.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("runs"))


def with_text(docs: DataFrame, found: DataFrame, partitions: int) -> DataFrame:
    """All documents with their runs, if any.  A plan that uses this twice deals the texts by doc_id only once."""
    text = docs.select("doc_id", "text").repartition(partitions, "doc_id")
    return text.join(found.hint("shuffle_hash"), "doc_id", "left")


def covered(length: int, starts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``length`` units lie in any window of the given runs."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, np.minimum(starts, length), 1)
    np.add.at(change, np.minimum(starts + counts + window - 1, length), -1)
    return np.cumsum(change[:-1]) > 0
