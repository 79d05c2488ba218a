"""Line deduplication that can be undone: cuckoo filters in front of exact reference counts.

The index keeps one row per document and distinct line key (a *reference*), and
per shard of keys a cuckoo filter of two to three bytes per key.  Whether a new
line was seen before is asked of the filter.  *No* is certain and needs no
further look; most lines end here.  *Perhaps* sends the key to the exact
table, which counts its references and names the document that keeps the line.

Deleting documents removes their references, and from each load's filter the keys that
nothing in this load refers to any more.  A line whose keeper is deleted then stays in the
next document that has it.

Input batches send a shard one row per distinct key, so a line that a third of
all documents share costs a shard one row per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vigistar.llm.common import neutral_names, read_table, shuffle_partitions, stored

#: White space that a line key has at neither end.
BLANKS = " \t\n\v\f\r"
MIN_CHARS = 10
SLOTS = 4
DOCS_PER_SHARD = 20_000
_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class CuckooFilter:
    """A set of 64-bit keys kept as 16-bit fingerprints in two possible buckets each.

    Whole arrays are added, looked up and removed at a time.  A key that was
    added is always found; another is found with a chance of about 1 in 8,000.
    """

    def __init__(self, capacity: int):
        self.n_buckets = 1 << max(4, int(np.ceil(np.log2(max(capacity, 1) / (SLOTS * 0.8)))))
        self.table = np.zeros((self.n_buckets, SLOTS), np.uint16)
        self.rng = np.random.default_rng(7)

    def dump(self) -> bytes:
        return self.table.tobytes()

    @classmethod
    def load(cls, table: bytes) -> CuckooFilter:
        self = cls(1)
        self.table = np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy()
        self.n_buckets = len(self.table)
        return self

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (keys >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        return prints, (keys & np.uint64(self.n_buckets - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        jump = (prints.astype(np.int64) * 0x5BD1E995) >> 7
        return (bucket ^ jump) & (self.n_buckets - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first = self._places(keys)
        found = (self.table[first] == prints[:, None]).any(axis=1)
        found |= (self.table[self._other(first, prints)] == prints[:, None]).any(axis=1)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys.  Those without a free slot push others to their second bucket."""
        prints, bucket = self._places(keys)
        for turn in range(2000):
            if not len(prints):
                return
            order = np.argsort(bucket, kind="stable")
            prints, bucket = prints[order], bucket[order]
            start = np.r_[True, bucket[1:] != bucket[:-1]]
            place = np.arange(len(bucket)) - np.flatnonzero(start)[np.cumsum(start) - 1]
            free = self.table[bucket] == 0
            has_slot = place < free.sum(axis=1)
            slot = np.argmax(np.cumsum(free, axis=1) == (place + 1)[:, None], axis=1)
            self.table[bucket[has_slot], slot[has_slot]] = prints[has_slot]
            prints, bucket, start = prints[~has_slot], bucket[~has_slot], place[~has_slot]
            if turn:  # both buckets are full: one key of each bucket takes the slot of another
                lead = np.r_[True, bucket[1:] != bucket[:-1]][:len(bucket)]
                victim = self.rng.integers(0, SLOTS, int(lead.sum()))
                out = self.table[bucket[lead], victim].copy()
                self.table[bucket[lead], victim] = prints[lead]
                prints[lead] = out
            bucket = self._other(bucket, prints)
        raise OverflowError("the filter is too small for its keys")

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added, one fingerprint each."""
        for fingerprint, first in zip(*self._places(keys)):
            for b in (first, self._other(np.array([first]), np.array([fingerprint]))[0]):
                at = np.flatnonzero(self.table[b] == fingerprint)
                if len(at):
                    self.table[b, at[0]] = 0
                    break


def line_keys(text: str | None, min_chars: int = MIN_CHARS) -> tuple[list[str], list[bytes | None]]:
    """The lines of a text and the 16-byte key of each; None for lines too short to compare."""
    lines = (text or "").split("\n")
    keys: list[bytes | None] = []
    for line in lines:
        bare = line.strip(BLANKS)
        keys.append(hashlib.blake2b(bare.translate(_UPPER_TO_LOWER).encode(), digest_size=16).digest()
                    if len(bare) >= min_chars else None)
    return lines, keys


_SCHEMA = "shard int, high long, low long, doc_id long"
#: References that are gathered before equal keys among them are merged.
MERGE_ROWS = 1_000_000


def references(docs: DataFrame, shards: int, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document and distinct line key of at least ``min_chars`` code points."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if doc_id is not None:
                    own = {k for k in line_keys(text, min_chars)[1] if k}
                    keys.extend(own)
                    ids.extend([doc_id] * len(own))
            both = np.frombuffer(b"".join(keys), ">i8").astype(np.int64).reshape(-1, 2)
            shard = (both[:, 1].view(np.uint64) >> np.uint64(20)) % np.uint64(shards)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.astype(np.int32)), pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy()),
                 pa.array(ids, pa.int64())], ["shard", "high", "low", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(read, _SCHEMA)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """shard, high, low and n: the distinct keys of about a million references at a time."""

    def merge(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        keys = pa.Table.from_batches(parts).group_by(["shard", "high", "low"]).aggregate([([], "count_all")])
        return keys.rename_columns(["shard", "high", "low", "n"]).combine_chunks().to_batches()

    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= MERGE_ROWS:
            yield from merge(waiting)
            waiting, rows = [], 0
    if rows:
        yield from merge(waiting)


def _mix(keys: pd.DataFrame) -> np.ndarray:
    high, low = keys["high"].to_numpy(np.int64), keys["low"].to_numpy(np.int64)
    return high.view(np.uint64) ^ (low.view(np.uint64) << np.uint64(1))


def _meet(filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    """Ask a shard's filters for the keys of a load, then add the new ones as one more filter.

    Returns the keys that were perhaps seen before, and the new filter in a row of its own.
    """
    if not len(keys):
        return pd.DataFrame({"shard": [], "high": [], "low": [], "filter": []})
    mixed = _mix(keys)
    perhaps = (keys["n"].to_numpy() > 1) | keys.duplicated(["high", "low"], keep=False).to_numpy()
    for stored_filter in filters["filter"]:
        perhaps |= CuckooFilter.load(stored_filter).contains(mixed)
    # Every key gets a fingerprint of its own, also beside an equal one, so that its removal takes no other's.
    distinct = mixed[~keys.duplicated(["high", "low"]).to_numpy()]
    own = CuckooFilter(len(distinct))
    for at in range(0, len(distinct), MERGE_ROWS // 8):
        own.add(distinct[at:at + MERGE_ROWS // 8])
    out = keys.loc[perhaps, ["shard", "high", "low"]].drop_duplicates()
    last = pd.DataFrame({"shard": [keys["shard"].iloc[0]], "high": [None], "low": [None], "filter": [own.dump()]})
    return pd.concat([out.assign(filter=None).astype(object), last.astype(object)])


def _forget(filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    """The filter of one shard and load without keys that nothing in this load refers to any more."""
    out = []
    for stored_filter in filters["filter"]:
        one = CuckooFilter.load(stored_filter)
        one.remove(_mix(keys))
        out.append(one.dump())
    return pd.DataFrame({"shard": filters["shard"], "load": filters["load"], "filter": out})


@dataclass
class LineIndex:
    """References, filters and the keys that the filters reported as repeated.  All three are stored tables."""

    shards: int
    refs: DataFrame
    filters: DataFrame
    repeated: DataFrame
    min_chars: int = MIN_CHARS
    #: Loads so far.  References and filters have the number of theirs.
    loads: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, shards: int, min_chars: int = MIN_CHARS) -> LineIndex:
        return cls(shards, spark.createDataFrame([], f"{_SCHEMA}, load int"),
                   spark.createDataFrame([], "shard int, load int, filter binary"),
                   spark.createDataFrame([], "high long, low long"), min_chars)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents whose doc_id is not in the index yet."""
        load = F.lit(self.loads)
        new = stored(references(docs, self.shards, self.min_chars), "line-refs")
        keys = new.mapInArrow(_merged, "shard int, high long, low long, n long")
        met = stored(self.filters.groupBy("shard").cogroup(keys.groupBy("shard"))
                     .applyInPandas(_meet, "shard int, high long, low long, filter binary"), "line-filters")
        return LineIndex(self.shards, self.refs.union(new.withColumn("load", load)),
                         self.filters.union(met.filter("filter is not null").select("shard", load.alias("load"), "filter")),
                         self.repeated.union(met.filter("filter is null").select("high", "low")), self.min_chars,
                         self.loads + 1)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Take documents out again; their lines stay where other documents hold them."""
        ids = doc_ids.select("doc_id").distinct()
        refs = stored(self.refs.join(ids, "doc_id", "left_anti").select(self.refs.columns), "line-refs")
        key = ["shard", "load", "high", "low"]
        gone = self.refs.join(ids, "doc_id", "left_semi").select(key).distinct().join(refs, key, "left_anti")
        filters = stored(self.filters.groupBy("shard", "load").cogroup(gone.groupBy("shard", "load"))
                         .applyInPandas(_forget, "shard int, load int, filter binary"), "line-filters")
        return LineIndex(self.shards, refs, filters, self.repeated, self.min_chars, self.loads)

    def lost_lines(self) -> DataFrame:
        """high, low, doc_id: the lines each document loses because a smaller doc_id keeps them."""
        held = self.refs.join(self.repeated.distinct(), ["high", "low"], "left_semi")
        counts = held.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("keeper"))
        return (held.join(counts.filter("n_docs > 1"), ["high", "low"]).filter("doc_id > keeper")
                .select("high", "low", "doc_id"))


def drop_lines(docs: DataFrame, lost: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """All columns of the documents, texts without the lost lines, n_lines and n_dropped."""
    own = neutral_names(docs)
    names = [*own.columns, "n_lines", "n_dropped"]

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, gone in zip(batch["text"].to_pylist(), batch["lost"].to_pylist()):
                if gone:
                    gone = set(gone)
                    lines, keys = line_keys(text, min_chars)
                    kept = [line for line, key in zip(lines, keys) if key not in gone]
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(kept))
                    texts.append("\n".join(kept))
                else:
                    n_lines.append((text or "").count("\n") + 1)
                    n_dropped.append(0)
                    texts.append(text or "")
            new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()),
                   "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch[c] for c in names], names)

    key = F.unhex(F.concat(*[F.lpad(F.hex(c), 16, "0") for c in ("high", "low")]))
    per_doc = lost.groupBy("doc_id").agg(F.collect_list(key).alias("lost"))
    counts = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    return (own.join(per_doc.hint("shuffle_hash"), "doc_id", "left")
            .mapInArrow(rebuild, StructType([*own.schema, *counts]))
            .toDF(*docs.columns, "n_lines", "n_dropped"))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep each repeated line only in the smallest doc_id that holds it.

    Returns all columns of the documents with n_lines (before) and n_dropped, which replace
    columns of these names.  Null and empty texts are one empty line.  All lines of a key count, also several in one document:
    the keeper retains them all.  Rows without doc_id lose nothing and take nothing
    from others; rows that share a doc_id are parts of one document.
    """
    shards = max(shuffle_partitions(docs.sparkSession), docs.count() // DOCS_PER_SHARD + 1)
    index = LineIndex.empty(docs.sparkSession, shards, min_chars).insert(docs)
    return drop_lines(docs.drop("n_lines", "n_dropped"), index.lost_lines(), min_chars)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line deduplication of all documents: line counts and a digest of what is kept."""
    return (dedup_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
