"""Near duplicates by SimHash fingerprints, found in BK-trees.

A fingerprint has a bit where more than half of a text's shingle hashes have it.
Fingerprints within the radius are linked, and documents are grouped by the links.

Two fingerprints that differ in at most r bits agree in two of r + 2 slices of the
word at least.  So all distinct fingerprints are dealt to shards by each pair of
slices, and a BK-tree per shard finds every link.  The children of a tree's
node are keyed by their distance to it, and a search follows only the edges
within the radius of its own distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar.llm.common import read_table, shuffle_partitions, stored
from vigistar.llm.components import connected
from vigistar.llm.grouped import whole_groups

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Comparisons that a search makes at a time.
COMPARISONS = 20_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in
                       zip(starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())], "<u8")
    bits = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of each text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, fingerprint long")


class BKForest:
    """One BK-tree for each group of distinct fingerprints, all grown and searched together."""

    def __init__(self, group: np.ndarray, prints: np.ndarray):
        """``group`` must be sorted."""
        self.prints = prints
        n = len(prints)
        start = np.r_[True, group[1:] != group[:-1]]
        self.root = np.flatnonzero(start)[np.cumsum(start) - 1]
        self.size = np.bincount(self.root, minlength=n)[self.root]
        edge = np.full(n, -1, np.int64)
        at, left = self.root.copy(), np.flatnonzero(~start)
        while len(left):
            key = at[left] * 65 + np.bitwise_count(prints[left] ^ prints[at[left]])
            _, first, inverse = np.unique(key, return_index=True, return_inverse=True)
            edge[left[first]] = key[first]
            at[left] = left[first][inverse]
            rest = np.ones(len(left), bool)
            rest[first] = False
            left = left[rest]
        self.children = np.argsort(edge, kind="stable")
        self.edges = edge[self.children]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of a group within the radius, once each, in portions."""
        turns = np.cumsum(self.size, dtype=np.int64) // COMPARISONS
        for query in np.split(np.arange(len(self.root)), np.flatnonzero(np.diff(turns)) + 1):
            node = self.root[query]
            while len(query):
                apart = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
                near = (apart <= radius) & (node < query)
                if near.any():
                    yield query[near], node[near]
                low = np.searchsorted(self.edges, node * 65 + np.maximum(apart - radius, 0), "left")
                high = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), "right")
                count = high - low
                query = np.repeat(query, count)
                node = self.children[np.arange(len(query)) - np.repeat(np.cumsum(count) - count - low, count)]


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of a and b; a set's label is its smallest member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links a, b between nodes whose fingerprints differ in at most ``max_bits`` bits.

    Within a shard only links that join sets not yet joined are returned, so a
    large group of near copies gives as many links as members, and every two
    fingerprints within the radius are connected through them.
    """
    slices = max_bits + 2
    cuts = [64 * k // slices for k in range(slices + 1)]
    part = [F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
            for lo, hi in zip(cuts, cuts[1:])]
    keys = F.array(*[F.xxhash64(F.lit(i * slices + j), part[i], part[j]) for i, j in combinations(range(slices), 2)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            shard, prints, node = (table[c].to_numpy() for c in ("shard", "fingerprint", "node"))
            shared = np.zeros(len(shard), bool)
            shared[1:] = shard[1:] == shard[:-1]
            shared[:-1] |= shared[1:]
            shard, prints, node = shard[shared], prints[shared].view(np.uint64), node[shared]
            label = np.arange(len(shard))
            if len(shard):
                for a, b in BKForest(shard, prints).links(max_bits):
                    label = _joined(label, a, b)
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[label[moved]])], ["a", "b"])

    return (nodes.select("node", "fingerprint", F.explode(keys).alias("shard"))
            .repartition(shuffle_partitions(nodes.sparkSession), "shard").sortWithinPartitions("shard")
            .mapInArrow(search, "a long, b long"))


def group_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable through links.

    Texts without words (null, empty, blank) have fingerprint zero and are linked
    like others.  Equal fingerprints are one node, so copies never multiply links.
    Rows without doc_id get a component but never name one, unless none has an id.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    found = connected(near_links(nodes.filter("node is not null"), max_bits))
    named = (nodes.join(found, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, fingerprints as hexadecimal text."""
    return (group_near_copies(read_table(spark, tables_dir, "documents"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
