"""Remove passages of benchmark items from training texts with a suffix automaton.

All items form one generalised suffix automaton over their normalised words, so
it knows every passage of every item without storing windows.  Document words are
streamed through it; the state holds the longest passage that ends at the current
word.  A passage of at least ``n`` words, or a whole shorter item, is a hit.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar.llm.common import neutral_names, read_table, stored

N_WORDS = 10
#: Documents of which more than this share is hit are dropped as a whole.
MAX_COVERAGE = 0.5
#: Words of items in one automaton.  A larger benchmark is matched in several passes.
BLOCK_WORDS = 200_000

# ASCII letters and digits and everything beyond ASCII belong to words.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                  for c in range(256))
_WORD = re.compile(rb"[^ ]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


class ItemAutomaton:
    """Generalised suffix automaton of word sequences that reports which items a match belongs to."""

    def __init__(self, items: list[tuple[str, list[bytes]]], n: int):
        self.n = n
        self.ids = [item_id for item_id, _ in items]
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, int]] = []
        short: dict[int, set[tuple[int, int]]] = {}
        for k, (_, words) in enumerate(items):
            at = 0
            for word in words:
                at = self._extend(at, word)
                ends.append((at, k))
        states = range(len(self.link))
        owners: list[set[int]] = [set() for _ in states]
        for at, k in ends:
            owners[at].add(k)
        by_length = sorted(states, key=self.length.__getitem__)
        for at in reversed(by_length):  # a passage also ends wherever a longer one that it closes ends
            if at and self.length[self.link[at]] >= n:
                owners[self.link[at]] |= owners[at]
        for k, (_, words) in enumerate(items):
            if 0 < len(words) < n:
                short.setdefault(self._state_of(words), set()).add((len(words), k))
        self.whole: list[tuple[tuple[int, int], ...]] = [() for _ in states]
        self.items: list[frozenset[int]] = [frozenset() for _ in states]
        gathered: dict[int, int] = {}
        for at in by_length[1:]:
            up = self.link[at]
            self.whole[at] = (*self.whole[up], *sorted(short.get(at, ())))
            if self.length[at] >= n:  # the state of the last n words of any match that ends here
                gathered[at] = gathered[up] if self.length[up] >= n else at
        for at, top in gathered.items():
            self.items[at] = self.items[top] if top != at else frozenset(owners[at])

    def _extend(self, last: int, word: bytes) -> int:
        """Add a word after state ``last`` and return the state of the longer sequence."""
        steps, link, length = self.steps, self.link, self.length
        if word in steps[last]:
            to = steps[last][word]
            return to if length[to] == length[last] + 1 else self._split(last, word, to)
        new = len(link)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        while last != -1 and word not in steps[last]:
            steps[last][word] = new
            last = link[last]
        if last != -1:
            to = steps[last][word]
            link[new] = to if length[to] == length[last] + 1 else self._split(last, word, to)
        return new

    def _split(self, at: int, word: bytes, to: int) -> int:
        """Give the shorter sequences of state ``to`` a state of their own."""
        steps, link, length = self.steps, self.link, self.length
        copy = len(link)
        steps.append(dict(steps[to]))
        link.append(link[to])
        length.append(length[at] + 1)
        link[to] = copy
        while at != -1 and steps[at].get(word) == to:
            steps[at][word] = copy
            at = link[at]
        return copy

    def _state_of(self, words: list[bytes]) -> int:
        at = 0
        for word in words:
            at = self.steps[at][word]
        return at

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit word ranges in order, without overlaps, and the numbers of the items that occur."""
        steps, link, lengths, n, whole = self.steps, self.link, self.length, self.n, self.whole
        root = steps[0]
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        at = length = 0
        for i, word in enumerate(words):
            if word not in root:
                at = length = 0
                continue
            while word not in steps[at]:
                at = link[at]
                length = lengths[at]
            at = steps[at][word]
            length += 1
            reach = 0
            if length >= n:
                reach = n
                found |= self.items[at]
            for size, item in whole[at]:
                if size <= length:
                    reach = max(reach, size)
                    found.add(item)
            if reach:
                start = i + 1 - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items with their words, in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("id"), "text").toLocalIterator():
        words = words_of(row["text"])
        if words and row["id"] is not None:
            block.append((row["id"], words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


#: What a search adds to the documents.
HITS = {"n_words": "long", "spans": "array<int>", "items": "array<string>"}


def find_items(docs: DataFrame, benchmark: DataFrame, n: int = N_WORDS) -> DataFrame:
    """The documents with n_words, spans (start and end word of each hit, flat) and the items that occur.

    The three replace columns of these names.
    Null texts have no words.  Items without words, or without item_id, match nothing.
    Repeated rows on either side change nothing but the number of rows returned.
    """
    spark = docs.sparkSession
    none = {"n_words": F.lit(0), "spans": F.array(), "items": F.array()}
    found = docs.drop(*HITS).select("*", *[none[c].cast(kind).alias(c) for c, kind in HITS.items()])
    for number, block in enumerate(_blocks(benchmark)):
        automaton = spark.sparkContext.broadcast(cloudpickle.dumps(ItemAutomaton(block, n)))
        found = (stored(found, "item-hits") if number else found).mapInArrow(_matcher(automaton), found.schema)
    return found


def _matcher(automaton):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pickle.loads(automaton.value)
        for batch in batches:
            counts, spans, items = [], [], []
            for text, old, names in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(),
                                        batch["items"].to_pylist()):
                words = words_of(text)
                hit, found = known.match(words)
                counts.append(len(words))
                spans.append([x for s in _union(hit, old) for x in s] if old else [x for s in hit for x in s])
                items.append(sorted({*names, *(known.ids[k] for k in found)}))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-len(HITS)], pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))], batch.schema.names)
    return match


def _union(hit: list[tuple[int, int]], old: list[int]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted([*hit, *zip(old[::2], old[1::2])]):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the hit word ranges out of the texts, and leave out what the search added."""
    for batch in batches:
        texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            if spans:
                raw = text.encode()
                ends = [m.span() for m in _WORD.finditer(raw.translate(_TO_WORDS))]
                kept, at = [], 0
                for first, last in zip(spans[::2], spans[1::2]):
                    kept.append(raw[at:ends[first][0]])
                    at = ends[last - 1][1]
                text = b"".join([*kept, raw[at:]]).decode()
            texts.append(text)
        names = batch.schema.names[:-len(HITS)]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in names],
                                         names)


def hit_words(spans: str = "spans"):
    """Number of hit words: the ends of all ranges minus their starts."""
    return F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"),
                       lambda total, x: total + x)


def decontaminate(docs: DataFrame, benchmark: DataFrame, n: int = N_WORDS,
                  max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The documents, with all their columns, without benchmark passages.

    Passages are cut out.  A document of which more than ``max_coverage`` of the
    words are hit goes as a whole.  Documents without a hit keep their text as it is.
    """
    own = neutral_names(docs)
    hits = find_items(own, benchmark, n)
    return (hits.filter(hit_words() <= F.col("n_words") * F.lit(float(max_coverage)))
            .mapInArrow(_without_spans, own.schema).toDF(*docs.columns))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, over whole texts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = find_items(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = hit_words()
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))
