"""Find word sequences that occur together more often than their parts would suggest.

Texts are divided into shards of about half a million words of one language.  A shard gets an index that
answers in both directions: for a phrase, which words come before it and after it, and how often.
The index is the Burrows-Wheeler transform of the shard's word numbers and of their reverse.  It is sorted by as many
words as the longest phrase has, which is all that such phrases need.  Phrases grow word by word, all of a shard at once, and
the shards' counts are added up.

A phrase is as frequent as its rarest part at most.  So words, then pairs and so on, that are rare in
the whole corpus are left out before longer phrases are listed.  Shards learn this from bit tables of
bounded size.  False hits cost time only, as the sums of all shards decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigistar.llm.common import read_table, stored
from vigistar.llm.passages import mix

#: Words of the longest phrase, and occurrences of the rarest one.
LONGEST = 4
MIN_COUNT = 30
#: A phrase is left out if a longer one has this percentage of its occurrences.
ABSORBED = 80
#: Phrases of each language that are reported.
TOP = 2000
SHARD_WORDS = 1 << 19
#: Bits of a phrase's hash that travel to be counted.
MARK = np.uint64((1 << 40) - 1)
#: Texts that are unpacked together, and rows that leave a task together.
TEXTS = 100
ROWS = 1 << 17
#: Bits of a table of frequent phrases for each of them, and in all at most: 16 MB.
BITS_EACH, MAX_BITS = 16, 1 << 27
UNKNOWN_LANGUAGE = "und"

_BREAKS = re.compile(rb"[.,;:!?\n-\r]")


class _Numbers(dict):
    """Numbers words as they come; 0 is a break that no phrase reaches over."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _code_type(n_words: int) -> type:
    """Type in which a shard's word numbers are stored."""
    return np.uint16 if n_words < 1 << 16 else np.uint32


def _shard_row(lang: str, numbers: _Numbers, parts: list[np.ndarray]) -> pa.RecordBatch:
    codes = np.concatenate(parts)
    counts = np.bincount(codes, minlength=len(numbers))
    seed = xxhash.xxh3_64_intdigest(lang)
    words = list(numbers)[1:]
    marks = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words], np.uint64) & MARK
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]), pa.array([[w.decode() for w in words]], pa.list_(pa.string())),
         pa.array([counts[1:]], pa.list_(pa.int64())), pa.array([marks.view(np.int64)], pa.list_(pa.int64())),
         pa.array([codes.astype(_code_type(len(words))).tobytes()], pa.binary())], ["lang", "words", "counts", "marks", "codes"])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shards: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
    size = 0
    for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            words = _BREAKS.sub(b" . ", (text or "").encode().lower()).split()
            if not words:
                continue
            numbers, parts = shards.setdefault(lang, (_Numbers({b".": 0}), []))
            parts += [np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)]
            size += len(words)
            if size >= SHARD_WORDS:
                yield from (_shard_row(name, *shard) for name, shard in shards.items())
                shards, size = {}, 0
    yield from (_shard_row(name, *shard) for name, shard in shards.items())


def shard_texts(docs: DataFrame) -> DataFrame:
    """Rows of many texts of one language: their distinct words with counts and hashes, and all words as numbers."""
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    return texts.mapInArrow(_encode, "lang string, words array<string>, counts array<long>, marks array<long>, "
                                     "codes binary")


class _Direction:
    """Places of a sequence sorted by the next LONGEST numbers, and the number before each."""

    def __init__(self, codes: np.ndarray):
        width = int(codes.max(initial=1)).bit_length()
        padded = np.r_[codes, np.zeros(LONGEST, np.int64)]
        keys = [np.zeros(len(codes), np.int64)]
        for k in range(LONGEST):
            if (k % (63 // width)) == 0 and k:
                keys.append(np.zeros(len(codes), np.int64))
            keys[-1] = (keys[-1] << width) | padded[k:k + len(codes)]
        order = np.argsort(keys[0], kind="stable") if len(keys) == 1 else np.lexsort(keys[::-1])
        self.before = codes[order - 1].astype(np.int32)

    @cached_property
    def step(self) -> np.ndarray:
        """Where the place before each place stands in the order."""
        step = np.empty(len(self.before), np.int32)
        step[np.argsort(self.before, kind="stable")] = np.arange(len(step), dtype=np.int32)
        return step


@dataclass
class Phrases:
    """Phrases of equal length: their words, how often they occur, and where that is in the order of either direction."""

    words: np.ndarray
    count: np.ndarray
    at: tuple[np.ndarray, np.ndarray]

    def take(self, chosen: np.ndarray) -> Phrases:
        return Phrases(self.words[chosen], self.count[chosen], (self.at[0][chosen], self.at[1][chosen]))


class PhraseIndex:
    """All phrases of a sequence of numbers, in which 0 is a break."""

    def __init__(self, codes: np.ndarray):
        codes = np.r_[0, codes, 0].astype(np.int64)
        self.codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
        self.symbols = int(self.codes.max()) + 1

    @cached_property
    def forward(self) -> _Direction:
        return _Direction(self.codes)

    @cached_property
    def backward(self) -> _Direction:
        return _Direction(self.codes[::-1])

    def words(self) -> Phrases:
        count = np.bincount(self.codes)
        at = np.cumsum(count) - count
        present = np.flatnonzero(count[1:]) + 1
        return Phrases(present[:, None], count[present], (at[present], at[present]))

    def extend(self, phrases: Phrases, left: bool) -> Phrases:
        """Every phrase with every word that comes before it, or after it."""
        side, here, there = (self.forward, 0, 1) if left else (self.backward, 1, 0)
        old = np.repeat(np.arange(len(phrases.count)), phrases.count)
        first = np.cumsum(phrases.count) - phrases.count
        places = np.arange(len(old)) + (phrases.at[here] - first)[old]
        key = old * self.symbols + side.before[places]
        order = np.argsort(key, kind="stable")
        key = key[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        old, word = np.divmod(key[starts], self.symbols)
        at = [side.step[places[order[starts]]], phrases.at[there][old] + starts - first[old]]
        columns = [word[:, None], phrases.words[old]]
        longer = Phrases(np.concatenate(columns if left else columns[::-1], 1), np.diff(starts, append=len(key)),
                         (at[here], at[there]))
        return longer.take(word > 0)


class _Frequent:
    """A table of bits that are set for all frequent phrases, and for few others."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, phrases: DataFrame) -> _Frequent:
        bits = 1 << 15
        while bits < min(BITS_EACH * phrases.count(), MAX_BITS):
            bits *= 2
        place = F.pmod("mark", F.lit(bits)) + 1
        table = np.zeros(bits // 8, np.uint8)
        blocks = phrases.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        for row in blocks.collect():
            start = (row["block"] - 1) << 12
            part = np.frombuffer(row["bits"], np.uint8)
            table[start:start + len(part)] = part
        return cls(table)

    def has(self, marks: np.ndarray) -> np.ndarray:
        place = marks.view(np.int64) % (8 * len(self.table))
        return (self.table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch[name][k] for name in batch.schema.names}


def _marks_of(words: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Hashes of phrases, from the hashes of their words."""
    found = marks[words[:, 0]]
    for column in words.T[1:]:
        found = mix(found * np.uint64(3) + marks[column]) & MARK
    return found


class _Shard:
    """One shard without the words that are rare in the whole corpus."""

    def __init__(self, row: dict, frequent: list[_Frequent]):
        marks = np.array(row["marks"].values, np.int64).view(np.uint64)
        self.kept = frequent[0].has(marks)
        number = np.r_[0, np.where(self.kept, np.cumsum(self.kept), 0)]
        codes = number[np.frombuffer(row["codes"].as_buffer(), _code_type(len(marks)))]
        self.marks = np.r_[np.zeros(1, np.uint64), marks[self.kept]]
        self.counts = np.bincount(codes, minlength=len(self.marks))
        if len(frequent) > 1:
            # Words that form no frequent pair where they stand are in no longer phrase there.
            pairs = np.stack([codes[:-1], codes[1:]], 1)
            joined = frequent[1].has(_marks_of(pairs, self.marks)) & (pairs > 0).all(1)
            codes = np.where(np.r_[joined, False] | np.r_[False, joined], codes, 0)
        self.index = PhraseIndex(codes)
        self.frequent = frequent

    def phrases(self) -> Iterator[Phrases]:
        """Phrases of one word, two words and so on, up to one word more than the longest known to be frequent."""
        present = np.flatnonzero(self.counts[1:]) + 1
        yield Phrases(present[:, None], self.counts[present], ())
        found = self.index.words()
        for length in range(2, min(len(self.frequent) + 1, LONGEST) + 1):
            left = length % 2 == 0
            found = self.index.extend(found, left)
            if length > 2:
                other = found.words[:, :-1] if left else found.words[:, 1:]
                found = found.take(self.frequent[length - 2].has(_marks_of(other, self.marks)))
            if length <= len(self.frequent):
                found = found.take(self.frequent[length - 1].has(_marks_of(found.words, self.marks)))
            yield found


def _next_marks(frequent: list[_Frequent]):
    """Hashes of phrases that are one word longer than those known to be frequent, with their occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            shard = _Shard(row, frequent)
            *_, last = shard.phrases()
            marks = _marks_of(last.words, shard.marks).view(np.int64)
            for at in range(0, len(marks), ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(marks[at:at + ROWS]), pa.array(last.count[at:at + ROWS])],
                                                 ["mark", "f"])
    return count


def _texts(frequent: list[_Frequent]):
    """Texts of all frequent phrases, with their occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            shard = _Shard(row, frequent)
            words = row["words"].values.filter(pa.array(shard.kept))
            for found in shard.phrases():
                for at in range(0, len(found.count), ROWS):
                    text = pc.binary_join_element_wise(
                        *[words.take(pa.array(w - 1)) for w in found.words[at:at + ROWS].T], " ")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["lang"].as_py()] * len(text), pa.string()), text, pa.array(found.count[at:at + ROWS])],
                        ["lang", "phrase", "f"])
    return count


def count_phrases(shards: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """lang, phrase and f for all phrases of up to LONGEST words with at least ``min_count`` occurrences.

    Hashes are counted first, length by length.  Phrases that share a hash only make its sum larger, so
    no frequent one is missed.  Then the texts of what may be frequent are counted.
    """
    each = F.explode(F.arrays_zip("marks", "counts")).alias("w")
    marks = shards.select(each).select(F.col("w.marks").alias("mark"), F.col("w.counts").alias("f"))
    frequent: list[_Frequent] = []
    while True:
        enough = marks.groupBy("mark").agg(F.sum("f").alias("f")).filter(F.col("f") >= min_count).select("mark")
        frequent.append(_Frequent.of(stored(enough, "frequent-phrases")))
        if len(frequent) == LONGEST:
            break
        marks = shards.select("marks", "codes").mapInArrow(_next_marks(list(frequent)), "mark long, f long")
    return stored(shards.drop("counts").mapInArrow(_texts(frequent), "lang string, phrase string, f long")
                  .groupBy("lang", "phrase").agg(F.sum("f").alias("f")).filter(F.col("f") >= min_count), "phrases")


def score_phrases(counts: DataFrame, absorbed: int = ABSORBED) -> DataFrame:
    """lang, phrase, a, l, r and score of every phrase that no longer one stands for.

    ``counts`` has lang, phrase and f for phrases and all their parts.  A phrase is cut in two where its parts
    predict each other least; l and r count these parts, a the phrase.  The score is a million if the parts never occur
    apart.
    """
    words = F.split("phrase", " ")
    phrases = counts.withColumn("words", words).filter(F.size("words") > 1)
    long = phrases.filter(F.size("words") > 2)
    inner = [F.slice("words", start, F.size("words") - 1) for start in (1, 2)]
    longer = (long.select("lang", F.explode(F.array(*[F.array_join(w, " ") for w in inner])).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    alone = (phrases.join(longer, ["lang", "phrase"], "left")
             .filter(F.coalesce(F.col("longer").cast("decimal(20,0)") * 100 < F.col("f").cast("decimal(20,0)") * absorbed,
                                F.lit(True))))
    cuts = alone.select("lang", "phrase", F.col("f").alias("a"), "words",
                        F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    return (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def find_collocations(docs: DataFrame, min_count: int = MIN_COUNT, absorbed: int = ABSORBED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n (words of the language) and score.

    A-Z count as a-z, and no phrase reaches over punctuation or a line's end.  Null texts and empty ones have no words, a null
    lang is 'und', and repeated rows count every time.  Texts are counted whole, however long.  Equal
    scores are ordered by a, then by phrase.  Other columns don't matter, and an empty table gives no phrases.
    """
    shards = stored(shard_texts(docs), "phrase-shards")
    total = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x)).alias("n"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (score_phrases(count_phrases(shards, min_count), absorbed)
            .withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                           F.col("score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of each language in all documents."""
    return find_collocations(read_table(spark, tables_dir, "documents"))
