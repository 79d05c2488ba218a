"""Identify the language of texts with error-correcting output codes.

Every language has a codeword of bits.  For each bit, a linear classifier over hashed
letter n-grams tells the languages with a one from those with a zero.  A text gets the
language whose codeword its classifiers' answers miss by the smallest loss, so a few
classifiers may be wrong.  Each answer weighs as much as its classifier can be
relied on for that language.  A text that seems to be partly in
another language is flagged as ambiguous.

Learning is one pass: n-gram counts of each language, added up over all training texts.
The classifiers' weights follow from these counts on the driver; their size depends on the
number of languages only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from vigistar.llm.common import read_table, shuffle_partitions

#: Lengths, in bytes, of the n-grams, and hash buckets for each length.
NGRAMS = (2, 3, 4)
BUCKETS = 1 << 15
#: Up to so many languages every possible split into two groups is a bit.
EXHAUSTIVE = 5
#: Bytes of texts, and words, that are looked at together.
PIECE, SLICE = 1 << 24, 1 << 18
#: Evidence of one n-gram, at most: a few rare ones don't outvote the rest of a text.
MAX_EVIDENCE = 3.0
#: A text is ambiguous if less of it than this seems to be in its language rather than in another one,
#: or if the confidence is lower.
CLEAR = 0.75
#: N-grams of a text on which a classifier's reliability is judged.
TYPICAL_NGRAMS = 60
UNDETERMINED = "und"
_FIXED_POINT = 1 << 16


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """n rows of +1 and -1: the bits of each language.

    For few languages the code has every split into two groups once.  For more, it is the best of several
    random codes, by the smallest number of bits in which two languages differ.
    """
    if n < 2:
        return np.ones((n, 0), np.int64)
    if n <= EXHAUSTIVE:
        splits = np.arange(1, 1 << (n - 1))
        return 1 - 2 * ((splits[None, :] >> np.arange(n)[:, None]) & 1)
    length = 6 * int(np.ceil(np.log2(n)))
    rng = np.random.default_rng(seed)
    best, widest = None, -1
    for _ in range(50):
        code = rng.choice((-1, 1), (n, length))
        apart = (length - code @ code.T) // 2 + length * np.eye(n, dtype=np.int64)
        varied = np.abs(code.sum(0)).max() < n
        if varied and apart.min() > widest:
            best, widest = code, apart.min()
    return best


#: Digits, punctuation and control characters all count as a space.
_LETTERS = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)),
                    np.arange(256), 32).astype(np.uint32)


def word_ngrams(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of the words' n-grams, one array for each length, and the words they belong to.

    A word has a space at either end.
    """
    raw = [f" {w} ".encode() for w in words]
    word = np.repeat(np.arange(len(raw)), [len(w) for w in raw])
    letters = np.r_[_LETTERS[np.frombuffer(b"".join(raw), np.uint8)], np.full(max(NGRAMS), 32, np.uint32)]
    next_word = np.r_[word, np.full(max(NGRAMS), len(raw))]
    code = np.zeros(len(word), np.uint32)
    blank = (letters[:-1] == 32) & (letters[1:] == 32)
    for n in range(max(NGRAMS)):
        code = (code << np.uint32(8)) | letters[n:n + len(word)]
        if n + 1 in NGRAMS:
            inside = (next_word[n:n + len(word)] == word) & ~blank[:len(word)]
            bucket = (code[inside] * np.uint32(0x9E3779B1)) >> np.uint32(33 - BUCKETS.bit_length())
            yield bucket.astype(np.int64) + NGRAMS.index(n + 1) * BUCKETS, word[inside]


class Words:
    """The words of some texts as numbers into the list of distinct ones."""

    def __init__(self, texts: pa.Array):
        words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
        self.counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        encoded = words.flatten().dictionary_encode()
        self.codes = encoded.indices.to_numpy(zero_copy_only=False)
        self.distinct = encoded.dictionary.to_pylist()

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text the sum of its words' rows of ``values``."""
        total = np.zeros((len(self.counts), values.shape[1]), np.int64)
        text = np.repeat(np.arange(len(self.counts)), self.counts)
        for at in range(0, len(text), SLICE):
            part = text[at:at + SLICE]
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            total[part[starts]] += np.add.reduceat(values[self.codes[at:at + SLICE]], starts, axis=0)
        return total


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about equally many bytes; a longer text has a piece of its own."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // PIECE, prepend=0)).tolist()
        for at, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            if stop > at:
                yield batch.slice(at, stop - at)


def _count_batch(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32()),
         pa.array([r[2].tobytes() for r in rows], pa.binary())], ["lang", "part", "counts"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of each language in one partition."""
    sums: dict[str, np.ndarray] = {}
    for batch in _pieces(batches):
        words = Words(batch["text"])
        grams = list(word_ngrams(words.distinct))
        langs = batch["lang"].dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy(zero_copy_only=False), words.counts)
        for k, name in enumerate(langs.dictionary.to_pylist()):
            often = np.bincount(words.codes[lang == k], minlength=len(words.distinct))
            found = sums.setdefault(name, np.zeros(BUCKETS * len(NGRAMS), np.int64))
            for bucket, word in grams:
                found += np.bincount(bucket, often[word], len(found)).astype(np.int64)
    for name, found in sums.items():
        yield _count_batch([(name, k, part) for k, part in enumerate(found.reshape(len(NGRAMS), BUCKETS))])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for name, k, part in zip(batch["lang"].to_pylist(), batch["part"].to_pylist(), batch["counts"]):
            found = np.frombuffer(part.as_buffer(), np.int64)
            sums[name, k] = sums[name, k] + found if (name, k) in sums else found
    yield _count_batch([(*key, part) for key, part in sums.items()])


def ngram_counts(docs: DataFrame) -> dict[str, np.ndarray]:
    """Number of occurrences of every n-gram bucket in each language."""
    schema = "lang string, part int, counts binary"
    found = (docs.filter("lang is not null and text is not null").select("text", "lang").mapInArrow(_count, schema)
             .repartition(min(64, shuffle_partitions(docs.sparkSession)), "lang", "part").mapInArrow(_add_up, schema))
    counts: dict[str, np.ndarray] = {}
    for row in found.collect():
        whole = counts.setdefault(row["lang"], np.zeros(BUCKETS * len(NGRAMS), np.int64))
        whole[row["part"] * BUCKETS:(row["part"] + 1) * BUCKETS] = np.frombuffer(row["counts"], np.int64)
    return counts


class LanguageCode:
    """Languages, their codewords, and a classifier for every bit."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(name for name, c in counts.items() if c.any())
        self.code = codewords(len(self.languages))
        n_bits = self.code.shape[1]
        self.weights = np.zeros((BUCKETS * len(NGRAMS), n_bits), np.int32)
        self.trust = np.ones(self.code.shape)
        self.typical = np.zeros((len(self.languages),) * 2)
        if not n_bits:
            return
        # Every language counts the same, however many texts it has.
        seen = np.array([counts[name] for name in self.languages], float) + 0.5
        shares = seen / seen.sum(1, keepdims=True)
        ones, zeros = self.code.T == 1, self.code.T == -1
        odds = np.log((ones @ shares) / ones.sum(1, keepdims=True))
        odds = np.clip(odds - np.log((zeros @ shares) / zeros.sum(1, keepdims=True)), -MAX_EVIDENCE, MAX_EVIDENCE)
        self.weights = np.round(odds.T * _FIXED_POINT).astype(np.int32)
        # How surely a classifier gets a typical text of a language right.
        mean = shares @ odds.T
        spread = np.sqrt(np.maximum(shares @ (odds.T ** 2) - mean ** 2, 1e-12) / TYPICAL_NGRAMS)
        right = 1 / (1 + np.exp(-1.7 * np.clip(self.code * mean / spread, -300, 300)))
        self.trust = right / right.sum(1, keepdims=True)
        agreement = mean @ self.code.T
        self.typical = np.diag(agreement)[:, None] - agreement

    def answers(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """For every text and bit the n-grams' evidence for a one, and the number of n-grams.

        Sums are of whole numbers, so a text gets the same answers whatever texts are beside it.
        """
        values = np.zeros((len(words.distinct), self.weights.shape[1] + 1), np.int64)
        for bucket, word in word_ngrams(words.distinct):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            if len(starts):
                values[word[starts], :-1] += np.add.reduceat(self.weights[bucket], starts, axis=0)
                values[:, -1] += np.bincount(word, minlength=len(values))
        sums = words.sums(values)
        return sums[:, :-1] / _FIXED_POINT, np.maximum(sums[:, -1], 1)

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, confidence between 0 and 1, and whether the text is ambiguous."""
        words = Words(texts)
        lettered = np.array([[any(map(str.isalpha, w))] for w in words.distinct], np.int64).reshape(-1, 1)
        known = (words.sums(lettered)[:, 0] > 0) & bool(self.languages)
        if not known.any():
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.ones(len(texts), bool)
        evidence, n = self.answers(words)
        answers = evidence / np.sqrt(n)[:, None]
        losses = np.stack([np.logaddexp(0, -answers * code) @ trust
                           for code, trust in zip(self.code, self.trust)], 1)
        best = losses.argmin(1)
        confidence = 1 / np.exp(losses.min(1, keepdims=True) - losses).sum(1)
        agreement = (evidence / n[:, None]) @ self.code.T
        lead = agreement[np.arange(len(best)), best][:, None] - agreement
        # Between the typical leads of texts in the other language and in the best one lies the best one's share.
        other = self.typical.T[best]
        ambiguous = (lead + other < CLEAR * (self.typical[best] + other)).any(1) | (confidence < CLEAR)
        names = np.where(known, np.array(self.languages, object)[best], UNDETERMINED)
        return names, np.where(known, confidence, 0.0), ambiguous | ~known


def learn_languages(docs: DataFrame) -> LanguageCode:
    """Learn from all documents that have a text and a lang."""
    return LanguageCode(ngram_counts(docs))


def identify_languages(docs: DataFrame, code: LanguageCode) -> DataFrame:
    """All columns of the documents, with lang_pred, lang_score and lang_ambiguous.

    Only the text is looked at, and all of it, however long.  Null texts, texts without a letter, and all
    texts where nothing was learned are 'und', with score 0 and ambiguous.  Repeated rows
    get equal answers, an empty table gives an empty one, and columns of the documents that have one of the
    three names are replaced.
    """
    added = ["lang_pred", "lang_score", "lang_ambiguous"]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            names, scores, near = code.identify(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(near, pa.bool_())],
                [*batch.schema.names, *added])

    docs = docs.drop(*added)
    types = [StringType(), DoubleType(), BooleanType()]
    return docs.mapInArrow(answer, StructType([*docs.schema, *map(StructField, added, types)]))


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A third of all documents, chosen by doc_id, whose language is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    code = learn_languages(docs.filter(~held_out()).select("text", "lang"))
    return (identify_languages(docs.select("doc_id", "text"), code)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                    F.col("lang_ambiguous").alias("ambiguous")))
