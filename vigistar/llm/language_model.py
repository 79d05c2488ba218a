"""Score texts with a maximum-entropy language model over hashed features of whole words.

Words are the leaves of a tree with 16 branches at every node.  The first branch is the
word's class; classes group words that occur next to the same words.  Below its class, a word is
found by the digits of its hash.  The probability of a token is the product of a softmax at
every node on the way to it:

* A node's softmax starts from the branches' shares of all training tokens.
* Hashed n-grams and skip-grams of the words before the token move it from there.  Every
  feature has weights of its own at every node, so it acts on the class and on the word within.
* Words that share a leaf divide it by their add-one smoothed counts.

Every encoded row of about a million tokens learns from common weights.  A weight's changes are
then averaged over the tokens that used it, with whole numbers, so reruns agree.
The rounds together see each training text once.  Leaves and weights grow with the corpus.

Token counts cover the whole corpus.  Texts are encoded once, and only the distinct words of a
row travel to be counted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar.llm.common import read_table, shuffle_partitions, stored
from vigistar.llm.grouped import whole_groups

#: Tokens in one encoded row.
ROW_TOKENS = 1_000_000
BRANCHES = 16
#: Classes are learned for so many groups of words, by the upper bits of a word's hash.
BUCKETS = 1024
ROUNDS = 2
STEP = 0.5
MINIBATCH = 8192
END = b"\n"
#: Stands for a missing doc_id in encoded rows.
NO_ID = np.iinfo(np.int64).min
#: Weights are summed as whole multiples of 1 / SCALE.
SCALE = 1 << 14
#: Numbers in one part of an array that tasks add up.
PART = 1 << 20
#: Odd multipliers that mix the hashes of the previous words and the node.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _pack(codes: np.ndarray) -> bytes:
    """Byte planes of 32-bit numbers; small numbers leave planes of zeros, which compress well."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _pack_sums(sums: np.ndarray) -> bytes:
    """Byte planes of 64-bit numbers with their signs in the lowest bit, so small negative numbers compress as well."""
    return (sums << 1 ^ sums >> 63).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_sums(planes: bytes) -> np.ndarray:
    coded = np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
    return (coded >> np.uint64(1)).astype(np.int64) ^ -(coded & np.uint64(1)).astype(np.int64)


_ENCODED = "piece string, doc_ids binary, lengths binary, train binary, words binary, codes binary"


def encode(docs: DataFrame) -> DataFrame:
    """Rows of many texts each: their tokens as numbers into the row's own list of distinct words."""

    def rows(ids: list, texts: list[list[bytes]], train: list[bool]) -> tuple:
        number: dict[bytes, int] = {}
        codes = np.array([number.setdefault(w, len(number)) for words in texts for w in words], np.int64)
        words = np.array([xxhash.xxh3_64_intdigest(w) for w in number], np.uint64)
        return (str(uuid.uuid4()), np.array([NO_ID if i is None else i for i in ids], np.int64).tobytes(),
                np.array([len(t) for t in texts], np.int64).tobytes(), np.array(train, bool).tobytes(),
                words.tobytes(), _pack(codes))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(*held):
            return pa.RecordBatch.from_pylist([dict(zip(names, rows(*held)))], schema)

        names = [c.split()[0] for c in _ENCODED.split(", ")]
        schema = pa.schema([(n, pa.string() if n == "piece" else pa.binary()) for n in names])
        ids, texts, train, n = [], [], [], 0
        for batch in batches:
            for doc_id, text, learn in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(),
                                           batch["train"].to_pylist()):
                words = (text or "").encode().lower().split()
                words.append(END)
                ids.append(doc_id)
                texts.append(words)
                train.append(bool(learn))
                n += len(words)
                if n >= ROW_TOKENS:
                    yield out(ids, texts, train)
                    ids, texts, train, n = [], [], [], 0
        if ids:
            yield out(ids, texts, train)

    return docs.select("doc_id", "text", "train").mapInArrow(read, _ENCODED)


def _tokens(row: dict, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of an encoded row's tokens and the places where their texts start, for all or the ``kept`` texts."""
    lengths = np.frombuffer(row["lengths"], np.int64)
    codes = _unpack(row["codes"])
    if kept is not None:
        codes, lengths = codes[np.repeat(kept, lengths)], lengths[kept]
    return codes, np.repeat(np.cumsum(lengths) - lengths, lengths)


def _parts(total: np.ndarray) -> pa.RecordBatch:
    pieces = [_pack_sums(total[at:at + PART]) for at in range(0, len(total), PART)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())],
                                      ["part", "sums"])


def _sent_parts(encoded: DataFrame, run: Callable) -> DataFrame:
    """Parts of one array from each task over the encoded texts."""
    return encoded.select("lengths", "train", "words", "codes").mapInArrow(run, "part int, sums binary")


def _add_up(df: DataFrame, size: int) -> np.ndarray:
    """Sum of arrays of whole numbers that tasks sent in parts; each part is added by one task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch["part"].to_pylist(), batch["sums"]):
                own = _unpack_sums(sums.as_buffer())
                totals[part] = totals[part] + own if part in totals else own
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array([_pack_sums(t) for t in totals.values()], pa.binary())],
            ["part", "sums"])

    total = np.zeros(size, np.int64)
    for row in df.repartition("part").mapInArrow(add, "part int, sums binary").collect():
        sums = _unpack_sums(row["sums"])
        total[row["part"] * PART:][:len(sums)] = sums
    return total


@dataclass(frozen=True)
class WordTree:
    """Where words sit: the class of each bucket of words, and the number of branches on the way to a leaf."""

    classes: np.ndarray
    levels: int

    @property
    def leaves(self) -> int:
        return BRANCHES ** self.levels

    def _digits(self, words: np.ndarray) -> np.ndarray:
        return (words & np.uint64(self.leaves // BRANCHES - 1)).astype(np.int64)

    def leaf(self, words: np.ndarray) -> np.ndarray:
        return self.classes[_bucket(words)] * (self.leaves // BRANCHES) + self._digits(words)

    def shard(self, words: np.ndarray, shards: int) -> np.ndarray:
        """The words of one leaf are counted in one shard."""
        return self._digits(words) % shards

    def path(self, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nodes on the way to each leaf and the branch taken at each, one level after the other."""
        above = [BRANCHES ** (self.levels - k) for k in range(self.levels)]
        return (np.concatenate([leaf // a + (BRANCHES ** k - 1) // (BRANCHES - 1) for k, a in enumerate(above)]),
                np.concatenate([leaf // (a // BRANCHES) % BRANCHES for a in above]))

    def shares(self, mass: np.ndarray) -> np.ndarray:
        """Log share of each branch in its node, for all nodes in the order of ``path``."""
        levels = [mass.reshape(BRANCHES ** (k + 1), -1).sum(axis=1).reshape(-1, BRANCHES) for k in range(self.levels)]
        return np.log(np.concatenate([m / m.sum(axis=1, keepdims=True) for m in levels])).astype(np.float32)


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(54)).astype(np.int64)


def grow_tree(encoded: DataFrame) -> tuple[WordTree, int]:
    """The tree for a corpus and its number of training tokens; words with the same neighbours share a class."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * BUCKETS, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                codes, _ = _tokens(row, np.frombuffer(row["train"], bool))
                bucket = _bucket(np.frombuffer(row["words"], np.uint64))[codes]
                # The last token of a row is followed by its first, so every token is counted once.
                total += np.bincount(bucket * BUCKETS + np.roll(bucket, -1), minlength=len(total))
        yield _parts(total)

    near = _add_up(_sent_parts(encoded, pairs), BUCKETS * BUCKETS).reshape(BUCKETS, BUCKETS)
    tokens = int(near.sum())
    near = (near + near.T).astype(float)
    profile = np.sqrt(near / np.maximum(near.sum(axis=1, keepdims=True), 1))

    def apart(points: np.ndarray) -> np.ndarray:
        return (profile ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1) - 2 * profile @ points.T

    # k-means on the profiles, started at frequent buckets far from each other.
    centre = profile[[int(near.sum(axis=1).argmax())]]
    while len(centre) < BRANCHES:
        far = apart(centre).min(axis=1) * np.log1p(near.sum(axis=1))
        centre = np.vstack([centre, profile[int(far.argmax())]])
    for _ in range(20):
        group = apart(centre).argmin(axis=1)
        centre = np.array([profile[group == k].mean(axis=0) if (group == k).any() else centre[k]
                           for k in range(BRANCHES)])
    # Distinct words grow roughly with the root of the tokens, and the leaves with them.
    return WordTree(group, max(2, round(np.log(10 * np.sqrt(tokens + 1)) / np.log(BRANCHES)))), tokens


def count_words(encoded: DataFrame, tree: WordTree) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Training counts of every row's words, and tokens and distinct words per leaf.

    The counts come back per piece and shard, in the order in which the piece sent its words.
    """
    shards = shuffle_partitions(encoded.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], np.uint64)
                codes, _ = _tokens(row, np.frombuffer(row["train"], bool))
                counts = np.bincount(codes, minlength=len(words)).astype(np.uint32)
                shard = tree.shard(words, shards)
                order = np.argsort(shard, kind="stable")
                ends = np.searchsorted(shard[order], np.arange(1, shards))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(shards), pa.int32()), pa.array([row["piece"]] * shards)]
                    + [pa.array([p.tobytes() for p in np.split(x[order], ends)], pa.binary()) for x in (words, counts)],
                    ["shard", "piece", "words", "counts"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard", 1):
            words, counts = (np.frombuffer(b"".join(table[c].to_pylist()), t)
                             for c, t in (("words", np.uint64), ("counts", np.uint32)))
            distinct, inverse = np.unique(words, return_inverse=True)
            total = np.bincount(inverse, counts, len(distinct)).astype(np.int64)
            sizes = np.array([len(w) // 8 for w in table["words"].to_pylist()])
            parts = np.split(total[inverse].astype(np.uint32), np.cumsum(sizes)[:-1])
            leaf, at = np.unique(tree.leaf(distinct[total > 0]), return_inverse=True)
            sums = np.stack([leaf, np.bincount(at, total[total > 0], len(leaf)).astype(np.int64),
                             np.bincount(at, minlength=len(leaf))])
            yield pa.RecordBatch.from_arrays(
                [table["piece"].combine_chunks(), table["shard"].combine_chunks(),
                 pa.array([_pack(p) for p in parts], pa.binary()),
                 pa.array([sums.tobytes()] + [None] * (table.num_rows - 1), pa.binary())],
                ["piece", "shard", "counts", "leaves"])

    answers = stored(encoded.select("piece", "lengths", "train", "words", "codes")
                     .mapInArrow(send, "shard int, piece string, words binary, counts binary")
                     .repartition(shards, "shard").sortWithinPartitions("shard")
                     .mapInArrow(answer, "piece string, shard int, counts binary, leaves binary"), "word-counts")
    tokens, distinct = np.zeros((2, tree.leaves), np.int64)
    for row in answers.filter("leaves is not null").select("leaves").collect():
        leaf, n, words = np.frombuffer(row["leaves"], np.int64).reshape(3, -1)
        tokens[leaf] += n
        distinct[leaf] += words
    return answers.select("piece", "shard", "counts"), tokens, distinct


def _features(words: np.ndarray, start: np.ndarray, at: np.ndarray, node: np.ndarray, weights: int) -> np.ndarray:
    """Weight rows for tokens ``at`` at their nodes: the last word, the last two, and the last but one alone."""
    last, skipped = (np.where(at - k >= start[at], words[np.maximum(at - k, 0)], np.uint64(k)) for k in (1, 2))
    context = np.stack([last * MIX[0], last * MIX[1] + skipped * MIX[2], skipped * MIX[1]])
    hashed = np.tile(context, len(node) // len(at)) + node.astype(np.uint64) * MIX[3]
    hashed ^= hashed >> np.uint64(32)
    return (hashed * MIX[0] >> np.uint64(65 - weights.bit_length())).astype(np.int64)


def _take(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The given rows; copying each as one value is several times faster than number by number."""
    return table.view(f"V{table.itemsize * BRANCHES}").ravel()[rows].view(table.dtype).reshape(-1, BRANCHES)


def _shares(weights: np.ndarray, prior: np.ndarray, node: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Softmax over the branches of each node."""
    score = _take(prior, node)
    for r in rows:
        score += _take(weights, r)
    np.exp(score, out=score)
    score /= (score @ np.ones(BRANCHES, np.float32))[:, None]
    return score


def _learn(words: np.ndarray, start: np.ndarray, leaf: np.ndarray, tree: WordTree, prior: np.ndarray,
           weights: np.ndarray, step: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights after one pass over the tokens, and how often each was used.  Steps shrink as slopes add up."""
    own, used, slopes = weights.copy(), np.zeros(len(weights), np.int64), np.ones(len(weights), np.float32)
    for begin in range(0, len(words), MINIBATCH):
        at = np.arange(begin, min(begin + MINIBATCH, len(words)))
        node, branch = tree.path(leaf[at])
        rows = _features(words, start, at, node, len(own))
        slope = _shares(own, prior, node, rows)
        slope[np.arange(len(node)), branch] -= 1
        # Sorting the rows with their places in the lower bits is faster than an argsort.
        keys = np.sort((rows << 32 | np.arange(len(node))).ravel())
        row = keys >> 32
        new = np.r_[True, row[1:] != row[:-1]]
        group, place, row = np.cumsum(new) - 1, keys & 0xFFFFFFFF, row[new]
        total = np.empty((len(row), BRANCHES), np.float32)
        for k, column in enumerate(np.ascontiguousarray(slope.T)):
            total[:, k] = np.bincount(group, column[place])
        slopes[row] += np.einsum("ij,ij->i", total, total)
        own[row] = _take(own, row) - total * (step / np.sqrt(slopes[row]))[:, None]
        used[row] += np.bincount(group)
    return own, used


def train(encoded: DataFrame, tree: WordTree, prior: np.ndarray, tokens: int) -> np.ndarray:
    """Weights of all features; their number grows with the cube root of the tokens."""
    size = 1 << max(12, round(np.log2(512 * np.cbrt(tokens + 1))))
    weights = np.zeros((size, BRANCHES), np.float32)
    for turn in range(ROUNDS):
        common = encoded.sparkSession.sparkContext.broadcast((tree, prior, weights))

        def run(batches: Iterator[pa.RecordBatch], turn: int = turn, common=common) -> Iterator[pa.RecordBatch]:
            tree, prior, weights = common.value
            sums, uses = np.zeros(weights.shape, np.int64), np.zeros(len(weights), np.int64)
            for batch in batches:
                for row in batch.to_pylist():
                    learn = np.frombuffer(row["train"], bool)
                    codes, start = _tokens(row, learn & (np.cumsum(learn) % ROUNDS == turn))
                    words = np.frombuffer(row["words"], np.uint64)
                    own, used = _learn(words[codes], start, tree.leaf(words)[codes], tree, prior, weights,
                                       STEP / (turn + 1))
                    at = np.flatnonzero(used)
                    sums[at] += np.rint((own[at] - weights[at]) * (used[at, None] * float(SCALE))).astype(np.int64)
                    uses += used
            yield _parts(np.r_[sums.ravel(), uses])

        total = _add_up(_sent_parts(encoded, run), size * (BRANCHES + 1))
        uses = np.maximum(total[size * BRANCHES:], 1)
        weights = weights + (total[:size * BRANCHES].reshape(size, BRANCHES) / (uses[:, None] * SCALE)).astype(np.float32)
    return weights


_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
           "base_score double, score double")


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of each text under a model learned from the rows where ``train`` is true.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (add-one smoothed
    token frequencies alone) and score.  Every text closes with an end token, so null, empty and
    blank texts have one token.  Very long texts are scored whole.  Repeated rows, and rows without
    doc_id, are texts of their own.  Other columns are ignored, whatever their names.  An empty
    corpus gives no rows; without training rows all tokens are equally unknown.
    """
    encoded = stored(encode(docs), "encoded-texts")
    tree, total = grow_tree(encoded)
    answers, tokens, distinct = count_words(encoded, tree)
    vocabulary = int(distinct.sum())
    mass = tokens + distinct + 1
    prior = tree.shares(mass)
    shards = shuffle_partitions(docs.sparkSession)
    common = docs.sparkSession.sparkContext.broadcast((tree, prior, mass, train(encoded, tree, prior, total)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, prior, mass, weights = common.value
        for batch in batches:
            for row in batch.to_pylist():
                codes, start = _tokens(row)
                distinct = np.frombuffer(row["words"], np.uint64)
                counts = np.empty(len(distinct))
                counts[np.argsort(tree.shard(distinct, shards), kind="stable")] = np.concatenate(
                    [_unpack(a["counts"]) for a in sorted(row["answers"], key=lambda a: a["shard"])])
                count, words, leaf = counts[codes], distinct[codes], tree.leaf(distinct)[codes]
                found = np.log((count + 1) / mass[leaf])
                for begin in range(0, len(codes), MINIBATCH):
                    at = np.arange(begin, min(begin + MINIBATCH, len(codes)))
                    node, branch = tree.path(leaf[at])
                    share = _shares(weights, prior, node, _features(words, start, at, node, len(weights)))
                    found[at] += np.log(share[np.arange(len(node)), branch]).reshape(-1, len(at)).sum(axis=0)
                lengths = np.frombuffer(row["lengths"], np.int64)
                first = np.cumsum(lengths) - lengths
                base = np.log10((count + 1) / (total + vocabulary + 1))
                ids = np.frombuffer(row["doc_ids"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(~np.frombuffer(row["train"], bool)), pa.array(lengths),
                     pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
                     pa.array(np.full(len(ids), total)), pa.array(np.add.reduceat(base, first)),
                     pa.array(np.add.reduceat(found, first) / np.log(10))],
                    [c.split()[0] for c in _SCORES.split(", ")])

    per_piece = answers.groupBy("piece").agg(F.collect_list(F.struct("shard", "counts")).alias("answers"))
    return encoded.join(per_piece.hint("shuffle_hash"), "piece").mapInArrow(score, _SCORES)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by doc_id, is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs.withColumn("train", F.crc32(F.col("doc_id").cast("string")) % 7 != 2))
