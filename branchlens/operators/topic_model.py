"""Latent Dirichlet allocation over large numbers of short texts.

Every pass infers the topics of all texts under the current words per topic, and moves those
towards what the texts show (online variational Bayes, after Hoffman, Blei and Bach, 2010).
Tasks infer a batch of texts at a time with NumPy; only the words per topic meet on the driver."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A text's topics are settled when their weights change by less than this on average.
TOLERANCE = 1e-3
MAX_ROUNDS = 1000
# The first rounds settle most texts by plain steps.
LEAPS_AFTER = 6
# Texts are learned from in blocks of about so many different words in all.
BLOCK = 1 << 20
# Texts are inferred so many weights at a time, which stay in a core's cache.
CACHED = 1 << 18


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for positive ``x``, to six digits: a series for x + 4, brought back by the recurrence."""
    z = x + 3.5
    one = 1 / z
    series = z + one * (1 / 24 - 37 / 5760 * one * one)
    y = x * (x + 3)  # x (x + 3) and (x + 1) (x + 2) differ by 2
    return series * np.exp(-(2 * x + 3) * (1 / y + 1 / (y + 2)))


def _settle(held: np.ndarray, counts: np.ndarray, prior: float) -> np.ndarray:
    """Topic weights (topics x texts) of texts with ``counts`` (places x texts) of words that
    the topics draw by ``held`` (topics x places x texts).

    Weights near their end move by ever smaller steps.  Every third round leaps ahead by what
    the last two steps foretell (SQUAREM, after Varadhan and Roland, 2008)."""
    current = np.repeat(counts.sum(axis=0, keepdims=True) / len(held) + prior, len(held), axis=0).astype(np.float32)
    weights, todo = np.empty_like(current), np.arange(counts.shape[1])

    def step(x: np.ndarray) -> np.ndarray:
        theta = exp_digamma(x)
        return prior + theta * np.einsum("kln,ln->kn", held, counts / (np.einsum("kln,kn->ln", held, theta) + 1e-30))

    for n in range(1, MAX_ROUNDS + 1):
        new = step(current)
        move = new - current
        moving = np.abs(move).mean(axis=0) > TOLERANCE
        if n > LEAPS_AFTER and n % 3 == 0:
            after = step(new)
            bend = after - new - move
            length = np.maximum(np.linalg.norm(move, axis=0) / (np.linalg.norm(bend, axis=0) + 1e-9), 1)
            far = current + 2 * length * move + length * length * bend
            new = np.where(moving & (far.min(axis=0) >= prior), far, after)
        current, left = new, np.count_nonzero(moving)
        if left < 0.8 * len(moving) or n == MAX_ROUNDS:
            weights[:, todo] = new
            if not left:
                break
            rest = np.flatnonzero(moving)
            todo, held, counts, current = todo[rest], held.take(rest, axis=2), counts.take(rest, axis=1), new.take(rest, axis=1)
    return weights


def infer(terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, words: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Topic weights of texts (topics x texts), and how much each term occurrence speaks for
    a topic (topics x occurrences, before the factor ``words``).

    Text n has the next ``sizes[n]`` > 0 elements of ``terms`` and ``counts``.  Texts of similar
    size are inferred together, the shorter ones filled up with a term that counts nothing."""
    starts, filler = np.cumsum(sizes) - sizes, len(terms)
    terms, counts = np.append(terms, 0), np.append(counts, 0).astype(np.float32)
    weights, said = np.empty((len(words), len(sizes)), np.float32), np.empty((len(words), len(terms)), np.float32)
    doublings = np.ceil(np.log2(sizes))
    for width in np.unique(doublings):
        alike = np.flatnonzero(doublings == width)
        for texts in np.array_split(alike, math.ceil(len(alike) * len(words) * 2 ** width / CACHED)):
            place = np.arange(sizes[texts].max())[:, None]
            at = np.where(place < sizes[texts], starts[texts] + place, filler)
            held, number = words[:, terms[at]], counts[at]
            weights[:, texts] = found = _settle(held, number, prior)
            theta = exp_digamma(found)
            said[:, at] = theta[:, None] * (number / (np.einsum("kln,kn->ln", held, theta) + 1e-30))
    return weights, said[:, :-1]


def _flat(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms, counts and the number of terms of every text."""
    indices, values = vectors.field("indices"), vectors.field("values")
    return (indices.flatten().to_numpy(zero_copy_only=False), values.flatten().to_numpy(zero_copy_only=False).astype(np.float32),
            indices.value_lengths().to_numpy(zero_copy_only=False))


def _count(numbers: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms, counts and the number of terms of every text, given the number of each of its words."""
    lengths = numbers.value_lengths().to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(lengths), dtype=np.int64), lengths)
    found, counts = np.unique(text << 32 | numbers.flatten().to_numpy(zero_copy_only=False), return_counts=True)
    return found.astype(np.int32), counts.astype(np.float32), np.bincount(found >> 32, minlength=len(lengths)).astype(np.int32)


def _blocks(batches: Iterator[pa.RecordBatch], read: Callable) -> Iterator[pa.RecordBatch]:
    """The texts of many batches in a few rows of plain bytes, which every pass reads at once."""
    waiting, held = [], 0

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({name: [np.concatenate(part).tobytes()] for name, part in zip(("terms", "counts", "sizes"), zip(*waiting))})

    for batch in batches:
        terms, counts, sizes = read(batch.column(0))
        if len(terms):
            waiting.append((terms, counts, sizes[sizes > 0]))
            held += len(terms)
        if held >= BLOCK:
            yield block()
            waiting, held = [], 0
    if waiting:
        yield block()


@dataclass
class TopicModel:
    """Words per topic: ``weights`` has a row for each topic and a column for each term."""

    weights: np.ndarray

    @property
    def prior(self) -> float:
        return 1 / len(self.weights)

    def expected(self) -> np.ndarray:
        """How strongly each topic draws each term."""
        return (exp_digamma(self.weights) / exp_digamma(self.weights.sum(axis=1, keepdims=True))).astype(np.float32)

    def distribution(self, vectors: DataFrame, features: str = "features") -> Column:
        """The topic proportions of the texts in ``vectors``; all zero for a text without terms."""
        words, prior = vectors.sparkSession.sparkContext.broadcast(self.expected()), self.prior

        @F.arrow_udf("array<double>")
        def proportions(vectors: pa.Array) -> pa.Array:
            terms, counts, sizes = _flat(vectors)
            shares = np.zeros((len(sizes), len(words.value)))
            if len(terms):
                found = infer(terms, counts, sizes[sizes > 0], words.value, prior)[0].T.astype(np.float64)
                shares[sizes > 0] = found / found.sum(axis=1, keepdims=True)
            return pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * shares.shape[1], shares.ravel())

        return proportions(F.unwrap_udt(features))

    def heaviest(self, n: int) -> list[list[tuple[int, float]]]:
        """The ``n`` heaviest terms of every topic with their shares of it."""
        shares = self.weights / self.weights.sum(axis=1, keepdims=True)
        return [[(int(i), float(row[i])) for i in np.argsort(-row, kind="stable")[:n]] for row in shares]

    def save(self, spark: SparkSession, path: str) -> None:
        rows = list(enumerate(self.weights.T.tolist()))
        spark.createDataFrame(rows, "term int, weights array<double>").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        return cls(np.array([r["weights"] for r in spark.read.parquet(path).orderBy("term").collect()]).T)


def _in_order(terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same texts with the terms of each in ascending order."""
    order = np.argsort(np.repeat(np.arange(len(sizes), dtype=np.int64), sizes) << 32 | terms)
    return terms[order], counts[order], sizes


def _packed(texts: DataFrame, read: Callable) -> RDD:
    """Blocks of terms, counts and sizes, kept for all passes, of the only column of ``texts``."""
    blocks = texts.mapInArrow(lambda batches: _blocks(batches, read), "terms binary, counts binary, sizes binary").rdd.map(
        lambda row: (np.frombuffer(row["terms"], np.int32), np.frombuffer(row["counts"], np.float32), np.frombuffer(row["sizes"], np.int32)))
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def fit(vectors: DataFrame, terms: int, k: int, passes: int, seed: int, features: str = "features") -> TopicModel:
    """Learns ``k`` topics in ``passes`` passes over every text of ``vectors``, which count
    ``terms`` different terms."""
    # Vectors are named only once here, as Spark would count the words again for every mention.
    blocks = _packed(vectors.select(F.unwrap_udt(features)), _flat)
    try:
        return _learn(vectors.sparkSession, blocks, terms, k, passes, seed)
    finally:
        blocks.unpersist()


def fit_numbered(texts: DataFrame, limit: int, k: int, passes: int, seed: int) -> tuple[TopicModel, list[int]]:
    """Like :func:`fit` for texts whose only column holds the number, below ``limit``, of each word.
    The texts are read once.  Also returns the numbers in use, which are the model's terms, the
    most frequent first and ties in the order of their digits."""
    numbered = _packed(texts, _count)

    def occurrences(part: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        total = np.zeros(limit)
        for numbers, counts, _ in part:
            total += np.bincount(numbers, counts, limit)
        yield total

    try:
        total = numbered.mapPartitions(occurrences).treeReduce(np.add)
        used = np.flatnonzero(total)
        used = used[np.lexsort((used.astype(str), -total[used]))]
        places = np.zeros(limit, np.int32)
        places[used] = np.arange(len(used))
        place = texts.sparkSession.sparkContext.broadcast(places)
        blocks = numbered.map(lambda block: _in_order(place.value[block[0]], *block[1:])).persist(StorageLevel.MEMORY_AND_DISK)
        blocks.count()
    finally:
        numbered.unpersist()
    try:
        return _learn(texts.sparkSession, blocks, len(used), k, passes, seed), used.tolist()
    finally:
        blocks.unpersist()


def _learn(spark: SparkSession, blocks: RDD, terms: int, k: int, passes: int, seed: int) -> TopicModel:
    # Without a pass MLlib returns its starting point for the seed, which depends on the size only.
    start = LDA(k=k, maxIter=0, seed=seed, optimizer="online").fit(spark.createDataFrame([(Vectors.sparse(terms, {0: 1.0}),)], ["features"]))
    model = TopicModel(start.topicsMatrix().toArray().T)
    for step in range(1, passes + 1):
        words, prior = spark.sparkContext.broadcast(model.expected()), model.prior

        def shown(part: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
            total = np.zeros(words.value.shape)
            for terms, counts, sizes in part:
                for topic, said in zip(total, infer(terms, counts, sizes, words.value, prior)[1]):
                    topic += np.bincount(terms, said, len(topic))
            yield total

        total = blocks.mapPartitions(shown).treeReduce(np.add)
        pace = (1 + step) ** -0.5
        seen = total * words.value + prior
        model = TopicModel((1 - pace) * model.weights + pace * seen)
        words.destroy()
    return model
