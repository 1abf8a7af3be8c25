"""Scoring text quality with supervised subword embeddings.

Words, pairs of neighbouring words and character trigrams are hashed to learned vectors;
a pair is hashed by the difference of its words, so that a word said twice has the same
vector whatever the word.  A document is the average of
its vectors, and a softmax over two classes gives the probability of good quality.  The
vectors are trained by stochastic gradient descent on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.frames import without

_BITS = 16
BUCKETS = 3 << _BITS  # one part each for words, character trigrams and word pairs
_PART = 1 << 20  # bytes of a text that are hashed at a time
_MIX = np.uint64(0x9E3779B97F4A7C15)
# A random number for every byte at every place of a word; places repeat after 32.
_PLACES = np.random.default_rng(7).integers(0, 1 << 63, (32, 256), np.uint64)


class QualityModel(NamedTuple):
    """A document's two-class softmax depends on the difference of the classes alone,
    which is linear in the average vector: each feature's part of it, and the bias."""

    parts: np.ndarray
    bias: float


def features(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of a text's words, word pairs and character trigrams, a part at a time."""
    data = text.encode("utf-8", "surrogatepass")
    for start in range(0, len(data), _PART):
        codes = np.frombuffer(b" " + data[start:start + _PART] + b" ", np.uint8)
        space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        if len(first):
            inside = np.flatnonzero(~space)
            lengths = np.flatnonzero(~space[:-1] & space[1:]) + 1 - first
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            place = np.arange(len(inside)) - np.repeat(starts, lengths)
            words = np.add.reduceat(_PLACES[place & 31, codes[inside]], starts)
            yield ((words * _MIX) >> np.uint64(64 - _BITS)).astype(np.int64)
            yield (((words[1:] - words[:-1]) * _MIX) >> np.uint64(64 - _BITS)).astype(np.int64) + (2 << _BITS)
        wide = codes.astype(np.uint64)
        grams = wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16)
        yield ((grams * _MIX) >> np.uint64(64 - _BITS)).astype(np.int64) + (1 << _BITS)


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, epochs: int = 8, rate: float = 2.0) -> QualityModel:
    """Stochastic gradient descent over (features, their shares, label) of each text."""
    random = np.random.default_rng(11)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output, bias = np.zeros((2, size), np.float32), np.zeros(2)
    steps = max(1, epochs * len(samples))
    for epoch in range(epochs):
        for n, at in enumerate(random.permutation(len(samples))):
            found, shares, label = samples[at]
            step = rate * (1 - (epoch * len(samples) + n) / steps)
            mean = shares @ vectors[found]
            logits = output @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = (error @ output).astype(np.float32)
            output -= (0.1 * step * np.outer(error, mean)).astype(np.float32)
            bias -= 0.01 * step * error
            # A text's shares are small; the step is taken on their scale.
            vectors[found] -= np.float32(step) * (shares / shares.max())[:, None] * back
    return QualityModel(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                      text_col: str = "text", most_texts: int = 6000) -> QualityModel:
    """A model from about ``most_texts`` labelled texts (1: good, 0: bad), chosen by hash.

    Labels are chosen first and sent to the documents, so that only chosen texts move.
    Training runs in one task, whose input that bound keeps small.  An id that repeats is
    learnt once for each of its labels, with its smallest text.  Rows without id or text, or
    with another label or none, are left out; without any labelled text every score is 0.5."""
    known = (labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
             .where(F.col("label").isin(0, 1)).dropna().distinct())
    share = min(1.0, most_texts / max(1, known.count()))
    known = (known.withColumn("draw", F.shiftrightunsigned(F.xxhash64("id", "label"), 11) / F.lit(float(1 << 53)))
             .where(F.col("draw") < share))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).dropna()
    chosen = (texts.join(F.broadcast(known), "id").groupBy("draw", "id", "label").agg(F.min("text").alias("text"))
              .repartition(1).sortWithinPartitions("draw", "id", "label"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        samples = []
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                counts = sum(np.bincount(f, minlength=BUCKETS) for f in features(text))
                found = np.flatnonzero(counts)
                if len(found):
                    samples.append((found.astype(np.int32), (counts[found] / counts.sum()).astype(np.float32), int(label)))
        if samples:
            model = train(samples)
            yield pd.DataFrame({"parts": [model.parts.astype("<f4").tobytes()], "bias": [model.bias]})

    model = chosen.select("text", "label").mapInPandas(fit, "parts binary, bias double").collect()
    return QualityModel(np.frombuffer(model[0]["parts"], "<f4"), model[0]["bias"]) if model else QualityModel(np.zeros(BUCKETS, np.float32), 0.0)


def quality(text: str | None, model: QualityModel) -> float:
    """Probability that a text is good; texts without characters are scored by the bias."""
    total, n = 0.0, 0
    for found in features(text or ""):
        total += float(model.parts[found].sum(dtype=np.float64))
        n += len(found)
    return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + model.bias, -50, 50))))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality of each whole text.

    NULL and empty texts get the score of a text without features; repeated rows score
    alike; a column called score is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([quality(t, shared.value) for t in texts], dtype="float64")

    return without(docs, "score").withColumn("score", score(F.col(f"`{text_col}`")))
