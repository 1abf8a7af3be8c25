"""Identifying the languages of a text, which may mix several.

Each language is a distribution over character trigrams, learned from labelled texts.
A text is taken as a mixture of languages: expectation-maximisation estimates how much
each contributes, and a language stays in the set only if it raises the likelihood by
more than the penalty for one more parameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.frames import without

BUCKETS = 1 << 15
UNKNOWN = "und"
_PART = 1 << 20  # characters of a text that are counted at a time


class LanguageModel(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # probability of each trigram bucket in each language


@lru_cache(1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> np.ndarray:
    """Occurrences of every trigram bucket.  Whatever isn't a letter counts as a space."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), _PART):
        part = text[max(0, start - 1):start + _PART + 1].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_letters()[codes], codes, 32).astype(np.uint64)
        hashed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
        buckets = (hashed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)
        counts += np.bincount(buckets[codes[1:-1] != 32].astype(np.int64), minlength=BUCKETS)
    return counts


def fit_language_model(docs: DataFrame, label_col: str = "lang", text_col: str = "text",
                       texts_per_language: int = 2000) -> LanguageModel:
    """Trigram distributions from about ``texts_per_language`` different labelled texts of
    each language, chosen by the texts' hashes; copies count once.  Rows without text or
    label are left out."""
    labelled = docs.select(F.col(f"`{label_col}`").alias("label"), F.col(f"`{text_col}`").alias("text")).dropna()
    # Different texts are counted by their hashes, so that texts don't move.
    sizes = labelled.select("label", F.xxhash64("text")).distinct().groupBy("label").count().collect()
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r["label"], min(1.0, texts_per_language / r["count"]))])
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                totals[label] = totals.get(label, 0) + gram_counts(text)
        for label, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pd.DataFrame({"label": label, "bucket": found, "n": counts[found]})

    # At most one row for each language and bucket.
    rows = (labelled.where(draw < shares[F.col("label")]).distinct().mapInPandas(count, "label string, bucket int, n long")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["label"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[rows["bucket"], np.searchsorted(languages, rows["label"])] += rows["n"]
    return LanguageModel(languages, counts / counts.sum(axis=0))


def _mixture(weights: np.ndarray, grams: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, float]:
    """The proportions that make the trigrams likeliest, and their log-likelihood."""
    shares, total = start / start.sum(), weights.sum()
    for _ in range(30):
        update = shares * ((weights / (grams @ shares)) @ grams) / total
        moved = np.abs(update - shares).max()
        shares = update
        if moved < 1e-3:
            break
    return shares, float(weights @ np.log(grams @ shares))


def language_shares(text: str | None, model: LanguageModel, penalty: float = 1.0) -> dict[str, float]:
    """The languages of a text and their proportions; none if it has no letter.

    Starting from all languages, the one with the least share goes as long as that costs
    less likelihood than ``penalty`` times half the logarithm of the text's length."""
    counts = gram_counts(text or "")
    found = np.flatnonzero(counts)
    if not len(found) or not model.languages:
        return {}
    # Trigrams overlap, so a third of them carry the evidence.
    weights, grams = counts[found] / 3, model.grams[found]
    shares, likelihood = _mixture(weights, grams, np.ones(len(model.languages)))
    kept = np.flatnonzero(shares >= min(0.02, shares.max()))
    if len(kept) < len(shares):
        shares, likelihood = _mixture(weights, grams[:, kept], shares[kept])
    price = penalty * max(1.0, np.log(weights.sum()) / 2)
    while len(kept) > 1:
        rest = np.delete(np.arange(len(kept)), shares.argmin())
        fewer, lower = _mixture(weights, grams[:, kept[rest]], np.maximum(shares[rest], 1e-6))
        if likelihood - lower > price:
            break
        kept, shares, likelihood = kept[rest], fewer, lower
    return {model.languages[n]: float(s) for n, s in zip(kept, shares)}


def detect_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``languages`` (a map from language to proportion), ``lang_pred`` (the
    language with the largest) and ``score`` (that proportion).

    Whole texts are read.  NULL, empty and letterless texts have no languages, ``und`` and
    score 0, as has every text if the model knows no language; equal proportions go to the
    language first in the alphabet; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("map<string, double>")
    def languages(texts: pd.Series) -> pd.Series:
        return pd.Series([language_shares(t, shared.value) for t in texts], dtype=object)

    found = without(docs, "languages", "lang_pred", "score").withColumn("languages", languages(F.col(f"`{text_col}`")))
    ranked = F.transform(F.map_entries("languages"), lambda e: F.struct((-e["value"]).alias("less"), e["key"].alias("name")))
    best = F.array_min(ranked)
    return found.select("*", F.coalesce(best["name"], F.lit(UNKNOWN)).alias("lang_pred"),
                        F.least(F.lit(1.0), F.coalesce(-best["less"], F.lit(0.0))).alias("score"))
