"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Fingerprints that differ in few bits also have bytes with nearly the same number of set
bits.  Distinct fingerprints are ordered by these population counts and cut into tiles;
a pair of tiles is compared only if their counts allow a distance within the radius.
Comparisons are numpy exclusive-ors with bit counts, first skipping parts of tiles in the
same way, so no link is missed and nothing depends on chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.llm.components import connected_components
from branchlens.llm.frames import without

TILE = 1 << 15
_STRIP = 256  # fingerprints of a tile that are compared or skipped together
_WORDS_AT_ONCE = 200_000
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words_in_shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit integer: a bit is set if it is set in more
    than half of the shingles' hashes.  A text without words has fingerprint 0."""
    from xxhash import xxh64_intdigest

    rest, words = (text or "").encode().lower(), []  # bytes: only A to Z change
    counts, total = np.zeros((8, 8), np.int64), 0
    while rest:
        # A part of the words at a time keeps memory small for very long texts.
        words = words[len(words) - words_in_shingle + 1:] if total else words
        parts = rest.split(None, _WORDS_AT_ONCE)
        rest = parts.pop() if len(parts) > _WORDS_AT_ONCE else b""
        words += parts
        if len(words) < words_in_shingle:
            if rest or total or not words:
                continue
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[n:] for n in range(words_in_shingle))))
        hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], "<u8")
        lanes = hashes.view(np.uint8).reshape(-1, 8)
        counts += np.stack([np.bincount(lanes[:, n], minlength=256) for n in range(8)]) @ _BYTE_BITS
        total += len(hashes)
    bits = counts.ravel() * 2 > total
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words_in_shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_in_shingle) for t in texts], dtype="int64")

    return of(text)


def _strips(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest population count of each byte, for every strip."""
    counts = np.bitwise_count(prints.view(np.uint8).reshape(-1, 8))
    starts = np.arange(0, len(prints), _STRIP)
    return np.minimum.reduceat(counts, starts), np.maximum.reduceat(counts, starts)


def _apart(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> np.ndarray:
    """Least distance that the population counts of two groups allow."""
    gap = np.maximum(low.astype(np.int16) - other_high, other_low.astype(np.int16) - high)
    return np.maximum(gap, 0).sum(axis=-1)


def linked(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``radius`` bits between two tiles of fingerprints ordered by their
    population counts (or within one, given twice), reduced to a forest: every linked
    fingerprint appears once, with one that stands for all it is linked to."""
    same = left is right
    prints = left if same else np.concatenate([left, right])
    root, shift = np.arange(len(prints)), 0 if same else len(left)
    (low, high), (other_low, other_high) = _strips(left), _strips(right)
    for n in range(len(low)):
        near = np.flatnonzero(_apart(low[n], high[n], other_low, other_high) <= radius)
        near = near[near >= n] if same else near
        strip = left[n * _STRIP:(n + 1) * _STRIP, None]
        for m in near:
            far = np.bitwise_count(strip ^ right[m * _STRIP:(m + 1) * _STRIP])
            hits = np.flatnonzero(far <= radius)
            if not len(hits):
                continue
            a, b = np.divmod(hits, far.shape[1])
            a, b = root[a + n * _STRIP], root[b + m * _STRIP + shift]
            open_ = a != b
            if not open_.any():
                continue
            for x, y in np.unique(np.stack([a[open_], b[open_]], axis=1), axis=0):
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                root[max(x, y)] = min(x, y)
            while (root != root[root]).any():
                root = root[root]
    # The smallest value stands for each group, whatever tile it is in.
    values = prints.view(np.int64)
    least = values.copy()
    np.minimum.at(least, root, values)
    joined = np.flatnonzero(least[root] != values)
    return values[joined], least[root[joined]]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct values of ``print`` in the same way
    as all pairs within ``radius`` bits do."""
    counts = F.lit(0).cast("long")
    for n in range(8):
        lane = F.shiftrightunsigned("print", 8 * n).bitwiseAND(F.lit(255))
        counts = F.shiftleft(counts, 4) + F.bit_count(lane)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, number = np.zeros(0, np.uint64), TaskContext.get().partitionId() << 32
        for batch in batches:
            held = np.concatenate([held, batch["print"].to_numpy(np.int64).view(np.uint64)])
            while len(held) >= TILE:
                yield tile(number, held[:TILE])
                held, number = held[TILE:], number + 1
        if len(held):
            yield tile(number, held)

    def tile(number: int, held: np.ndarray) -> pd.DataFrame:
        held = held[np.lexsort(np.bitwise_count(held.view(np.uint8).reshape(-1, 8)).T[::-1])]
        low, high = _strips(held)
        return pd.DataFrame({"tile": [number], "low": [low.min(axis=0).tobytes()], "high": [high.max(axis=0).tobytes()],
                             "prints": [held.astype("<u8").tobytes()]})

    # As few partitions as there are full tiles: small tiles would only make more pairs.
    full = 1 + prints.count() // TILE
    tiles = (prints.select("print").distinct().withColumn("counts", counts)
             .repartitionByRange("counts", "print").coalesce(full).select("print")
             .mapInPandas(pack, "tile long, low binary, high binary, prints binary").checkpoint())
    # 24 bytes for every tile of 32768 fingerprints.
    bounds = tiles.select("tile", "low", "high").toPandas().sort_values("tile")
    numbers = bounds["tile"].to_numpy(np.int64)
    low, high = (np.frombuffer(b"".join(bounds[c]), np.uint8).reshape(-1, 8) for c in ("low", "high"))
    shared = prints.sparkSession.sparkContext.broadcast((numbers, low, high))

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, low, high = shared.value
        for batch in batches:
            for row in batch.itertuples(index=False):
                at = np.searchsorted(numbers, row.tile)
                near = numbers[_apart(low[at], high[at], low, high) <= radius]
                for some in np.array_split(near, len(near) // 64 + 1):
                    yield pd.DataFrame({"first": np.minimum(some, row.tile), "second": np.maximum(some, row.tile),
                                        "prints": [row.prints] * len(some)})

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        two = [np.frombuffer(p, "<u8") for p in pair["prints"]]
        a, b = linked(two[0], two[-1], radius)
        return pd.DataFrame({"a": a, "b": b})

    pairs = tiles.select("tile", "prints").mapInPandas(pair, "first long, second long, prints binary")
    return pairs.groupBy("first", "second").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, radius: int = 3, words_in_shingle: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``print`` (the fingerprint as a long), ``group`` (a fingerprint that
    stands for the component) and ``component_id`` (its smallest id) of every document.

    Documents are linked if their fingerprints differ in ``radius`` bits or fewer, and
    share a component if a chain of links joins them.  NULL, empty and blank texts have
    fingerprint 0, linked like any other; repeated rows are returned each; NULL ids don't
    count for the smallest, which is NULL if a component has no other; other columns are
    left out."""
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"),
                       fingerprints(F.col(f"`{text_col}`"), words_in_shingle).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(prints, radius))
    grouped = (prints.join(roots, prints["print"] == roots["node"], "left")
               .select("print", "first_id", F.coalesce("root", "print").alias("group")))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    members = grouped.select("print", "group").join(smallest, "group")
    return rows.join(members, "print").select("doc_id", "print", "group", "component_id")


def keep_one_of_each_group(docs: DataFrame, radius: int = 3, words_in_shingle: int = 3,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the
    smallest id (any of them, if several rows share it)."""
    groups = near_duplicates(docs, radius, words_in_shingle, id_col, text_col)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("group").agg(
        F.first("doc_id").alias("kept_id"), F.min("print").alias("kept_print"))
    docs = without(docs, "kept_id", "kept_print", "group", "print")
    marked = docs.withColumn("print", fingerprints(F.col(f"`{text_col}`"), words_in_shingle))
    same = marked["print"].eqNullSafe(kept["kept_print"]) & marked[f"`{id_col}`"].eqNullSafe(kept["kept_id"])
    return marked.join(kept, same).dropDuplicates(["group"]).select(*[marked[f"`{c}`"] for c in docs.columns])
