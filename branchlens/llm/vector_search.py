"""Nearest vectors by largest inner product, with collision-counting hashing.

Vectors are projected on random directions and each projection is kept as a sorted array.
A query opens a window around its own value in every array; virtual rehashing widens all
windows together.  A vector collides once for each window it lies in, and all vectors with
enough collisions are verified by their exact inner product.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16_384  # vectors that are indexed together, at most 65535
QUERIES = 2_048  # queries that are sent to a block together
COLLISIONS = 0.8  # share of the windows a vector has to lie in
WIDEN = 1.1
VERIFIED = 0.1  # windows widen until this share of a block is verified, or `nearest` vectors


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL, empty or zero, and finite throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(rows: DataFrame, size: int, kind: str) -> DataFrame:
    """``rows`` (``id``, ``vector``) in blocks of about ``size``: one row for the vectors of
    each length in a block."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors = defaultdict(list), defaultdict(list)
        for batch in batches:
            for number, vector in zip(batch["id"], batch["vector"]):
                ids[len(vector)].append(number)
                vectors[len(vector)].append(vector)
        for length in ids:
            yield pd.DataFrame({kind: [TaskContext.get().partitionId()], "length": [length],
                                f"{kind}_ids": [np.array(ids[length], "<i8").tobytes()],
                                f"{kind}_vectors": [np.array(vectors[length], "<f8").tobytes()]})

    return rows.repartition(max(1, -(-rows.count() // size))).mapInPandas(
        pack, f"{kind} int, length int, {kind}_ids binary, {kind}_vectors binary")


class Index:
    """Sorted projections of a block of vectors.

    A further coordinate gives all vectors the length of the longest, so that those nearest
    to a query are those with the largest inner product."""

    def __init__(self, vectors: np.ndarray):
        size = vectors.shape[1] + 1
        squares = (vectors ** 2).sum(axis=1)
        level = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
        # At least 64 directions, in sets that are at right angles to each other.
        random = np.random.default_rng(5)
        self.directions = np.hstack([np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-64 // size))])
        self.vectors = vectors
        values = (level @ self.directions).T
        order = np.argsort(values, axis=1, kind="stable")
        self.sorted = np.take_along_axis(values, order, axis=1)
        # Where each vector stands in each array: it lies in a window if that is inside.
        self.places = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.places, order, np.arange(len(vectors), dtype=np.uint16)[None], axis=1)
        self.longest = np.sqrt(squares.max())
        # Windows begin so wide that one in the middle of an array holds most of it.
        n = len(vectors)
        self.first_radius = max(float(np.median(self.sorted[:, n * 19 // 20] - self.sorted[:, n // 20])) / 2, 1e-9 * self.longest)

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Vectors with enough collisions once there are ``wanted`` of them; never fewer,
        unless the block is smaller."""
        at = np.append(query * (self.longest / np.sqrt((query ** 2).sum())), 0) @ self.directions
        need = int(np.ceil(COLLISIONS * len(self.sorted)))
        radius = self.first_radius
        while True:
            low = np.array([np.searchsorted(a, x - radius) for a, x in zip(self.sorted, at)], np.uint16)
            high = np.array([np.searchsorted(a, x + radius, "right") for a, x in zip(self.sorted, at)], np.uint16)
            # Unsigned: places before the window wrap around to large numbers.
            inside = (self.places - low[:, None] < (high - low)[:, None]).view(np.uint8)
            collisions = inside.sum(axis=0, dtype=np.uint8 if len(inside) < 256 else np.uint16)
            found = np.flatnonzero(collisions >= need)
            if len(found) >= min(wanted, len(collisions)):
                return found
            radius *= WIDEN


def search(vectors: DataFrame, queries: DataFrame, nearest: int = 20, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The ``nearest`` vectors of each query: ``query_id``, ``rank`` (from 1), the vector's
    id and ``score``, the exact inner product in double precision.

    Every vector is indexed, and every block of vectors meets every block of queries.  Equal
    scores are ordered by id.  Rows with a query's own id aren't its neighbours; a query id
    that repeats is searched once, with its smallest vector; repeated vectors are returned
    each.  Vectors that are NULL, zero, or hold NULL or non-finite numbers take no part, nor
    do rows without an id.  A query's neighbours are vectors of its own length.  Without
    vectors or queries the result is empty; other columns are left out."""
    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector")))

    blocks = _packed(clean(vectors), BLOCK, "block")
    asked = _packed(clean(queries).groupBy("id").agg(F.min("vector").alias("vector")), QUERIES, "batch").checkpoint()
    last = asked.agg(F.max("batch")).first()[0] or 0

    def find(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in pairs:
            for row in pair.itertuples(index=False):
                ids, query_ids = np.frombuffer(row.block_ids, "<i8"), np.frombuffer(row.batch_ids, "<i8")
                index = Index(np.frombuffer(row.block_vectors, "<f8").reshape(len(ids), -1))
                wanted = max(nearest + 1, int(VERIFIED * len(ids)))
                for query_id, query in zip(query_ids, np.frombuffer(row.batch_vectors, "<f8").reshape(len(query_ids), -1)):
                    found = index.candidates(query, wanted)
                    found = found[ids[found] != query_id]
                    close = index.vectors[found] @ query
                    if len(found) > nearest:
                        found = found[close >= np.partition(close, -nearest)[-nearest] - 1e-9 * np.abs(close).max()]
                    # Summed row by row, so that equal vectors get equal scores.
                    scores = (index.vectors[found] * query).sum(axis=1)
                    best = np.lexsort((ids[found], -scores))[:nearest]
                    yield pd.DataFrame({"query_id": query_id, id_col: ids[found[best]], "score": scores[best]})

    # Each block of vectors meets each batch of queries by number.
    meetings = blocks.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(last))))
    pairs = meetings.join(asked, ["batch", "length"]).repartition(F.col("block"), F.col("batch"))
    found = pairs.select("block_ids", "block_vectors", "batch_ids", "batch_vectors").mapInPandas(
        find, f"query_id long, `{id_col}` long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.col(f"`{id_col}`")))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", f"`{id_col}`", "score")
