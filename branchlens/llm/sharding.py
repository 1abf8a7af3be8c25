"""Splitting a corpus into shards of nearly equal bytes by a histogram sort.

Rows are ordered by a hash of their text, then by a hash of the rest of the row.
Splitters between shards are found by counting the exact bytes below candidate
boundaries, all partitions at once, and by probing more finely around each target
until the bytes below a boundary are close enough.  Only then do rows move, once.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.frames import without

_DIGIT_BITS = 8
_DIGITS = 16  # of the 128-bit sort key: eight of the text's hash, eight of the row's
_SIGN = -(1 << 63)
_MASK = (1 << 64) - 1


class Splitter(NamedTuple):
    """First sort key of the shard above it, as two signed hashes."""

    text_key: int
    row_key: int


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for its end; a NULL text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _digit(position: int) -> Column:
    """The sort key's digit at ``position``, most significant first."""
    key = F.col("text_key" if position < 8 else "row_key").bitwiseXOR(F.lit(_SIGN))
    return F.shiftrightunsigned(key, 64 - _DIGIT_BITS * (position % 8 + 1)).bitwiseAND(F.lit(255))


def _key(digits: tuple[int, ...]) -> int:
    """The smallest 128-bit key that begins with ``digits``.  The last may be 256, one more
    than a digit holds, and is then carried."""
    value = 0
    for d in digits:
        value = (value << _DIGIT_BITS) + d
    return value << _DIGIT_BITS * (_DIGITS - len(digits))


def _splitter(key: int) -> Splitter:
    return Splitter((key >> 64 & _MASK) + _SIGN, (key & _MASK) + _SIGN)


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[Splitter]:
    """The ``shards - 1`` boundaries that split the bytes of ``keys`` (``text_key``,
    ``row_key``, ``size``) evenly, each within ``tolerance`` of a shard's share.

    Every round counts bytes below 256 candidates for each boundary still open, so
    what reaches the driver depends on the number of shards alone.  A boundary falls
    between different texts if one is near enough, else inside a group of copies,
    else (a single huge document) on the nearer side of that document."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    found: dict[int, int] = {}
    # Prefix of the key -> bytes below it and the shards whose start lies inside.
    open_cells = {(): (0, list(range(1, shards)))} if total else {}
    found.update({} if total else {j: 0 for j in range(1, shards)})
    while open_cells:
        by_depth = defaultdict(list)
        for prefix in open_cells:
            by_depth[len(prefix)].append(prefix)
        counts = defaultdict(list)
        for depth, prefixes in by_depth.items():
            rows = keys.withColumn("cell", F.lit(0))
            if depth:
                low, high = (_digit_range(p) for p in (prefixes, [(*p[:-1], p[-1] + 1) for p in prefixes]))
                inside = F.lit(None).cast("int")
                for n, (a, b) in enumerate(zip(low, high)):
                    inside = F.when(~_below(a) & (_below(b) if b is not None else F.lit(True)), F.lit(n)).otherwise(inside)
                rows = keys.withColumn("cell", inside).where(F.col("cell").isNotNull())
            cells = (rows.groupBy("cell", _digit(depth).alias("digit"))
                     .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"),
                          F.min("text_key").alias("first"), F.max("text_key").alias("last")))
            for row in cells.collect():
                counts[prefixes[row["cell"]]].append(row)
        following: dict = {}
        for prefix, (below, wanted) in open_cells.items():
            for j in wanted:
                start = below
                for row in sorted(counts[prefix], key=lambda r: r["digit"]):
                    end = start + row["bytes"]
                    if end >= j * share:
                        break
                    start = end
                cell = (*prefix, row["digit"])
                before, after = j * share - start, end - j * share
                if min(before, after) <= tolerance * share or row["n"] == 1 or len(cell) == _DIGITS:
                    found[j] = _key(cell) + (0 if before <= after else 1 << _DIGIT_BITS * (_DIGITS - len(cell)))
                    continue
                if len(cell) < 8 and row["first"] == row["last"]:
                    # Copies of one text: go on inside the group.
                    cell = tuple((row["first"] - _SIGN).to_bytes(8, "big"))
                following.setdefault(cell, (start, []))[1].append(j)
        open_cells = following
    return [_splitter(min(found[j], (1 << 128) - 1)) for j in sorted(found)]


def _digit_range(prefixes: list[tuple[int, ...]]) -> list[Splitter | None]:
    keys = [_key(p) for p in prefixes]
    return [_splitter(k) if k < 1 << 128 else None for k in keys]


def _below(at: Splitter) -> Column:
    return (F.col("text_key") < at.text_key) | ((F.col("text_key") == at.text_key) & (F.col("row_key") < at.row_key))


def _shard_of(splitters: list[Splitter], first: int = 0) -> Column:
    """Binary search over the splitters as one expression."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    return F.when(_below(splitters[mid]), _shard_of(splitters[:mid], first)).otherwise(
        _shard_of(splitters[mid + 1:], first + mid + 1))


def shard_by_bytes(docs: DataFrame, shards: int, text_col: str = "text", tolerance: float = 0.002,
                   part_bytes: int = 64 << 20, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``size`` (bytes of the text plus one), ``shard`` and ``slot``.

    Shards hold nearly the same number of bytes: each boundary is within ``tolerance``
    of a shard's share, or half a document where documents are larger than that.
    Copies of a text stay in one shard unless a boundary has to cut through them.
    Slots number a shard's rows from 0 without gaps.  Numbering works on parts of
    about ``part_bytes``, so neither a shard nor a group of copies meets in one task.

    ``carry`` names the columns to return if not all are needed: others don't move.

    NULL texts count one byte; rows equal in every column stay together; an empty
    table gives an empty result; columns called size, shard or slot are replaced."""
    docs = without(docs, "size", "shard", "slot")
    columns = [F.col(f"`{c}`") for c in carry or docs.columns]
    text = F.col(f"`{text_col}`")
    rest = [F.col(f"`{c}`") for c, kind in docs.dtypes if c != text_col and "map<" not in kind and kind != "variant"]
    keyed = docs.select(F.struct(*columns).alias("row"), text_bytes(text).alias("size"),
                        F.xxhash64(text).alias("text_key"), F.xxhash64(F.lit(1), *rest).alias("row_key"))
    keys = keyed.select("size", "text_key", "row_key").persist()
    try:
        splitters = find_splitters(keys, shards, tolerance)
        parts = max(1, -(-(keys.agg(F.sum("size")).first()[0] or 0) // (shards * part_bytes)))
    finally:
        keys.unpersist()
    place = [_shard_of(splitters).cast("int").alias("shard"),
             F.pmod(F.col("row_key"), F.lit(parts)).cast("int").alias("part")]
    placed = keyed.select("*", *place)
    # One row per shard and part.
    starts = (placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("start")))
    in_part = Window.partitionBy("shard", "part").orderBy("text_key", "row_key")
    return (placed.withColumn("position", F.row_number().over(in_part))
            .join(starts, ["shard", "part"])
            .select("row.*", "size", "shard", (F.col("start") + F.col("position") - 1).cast("long").alias("slot")))
