"""Token ids in directly addressable files.

An id is split into bytes, lowest first.  Level 0 holds the first byte of every id; a
bitmap marks the ids that go on, whose next bytes lie on the following level, and so on.
A directory of set bits before every block of the bitmap turns a position on one level
into the position on the next, so any id is read by itself, without decoding others.

Ids are kept in segments of whole documents, one row of a Parquet table each, in the
order of the documents' ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchlens.llm.frames import ranges

_BLOCK = 512  # bits of a bitmap between two entries of its directory
SEGMENT_TOKENS = 1 << 20
# Pieces of texts whose ids a worker remembers.
MAX_PIECES = 1_000_000
_TEXTS = 1500  # texts encoded at once
_CUT = "\x01"
_WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
IDS = np.dtype("<u4")
# A segment: where it stands, its documents' ids as text and their ends, and its levels.
SEGMENTS = ("part int, segment int, start long, n_tokens long, docs array<string>, ends array<long>, "
            "digits array<binary>, goes_on array<binary>, ranks array<binary>")
_SEGMENT_ROW = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("docs", pa.list_(pa.string())),
                          ("ends", pa.list_(pa.int64())), *((name, pa.list_(pa.binary())) for name in ("digits", "goes_on", "ranks"))])


class Level(NamedTuple):
    digits: bytes  # one byte of each id on this level
    goes_on: bytes  # bitmap: does the id have a byte on the next level
    ranks: bytes  # set bits before each block of the bitmap, as unsigned 64-bit integers


def encode_levels(ids: np.ndarray) -> list[Level]:
    """``ids`` as levels; at least one, at most four."""
    levels, rest = [], ids.astype(IDS)
    while not levels or len(rest):
        more = rest > 255
        before = np.add.reduceat(more, np.arange(0, len(more), _BLOCK), dtype=np.uint64) if len(more) else np.zeros(0, np.uint64)
        ranks = np.concatenate([np.zeros(1, np.uint64), np.cumsum(before, dtype=np.uint64)])[:max(1, len(before))]
        levels.append(Level(rest.astype(np.uint8).tobytes(), np.packbits(more, bitorder="little").tobytes(),
                            ranks.astype("<u8").tobytes()))
        rest = rest[more] >> 8
    return levels


def decode_levels(levels: list[Level]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, IDS)
    for level in reversed(levels):
        digits = np.frombuffer(level.digits, np.uint8).astype(IDS)
        more = np.unpackbits(np.frombuffer(level.goes_on, np.uint8), count=len(digits), bitorder="little").astype(bool)
        digits[more] |= ids << 8
        ids = digits
    return ids


def id_at(levels: list[Level], position: int) -> int:
    """The id at ``position``, from one byte and one directory entry a level."""
    value = shift = 0
    for level in levels:
        value |= level.digits[position] << shift
        if not level.goes_on[position >> 3] >> (position & 7) & 1:
            break
        block = position // _BLOCK
        rank = int.from_bytes(level.ranks[8 * block:8 * block + 8], "little")
        bits = int.from_bytes(level.goes_on[block * _BLOCK // 8:(position >> 3) + 1], "little")
        position = rank + (bits & (1 << position % _BLOCK) - 1).bit_count()
        shift += 8
    return value


class PieceIds:
    """The ids of texts, put together from those of their pieces, of which each is encoded
    once and then remembered.

    Texts are cut only where byte-level BPE always begins a new token: before a single space,
    and between a letter and a punctuation mark.  Others are encoded whole."""

    def __init__(self, tokenizer_json: str, most: int = MAX_PIECES):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_CUT, f" [{_WHITE_SPACE}]", " $", *(f"\\Q{s}\\E" for s in special)])
        # Does a token begin with a space?
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.spaced[i] = token.startswith("\u0120")
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.ends = np.zeros(0, IDS), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, IDS) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, pieces: pa.Array) -> None:
        # Pieces that begin with a space, joined, are one text that falls apart again.
        begins_spaced = pc.starts_with(pieces, " ")
        spaced, others = pieces.filter(begins_spaced), pieces.filter(pc.invert(begins_spaced))
        joined = self.encode([pc.binary_join(pa.ListArray.from_arrays([0, len(spaced)], spaced), "")[0].as_py()])[0]
        begins = np.flatnonzero(self.spaced[joined])
        if len(begins) != len(spaced):
            raise ValueError("the tokenizer joins words over spaces")
        found = self.encode(others.to_pylist())
        lengths = np.concatenate([np.diff(np.append(begins, len(joined))), [len(ids) for ids in found]]).astype(np.int64)
        self.known = pa.concat_arrays([self.known, spaced, others])
        self.ids = np.concatenate([self.ids, joined, *found])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has."""
        if len(self.known) > self.most:
            self.forget()
        whole = pc.match_substring_regex(texts, self.whole)
        cut = pc.replace_substring(pc.if_else(whole, "", texts), " ", _CUT + " ")
        lists = pc.split_pattern(pc.replace_substring_regex(cut, "([A-Za-z])([.,;:!?])", f"\\1{_CUT}\\2"), _CUT)
        pieces = lists.flatten().dictionary_encode()
        row = pc.index_in(pieces.dictionary, self.known).to_numpy(zero_copy_only=False)
        new = np.isnan(row) if row.dtype.kind == "f" else np.zeros(len(row), bool)
        row = np.where(new, len(self.known), row).astype(np.int64)
        if new.any():
            unknown = pieces.dictionary.filter(pa.array(new))
            self.learn(unknown)
            row[new] = pc.index_in(unknown, self.known.slice(len(self.known) - len(unknown))).to_numpy(zero_copy_only=False) + len(self.known) - len(unknown)
        rows = row[pieces.indices.to_numpy(zero_copy_only=False)]
        lengths = self.ends[rows + 1] - self.ends[rows]
        ids = self.ids[ranges(self.ends[rows], lengths)]
        counts = np.bincount(pc.list_parent_indices(lists).to_numpy(zero_copy_only=False), lengths, len(texts)).astype(np.int64)
        if odd := np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            found = self.encode(texts.take(pa.array(odd)).to_pylist())
            ids = np.insert(ids, np.repeat((np.cumsum(counts) - counts)[odd], [len(f) for f in found]), np.concatenate(found))
            counts[odd] = [len(f) for f in found]
        return ids, counts


_workers: dict[int, PieceIds] = {}


def _encoder(key: int, tokenizer_json: str) -> PieceIds:
    """This worker's encoder, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task has one core
    if key not in _workers:
        _workers.clear()
        _workers[key] = PieceIds(tokenizer_json)
    return _workers[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every document, appends ``end_id`` and writes the ids below ``path`` in
    ascending order of ``id_col``, NULL first; documents that share an id are ordered by
    their text's hash.

    NULL counts as the empty text, which leaves the end id alone; an empty table writes a
    table without rows; other columns are left out."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    vocabulary = docs.sparkSession.sparkContext.broadcast(content)
    key = hash(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start = TaskContext.get().partitionId(), 0, 0
        docs, ids, sizes = [], [], []
        for batch in batches:
            for low in range(0, batch.num_rows, _TEXTS):
                portion = batch.slice(low, _TEXTS)
                found, counts = _encoder(key, vocabulary.value).texts(portion["text"])
                docs.append(portion["doc"])
                ids.append(np.insert(found, np.cumsum(counts), end_id))
                sizes.append(counts + 1)
                if sum(map(len, ids)) >= SEGMENT_TOKENS:
                    yield _segment(part, number, start, docs, np.concatenate(ids), np.concatenate(sizes))
                    number, start = number + 1, start + sum(map(len, ids))
                    docs, ids, sizes = [], [], []
        if docs:
            yield _segment(part, number, start, docs, np.concatenate(ids), np.concatenate(sizes))

    ordered = (docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
               .select(F.col("id").cast("string").alias("doc"), "text"))
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def _segment(part: int, number: int, start: int, docs: list[pa.Array], ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    levels = encode_levels(ids)
    row = {"part": part, "segment": number, "start": start, "n_tokens": len(ids), "docs": pa.concat_arrays(docs).to_pylist(),
           "ends": np.cumsum(sizes).tolist(), **{name: [getattr(level, name) for level in levels] for name in Level._fields}}
    return pa.RecordBatch.from_pylist([row], _SEGMENT_ROW)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments below ``path``, with ``start`` counted over the whole table."""
    segments = spark.read.parquet(path)
    # One row per partition of the writing job.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    bases = parts.select(F.col("part").alias("base_part"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    return (segments.join(F.broadcast(bases), F.col("part") == F.col("base_part"))
            .withColumn("start", F.col("start") + F.col("base")).drop("base_part", "base"))


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id", id_type: str = "long") -> DataFrame:
    """Every document in the files: its id (as ``id_type``), the number of ids before it (``start``), its
    own number and their CRC-32 as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = decode_levels([Level(*x) for x in zip(row.digits, row.goes_on, row.ranks)])
                data, ends = memoryview(ids.astype(IDS).tobytes()), [int(e) for e in row.ends]
                starts = [0, *ends[:-1]]
                yield pd.DataFrame({
                    "doc": pd.Series(list(row.docs), dtype=object), "start": [row.start + s for s in starts],
                    "n_tokens": [e - s for s, e in zip(starts, ends)],
                    "ids_crc32": [zlib.crc32(data[4 * s:4 * e]) for s, e in zip(starts, ends)]})

    docs = read_segments(spark, path).mapInPandas(read, "doc string, start long, n_tokens long, ids_crc32 long")
    return docs.select(F.col("doc").cast(id_type).alias(id_col), "start", "n_tokens", "ids_crc32")


def read_tokens(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """``position`` and ``token`` for every row of ``positions`` (``position`` long, counted from 0
    over the whole table), each read by itself.  Positions outside the table, NULL included,
    are left out."""
    segments = read_segments(spark, path)
    # A segment is looked up by the stretches of SEGMENT_TOKENS that it touches.
    end = F.col("start") + F.col("n_tokens")
    stretches = segments.select("part", "segment", "start", end.alias("end"), F.explode(F.sequence(
        F.floor(F.col("start") / SEGMENT_TOKENS), F.floor((end - 1) / SEGMENT_TOKENS))).alias("stretch"))
    asked = (positions.select("position", F.floor(F.col("position") / SEGMENT_TOKENS).alias("stretch")).join(stretches, "stretch")
             .where("position >= start AND position < end")
             .select(F.col("part").alias("in_part"), F.col("segment").alias("in_segment"), "position", (F.col("position") - F.col("start")).alias("at")))

    def read(segment: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if asked.empty:
            return pd.DataFrame({"position": [], "token": []})
        levels = [Level(*x) for x in zip(*(segment[name][0] for name in Level._fields))]
        return pd.DataFrame({"position": asked["position"], "token": [id_at(levels, at) for at in asked["at"]]})

    return segments.groupBy("part", "segment").cogroup(asked.groupBy("in_part", "in_segment")).applyInPandas(read, "position long, token long")
