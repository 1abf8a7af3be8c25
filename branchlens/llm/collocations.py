"""Phrases whose words occur together more often than apart, mined from sorted relations.

An occurrence relation lists where each group of words stands, sorted by position; words
next to each other in one piece of text have positions that follow one another, and a gap
parts the pieces.  Relation k + 1 is relation k merge-joined with itself on adjacent
positions.  Spark counts the groups, and only occurrences of frequent groups are written
and extended further.

A relation is stored in segments, one row each: the occurrences of one language in a batch
of documents.  A segment is bounded by its batch, and it sends each of its groups once,
with a count, so a phrase in every document adds one row per segment to the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.frames import parts_by_hash

NO_LANGUAGE = "und"
SEGMENT_BYTES = 2 << 20
# Bits of the filter that tells segments which groups are frequent: 16 MiB, whatever the
# size of the corpus.  Groups that share a bit with a frequent one are counted in vain.
FILTER_BITS = 1 << 27
# Words of the corpus for each part that adds up counts.
PART_WORDS = 1 << 22
# Positions are kept as steps from one to the next.
_SEGMENTS = "lang string, words array<string>, steps binary, codes binary"
_PIECE_ENDS = "[.,;:!?\n-\r]"
_SPACES = "[ \t]+"


class Segment(NamedTuple):
    """Occurrences of groups of k words: ``at`` their positions, ascending, and ``codes``
    their words' places in ``words``, k columns."""
    lang: str
    words: np.ndarray
    at: np.ndarray
    codes: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each occurrence's language and words."""
        of_words = hash_array(self.words, categorize=False)
        total = np.full(len(self.at), xxhash.xxh64_intdigest(self.lang.encode()), np.uint64)
        for column in self.codes.T:
            total = (total ^ (total >> np.uint64(31)) ^ of_words[column]) * np.uint64(0x9E3779B97F4A7C15)
        return total ^ (total >> np.uint64(32))

    def keep(self, rows: np.ndarray) -> Segment:
        return self._replace(at=self.at[rows], codes=self.codes[rows])

    def extended(self) -> Segment:
        """Merge-joins the relation with itself: an occurrence meets the one at the next
        position, which in a sorted relation is the next row, and takes its last word."""
        first = np.flatnonzero(self.at[1:] == self.at[:-1] + 1)
        return self._replace(at=self.at[first], codes=np.hstack([self.codes[first], self.codes[first + 1, -1:]]))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``texts``: distinct words, each occurrence's place among them, and its
    position, with gaps between pieces."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts), _PIECE_ENDS).flatten()
    split = pc.split_pattern_regex(pieces, _SPACES)
    words, piece = split.flatten(), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    filled = pc.not_equal(words, "")
    coded, piece = words.filter(filled).dictionary_encode(), piece[filled.to_numpy(zero_copy_only=False)]
    return (coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy(zero_copy_only=False).astype(np.int32),
            np.arange(len(piece)) + piece)


def _portions(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``size`` bytes of text each."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // size, prepend=0))
    for start, end in zip([0, *cuts], [*cuts, len(ends)]):
        if end > start:
            yield batch.slice(start, end - start)


def _single_words(batches: Iterator[pa.RecordBatch], segment_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for portion in _portions(batch, segment_bytes):
            for lang in pc.unique(portion["lang"]).to_pylist():
                words, codes, at = _words(portion["text"].filter(pc.equal(portion["lang"], lang)))
                yield from _rows(Segment(lang, words, at, codes[:, None]))


def _code_type(words: np.ndarray) -> str:
    """The smallest type that tells ``words`` apart."""
    return "<u2" if len(words) <= 1 << 16 else "<u4"


def _rows(segment: Segment) -> Iterator[pa.RecordBatch]:
    """The segment as a row, with the words that it still uses; none if it is empty."""
    if len(segment.at):
        used, codes = np.unique(segment.codes, return_inverse=True)
        yield pa.RecordBatch.from_arrays([
            pa.array([segment.lang]), pa.array([segment.words[used]], pa.list_(pa.string())),
            pa.array([np.diff(segment.at, prepend=0).astype("<i4").tobytes()], pa.binary()),
            pa.array([codes.astype(_code_type(used)).tobytes()], pa.binary())], ["lang", "words", "steps", "codes"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
    for batch in batches:
        for row in range(batch.num_rows):
            at = np.cumsum(np.frombuffer(batch["steps"][row].as_buffer(), "<i4"), dtype=np.int64)
            words = batch["words"][row].values.to_numpy(zero_copy_only=False)
            codes = np.frombuffer(batch["codes"][row].as_buffer(), _code_type(words)).reshape(len(at), -1)
            yield Segment(batch["lang"][row].as_py(), words, at, codes)


class FrequentGroups:
    """Tells which groups may be frequent: a bitmap of fixed size, sent to every task.  It
    never misses a frequent group."""

    def __init__(self, relation: DataFrame, size: int, min_count: int, part_bits: int):
        """Counts the groups of ``size`` words that ``relation`` leads to.

        Segments send the hashes of their groups, packed by the highest bits; the part that
        adds up their counts owns the stretch of the bitmap with the same bits."""
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _segments(batches):
                found, n = np.unique(_grown(segment, size).hashes(), return_counts=True)
                part, begins = parts_by_hash(found, part_bits)
                rest = ((found << np.uint64(part_bits)) >> np.uint64(32)).astype("<u4")
                cuts = list(zip(begins, [*begins[1:], len(found)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[begins], pa.int32()), pa.array([rest[a:b].tobytes() for a, b in cuts], pa.binary()),
                     pa.array([n[a:b].astype("<u4").tobytes() for a, b in cuts], pa.binary())], ["part", "hashes", "counts"])

        def add_up(part: pa.Table) -> pa.Table:
            hashes, counts = (np.frombuffer(b"".join(part[c].to_pylist()), "<u4") for c in ("hashes", "counts"))
            order = np.argsort(hashes, kind="stable")
            begins = np.flatnonzero(np.diff(hashes[order].astype(np.int64), prepend=-1))
            frequent = hashes[order][begins][np.add.reduceat(counts[order].astype(np.int64), begins) >= min_count]
            flags = np.zeros(FILTER_BITS >> part_bits, bool)
            flags[frequent.astype(np.uint64) * np.uint64(len(flags)) >> np.uint64(32)] = True
            return pa.table({"part": part["part"][:1], "bits": pa.array([np.packbits(flags, bitorder="little").tobytes()], pa.binary())})

        bits = np.zeros((1 << part_bits, (FILTER_BITS >> part_bits) // 8), np.uint8)
        sent = relation.mapInArrow(send, "part int, hashes binary, counts binary")
        for part, packed in sent.groupBy("part").applyInArrow(add_up, "part int, bits binary").collect():
            bits[part] = np.frombuffer(packed, np.uint8)
        self.bits = relation.sparkSession.sparkContext.broadcast(bits.ravel())

    def among(self, segment: Segment) -> Segment:
        place = segment.hashes() >> np.uint64(65 - FILTER_BITS.bit_length())
        bits = self.bits.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)
        return segment.keep(np.flatnonzero(bits & 1))


def _grown(segment: Segment, size: int) -> Segment:
    return segment.extended() if size > 1 else segment


def _join_frequent(relation: DataFrame, size: int, frequent: FrequentGroups) -> DataFrame:
    """The next relation: occurrences of frequent groups of ``size`` words."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _segments(batches):
            yield from _rows(frequent.among(_grown(segment, size)))

    return relation.mapInArrow(join, _SEGMENTS)


def _count_phrases(relation: DataFrame) -> DataFrame:
    """How often each phrase of ``relation`` occurs in its language, counted by its words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _segments(batches):
            # Numbers equal groups column by column.
            group = np.zeros(len(segment.at), np.int64)
            for column in segment.codes.T:
                _, first, group, n = np.unique(group * len(segment.words) + column, return_index=True, return_inverse=True, return_counts=True)
            phrases = [" ".join(words) for words in segment.words[segment.codes[first]]]
            yield pa.RecordBatch.from_arrays([pa.repeat(segment.lang, len(n)), pa.array(phrases, pa.string()), n], ["lang", "phrase", "n"])

    return relation.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, folder: str, min_count: int, longest: int,
                  segment_bytes: int = SEGMENT_BYTES) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to ``longest`` words that occur ``min_count`` times or more in
    their language (``lang``, ``phrase``, ``size``, ``n``), and the words of each language
    (``lang``, ``words``).  The relations are written below ``folder``."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(lambda batches: _single_words(batches, segment_bytes), _SEGMENTS).write.parquet(f"{folder}/words", compression="zstd")
    words = relation = spark.read.parquet(f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum(F.octet_length("steps") / 4).cast("long").alias("words"))
    part_bits = min(20, max(5, ((totals.agg(F.sum("words")).first()[0] or 0) // PART_WORDS).bit_length()))
    for size in range(1, longest + 1):
        frequent = FrequentGroups(relation, size, min_count, part_bits)
        _join_frequent(relation, size, frequent).write.parquet(f"{folder}/relation-{size}", compression="zstd")
        relation = spark.read.parquet(f"{folder}/relation-{size}")
        # Groups whose hashes share a bit are told apart here.
        _count_phrases(relation).where(F.col("n") >= min_count).write.parquet(f"{folder}/phrases/size={size}")
    phrases = spark.read.schema("lang string, phrase string, n long, size int").parquet(f"{folder}/phrases")
    return phrases, totals


def find_collocations(docs: DataFrame, folder: str, min_count: int = 30, longest: int = 4, best: int = 2000,
                      contained_percent: int = 80, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The ``best`` collocations of each language of ``docs`` (``lang``, ``text``).

    A phrase of two to ``longest`` words that occurs ``min_count`` times or more is cut in
    two where that scores lowest: 2,000,000 times its count over the sum of its parts'
    counts, rounded down.  It is left out if a longer such phrase holds its words and
    occurs at least ``contained_percent`` % as often.

    Words are told apart by spaces and tabs, pieces by ``.,;:!?`` and line ends; A to Z
    count as lower case.  NULL texts hold no words; documents without a language form the
    language ``und``.  Repeated documents count again, other columns are left out, and a
    table without words gives no rows.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, those of its parts ``l`` and
    ``r``, the language's words ``n``, and ``score``; ties go to the more frequent phrase,
    then to the first in byte order."""
    phrases, totals = count_phrases(docs, folder, min_count, longest, segment_bytes)
    words = F.split("phrase", " ")
    candidates = phrases.where("size > 1").select("lang", "phrase", "size", words.alias("words"), F.col("n").alias("a"))

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    halves = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("head"), joined(F.col("cut") + 1, F.col("size")).alias("tail"))
    counts = phrases.select("lang", "phrase", "n")
    cuts = (halves.join(counts.toDF("lang", "head", "l"), ["lang", "head"]).join(counts.toDF("lang", "tail", "r"), ["lang", "tail"])
            .withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")))
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: joined(start, length))))
    longer = (candidates.where("size > 2").select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("longer").cast("decimal(20, 0)") * 100 < F.col("a") * F.lit(contained_percent).cast("decimal(20, 0)"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (left.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score").withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))
