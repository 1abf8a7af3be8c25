"""Removes passages that repeat earlier documents, found with suffix arrays.

A passage of WINDOW bytes is a window.  Each window has an anchor, the eight bytes in it
that hash lowest, so equal windows have equal anchors in the same place, and windows that
follow one another mostly share one.  Runs of windows with one anchor travel together:

1. Documents are packed into blocks.
2. Every run is known by 29 bytes around its anchor that all its windows hold.  Blocks
   exchange hashes of these, and runs that only one place has need no further look.
3. The text of the other runs is dealt out by the same bytes, once a block.  Each part sorts
   its suffixes, and a stack scan over the common prefixes of neighbours gives all maximal
   repeats with all their occurrences.
4. Blocks learn which of their bytes an earlier document has, and drop them.

A window that very many blocks hold is dealt out by its own hash, so that texts which only
meet in a popular line don't all land in one part.  A part or block is bounded in memory;
a passage in every document adds one run per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.frames import parts_by_hash, ranges

WINDOW = 50
BLOCK_BYTES = 4 << 20
# A key in more blocks than this is popular.
POPULAR_BLOCKS = 10_000
PART_KEYS = 1 << 19
_STEP = 1 << 20  # windows looked at in one go
_ANCHOR, _BEFORE = 8, 21  # bytes of an anchor, and of a run's key before it
_KEY = WINDOW - _BEFORE
_ALONE, _REPEATED, _POPULAR = 0, 1, 2
_SUFFIX_WORDS = -(-(2 * WINDOW) // 8)


def _hash(words: np.ndarray, at: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position; ``words`` holds the eight
    bytes that begin at every position."""
    total = np.full(len(at), seed, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        total = (total ^ words[at + offset]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return total


def _words(text: bytes) -> np.ndarray:
    return np.ndarray((max(0, len(text) - 7),), "<u8", text, strides=(1,))


class Runs(NamedTuple):
    start: np.ndarray  # first window
    windows: np.ndarray  # number of windows
    key: np.ndarray  # hash of the bytes that all windows of the run share


def find_runs(text: bytes, ends: np.ndarray) -> Runs:
    """The runs of windows in documents that end at ``ends``; no window crosses an end."""
    found = []
    words, starts = _words(text), np.concatenate([[0], ends[:-1]])
    for low in range(0, len(text) - WINDOW + 1, _STEP):
        high = min(low + _STEP, len(text) - WINDOW + 1)
        # The hash above, the place below: the lowest value is the first place of the lowest hash.
        lowest = words[low:high + WINDOW - _ANCHOR] * np.uint64(0x9E3779B97F4A7C15)
        lowest = (lowest ^ (lowest >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        lowest = (lowest & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(lowest), dtype=np.uint64)
        width = 1
        while width < WINDOW - _ANCHOR + 1:
            step = min(width, WINDOW - _ANCHOR + 1 - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64) + low
        first = np.union1d(np.flatnonzero(np.diff(anchor, prepend=-1)) + low, starts[(starts >= low) & (starts < high)])
        last = np.minimum(np.append(first[1:], high), ends[np.searchsorted(ends, first, "right")] - WINDOW + 1)
        anchor = anchor[first - low]
        # Late windows hold what stands before the anchor, early ones what follows it.
        middle = anchor - _BEFORE
        for side, (begin, end, key) in enumerate([(first, np.minimum(last, middle), anchor - _BEFORE),
                                                  (np.maximum(first, middle), last, anchor)]):
            some = np.flatnonzero(begin < end)
            found.append((begin[some], (end - begin)[some], _hash(words, key[some], _KEY, side + 1)))
    return Runs(*map(np.concatenate, zip(*found))) if found else Runs(*np.zeros((2, 0), np.int64), np.zeros(0, np.uint64))


class Block(NamedTuple):
    ids: pa.Array
    ends: np.ndarray
    text: bytes

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, row: int = 0) -> Block:
        return cls(table["ids"][row].values, table["ends"][row].values.to_numpy(),
                   zstandard.decompress(table["text"][row].as_py()))

    def order(self, at: np.ndarray) -> np.ndarray:
        """The id of the document at each position; NULL comes last."""
        ids = self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        return ids[np.searchsorted(self.ends, at, "right")]


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
    packer = zstandard.ZstdCompressor(level=3)

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([np.cumsum([len(t) for t in texts])], pa.list_(pa.int64())),
             pa.array([packer.compress(b"".join(texts))], pa.binary())], ["block", "ids", "ends", "text"])

    for batch in batches:
        for doc, text in zip(batch["id"], batch["text"]):
            ids.append(doc.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= block_bytes:
                yield block()
                number, ids, texts, size = number + 1, [], [], 0
    if ids:
        yield block()


def _send_keys(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = Block.of(batch, row)
            keys = np.unique(find_runs(block.text, block.ends).key)
            part, begins = parts_by_hash(keys, bits)
            rest = ((keys << np.uint64(bits)) >> np.uint64(32)).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[begins], pa.int32()), pa.repeat(batch["block"][row], len(begins)),
                 pa.array([k.tobytes() for k in np.split(rest, begins[1:])][:len(begins)], pa.binary())], ["part", "block", "keys"])


def _judge_keys(part: pa.Table, popular_blocks: int) -> pa.Table:
    """Tells each block which of its keys other blocks have too."""
    sent = [np.frombuffer(k, "<u4") for k in part["keys"].to_pylist()]
    keys = np.concatenate(sent)
    order = np.argsort(keys, kind="stable")
    begins = np.flatnonzero(np.diff(keys[order].astype(np.int64), prepend=-1))
    blocks = np.diff(np.append(begins, len(keys)))
    state = np.empty(len(keys), np.uint8)
    state[order] = np.repeat(np.where(blocks > popular_blocks, _POPULAR, np.where(blocks > 1, _REPEATED, _ALONE)), blocks)
    states = np.split(state, np.cumsum([len(k) for k in sent])[:-1])
    return pa.table({"block": part["block"], "part": part["part"], "states": pa.array([s.tobytes() for s in states], pa.binary()),
                     "repeated": pa.array([int((s > 0).sum()) for s in states], pa.int64())})


class Pieces(NamedTuple):
    """The runs of a block that may repeat others, equal ones once.  ``start`` to ``last``
    have an entry for each different piece; ``piece`` and ``at`` one for each occurrence."""
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    first: np.ndarray  # smallest and greatest document with the piece
    last: np.ndarray
    piece: np.ndarray
    at: np.ndarray


def _pieces(block: Block, states: np.ndarray) -> Pieces:
    """The pieces of a block whose distinct run keys, ascending, have ``states``."""
    runs = find_runs(block.text, block.ends)
    _, key, copies = np.unique(runs.key, return_inverse=True, return_counts=True)
    state = np.maximum(states, copies > 1)[key]
    some, popular = np.flatnonzero(state == _REPEATED), np.flatnonzero(state == _POPULAR)
    words = _words(block.text)
    single = ranges(runs.start[popular], runs.windows[popular])
    start = np.concatenate([runs.start[some], single])
    windows = np.concatenate([runs.windows[some], np.ones(len(single), np.int64)])
    head = _hash(words, start, WINDOW)
    key = np.concatenate([runs.key[some], head[len(some):]])
    # First and last window overlap, so together they tell a run's whole text.
    tail = _hash(words, start + windows - 1, WINDOW) + windows.astype(np.uint64)
    order = np.lexsort((start, tail, head, key))
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[order][1:] != x[order][:-1] for x in (key, head, tail)], axis=0)
    begins, doc = np.flatnonzero(new), block.order(start[order])
    if not len(begins):
        return Pieces(*[np.zeros(0, np.int64)] * 7)
    return Pieces(start[order][begins], windows[order][begins], key[order][begins], np.minimum.reduceat(doc, begins),
                  np.maximum.reduceat(doc, begins), np.cumsum(new) - 1, start[order])


def _states(answers: pa.Table) -> np.ndarray:
    answers = answers.filter(answers["states"].is_valid()).sort_by("part")
    return np.frombuffer(b"".join(answers["states"].to_pylist()), np.uint8)


def _send_pieces(blocks: pa.Table, answers: pa.Table, bits: int) -> pa.Table:
    if not blocks.num_rows:
        return pa.table({"part": pa.array([], pa.int32()), "block": pa.array([], pa.int64()), "pieces": pa.array([], pa.binary())})
    block, packer = Block.of(blocks), zstandard.ZstdCompressor(level=3)
    found = _pieces(block, _states(answers))
    part, begins = parts_by_hash(found.key, bits)
    text, rows = np.frombuffer(block.text, np.uint8), []
    for low, high in zip(begins, np.append(begins, len(part))[1:]):
        start, windows, first, last = (x[low:high] for x in (found.start, found.windows, found.first, found.last))
        columns = np.stack([np.arange(low, high), first, last - first, windows]).astype("<i8")
        # Bytes of equal weight side by side, which compress well.
        rows.append(packer.compress(columns.view(np.uint8).reshape(-1, 8).T.tobytes() + text[ranges(start, windows + WINDOW - 1)].tobytes()))
    return pa.table({"part": pa.array(part[begins], pa.int32()), "block": pa.repeat(blocks["block"][0], len(rows)),
                     "pieces": pa.array([len(c).to_bytes(4, "little") + r for c, r in zip(np.split(part, begins[1:]), rows)], pa.binary())})


def _scan(prefixes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The maximal repeats of a suffix array: rows of first suffix, suffix after the last,
    and length.  ``prefixes`` are the lengths that neighbours have in common, ``before`` the
    bytes before the suffixes, where values from 256 on differ from any other.

    The stack holds the open intervals of the common-prefix tree, the longest on top.  An
    interval whose suffixes all follow the same byte is part of a longer repeat."""
    repeats, stack = [], []  # of [length, first suffix, byte before all of them or -1]
    before = before.tolist()
    for at, length in enumerate([*prefixes.tolist(), 0]):
        low, byte = at, before[at] if before[at] < 256 else -1
        while stack and stack[-1][0] > length:
            size, low, other = stack.pop()
            byte = byte if byte == other else -1
            if byte < 0:
                repeats.append((low, at + 1, size))
        if length >= WINDOW:
            if stack and stack[-1][0] == length:
                stack[-1][2] = byte if byte == stack[-1][2] else -1
            else:
                stack.append([length, low, byte])
        elif stack:
            raise AssertionError("an interval stayed open")
    return np.array(repeats, np.int64).reshape(-1, 3)


def maximal_repeats(text: np.ndarray, start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maximal repeats of a window or more within different texts, which stand at
    ``start`` in ``text`` and hold ``windows`` windows each: for every occurrence the number
    of its repeat, its place in ``text``, and its length.

    Only suffixes that can begin a maximal repeat are sorted: their first window occurs
    again, and not always after the same byte."""
    at = ranges(start, windows)
    end = np.repeat(start + windows + WINDOW - 1, windows)
    padded = text.tobytes() + bytes(8 * _SUFFIX_WORDS)
    words = _words(padded)
    hashes = _hash(words, at, WINDOW)
    order = np.argsort(hashes)
    begins = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    before = np.where(np.isin(at, start), 256, text[at - 1].astype(np.int64))
    copies = np.diff(np.append(begins, len(at)))
    lowest, highest = (f.reduceat(before[order], begins) if len(begins) else begins for f in (np.minimum, np.maximum))
    chosen = order[np.repeat((copies > 1) & ((lowest != highest) | (highest == 256)), copies)]
    if not len(chosen):
        return tuple(np.zeros((3, 0), np.int64))
    at, end, before = at[chosen], end[chosen], before[chosen]

    # Suffixes as big-endian words, filled with zeros after their ends.
    left = end - at
    suffixes = np.stack([words[at + 8 * n].byteswap() for n in range(_SUFFIX_WORDS)])
    for n, word in enumerate(suffixes):
        beyond = np.clip(8 * (n + 1) - left, 0, 8).astype(np.uint64)
        word[beyond == 8] = 0
        word[beyond < 8] &= ~np.uint64(0) << (beyond[beyond < 8] * np.uint64(8))
    order = np.lexsort((left, *suffixes[::-1]))
    at, left, before = at[order], left[order], before[order]
    differ = suffixes[:, order[1:]] ^ suffixes[:, order[:-1]]
    word = np.argmax(differ != 0, axis=0)
    value = differ[word, np.arange(len(word))]
    same = np.where(value == 0, 8 * _SUFFIX_WORDS, 8 * word + _leading_zero_bytes(value))
    prefixes = np.minimum(same, np.minimum(left[1:], left[:-1]))

    low, high, length = _scan(prefixes, before).T
    return np.repeat(np.arange(len(low)), high - low), at[ranges(low, high - low)], np.repeat(length, high - low)


def _leading_zero_bytes(values: np.ndarray) -> np.ndarray:
    return 8 - np.sum([values >= np.uint64(1 << 8 * n) for n in range(8)], axis=0)


def _match_pieces(part: pa.Table) -> pa.Table:
    """Finds which bytes of the pieces in one part earlier documents have, and answers
    each block with spans: piece, begin and end in it, and the first document."""
    unpacker, columns, texts = zstandard.ZstdDecompressor(), [], []
    for packed in part["pieces"].to_pylist():
        data, n = unpacker.decompress(packed[4:]), int.from_bytes(packed[:4], "little")
        columns.append(np.ascontiguousarray(np.frombuffer(data, np.uint8, 32 * n).reshape(8, -1).T).view("<i8").reshape(4, n))
        texts.append(data[32 * n:])
    sender = np.repeat(np.arange(len(columns)), [c.shape[1] for c in columns])
    number, first, last, windows = np.hstack(columns)
    last = first + last
    text = np.frombuffer(b"".join(texts), np.uint8)
    start = np.cumsum(windows + WINDOW - 1) - windows - WINDOW + 1

    # Equal pieces of different blocks count as one.
    words = _words(text.tobytes())
    head, tail = _hash(words, start, WINDOW), _hash(words, start + windows - 1, WINDOW) + windows.astype(np.uint64)
    order = np.lexsort((tail, head))
    new = np.append(True, (head[order][1:] != head[order][:-1]) | (tail[order][1:] != tail[order][:-1]))
    begins = np.flatnonzero(new)
    same = np.empty(len(order), np.int64)
    same[order] = np.cumsum(new) - 1
    earliest, latest = np.minimum.reduceat(first[order], begins), np.maximum.reduceat(last[order], begins)
    place = start[order][begins]
    by_place = np.argsort(place)

    repeat, at, length = maximal_repeats(text, place[by_place], windows[order][begins][by_place])
    owner = by_place[np.searchsorted(place[by_place], at, "right") - 1]
    document = earliest[owner]
    if len(repeat):
        document = np.minimum.reduceat(document, np.flatnonzero(np.diff(repeat, prepend=-1)))[repeat]
    # A piece also repeats itself, in all documents that have it.
    owner = np.concatenate([owner, np.arange(len(begins))])
    begin = np.concatenate([at - place[owner[:len(at)]], np.zeros(len(begins), np.int64)])
    length = np.concatenate([length, windows[order][begins] + WINDOW - 1])
    document = np.concatenate([document, earliest])
    useful = np.flatnonzero(document < latest[owner])
    useful = useful[np.argsort(owner[useful], kind="stable")]
    owner, begin, length, document = owner[useful], begin[useful], length[useful], document[useful]

    low, high = np.searchsorted(owner, same), np.searchsorted(owner, same, "right")
    span, piece = ranges(low, high - low), np.repeat(np.arange(len(same)), high - low)
    kept = document[span] < last[piece]
    span, piece = span[kept], piece[kept]
    answer = np.stack([number[piece], begin[span], begin[span] + length[span], document[span]]).astype("<i8")
    cuts = np.searchsorted(sender[piece], np.arange(1, len(columns)))
    packer = zstandard.ZstdCompressor(level=1)
    return pa.table({"block": part["block"], "spans": pa.array([packer.compress(a.tobytes()) for a in np.split(answer, cuts, axis=1)], pa.binary())})


def _drop_repeats(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of a block without the bytes that earlier ones have."""
    if not blocks.num_rows:
        return _RESULT.empty_table()
    block = Block.of(blocks)
    pieces = _pieces(block, _states(answers))
    unpacked = [np.frombuffer(zstandard.decompress(s), "<i8").reshape(4, -1) for s in answers["spans"].drop_null().to_pylist()]
    number, begin, end, document = np.hstack([np.zeros((4, 0), np.int64), *unpacked])
    low, high = np.searchsorted(pieces.piece, number), np.searchsorted(pieces.piece, number, "right")
    at, span = pieces.at[ranges(low, high - low)], np.repeat(np.arange(len(number)), high - low)
    later = block.order(at) > document[span]
    at, span = at[later], span[later]
    covered = np.bincount(at + begin[span], minlength=len(block.text) + 1) - np.bincount(at + end[span], minlength=len(block.text) + 1)
    removed = np.cumsum(covered)[:-1] > 0

    starts = np.concatenate([[0], block.ends[:-1]]).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(removed)])
    opens = removed & ~np.concatenate([[False], removed[:-1]])[:len(removed)]
    opens[starts[starts < len(removed)]] = removed[starts[starts < len(removed)]]
    spans = np.concatenate([[0], np.cumsum(opens)])
    kept = np.frombuffer(block.text, np.uint8)[~removed].tobytes()
    n_removed = total[block.ends] - total[starts]
    offsets = np.concatenate([[0], np.cumsum(block.ends - starts - n_removed)])
    return pa.Table.from_arrays([block.ids, pa.array(block.ends - starts), pa.array(n_removed), pa.array(spans[block.ends] - spans[starts]),
                                 pa.array([kept[a:b] for a, b in zip(offsets, offsets[1:])], pa.binary())], schema=_RESULT)


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def drop_repeated_passages(docs: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES, part_keys: int = PART_KEYS,
                           popular_blocks: int = POPULAR_BLOCKS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without every byte that lies in a passage of 50
    bytes which also begins in a document with a smaller id.

    Texts are compared as UTF-8 and as given: what is removed elsewhere still counts.  NULL
    texts are empty.  A NULL id comes after all others; documents with equal ids don't
    remove each other's passages.  Other columns are left out, and an empty table gives no
    rows.

    Returns ``doc_id``, ``n_bytes`` before, ``n_removed``, ``n_spans`` removed, and
    ``kept``, the bytes left, which may cut a character in two.  Blocks and the answers
    about their keys are written below ``folder``."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts.mapInArrow(lambda batches: _blocks(batches, block_bytes), "block long, ids array<long>, ends array<long>, text binary").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    def bits(keys: int) -> int:
        return max(5, (keys // part_keys).bit_length())

    size = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    key_bits = bits(size // 10)
    (blocks.mapInArrow(lambda batches: _send_keys(batches, key_bits), "part int, block long, keys binary")
     .groupBy("part").applyInArrow(lambda part: _judge_keys(part, popular_blocks), "block long, part int, states binary, repeated long")
     .write.parquet(f"{folder}/keys"))
    states = spark.read.parquet(f"{folder}/keys")
    piece_bits = bits(2 * (states.agg(F.sum("repeated")).first()[0] or 0))
    states = states.select("block", "part", "states")
    spans = (blocks.groupBy("block").cogroup(states.groupBy("block"))
             .applyInArrow(lambda block, answers: _send_pieces(block, answers, piece_bits), "part int, block long, pieces binary")
             .groupBy("part").applyInArrow(_match_pieces, "block long, spans binary"))
    answers = states.unionByName(spans, allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _drop_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
