"""Counting the tokens of texts with a finite-state transducer compiled from a BPE
vocabulary.

BPE encodes every prefix of a piece in a way that depends on a bounded past only: the
last token of a prefix is the one vocabulary entry that ends there and that merging
would leave beside the token before it.  The transducer's state is therefore the part of
the input that can still grow into a longer token, with the last token and the number of
tokens at each point where such a token could begin.  A transition reads one byte and
carries the change in the number of tokens.  States are made when first reached.

A long text is cut into chunks anywhere, also inside words.  What a chunk does to every
state that it may start in is its state map.  A space between two words leads all states to
the start state, so a map needs to keep only the text before the first such space, the
tokens from there to the last one, and the text after it.  Maps are composed pairwise, in a
scan over ever longer stretches, and the map of the whole text is applied to the start state.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.byte_bpe import Remembered, Unsafe, Vocabulary, begins_with_space, cut, read_vocabulary
from branchlens.llm.frames import without

# What a worker remembers at most; beyond it, tables are dropped and made anew.
MAX_STATES = 500_000
MAX_CHUNKS = 1_000_000
CHUNK = 65_536  # characters whose state map is made at once


class Transducer:
    """Counts the BPE tokens of one piece, byte by byte."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.growing = {t[:n] for t in vocabulary.ids for n in range(1, len(t))}
        self.beside: dict[tuple[bytes, bytes], bool] = {}
        self.clear()

    def clear(self) -> None:
        # A state is a tuple of (bytes since a token boundary, token before it, tokens up
        # to it less the tokens now); its number indexes the transition tables.
        start = ((b"", b"", 0),)
        self.entries: dict[tuple, tuple] = {}  # equal parts of states are kept once
        self.numbers = {start: 0}
        self.states = [start]
        self.next: list[dict[int, tuple[int, int]]] = [{}]

    def merged(self, piece: bytes) -> list[bytes]:
        """BPE as defined: join the pair of lowest rank until none is left."""
        parts = [piece[n:n + 1] for n in range(len(piece))]
        ranks = self.vocabulary.ranks
        while len(parts) > 1:
            rank, at = min((ranks.get(pair, len(ranks)), n) for n, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the encoding of both together is these two tokens (or, without a left
        one, whether the right one is a token that BPE reaches)."""
        known = self.beside.get((left, right))
        if known is None:
            if len(self.beside) > MAX_CHUNKS:
                self.beside.clear()
            known = self.beside[left, right] = self.merged(left + right) == [t for t in (left, right) if t]
        return known

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """Makes the transition from ``state`` on ``byte``: (next state, tokens emitted)."""
        read = bytes((byte,))
        last, emitted = next((since + read, tokens + 1) for since, before, tokens in self.states[state]
                             if since + read in self.vocabulary.ids and self.stay_apart(before, since + read))
        following = tuple(self.entries.setdefault(e, e) for e in [
            *((since + read, before, tokens - emitted) for since, before, tokens in self.states[state]
              if since + read in self.growing), (b"", last, 0)])
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
            self.next.append({})
        step = self.next[state][byte] = (number, emitted)
        return step

    def count(self, piece: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self.clear()
        state = total = 0
        for byte in piece:
            step = self.next[state].get(byte) or self.compile(state, byte)
            state = step[0]
            total += step[1]
        return total


class StateMap(NamedTuple):
    """What a chunk does from any state: it reads ``head``.  If it has a ``tail``, all states
    are then the start state, ``tokens`` follow, and the tail is read from the start state."""

    head: str
    tokens: int = 0
    tail: str | None = None


# A space between two words, where every state leads to the start state.
_RESET = re.compile(r"(?<=\S) (?=\S)")


class ChunkCounts(Remembered):
    """Tokens of words, keyed by what follows their space, and of texts made of them."""

    def __init__(self, transducer: Transducer):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__(MAX_CHUNKS)
        self.transducer = transducer
        self.split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def pieces(self, text: str) -> int:
        return sum(self.transducer.count(text[start:end].encode()) for _, (start, end) in self.split(text))

    def make(self, part: str) -> int:
        if begins_with_space(part):
            raise Unsafe
        return self.pieces(" " + part)

    def state_map(self, chunk: str) -> StateMap:
        first = _RESET.search(chunk)
        if not first:
            return StateMap(chunk)
        last = len(chunk)
        while not _RESET.match(chunk, last := chunk.rindex(" ", 0, last)):
            pass
        return StateMap(chunk[:first.start()], self.whole(chunk[first.start():last]), chunk[last:])

    def compose(self, one: StateMap, other: StateMap) -> StateMap:
        """The map of two chunks, one after the other."""
        if one.tail is None:
            return other._replace(head=one.head + other.head)
        if other.tail is None:
            return one._replace(tail=one.tail + other.head)
        return StateMap(one.head, one.tokens + self.whole(one.tail + other.head) + other.tokens, other.tail)

    def text(self, text: str) -> int:
        """Tokens of a text of any length."""
        # A special string with a space in it could be cut apart there.
        if len(text) <= CHUNK or any(" " in special for special in self.transducer.vocabulary.special):
            return self.whole(text)
        maps = [self.state_map(text[at:at + CHUNK]) for at in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*pair) if len(pair) == 2 else pair[0] for pair in (maps[n:n + 2] for n in range(0, len(maps), 2))]
        return self.whole(maps[0].head) + maps[0].tokens + self.whole(maps[0].tail or "")

    def whole(self, text: str) -> int:
        """Tokens of a text read at once; each special string in it is one token."""
        for special in self.transducer.vocabulary.special:
            if special in text:
                return text.count(special) + sum(map(self.whole, text.split(special)))
        first, rest = cut(text)
        try:
            return self.pieces(first) + sum(map(self.__getitem__, rest))
        except Unsafe:
            return self.pieces(text)


_workers: dict[int, ChunkCounts] = {}


def _counter(key: int, tokenizer_json: str) -> ChunkCounts:
    """This worker's counter, kept from task to task."""
    if key not in _workers:
        _workers.clear()
        _workers[key] = ChunkCounts(Transducer(read_vocabulary(tokenizer_json)))
    return _workers[key]


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` and ``n_tokens`` of each text.

    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON, read once by the driver.
    NULL counts as the empty text, which has no tokens; repeated rows are counted each;
    columns called n_bytes or n_tokens are replaced."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    vocabulary = docs.sparkSession.sparkContext.broadcast(content)
    key = hash(content)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter = _counter(key, vocabulary.value)
        return pd.Series([counter.text(t) if t else 0 for t in texts], dtype="int64")

    text = F.col(f"`{text_col}`")
    return without(docs, "n_bytes", "n_tokens").select(
        "*", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
