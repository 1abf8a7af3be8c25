"""Byte-level BPE vocabularies and the points where a text can be cut before encoding."""

from __future__ import annotations

import json
from functools import lru_cache
from typing import NamedTuple

class Unsafe(Exception):
    """A text holds a space at which it can't be cut."""


class Vocabulary(NamedTuple):
    ids: dict[bytes, int]
    ranks: dict[tuple[bytes, bytes], int]
    special: tuple[str, ...]


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, reversed:
    printable bytes stand for themselves, the others for characters from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def read_vocabulary(tokenizer_json: str) -> Vocabulary:
    letters = byte_letters()
    model = json.loads(tokenizer_json)
    to_bytes = lru_cache(None)(lambda word: bytes(letters[c] for c in word))
    special = [t["content"] for t in model["added_tokens"]]
    ids = {to_bytes(w): i for w, i in model["model"]["vocab"].items() if w not in special}
    merges = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
    ranks = {(to_bytes(a), to_bytes(b)): n for n, (a, b) in enumerate(merges)}
    return Vocabulary(ids, ranks, tuple(special))


class Remembered(dict):
    """Values made on first use by ``make``, keeping those used lately: at most ``most``."""

    def __init__(self, most: int):
        self.most, self.older = most, {}

    def make(self, key):
        raise NotImplementedError

    def __missing__(self, key):
        value = self.older.pop(key, None)
        return self.keep(key, self.make(key) if value is None else value)

    def keep(self, key, value):
        if len(self) >= self.most // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def cut(text: str) -> tuple[str, list[str]]:
    """``text`` cut before its spaces: the first part, then the parts that each follow a
    space.  No piece crosses a cut if the space stands before a word; a part that is empty
    or begins with white space shows a cut that isn't safe, which callers treat with
    ``Unsafe``."""
    first, *rest = text.split(" ")
    return first, rest


def begins_with_space(part: str) -> bool:
    return not part or part[0].isspace()
