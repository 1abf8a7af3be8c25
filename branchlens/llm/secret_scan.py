"""Finding secrets in text: known token shapes, and literals assigned to sensitive names.

Besides three fixed patterns, the scanner reads source and configuration syntax as
name-literal pairs (``name = "literal"``, ``name: literal``, ``name: str = "literal"``,
``export NAME=literal``, ``f(name="literal")``, ``settings["name"] = "literal"``,
``<name>literal</name>``), follows names that stand for other literals, wherever those are
defined, and scores every literal by the name it ends up under.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.frames import without

# The fixed patterns, in the order that breaks ties, and the shortest match kept.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

# Parts of names whose values are secret, and how strongly each speaks for it.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.9, "apikey": 1.0, "privatekey": 1.0, "accesskey": 1.0, "signingkey": 1.0,
    "encryptionkey": 1.0, "authorization": 0.8, "auth": 0.6, "bearer": 0.8, "cookie": 0.6, "pin": 0.5, "key": 0.5,
    "salt": 0.5, "dsn": 0.6,
}
# Values that documentation and templates put where a secret would stand.
PLACEHOLDERS = frozenset(["changeme", "example", "password", "secret", "token", "none", "null", "true", "false",
                          "undefined", "redacted", "placeholder", "string", "todo"])
THRESHOLD = 1.2

_NAME = r"[A-Za-z_][A-Za-z0-9_.\-]*+"
_TYPE = r"(?:&(?:'\w++[ \t]++)?)?[A-Za-z_][\w.]*+(?:\[[^\]\n=]*+\]++)?"
# A name to the left of an assignment sign, perhaps quoted, in a subscript or with its type.
TARGET = re.compile(
    rf"""(?<![A-Za-z0-9_.\-])(?:--)?["'`]?(?P<name>{_NAME})["'`]?\]?[ \t]*+"""
    rf"""(?::[ \t]*+{_TYPE}(?:[ \t]*+\|[ \t]*+{_TYPE})*+(?:[ \t]++=(?!=)|=(?=["'`]))|:=|=>|=(?!=)|:(?![:/]))[ \t]*+""")
ELEMENT = re.compile(rf"<(?P<name>{_NAME})(?:\s[^<>]*+)?>\s*+(?P<value>[^<>]++)</(?P=name)\s*+>")
# A literal in quotes; the last group is what stands between them.
QUOTED = re.compile(
    r"""[fFrRbBuU]{0,2}(?:\"{3}((?:[^"\\]++|\\[\s\S]|"(?!""))*+)\"{3}|'{3}((?:[^'\\]++|\\[\s\S]|'(?!''))*+)'{3}"""
    r"""|"([^"\\\n]*+(?:\\.[^"\\\n]*+)*+)"|'([^'\\\n]*+(?:\\.[^'\\\n]*+)*+)'|`([^`\\]*+(?:\\[\s\S][^`\\]*+)*+)`)""")
BARE = re.compile(r"""(?:[A-Za-z0-9/_.=${}@!%-]++|\+(?!["'`]))++(?!\()""")
# An operand after a plus sign.  One that is itself an assignment is left to be read as a target.
ADDED = re.compile(r"""[A-Za-z0-9/_.${}@!%-]++={0,2}+(?![A-Za-z0-9+/_.=${}@!%"'(-])""")
OPENING = re.compile(r"""(?:[(\[]|\{(?=\s*+["'`]))\s*+""")
GAP, GAP_IN_BRACKETS = re.compile(r"(?:[ \t]|\\\n)*+"), re.compile(r"\s*+")
_REFERENCE = re.compile(r"\$?\{?([A-Za-z_][A-Za-z0-9_.\-]*)\}?")
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns that are long enough."""
    found = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def name_score(name: str) -> float:
    """How sensitive a name is, from 0 to 1, by its parts: DB_PASSWORD, apiKey, auth.token."""
    parts = [w.lower() for w in _WORDS.findall(name)]
    joined = parts + [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE.get(w, 0.0) for w in joined), default=0.0)


def literal_score(value: str | Counter) -> float:
    """How much a literal looks like a secret: long, and of evenly used characters."""
    if isinstance(value, str) and (len(value) < 6 or value.lower() in PLACEHOLDERS):
        return 0.0
    counts = Counter(value)
    if len(counts) < 4:
        return 0.0
    length = counts.total()
    entropy = -sum(n / length * math.log2(n / length) for n in counts.values())
    return min(1.0, entropy / 4) * (0.6 if all(map(str.isalpha, counts)) else 1.0)


def summed(first: str | Counter, second: str | Counter) -> str | Counter:
    """The sum of two values.  Of a long one only its characters' counts are kept: they are
    enough to score it, and stay small however often sums are summed."""
    if isinstance(first, str) and isinstance(second, str) and len(first) + len(second) <= 256:
        return first + second
    counts = Counter(first) + Counter(second)
    # Longer than any text: only the proportions matter.
    return Counter({c: n + 1 >> 1 for c, n in counts.items()}) if counts.total() >> 60 else counts


class Operand(NamedTuple):
    start: int
    end: int
    quoted: bool
    in_brackets: bool


class Assignment:
    """A name and the operands whose sum it is assigned."""

    def __init__(self, start: int, name: str, operands: list[Operand]):
        self.start, self.name, self.operands = start, name, operands
        self.terms: list[Operand | Assignment] = []
        self.value: str | Counter | None = None
        self.begun = self.reported = False


def assigned_sums(text: str, at: int, end: int) -> Iterator[list[Operand]]:
    """The sums of operands that begin at ``at``: one, or several listed in brackets."""
    brackets = 0
    while opening := OPENING.match(text, at, end):
        at, brackets = opening.end(), brackets + 1
    gap = GAP_IN_BRACKETS if brackets else GAP
    summed_up: list[Operand] = []
    added = False
    while True:
        if literal := QUOTED.match(text, at, end):
            summed_up.append(Operand(*literal.span(literal.lastindex), True, brackets > 0))
        elif summed_up and not added:
            literal = None
        elif literal := (ADDED if added or brackets else BARE).match(text, at, end):
            summed_up.append(Operand(*literal.span(), False, brackets > 0))
        if literal:
            at = gap.match(text, literal.end(), end).end()
            added = text.startswith("+", at, end)
            if added:
                at = GAP_IN_BRACKETS.match(text, at + 1, end).end()
            # Further literals may also follow without a sign.
            continue
        # What stands before a colon is a name in its turn.
        if summed_up and not (brackets and text.startswith((":", "=>"), at, end)):
            yield summed_up
        if not (summed_up and brackets and text.startswith(",", at, end)):
            return
        at, summed_up, added = gap.match(text, at + 1, end).end(), [], False


def assignments(text: str) -> list[Assignment]:
    """All assignments in a text in their order, those inside quoted literals included."""
    found = []
    for m in ELEMENT.finditer(text) if "</" in text else ():
        start, end = m.span("value")
        found.append(Assignment(m.start(), m["name"], [Operand(start, start + len(m["value"].rstrip()), True, False)]))
    regions = [(0, len(text))]
    while regions:
        at, end = regions.pop()
        while target := TARGET.search(text, at, end):
            at = target.end()
            for operands in assigned_sums(text, at, end):
                found.append(Assignment(target.start(), target["name"], operands))
                regions += [(o.start, o.end) for o in operands if o.quoted and o.end - o.start > 2]
                at = operands[-1].end + operands[-1].quoted
    return sorted(found, key=lambda a: a.start)


def resolve(found: list[Assignment], text: str) -> None:
    """Tells literals from names.  A name stands for what it was last assigned before, or
    else for what it is first assigned later."""
    first: dict[str, Assignment] = {}
    for one in found:
        first.setdefault(one.name, one)
    latest: dict[str, Assignment] = {}
    for one in found:
        for operand in one.operands:
            reference = None if operand.quoted else _REFERENCE.fullmatch(text, operand.start, operand.end)
            meant = reference and (latest.get(reference[1]) or first.get(reference[1]))
            if meant:
                one.terms.append(meant)
            # In brackets, and after a dollar sign, a word without quotes is a name.
            elif operand.quoted or not (operand.in_brackets or text[operand.start] in "${"):
                one.terms.append(operand)
        latest[one.name] = one


def evaluate(one: Assignment, text: str) -> str | Counter:
    """The value of a name; a name that leads back to itself adds nothing there."""
    waiting = [one]
    while waiting:
        top = waiting[-1]
        open_terms = [] if top.begun else [t for t in top.terms if isinstance(t, Assignment) and not t.begun]
        top.begun = True
        if open_terms:
            waiting += open_terms
            continue
        waiting.pop()
        if top.value is None:
            value = ""
            for term in top.terms:
                value = summed(value, (term.value or "") if isinstance(term, Assignment) else text[term.start:term.end])
            top.value = value
    return one.value


def literal_spans(text: str) -> list[Span]:
    """Literals whose value reaches a sensitive name, directly or through other names."""
    # Assignments need one of these signs: skipping other texts changes nothing.
    if "=" not in text and ":" not in text and "</" not in text:
        return []
    found = assignments(text)
    resolve(found, text)
    spans: set[Span] = set()
    for one in found:
        sensitive = name_score(one.name)
        secret = literal_score(evaluate(one, text)) if sensitive else 0
        if not secret or sensitive + secret < THRESHOLD:
            continue
        waiting = [one]
        while waiting:
            top = waiting.pop()
            if top.reported:
                continue
            top.reported = True
            for term in top.terms:
                if isinstance(term, Assignment):
                    waiting.append(term)
                elif term.end > term.start:
                    spans.add(Span(term.start, 3, term.end))
    return sorted(spans)


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) over the whole text in
    code points, end exclusive, ordered by start, then kind.

    NULL and empty texts have none; repeated rows are scanned each; a column called
    secrets is replaced."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[s.kind], "start": s.start, "end": s.end}
                           for s in sorted({*pattern_spans(t), *literal_spans(t)})] if t else [] for t in texts], dtype=object)

    return without(docs, "secrets").withColumn("secrets", spans(F.col(f"`{text_col}`")))
