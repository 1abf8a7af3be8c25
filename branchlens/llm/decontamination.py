"""Finding benchmark questions in documents, also when their numbers, names or units changed.

Texts become templates: numbers, names and units are replaced by typed placeholders.
Windows of a document's template are joined with those of the benchmark by hash.  What
stood in the placeholders is then compared: a question asked anew with other values
replaces each old value by one new value throughout, while text that merely has the same
shape does not.

Names are told by their capital, so texts are also read with numbers as their only
placeholders: copies in other letter case match that way.  As the first word of a sentence
has a capital anyway, texts are read both with and without names there.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from branchlens.llm.frames import without

WINDOW = 8  # template words
COVERED = 0.6  # share of an item's windows that a document has to hold
FIXED = 3  # words besides placeholders that tell a window where most words may be placeholders
_FILTER_BITS = 24
MOST_WORDS = 1_000_000  # that a task remembers
NUMBER, NAME, UNIT = 1, 2, 3  # codes of the placeholders
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Words for numbers and units in English, French, German and Spanish.  Words for one are left
# out, as most are articles; so are number words that mean something else in another language.
NUMBER_WORDS = """
    two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen
    twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    deux trois quatre cinq sept huit neuf dix onze douze treize quatorze quinze seize vingt vingts trente quarante cinquante
    soixante mille
    zwei drei vier fünf sechs sieben acht neun zehn zwölf dreizehn vierzehn fünfzehn sechzehn siebzehn achtzehn neunzehn
    zwanzig dreißig vierzig fünfzig sechzig siebzig achtzig neunzig hundert tausend
    dos tres cuatro cinco seis siete ocho nueve diez doce trece catorce quince dieciséis diecisiete dieciocho diecinueve
    veinte veintiuno veintidós veintitrés veinticuatro veinticinco veintiséis veintisiete veintiocho veintinueve treinta
    cuarenta cincuenta sesenta setenta ochenta noventa cien ciento mil
""".split()
UNIT_WORDS = """
    mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons pound pounds ounce ounces
    ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks
    month months year years cent cents dollar dollars euro euros kmh mph percent degree degrees watt watts volt volts
    mètre mètres kilomètre kilomètres centimètre centimètres gramme grammes kilo kilos kilogramme kilogrammes tonne tonnes
    seconde secondes heure heures jour jours semaine semaines mois an ans année années centime centimes degré degrés
    meter metern kilometer kilometern zentimeter zentimetern litern gramm kilogramm tonnen pfund sekunde sekunden minuten
    meile meilen stunde stunden tag tage tagen woche wochen monat monate monaten jahr jahre jahren grad prozent
    milla millas metro metros kilómetro kilómetros centímetro centímetros litro litros gramo gramos kilogramo kilogramos tonelada toneladas
    segundo segundos minuto minutos hora horas día días semana semanas mes meses año años céntimo céntimos grado grados
""".split()
# What joins number words to others: twenty-one, vingt-et-un, einundzwanzig.
_JOINTS = ("one", "un", "ein", "et", "und", "-")


@lru_cache(100_000)
def _is_edge(character: str) -> bool:
    """Whether it is punctuation, a symbol, white space or a control character."""
    return unicodedata.category(character)[0] in "PSZC"


def core(token: str) -> str:
    """The token without punctuation and symbols around it."""
    start, end = 0, len(token)
    while start < end and _is_edge(token[start]):
        start += 1
    while start < end and _is_edge(token[end - 1]):
        end -= 1
    return token[start:end]


def bare(token: str) -> str:
    """The word in one letter case.  Capitals first: STRASSE is how straße is written in them."""
    return core(token).upper().casefold()


UNITS = frozenset(map(bare, UNIT_WORDS))
_NUMBER = re.compile("(?:" + "|".join(sorted([*map(bare, NUMBER_WORDS), *_JOINTS], key=len, reverse=True)) + ")++")


def is_number(word: str) -> bool:
    """Whether a bare word is a number, in digits or spelled out."""
    return word[:1].isdigit() or bool(_NUMBER.fullmatch(word)) and word not in _JOINTS


class Words(dict):
    """Numbers the words of texts as they are first seen, with what a template needs."""

    def __init__(self):
        self.tokens: list[str] = []
        self.columns = {"own": np.zeros(1 << 16, np.uint64), "plain": np.zeros(1 << 16, np.uint64), "inner": np.zeros(1 << 16, np.uint64),
                        "counts": np.zeros(1 << 16, bool), "measures": np.zeros(1 << 16, bool),
                        "ends": np.zeros(1 << 16, bool)}

    def __missing__(self, token: str) -> int:
        number = self[token] = len(self)
        if number == len(self.columns["plain"]):
            self.columns = {k: np.concatenate([c, np.zeros_like(c)]) for k, c in self.columns.items()}
        self.tokens.append(token)
        word = bare(token)
        c = self.columns
        c["counts"][number] = counts = is_number(word)
        c["measures"][number] = word in UNITS
        # A blank has no code; a word's own code is never one of the three below.
        c["own"][number] = own = xxh64_intdigest(word.encode()) | 8 if word else 0
        c["plain"][number] = code = NUMBER if counts else own
        named = core(token)
        c["inner"][number] = NAME if named[:1].isupper() and not named.isupper() and not counts else code
        c["ends"][number] = not word or token[-1] in ".!?:|\n"
        return number


def template(text: str, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A code for every word of a text, where numbers, names and units have one code each,
    and the words' own numbers.  A unit is a unit's word after a number; a name is a
    capitalised word that doesn't begin a sentence, or in the second row of codes any."""
    tokens = text.replace("\n", "\n ").split(" ")
    seen = np.fromiter(map(words.__getitem__, tokens), np.int64, len(tokens))
    c = words.columns
    begins, after = np.append(True, c["ends"][seen[:-1]]), np.append(False, c["counts"][seen[:-1]])
    codes = np.stack([np.where(begins, c["plain"][seen], c["inner"][seen]), c["inner"][seen]])
    codes[:, after & c["measures"][seen]] = UNIT
    there = np.flatnonzero(codes[0])
    return codes[:, there], seen[there]


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` codes in each row."""
    places = codes.shape[-1] - size + 1
    hashed = np.zeros((*codes.shape[:-1], places), np.uint64)
    for n in range(size):
        hashed = (hashed ^ codes[..., n:places + n]) * _BASE
        hashed ^= hashed >> np.uint64(29)
    return hashed * _BASE


_SCHEMA = "id long, place int, size int, window long, starts boolean, slots array<string>"


def _located(bitmap: Broadcast | None = None, short: tuple[int, ...] = ()):
    """A function from texts to rows of their windows: the text's id, the window's place,
    size and hash, whether a name that ``starts`` a sentence is a placeholder, and what stood
    in the placeholders.  A window has one row for each reading that differs.

    Without a bitmap, a text of fewer than ``WINDOW`` words is one window.  With one, only
    windows whose hashes it may hold are returned, also those of the ``short`` sizes."""
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Words()
        for batch in batches:
            rows = []
            if len(known) > MOST_WORDS:
                known = Words()
            for number, text in zip(batch["id"], batch["text"]):
                codes, seen = template(text, known)
                readings = np.vstack([known.columns["own"][seen], known.columns["plain"][seen], codes])
                for size in (WINDOW, *short) if bitmap is not None else (min(WINDOW, len(seen)),):
                    if not 0 < size <= len(seen):
                        continue
                    # Long windows needn't be read with their own numbers: their slots tell.
                    read = readings[size == WINDOW:]
                    found = windows(read, size)
                    kept = np.ones(found.shape, bool) if bitmap is None else bitmap.value[found >> np.uint64(64 - _FILTER_BITS)]
                    kept[1:] &= found[1:] != found[:-1]
                    for r, a in zip(*(n.tolist() for n in np.nonzero(kept))):
                        slots = seen[a:a + size][read[r, a:a + size] <= UNIT]
                        starts = r == len(read) - 1
                        # A few placeholders alone would match anything.
                        if bitmap is not None and (starts or size < min(WINDOW, len(seen))) and len(slots) > max(0, size - FIXED):
                            continue
                        rows.append((number, a, size, found[r, a].view(np.int64), starts, [bare(known.tokens[n]) for n in slots]))
            yield pd.DataFrame(rows, columns=["id", "place", "size", "window", "starts", "slots"])

    return locate


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id``, ``covered`` (the share
    of the item's windows found) and ``changed`` (whether numbers, names or units differ).

    A bitmap of fixed size, marking the hashes of all benchmark windows, is sent to every
    task; windows of documents that it can't hold stay where they are, and the others are
    joined exactly.  A window counts if its placeholders are filled as in the item, or if
    each value of the item is replaced by one value only, over the whole document or over
    one of several copies of the item in it; the best copy decides.

    Items shorter than a window are found word for word inside any document, and with other
    values if ``FIXED`` of their words are no placeholders or the document holds nothing else.

    NULL and wordless texts, and rows without an id, neither leak nor are leaked; repeated
    documents are returned once for each id; if an item's id stands for several texts, the one
    found best counts; empty tables give an empty result; other
    columns are left out."""
    spark = docs.sparkSession

    def texts(df: DataFrame, key: str, text: str) -> DataFrame:
        return df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).dropna()

    # An id may stand for several texts: each is an item of its own until the end.
    versions = texts(benchmark, item_id_col, item_text_col).select(
        F.xxhash64("id", "text").alias("id"), F.col("id").alias("item_id"), "text").distinct()
    items = versions.select("id", "text").mapInPandas(_located(), _SCHEMA).join(versions.drop("text"), "id").checkpoint()
    bitmap = np.zeros(1 << _FILTER_BITS, bool)
    # A number for each set place of the bitmap and size, whatever the benchmark's size.
    at = F.shiftrightunsigned("window", 64 - _FILTER_BITS).cast("int").alias("at")
    marked = items.select("size", at).distinct().toPandas()
    bitmap[marked["at"].to_numpy(np.int64)] = True
    short = tuple(sorted({*marked["size"].tolist()} - {WINDOW}))
    found = texts(docs, id_col, text_col).mapInPandas(_located(spark.sparkContext.broadcast(bitmap), short), _SCHEMA).drop("starts")

    windows_of_item = F.max("place").over(Window.partitionBy("id")) + 1
    item = items.select("item_id", F.col("id").alias("version"), F.col("place").alias("item_place"), "window", "starts", F.col("slots").alias("old"),
                        windows_of_item.alias("windows"))
    # Copies are told apart by where they begin: exactly, and, as words may have been put in or
    # left out, by stretches no longer than the item, laid twice so that no copy is always cut.
    start = F.col("place") - F.col("item_place")
    stretch = start / F.col("windows")
    copies = F.array(*[F.struct(F.lit(n).alias("by"), F.floor(at).cast("int").alias("at"))
                       for n, at in enumerate([F.lit(0), start, stretch, stretch + 0.5])])
    # One row for each window of an item that a copy holds: with its own values, if anywhere.
    hit = F.struct((F.col("slots") != F.col("old")).cast("int").alias("changed"), "starts", "old", F.col("slots").alias("new"))
    met = (found.join(item, "window").withColumn("copy", F.explode(copies))
           .groupBy(F.col("id").alias("doc_id"), "item_id", "version", "windows", "copy", "item_place")
           .agg(F.min(hit).alias("any"), F.min(F.when(~F.col("starts"), hit)).alias("inner")))
    # Both readings are judged: sentences may begin with other words that aren't names.
    readings = ("any", "inner")
    summary = met.groupBy("doc_id", "item_id", "version", "windows", "copy").agg(*[c for r in readings for c in (
        F.count(r).alias(f"{r}_all"), F.coalesce(F.sum(1 - F.col(f"{r}.changed")), F.lit(0)).alias(f"{r}_same"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(f"{r}.old", f"{r}.new")))).alias(f"{r}_pairs"))])

    def judged(reading: str) -> Column:
        everything, same, pairs = (F.col(f"{reading}_{c}") for c in ("all", "same", "pairs"))
        consistent = F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["old"])))
        counted = F.when(consistent, everything).otherwise(same)
        return F.struct((counted / F.col("windows")).alias("covered"), (same == everything).alias("unchanged"))

    best = F.max(F.greatest(*map(judged, readings)))
    return (summary.groupBy("doc_id", "item_id").agg(best.alias("best")).where(F.col("best.covered") >= COVERED)
            .select("doc_id", "item_id", "best.covered", (~F.col("best.unchanged")).alias("changed")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = find_leaks(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias("leaked_id")).distinct()
    rows = without(docs, "leaked_id")
    return rows.join(leaks, rows[f"`{id_col}`"] == leaks["leaked_id"], "left_anti")
