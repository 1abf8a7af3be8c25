"""Collocations compared with a plain count of all phrases."""

import random
import re
from collections import Counter

from branchlens.llm.collocations import find_collocations
from branchlens.session import job_dir


def plain_collocations(rows, min_count, longest, best):
    count, words = {k: Counter() for k in range(1, longest + 1)}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for k in count:
                count[k].update((lang, tuple(found[i:i + k])) for i in range(len(found) - k + 1))
    candidates = {key: a for k in range(2, longest + 1) for key, a in count[k].items() if a >= min_count}
    scored = []
    for (lang, phrase), a in candidates.items():
        inside = any(100 * b >= 80 * a and other == lang and len(longer) > len(phrase)
                     and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))
                     for (other, longer), b in candidates.items())
        if not inside:
            cuts = [(2_000_000 * a // (count[k][lang, phrase[:k]] + count[len(phrase) - k][lang, phrase[k:]]), k,
                     count[k][lang, phrase[:k]], count[len(phrase) - k][lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min(cuts)
            scored.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    rows = []
    for lang in words:
        for rank, (_, score, a, phrase, left, right) in enumerate(sorted(s for s in scored if s[0] == lang)[:best], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(rows)


def test_equals_a_plain_count(spark):
    draw = random.Random(5)
    vocabulary = ["New", "york", "é", "the", "of", "ß", "rate", "ÉTÉ", "a\0b"]
    rows = [(draw.choice(["en", "fr", None, "und"]), " ".join(draw.choices(vocabulary, range(1, 10), k=draw.randrange(40)))
             .replace("the of", draw.choice(["the, of", "the\tof", "the  of", "the of"]))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("en", " .,;\n"), ("en", "new york rate " * 60), (None, "x " * 50)]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, phrase int").repartition(3)
    found = find_collocations(docs, job_dir(spark, "test"), min_count=6, best=40, segment_bytes=300)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 6, 4, 40)


def test_no_words(spark):
    docs = spark.createDataFrame([("en", None), ("en", " ")], "lang string, text string")
    assert find_collocations(docs, job_dir(spark, "test")).count() == 0
    assert find_collocations(docs.limit(0), job_dir(spark, "test")).count() == 0
