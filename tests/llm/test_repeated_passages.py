"""Repeated passages compared with a plain set of all passages."""

import random

import numpy as np
import pytest

from branchlens.llm.repeated_passages import WINDOW, drop_repeated_passages, maximal_repeats
from branchlens.session import job_dir


def plain_removal(docs):
    order = [(float("inf") if doc is None else doc, (text or "").encode()) for doc, text in docs]
    first = {}
    for doc, text in order:
        for i in range(len(text) - WINDOW + 1):
            first[text[i:i + WINDOW]] = min(first.get(text[i:i + WINDOW], doc), doc)
    rows = []
    for (doc, _), (number, text) in zip(docs, order):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - WINDOW + 1):
            if first[text[i:i + WINDOW]] < number:
                gone[i:i + WINDOW] = True
        spans = int(np.sum(np.diff(gone.astype(int), prepend=0) == 1))
        rows.append((doc, len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return sorted(rows, key=str)


def odd_texts(draw):
    letters = ["a", "b", "é", "🙂", "\0", " "]
    passages = ["".join(draw.choices(letters, k=draw.randrange(20, 140))) for _ in range(12)]
    docs = []
    for doc in draw.sample(range(1000), 120):
        parts = [draw.choice(passages) if draw.random() < .6 else "".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(draw.randrange(7))]
        text = "".join(parts)
        docs.append((doc, text[draw.randrange(9):] if draw.random() < .3 else text))
    # Copies, one byte repeated, equal ids, and rows without text or id.
    docs += [(2000 + n, docs[0][1]) for n in range(5)] + [(3000, "x" * 400), (3001, "x" * 49), (3002, "x" * 50), (3003, "y" * 300)]
    return docs + [(4000, passages[0] * 3), (4000, passages[0] * 3), (None, passages[1] * 2), (None, passages[1]), (4001, None), (4002, "")]


@pytest.mark.parametrize("popular_blocks", [10_000, 2])
def test_equals_a_set_of_all_passages(spark, popular_blocks):
    docs = odd_texts(random.Random(popular_blocks))
    table = spark.createDataFrame([(doc, text, 0) for doc, text in docs], "doc_id long, text string, block int").repartition(3)
    found = drop_repeated_passages(table, job_dir(spark, "test"), block_bytes=2000, popular_blocks=popular_blocks).collect()
    assert sorted([(*row[:4], bytes(row[4])) for row in found], key=str) == plain_removal(docs)


def test_repeats_are_maximal_and_have_all_occurrences():
    shared = "".join(random.Random(1).choices("abcdef", k=60))
    texts = ["1" + shared + "2", "3" + shared + "4", "5" + shared[:55] + "6"]
    start = np.cumsum([0, *map(len, texts[:-1])])
    repeat, at, length = maximal_repeats(np.frombuffer("".join(texts).encode(), np.uint8), start, np.array([len(t) - WINDOW + 1 for t in texts]))
    groups = {(int(length[repeat == r][0]), tuple(sorted(at[repeat == r].tolist()))) for r in set(repeat.tolist())}
    assert groups == {(60, (1, 63)), (55, (1, 63, 125))}


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string"), job_dir(spark, "test")).count() == 0
