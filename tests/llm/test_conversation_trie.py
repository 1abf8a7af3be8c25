"""The tree of conversation beginnings compared with a plain dictionary of them."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from branchlens.llm.conversation_trie import SlotTable, conversation_trie
from branchlens.session import job_dir


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(len(o) > len(leaf) and o[:len(leaf)] == leaf for o in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_equals_a_plain_dictionary(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    draw = random.Random(3)
    # Turns made up for the test.
    rows, conversations = [], {}
    for conv in draw.sample(range(-5, 2000), 80):
        turns = [(draw.choice(["user", "assistant", None]), draw.choice(["hi", "", None, "été 🙂"])) for _ in range(draw.randrange(7))]
        conversations[conv] = tuple((role or "", text or "") for role, text in turns)
        rows += [(conv, None if n == 0 else n, role, text, "x") for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    try:
        found = conversation_trie(turns, job_dir(spark, "test"), ids, shard_turns=12).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=str) == plain_trie(conversations)


def test_no_conversations(spark):
    turns = spark.createDataFrame([(None, 1, "user", "hi")], "conv_id long, turn int, role string, text string")
    assert conversation_trie(turns, job_dir(spark, "test")).count() == 0


def test_slots_are_dense_and_verified():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = SlotTable(digests[:4000])
    assert sorted(table.slots(digests[:4000])) == list(range(4000))
    assert (table.slots(digests[4000:]) == -1).all()
