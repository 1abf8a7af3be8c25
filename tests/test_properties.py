"""Randomized properties of the text functions and id assignment."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from branchlens.functions import clean_text, tokenize
from branchlens.operators.ids import assign_increasing_ids

TEXT = st.text(alphabet=st.characters(max_codepoint=0x2FFF, blacklist_categories=("Cs", "Cn")), max_size=40)


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_clean_is_idempotent_and_keeps_no_punctuation(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(clean_text("t").alias("c"), clean_text(clean_text("t")).alias("cc")).collect()
    for r in rows:
        assert r["c"] == r["cc"]
        assert not any(unicodedata.category(ch)[0] in ("P", "S") and ch != "_" for ch in r["c"])


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_tokens_have_no_separators_and_are_order_preserving(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", tokenize("t").alias("tok"), clean_text(F.lower("t")).alias("c")).collect()
    for r in rows:
        for tok in r["tok"]:
            assert tok and not any(unicodedata.category(ch).startswith("Z") or ch in "\t\n\x0b\x0c\r" for ch in tok)
        joined = "".join(r["tok"])
        squeezed = "".join(ch for ch in r["c"] if not (unicodedata.category(ch).startswith("Z")
                                                        or ch in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"))
        assert joined == squeezed


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(-3, 3), st.text(alphabet="abc", max_size=3)), min_size=1, max_size=60),
       st.integers(0, 10**12))
def test_ids_are_dense_and_follow_the_order(spark, rows, start):
    df = spark.createDataFrame(rows, "a int, b string").repartition(3)
    got = sorted(assign_increasing_ids(df, ["a", "b"], start).collect(), key=lambda r: r["id"])
    assert [r["id"] for r in got] == list(range(start, start + len(rows)))
    assert [(r["a"], r["b"]) for r in got] == sorted(rows)
