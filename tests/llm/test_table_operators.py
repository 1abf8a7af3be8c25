"""Operators over small tables with NULLs, repeated rows, clashing names and no rows.
All rows are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from branchlens.llm import decontamination, language_mixture, mixing, sharding, simhash, token_files, vector_search

SCHEMA = "doc_id long, text string, source string, size string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, " ".join(f"w{n * k % 97}" for k in range(1, 30 + n % 40)), f"s{n % 3}", "x", "y") for n in range(200)]
    rows += [(500 + n, rows[5][1], "s0", "x", "y") for n in range(100)]  # one large group of copies
    rows += [(None, None, None, None, None), (None, "", None, None, None), (7, rows[7][1], "s1", "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_are_even_and_gapless(docs):
    out = sharding.shard_by_bytes(docs, 4).toPandas()
    assert len(out) == docs.count()
    assert sorted(out["shard"].unique()) == [0, 1, 2, 3]
    sizes = out.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * out["size"].max()
    for _, slots in out.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_shards_cut_evenly_through_copies_at_any_hash(spark):
    # The last byte of the text's hash is 255, after an odd one.
    texts = spark.range(20000).select(F.concat(F.lit("copy "), "id").alias("text"))
    text = texts.where(F.xxhash64("text").bitwiseAND(F.lit(511)) == 511).orderBy("text").first()["text"]
    rows = [(n, text if n % 2 else f"word {n}") for n in range(2000)]
    sizes = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 8).groupBy("shard").agg(F.sum("size").alias("n"))
    sizes = [r["n"] for r in sizes.collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 4 * (len(text) + 1)


def test_mix_meets_targets_and_repeats(docs):
    out = mixing.plan_mix(docs).toPandas()
    taken = (out["size"] * out["copies"]).groupby(out["source"].fillna("-")).sum()
    target = out["target"].groupby(out["source"].fillna("-")).first()
    assert (abs(taken - target) <= 0.05 * target + 1).all()
    assert out["copies"].max() <= 2
    emitted = mixing.emit_mix(mixing.plan_mix(docs)).count()
    assert emitted == out["copies"].sum()
    assert mixing.target_sizes([100, 10, 10], [5, 2, 1], 180, 2) == [140.0, 20.0, 20.0]


def test_one_document_of_each_group_stays(docs):
    groups = simhash.near_duplicates(docs).toPandas()
    assert len(groups) == docs.count()
    assert set(groups[groups["doc_id"] >= 500]["component_id"]) == {5}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == groups["group"].nunique()


def test_leaks_need_consistent_values(spark):
    item = "A train takes Anna 12 km in 3 hours and then 12 km more before Anna walks home through the long dark wood alone."
    changed = item.replace("Anna", "Boris").replace("12", "45").replace("3 hours", "7 days")
    mixed_up = changed.replace("45", "99", 1).replace("Boris", "Clara", 1)
    docs = spark.createDataFrame([(1, "Before. " + item + " After."), (2, changed), (3, "Nothing of the kind is here at all, I say."),
                                  (4, None), (None, item), (5, mixed_up)], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (10, None)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_leaks(docs, bench).collect()}
    assert {1, 2} <= set(found) and not {3, 4, None} & set(found)
    assert not found[1]["changed"] and found[2]["changed"]
    assert 5 not in found
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0


@pytest.mark.parametrize("item", [
    "A train takes Anna 12 km in 3 hours and then 12 km more before Anna walks home through the long dark wood alone.",
    "Am Montag kauft Frau Schulz in der Bahnhofstraße drei große Äpfel und fünf süße Birnen für ihren Sohn Jonas."])
def test_leaks_in_other_letter_case(spark, item):
    docs = spark.createDataFrame([(1, item.lower()), (2, item.upper()), (3, item.title())], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item)], "item_id long, text string")
    found = decontamination.find_leaks(docs, bench).collect()
    assert sorted((r["doc_id"], r["covered"], r["changed"]) for r in found) == [(n, 1.0, False) for n in (1, 2, 3)]


def test_short_items_inside_longer_documents(spark):
    around = "Some words stand before it, as in any page. {} And some more words follow after that."
    docs = spark.createDataFrame([(n, around.format(t)) for n, t in enumerate([
        "What is the boiling point of water?", "WHAT IS THE BOILING POINT OF WATER?", "What is 5 plus 7?", "What is 30 plus 9?",
        "The sum is 12.", "The sum is 13.", "Nothing is asked here."])] + [(7, "13")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "What is the boiling point of water?"), (2, "What is 5 plus 7?"), (3, "12")],
                                  "item_id long, text string")
    found = decontamination.find_leaks(docs, bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["changed"]) for r in found) == [
        (0, 1, False), (1, 1, False), (2, 2, False), (3, 2, True), (4, 3, False), (7, 3, True)]


def test_each_copy_of_an_item_has_its_own_values(spark):
    ask = "In a basket lie {} red apples and {} green ones, so how many {}apples lie in it if {} red apples are taken out again?"
    item = ask.format(12, 7, "", 12)
    twice = ask.format(30, 95, "", 30) + " " + ask.format(45, 20, "", 45)
    longer = ask.format(30, 95, "fresh ", 30) + " Well then. " + ask.format(45, 20, "fresh ", 45)
    docs = spark.createDataFrame([(1, twice), (2, longer), (3, ask.format(30, 95, "", 31))], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_leaks(docs.where("doc_id <> 2"), bench).collect()}
    assert set(found) == {1} and found[1]["covered"] == 1 and found[1]["changed"]
    # A word put in breaks up to eight windows, so this item is longer.
    tail = " Explain in whole sentences how you found the answer and which of the numbers given above you did not need for it."
    docs = spark.createDataFrame([(2, longer.replace("again?", "again?" + tail))], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item + tail)], "item_id long, text string")
    assert [r["changed"] for r in decontamination.find_leaks(docs, bench).collect()] == [True]


@pytest.mark.parametrize("old, new", [
    ("€12 for three apples", "$45 for seven apples"), ("12 € for three apples", "£45 for twenty-one apples"), ("12 km in three hours", "45 Meilen in neun Stunden"),
    ("12 litros in tres días", "vingt-et-un litres in 7 semaines"), ("zwölf Stunden or 3 kg", "einundzwanzig Minuten or ¥7 g")])
def test_amounts_in_other_words_and_currencies(spark, old, new):
    ask = "Somebody at the old market counts {} and then wonders, as it is getting late, whether that was worth the long way there."
    docs = spark.createDataFrame([(1, ask.format(new)), (2, ask.format("one of these and those"))], "doc_id long, text string")
    bench = spark.createDataFrame([(9, ask.format(old))], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_leaks(docs, bench).collect()}
    assert set(found) == {1} and found[1]["covered"] == 1 and found[1]["changed"]


def test_number_words():
    numbers = ["12", "3.5", "two", "twenty-one", "vingt-et-un", "einundzwanzig", "zweihundert", "dreissig", "veintidós", "hundred"]
    assert all(map(decontamination.is_number, numbers))
    assert not any(map(decontamination.is_number, ["", "one", "ein", "und", "un", "wonder", "twofold", "tension", "seventh"]))


def test_names_that_begin_sentences_may_change(spark):
    item = ("Natalia sold clips to 48 of her friends in the spring. Natalia then sold half as many clips in the summer. "
            "Natalia wants to know how many clips that makes.")
    docs = spark.createDataFrame([(1, item.replace("Natalia", "Maria")), (2, item.replace("Natalia", "Maria", 1).replace("Natalia", "Olga"))],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(9, item)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_leaks(docs, bench).collect()}
    assert found[1]["covered"] == 1 and found[1]["changed"] and 2 not in found


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(400, 12)).astype(np.float32).astype(float)
    vectors[17] = vectors[30]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = vector_search.search(table, table.where("vec_id % 20 = 0"), 5).toPandas()
    assert len(out) == 20 * 5
    hits = 0
    for query, rows in out.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(400), -scores))[:5]
        hits += len(set(best) & set(rows["vec_id"]))
    assert hits >= 0.9 * len(out)


def test_query_vectors_never_meet_in_one_task(spark):
    table = spark.createDataFrame([(n, [float(n), 1.0]) for n in range(50)], "vec_id long, embedding array<double>")
    found = vector_search.search(table, table.where("vec_id % 20 = 0"), 5)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    assert "SinglePartition, ENSURE_REQUIREMENTS" not in plan
    assert vector_search.search(table, table.limit(0), 5).count() == 0


def test_languages_learn_from_different_texts(spark):
    few = [("x", f"babo dabo gabo {'lo' * n}") for n in range(3)]
    docs = spark.createDataFrame(few * 200 + [("y", f"nisi fisi {'ki' * n}") for n in range(3)], "lang string, text string")
    model = language_mixture.fit_language_model(docs, texts_per_language=3)
    assert model.languages == ["x", "y"]
    counts = sum(language_mixture.gram_counts(text) for _, text in few) + 0.5
    assert np.allclose(model.grams[:, 0], counts / counts.sum())


def test_token_files_keep_order(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out = token_files.read_documents(spark, path).toPandas().sort_values("start")
    assert len(out) == docs.count()
    assert (out["start"].to_numpy()[1:] == np.cumsum(out["n_tokens"])[:-1]).all()
    ids = out["doc_id"].dropna().tolist()
    assert ids == sorted(ids)


def test_mix_without_any_source(spark):
    docs = spark.createDataFrame([(n, "a b c", None) for n in range(9)], "doc_id long, text string, source string")
    assert mixing.plan_mix(docs).agg({"copies": "sum"}).first()[0] in (13, 14)


def test_search_among_vectors_of_equal_length(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [1.0, 2.0, 3.0]), (3, [0.0, 5.0]), (4, [2.0, 2.0, 2.0]), (5, [7.0]), (6, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.search(table, table).collect()}
    assert found == {(0, 1): (3, 10.0), (0, 2): (1, 5.0), (1, 1): (0, 5.0), (1, 2): (3, 5.0), (2, 1): (4, 12.0), (3, 1): (0, 10.0),
                     (3, 2): (1, 5.0), (4, 1): (2, 12.0)}
    assert vector_search.search(table, table.limit(0)).count() == vector_search.search(table.limit(0), table).count() == 0


def test_search_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 90)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    test_search_equals_brute_force(spark)


def test_item_ids_may_repeat(spark):
    short = "What is the boiling point of water on the highest mountain of the whole country?"
    longer = "A much longer question has the very same number, which nobody noticed when the two lists of questions were put into one file."
    docs = spark.createDataFrame([(1, f"He asks. {short} And so on."), (2, longer), (3, "Nothing.")], "doc_id long, text string")
    bench = spark.createDataFrame([(9, short), (9, longer), (9, short)], "item_id long, text string")
    assert sorted(r[:3] for r in decontamination.find_leaks(docs, bench).collect()) == [(1, 9, 1.0), (2, 9, 1.0)]
