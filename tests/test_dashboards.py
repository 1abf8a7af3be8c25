"""The dashboard export, learned sentiment, topic trend and review archive."""

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from branchlens.operators import rating_sentiment
from branchlens.plans import dashboards
from branchlens.plans.sql import STAGED_BRANCHES_CTE, STAGED_REVIEWS_CTE
from branchlens.session import job_dir
from branchlens.sources.csv_io import read_csv, write_quoted_csv
from tests.conftest import data_root
from tests.oracle import assert_same

EXPORT_SQL = f"""WITH {STAGED_REVIEWS_CTE}, {STAGED_BRANCHES_CTE},
b AS (SELECT * FROM stg_branches QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY bank_name NULLS LAST,
        branch_name NULLS LAST, address NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) = 1)
SELECT id, note, date_review, banque_id, commentaire, bank_name, branch_name, address, latitude, longitude
FROM staged LEFT JOIN b ON place_id = banque_id"""


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_export_reads_back_whole_with_every_value_quoted(spark, tables):
    folder, path = os.path.join(data_root(), tables), f"{job_dir(spark, 'test')}/csv"
    out = dashboards.dashboard_review_export(spark, folder, path, files=3)
    assert_same(out.drop("langue", "sentiment", "topic"), folder, EXPORT_SQL)
    assert {r[0] for r in out.select("sentiment").distinct().collect()} <= {"Positive", "Negative", "Neutral"}
    files = glob.glob(f"{path.removeprefix('file:')}/part-*")
    assert len(files) == 3
    for file in files:
        with open(file, encoding="utf-8", newline="") as f:
            content = f.read()
        assert content.startswith('"review_id","note","date_review"')
        assert re.fullmatch(r'(?:(?:"(?:[^"]|"")*")?[,\n])+', content)


def test_quoted_values_survive(spark):
    rows = [(1, None, 'say "hi", twice', 0.1), (2, "", "a\r\nb\nc", None), (None, " x ", "été 🙂\tالبنك", -1e-300), (4, "\\", ',"', 5e20)]
    table = spark.createDataFrame(rows, "n int, `a,b` string, text string, x double")
    path = write_quoted_csv(table, f"{job_dir(spark, 'test')}/csv")
    assert sorted(map(tuple, read_csv(spark, path, table.schema).collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_archive_equals_compacting_at_once(spark, tables):
    folder = os.path.join(data_root(), tables)
    assert_same(dashboards.compact_review_archive(spark, folder), folder, dashboards.COMPACT_REVIEW_ARCHIVE_SQL)


def test_learned_sentiment_agrees_with_held_out_ratings(spark, sf01):
    path = job_dir(spark, "test")
    labels = dashboards.learn_sentiment_from_ratings(spark, sf01, path)
    reviews = spark.read.parquet(f"{sf01}/reviews.parquet")
    both = reviews.join(labels, "id")
    assert both.count() == reviews.count() == labels.count()
    assert both.groupBy("commentaire").agg(F.countDistinct("sentiment").alias("n")).where("n > 1").count() == 0
    accuracy = {r["sentiment"]: (r["reviews"], r["accuracy"]) for r in spark.read.parquet(f"{path}/accuracy").collect()}
    rated = [accuracy["Positive"], accuracy["Negative"]]
    assert sum(n for n, _ in rated) >= 2000
    assert sum(n * share for n, share in rated) / sum(n for n, _ in rated) >= 0.75


def test_texts_without_words_are_neutral(spark):
    # Comments made up for the test.
    rated = [(n, "accueil parfait" if n % 2 else "attente horrible", 5 if n % 2 else 1) for n in range(40)] + [(40, None, 5), (41, "x", None)]
    model = rating_sentiment.fit_rating_sentiment(spark.createDataFrame(rated, "id long, commentaire string, note int"))
    asked = spark.createDataFrame([(1, "Parfait !"), (2, "HORRIBLE"), (3, None), (4, ""), (5, " \n")], "id long, commentaire string")
    assert dict(rating_sentiment.label_by_text(asked, model).collect()) == {1: "Positive", 2: "Negative", 3: "Neutral", 4: "Neutral", 5: "Neutral"}


def test_topic_trend_adds_up(spark, sf001):
    rows = dashboards.topic_sentiment_trend(spark, sf001).orderBy("topic", "month").collect()
    staged = spark.read.parquet(f"{sf001}/reviews.parquet").where("commentaire != ''").dropDuplicates(["auteur", "commentaire", "banque_id", "date_review"])
    assert sum(r["reviews"] for r in rows) == staged.where("date_review IS NOT NULL").count()
    for before, row in zip(rows, rows[1:]):
        assert row["negative_share"] == row["negative"] / row["reviews"]
        assert row["share_change"] == (row["negative_share"] - before["negative_share"] if row["topic"] == before["topic"] else None)


def test_quoted_csv_bounds_its_files(spark, tmp_path):
    rows = spark.range(0, 25, 1, 2).selectExpr("id", "if(id % 3 = 0, NULL, concat('line\n', id)) AS text")
    path = write_quoted_csv(rows, str(tmp_path / "csv"), rows_per_file=5)
    files = [f.read_text() for f in (tmp_path / "csv").glob("part-*")]
    assert len(files) == 6 and all(f.startswith('"id","text"\n') and f.count('"id"') == 1 for f in files)
    assert sorted(map(tuple, read_csv(spark, path, rows.schema).collect())) == sorted(map(tuple, rows.collect()))


def test_learning_holds_its_examples_once(spark, monkeypatch):
    # MLlib persists the examples it gets, so they must not come persisted.
    class Learner:
        def __init__(self, **settings):
            pass

        def fit(self, examples):
            return examples.is_cached, examples.count()

    monkeypatch.setattr(rating_sentiment, "LogisticRegression", Learner)
    reviews = spark.createDataFrame([(5, "bon accueil"), (None, "attente"), (1, " ")], "note int, commentaire string")
    assert rating_sentiment.fit_rating_sentiment(reviews) == (False, 1)
