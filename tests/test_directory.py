"""The directory jobs compared with their reference SQL, and cases worked out by hand.
All responses here are made up for the tests."""

import datetime as dt
import os

import pytest

from branchlens.operators import directory
from branchlens.plans import directory as jobs
from branchlens.sources.landed import PLACE_SEARCH_SCHEMA
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (jobs.build_branch_directory, jobs.BUILD_BRANCH_DIRECTORY_SQL),
    (jobs.resolve_bank_names, jobs.RESOLVE_BANK_NAMES_SQL),
    (jobs.place_name_history, jobs.PLACE_NAME_HISTORY_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, tables):
    folder = os.path.join(data_root(), tables)
    assert_same(job(spark, folder), folder, sql)


def searches(spark, rows):
    """Searches of (query, day of the month, hits), a hit being (place, name)."""
    return spark.createDataFrame(
        [(query, dt.datetime(2024, 1, day), hits and [(place, name, None) for place, name in hits]) for query, day, hits in rows],
        PLACE_SEARCH_SCHEMA)


def test_the_longest_brand_counts(spark):
    search = searches(spark, [("credit du nord Fes", 1, []), ("CREDIT Rabat", 1, []), ("Autre", 1, None)])
    queries = spark.createDataFrame([("x", "Credit"), ("y", "Credit du Nord")], "query string, bank_name string")
    assert dict(directory.searched_brands(search, queries).collect()) == {"credit du nord Fes": "Credit du Nord", "CREDIT Rabat": "Credit"}


def test_a_returning_name_begins_a_new_period(spark):
    search = searches(spark, [("q", 1, [("p", "A")]), ("q", 2, [("p", "A"), ("p", "B")]), ("q", 3, [("p", None)]), ("q", 4, [("p", "B")]),
                              ("q", 4, [("p", "B")]), ("q", 5, [("p", "A")]), ("q", 6, [(None, "C")])])
    rows = directory.name_periods(search).orderBy("valid_from").collect()
    assert [(r["name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in rows] == [("A", 1, 4), ("B", 4, 5), ("A", 5, None)]


def greedy(search):
    """One query after the other, as the plan is defined."""
    found = {}
    for row in search.collect():
        found.setdefault(row["query"].strip().lower(), set()).update(h["place_id"] for h in row["results"] or [] if h["place_id"])
    steps, known = [], set()
    while True:
        query = min(found, key=lambda q: (-len(found[q] - known), q), default=None)
        if query is None or not found[query] - known:
            return steps
        new = len(found[query] - known)
        known |= found[query]
        steps.append((len(steps) + 1, query, new, len(known)))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_searches_are_planned_as_if_one_by_one(spark, tables):
    folder = os.path.join(data_root(), tables)
    assert sorted(map(tuple, jobs.plan_searches(spark, folder).collect())) == greedy(spark.read.parquet(f"{folder}/place_search.parquet"))


def test_no_searches_no_plan(spark):
    assert directory.plan_searches(searches(spark, [("q", 1, None), ("q", 2, [(None, "A")])])).count() == 0
