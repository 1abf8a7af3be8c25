"""Comparisons between banks and branches: reference SQL, and neighbours against brute force."""

import math
import os
import random

import pytest

from branchlens.operators import comparisons
from branchlens.plans import comparisons as jobs
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (jobs.branch_rating_vs_neighbours, jobs.BRANCH_RATING_VS_NEIGHBOURS_SQL),
    (jobs.complaint_terms_by_bank, jobs.COMPLAINT_TERMS_BY_BANK_SQL),
    (jobs.like_for_like_rating, jobs.LIKE_FOR_LIKE_RATING_SQL),
    (jobs.bank_ranking_by_city, jobs.BANK_RANKING_BY_CITY_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, tables):
    folder = os.path.join(data_root(), tables)
    assert_same(job(spark, folder), folder, sql)


def distance(a, b):
    la, lo, lb, mo = map(math.radians, (*a, *b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - mo) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def points_on_the_globe():
    draw = random.Random(2)
    # Around the date line, the poles, the equator and a city.
    centres = [(0, 180), (0, 0), (89.99, 30), (-89.97, -100), (90, 0), (85, 179.9), (33.57, -7.59), (-33.57, -7.59), (60, -180)]
    points = []
    for n in range(500):
        lat, lon = draw.choice(centres)
        lat, lon = lat + draw.gauss(0, .03), lon + draw.gauss(0, .03) / max(.001, math.cos(math.radians(lat)))
        points.append((f"p{n % 450}", max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180))
    return points


def test_neighbours_anywhere_on_the_globe(spark):
    points = points_on_the_globe()
    table = spark.createDataFrame([*points, ("p0", None, 1.0), (None, 0.0, 0.0)], "place_id string, latitude double, longitude double")
    expected = {(a[0], b[0]) for a in points for b in points if a[0] != b[0] and distance(a[1:], b[1:]) <= 5000}
    assert {tuple(r) for r in comparisons.neighbour_pairs(table, 5000).collect()} == expected
    assert len(expected) > 1000


def test_neighbour_totals(spark):
    points = points_on_the_globe()
    value = {p[0]: float(int(p[0][1:]) % 7) for p in points}
    near = {(a[0], b[0]) for a in points for b in points if a[0] != b[0] and distance(a[1:], b[1:]) <= 5000}
    expected = {}
    for a, b in near:
        count, total = expected.get(a, (0, 0.0))
        expected[a] = count + 1, total + value[b]
    columns = "place_id string, latitude double, longitude double, value double"
    found = comparisons.neighbour_totals(spark.createDataFrame([(*p, value[p[0]]) for p in points], columns), 5000)
    assert {r["place_id"]: (r["neighbours"], r["total"]) for r in found.collect()} == expected
    # Four million pairs in one city block.
    city = spark.range(2000).selectExpr("concat('p', id) AS place_id", "33.5 + id / 1e6 AS latitude", "-7.6D AS longitude", "1D AS value")
    totals = comparisons.neighbour_totals(city, 5000)
    assert {(r["neighbours"], r["total"]) for r in totals.collect()} == {(1999, 1999.0)}
