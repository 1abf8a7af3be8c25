"""Ingest jobs over landed search and details responses."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.operators import ingest
from branchlens.operators.ids import assign_increasing_ids
from branchlens.plans.sql import tokens_sql
from branchlens.session import job_dir
from branchlens.sources import fs
from branchlens.sources.csv_io import write_csv
from branchlens.sources.json_io import write_json_arrays
from branchlens.sources.tables_io import append_rows
from branchlens.tables import read_table

# The notebook's search point (a city centre) and radius.
SEARCH_LAT, SEARCH_LON, SEARCH_RADIUS_M = 33.5731, -7.5898, 5000.0

_HITS_SQL = """SELECT query, fetched_at, CAST(pos - 1 AS INTEGER) AS position, h.place_id, h.name, h.formatted_address
FROM (SELECT query, fetched_at, unnest(results) AS h, generate_subscripts(results, 1) AS pos FROM place_search)"""
_DETAIL_REVIEWS_SQL = """SELECT place_id, fetched_at, pos, r.author_name, r.rating, r.text, r.time
FROM (SELECT place_id, fetched_at, unnest(result.reviews) AS r, generate_subscripts(result.reviews, 1) AS pos
      FROM place_details)"""
_WEEK = "date_trunc('week', timezone('UTC', {}))"
_PAIRS_SQL = f"""hits AS ({_HITS_SQL}),
latest AS (SELECT place_id, fetched_at, result, {_WEEK.format('fetched_at')} AS wk FROM place_details
           QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY place_id, {_WEEK.format('fetched_at')})),
pairs AS (SELECT h.query, h.fetched_at AS hit_fetched_at, h.place_id, h.name, h.formatted_address,
                 unnest(l.result.reviews) AS r
          FROM hits h JOIN latest l ON l.place_id = h.place_id AND l.wk = {_WEEK.format('h.fetched_at')})"""


def flatten_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.flatten_places(read_table(spark, tables_dir, "place_search"))


FLATTEN_PLACES_SQL = f"""SELECT query, fetched_at, position, place_id AS id, name AS nom,
       coalesce(formatted_address, '') AS location FROM ({_HITS_SQL})"""


def flatten_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.flatten_reviews(read_table(spark, tables_dir, "place_details"))


FLATTEN_REVIEWS_SQL = f"""SELECT place_id AS banque_id, rating AS note, time AS date_review, author_name AS auteur,
       text AS commentaire FROM ({_DETAIL_REVIEWS_SQL})"""


def attach_place_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = ingest.attach_details(read_table(spark, tables_dir, "place_search"),
                                  read_table(spark, tables_dir, "place_details"))
    return pairs.select("query", "hit_fetched_at", "place_id", "author_name", "rating", "text", "time")


ATTACH_PLACE_DETAILS_SQL = f"""WITH {_PAIRS_SQL}
SELECT query, hit_fetched_at, place_id, r.author_name, r.rating, r.text, r.time FROM pairs"""


def wide_review_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with their search context, also written as header CSV files."""
    wide = ingest.reviews_wide(read_table(spark, tables_dir, "place_search"),
                               read_table(spark, tables_dir, "place_details"),
                               read_table(spark, tables_dir, "search_queries"))
    write_csv(wide, f"{job_dir(spark, 'wide_review_csv_files')}/reviews_wide")
    return wide


WIDE_REVIEW_CSV_FILES_SQL = f"""WITH {_PAIRS_SQL}
SELECT q.bank_name AS bank, p.name AS branch, p.formatted_address AS address, p.r.text AS review,
       p.r.rating AS rating, p.r.time AS review_date
FROM pairs p LEFT JOIN search_queries q ON q.query = p.query"""


def first_five_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.first_n_hits(read_table(spark, tables_dir, "place_search"), 5)


FIRST_FIVE_HITS_SQL = f"SELECT * FROM ({_HITS_SQL}) WHERE position < 5"


def branches_within_radius(spark: SparkSession, tables_dir: str, lat: float = SEARCH_LAT,
                           lon: float = SEARCH_LON, meters: float = SEARCH_RADIUS_M) -> DataFrame:
    near = ingest.within_radius(read_table(spark, tables_dir, "branches"), lat, lon, meters)
    return near.select("place_id", "bank_name", "branch_name", "latitude", "longitude", "distance_m")


_DISTANCE_SQL = (f"2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians(latitude) - radians({SEARCH_LAT})) / 2), 2)"
                 f" + cos(radians(latitude)) * cos(radians({SEARCH_LAT}))"
                 f" * pow(sin((radians(longitude) - radians({SEARCH_LON})) / 2), 2))))")
BRANCHES_WITHIN_RADIUS_SQL = f"""SELECT place_id, bank_name, branch_name, latitude, longitude, d AS distance_m
FROM (SELECT *, {_DISTANCE_SQL} AS d FROM branches WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
WHERE d <= {SEARCH_RADIUS_M}"""


def nearby_branch_reviews(spark: SparkSession, tables_dir: str, lat: float = SEARCH_LAT,
                          lon: float = SEARCH_LON, meters: float = SEARCH_RADIUS_M) -> DataFrame:
    """Reviews fetched for places with a directory row within the radius."""
    near = (ingest.within_radius(read_table(spark, tables_dir, "branches"), lat, lon, meters)
            .select("place_id").distinct())
    details = read_table(spark, tables_dir, "place_details").join(near, "place_id", "left_semi")
    return ingest.detail_reviews(details).select("place_id", "author_name", "rating", "text", "time")


NEARBY_BRANCH_REVIEWS_SQL = f"""WITH near AS (
  SELECT DISTINCT place_id FROM branches
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND {_DISTANCE_SQL} <= {SEARCH_RADIUS_M})
SELECT place_id, author_name, rating, text, time FROM ({_DETAIL_REVIEWS_SQL})
WHERE place_id IN (SELECT place_id FROM near)"""


def match_places_to_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.match_places(read_table(spark, tables_dir, "branches"),
                               read_table(spark, tables_dir, "search_queries"))


MATCH_PLACES_TO_QUERIES_SQL = f"""WITH
p AS (SELECT place_id, {tokens_sql("concat_ws(' ', bank_name, branch_name, address)")} AS pt
      FROM branches WHERE place_id IS NOT NULL),
q AS (SELECT query, {tokens_sql('query')} AS qt FROM search_queries)
SELECT DISTINCT q.query, p.place_id FROM q JOIN p ON len(q.qt) > 0 AND list_has_all(p.pt, q.qt)"""


def with_earlier_loads(table: DataFrame, target: str) -> DataFrame:
    """``table`` and the rows that earlier runs loaded into ``target``."""
    spark = table.sparkSession
    if not fs.exists(spark, target):
        return table
    return table.unionByName(spark.read.parquet(target).select(*table.columns))


def load_rows(rows: DataFrame, target: str) -> DataFrame:
    """Adds ``rows`` to ``target`` as a load of its own and returns them as stored."""
    path = f"{target}/load={uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def insert_new_places(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Search-hit places found neither in the places table nor in ``target``, which they are
    added to, and returned.  Runs that share a target insert each place once; without one
    a run starts from the places table alone."""
    target = target or f"{job_dir(spark, 'insert_new_places')}/places"
    known = with_earlier_loads(read_table(spark, tables_dir, "places"), target)
    return load_rows(ingest.new_places_from_hits(read_table(spark, tables_dir, "place_search"), known), target)


INSERT_NEW_PLACES_SQL = f"""WITH h AS (SELECT * FROM ({_HITS_SQL}) WHERE place_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at, query, position) = 1)
SELECT place_id AS id, name AS nom, coalesce(formatted_address, '') AS location FROM h
WHERE place_id NOT IN (SELECT id FROM places)"""


def places_from_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.places_from_reviews(read_table(spark, tables_dir, "place_details"))


PLACES_FROM_REVIEWS_SQL = """WITH r AS (SELECT place_id, fetched_at, result.name AS name FROM place_details
                                      WHERE len(result.reviews) > 0),
l AS (SELECT place_id, max(fetched_at) AS t FROM r GROUP BY place_id)
SELECT l.place_id AS id, coalesce(max(r.name), 'Banque inconnue') AS nom
FROM l JOIN r ON r.place_id = l.place_id AND r.fetched_at = l.t GROUP BY l.place_id"""


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_counts(read_table(spark, tables_dir, "place_details"),
                                read_table(spark, tables_dir, "reviews"))


INGEST_COUNTS_SQL = """SELECT CAST(coalesce(sum(len(result.reviews)), 0) AS BIGINT) AS new_reviews,
       CAST(coalesce(sum(len(result.reviews)), 0) + (SELECT count(*) FROM reviews) AS BIGINT) AS total_reviews
FROM place_details"""


def append_fetched_reviews(details: DataFrame, reviews: DataFrame, target: str) -> DataFrame:
    """Appends every fetched review to the review table at ``target`` with ids above
    the existing maximum; no deduplication.  Returns the appended rows."""
    batch = ingest.number_batch(ingest.review_batch(details), ingest.max_id(reviews))
    append_rows(batch, target)
    return details.sparkSession.read.parquet(target)


def append_reviews_with_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table after appending the fetched batch: stored rows unchanged,
    new rows with increasing ids.  New rows are appended to their own files."""
    reviews = read_table(spark, tables_dir, "reviews")
    target = f"{job_dir(spark, 'append_reviews_with_ids')}/reviews"
    added = append_fetched_reviews(read_table(spark, tables_dir, "place_details"), reviews, target)
    return reviews.unionByName(added)


APPEND_REVIEWS_WITH_IDS_SQL = f"""WITH b AS ({_DETAIL_REVIEWS_SQL})
SELECT id, banque_id, note, date_review, auteur, commentaire FROM reviews
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM reviews) + row_number() OVER (
         ORDER BY fetched_at, place_id, pos, rating NULLS FIRST, author_name NULLS FIRST, text NULLS FIRST,
                  time NULLS FIRST),
       place_id, rating, to_timestamp(time), author_name, text FROM b"""


def daily_ingest(details: DataFrame, places: DataFrame, reviews: DataFrame, out_dir: str) -> DataFrame:
    """The daily load: places known only from their reviews are registered under
    the placeholder name, every fetched review is appended with new ids, and the
    flattened batch is archived as a snapshot of JSON arrays.  Returns the new places.

    Runs with the same ``out_dir`` continue from what the earlier ones loaded there."""
    places = with_earlier_loads(places, f"{out_dir}/places")
    reviews = with_earlier_loads(reviews, f"{out_dir}/reviews")
    batch = ingest.review_batch(details)
    new_places = (batch.select(F.col("banque_id").alias("id")).distinct()
                  .join(places.select("id"), "id", "left_anti")
                  .select("id", F.lit(ingest.UNKNOWN_PLACE_NAME).alias("nom"),
                          F.lit(None).cast("string").alias("location")))
    added = load_rows(new_places, f"{out_dir}/places")
    load_rows(ingest.number_batch(batch, ingest.max_id(reviews)), f"{out_dir}/reviews")
    write_json_arrays(ingest.flatten_reviews(details), f"{out_dir}/history_snapshot", mode="append")
    return added


def daily_review_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The daily load of the fetched responses into ``target`` (default: a fresh folder)."""
    return daily_ingest(read_table(spark, tables_dir, "place_details"), read_table(spark, tables_dir, "places"),
                        read_table(spark, tables_dir, "reviews"), target or job_dir(spark, "daily_review_ingest"))


DAILY_REVIEW_INGEST_SQL = """SELECT DISTINCT place_id AS id, 'Banque inconnue' AS nom, CAST(NULL AS VARCHAR) AS location
FROM place_details WHERE len(result.reviews) > 0 AND place_id NOT IN (SELECT id FROM places)"""


def brand_ids_get_or_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand ids after resolving the directory's brand names against the brands of
    the query list; the ids are also stamped on the directory rows."""
    queries = read_table(spark, tables_dir, "search_queries")
    branches = read_table(spark, tables_dir, "branches")
    existing = assign_increasing_ids(queries.select(F.col("bank_name").alias("name")).distinct(), ["name"], 1,
                                     "brand_id").select("brand_id", "name")
    brands = ingest.get_or_create_ids(branches.select(F.col("bank_name").alias("name")), existing)
    out = job_dir(spark, "brand_ids_get_or_create")
    append_rows(brands, f"{out}/brands")
    brands = spark.read.parquet(f"{out}/brands")
    stamped = branches.join(brands.withColumnRenamed("name", "bank_name"), "bank_name")
    append_rows(stamped, f"{out}/branches_with_brand_id")
    return brands


BRAND_IDS_GET_OR_CREATE_SQL = """WITH e AS (SELECT row_number() OVER (ORDER BY name) AS brand_id, name
           FROM (SELECT DISTINCT bank_name AS name FROM search_queries)),
n AS (SELECT DISTINCT bank_name AS name FROM branches
      WHERE bank_name IS NOT NULL AND bank_name NOT IN (SELECT name FROM e))
SELECT brand_id, name FROM e
UNION ALL SELECT (SELECT max(brand_id) FROM e) + row_number() OVER (ORDER BY name), name FROM n"""


def search_hit_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.search_hit_quality(read_table(spark, tables_dir, "place_search"),
                                     read_table(spark, tables_dir, "search_queries"))


SEARCH_HIT_QUALITY_SQL = f"""WITH h AS (SELECT query, place_id, name FROM ({_HITS_SQL})),
q AS (SELECT query, {tokens_sql('bank_name')} AS bt FROM search_queries),
a AS (SELECT h.query, count(*) AS hits, count(DISTINCT h.place_id) AS places,
             count(CASE WHEN q.bt IS NOT NULL AND (h.name IS NULL OR NOT list_has_all({tokens_sql('h.name')}, q.bt))
                        THEN 1 END) AS off
      FROM h LEFT JOIN q ON q.query = h.query GROUP BY h.query),
r AS (SELECT query, count(*) AS responses FROM place_search GROUP BY query)
SELECT r.query, r.responses, coalesce(a.hits, 0) AS hits, coalesce(a.places, 0) AS places,
       CASE WHEN r.query IN (SELECT query FROM search_queries) THEN coalesce(a.off, 0) END AS off_brand
FROM r LEFT JOIN a ON a.query = r.query"""


def fetch_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.fetch_run_summary(read_table(spark, tables_dir, "place_details"))


FETCH_RUN_SUMMARY_SQL = """WITH d AS (SELECT *, CAST(date_trunc('week', timezone('UTC', fetched_at)) AS DATE) AS week_start
           FROM place_details),
w AS (SELECT week_start, count(*) AS responses, count(CASE WHEN result IS NULL THEN 1 END) AS failed,
             CAST(coalesce(sum(len(result.reviews)), 0) AS BIGINT) AS reviews,
             CAST(coalesce(sum(len(list_filter(result.reviews,
                  lambda x: epoch_us(fetched_at) - x.time * 1000000 > 31536000000000))), 0) AS BIGINT) AS late_reviews
      FROM d GROUP BY week_start),
e AS (SELECT place_id, week_start, unnest(result.reviews) AS r FROM d),
f AS (SELECT min(week_start) AS week_start FROM e GROUP BY place_id, r.author_name, r.text, r.time),
n AS (SELECT week_start, count(*) AS new_reviews FROM f GROUP BY week_start)
SELECT w.week_start, responses, failed, reviews, coalesce(new_reviews, 0) AS new_reviews, late_reviews
FROM w LEFT JOIN n ON n.week_start = w.week_start"""


def review_fetch_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late reviews reach the warehouse, per place."""
    return ingest.fetch_delay(read_table(spark, tables_dir, "place_details"))


REVIEW_FETCH_DELAY_SQL = f"""WITH f AS (
  SELECT place_id, author_name, text, time, min(fetched_at) AS first_fetch FROM ({_DETAIL_REVIEWS_SQL})
  WHERE time IS NOT NULL GROUP BY place_id, author_name, text, time),
d AS (SELECT place_id, epoch_us(first_fetch) / 1000000.0 - time AS s FROM f)
SELECT place_id, count(*) AS reviews, avg(s) / 86400 AS avg_delay_days, max(s) / 86400 AS max_delay_days,
       count(CASE WHEN s > 31536000 THEN 1 END) AS late_reviews
FROM d GROUP BY place_id"""
