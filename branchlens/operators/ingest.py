"""Ingest: flattening landed responses, matching search hits, loading new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions.geo import haversine_m, latitude_band
from branchlens.functions.text import tokenize
from branchlens.functions.time import epoch_to_timestamp, timestamp_to_epoch, week_start
from branchlens.operators.ids import assign_increasing_ids

# Name given to a place known only from its reviews.
UNKNOWN_PLACE_NAME = "Banque inconnue"


def search_hits(search: DataFrame) -> DataFrame:
    """One row per element of ``results``, with its 0-based position; NULL or empty
    results give none.  Repeated responses repeat their hits."""
    return search.select("query", "fetched_at", F.posexplode("results").alias("position", "hit")).select(
        "query", "fetched_at", "position", "hit.place_id", "hit.name", "hit.formatted_address")


def flatten_places(search: DataFrame) -> DataFrame:
    """One place row per hit: id, name (NULL stays NULL) and address ('' when NULL)."""
    return search_hits(search).select(
        "query", "fetched_at", "position", F.col("place_id").alias("id"), F.col("name").alias("nom"),
        F.coalesce("formatted_address", F.lit("")).alias("location"))


def first_n_hits(search: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` hits of each response, cut before exploding."""
    return search.select("query", "fetched_at",
                         F.posexplode(F.slice("results", 1, n)).alias("position", "hit")).select(
        "query", "fetched_at", "position", "hit.place_id", "hit.name", "hit.formatted_address")


def detail_reviews(details: DataFrame) -> DataFrame:
    """One row per review element with the response's place and time and the
    element's position; NULL results or reviews and empty lists give none."""
    return details.select("place_id", "fetched_at",
                          F.posexplode("result.reviews").alias("position", "r")).select(
        "place_id", "fetched_at", "position", "r.author_name", "r.rating", "r.text", "r.time")


def flatten_reviews(details: DataFrame) -> DataFrame:
    """Review records as the JSON history stores them (time in Unix seconds)."""
    return detail_reviews(details).select(
        F.col("place_id").alias("banque_id"), F.col("rating").alias("note"), F.col("time").alias("date_review"),
        F.col("author_name").alias("auteur"), F.col("text").alias("commentaire"))


def history_records(reviews: DataFrame) -> DataFrame:
    """Stored reviews as history records: the timestamp back in Unix seconds."""
    return reviews.select("banque_id", "note", timestamp_to_epoch("date_review").alias("date_review"),
                          "auteur", "commentaire")


def latest_in_week(details: DataFrame) -> DataFrame:
    """Details responses at the latest fetch time of their place and UTC week; all
    rows tied at that time are kept."""
    weeks = details.withColumn("_week", week_start("fetched_at"))
    latest = weeks.groupBy("place_id", "_week").agg(F.max("fetched_at").alias("fetched_at"))
    return weeks.join(latest, ["place_id", "_week", "fetched_at"], "left_semi")


def attach_details(search: DataFrame, details: DataFrame) -> DataFrame:
    """Every hit with the reviews of its place's latest details response in the
    hit's UTC week.  A place found by two queries contributes its reviews twice."""
    hits = search_hits(search).withColumn("_week", week_start("fetched_at"))
    latest = latest_in_week(details).select("place_id", "_week", "result")
    joined = hits.join(latest, ["place_id", "_week"])
    return joined.select(
        "query", F.col("fetched_at").alias("hit_fetched_at"), "place_id", "name", "formatted_address",
        F.explode("result.reviews").alias("r")).select(
        "query", "hit_fetched_at", "place_id", "name", "formatted_address",
        "r.author_name", "r.rating", "r.text", "r.time")


def reviews_wide(search: DataFrame, details: DataFrame, queries: DataFrame) -> DataFrame:
    """Reviews with their search context: searched brand, hit name and address."""
    pairs = attach_details(search, details)
    # The query list is a hand-written table (one row per brand and city).
    brands = queries.select("query", F.col("bank_name").alias("bank"))
    return pairs.join(brands, "query", "left").select(
        "bank", F.col("name").alias("branch"), F.col("formatted_address").alias("address"),
        F.col("text").alias("review"), "rating", F.col("time").alias("review_date"))


def within_radius(places: DataFrame, lat: float, lon: float, meters: float,
                  lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """Rows within ``meters`` of a point (haversine, boundary included), with the
    distance.  A latitude band that the scan can push down comes first."""
    lo, hi = latitude_band(lat, meters)
    band = places.where(F.col(lat_col).between(lo, hi) & F.col(lon_col).isNotNull())
    return (band.withColumn("distance_m", haversine_m(lat_col, lon_col, lat, lon))
            .where(F.col("distance_m") <= meters))


def searched_token_counts(rows: DataFrame, queries: DataFrame) -> DataFrame:
    """``token`` and the number of directory rows (``_ptok``) that hold it, of the tokens in
    ``queries`` (``_qtok``) only: a directory has about as many other tokens as addresses."""
    searched = queries.select(F.explode("_qtok").alias("token")).distinct()
    return (rows.select(F.explode("_ptok").alias("token")).join(searched, "token", "left_semi")
            .groupBy("token").agg(F.count(F.lit(1)).alias("_df")))


def match_places(places: DataFrame, queries: DataFrame) -> DataFrame:
    """Distinct (query, place_id) pairs where every query token is among the tokens
    of the place's bank name, branch name and address.

    Each query is joined only on its rarest token (by the number of directory rows
    holding it), then the full token test runs on those candidates.  A query
    without any token matches nothing."""
    text = F.concat_ws(" ", "bank_name", "branch_name", "address")
    rows = (places.where(F.col("place_id").isNotNull())
            .select("place_id", F.array_distinct(tokenize(text)).alias("_ptok")))
    q = queries.select("query", F.array_distinct(tokenize("query")).alias("_qtok"))
    freq = searched_token_counts(rows, q)
    anchors = (q.select("query", "_qtok", F.explode("_qtok").alias("token"))
               .join(freq, "token", "left")
               .groupBy("query", "_qtok")
               .agg(F.min(F.struct(F.coalesce("_df", F.lit(0)).alias("f"), F.col("token").alias("t")))
                    .alias("_a"))
               .select("query", "_qtok", F.col("_a.t").alias("token")))
    cand = rows.select("place_id", "_ptok", F.explode("_ptok").alias("token")).join(anchors, "token")
    return (cand.where(F.size(F.array_except("_qtok", "_ptok")) == 0)
            .select("query", "place_id").distinct())


def insert_if_absent(rows: DataFrame, target: DataFrame, key: str, target_key: str, order: list) -> DataFrame:
    """Rows whose key is not in ``target`` yet, the first per key in ``order``.
    Existing keys are never updated."""
    w = Window.partitionBy(key).orderBy(*order)
    first = rows.where(F.col(key).isNotNull()).withColumn("_rn", F.row_number().over(w)) \
        .where(F.col("_rn") == 1).drop("_rn")
    known = target.select(F.col(target_key).alias(key))
    return first.join(known, key, "left_anti")


def new_places_from_hits(search: DataFrame, places: DataFrame) -> DataFrame:
    """Search hits of places not yet loaded: first hit per id by fetch time, query
    and position."""
    hits = flatten_places(search)
    new = insert_if_absent(hits, places, "id", "id", ["fetched_at", "query", "position"])
    return new.select("id", "nom", "location")


def places_from_reviews(details: DataFrame, default_name: str = UNKNOWN_PLACE_NAME) -> DataFrame:
    """One place per reviewed id: the name of its latest response with reviews;
    among ties the greatest non-NULL name; the default when none is known."""
    reviewed = details.where(F.size("result.reviews") > 0)
    latest = reviewed.groupBy("place_id").agg(
        F.max(F.struct("fetched_at", F.col("result.name").alias("name"))).alias("_l"))
    return latest.select(F.col("place_id").alias("id"),
                         F.coalesce(F.col("_l.name"), F.lit(default_name)).alias("nom"))


def ingest_counts(details: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews in the fetched batch and the review total after appending them."""
    batch = details.select(F.coalesce(F.size("result.reviews"), F.lit(0)).cast("long").alias("_new"),
                           F.lit(0).cast("long").alias("_old"))
    stored = reviews.select(F.lit(0).cast("long").alias("_new"), F.lit(1).cast("long").alias("_old"))
    # size() of a NULL array is -1 under legacy settings; count only real lists.
    batch = batch.withColumn("_new", F.greatest("_new", F.lit(0)))
    tot = batch.unionByName(stored).agg(F.sum("_new").alias("new_reviews"), F.sum("_old").alias("_old"))
    return tot.select(F.coalesce("new_reviews", F.lit(0)).alias("new_reviews"),
                      (F.coalesce("new_reviews", F.lit(0)) + F.coalesce("_old", F.lit(0))).alias("total_reviews"))


def review_batch(details: DataFrame) -> DataFrame:
    """Fetched reviews as rows of the review table (time converted), with the
    ordering columns that id assignment uses."""
    return detail_reviews(details).select(
        "fetched_at", "place_id", "position",
        F.col("place_id").alias("banque_id"), F.col("rating").alias("note"),
        epoch_to_timestamp("time").alias("date_review"), F.col("author_name").alias("auteur"),
        F.col("text").alias("commentaire"))


# Id order of fetched reviews: response time, place, position in the list, then
# the review's own values, so that differing responses landed at the same time get
# a fixed order too (only identical rows tie).
BATCH_ORDER = ("fetched_at", "place_id", "position", "note", "auteur", "commentaire", "date_review")


def number_batch(batch: DataFrame, max_existing_id: int, keep: tuple[str, ...] = (), unrated_last: bool = False) -> DataFrame:
    """Ids above ``max_existing_id`` that increase with (fetched_at, place_id, position).
    The columns in ``keep`` stay too.  With ``unrated_last``, of copies that agree in all this
    a rated one comes before one without a note."""
    order = [F.col(c).asc_nulls_last() if unrated_last and c == "note" else F.col(c).asc_nulls_first() for c in BATCH_ORDER]
    numbered = assign_increasing_ids(batch, order, max_existing_id + 1)
    return numbered.select("id", "banque_id", "note", "date_review", "auteur", "commentaire", *keep)


def max_id(df: DataFrame, col: str = "id") -> int:
    """The largest id of a table (0 when empty): one aggregated value."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def get_or_create_ids(names: DataFrame, existing: DataFrame, name_col: str = "name",
                      id_col: str = "brand_id") -> DataFrame:
    """Resolves names to ids by exact comparison; unseen names get the next ids
    after the existing maximum, in code-point order.  Returns every id after the run."""
    known = existing.select(id_col, name_col)
    new = (names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
           .join(known.select(name_col), name_col, "left_anti"))
    start = max_id(known, id_col) + 1
    created = assign_increasing_ids(new, [name_col], start, id_col).select(id_col, name_col)
    return known.unionByName(created)


def fetch_run_summary(details: DataFrame, late_after_s: int = 365 * 86400) -> DataFrame:
    """Per weekly run: responses, failed lookups, review elements, reviews never seen
    in an earlier run, and reviews posted long before the fetch."""
    runs = details.withColumn("week_start", week_start("fetched_at"))
    fetched_us = F.unix_micros("fetched_at")
    late_us = F.lit(late_after_s * 1_000_000)
    per_row = runs.select(
        "week_start", F.col("result").isNull().alias("_failed"),
        F.coalesce(F.size("result.reviews"), F.lit(0)).alias("_n"),
        F.coalesce(F.size(F.filter("result.reviews",
                                   lambda r: (fetched_us - r["time"] * 1_000_000) > late_us)),
                   F.lit(0)).alias("_late"))
    per_week = per_row.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("responses"), F.count(F.when(F.col("_failed"), 1)).alias("failed"),
        F.sum(F.greatest("_n", F.lit(0))).cast("long").alias("reviews"),
        F.sum(F.greatest("_late", F.lit(0))).cast("long").alias("late_reviews"))
    first_seen = (runs.select("place_id", "week_start", F.explode("result.reviews").alias("r"))
                  .groupBy("place_id", "r.author_name", "r.text", "r.time")
                  .agg(F.min("week_start").alias("week_start"))
                  .groupBy("week_start").agg(F.count(F.lit(1)).alias("new_reviews")))
    return (per_week.join(first_seen, "week_start", "left")
            .select("week_start", "responses", "failed", "reviews",
                    F.coalesce("new_reviews", F.lit(0)).alias("new_reviews"), "late_reviews"))


def search_hit_quality(search: DataFrame, queries: DataFrame) -> DataFrame:
    """Per query: responses, hits, distinct places, and hits whose name lacks a token
    of the searched brand (NULL when the query is not in the query list)."""
    # The query list is a hand-written table.
    brands = queries.select("query", tokenize("bank_name").alias("_btok"))
    hits = search_hits(search).join(brands, "query", "left")
    off = F.col("name").isNull() | (F.size(F.array_except("_btok", tokenize("name"))) > 0)
    per_hit = hits.groupBy("query").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("place_id").alias("places"),
        F.count(F.when(F.col("_btok").isNotNull() & off, 1)).alias("_off"))
    responses = search.groupBy("query").agg(F.count(F.lit(1)).alias("responses"))
    known = queries.select("query", F.lit(1).alias("_listed"))
    out = responses.join(per_hit, "query", "left").join(known, "query", "left")
    return out.select(
        "query", "responses", F.coalesce("hits", F.lit(0)).alias("hits"),
        F.coalesce("places", F.lit(0)).alias("places"),
        F.when(F.col("_listed").isNotNull(), F.coalesce("_off", F.lit(0))).alias("off_brand"))


def fetch_delay(details: DataFrame, late_after_s: int = 365 * 86400) -> DataFrame:
    """Per place: distinct fetched reviews with a posting time, and the average and
    longest delay in days between posting and the first response that carried the
    review, with how many came later than ``late_after_s``.  A review is identified
    by (place, author, text, time), NULLs equal."""
    firsts = (detail_reviews(details).where(F.col("time").isNotNull())
              .groupBy("place_id", "author_name", "text", "time")
              .agg(F.min("fetched_at").alias("_first")))
    delay = F.unix_micros("_first") / F.lit(1_000_000.0) - F.col("time")
    per = firsts.withColumn("_delay_s", delay).groupBy("place_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("_delay_s").alias("_avg"), F.max("_delay_s").alias("_max"),
        F.count(F.when(F.col("_delay_s") > late_after_s, 1)).alias("late_reviews"))
    return per.select("place_id", "reviews", (F.col("_avg") / 86400).alias("avg_delay_days"),
                      (F.col("_max") / 86400).alias("max_delay_days"), "late_reviews")
