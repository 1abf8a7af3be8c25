"""A branch directory, and the brands and names of its places, told from landed searches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions.text import coerce_text
from branchlens.operators.ingest import search_hits


def nulls_last(*names: str) -> list:
    """Columns that order rows by ``names`` with NULL after all values, for use in a struct."""
    return [c for name in names for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]


def searched_brands(search: DataFrame, queries: DataFrame) -> DataFrame:
    """``query`` and ``brand`` for every different query that begins with a listed brand,
    ignoring case: the longest such brand, the smallest among brands that differ in case only.

    Each query is joined by its own beginnings, so the brand list isn't searched row by row."""
    brands = queries.groupBy(F.lower("bank_name").alias("start")).agg(F.min("bank_name").alias("brand"))
    text = F.lower("query")
    starts = search.select("query").distinct().select("query", F.explode(F.transform(
        F.sequence(F.lit(0), F.length(text)), lambda n: F.substring(text, F.lit(1), n))).alias("start"))
    return starts.join(brands, "start").groupBy("query").agg(F.max_by("brand", F.length("start")).alias("brand"))


def branch_directory(search: DataFrame, queries: DataFrame) -> DataFrame:
    """One row for every place found: ``place_id``, ``bank_name`` (the brand that most of its
    hits were searched for), and ``branch_name`` and ``address`` of its latest hit.

    Repeated responses count again.  Both aggregates reduce before the shuffle, so a place
    that every search returns adds one row a task."""
    hits = search_hits(search).where(F.col("place_id").isNotNull())
    order = F.struct((-F.unix_micros("fetched_at")).alias("newest"), "query", "position", *nulls_last("name", "formatted_address"))
    latest = hits.groupBy("place_id").agg(F.min(order).alias("hit"))
    counts = hits.join(searched_brands(search, queries), "query").groupBy("place_id", "brand").agg(F.count("*").alias("n"))
    most = counts.groupBy("place_id").agg(F.min(F.struct(-F.col("n"), "brand"))["brand"].alias("bank_name"))
    return latest.join(most, "place_id", "left").select(
        "place_id", "bank_name", F.col("hit.name").alias("branch_name"), F.col("hit.formatted_address").alias("address"))


def resolve_bank_names(branches: DataFrame, search: DataFrame, queries: DataFrame) -> DataFrame:
    """The searched brand that each spelling of ``bank_name`` stands for, by the searches that
    found the places listed under it; how alike the names look doesn't matter.

    Every place votes once for each brand that a search found it under.  ``votes`` counts those
    for the winning brand, ties going to the smallest."""
    listed = branches.where(F.col("bank_name").isNotNull()).select("bank_name", "place_id").distinct()
    found = (search_hits(search).select("query", "place_id").distinct().join(searched_brands(search, queries), "query")
             .select("place_id", "brand").distinct())
    votes = listed.join(found, "place_id").groupBy("bank_name", "brand").agg(F.count("*").alias("votes"))
    best = votes.groupBy("bank_name").agg(F.min(F.struct((-F.col("votes")).alias("most"), "brand")).alias("best"))
    return (listed.groupBy("bank_name").agg(F.count("place_id").alias("places")).join(best, "bank_name", "left")
            .select("bank_name", "best.brand", "places", F.coalesce(-F.col("best.most"), F.lit(0)).alias("votes")))


def name_periods(search: DataFrame) -> DataFrame:
    """Every name of every place with the time from its first hit (``valid_from``) to the first
    hit of the next name (``valid_to``, NULL for the current name).

    Names are compared exactly, hits without one change nothing, and a name that returns
    begins a new period.  Of the hits of one moment the first by query, position and name
    counts."""
    hits = search_hits(search).where("place_id IS NOT NULL AND name IS NOT NULL")
    counted = hits.groupBy("place_id", "fetched_at").agg(F.min(F.struct("query", "position", "name"))["name"].alias("name"))
    by_time = Window.partitionBy("place_id").orderBy("fetched_at")
    begins = counted.withColumn("earlier", F.lag("name").over(by_time)).where("earlier IS NULL OR earlier != name")
    return begins.select("place_id", "name", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_time).alias("valid_to"))


def plan_searches(search: DataFrame) -> DataFrame:
    """The searches worth repeating, in the order in which each adds most places that none
    before it finds: ``step``, ``query``, ``new_places`` and ``found`` so far.

    Queries that differ in case or outer white space are one.  A query's gain only shrinks
    when another takes some of its places.  So each round settles every query that gains
    more than all others at each of its places, and a few rounds do instead of one for each
    query; sorted by gain, they stand in the order of one-by-one choice."""
    # Queries are cleaned once a response, not once a hit, and only the ids of hits are read.
    responses = search.select(coerce_text(F.lower("query")).alias("query"), F.col("results.place_id").alias("found"))
    pairs = (responses.select("query", F.explode(F.array_distinct("found")).alias("place_id"))
             .where(F.col("place_id").isNotNull()).distinct().checkpoint())
    rounds = []
    while not pairs.isEmpty():
        gains = pairs.groupBy("query").agg(F.count("*").alias("new_places"))
        ranked = pairs.join(gains, "query")
        leaders = ranked.groupBy("place_id").agg(F.min(F.struct(-F.col("new_places"), "query"))["query"].alias("query"))
        chosen = (leaders.groupBy("query").agg(F.count("*").alias("leads")).join(gains, "query")
                  .where(F.col("leads") == F.col("new_places")).select("query", "new_places").checkpoint())
        rounds.append(chosen)
        taken = pairs.join(chosen, "query").select("place_id")
        pairs = pairs.join(taken, "place_id", "left_anti").checkpoint()
    if not rounds:
        return pairs.select(F.lit(0).alias("step"), "query", F.lit(0).cast("long").alias("new_places"), F.lit(0).cast("long").alias("found"))
    # One row a query: the list of paid searches.
    order = Window.orderBy(F.desc("new_places"), "query")
    return reduce(DataFrame.union, rounds).select(
        F.row_number().over(order).alias("step"), "query", "new_places", F.sum("new_places").over(order).alias("found"))
