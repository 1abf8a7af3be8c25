"""The warehouse as a whole: weekly runs that can be repeated, and the replay of missed weeks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchlens.functions.time import week_start
from branchlens.operators import ingest
from branchlens.operators.banks import attribute_to_banks, place_banks
from branchlens.plans import enrich, io, model
from branchlens.sources import fs
from branchlens.sources.json_io import write_json_lines
from branchlens.sources.tables_io import materialize

class Warehouse:
    """Place and review tables that runs add to: the tables given, which are never changed,
    and the loads below ``root``.

    A load counts once its ledger entry is written, which is the last thing a run does, so a
    run that stops half-way leaves nothing behind that later runs would read.  The entry lists
    the responses loaded; they aren't loaded again."""

    def __init__(self, places: DataFrame, reviews: DataFrame, root: str):
        self.spark, self.root = places.sparkSession, root.rstrip("/")
        self.given = {"places": places, "reviews": reviews}

    def _loads(self) -> list[str]:
        return [name for name, path in fs.subfolders(self.spark, f"{self.root}/ledger") if fs.exists(self.spark, f"{path}/_SUCCESS")]

    def _loaded(self, table: str) -> DataFrame | None:
        paths = [f"{self.root}/{table}/{load}" for load in self._loads()]
        return self.spark.read.parquet(*paths) if paths else None

    def table(self, name: str) -> DataFrame:
        """All rows of ``places`` or ``reviews``."""
        given, loaded = self.given[name], self._loaded(name)
        return given if loaded is None else given.unionByName(loaded.select(*given.columns))

    def load(self, search: DataFrame, details: DataFrame) -> DataFrame:
        """Inserts unseen places, then appends the reviews of responses not loaded before under
        new ids.  Returns the reviews appended."""
        load = f"load-{uuid.uuid4().hex}"
        ingest.new_places_from_hits(search, self.table("places")).write.parquet(f"{self.root}/places/{load}")
        marked = details.withColumn("response", F.sha2(F.to_json(F.struct(*details.columns)), 256))
        ledger = self._loaded("ledger")
        new = marked if ledger is None else marked.join(ledger.select("response"), "response", "left_anti")
        batch = ingest.number_batch(ingest.review_batch(new), ingest.max_id(self.table("reviews")), unrated_last=True)
        batch.write.parquet(f"{self.root}/reviews/{load}")
        new.select("response").distinct().write.parquet(f"{self.root}/ledger/{load}")
        return self.spark.read.parquet(f"{self.root}/reviews/{load}")


def publish_models(spark: SparkSession, star: dict[str, DataFrame], folder: str) -> None:
    """Makes the models written to ``folder`` the rows of catalog tables with their names,
    which stay from run to run, and so do views on them."""
    for name in star:
        enrich.lasting_table(spark, name).point_to(f"{folder}/{name}")


def refresh(warehouse: Warehouse, search: DataFrame, details: DataFrame, branches: DataFrame, weights: DataFrame,
            lexicon: DataFrame, topic_store: str, table: str = "avis_enrichi") -> DataFrame:
    """One weekly run: loads the landed responses, adds language, sentiment and topic to every
    review, reloads ``table`` with them, rebuilds staging, dimensions and fact, and publishes all
    of them and each bank's rating.

    Returns per bank ``reviews``, ``new_reviews`` (those of this run's load) and ``avg_note``.  A
    review counts once however often it is fetched, so running again on the same responses
    changes neither ``reviews`` nor ``avg_note``."""
    spark = warehouse.spark
    added = warehouse.load(search, details)
    reviews = warehouse.table("reviews")
    run = enrich.TopicRun(reviews, store=topic_store)
    enriched, _ = enrich.enrich_reviews(reviews, weights, lexicon, run=run)
    stored = io.reload_enriched(enriched, enrich.lasting_table(spark, table))
    folder = f"{warehouse.root}/models/{uuid.uuid4().hex}"
    star = model.build_star(stored, branches, folder)
    publish_models(spark, star, folder)
    # Ids of a load are above all earlier ones.
    is_new = F.col("id") >= F.lit(added.agg(F.min("id")).first()[0])
    per_place = star["stg_avis_clean"].groupBy("banque_id").agg(
        F.count("*").alias("reviews"), F.count(F.when(is_new, 1)).alias("new_reviews"), F.count("note").alias("rated"), F.sum("note").alias("notes"))
    per_bank = attribute_to_banks(per_place, place_banks(branches)).groupBy("bank_name").agg(
        F.sum("reviews").alias("reviews"), F.sum("new_reviews").alias("new_reviews"), F.try_divide(F.sum("notes"), F.sum("rated")).alias("avg_note"))
    return materialize(per_bank, "bank_ratings", "table", f"{folder}/bank_ratings")


def replay_weeks(search: DataFrame, details: DataFrame, places: DataFrame, reviews: DataFrame, root: str) -> DataFrame:
    """Loads all landed weeks as if each had run on its Monday, oldest first, and logs what each
    added: ``week_start``, ``new_places``, ``new_reviews``, and both tables' sizes after it.

    One pass does for all weeks: a place is new in the week of its first hit, and ids rise with
    the fetch time.  Below ``root``, the new ``places``, the new ``reviews`` and the JSON
    ``history`` have a folder for each week."""
    spark = search.sparkSession
    new_places = ingest.insert_if_absent(ingest.flatten_places(search), places, "id", "id", ["fetched_at", "query", "position"])
    new_places.select("id", "nom", "location", week_start("fetched_at").alias("week")).write.partitionBy("week").parquet(f"{root}/places")
    numbered = ingest.number_batch(ingest.review_batch(details), ingest.max_id(reviews), keep=("fetched_at",))
    numbered.withColumn("week", week_start("fetched_at")).drop("fetched_at").write.partitionBy("week").parquet(f"{root}/reviews")
    history = ingest.detail_reviews(details).select(
        F.col("place_id").alias("banque_id"), F.col("rating").alias("note"), F.col("time").alias("date_review"), F.col("author_name").alias("auteur"),
        F.col("text").alias("commentaire"), week_start("fetched_at").alias("week"))
    write_json_lines(history, f"{root}/history", partition_by="week")

    def added(name: str, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, week date").parquet(f"{root}/{name}").groupBy("week").agg(F.count("*").alias(f"new_{name}"))

    weeks = search.select(week_start("fetched_at").alias("week")).union(details.select(week_start("fetched_at"))).distinct()
    log = (weeks.join(added("places", "id string"), "week", "left").join(added("reviews", "id long"), "week", "left")
           .fillna(0, ["new_places", "new_reviews"]))
    so_far = Window.orderBy("week")  # one row a week
    return log.select(F.col("week").alias("week_start"), "new_places", "new_reviews",
                      (F.sum("new_places").over(so_far) + places.count()).alias("total_places"),
                      (F.sum("new_reviews").over(so_far) + reviews.count()).alias("total_reviews"))
