"""Streaming jobs over landed responses and the review table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlens.operators import ingest, staging
from branchlens.operators.banks import place_banks
from branchlens.functions.time import week_start
from branchlens.sources import fs, landed
from branchlens.streaming import batches

BATCH_COL = "micro_batch"


def stream_files(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A file table (a folder of files, or a single file) read as a stream.

    New files landing in the folder become new micro-batches, oldest first."""
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, path):
        parent, name = fs.parent_and_name(spark, path)
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(path)


def run_available(writer) -> None:
    """Processes everything available now, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_batches(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Gives everything available now to ``step``, batch by batch, from where the last run stopped."""
    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step))


def publish_batches(sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each micro-batch's rows to a new attempt
    folder of that batch; readers use the newest committed attempt, so a replayed
    batch replaces its rows instead of adding to them."""
    def write(df: DataFrame, batch_id: int) -> None:
        batches.write_attempt(df, sink, batch_id, BATCH_COL)
    return write


def latest_per_key(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest published row of every key in a batch-partitioned sink."""
    rows = batches.read_committed(spark, sink, BATCH_COL)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", BATCH_COL)


# Weekly review volume ---------------------------------------------------------------------------


def weekly_volume_stream(reviews: DataFrame, sink: str, checkpoint: str) -> None:
    """Counts reviews per ISO week as they stream in.  There is no watermark: a
    review posted years ago still updates its own week.  The state holds one row
    per week."""
    counts = (reviews.where(F.col("date_review").isNotNull())
              .groupBy(week_start("date_review").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("reviews")))
    run_available(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(publish_batches(sink)))


# First copy of every review ---------------------------------------------------------------------


def dedup_stream(reviews: DataFrame, out: str, checkpoint: str,
                 then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Appends the first copy of every review key to the table at ``out``: the one with the
    lowest id in the batch that brings the key.

    A streaming aggregate keeps, per key, the lowest-id row seen so far in Spark's
    state store, for the whole stream (copies can arrive years later).  The row is
    stamped with the time of the micro-batch that brought it, which streaming fixes
    per batch and keeps on replay; a key is emitted only by the batch that brought its first
    copy, so later copies, even with lower ids, replays and restarts emit nothing twice.  ``then`` gets
    each batch's first copies, for work that must follow them batch by batch."""
    keys = list(staging.REVIEW_KEY)
    cols = list(reviews.columns)
    stamped = reviews.withColumn("_batch_time", F.current_timestamp())
    per_key = stamped.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        F.min(F.struct(*[F.col(c) for c in ["id"] + [c for c in cols if c != "id"]], "_batch_time")).alias("_first"),
        F.min("_batch_time").alias("_began"),
        F.max("_batch_time").alias("_touched"))

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.where(F.col("_began") == F.col("_touched")).select(
            *[F.col(f"_first.{c}").alias(c) for c in cols])
        path = batches.write_attempt(firsts, out, batch_id, BATCH_COL)
        if then is not None:
            then(batch.sparkSession.read.parquet(path), batch_id)

    run_available(per_key.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(write))


def first_copies(spark: SparkSession, out: str) -> DataFrame:
    rows = batches.read_committed(spark, out, BATCH_COL)
    return rows.drop(BATCH_COL)


# Landed details responses -------------------------------------------------------------------------


def fetch_monitor_stream(details: DataFrame, sink: str, checkpoint: str) -> None:
    """Per run week: responses, failed lookups, responses without reviews, reviews."""
    n = F.coalesce(F.size("result.reviews"), F.lit(0))
    per_row = details.select(
        week_start("fetched_at").alias("week_start"),
        F.col("result").isNull().alias("_failed"),
        (F.col("result").isNotNull() & (n <= 0)).alias("_empty"),
        F.greatest(n, F.lit(0)).alias("_n"))
    agg = per_row.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("responses"), F.count(F.when(F.col("_failed"), 1)).alias("failed"),
        F.count(F.when(F.col("_empty"), 1)).alias("no_reviews"), F.sum("_n").cast("long").alias("reviews"))
    run_available(agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(publish_batches(sink)))


# Average rating per bank -------------------------------------------------------------------------


def bank_totals_step(branches: DataFrame, sink: str) -> Callable[[DataFrame, int], None]:
    """Adds one batch of first copies to the running per-bank totals.

    The totals after batch n are written as their own snapshot: the snapshot of the
    latest earlier batch plus this batch's counts.  A replayed batch starts again
    from the same earlier snapshot, so it never counts twice.  A snapshot holds one
    row per bank."""
    banks = place_banks(branches).withColumnRenamed("place_id", "banque_id")

    def step(firsts: DataFrame, batch_id: int) -> None:
        spark = firsts.sparkSession
        staged = staging.drop_empty_text(firsts)
        counts = (staged.join(banks, "banque_id", "left").groupBy("bank_name")
                  .agg(F.count(F.lit(1)).alias("reviews"), F.count("note").alias("rated"),
                       F.sum("note").alias("note_sum")))
        previous = batches.latest_batch_before(spark, sink, BATCH_COL, batch_id)
        if previous is not None:
            counts = counts.unionByName(spark.read.parquet(previous))
        totals = counts.groupBy("bank_name").agg(F.sum("reviews").alias("reviews"),
                                                 F.sum("rated").alias("rated"),
                                                 F.sum("note_sum").alias("note_sum"))
        batches.write_attempt(totals, sink, batch_id, BATCH_COL)

    return step


def bank_rating(spark: SparkSession, sink: str) -> DataFrame:
    """The per-bank totals of the newest snapshot."""
    snaps = batches.committed(spark, sink, BATCH_COL)
    latest = spark.read.parquet(snaps[max(snaps)])
    return latest.select("bank_name", "reviews", "rated",
                         F.when(F.col("rated") > 0, F.col("note_sum") / F.col("rated")).alias("avg_note"))


# Incremental ingest --------------------------------------------------------------------------------


def insert_places_step(places: DataFrame, added: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` step that inserts the batch's unseen search-hit places into ``added``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        known = places.select("id")
        earlier = batches.read_committed(batch.sparkSession, added, BATCH_COL, before=batch_id)
        if earlier is not None:
            known = known.unionByName(earlier.select("id"))
        batches.write_attempt(ingest.new_places_from_hits(batch, known), added, batch_id, BATCH_COL)

    return write


def append_reviews_step(base_max_id: int, added: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` step that appends every review fetched in the batch to ``added``.

    Each batch starts above the highest id of the batches before it and numbers its rows
    in (fetched_at, place_id, position) order, so a replayed batch gets the same ids and
    replaces its earlier attempt.  The highest id is kept with each batch, so earlier rows
    aren't read again."""
    highest_ids = f"{added}_highest_id"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = batches.latest_batch_before(spark, highest_ids, BATCH_COL, batch_id)
        highest = spark.read.parquet(previous).first()[0] if previous else base_max_id
        path = batches.write_attempt(ingest.number_batch(ingest.review_batch(batch), highest), added, batch_id, BATCH_COL)
        count = spark.read.parquet(path).count()
        batches.write_attempt(spark.range(1).select(F.lit(highest + count).alias("highest_id")), highest_ids, batch_id, BATCH_COL)

    return write


def ingest_streams(spark: SparkSession, search_path: str, details_path: str, places: DataFrame,
                   reviews: DataFrame, out_dir: str) -> DataFrame:
    """Processes newly landed search and details responses: unseen places first,
    then the reviews.  Returns every review row the streams have added so far."""
    search = stream_files(spark, search_path)
    details = stream_files(spark, details_path)
    run_batches(search, insert_places_step(places, f"{out_dir}/places_added"), f"{out_dir}/_checkpoints/places")
    run_batches(details, append_reviews_step(ingest.max_id(reviews), f"{out_dir}/reviews_added"), f"{out_dir}/_checkpoints/reviews")
    added = batches.read_committed(spark, f"{out_dir}/reviews_added", BATCH_COL)
    return added.select("id", "banque_id", "note", "date_review", "auteur", "commentaire")


def added_places(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every place the ingest streams have inserted so far."""
    return batches.read_committed(spark, f"{out_dir}/places_added", BATCH_COL).select("id", "nom", "location")


# Landed JSON texts --------------------------------------------------------------------------------

# Without a format, times may have any number of decimals.
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed"}


def parse_landed(texts: DataFrame, schema: T.StructType) -> DataFrame:
    """The landed texts (``value``) as responses, with ``raw`` holding a text that isn't a whole
    response and NULL for all others."""
    parsed = F.from_json("value", T.StructType([*schema.fields, T.StructField("malformed", T.StringType())]), JSON_OPTIONS)
    return texts.select("value", parsed.alias("response")).select(
        "response.*", F.when(F.col("response").isNull() | F.col("response.malformed").isNotNull(), F.col("value")).alias("raw")).drop("malformed")


def keep_malformed(step: Callable[[DataFrame, int], None], malformed: str) -> Callable[[DataFrame, int], None]:
    """``step`` for the whole responses of each batch; malformed texts go to the table ``malformed``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batches.write_attempt(batch.where("raw IS NOT NULL").select("raw"), malformed, batch_id, BATCH_COL)
        step(batch.where("raw IS NULL").drop("raw"), batch_id)

    return write


def land_json_streams(spark: SparkSession, search_path: str, details_path: str, places: DataFrame, reviews: DataFrame,
                      out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Loads the JSON texts landed since the last run, one response a line: unseen places first,
    then the reviews under new ids.

    A malformed text is kept unchanged in ``malformed_search`` or ``malformed_details`` and costs
    no other text its rows.  A run that stops is resumed after its last finished batch, and a
    batch that was half done is replaced."""
    steps = {"search": (search_path, landed.PLACE_SEARCH_SCHEMA, insert_places_step(places, f"{out_dir}/places_added")),
             "details": (details_path, landed.PLACE_DETAILS_SCHEMA, append_reviews_step(ingest.max_id(reviews), f"{out_dir}/reviews_added"))}
    for name, (path, schema, step) in steps.items():
        texts = stream_files(spark, path, T.StructType([T.StructField("value", T.StringType())]), max_files_per_trigger, fmt="text")
        run_batches(parse_landed(texts, schema), keep_malformed(step, f"{out_dir}/malformed_{name}"), f"{out_dir}/_checkpoints/{name}")


def landed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything loaded so far: reviews, and ``malformed`` texts as ``raw``."""
    review = ["banque_id", "note", "date_review", "auteur", "commentaire"]
    rows = batches.read_committed(spark, f"{out_dir}/reviews_added", BATCH_COL).select(
        F.lit(False).alias("malformed"), *review, F.lit(None).cast("string").alias("raw"))
    for name in ("search", "details"):
        texts = batches.read_committed(spark, f"{out_dir}/malformed_{name}", BATCH_COL)
        rows = rows.unionByName(texts.select(F.lit(True).alias("malformed"), "raw"), allowMissingColumns=True)
    return rows
