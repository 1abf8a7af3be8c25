"""Hand-offs between jobs: JSON history, CSV files, table reloads and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from branchlens.operators import ingest
from branchlens.session import job_dir
from branchlens.sources import csv_io, json_io
from branchlens.sources.tables_io import ReloadableTable
from branchlens.tables import read_table

BRANCH_SCHEMA = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("bank_name", T.StringType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
ENRICHED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("banque_id", T.StringType()),
    T.StructField("note", T.IntegerType()),
    T.StructField("date_review", T.TimestampType()),
    T.StructField("auteur", T.StringType()),
    T.StructField("commentaire", T.StringType()),
    T.StructField("langue", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("topic", T.StringType()),
])
FACT_EXPORT_COLUMNS = ["review_id", "note", "date_review", "bank_id", "branch_id", "location_id", "sentiment_id"]


def json_history_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetched batch written as a JSON history and read back with its schema."""
    batch = ingest.flatten_reviews(read_table(spark, tables_dir, "place_details"))
    path = json_io.write_json_lines(batch, f"{job_dir(spark, 'json_history_roundtrip')}/history")
    return json_io.read_json_history(spark, path)


JSON_HISTORY_ROUNDTRIP_SQL = """SELECT place_id AS banque_id, r.rating AS note, r.time AS date_review,
       r.author_name AS auteur, r.text AS commentaire
FROM (SELECT place_id, unnest(result.reviews) AS r FROM place_details)"""


def append_history(batch: DataFrame, history_path: str) -> DataFrame:
    """Appends a fetched batch to the JSON history and returns the whole history.

    Earlier files are never rewritten; a missing or corrupt history reads as empty."""
    spark = batch.sparkSession
    json_io.write_json_lines(batch.select(*json_io.HISTORY_SCHEMA.fieldNames()), history_path, mode="append")
    return json_io.read_json_history(spark, history_path)


def csv_branch_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The branch directory written as header CSV and read back with its schema."""
    branches = read_table(spark, tables_dir, "branches").select(*BRANCH_SCHEMA.fieldNames())
    path = csv_io.write_csv(branches, f"{job_dir(spark, 'csv_branch_roundtrip')}/branches_csv")
    return csv_io.read_csv(spark, path, BRANCH_SCHEMA)


CSV_BRANCH_ROUNDTRIP_SQL = "SELECT place_id, bank_name, branch_name, address, latitude, longitude FROM branches"


def handoff_csv(enriched: DataFrame, path: str) -> DataFrame:
    """Hands enriched reviews to the loading step through header CSV files and
    reads them back with the explicit enriched schema."""
    csv_io.write_csv(enriched.select(*ENRICHED_SCHEMA.fieldNames()), path)
    return csv_io.read_csv(enriched.sparkSession, path, ENRICHED_SCHEMA)


def reload_enriched(enriched: DataFrame, table: ReloadableTable) -> DataFrame:
    """Replaces the rows of the enriched table, keeping the table and its views."""
    table.reload(enriched.select(*ENRICHED_SCHEMA.fieldNames()))
    return table.read()


def export_fact(fact: DataFrame, path: str) -> DataFrame:
    """Exports the fact to header CSV files with every value quoted, written in parallel, and
    reads them back."""
    fact = fact.select(*FACT_EXPORT_COLUMNS)
    csv_io.write_quoted_csv(fact, path)
    return csv_io.read_csv(fact.sparkSession, path, fact.schema)
