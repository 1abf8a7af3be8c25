"""Landed API responses: place searches and place details, one response per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HIT = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("formatted_address", T.StringType()),
])
PLACE_SEARCH_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("results", T.ArrayType(HIT)),
])
REVIEW = T.StructType([
    T.StructField("author_name", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("time", T.LongType()),
])
PLACE_DETAILS_SCHEMA = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("result", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("formatted_address", T.StringType()),
        T.StructField("reviews", T.ArrayType(REVIEW)),
    ])),
])


def scan_place_search(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed search responses.  A response without a ``results`` key has NULL results."""
    return spark.read.schema(PLACE_SEARCH_SCHEMA).format(fmt).load(path)


def scan_place_details(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed details responses.  A failed lookup has a NULL result."""
    return spark.read.schema(PLACE_DETAILS_SCHEMA).format(fmt).load(path)
