"""Branch directories exported as CSV files, and warehouse tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Headers of the exported branch directory and the column each one becomes.
DIRECTORY_HEADERS = {"Bank Name": "bank_name", "Branch Name": "branch_name", "Place ID": "place_id",
                     "Address": "address"}
DIRECTORY_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for h in DIRECTORY_HEADERS])
RATED_DIRECTORY_SCHEMA = T.StructType([
    T.StructField("bank_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("user_ratings_total", T.IntegerType()),
])
_CSV = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}


def scan_branch_directory_csv(spark: SparkSession, path: str) -> DataFrame:
    """An exported directory (``Bank Name, Branch Name, Place ID, Address``) as
    directory rows; the coordinates it lacks are NULL."""
    raw = spark.read.schema(DIRECTORY_SCHEMA).options(**_CSV).csv(path)
    return raw.withColumnsRenamed(DIRECTORY_HEADERS).select(
        "place_id", "bank_name", "branch_name", "address",
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"))


def scan_rated_directory_csv(spark: SparkSession, path: str, unrated_as_null: bool = True) -> DataFrame:
    """A directory with place ratings.  A rating of 0.0 means the place is unrated
    and becomes NULL unless ``unrated_as_null`` is false."""
    raw = spark.read.schema(RATED_DIRECTORY_SCHEMA).options(**_CSV).csv(path)
    if unrated_as_null:
        raw = raw.withColumn("rating", F.when(F.col("rating") != 0.0, F.col("rating")))
    return raw


def scan_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """A database table read in parallel ranges of a numeric column when one is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()
