"""JSON history files: snapshots of fetched reviews, one JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlens.sources import fs

# One archived review, as fetched: the time stays in Unix seconds.
HISTORY_SCHEMA = T.StructType([
    T.StructField("banque_id", T.StringType()),
    T.StructField("note", T.IntegerType()),
    T.StructField("date_review", T.LongType()),
    T.StructField("auteur", T.StringType()),
    T.StructField("commentaire", T.StringType()),
])


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: str | None = None) -> str:
    """Writes rows as JSON Lines (one object per line), UTF-8 unescaped; with
    ``partition_by``, in a folder for each value of that column."""
    writer = df.write.mode(mode).option("ignoreNullFields", "false")
    (writer.partitionBy(partition_by) if partition_by else writer).json(path)
    return path


def write_json_arrays(df: DataFrame, path: str, mode: str = "errorifexists", records: int = 1000) -> str:
    """Writes rows as JSON arrays of up to ``records`` objects, one array a line, UTF-8 unescaped."""
    part = F.floor(F.monotonically_increasing_id() / records)
    arrays = (df.select(part.alias("part"), F.struct(*df.columns).alias("record")).groupBy("part")
              .agg(F.to_json(F.collect_list("record"), {"ignoreNullFields": "false"}).alias("value")))
    arrays.select("value").write.mode(mode).text(path)
    return path


def read_json_history(spark: SparkSession, path: str, schema: T.StructType = HISTORY_SCHEMA,
                      multi_line: bool = False) -> DataFrame:
    """Reads a history with an explicit schema.  A missing path, an empty file or a
    truncated file yields no rows instead of an error or a spurious row.  Lines hold an object or an array of objects; a file that is
    one array over several lines needs ``multi_line``."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("multiLine", multi_line).option("mode", "DROPMALFORMED")
            .option("encoding", "UTF-8").json(path))
