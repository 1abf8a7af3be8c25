"""Header CSV files that keep every value: quotes doubled, no trimming, NULL apart from ''."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Microseconds and the offset are written, so timestamps read back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_COMMON = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "sep": ",",
    "timestampFormat": TIMESTAMP_FORMAT,
}
_WRITE = dict(_COMMON, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", lineSep="\n")
# On write NULL is an unquoted empty field and '' is "".  On read, the parser hands
# an unquoted empty field over as the null marker below, which no real text holds,
# while "" stays ''.
_READ_NULL_MARKER = "\u0000"
_READ = dict(_COMMON, multiLine="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
             nullValue=_READ_NULL_MARKER, mode="FAILFAST")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Header CSV, comma separated, quotes doubled, no whitespace trimming.  Files are written in
    parallel, each with a header."""
    df.write.mode(mode).options(**_WRITE).csv(path)
    return path


def _quoted(df: DataFrame, name: str) -> Column:
    """The value of a column as a quoted field; nothing at all for NULL."""
    value = F.col(f"`{name}`")
    text = F.date_format(value, TIMESTAMP_FORMAT) if isinstance(df.schema[name].dataType, T.TimestampType) else value.cast("string")
    return F.coalesce(F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))


def write_quoted_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> str:
    """Header CSV like :func:`write_csv` in which every value is quoted and only NULL isn't, for
    readers that tell text from numbers, or '' from NULL, by the quotes.

    Each partition is written to files of at most ``rows_per_file`` rows, as a file with line
    breaks inside its values can only be read by a single task.  Spark's own writer quotes
    either NULL too or only values that need it, so the lines are built as text."""
    header = ",".join('"' + name.replace('"', '""') + '"' for name in df.columns)

    def with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = pa.RecordBatch.from_pydict({"line": [header]})
        yield first
        room = rows_per_file
        for batch in batches:
            while len(batch):
                if not room:
                    yield first
                    room = rows_per_file
                part, batch = batch[:room], batch[room:]
                room -= len(part)
                yield pa.RecordBatch.from_arrays(part.columns, ["line"])

    lines = df.select(F.concat_ws(",", *(_quoted(df, name) for name in df.columns)).alias("line"))
    lines.mapInArrow(with_header, "line string").write.options(lineSep="\n", maxRecordsPerFile=rows_per_file + 1).text(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a header CSV written by :func:`write_csv` or :func:`write_quoted_csv` with an explicit schema."""
    return spark.read.schema(schema).options(**_READ).csv(path)
