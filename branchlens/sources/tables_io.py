"""Writing warehouse tables as Parquet datasets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet dataset at ``path`` and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def append_rows(df: DataFrame, path: str) -> str:
    """Append rows to a Parquet dataset; existing files are never rewritten."""
    df.write.mode("append").parquet(path)
    return path


def replace_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Drops and recreates the catalog table ``name`` with the frame's schema and rows.

    The rows go to a fresh version folder under ``root`` first; the table is then
    dropped (its files stay, as for any table with its own location) and created
    over the new folder, so a failed write leaves the old table untouched."""
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version}'")
    return spark.table(name)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a model as a temporary view, or as a table written to ``path`` and
    registered as a view over the written files."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        write_table(df, path)
        out = spark.read.parquet(path)
        out.createOrReplaceTempView(name)
        return out
    raise ValueError(f"kind must be view or table, not {kind!r}")


class ReloadableTable:
    """A catalog table whose rows can be replaced while the table itself stays.

    Each reload writes the new rows into a fresh version folder under ``root``
    and only then points the table at it (``ALTER TABLE ... SET LOCATION``), so a
    failed write leaves the previous rows in place, never an empty or partial
    table.  Views defined in SQL over the table name resolve it when they run, so
    they survive every reload."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def reload(self, df: DataFrame) -> str:
        """Replace the rows with ``df``'s; creates the table if it is absent."""
        version = f"{self.root}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(version)
        return self.point_to(version)

    def point_to(self, version: str) -> str:
        """Make the rows already written to the folder ``version`` those of the table."""
        if self.exists():
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{version}'")
        else:
            self.spark.sql(f"CREATE TABLE {self.name} USING parquet LOCATION '{version}'")
        self.spark.sql(f"REFRESH TABLE {self.name}")
        return version

    def read(self) -> DataFrame:
        return self.spark.table(self.name)
