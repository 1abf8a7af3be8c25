"""Append-only batch folders: ``<root>/<batch_col>=<n>/attempt=<time>-<id>``.

Every write of a batch goes to a new attempt folder, so nothing written before is
removed or rewritten.  Readers take, per batch, the newest attempt that committed
(its ``_SUCCESS`` marker is present), so a batch replayed after a failure replaces
its earlier rows instead of adding to them."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from branchlens.sources import fs

ATTEMPT_COL = "attempt"


def write_attempt(df: DataFrame, root: str, batch: int, batch_col: str) -> str:
    """Writes one attempt of batch ``batch`` and returns its folder."""
    attempt = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{batch_col}={batch}/{ATTEMPT_COL}={attempt}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed(spark: SparkSession, root: str, batch_col: str) -> dict[int, str]:
    """The newest committed attempt folder of every batch (a listing of folder names)."""
    out = {}
    for name, batch_path in fs.subfolders(spark, root):
        if not name.startswith(f"{batch_col}="):
            continue
        attempts = sorted(path for a, path in fs.subfolders(spark, batch_path)
                          if a.startswith(f"{ATTEMPT_COL}=") and fs.exists(spark, f"{path}/_SUCCESS"))
        if attempts:
            out[int(name.split("=", 1)[1])] = attempts[-1]
    return out


def read_committed(spark: SparkSession, root: str, batch_col: str, schema: T.StructType | None = None,
                   before: int | None = None) -> DataFrame | None:
    """The rows of the newest committed attempt of every batch (only batches below
    ``before`` when given), with the batch number column; None when there are none."""
    paths = {b: p for b, p in committed(spark, root, batch_col).items() if before is None or b < before}
    if not paths:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths.values()).drop(ATTEMPT_COL)


def latest_batch_before(spark: SparkSession, root: str, batch_col: str, before: int) -> str | None:
    """The newest committed attempt folder of the highest batch below ``before``."""
    paths = {b: p for b, p in committed(spark, root, batch_col).items() if b < before}
    return paths[max(paths)] if paths else None
