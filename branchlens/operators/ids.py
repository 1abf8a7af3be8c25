"""Dense increasing ids assigned in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def assign_increasing_ids(df: DataFrame, order: Sequence[Column | str], start: Column | int,
                          id_col: str = "id") -> DataFrame:
    """Numbers the rows ``start, start + 1, ...`` in ``order``.

    Rows are range-partitioned and sorted in one shuffle; each partition is
    counted, the counts are turned into offsets (one row per partition), and every
    row adds its offset to its position inside the partition.  No step gathers the
    rows into one task.  The sorted rows are checkpointed to the shared folder so
    that positions stay fixed if a task is re-run."""
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    base = F.lit(start) if isinstance(start, int) else start
    # One row per partition of ``ordered``: small whatever the data volume.
    out = ordered.join(F.broadcast(offsets), "_part")
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return out.withColumn(id_col, (base + F.col("_offset") + local).cast("long")).drop("_part", "_pos", "_offset")
