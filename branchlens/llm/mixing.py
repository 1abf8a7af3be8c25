"""Mixing the sources of a corpus to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.llm.frames import without, word_count

# Seeds tried for each source's draws; the one that lands nearest its target is kept.
SEEDS = 32


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares ``total`` by ``weights``.  No target exceeds ``most`` times its size: the
    excess goes to the others, again by weight, until none is above."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def _draw(seed: Column | int) -> Column:
    """A number in [0, 1) fixed by the row and the seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(F.col("row_key"), seed), 11) / F.lit(float(1 << 53))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most: float = 2.0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``.

    Sources in code point order, NULL last, take ``weights`` in turn and share
    ``total_share`` times all words.  A source's repetition rate is its target over its
    size; a document appears floor(rate) times, plus once more if its hash, seeded per
    source, falls below the rate's fraction.  Totals of a source that has few or very
    uneven documents would stray from the target, so one pass sums the outcome of
    ``SEEDS`` seeds and keeps the nearest.  Reruns give the same mix.

    The driver holds one row per source.  NULL texts have size 0; a source without words
    has rate 0; rows that repeat an id and text share their draw; an empty table gives an
    empty result; columns called size, source_size, target or copies are replaced."""
    spark = docs.sparkSession
    docs = without(docs, "size", "source_size", "target", "copies")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    text = F.col(f"`{text_col}`")
    sized = docs.select(F.struct(*columns).alias("row"), F.col(f"`{source_col}`").alias("mix_source"),
                        word_count(text).alias("size"), F.xxhash64(F.col(f"`{id_col}`"), text).alias("row_key"))
    narrow = sized.drop("row").persist()
    try:
        rows = narrow.groupBy("mix_source").agg(F.sum("size")).collect()
        rows.sort(key=lambda r: (r[0] is None, r[0] or ""))
        sizes = [r[1] for r in rows]
        targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(rows))], total_share * sum(sizes), most)
        schema = f"mix_source {docs.schema[source_col].dataType.simpleString()}, source_size long, target double, rate double"
        rates = _table(spark, [(r[0], s, t, t / s if s else 0.0) for r, s, t in zip(rows, sizes, targets)], schema)
        part = F.col("rate") - F.floor("rate")
        drawn = (_with_rates(narrow, rates).groupBy("mix_source", "source_size", "target", "rate")
                 .agg(F.array(*[F.sum(F.when(_draw(s) < part, F.col("size")).otherwise(0)) for s in range(SEEDS)]).alias("drawn"))
                 .collect())
    finally:
        narrow.unpersist()
    seeds = []
    for r in drawn:
        wanted = r["target"] - int(r["rate"]) * r["source_size"]
        seeds.append((r["mix_source"], r["source_size"], r["target"], r["rate"],
                      min(range(SEEDS), key=lambda s: abs(r["drawn"][s] - wanted))))
    chosen = _table(spark, seeds, schema + ", seed int")
    extra = F.when(_draw(F.col("seed")) < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    return _with_rates(sized, chosen).select("row.*", "size", "source_size", "target",
                                             (F.floor("rate") + extra).cast("int").alias("copies"))


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table whose size Spark knows, so that it is sent to all tasks only if it is small."""
    names = [field.split(" ")[0] for field in schema.split(", ")]
    return spark.createDataFrame(pa.table(dict(zip(names, zip(*rows)))), schema) if rows else spark.createDataFrame([], schema)


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    r = rates.withColumnRenamed("mix_source", "rate_source")
    return rows.join(r, rows["mix_source"].eqNullSafe(r["rate_source"])).drop("rate_source")


def emit_mix(planned: DataFrame) -> DataFrame:
    """Each planned document as often as the mix takes it, without the planning columns."""
    emitted = planned.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return emitted.drop("size", "source_size", "target", "copies")
