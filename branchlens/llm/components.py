"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINKS_IN_PARTITION = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``, of type long):
    two nodes have the same root exactly if a chain of links joins them.

    Every round, each node moves to the neighbour (or itself) that comes first, and links
    between nodes that moved apart stay.  The first round orders nodes by value, which
    settles groups already linked to their smallest node; each later one by a fresh hash,
    which makes the graph shrink by a constant factor whatever its shape.  Rounds are
    checkpointed to the shared folder, so a lost executor costs only the round it worked on.
    Partitions follow the number of links: a small graph needs no shuffle."""
    links = links.where("a != b").select("a", "b").checkpoint()
    parts = 1 + links.count() // LINKS_IN_PARTITION
    left = (links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .repartition(parts).distinct().checkpoint())
    roots = left.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node")).checkpoint()
    order = 0
    while not left.isEmpty():
        order += 1

        def ranked(node: str, order: int = order) -> Column:
            rank = F.xxhash64(F.lit(order), node) if order > 1 else F.col(node)
            return F.struct(rank.alias("rank"), F.col(node).alias("to"))

        moves = (left.groupBy("a").agg(F.min(ranked("b")).alias("best"))
                 .select(F.col("a").alias("at"), F.least("best", ranked("a"))["to"].alias("to"))).checkpoint()
        left = (left.join(moves, left["a"] == moves["at"]).select(F.col("to").alias("a"), "b")
                .join(moves.select(F.col("at").alias("other"), F.col("to").alias("moved")), F.col("b") == F.col("other"))
                .select("a", F.col("moved").alias("b")).where("a != b").distinct().checkpoint())
        # Nodes whose component is complete have no move left.
        roots = (roots.join(moves, roots["root"] == moves["at"], "left")
                 .select("node", F.coalesce("to", "root").alias("root")).checkpoint())
    return roots
