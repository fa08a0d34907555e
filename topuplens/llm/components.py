"""Connected components of a table of links, by hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (columns ``a`` and ``b``).

    In each round every id points to its smallest neighbour, the pointers are followed to their ends, and the links
    are redrawn between those ends, until none is left. Each round is a few aggregates and joins; its tables are
    written to the shared folder, so a lost executor costs no earlier round.
    """
    spark, folder, files = links.sparkSession, run_folder(spark=links.sparkSession, purpose="components"), 0

    def stored(table: DataFrame) -> DataFrame:
        nonlocal files
        files += 1
        table.write.parquet(f"{folder}/{files}")
        return spark.read.parquet(f"{folder}/{files}")

    def drawn(table: DataFrame) -> DataFrame:
        return stored(table.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())

    links = drawn(links)
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to")).select("id", F.least("id", "to").alias("to")))
        while True:
            further = ends.select(F.col("id").alias("to"), F.col("to").alias("end"))
            ends = stored(ends.join(further, "to").select("id", F.col("end").alias("to"), (F.col("end") != F.col("to")).alias("moved")))
            if ends.where("moved").isEmpty():
                break
        ends = ends.select("id", "to")
        side = lambda name: ends.select(F.col("id").alias(name), F.col("to").alias(f"new_{name}"))
        links = drawn(links.join(side("a"), "a").join(side("b"), "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")))
        if labels is None:
            labels = ends.select("id", F.col("to").alias("component"))
        else:
            moved = ends.select(F.col("id").alias("component"), "to")
            labels = stored(labels.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component")))
    if labels is None:
        labels = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels
