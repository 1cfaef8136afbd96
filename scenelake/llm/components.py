"""Connected components of links between documents, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.session import work_folder


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """One row per linked document: doc_id and component_id, the smallest id it reaches.

    ``links`` has a and b. A large-star step hangs each document's larger neighbours on the
    smallest one it sees, a small-star step does so with the smaller ones; this repeats until
    every component is a star. Each round's links are written to the shared folder."""
    spark = links.sparkSession
    state = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        folder = work_folder(spark, "links")
        state.write.parquet(folder)
        state = spark.read.schema("a long, b long").parquet(folder)
        # two sums of mixed values tell whether a round changed anything
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).union(
                state.select("b", "b").distinct()
            )
        before = now
        near = _both_ways(state)
        least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        state = (
            large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()
        )
