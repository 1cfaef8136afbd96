"""Audits of landing deliveries against what the bronze ingest made of them.

``drops`` lists what was dropped into the flat landing folder: ``file_name`` (the name
as on disk), ``delivery``, ``modified_at``, ``size_bytes``, ``content``; identical
repeated listing rows count once. ``bronze`` is the bronze table with a ``delivery``
column naming the delivery whose ingest run landed each row. Bronze names are in URI
form (a space is ``%20``), so they are decoded before matching a drop's name.

Every audit is a handful of grouped aggregates and equi-joins on the file name; no
content is shuffled except where contents are compared, and there only as digests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.columns import percent_decode

# Drops with a modification time before this instant (UTC) are late files.
LATE_BEFORE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def distinct_drops(drops: DataFrame) -> DataFrame:
    """One row per (file_name, delivery): repeated listings of one drop are copies."""
    return drops.dropDuplicates(["file_name", "delivery"])


def landed(bronze: DataFrame) -> DataFrame:
    """Per bronze row: the on-disk file name and the delivery that landed it."""
    return bronze.select(
        percent_decode(F.col("file_name")).alias("file_name"),
        F.col("delivery").cast("int").alias("delivery"),
        F.sha2(F.col("xml_content"), 256).alias("bronze_digest"),
    )


def drop_outcomes(drops: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every distinct drop with ``outcome``: 'ingested', 'hidden_name', 'zero_byte' or
    'already_seen'."""
    d = distinct_drops(drops)
    first = d.groupBy("file_name").agg(F.min("delivery").alias("first_delivery"))
    hit = landed(bronze).select("file_name", "delivery", F.lit(True).alias("hit"))
    return (
        d.join(first, "file_name")
        .join(hit, ["file_name", "delivery"], "left")
        .withColumn(
            "outcome",
            F.when(F.col("hit"), F.lit("ingested"))
            .when(F.col("file_name").startswith("_") | F.col("file_name").startswith("."), F.lit("hidden_name"))
            .when(
                (F.col("delivery") == F.col("first_delivery")) & (F.col("size_bytes") == 0), F.lit("zero_byte")
            )
            .otherwise(F.lit("already_seen")),
        )
    )


def landing_files_not_ingested(drops: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every drop that added no bronze row, and why."""
    return (
        drop_outcomes(drops, bronze)
        .where(F.col("outcome") != "ingested")
        .select("file_name", F.col("delivery").cast("int").alias("delivery"), F.col("outcome").alias("reason"))
    )


def delivery_intake_summary(drops: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per delivery: drops, new bronze rows, and drops that landed nothing by reason."""

    def n(outcome: str, name: str) -> F.Column:
        return F.count_if(F.col("outcome") == outcome).cast("long").alias(name)

    return (
        drop_outcomes(drops, bronze)
        .groupBy(F.col("delivery").cast("int").alias("delivery"))
        .agg(
            F.count("*").alias("drops"),
            n("ingested", "new_rows"),
            n("hidden_name", "hidden"),
            n("zero_byte", "zero_byte"),
            n("already_seen", "already_seen"),
        )
    )


def late_file_ingest(drops: DataFrame, bronze: DataFrame) -> DataFrame:
    """Drops modified before the late-file limit, and whether each supplied its name's
    bronze row."""
    return (
        drop_outcomes(drops, bronze)
        .where(F.col("modified_at") < F.lit(LATE_BEFORE))
        .select(
            "file_name",
            F.col("delivery").cast("int").alias("delivery"),
            "modified_at",
            (F.col("outcome") == "ingested").alias("ingested"),
        )
    )


def edited_file_versions(drops: DataFrame, bronze: DataFrame) -> DataFrame:
    """Names dropped with at least two different contents: versions, the delivery bronze
    holds, the latest delivery, and whether bronze holds the latest content."""
    d = distinct_drops(drops).withColumn("digest", F.sha2(F.col("content"), 256))
    per_name = (
        d.groupBy("file_name")
        .agg(
            F.count_distinct("digest").alias("versions"),
            F.max("delivery").cast("int").alias("last_delivery"),
            F.max_by("digest", "delivery").alias("latest_digest"),
        )
        .where(F.col("versions") >= 2)
    )
    held = landed(bronze).groupBy("file_name").agg(
        F.min("delivery").alias("first_delivery"), F.min_by("bronze_digest", "delivery").alias("bronze_digest")
    )
    return per_name.join(held, "file_name", "left").select(
        "file_name",
        F.col("versions").cast("long").alias("versions"),
        F.col("first_delivery").cast("int").alias("first_delivery"),
        "last_delivery",
        F.coalesce(F.col("bronze_digest") == F.col("latest_digest"), F.lit(False)).alias("bronze_is_latest"),
    )
