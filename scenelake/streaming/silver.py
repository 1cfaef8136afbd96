"""Streaming parse: bronze read as a stream, each micro-batch appended to the six silver tables.

Every micro-batch is parsed once (the parsed rows are staged as in the parse job, so that the
six tables are cut from stored, typed rows and not each planned over the whole parse) and its
rows go to partition ``batch=<id>`` of each table with a plain overwrite of that folder. A batch replayed after a stop, also one stopped half-way
through its six writes, therefore replaces its own partitions instead of adding rows
twice, and the stream's checkpoint makes sure every bronze row belongs to exactly one
committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scenelake.operators.tables import silver_tables_from_view
from scenelake.plans.jobs import stage_parse, write_batch_tables
from scenelake.schemas import BRONZE
from scenelake.session import remove_own_folder
from scenelake.streaming.bronze import drain


def write_batch(silver_dir: str):
    """The ``foreachBatch`` function that appends one micro-batch to the six tables."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed, stage = stage_parse(batch.sparkSession, batch)
        try:
            write_batch_tables(silver_tables_from_view(parsed), silver_dir, str(batch_id))
        finally:
            remove_own_folder(batch.sparkSession, stage)

    return write


def bronze_stream(spark: SparkSession, bronze_dir: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Bronze Parquet files read as a stream, optionally a bounded number per batch."""
    reader = spark.readStream.schema(BRONZE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(bronze_dir)


def stream_parse(
    spark: SparkSession,
    bronze: DataFrame,
    silver_dir: str,
    checkpoint_dir: str,
    stop_after_batches: int | None = None,
) -> int:
    """Run the streaming parse over a streaming bronze frame until the available input is
    consumed (or ``stop_after_batches`` batches were committed). Returns the number of
    batches this run committed."""
    query = (
        bronze.writeStream.foreachBatch(write_batch(silver_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    batches = drain(query, stop_after_batches)
    if query.exception() is not None:
        raise query.exception()
    return batches
