"""Bronze ingestion: land new files of a landing folder in the bronze table.

A run is a Structured Streaming query over the landing folder with an
``availableNow`` trigger: it reads every file the checkpoint has not seen, appends
one bronze row per non-empty file through the exactly-once file sink, and stops
when the backlog is drained. The checkpoint persists across runs, so

* a file name is read once: a later drop with the same name (an edit) is never reread;
* a run that is stopped after a committed batch resumes from the checkpoint with
  no file lost or landed twice;
* a run with nothing new adds nothing.

Names starting with ``_`` or ``.`` are temporary files and are skipped by the file
source; zero-byte files give no row. Files with old modification times are still
ingested: the source's age limit is set far beyond any real file age.

A name with a wildcard (one of ``*?[{\\``) makes the file source read other files of its batch
again. Where such names occur, use :func:`scenelake.sources.seen.ingest_unseen`.

Each file is one row (``wholetext``), read on the executors; the driver handles only
the listing.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scenelake.functions.columns import base_name, file_stem
from scenelake.schemas import BRONZE
from scenelake.session import Schema, path_exists

# A file older than this, relative to the newest file seen, would be ignored by the
# file source; landing folders receive files with modification times decades old.
MAX_FILE_AGE = "3650000d"

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def bronze_rows(files: DataFrame, run_time: dt.datetime, path: Column | None = None) -> DataFrame:
    """Bronze columns from a frame of whole files (``value``, and ``path`` or the file metadata)."""
    path = F.col("_metadata.file_path") if path is None else path
    name = base_name(path)
    return files.where(F.octet_length("value") > 0).select(
        F.col("value").alias("xml_content"),
        path.alias("source_path"),
        F.lit(run_time).cast("timestamp").alias("ingestion_time"),
        name.alias("file_name"),
        file_stem(name).alias("scenario_id"),
    )


TABLE = "scenario_raw"  # of a schema


def read_bronze(spark: SparkSession, bronze_dir: str | Schema) -> DataFrame:
    """The bronze table as written by the ingest stream (empty before the first run)."""
    if isinstance(bronze_dir, Schema):
        name = bronze_dir.table(TABLE)
        return spark.table(name) if spark.catalog.tableExists(name) else spark.createDataFrame([], BRONZE)
    if not path_exists(spark, bronze_dir):
        return spark.createDataFrame([], BRONZE)
    return spark.read.schema(BRONZE).parquet(bronze_dir).select(*BRONZE.names)  # without folder columns


def drain(query: StreamingQuery, stop_after_batches: int | None = None) -> int:
    """Wait until a query ends, or stop it after so many batches; returns how many it ran.
    Spark keeps the progress of the last batches only, so their ids are gathered on the way."""
    seen: set[int] = set()
    while True:
        active = query.isActive
        seen |= {p["batchId"] for p in query.recentProgress}
        if not active:
            return len(seen)
        if stop_after_batches is not None and len(seen) >= stop_after_batches:
            query.stop()
            return len(seen)
        time.sleep(0.05)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let the file source look up a batch's files in one task per core. By default every file
    gets a task of its own, which takes longer than the look-up."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str | Schema,
    checkpoint_dir: str,
    max_files_per_batch: int | None = None,
    stop_after_batches: int | None = None,
    run_time: dt.datetime | None = None,
) -> dict:
    """One drain-and-stop ingest run. Returns the bronze row counts before and after.

    ``max_files_per_batch`` bounds the files per micro-batch. ``stop_after_batches``
    stops the run once that many batches have been committed (an interrupted run, to
    be resumed by the next call with the same checkpoint).
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    before = read_bronze(spark, bronze_dir).count()
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    writer = (
        bronze_rows(reader.load(landing_dir), run_time)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    with few_listing_tasks(spark):
        query = writer.toTable(bronze_dir.table(TABLE)) if isinstance(bronze_dir, Schema) else writer.start(bronze_dir)
        batches = drain(query, stop_after_batches)
    if query.exception() is not None:
        raise query.exception()
    after = read_bronze(spark, bronze_dir).count()
    return {
        "bronze_rows": after,
        "new_rows": after - before,
        "batches": batches,
        "ingestion_time": run_time,
    }
