"""A store of scenario files that follows corrections.

The ingest stream reads a file name once, so a corrected file never reaches its tables. Here a
file delivered again replaces what the store holds of it:

* ``documents`` has each file's latest text with its bronze columns, and beside it the parsed,
  typed view from which reports work, so they read no XML (:func:`stored_documents`);
* the six silver tables are cut from it.

A delivery parses its own files only and adds one part to every table, so its cost doesn't depend on
how much the store holds. Readers take each file from the last part that has it. Once a store has
as many parts as it may have, the next delivery also writes what is held into one part, which
leaves out all that was replaced; :func:`merge_parts` does so at any time. A new part is first
written apart and noted in the store, so a run that is stopped while it adds one is finished by
the next one.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.operators.documents import judged_view
from scenelake.operators.parse import parse_documents
from scenelake.operators.tables import silver_tables_from_view
from scenelake.plans.jobs import at_once, table_path
from scenelake.schemas import BRONZE, SILVER_TABLES
from scenelake.session import path_exists, remove_own_folder, spread, work_folder
from scenelake.streaming.bronze import bronze_rows

DOCUMENTS, PENDING = "documents", "_pending"
PARTS = 64


def _publish(spark: SparkSession, store: str, stage: str) -> None:
    """Put a staged part in place. Doing so twice changes nothing. Part 1 takes the place of all parts."""
    documents = spark.read.parquet(f"{stage}/{DOCUMENTS}")
    added = documents.select("part").distinct()
    replaced = "static" if added.first()["part"] == 1 else "dynamic"
    # A part may have no rows of a table. A row that is not held keeps the table readable all the same.
    tables = {
        name: df.withColumn("held", F.lit(True)).unionByName(added, allowMissingColumns=True)
        for name, df in silver_tables_from_view(documents.withColumn("of_file", F.col("file_name")), "part", "of_file").items()
    }
    at_once(*(
        partial(df.write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy("part").parquet, table_path(store, name))
        for name, df in {DOCUMENTS: documents, **tables}.items()
    ))


def _finish_pending(spark: SparkSession, store: str) -> None:
    """Put in place what an earlier run had staged when it was stopped."""
    path = table_path(store, PENDING)
    stage = spark.read.parquet(path).first()["stage"] if path_exists(spark, path) else None
    if stage:
        _publish(spark, store, stage)
        _note_pending(spark, store, None)


def _note_pending(spark: SparkSession, store: str, stage: str | None) -> None:
    spark.createDataFrame([(stage,)], "stage string").coalesce(1).write.mode("overwrite").parquet(table_path(store, PENDING))


def _add_part(spark: SparkSession, store: str, stage: str, documents: DataFrame, part: int) -> None:
    documents.withColumn("part", F.lit(part)).write.parquet(f"{stage}/{DOCUMENTS}")
    _note_pending(spark, store, stage)
    _finish_pending(spark, store)
    remove_own_folder(spark, stage)


def _last_part(spark: SparkSession, store: str) -> int:
    path = table_path(store, DOCUMENTS)
    return spark.read.parquet(path).agg(F.max("part")).first()[0] if path_exists(spark, path) else 0


def replace_files(spark: SparkSession, files: DataFrame, store: str, parts: int = PARTS) -> None:
    """Add files to the store, or replace those that it has. ``files`` has the bronze columns and
    one row per file name. The store is kept in at most ``parts`` parts."""
    _finish_pending(spark, store)
    if files.isEmpty():
        return
    stage = work_folder(spark, "store-stage")
    judged = judged_view(parse_documents(spread(files.withColumn("_text", F.col("xml_content"))), content_col="_text"))
    judged.withColumn("first_error_code", F.col("error_code")).write.parquet(f"{stage}/new")
    new, last = spark.read.parquet(f"{stage}/new"), _last_part(spark, store)
    if last:
        # all versions of a file have the code of its first one
        held = spark.read.parquet(table_path(store, DOCUMENTS)).dropDuplicates(["file_name"])
        before = held.select("file_name", F.struct("first_error_code").alias("before"))
        new = new.join(before, "file_name", "left").withColumn(
            "first_error_code", F.when(F.col("before").isNotNull(), F.col("before.first_error_code")).otherwise(F.col("error_code"))
        ).drop("before")
    if last >= parts:
        kept = _held(spark, store, DOCUMENTS, "file_name").drop("part")
        new, last = kept.join(new.select("file_name"), "file_name", "left_anti").unionByName(new), 0
    _add_part(spark, store, stage, new, last + 1)


def merge_parts(spark: SparkSession, store: str) -> None:
    """Write the store as one part, so that no row of a replaced text is left in its files."""
    _finish_pending(spark, store)
    if _last_part(spark, store) > 1:
        _add_part(spark, store, work_folder(spark, "store-stage"), _held(spark, store, DOCUMENTS, "file_name"), 1)


def take_delivery(spark: SparkSession, folder: str, store: str, run_time: dt.datetime, parts: int = PARTS) -> None:
    """Take all files of a folder into the store, whatever their modification times. Temporary
    names and zero-byte files are left out, so an emptied file keeps its last text."""
    files = spark.read.format("text").option("wholetext", True).load(folder)
    replace_files(spark, bronze_rows(files, run_time), store, parts)


def _held(spark: SparkSession, store: str, name: str, file: str) -> DataFrame:
    """The rows of a table without those of replaced texts; ``file`` is its column of file names."""
    documents = spark.read.parquet(table_path(store, DOCUMENTS))
    versions = documents.groupBy(F.col("file_name").alias("_file"))
    edited = versions.agg(F.min("part").alias("_first"), F.max("part").alias("_last")).where("_first < _last")
    # One frame for both sides: where a reader has cached them, Spark then renews both after a delivery.
    rows = documents if name == DOCUMENTS else spark.read.parquet(table_path(store, name))
    return rows.join(edited, (F.col(file) == F.col("_file")) & (F.col("part") < F.col("_last")), "left_anti")


def stored_files(spark: SparkSession, store: str) -> DataFrame:
    """Each file's latest text, with the bronze columns."""
    stored = _held(spark, store, DOCUMENTS, "file_name").drop("scenario_id")
    return stored.withColumnRenamed("file_stem", "scenario_id").select(*BRONZE.names)


def judged_files(spark: SparkSession, store: str) -> DataFrame:
    """Each file's parsed document with ``error_code``, the rule that its latest text breaks, and
    ``first_error_code``, the one that its first text broke."""
    return _held(spark, store, DOCUMENTS, "file_name").drop("part", "xml_content")


def stored_documents(spark: SparkSession, store: str) -> DataFrame:
    """The typed view of every valid document, for reports."""
    return judged_files(spark, store).where(F.col("error_code").isNull())


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A silver table of the store."""
    return _held(spark, store, name, "of_file").where("held").select(*SILVER_TABLES[name].names)
