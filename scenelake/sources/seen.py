"""Bronze ingest by a stored record of the files it has seen.

The ingest stream knows seen files by its checkpoint: the driver holds all their paths, and when
the checkpoint is lost, every file lands again. Here a table on shared storage has one row per
file name ever seen, and a run lands the files of the landing folder that an anti-join doesn't
find there. Executors list and read the files, so the driver holds none of their names.

A run writes its bronze rows, then its part of the record, each to a folder of the run's number.
A run that is stopped before its part of the record is whole is done again by the next one, under
the same number and in place of its rows, so files have to stay in the landing folder until then.
Temporary names (starting with ``_`` or ``.``) are not seen; zero-byte files are, and give no
row. A name is recorded once: later files of that name are not read. Runs must not overlap.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.functions.columns import base_name
from scenelake.session import full_path, path_exists, ship_package, work_folder
from scenelake.sources.tree import BYTES_PER_TASK, _filesystem, _tasks
from scenelake.streaming.bronze import bronze_rows

RECORD = "file_name string, run_time timestamp, in_bronze boolean, run int"
NAMES_AT_ONCE = 10_000

# Spark's paths keep these characters, and those of other scripts but for spaces
_QUOTED = re.compile(r"[^A-Za-z0-9_\-!.~'()*:@&=+$,;/\u00a1-\U0010ffff]|[\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def encoded(path: str) -> str:
    """A path as Spark's file sources report it, with other characters percent-encoded."""
    return _QUOTED.sub(lambda c: quote(c[0], safe=""), path)


def _list_names(folder: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs as pafs

    source, base = _filesystem(folder)
    for _ in batches:
        files = [
            f for f in source.get_file_info(pafs.FileSelector(base))
            if f.type == pafs.FileType.File and not f.base_name.startswith(("_", "."))
        ]
        for k in range(0, len(files), NAMES_AT_ONCE):
            some = files[k : k + NAMES_AT_ONCE]
            yield pd.DataFrame({
                "name": [f.base_name for f in some], "file_name": [encoded(f.base_name) for f in some], "size_bytes": [f.size for f in some],
            })


def _read_files(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    source, base = _filesystem(folder)
    for batch in batches:
        for name, file_name in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            with source.open_input_stream(posixpath.join(base, name), compression=None) as file:
                yield pa.RecordBatch.from_arrays([pa.array([file_name]), pa.array([file.read()], pa.binary())], ["file_name", "value"])


def seen_files(spark: SparkSession, record_dir: str) -> DataFrame:
    """The record: file_name, the time and number of the run that first saw it, and whether it
    gave a bronze row."""
    if not path_exists(spark, record_dir):
        return spark.createDataFrame([], RECORD)
    return spark.read.schema(RECORD).parquet(record_dir)


def ingest_unseen(spark: SparkSession, landing_dir: str, bronze_dir: str, record_dir: str, run_time: dt.datetime) -> int:
    """Land all files of the folder whose names the record doesn't have; returns their number."""
    ship_package(spark)
    seen = seen_files(spark, record_dir)
    run = (seen.agg(F.max("run")).first()[0] or 0) + 1
    listed = spark.range(1).coalesce(1).mapInPandas(partial(_list_names, landing_dir), "name string, file_name string, size_bytes long")
    folder = work_folder(spark, "unseen-files")
    listed.join(seen, "file_name", "left_anti").write.parquet(folder)  # rows and record are to agree
    new = spark.read.schema(listed.schema).parquet(folder)
    size = new.agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")).first()
    if not size.files:
        return 0
    texts = (
        new.where("size_bytes > 0").select("name", "file_name").repartition(_tasks(spark, size.files, size.bytes // BYTES_PER_TASK))
        .mapInArrow(partial(_read_files, landing_dir), "file_name string, value binary")
        .withColumn("value", F.col("value").cast("string"))
    )
    path = F.concat(F.lit(full_path(spark, landing_dir).rstrip("/") + "/"), "file_name")
    bronze_rows(texts, run_time, path).write.mode("overwrite").parquet(f"{bronze_dir}/run={run}")
    new.select(
        base_name(F.col("file_name")).alias("file_name"), F.lit(run_time).cast("timestamp").alias("run_time"),
        (F.col("size_bytes") > 0).alias("in_bronze"),
    ).write.mode("overwrite").parquet(f"{record_dir}/run={run}")
    return size.files
