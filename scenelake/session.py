"""Spark session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Schema:
    """A schema of the catalog. Jobs take one in place of a folder, and then write and read their
    tables by name."""

    name: str

    def table(self, name: str) -> str:
        return f"`{self.name}`.`{name}`"


def local_session(cores: int = 8, shuffle_partitions: int = 8, scratch: str | None = None) -> SparkSession:
    """A local session for tests and timing, with the settings a cluster job would use.

    The web UI is off; adaptive execution is on so that shuffles coalesce and skewed joins
    split at run time. ``scratch`` is used as the checkpoint folder when the session has none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("scenelake")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    if scratch is not None:
        ensure_checkpoint_dir(spark, os.path.join(scratch, "checkpoints"))
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the cluster's checkpoint folder; set ``fallback`` only where none is configured."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def use_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable checkpoints of the context at the session's ``spark.checkpoint.dir``
    when the context has no checkpoint folder yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set")
        sc.setCheckpointDir(folder)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder for one run's state.

    Used by jobs that need storage of their own (landing folders, stream checkpoints, staged
    tables). It lies on the shared file system the cluster names, never on a machine-local
    temporary folder, so it survives the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; call ensure_checkpoint_dir first")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Give a frame at least ``per_core`` partitions per core before CPU-heavy work.

    A large table already has many partitions and is left alone; a table stored in a
    few row groups would otherwise be parsed by a few tasks while other cores wait.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores * per_core:
        return df.repartition(cores * per_core)
    return df


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, as the file stream reports it."""
    jpath, fs = _hadoop_path(spark, path)
    whole = fs.makeQualified(jpath).toString()
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(whole).toUri().toString()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    jpath, fs = _hadoop_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, as ``--py-files`` would.

    Needed only by the steps that run Python on the executors (pandas UDFs). The package
    is zipped once per session into the shared work folder and added to the context; a
    cluster that has the package installed on its executors loses nothing by it.
    """
    import io
    import zipfile

    import scenelake
    from scenelake.sources.tree import _filesystem

    flag = "spark.scenelake.pyfilesShipped"
    if spark.conf.get(flag, "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(scenelake.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{work_folder(spark, 'pyfiles')}/scenelake.zip"
    fs, path = _filesystem(target)
    fs.create_dir(os.path.dirname(path), recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(buf.getvalue())
    spark.sparkContext.addPyFile(target)
    spark.conf.set(flag, "true")
