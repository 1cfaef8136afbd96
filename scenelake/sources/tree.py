"""A cloned scenario dataset as a file tree: listing, collision resolution and the fetch.

The fetch lands every ``*.xml`` file of the tree in one flat folder under its base
name. Equal base names collide; files are copied in ascending path order (paths
compared component by component), so the last path of each name wins. Here the
winner is chosen with one grouped aggregate instead of a copy loop, and the copies
run on the executors, file by file, straight from the tree to the flat folder.

A *listing* frame has one row per file: ``path`` (relative, ``/``-separated) and
``size_bytes``; ``content`` where a report compares contents.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scenelake.functions.columns import base_name, file_stem, path_order_key
from scenelake.session import ship_package, use_checkpoint_dir, work_folder

FOLDERS_PER_TASK = 1000
BYTES_PER_TASK = 256 << 20

# Reference SQL (DuckDB, the listing registered as ``source_tree``) for the listing reports.
FILE_NAME_AND_STEM_SQL = r"""
SELECT path, regexp_extract(path, '[^/]*$', 0) AS file_name,
       regexp_extract(regexp_extract(path, '[^/]*$', 0), '(.+)\.xml', 1) AS scenario_id
FROM source_tree
"""

FILES_ONE_PER_NAME_SQL = r"""
SELECT file_name, arg_max(path, string_split(path, '/')) AS winner_path,
       count(*) AS candidates, count(*) > 1 AS colliding
FROM (SELECT path, regexp_extract(path, '[^/]*$', 0) AS file_name FROM source_tree)
WHERE ends_with(file_name, '.xml')
GROUP BY file_name
"""

SOURCE_NOT_EMPTY_SQL = r"""
SELECT CAST(count_if(ends_with(regexp_extract(path, '[^/]*$', 0), '.xml')) AS BIGINT) AS xml_files,
       count(*) AS all_files,
       count_if(ends_with(regexp_extract(path, '[^/]*$', 0), '.xml')) > 0 AS passed
FROM source_tree
"""


class EmptySourceError(RuntimeError):
    """The dataset tree holds no ``.xml`` file."""


def is_candidate(path_col: str = "path"):
    """A file the fetch takes: its base name ends with '.xml' (case-sensitive)."""
    return base_name(F.col(path_col)).endswith(".xml")


def xml_candidates(listing: DataFrame) -> DataFrame:
    return listing.where(is_candidate()).withColumn("file_name", base_name(F.col("path")))


def file_manifest(listing: DataFrame) -> DataFrame:
    """Every ``.xml`` file with its size and 1-based place in component-wise path order.

    The ordinal is computed without a single-partition window: the manifest is
    range-sorted across partitions, each partition's row count gives its offset, and
    rows are numbered within their partition.
    """
    sorted_rows = (
        xml_candidates(listing)
        .select("path", "file_name", F.col("size_bytes").cast("long").alias("size_bytes"))
        .withColumn("_key", path_order_key(F.col("path")))
        .orderBy("_key")
        .withColumn("_part", F.spark_partition_id())
    )
    # A reliable checkpoint fixes the sorted partitions, so that the counts and the
    # numbering below see the same rows in the same partitions.
    use_checkpoint_dir(listing.sparkSession)
    sorted_rows = sorted_rows.checkpoint(eager=True)
    counts = sorted_rows.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: a bounded, small frame, so the running offset is computed
    # over it in one task and broadcast back.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy("_key"))
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn("ordinal", (F.col("_offset") + local).cast("long"))
        .select("path", "file_name", "size_bytes", "ordinal")
    )


def files_one_per_name(listing: DataFrame) -> DataFrame:
    """Per ``.xml`` base name: the winning (greatest) path and how many paths competed."""
    return (
        xml_candidates(listing)
        .groupBy("file_name")
        .agg(
            F.max_by("path", path_order_key(F.col("path"))).alias("winner_path"),
            F.count("*").alias("candidates"),
        )
        .withColumn("colliding", F.col("candidates") > 1)
    )


def fetch_plan(listing: DataFrame) -> DataFrame:
    """Per base name: the winner's path and size, and the number of candidates."""
    winner = F.max_by(F.struct("path", "size_bytes"), path_order_key(F.col("path")))
    return (
        xml_candidates(listing)
        .groupBy("file_name")
        .agg(winner.alias("w"), F.count("*").alias("candidates"))
        .select("file_name", "w.path", "candidates", F.col("w.size_bytes").cast("long").alias("size_bytes"))
    )


def name_collision_conflicts(listing: DataFrame) -> DataFrame:
    """Base names with several candidates, and how many of them the fetch drops although
    their content differs from the winner's.

    Contents are compared by their SHA-256 digest, so no document text is shuffled.
    Files are counted per name and content, then per name; those lost are all but the files
    with the winner's content.
    """
    files = xml_candidates(listing).select(
        "file_name", F.struct(path_order_key(F.col("path")), "path").alias("place"), F.sha2(F.col("content"), 256).alias("digest")
    )
    return (
        files.groupBy("file_name", "digest").agg(F.count("*").alias("n"), F.max("place").alias("place"))
        .groupBy("file_name")
        .agg(
            F.sum("n").alias("candidates"),
            F.count("*").alias("distinct_contents"),
            F.max(F.struct("place", "n")).alias("winner"),
        )
        .where(F.col("candidates") > 1)
        .select(
            "file_name", "candidates", "distinct_contents", F.col("winner.place.path").alias("winner_path"),
            (F.col("candidates") - F.col("winner.n")).alias("lost_different"),
        )
    )


def source_not_empty(listing: DataFrame) -> DataFrame:
    """Gate before fetching: counts of ``.xml`` files and all files; passes when there is
    an ``.xml`` file."""
    return listing.agg(
        F.count_if(is_candidate()).alias("xml_files"), F.count("*").alias("all_files")
    ).withColumn("passed", F.col("xml_files") > 0)


def file_name_and_stem(listing: DataFrame) -> DataFrame:
    """Bronze lineage fields for every path: base name and greedy stem before '.xml'."""
    name = base_name(F.col("path"))
    return listing.select("path", name.alias("file_name"), file_stem(name).alias("scenario_id"))


# ---------------------------------------------------------------------------
# Real file trees


def _filesystem(root: str):
    """A pyarrow file system and the path inside it for a local path or a URI."""
    from pyarrow import fs

    if "://" in root:
        return fs.FileSystem.from_uri(root)
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root[len("file:") :]
    return fs.LocalFileSystem(), root


def _list_folders(root: str):
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        source, base = _filesystem(root)
        for batch in batches:
            for folder in batch["path"]:
                found = source.get_file_info(pafs.FileSelector(posixpath.join(base, folder).rstrip("/")))
                rows = [
                    (posixpath.join(folder, f.base_name), f.size or 0, (f.mtime_ns or 0) // 1_000_000, f.type == pafs.FileType.Directory)
                    for f in found
                ]
                yield pd.DataFrame(rows, columns=["path", "size_bytes", "modified_ms", "is_folder"])

    return entries


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` at any depth, hidden and empty files included, as a
    listing frame (``path`` relative to ``root``, ``size_bytes``, ``modified_at``).

    The executors list the folders of one depth at a time and write what they find to the
    shared work folder; only metadata is read.
    """
    ship_package(spark)
    schema = "path string, size_bytes long, modified_ms long, is_folder boolean"
    folders, files = spark.createDataFrame([("",)], "path string"), None
    while True:
        out = work_folder(spark, "listing")
        folders.mapInPandas(_list_folders(root), schema).write.parquet(out)
        found = spark.read.schema(schema).parquet(out)
        own = found.where("not is_folder").select("path", "size_bytes", F.timestamp_millis("modified_ms").alias("modified_at"))
        files = own if files is None else files.union(own)
        folders = found.where("is_folder").select("path")
        if not (n := folders.count()):
            return files
        folders = folders.repartition(_tasks(spark, n, n // FOLDERS_PER_TASK))


def _tasks(spark: SparkSession, items: int, wanted: int) -> int:
    """``wanted`` tasks, but enough to keep all cores busy and no more than there are items."""
    return max(1, min(items, max(wanted, spark.sparkContext.defaultParallelism)))


def _copy_files(source_root: str, target_root: str):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, src_base = _filesystem(source_root)
        dst_fs, dst_base = _filesystem(target_root)
        for batch in batches:
            landed = []
            for path, name in zip(batch["path"], batch["file_name"]):
                with src_fs.open_input_stream(posixpath.join(src_base, path)) as src:
                    data = src.read()
                with dst_fs.open_output_stream(posixpath.join(dst_base, name)) as dst:
                    dst.write(data)
                landed.append(len(data))
            yield pd.DataFrame({"file_name": batch["file_name"], "bytes": landed})

    return copy


def fetch_flat(spark: SparkSession, tree_root: str, flat_root: str) -> dict:
    """Fetch job: copy each winning ``.xml`` file of the tree into the flat folder under its
    base name. Fails, writing nothing, when the tree holds no ``.xml`` file.

    ``flat_root`` must not exist yet or be empty, so that the folder ends up holding
    exactly the fetched files. Returns the files found and the files landed.
    """
    listing = list_tree(spark, tree_root)
    gate = source_not_empty(listing).first()
    if not gate["passed"]:
        raise EmptySourceError(f"no .xml file under {tree_root}")
    dst_fs, dst_base = _filesystem(flat_root)
    from pyarrow import fs as pafs

    info = dst_fs.get_file_info(dst_base)
    if info.type != pafs.FileType.NotFound and dst_fs.get_file_info(pafs.FileSelector(dst_base)):
        raise FileExistsError(f"target folder is not empty: {flat_root}")
    dst_fs.create_dir(dst_base, recursive=True)
    plan = fetch_plan(listing)
    ship_package(spark)
    size = plan.agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")).first()
    tasks = _tasks(spark, size["files"], size["bytes"] // BYTES_PER_TASK)
    landed = plan.select("path", "file_name").repartition(tasks).mapInPandas(
        _copy_files(tree_root, flat_root), "file_name string, bytes long"
    )
    n_landed = landed.count()
    return {"files_found": int(gate["xml_files"]), "files_landed": int(n_landed), "plan": plan}
