"""Keep one document of every group of equal texts, through an extendible-hash index.

Texts count as equal when they are the same after lower-casing A-Z. Equal texts are first
brought together by key and compared byte by byte, each task combining its own copies before
anything is sent. The distinct texts then go into an index on the shared file system: a
directory of key prefixes doubles until no bucket holds more than its share, and each owner
task writes the buckets of one range of keys, with texts of equal keys chained. Every
document finds its group there by key and digest.

Null counts as empty, and empty texts are equal. The row with the largest doc_id stays.
Repeated rows are copies of each other. An empty table gives an empty result; further
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from scenelake.session import work_folder

BUCKET_MOST = 200_000
DEPTH = 16  # the directory has at most 2**DEPTH entries

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text as it is compared."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def directory(cells: DataFrame, most: int = BUCKET_MOST) -> DataFrame:
    """Split the key space until no bucket holds more than ``most`` texts.

    ``cells`` has cell (the first DEPTH bits of a key) and n. Level d is the directory after d
    doublings; a bucket is the first prefix on its path that isn't overfull. Returns one row
    per cell: cell, bucket (its first cell) and depth."""
    levels = (
        cells.select("n", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth"), "cell")
        .select("n", "depth", F.expr(f"cast(floor(cell / power(2, {DEPTH} - depth)) as int)").alias("prefix"))
        .groupBy("depth", "prefix").agg(F.sum("n").alias("n"))
    )
    above = levels.where(F.col("n") > most).select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"), F.lit(True).alias("split"))
    buckets = levels.join(above, ["depth", "prefix"], "left").where(
        ((F.col("n") <= most) | (F.col("depth") == DEPTH)) & (F.col("split") | (F.col("depth") == 0))
    )
    width = F.expr(f"cast(power(2, {DEPTH} - depth) as int)")
    return buckets.select(
        "depth", (F.col("prefix") * width).alias("bucket"),
        F.explode(F.sequence(F.col("prefix") * width, (F.col("prefix") + 1) * width - 1)).alias("cell"),
    )


def build_index(docs: DataFrame, folder: str, most: int = BUCKET_MOST) -> DataFrame:
    """Write the index of distinct texts to ``folder`` and return it: bucket, depth, key,
    chain (place among texts of equal key), text_sha256, keep_id and group_size."""
    spark = docs.sparkSession
    text = normalised(F.col("text"))
    groups = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("body"))
        .groupBy(F.xxhash64("body").alias("key"), "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size")
    )
    groups.write.parquet(f"{folder}/texts")
    texts = spark.read.schema(groups.schema).parquet(f"{folder}/texts").withColumn(
        "cell", (F.shiftright("key", 64 - DEPTH) + 2 ** (DEPTH - 1)).cast("int")
    )
    buckets = directory(texts.groupBy("cell").agg(F.count("*").alias("n")), most)
    index = (
        texts.join(F.broadcast(buckets), "cell")  # 2**DEPTH rows at most
        .repartitionByRange("key")
        .withColumn("chain", F.row_number().over(Window.partitionBy("key").orderBy("text_sha256")))
        .select("bucket", "depth", "key", "chain", "text_sha256", "keep_id", "group_size")
    )
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def groups_of_copies(docs: DataFrame) -> DataFrame:
    """One row per document: the document that stays for it, its group's size and digest."""
    index = build_index(docs, work_folder(docs.sparkSession, "text-index"))
    text = normalised(F.col("text"))
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("body"))
        .select("doc_id", F.xxhash64("body").alias("key"), F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"))
        .join(index, ["key", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of rows repeated as a whole, one."""
    index = build_index(docs, work_folder(docs.sparkSession, "text-index"))
    digest = F.sha2(normalised(F.col("text")).cast("binary"), 256)
    named = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), digest.alias("digest"))
    stay = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("text_sha256"))
    return named.join(index, stay, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of equal texts among the documents of the folder."""
    return groups_of_copies(spark.read.parquet(f"{folder}/documents.parquet"))


DOCUMENT_COPIES_SQL = """
with texts as (
    select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as body
    from documents
)
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(body) as text_sha256
from texts
window same as (partition by body)
"""
