"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read again for the next stage. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm import exact_dedup, jaccard_join, mixing, packing, toxicity
from scenelake.session import work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the folder's labels finds toxic."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return exact_dedup.without_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group whose five-word shingles overlap by 80 % or more."""
    groups = jaccard_join.similar_documents(docs, n=5, percent=80)
    first = groups.where("component_id <=> doc_id").select(F.col("doc_id").alias("first_id"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.pack(packing.pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("n-gram Jaccard join", remove_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        out = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
