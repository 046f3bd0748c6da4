"""Turn raw documents into packed training sequences, stage by stage.

Each stage works on the documents that the one before it kept, and writes its
result as Parquet in the session's checkpoint folder before the next one reads it.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.decontamination import benchmark_overlaps
from larder.llm.near_duplicates import near_duplicate_groups
from larder.llm.packing import pack_documents
from larder.llm.repeated_passages import remove_repeated_passages
from larder.llm.toxicity import without_toxic_documents
from larder.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity network rejects."""
    return without_toxic_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with similar five-word shingles."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines and passages that stand in an earlier document; drop texts of which nothing is left.

    The number of characters in the column ``n_chars`` follows the text.
    """
    cut = remove_repeated_passages(docs).where(
        (F.size("removed") == 0) | (F.length(F.trim(F.coalesce("text", F.lit("")))) > 0))
    return cut.withColumn("n_chars", F.when(F.size("removed") > 0, F.char_length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaked = benchmark_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
