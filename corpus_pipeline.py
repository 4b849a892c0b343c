"""Documents made ready for language-model training, in five stages.

Toxic documents go, then near copies, then passages that earlier documents hold, then
documents that leak benchmark items; what is left is packed into token sequences. Every
stage takes the documents that the one before kept and returns them in the same columns,
except the last, which returns where each piece of each document lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.jobs import TOXIC_FROM, pack_documents, read_table
from ledgerlake.llm.leaks import SHINGLE, find_leaks
from ledgerlake.llm.repeats import cut_repeats
from ledgerlake.llm.simhash import near_duplicates
from ledgerlake.llm.toxicity import train_on, without_toxic
from ledgerlake.llm.workers import ship_library
from ledgerlake.session import configure, fresh_dir


def without(docs: DataFrame, found: DataFrame, key: Column) -> DataFrame:
    """Documents whose ``key`` is not in the one column of ``found``.

    The keys are stored first: Spark then knows their size, and shuffles texts only if they are many.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "left-out")
    keys = found.distinct()
    keys.write.parquet(path)
    keys = spark.read.schema(keys.schema).parquet(path)
    return docs.join(keys, key == keys[keys.columns[0]], "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on all labels, does not reject."""
    return without_toxic(docs, train_on(docs, read_table(spark, sf_dir, "labels"), F.lit(True)), TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; documents without an id stay."""
    copies = near_duplicates(docs).filter("doc_id != component_id").select(F.col("doc_id").alias("copy"))
    return without(docs, copies, docs["doc_id"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that one with a smaller id already holds."""
    cleaned = cut_repeats(docs)
    chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", chars).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. They are told apart by their text, so those without an id of their own go too.

    Items of fewer than five words stand in clean documents by chance, so they remove none.
    """
    texts = docs.select(F.md5("text").alias("leaking"), "text")
    leaks = find_leaks(texts, read_table(spark, sf_dir, "benchmark"), id_col="leaking")
    return without(docs, leaks.where(F.col("item_words") >= SHINGLE).select("leaking"), F.md5(docs["text"]))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    ship_library(configure(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        found = stage(spark, docs, sf_dir)
        found.write.parquet(path)
        docs = spark.read.schema(found.schema).parquet(path)
    return docs
