"""The corpus operators applied to a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.divergence import source_divergence
from ledgerlake.llm.language_model import score_documents
from ledgerlake.llm.leaks import find_leaks
from ledgerlake.llm.lexical_search import rank_documents
from ledgerlake.llm.licenses import find_licenses
from ledgerlake.llm.packing import pack_pieces, token_pieces
from ledgerlake.llm.repeats import cut_repeats
from ledgerlake.llm.sequence_filling import fill_sequences, whole_pieces
from ledgerlake.llm.sharding import place_in_shards, rendezvous_shard
from ledgerlake.llm.simhash import near_duplicates
from ledgerlake.llm.token_counts import count_tokens
from ledgerlake.llm.toxicity import score_toxicity, train_on
from ledgerlake.llm.vector_search import top_inner_products
from ledgerlake.llm.workers import ship_library
from ledgerlake.session import configure


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_library(configure(spark))
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def run_cut_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in every document once passages of 13 words from earlier documents are cut.

    ``kept_sha256`` is the digest of the words that stay, joined by single spaces.
    """
    kept = cut_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(digests).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of the whole documents table."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by exact integer inner product."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


SHARDS = 8


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of every document among eight, and its shard if there were nine."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    dealt = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
                        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return place_in_shards(dealt).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


TOKEN_LIMIT = 512


def run_count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def run_find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold the text of a benchmark item, with the share of the item found."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the near-duplicate group it belongs to."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that carry a licence notice, with the licence and the passage that names it."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


TOXIC_FROM = 0.3


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document by a model fitted on three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_on(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def run_score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model trained on nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = score_documents(read_table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms each uses most beyond its language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def run_rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def run_fill_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, cut only where they must be, in as few sequences of 1024 tokens as possible."""
    pieces = whole_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return fill_sequences(digests)
