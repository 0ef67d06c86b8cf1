"""Whole-table queries of the text operators; each takes (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe
from marketlens.llm.checksums import crc32_of_ids
from marketlens.llm.decontamination import find_passages
from marketlens.llm.embedding_links import near_vectors
from marketlens.llm.html_text import extract_text
from marketlens.llm.packing import pack_documents
from marketlens.llm.pseudonyms import pseudonymize
from marketlens.llm.quality_rules import judged
from marketlens.llm.simhash import near_duplicates
from marketlens.llm.token_counts import count_tokens
from marketlens.llm.token_store import read_tokens, write_tokens
from marketlens.session import fresh_folder


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give a digest of both."""
    texts = read(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(texts).drop("text"))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of every document as a token store and read them back."""
    path = fresh_folder(spark, "token_store")
    write_tokens(read(spark, data_dir, "documents"), path)
    stored = read_tokens(spark, path).select("doc_id", "start", "n_tokens", "token_ids")
    return crc32_of_ids(stored).drop("token_ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece count of every document."""
    return count_tokens(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(read(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                        "component_id")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    found = near_vectors(read(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).drop("html").withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    found = judged(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(F.col("measured")[x].alias(x) for x in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many words of them."""
    found = find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonymize(read(spark, data_dir, "documents").select("doc_id", "text"),
                        pseudonym_key(spark), found="n_found")


def pseudonym_key(spark: SparkSession) -> str:
    """The key set for the session; the default only suits trial runs."""
    return spark.conf.get("spark.marketlens.pseudonymKey", "trial key")
