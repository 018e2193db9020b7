"""The corpus operators applied to a folder of stored tables, with their production parameters."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, decontamination, divergence, jaccard, licenses, pii, quality, repeats, sharding, toxicity, vector_search, word_tokens


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot among 24 shards."""
    return sharding.shard_report(table(spark, base_dir, "documents"))


def join_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return jaccard.near_duplicates(table(spark, base_dir, "documents"), size=4, least=Fraction(85, 100))


def find_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of fifty words or more that several documents have."""
    return repeats.repeated_passages(table(spark, base_dir, "documents"))


def find_benchmark_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document holds of the benchmark's items."""
    return decontamination.contamination_report(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all."""
    return vector_search.nearest(table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return bpe.token_report(table(spark, base_dir, "documents"), bpe.read_vocabulary())


def score_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is to be good, as labelled documents show it."""
    return quality.quality_report(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def score_document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is to be junk and to be toxic, as labelled documents show it."""
    return toxicity.toxicity_report(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def scan_document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that every document names."""
    return licenses.license_report(table(spark, base_dir, "documents"))


def find_document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(table(spark, base_dir, "documents"))


def encode_document_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's tokens, encoded through a table of distinct words, and of the text decoded from them."""
    return word_tokens.word_token_report(table(spark, base_dir, "documents"), word_tokens.read_tokenizer())


def audit_document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the word use of each source lies from that of other sources and of its language."""
    return divergence.audit_sources(table(spark, base_dir, "documents"))
