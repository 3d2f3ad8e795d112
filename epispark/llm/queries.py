"""Corpus jobs as functions of (spark, data_dir).

``data_dir`` holds documents, labels, benchmark, pages and embeddings as
Parquet tables. Every job covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.llm import quality, token_files, toxicity
from epispark.llm.decontamination import benchmark_leaks
from epispark.llm.labelled import held_out
from epispark.llm.language import detect_languages
from epispark.llm.mixing import mix_sources
from epispark.llm.near_duplicates import near_duplicates
from epispark.llm.personal_data import personal_report
from epispark.llm.resampling import resample
from epispark.llm.secrets import secret_report
from epispark.llm.storage import read
from epispark.llm.url_filter import Rule, judge_urls
from epispark.llm.vector_search import top_inner_products

END_OF_DOCUMENT = 2


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents encoded to token shards: position, length and checksum."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return token_files.read_token_shards(token_files.write_token_shards(docs, tokenizer_path(), END_OF_DOCUMENT))


def _scored(df: DataFrame, threshold: float) -> DataFrame:
    return df.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    labels = read(spark, data_dir, "labels", "doc_id", "quality")
    return _scored(quality.score_quality(docs, labels, ["doc_id"]), 0.5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by 85 % overlap of their four-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents", "doc_id", "text"), size=4, percent=85)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return benchmark_leaks(docs, read(spark, data_dir, "benchmark", "item_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed towards equal sources, none read more than one and
    a half times as often as another."""
    return mix_sources(read(spark, data_dir, "documents", "doc_id", "source", "text"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_report(read(spark, data_dir, "documents", "doc_id", "text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return _scored(toxicity.score_toxicity(docs, read(spark, data_dir, "labels", "doc_id", "toxic")), 0.7)


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_report(read(spark, data_dir, "documents", "doc_id", "text"))


URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url allowed or blocked."""
    return judge_urls(read(spark, data_dir, "pages", "page_id", "url", "html"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector."""
    vectors = read(spark, data_dir, "embeddings", "vec_id", "embedding")
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    found = detect_languages(docs, docs.where(~apart))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document weighted by its likeness to the benchmark texts, with a
    twentieth of them drawn."""
    return resample(read(spark, data_dir, "documents", "doc_id", "text"), read(spark, data_dir, "benchmark", "text"))
