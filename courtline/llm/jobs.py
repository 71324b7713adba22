"""The text operators applied to whole tables: ``job(spark, folder)`` reads
``<folder>/<table>.parquet`` and returns one row per document, page or line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.llm.decontaminate import contamination_report
from courtline.llm.html_text import main_text_report
from courtline.llm.language import held_out, language_report
from courtline.llm.licenses import license_report
from courtline.llm.mixing import mixing_report
from courtline.llm.personal_data import personal_data_report
from courtline.llm.quality import quality_report
from courtline.llm.quality_model import quality_score_report
from courtline.llm.simhash import duplicate_report
from courtline.llm.token_counts import count_section_tokens
from courtline.llm.token_files import token_file_report
from courtline.llm.vector_codes import vector_code_report


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data_report(table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and phrases in each document."""
    return license_report(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items quoted in each document."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether it is kept."""
    return quality_report(table(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    return language_report(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return main_text_report(table(spark, folder, "pages"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document, from one encoding of the whole text."""
    return count_section_tokens(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return duplicate_report(table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: place, size and checksum of each."""
    return token_file_report(table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of each document in a mix of sources, languages and text forms."""
    return mixing_report(table(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled documents that are not held out."""
    return quality_score_report(table(spark, folder, "documents"), table(spark, folder, "labels"), held_out())


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compressed code and error of each embedding."""
    return vector_code_report(table(spark, folder, "embeddings"))
