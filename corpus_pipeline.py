"""Prepare the documents table for training, stage by stage.

Each stage works on what the one before it kept, written as Parquet and read again:
language identification, near-duplicate removal, benchmark decontamination, mixing
to target shares, and token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.llm.decontaminate import keep_uncontaminated
from courtline.llm.language import keep_identified
from courtline.llm.mixing import mix_documents
from courtline.llm.simhash import keep_one_of_each
from courtline.llm.token_files import token_file_report
from courtline.session import run_dir, write_table


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a clear language."""
    return keep_identified(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote the benchmark in ``folder``."""
    return keep_uncontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and text forms meet their target shares."""
    return mix_documents(docs, only_sampled=True)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the kept documents as token files; one row per document with its place in them."""
    return token_file_report(docs)


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``folder``'s documents; the result is that of the last stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), run_dir(spark, name))
    return docs
