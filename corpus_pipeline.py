"""From raw documents to training tokens: each stage works on the documents that the one before it keeps.

Poor documents go, then near duplicates but for one of each group; benchmark passages are cut
out, the rest is mixed to the standard proportions and written as token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telcoforge.llm.decontamination import cut_leaks
from telcoforge.llm.mixing import mixed_documents
from telcoforge.llm.near_duplicates import drop_near_duplicates
from telcoforge.llm.quality_rules import keep_good_documents
from telcoforge.llm.tables import written
from telcoforge.llm.token_files import write_and_index
from telcoforge.llm.vocabularies import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs, tokenizer_file("piece_bpe_32k.model"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of the benchmark in sf_dir."""
    return cut_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def training_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The standard mixture; a document has a row for each epoch that uses it."""
    return mixed_documents(docs)


def token_index(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the token files that this writes."""
    return write_and_index(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", clean_documents),
    ("mixture", training_documents),
    ("token files", token_index),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir, each to what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
