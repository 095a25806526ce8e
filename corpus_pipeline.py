"""From raw documents to token files for language-model training.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, in
the columns it got; the last writes token files and returns their index.  Every
stage's result is written before the next one reads it, so a lost executor
costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worktime.llm import decontamination, mixing, quality, simhash, token_files
from worktime.llm.queries import tokenizer_file
from worktime.sources.tables import read_table
from worktime.sources.workspace import new_run_dir


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failing lines, and documents that are junk or lose too much of their text."""
    return quality.clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark passage."""
    return decontamination.clean_of_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source up to its weight, repeating documents of small ones."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return where each document lies."""
    return token_files.token_index(spark, docs, tokenizer_file())


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source mix", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    root = new_run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{root}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
