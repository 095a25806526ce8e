"""The corpus operators over stored tables: one function ``(spark, data_dir)`` per result.

``data_dir`` holds ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from worktime.llm import decontamination, licences, mixing, passages, personal_data, quality, shards, simhash, token_files, url_filter, vector_codes, warc
from worktime.sources.tables import read_table


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in a folder, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and say where each lies in the files."""
    return token_files.token_index(spark, read_table(spark, data_dir, "documents"), tokenizer_file())


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the line rules for every document."""
    return quality.quality_report(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontamination.leaked_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data_report(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def passage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    return passages.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list the records."""
    return warc.archive_pages(spark, read_table(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block the address of every page."""
    return url_filter.page_verdicts(read_table(spark, data_dir, "pages"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in documents."""
    return licences.licensed_documents(read_table(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in random order to 24 shards and say where each lies."""
    return shards.shard_report(read_table(spark, data_dir, "documents"))


def vector_codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-byte code for every embedding, with its error."""
    return vector_codes.compress(read_table(spark, data_dir, "embeddings"))
