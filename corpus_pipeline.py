"""Prepare a training corpus from the documents table: filter, remove duplicates, mix and pack.

Every stage works on all that the stage before it kept.  A stage's result is written to
shared storage and read again by the next, so a lost executor costs at most one stage.
What a stage has stored on its way is deleted once its result is written.
All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.llm.common import read_documents
from tabclass.llm.exact_dedup import keep_first_copies
from tabclass.llm.mixing import mix_sources
from tabclass.llm.near_dedup import keep_one_of_each_class
from tabclass.llm.packing import pack_documents
from tabclass.llm.quality import keep_good, read_labels
from tabclass.session import stored_alone


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    return keep_good(docs, read_labels(spark, tables_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return keep_one_of_each_class(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents up to twice to meet the sources' weights; a document taken twice has two rows."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents' sequences into batches of similar length."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", filter_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the packed sequences."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored_alone(lambda: stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
