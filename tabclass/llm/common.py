"""Helpers shared by the corpus operators: the documents table, their texts and rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.session import table_path

#: A run of ASCII white space, as Java and Python patterns write it.
WHITE = r"[\x20\x09-\x0D]+"
#: Stands for a null doc_id where ids are ordered, so such rows come last.
NO_ID = 2**63 - 1
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def text_of(df: DataFrame, column: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def word_count(df: DataFrame, column: str = "text") -> Column:
    """Number of runs without ASCII white space; none for null."""
    return F.regexp_count(text_of(df, column), F.lit(WORD)).cast("bigint")


def row_keys(docs: DataFrame) -> list[Column]:
    """``id`` and ``text_key``, which tell apart all rows but exact repeats; a missing id is NO_ID."""
    return [F.coalesce(docs["doc_id"], F.lit(NO_ID)).alias("id"), F.xxhash64(text_of(docs)).alias("text_key")]


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by doc_id and text_key in ``kept``, each once; columns unchanged."""
    keys = kept.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text_key")
    return (docs.select(F.struct("*").alias("doc"), *row_keys(docs)).join(keys, ["id", "text_key"])
            .dropDuplicates(["id", "text_key"]).select("doc.*"))
