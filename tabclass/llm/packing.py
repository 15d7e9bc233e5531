"""Batches of similar lengths that waste little padding.

The global histogram of sequence lengths goes through a dynamic program that
chooses the bucket boundaries with the least padding overall.  Inside a bucket
sequences are shuffled by a seeded hash and cut into batches of at most
``batch_tokens`` tokens, padding included.

Defined results: a null or empty text is one sequence of just its end mark; a text
longer than ``max_length`` becomes several sequences, none of it is lost; repeated rows
are packed each; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.common import read_documents, word_count
from tabclass.operators.ordering import numbered
from tabclass.session import stored

#: Longest sequence: also the most entries that the length histogram can have.
MAX_LENGTH = 2_048
BUCKETS = 16
BATCH_TOKENS = 65_536


def bucket_lengths(lengths: Sequence[int], rows: Sequence[int], buckets: int) -> list[int]:
    """Padded lengths of at most ``buckets`` buckets with the least total padding.

    ``lengths`` ascend; ``rows`` counts the sequences of each.  A bucket pads its
    sequences to its longest, so only occurring lengths can be boundaries.
    """
    n = len(lengths)
    if n == 0:
        return []
    longest = np.asarray(lengths, dtype=np.int64)
    before = np.concatenate([[0], np.cumsum(np.asarray(rows, dtype=np.int64))])
    # best[j]: least padded total of the first j lengths; what is padded up to is counted whole.
    best = np.concatenate([[0], longest * before[1:]])
    choice = []
    for _ in range(min(buckets, n) - 1):
        new, cut = best.copy(), np.zeros(n + 1, dtype=np.int64)
        for j in range(1, n + 1):
            total = best[:j] + longest[j - 1] * (before[j] - before[:j])
            cut[j] = np.argmin(total)
            new[j] = total[cut[j]]
        choice.append(cut)
        best = new
    ends, j = [], n
    while j > 0:
        ends.append(int(longest[j - 1]))
        j = int(choice.pop()[j]) if choice else 0
    return ends[::-1]


def pack(docs: DataFrame, length: Column, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS, seed: int = 0) -> DataFrame:
    """One row per sequence: doc_id, piece, start, length, bucket_length, batch and row in the batch.

    ``length`` is the tokens of a row of ``docs``, at least 1; ``batch`` counts from 0
    within each bucket length.
    """
    piece = F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / max_length).cast("int")))
    rows = (docs.select("doc_id", length.cast("bigint").alias("length"))
            .select("doc_id", "length", piece.alias("piece"))
            .select("doc_id", "piece", (F.col("piece") * F.lit(max_length)).cast("bigint").alias("start"),
                    F.least(F.lit(max_length), F.col("length") - F.col("piece") * max_length)
                    .cast("int").alias("length")))
    rows = stored(rows, "sequences")
    histogram = sorted(rows.groupBy("length").count().collect())
    ends = bucket_lengths([r[0] for r in histogram], [r[1] for r in histogram], buckets)
    bucket = F.lit(max_length)
    for end in reversed(ends):
        bucket = F.when(F.col("length") <= end, end).otherwise(bucket)
    drawn = rows.withColumn("bucket_length", bucket).withColumn(
        "_draw", F.xxhash64("doc_id", "piece", F.lit(seed)))
    placed = numbered(drawn, ["bucket_length"], ["_draw", "doc_id", "piece"], "place")
    capacity = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    return placed.select(
        "doc_id", "piece", "start", "length", "bucket_length",
        F.floor(F.col("place") / capacity).alias("batch"), (F.col("place") % capacity).cast("int").alias("row"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents by their words, with one more token each for the end mark."""
    return pack(docs, word_count(docs) + 1)


def length_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's sequences with their length bucket and batch."""
    return pack_documents(read_documents(spark, tables_dir))
