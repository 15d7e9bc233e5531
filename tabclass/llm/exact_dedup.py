"""Exact duplicates found through a minimal perfect hash over already known texts.

The distinct digests of the earlier documents (the history) are hashed without
collisions or gaps, bucket by bucket.  Each slot holds the full digest and the
locator of the row that stays.  Later documents look their digest up and compare
all of its bytes: members repeat a known text; the others are grouped among
themselves.

Texts are equal when they are the same after replacing each run of ASCII white
space by one space.  Defined results: a null text counts as empty; among equal
texts the smallest doc_id stays, null ids last, and of repeated rows just one;
an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabclass.llm.common import NO_ID, WHITE, keep_rows, read_documents, row_keys, text_of
from tabclass.session import stored

#: Mean number of distinct digests in a bucket of the index; bounds what a task holds at once.
BUCKET_DIGESTS = 1_000

INDEX_SCHEMA = ("bucket bigint, level_bits array<int>, bits binary, digests binary, "
                "winner_ids array<bigint>, winner_rows array<bigint>, copies array<bigint>")


def _place(lanes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Position of each digest in the bitmap of ``level``; lanes: uint64, four per digest."""
    x = lanes[:, 1] + lanes[:, 2] * np.uint64(2 * level + 1)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((x >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def _lanes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


def perfect_hash(lanes: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes of the levels and their joined bitmap.

    On each level a digest alone at its position claims it; the others go on to
    the next level.  A digest's slot is the number of claimed positions before its own.
    """
    sizes, maps = [], []
    while len(lanes):
        size = 2 * len(lanes)
        at = _place(lanes, len(sizes), size)
        single = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        maps.append(single)
        lanes = lanes[~single[at]]
    return sizes, np.concatenate(maps) if maps else np.zeros(0, bool)


def slots_of(lanes: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each digest, or -1 where no level claims it."""
    rank, found = np.cumsum(bits) - 1, np.full(len(lanes), -1, dtype=np.int64)
    start, open_ = 0, np.arange(len(lanes))
    for level, size in enumerate(sizes):
        at = start + _place(lanes[open_], level, size)
        hit = bits[at]
        found[open_[hit]] = rank[at[hit]]
        open_, start = open_[~hit], start + size
    return found


def _build(group: pa.Table) -> pa.Table:
    digests = group["digest"].to_pylist()
    sizes, bits = perfect_hash(_lanes(digests))
    order = np.argsort(slots_of(_lanes(digests), sizes, bits))
    column = lambda name: [group[name].to_numpy()[order].tolist()]
    return pa.table({
        "bucket": pa.array([group["bucket"][0].as_py()], pa.int64()),
        "level_bits": pa.array([sizes], pa.list_(pa.int32())), "bits": [np.packbits(bits).tobytes()],
        "digests": [b"".join(digests[i] for i in order)], "winner_ids": column("winner_id"),
        "winner_rows": column("winner_row"), "copies": column("copies")})


LOOKUP_SCHEMA = ("digest binary, part bigint, own_id bigint, own_row bigint, own_copies bigint, "
                 "winner_id bigint, winner_row bigint, copies bigint")


def _look_up(asked: pa.Table, index: pa.Table) -> pa.Table:
    n = len(asked)
    answers = [np.zeros(n, dtype=np.int64) for _ in range(3)]
    known = np.zeros(n, dtype=bool)
    if n and len(index):
        entry = index.to_pylist()[0]
        lanes, stored_lanes = _lanes(asked["digest"].to_pylist()), _lanes([entry["digests"]])
        bits = np.unpackbits(np.frombuffer(entry["bits"], np.uint8), count=sum(entry["level_bits"]))
        slot = slots_of(lanes, entry["level_bits"], bits.astype(bool))
        known = (slot >= 0) & (stored_lanes[slot] == lanes).all(axis=1)
        for answer, name in zip(answers, ("winner_ids", "winner_rows", "copies")):
            answer[known] = np.array(entry[name], dtype=np.int64)[slot[known]]
    out = asked.select(["digest", "part", "own_id", "own_row", "own_copies"])
    for name, answer in zip(("winner_id", "winner_row", "copies"), answers):
        out = out.append_column(name, pa.array(answer, pa.int64(), mask=~known))
    return out


def digest_rows(docs: DataFrame) -> DataFrame:
    """Per row: its id, digest and row number; the row number's high bits name the reading task."""
    digest = F.unhex(F.sha2(F.regexp_replace(text_of(docs), WHITE, " "), 256))
    return docs.select(*row_keys(docs), digest.alias("digest"),
                       F.monotonically_increasing_id().alias("row"))


def build_index(history: DataFrame, buckets: int) -> DataFrame:
    """Index of the distinct digests of ``history`` (rows of ``digest_rows``), one row per bucket."""
    first = F.min(F.struct("id", "row"))
    distinct = history.groupBy("digest").agg(first.alias("w"), F.count("*").alias("copies"))
    return (distinct.select(_bucket(buckets), "digest", F.col("w.id").alias("winner_id"),
                            F.col("w.row").alias("winner_row"), "copies")
            .groupBy("bucket").applyInArrow(_build, INDEX_SCHEMA))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256 and text_key.

    The earlier half of the ids is the history, the later half the new delivery.
    What travels to the index is one row per digest and reading task, so a text
    with very many copies never gathers in one task.
    """
    rows = stored(digest_rows(docs), "digests")
    size = rows.agg(F.count("*").alias("n"), F.percentile_approx("id", 0.5).alias("half")).first()
    buckets = size["n"] // BUCKET_DIGESTS + 1
    known = F.col("id") <= F.lit(size["half"])
    part = F.shiftright("row", 33).alias("part")
    fresh = F.min(F.when(~known, F.struct("id", "row")))
    asked = (rows.groupBy("digest", part)
             .agg(fresh.alias("own"), F.count(F.when(~known, 1)).alias("own_copies"))
             .select(_bucket(buckets), "digest", "part", F.col("own.id").alias("own_id"),
                     F.col("own.row").alias("own_row"), "own_copies"))
    answers = (asked.groupBy("bucket").cogroup(build_index(rows.where(known), buckets).groupBy("bucket"))
               .applyInArrow(_look_up, LOOKUP_SCHEMA))
    same = Window.partitionBy("digest")
    winner = F.coalesce(F.when(F.col("winner_row").isNotNull(), F.struct(
        F.col("winner_id").alias("id"), F.col("winner_row").alias("row"))),
        F.min(F.when(F.col("own_row").isNotNull(), F.struct(
            F.col("own_id").alias("id"), F.col("own_row").alias("row")))).over(same))
    groups = answers.select("digest", "part", winner.alias("winner"), (
        F.coalesce("copies", F.lit(0)) + F.sum("own_copies").over(same)).alias("group_size"))
    back = rows.withColumn("part", F.shiftright("row", 33)).join(groups, ["digest", "part"])
    return back.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
        F.nullif("winner.id", F.lit(NO_ID)).alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "text_key")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text repeats an earlier one; columns unchanged."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays for its text and the number of equal texts."""
    return exact_duplicates(read_documents(spark, tables_dir)).drop("text_key")
