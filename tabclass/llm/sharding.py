"""Deal documents into shards of nearly equal bytes without separating equal texts.

Equal texts share a hash cell, and cells are the ordered atomic groups.  The
smallest feasible shard capacity is found by binary search, each candidate is
checked greedily over the cells' prefix sums, and the cell order is cut there.
Cells are hashed, so every shard is a random sample of the corpus.

Defined results: a null text has no bytes and counts as the empty text; repeated
rows and repeated ids are separate rows of one shard; an empty table gives no
rows; a group larger than a fair share gets a shard to itself and the others
are balanced among the remaining shards.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.common import read_documents, text_of
from tabclass.operators.ordering import numbered
from tabclass.session import stored

#: Hash cells: fixed, so the summary sent to the driver never grows with the corpus.
CELLS = 65_536
#: Bytes that each record takes besides its text.
RECORD_OVERHEAD = 8


def _greedy_ends(prefix: Sequence[int], start: int, capacity: int, limit: int) -> list[int]:
    """Ends of at most ``limit`` greedy runs of total <= capacity from group ``start`` on."""
    ends = []
    while start < len(prefix) - 1 and len(ends) < limit:
        start = bisect_right(prefix, prefix[start] + capacity) - 1
        ends.append(start)
    return ends


def _fits(prefix: Sequence[int], start: int, capacity: int, shards: int) -> bool:
    ends = _greedy_ends(prefix, start, capacity, shards)
    return start == len(prefix) - 1 or (bool(ends) and ends[-1] == len(prefix) - 1)


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity with which ``shards`` contiguous runs hold all groups."""
    prefix = [0, *accumulate(sizes)]
    low, high = max([0, *sizes]), prefix[-1]
    low = max(low, -(-prefix[-1] // shards))
    while low < high:
        middle = (low + high) // 2
        if _fits(prefix, 0, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: Sequence[int], shards: int) -> list[int]:
    """First group of shards 1, 2, ...: no shard exceeds the smallest feasible capacity.

    Within that capacity a cut goes where the shard comes nearest to the mean of
    what is left, as long as the rest still fits into the remaining shards.
    """
    capacity, prefix = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        furthest = bisect_right(prefix, prefix[start] + capacity) - 1
        aim = prefix[start] + (prefix[-1] - prefix[start]) / left
        near = bisect_left(prefix, aim, start)
        if near > start and near < len(prefix) and aim - prefix[near - 1] < prefix[near] - aim:
            near -= 1
        near = min(max(near, start), furthest)
        start = near if _fits(prefix, near, capacity, left - 1) else furthest
        cuts.append(start)
    return cuts


def plan_shards(cells: Sequence[tuple[int, int]], shards: int) -> tuple[dict[int, int], list[int]]:
    """From (cell, bytes): shards of cells too large to share one, and the first cells of the others.

    The second value lists the cell at which shard 1, 2, ... of the shared shards begins.
    """
    alone: dict[int, int] = {}
    rest, left = sum(size for _, size in cells), shards
    for cell, size in sorted(cells, key=lambda c: (-c[1], c[0])):
        if left <= 1 or size * left <= rest:
            break
        left -= 1
        rest -= size
        alone[cell] = left
    shared = sorted((cell, size) for cell, size in cells if cell not in alone)
    cuts = cut_points([size for _, size in shared], left)
    return alone, [shared[i][0] if i < len(shared) else CELLS for i in cuts]


def shard_by_bytes(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Per row: doc_id, size, text_crc32, shard and its gapless slot in the shard."""
    text = text_of(docs)
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("_cell")), "shard-sizes")
    cells = [(r["_cell"], r["bytes"]) for r in
             rows.groupBy("_cell").agg(F.sum("size").alias("bytes")).collect()]
    alone, begins = plan_shards(cells, shards)
    shard = F.lit(0)
    for cell in begins:
        shard = shard + (F.col("_cell") >= cell).cast("int")
    for cell, own in alone.items():
        shard = F.when(F.col("_cell") == cell, own).otherwise(shard)
    placed = rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"))
    return numbered(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard of 24, dealt so that shards hold nearly equal bytes."""
    placed = shard_by_bytes(read_documents(spark, tables_dir), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
