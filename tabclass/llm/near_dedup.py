"""Near duplicates by DartMinHash signatures, banded joins and exact verification.

A text is the set of its runs of five words; each run is an element with a weight.
Darts are thrown at every element's weight region by a hash of the element, so
texts with the same element see the same darts.  A signature keeps the earliest dart
for each coordinate; two signatures agree in a coordinate with the probability of the
texts' weighted Jaccard similarity.  Texts that agree in a whole band share a bucket, and
those whose exact similarity is at or above the threshold are linked into classes.  Every
bucket's texts are first compared with a few leaders.  Where a bucket then still holds
several classes, a join on the texts' rarest word runs finds every link between them.

Weights are 1 for each distinct run by default, which makes the similarity the plain
Jaccard of the word runs; with ``repeats=True`` they count the run's occurrences.

Defined results: a text of fewer than five words is one run of all its words; texts
without words form one class; the smallest doc_id of a class stays, null ids last, and of
repeated rows just one; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabclass.llm.common import NO_ID, keep_rows, read_documents, row_keys, text_of
from tabclass.llm.components import connected_components
from tabclass.llm.words import slices, split_words
from tabclass.operators.lookup import MAX_BROADCAST_BYTES, data_bytes
from tabclass.session import stored

RUN_WORDS = 5
SIMILARITY = 0.8
#: A pair at the threshold agrees in at least one of the bands with probability 1 - 3e-6.
BANDS, BAND_SIZE = 24, 4
#: Text bytes signed at once; each takes about 30 bytes of working memory.
PIECE_BYTES = 4_000_000
#: Distances at which the leaders of a bucket's parts are compared with each other.
NEIGHBOURS = (1, 2, 3)
#: Texts are told apart by size in steps of 2%, so that few runs of each have to be joined.
SIZE_STEPS = np.unique(np.ceil(1.02 ** np.arange(1_200)).astype(np.int64))
#: Counters of word runs; runs that share one count as equally frequent.
RUN_COUNTERS = 2**20


def mix64(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of splitmix64)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def word_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of each text: text number, 44-bit hash and count, ordered by both."""
    words = split_words(texts)
    distinct = words.distinct.to_numpy(zero_copy_only=False)
    table = np.where(distinct == "", np.uint64(0), hash_array(distinct, categorize=False))
    value = table[words.codes] if len(table) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.starts))
    value, owner = value[value != 0], owner[value != 0]  # white space at either end splits off empty words
    size = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(size) - size
    place = np.arange(len(value)) - first[owner]
    run = np.zeros(len(value), np.uint64)
    for step in range(RUN_WORDS):
        there = place + step < size[owner]
        at = np.minimum(np.arange(len(value)) + step, max(0, len(value) - 1))
        run = mix64(run ^ np.where(there, value[at], np.uint64(step)), step) if len(value) else run
    begins = (place == 0) | (place + RUN_WORDS <= size[owner])
    keys = (owner[begins].astype(np.uint64) << np.uint64(44)) | (run[begins] >> np.uint64(20))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64(2**44 - 1), counts


def occurrences(owner: np.ndarray, run: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every occurrence of the word runs, each occurrence an element of its own.

    The plain similarity of these sets is the runs' similarity weighted by their counts.
    """
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    owner, run = np.repeat(owner, count), np.repeat(run, count)
    return owner, np.where(nth == 0, run, mix64(run + (nth.astype(np.uint64) << np.uint64(44))))


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, owners: int,
                    coordinates: int) -> np.ndarray:
    """Signatures of ``owners`` weighted sets; row i is all 0 if set i is empty.

    An element's weight region is cut into unit cells, each with its own stream of
    darts of unit rate.  A set looks at the darts up to a time at which all its
    coordinates are expected to be hit, and at later ones only if some are not.
    """
    total = np.bincount(owner, weights=weight, minlength=owners)
    found = np.zeros(owners * coordinates, np.uint64)
    first = np.full(owners * coordinates, np.inf)
    until = coordinates * (np.log(coordinates) + 2) / np.maximum(total, 1e-300)
    open_ = total > 0
    while open_.any():
        pick = open_[owner]
        cells = np.ceil(weight[pick]).astype(np.int64)
        who, size = np.repeat(owner[pick], cells), np.repeat(weight[pick], cells)
        level = np.arange(len(who)) - np.repeat(np.cumsum(cells) - cells, cells)
        stream = mix64(np.repeat(element[pick], cells) + (level.astype(np.uint64) << np.uint64(44)))
        time, throw = -np.log(_uniform(mix64(stream, 1))), 1
        while len(who):
            alive = time < until[who]
            who, size, level, stream, time = who[alive], size[alive], level[alive], stream[alive], time[alive]
            dart = mix64(stream, 3 * throw)
            inside = level + _uniform(mix64(stream, 3 * throw + 1)) < size  # else it lands above the weight
            slot = (who * coordinates + (dart % np.uint64(coordinates)).astype(np.int64))[inside]
            np.minimum.at(first, slot, time[inside])
            best = first[slot] == time[inside]
            found[slot[best]] = dart[inside][best]
            throw += 1
            time = time - np.log(_uniform(mix64(stream, 3 * throw - 1)))
        open_ = open_ & np.isinf(first.reshape(owners, coordinates)).any(axis=1)
        until = np.where(open_, 2 * until, until)
    return found.reshape(owners, coordinates)


#: A text, named by its doc_id and row; the smallest one names a class.
NODE = "struct<id:bigint,row:bigint>"
SIGNED = "id bigint, row bigint, text_key bigint, digest binary, size int, runs binary, bands array<bigint>"


def _sign(repeats: bool):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", PIECE_BYTES):
                owner, run, count = word_runs(piece["text"])
                n = len(piece)
                weight = count.astype(np.float64) if repeats else np.ones(len(run))
                signature = dart_signatures(owner, run, weight, n, BANDS * BAND_SIZE).reshape(n * BANDS, BAND_SIZE)
                band = np.tile(np.arange(BANDS, dtype=np.uint64), n)
                for column in range(BAND_SIZE):
                    band = mix64(band ^ signature[:, column], column)
                if repeats:
                    owner, run = occurrences(owner, run, count)
                ends = np.cumsum(np.bincount(owner, minlength=n))
                short = (run & np.uint64(2**32 - 1)).astype("<u4")
                runs = [np.sort(short[a:b]).tobytes() for a, b in zip([0, *ends], ends)]
                whole = [run[a:b].tobytes() for a, b in zip([0, *ends], ends)]
                bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()),
                                                 pa.array(band.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [piece["id"], piece["row"], piece["text_key"],
                     pa.array([hashlib.blake2b(w, digest_size=16).digest() for w in whole], pa.binary()),
                     pa.array(np.diff([0, *ends]), pa.int32()), pa.array(runs, pa.binary()), bands],
                    ["id", "row", "text_key", "digest", "size", "runs", "bands"])

    return sign


def keep_marked(df: DataFrame, marked: DataFrame, column: str, slots: int | None = None) -> DataFrame:
    """The rows of ``df`` whose ``column`` occurs in ``marked``, found without a shuffle of ``df``.

    The values to keep are broadcast as one bit each; where the bits are too large, a plain
    semi-join does the same.  Row numbers are dense enough to be bits themselves.  Hashes are
    first folded into ``slots`` bits, so that a few other rows stay as well.
    """
    number = F.pmod(F.col(column), F.lit(slots)) if slots else F.col(column)
    at = F.bitmap_bit_position(number)
    bits = stored(marked.groupBy(F.bitmap_bucket_number(number).alias("bucket"))
                  .agg(F.bitmap_construct_agg(at).alias("bits")), "marked")
    if data_bytes(bits) > MAX_BROADCAST_BYTES:
        return df.join(marked.select(column), column, "left_semi")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    there = (F.col("bucket") == F.bitmap_bucket_number(number)) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return df.join(F.broadcast(bits), there, "left_semi")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """Each node's bands whose bucket (``key``) holds other nodes too, with the bucket's number of nodes."""
    rows = nodes.select("node", "size", F.posexplode("bands").alias("band", "key"))
    # Stored before they are joined, so that a bucket with very many nodes can be split.
    shared = stored(rows.groupBy("key").agg(F.count("*").alias("nodes")).where("nodes > 1"), "buckets")
    # Most buckets hold one node; with 16 bits for each other bucket, few of their rows are shuffled.
    return stored(keep_marked(rows, shared, "key", 16 * shared.count() or 1).join(shared, "key"), "bucket-nodes")


def leader_links(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes to compare first, from the shared buckets.

    Within a band's bucket every node is paired with the bucket's leader: the node whose
    buckets hold the most nodes in all.  Variants of one text can be similar to that text
    alone and not to each other; the text itself is then in the largest bucket of every band
    and leads it.

    For similar texts that no leader links, a bucket is also cut into as many parts as a
    shuffle has partitions.  Nodes are paired with a leader drawn for their part, and those
    leaders with near neighbours, which are all others in a small bucket.  So the pairs grow
    with a bucket's size, not its square, and no task gets a whole large bucket.  These
    leaders are drawn anew for each third of the bands.
    """
    parts = max(64, int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    drawn = (members.withColumn("reach", F.sum("nodes").over(Window.partitionBy("node")))
             .select("key", F.struct(-F.col("reach"), "node", "size").alias("rank"),
                     F.struct(F.xxhash64(F.col("band") % 3, "node").alias("draw"), "node", "size").alias("own")))
    heads = stored(drawn.groupBy("key").agg(F.min("rank").alias("lead")), "bucket-leaders")
    part = F.pmod(F.xxhash64("own.node"), F.lit(parts))
    local = drawn.select("key", "own", F.min("own").over(Window.partitionBy("key", part)).alias("lead"))
    leaders = Window.partitionBy("key").orderBy("own")
    upper = (local.where(F.col("own") == F.col("lead"))
             .select("own", *[F.lag("own", n).over(leaders).alias(f"near{n}") for n in NEIGHBOURS]))

    def pair(other: str) -> Column:
        small, large = F.least("own.size", f"{other}.size"), F.greatest("own.size", f"{other}.size")
        return F.struct(F.least("own.node", f"{other}.node").alias("a"), F.greatest("own.node", f"{other}.node").alias("b"),
                        (small >= SIMILARITY * large).alias("can")).alias("p")

    found = (drawn.join(heads, "key").select(pair("lead")).unionByName(local.select(pair("lead")))
             .unionByName(upper.select(F.explode(F.array(*[pair(f"near{n}") for n in NEIGHBOURS])).alias("p"))))
    return found.select("p.*").where("can AND a < b").select("a", "b").distinct()


def unsettled_nodes(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and its class ``top`` for the nodes of buckets that hold several classes.

    In a bucket of two nodes the leader has met the other one, so nothing is left to compare.
    """
    placed = stored(members.where("nodes > 2").select("key", "node")
                    .join(classes.select(F.col("a").alias("node"), F.col("b").alias("top")), "node", "left")
                    .select("key", "node", F.coalesce("top", "node").alias("top")), "bucket-classes")
    mixed = stored(placed.groupBy("key").agg(F.min("top").alias("least"), F.max("top").alias("most"))
                   .where("least != most").select("key"), "mixed-buckets")
    return stored(keep_marked(placed, mixed, "key", 16 * mixed.count() or 1).select("node", "top").distinct(), "unsettled")


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(RUN_COUNTERS, np.int64)
    for batch in batches:
        for runs in batch["runs"]:
            total += np.bincount(np.frombuffer(runs.as_buffer(), "<u4") % RUN_COUNTERS, minlength=RUN_COUNTERS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])


def rare_keys(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of a text whose word ``runs`` are given rarest first, and on which side of the join each stands.

    Two texts of m and n runs are similar if at least s / (1 + s) * (m + n) runs are common.  Then
    some common run is among the first of both, as many as each can miss and one more.  The keys
    name the run and both texts' size steps.  The side is -1 for the smaller step, 1 for
    the larger one, and 0 if both are the same.
    """
    n = len(runs)
    step = lambda size: int(np.searchsorted(SIZE_STEPS, size, "right")) - 1
    least, most = int(np.ceil(SIMILARITY * n - 1e-6)), int(n / SIMILARITY + 1e-6)
    own, keys, sides = step(n), [], []
    for other in range(step(least), step(most) + 1):
        common = int(np.ceil(SIMILARITY / (1 + SIMILARITY) * (n + max(least, SIZE_STEPS[other])) - 1e-6))
        first = runs[:max(0, n - common + 1)].astype(np.uint64)
        keys.append(mix64(first | np.uint64(min(own, other) << 32 | max(own, other) << 48)))
        sides.append(np.full(len(first), np.sign(own - other), np.int8))
    return np.concatenate(keys).view(np.int64), np.concatenate(sides)


def _rare_rows(counts: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, value in enumerate(batch["runs"]):
                runs = np.frombuffer(value.as_buffer(), "<u4")
                keys, sides = rare_keys(runs[np.lexsort((runs, counts[runs % RUN_COUNTERS]))])
                same = pa.array(np.full(len(keys), at))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sides), batch["node"].take(same),
                                                  batch["top"].take(same)], ["key", "side", "node", "top"])

    return rows


def rare_links(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes of different classes that can be similar; texts: node, top and runs.

    No similar pair is missing, whatever the counts of the runs are: they only decide how many
    other pairs are found.
    """
    found = texts.select("runs").mapInArrow(_count_runs, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(RUN_COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    rows = stored(texts.mapInArrow(_rare_rows(counts), f"key bigint, side tinyint, node {NODE}, top {NODE}"), "rare-runs")
    # Most keys belong to one class.  In the others, each node meets just the nodes of the other classes.
    mixed = stored(rows.groupBy("key").agg(F.min("top").alias("least"), F.max("top").alias("most"))
                   .where("least != most").select("key"), "mixed-runs")
    rows = stored(keep_marked(rows, mixed, "key", 16 * mixed.count() or 1), "rare-nodes")
    large = rows.where("side >= 0").withColumnRenamed("node", "b")
    classes = large.select("key", "top").distinct()
    small = rows.where("side <= 0").select("key", F.col("node").alias("a"), F.col("top").alias("own"))
    return (small.join(classes, "key").where("own != top").join(large.select("key", "top", "b"), ["key", "top"])
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch["left"], batch["right"]):
            a, b = (np.frombuffer(x.as_buffer(), "<u4") for x in (left, right))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(shared >= SIMILARITY * (len(a) + len(b) - shared))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def similar_pairs(links: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs of ``links`` whose word runs reach the similarity."""
    # Both joins read the same shuffled copy.
    runs = keep_marked(signed.select("row", "runs"), links.select(F.explode(F.array("a.row", "b.row")).alias("row")), "row")
    return (links.join(runs.withColumnRenamed("runs", "right"), F.col("b.row") == F.col("row")).drop("row")
            .join(runs.withColumnRenamed("runs", "left"), F.col("a.row") == F.col("row")).drop("row")
            .mapInArrow(_similar, f"a {NODE}, b {NODE}"))


def near_duplicates(docs: DataFrame, repeats: bool = False) -> DataFrame:
    """Per row of ``docs``: doc_id, class_id (the doc_id that stays) and whether the row stays."""
    signed = stored(docs.select(*row_keys(docs), text_of(docs).alias("text"),
                                F.monotonically_increasing_id().alias("row")).mapInArrow(_sign(repeats), SIGNED), "signatures")
    # Texts with the same runs are one node, named by its first row, so copies are never compared.
    groups = stored(signed.groupBy("digest").agg(F.min(F.struct("id", "row")).alias("node")), "nodes")
    nodes = keep_marked(signed.where("size > 0").select(F.struct("id", "row").alias("node"), "row", "size", "bands"),
                        groups.select("node.row"), "row")
    members = shared_buckets(nodes.select("node", "size", "bands"))
    classes = connected_components(similar_pairs(stored(leader_links(members), "candidates"), signed))
    open_ = unsettled_nodes(members, classes)
    if not open_.isEmpty():
        runs = keep_marked(signed.select("row", "runs"), open_.select("node.row"), "row")
        texts = stored(open_.join(runs, F.col("node.row") == F.col("row")).drop("row"), "unsettled-texts")
        more = stored(similar_pairs(stored(rare_links(texts), "candidates"), signed), "late-links")
        if not more.isEmpty():
            classes = connected_components(classes.unionByName(more))
    named = stored(groups.join(classes.select(F.col("a").alias("node"), F.col("b").alias("top")), "node", "left")
                   .select("digest", F.coalesce("top", "node").alias("top")), "classes")
    return (signed.select("id", "row", "text_key", "digest").join(named, "digest")
            .select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), F.nullif("top.id", F.lit(NO_ID)).alias("class_id"),
                    (F.col("row") == F.col("top.row")).alias("kept"), "text_key"))


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate class; columns unchanged."""
    return keep_rows(docs, near_duplicates(docs).where("kept"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate class."""
    return near_duplicates(read_documents(spark, tables_dir)).drop("text_key")
