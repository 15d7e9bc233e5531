"""Mix overlapping sources to target weights.

Documents are added up by membership pattern: the set of sources they belong to.
A min-cost flow routes the patterns' words to the sources' targets; each further
repetition of a pattern costs more than the one before, so repeats are spread
thinly.  A pattern's share of a last, partial pass goes to documents in the order
of a seeded hash.

Whether a document is taken depends only on its own row and the plan, which has one
entry per pattern: applying it needs no shuffle, and reruns agree.

Defined results: a null text has no words; a null source is a source of its own; repeated
rows share their draw and are taken together; an empty table gives no rows.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabclass.llm.common import read_documents, text_of, word_count
from tabclass.session import stored

#: Weights of the sources in their order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: Most passes over one document.
PASSES = 2
#: A pattern's selection is filled up until it misses less than this part of its words.
TOLERANCE = 0.001
_CELLS = 4_096
_LOWEST = -(2**63)


def source_targets(sizes: Mapping[str | None, int], share: float = SHARE, passes: int = PASSES,
                   weights: Sequence[float] = WEIGHTS) -> dict[str | None, float]:
    """Words wanted of each source: by weight, but at most ``passes`` times its size.

    What a source can't supply is shared among the others by weight.  Sources are
    ordered by code point, null last.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > passes * sizes[s]}
        for s in full or open_:
            targets[s] = float(passes * sizes[s]) if full else unit * weight[s]
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def route(patterns: Mapping[str, tuple[Sequence[str | None], int]], targets: Mapping[str | None, float],
          passes: int = PASSES) -> dict[str, int]:
    """Words to take of each pattern: a min-cost flow from patterns to source targets.

    ``patterns`` gives each pattern's sources and words.  The n-th pass over a
    pattern costs 2n - 1 a word, so the total cost is convex in its repetition.
    """
    edges: list[list[int]] = []  # [to, capacity left, cost]; an edge's reverse is its neighbour
    out: dict[object, list[int]] = {}
    ends: list[object] = []

    def connect(a: object, b: object, capacity: int, cost: int) -> int:
        for start, end, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(start, []).append(len(edges))
            ends.append(end)
            edges.append([len(edges) ^ 1, room, price])
        return len(edges) - 2

    supply = {p: [connect("from", ("p", p), words, 2 * n + 1) for n in range(passes)]
              for p, (_, words) in patterns.items()}
    for p, (sources, words) in patterns.items():
        for s in sources:
            connect(("p", p), ("s", s), passes * words, 0)
    for s, words in targets.items():
        connect(("s", s), "to", round(words), 0)
    while True:
        cost, waiting = {"from": 0}, deque(["from"])
        while waiting:
            node = waiting.popleft()
            for e in out.get(node, ()):
                if edges[e][1] > 0 and cost[node] + edges[e][2] < cost.get(ends[e], float("inf")):
                    cost[ends[e]] = cost[node] + edges[e][2]
                    waiting.append(ends[e])
        if "to" not in cost:
            return {p: sum(edges[e ^ 1][1] for e in own) for p, own in supply.items()}
        # The edges of the cheapest paths: all that fits goes through them before costs are compared again.
        cheapest = {node: [e for e in out.get(node, ()) if cost.get(ends[e]) == cost[node] + edges[e][2]] for node in cost}
        while _push(edges, ends, cheapest):
            pass


def _push(edges: list[list[int]], ends: Sequence[object], out: Mapping[object, Sequence[int]]) -> bool:
    """Send flow along shortest paths of these edges until each has a full edge; False if there was none."""
    level, waiting = {"from": 0}, deque(["from"])
    while waiting:
        node = waiting.popleft()
        for e in out.get(node, ()):
            if edges[e][1] > 0 and ends[e] not in level:
                level[ends[e]] = level[node] + 1
                waiting.append(ends[e])
    if "to" not in level:
        return False
    tried = dict.fromkeys(level, 0)  # edges of each node that lead nowhere any more
    path: list[int] = []
    while True:
        node = ends[path[-1]] if path else "from"
        if node == "to":
            amount = min(edges[e][1] for e in path)
            for e in path:
                edges[e][1] -= amount
                edges[e ^ 1][1] += amount
            path = []
        elif tried[node] < len(out[node]):
            e = out[node][tried[node]]
            if edges[e][1] > 0 and level.get(ends[e]) == level[node] + 1:
                path.append(e)
            else:
                tried[node] += 1
        elif path:
            path.pop()
            tried[ends[path[-1]] if path else "from"] += 1
        else:
            return True


@dataclass
class Take:
    """What the mix takes of one pattern: whole passes, and the draws that get one more."""

    whole: int
    up_to: int = _LOWEST
    extra: list[int] = field(default_factory=list)


def _draw(docs: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), docs["doc_id"], text_of(docs))


def plan_mix(rows: DataFrame, words: Mapping[str, int], wanted: Mapping[str, int]) -> dict[str, Take]:
    """Choose draws for each pattern's partial pass; rows: pattern, size, draw.

    The cut falls into one hash cell of a pattern; only that cell's rows are
    ordered.  Then the largest documents that still fit fill the gap.
    """
    plan, gap = {}, {}
    for p, total in words.items():
        whole = wanted[p] // total if total else 0
        plan[p], gap[p] = Take(whole), wanted[p] - whole * total
    need = rows.sparkSession.createDataFrame(list(gap.items()) or [("", 0)], "pattern string, gap bigint")
    cell = F.shiftright("draw", 52)
    running = Window.partitionBy("pattern").orderBy("cell")
    cells = (rows.groupBy("pattern", cell.alias("cell")).agg(F.sum("size").alias("size"))
             .withColumn("upto", F.sum("size").over(running)).join(F.broadcast(need), "pattern")
             .where((F.col("upto") > F.col("gap")) & (F.col("upto") - F.col("size") <= F.col("gap")))
             .groupBy("pattern").agg(F.min("cell").alias("cell"), F.min(F.col("upto") - F.col("size")).alias("before"),
                                     F.first("gap").alias("gap")))
    cells = stored(cells, "mix-cells")
    for r in cells.collect():
        plan[r["pattern"]].up_to = (r["cell"] << 52) - 1 if r["cell"] > -(_CELLS // 2) else _LOWEST
        gap[r["pattern"]] = r["gap"] - r["before"]
    inside = Window.partitionBy("pattern").orderBy("draw")  # equal draws count together
    cut = (rows.withColumn("cell", cell).join(F.broadcast(cells), ["pattern", "cell"])
           .withColumn("upto", F.col("before") + F.sum("size").over(inside)).where("upto <= gap")
           .groupBy("pattern").agg(F.max("draw").alias("draw"), F.max("upto").alias("upto"), F.first("gap").alias("gap")))
    for r in cut.collect():
        plan[r["pattern"]].up_to = r["draw"]
        gap[r["pattern"]] = r["gap"] - r["upto"]
    return _fill(rows, words, plan, gap)


def _fill(rows: DataFrame, words: Mapping[str, int], plan: dict[str, Take], gap: dict[str, int]) -> dict[str, Take]:
    while True:
        short = {p: g for p, g in gap.items() if g > TOLERANCE * words[p]}
        if not short:
            return plan
        left = rows.sparkSession.createDataFrame(
            [(p, g, plan[p].up_to, plan[p].extra) for p, g in short.items()],
            "pattern string, gap bigint, up_to bigint, extra array<bigint>")
        fits = (rows.join(F.broadcast(left), "pattern")
                .where((F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (F.col("draw") > F.col("up_to"))
                       & ~F.array_contains("extra", F.col("draw")))
                .groupBy("pattern", "draw").agg(F.sum("size").alias("size"), F.first("gap").alias("gap"))
                .where("size <= gap").groupBy("pattern").agg(F.max(F.struct("size", "draw")).alias("best")).collect())
        for p in short:
            gap[p] = 0  # nothing fits, unless found below
        for r in fits:
            plan[r["pattern"]].extra.append(r["best"]["draw"])
            gap[r["pattern"]] = short[r["pattern"]] - r["best"]["size"]


@dataclass
class Mix:
    """Plan of a mix with the sizes and targets it was made for."""

    takes: dict[str, Take]
    sizes: dict[str | None, int]
    targets: dict[str | None, float]
    seed: int


def make_mix(docs: DataFrame, sources: Column, seed: int = 0) -> Mix:
    """Plan the mix of ``docs``, whose rows belong to the sources in the array ``sources``."""
    rows = stored(docs.select(F.to_json(F.array_sort(F.array_distinct(sources)), {"ignoreNullFields": "false"})
                              .alias("pattern"), word_count(docs).alias("size"), _draw(docs, seed).alias("draw")), "mix-rows")
    words = {r["pattern"]: r["size"] for r in rows.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    patterns = {p: (json.loads(p), size) for p, size in words.items()}
    sizes: dict[str | None, int] = {}
    for own, size in patterns.values():
        for s in own:
            sizes[s] = sizes.get(s, 0) + size
    total_share = SHARE * sum(words.values()) / max(1, sum(sizes.values()))
    targets = source_targets(sizes, total_share)
    return Mix(plan_mix(rows, words, route(patterns, targets)), sizes, targets, seed)


def passes_of(docs: DataFrame, sources: Column, mix: Mix) -> DataFrame:
    """``docs`` as structs ``doc`` beside ``passes``: how often the mix takes each row."""
    plan = docs.sparkSession.createDataFrame(
        [(p, t.whole, t.up_to, t.extra) for p, t in mix.takes.items()],
        "pattern string, whole bigint, up_to bigint, extra array<bigint>")
    key = F.to_json(F.array_sort(F.array_distinct(sources)), {"ignoreNullFields": "false"})
    more = (F.col("draw") <= F.col("up_to")) | F.array_contains("extra", F.col("draw"))
    return (docs.select(F.struct("*").alias("doc"), key.alias("pattern"), _draw(docs, mix.seed).alias("draw"),
                        word_count(docs).alias("size"))
            .join(F.broadcast(plan), "pattern")
            .select("doc", "size", (F.col("whole") + more.cast("int")).alias("passes")))


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` mixed by their source: a row appears as often as the mix takes it; columns unchanged."""
    sources = F.array(docs["source"].cast("string"))
    taken = passes_of(docs, sources, make_mix(docs, sources))
    return (taken.where("passes > 0")
            .withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("passes").cast("int")))).select("doc.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words, its source's size and target, and the words the mix takes of it."""
    docs = read_documents(spark, tables_dir)
    sources = F.array(docs["source"].cast("string"))
    mix = make_mix(docs, sources)
    wanted = spark.createDataFrame([(s, mix.sizes[s], mix.targets[s]) for s in mix.sizes],
                                   "source string, source_size bigint, target double")
    taken = passes_of(docs.select("doc_id", "text", "source"), sources, mix)
    return (taken.join(F.broadcast(wanted), F.col("doc.source").eqNullSafe(F.col("source")))
            .select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken")))
