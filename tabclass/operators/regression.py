"""Multinomial regressions with an elastic-net penalty, many of them fitted at the same time.

The log-loss of a regression depends on the distinct inputs with their weights and on each
label's sums alone.  So the inputs are kept as a few arrays in the executors, and one Spark job
measures the slope and curvature of every regression at once.  From these a small quadratic
problem on the driver gives the next coefficients; about ten such rounds reach the minimum,
however many regressions there are.

With an L1 penalty most rare labels have no coefficient other than 0 at the minimum.  Such
labels share their probability in proportion to their rows, so together they count as one.
Once the others are fitted, each of them is checked against the conditions of the minimum, and
those that fail get coefficients too.  The result is the minimum over all labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct inputs that one task handles.
POINTS_PER_PARTITION = 10_000
# Inputs whose curvature is summed in one product, which bounds a task's memory.
POINTS_PER_PRODUCT = 2_000
# A label without rows to fit on has its minimum at probability 0; it counts as this part of a row instead.
ABSENT_ROWS = 0.01


@dataclass(frozen=True)
class Penalty:
    """A regression to fit: on which set of rows, and how its coefficients are penalised."""

    row_set: int
    elastic_net: float
    reg_param: float


@dataclass
class Coefficients:
    """A fitted regression on inputs divided by ``deviations``; labels not in ``labels`` have coefficients of 0."""

    labels: np.ndarray
    coefficients: np.ndarray  # one row for each of ``labels``
    intercepts: np.ndarray  # one for each label there is
    deviations: np.ndarray


# ---------------------------------------------------------------- rows

@dataclass
class Points:
    """Distinct inputs with one weight for each set of rows, and the sums of each set's labels."""

    blocks: RDD  # arrays with a row for each input: its values, then its weights
    inputs: int
    label_rows: np.ndarray  # set, label
    label_sums: np.ndarray  # set, label, input
    deviations: np.ndarray  # set, input

    def release(self) -> None:
        self.blocks.unpersist()


def _as_block(rows: Iterator) -> Iterator[np.ndarray]:
    block = np.array([tuple(row) for row in rows], dtype=float)
    if len(block):
        yield block


def collect_blocks(points: DataFrame) -> RDD:
    """Distinct inputs as a few arrays that stay in the executors."""
    points = points.cache()
    parts = max(1, math.ceil(points.count() / POINTS_PER_PARTITION))
    blocks = points.repartition(parts).rdd.mapPartitions(_as_block).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.count()
    points.unpersist()
    return blocks


def collect_points(rows: DataFrame, inputs: Sequence[str], labels: int, row_sets: Sequence = (True,)) -> Points:
    """Gather weighted rows (label, weight, ``inputs``); each of ``row_sets`` is a condition that picks the rows of one set."""
    sets = [F.when(F.lit(chosen) if isinstance(chosen, bool) else chosen, F.col("weight")).otherwise(0.0) for chosen in row_sets]
    rows = rows.select("label", *inputs, *[w.alias(f"_w{i}") for i, w in enumerate(sets)])
    weights = [f"_w{i}" for i in range(len(sets))]
    blocks = collect_blocks(rows.groupBy(*inputs).agg(*[F.sum(w).alias(w) for w in weights]))

    label_rows, label_sums = np.zeros((len(sets), labels)), np.zeros((len(sets), labels, len(inputs)))
    sums = rows.groupBy("label").agg(*[F.sum(w).alias(w) for w in weights],
                                     *[F.sum(F.col(w) * F.col(c)).alias(f"{w}_{c}") for w in weights for c in inputs])
    found = np.array([tuple(row) for row in sums.collect()], dtype=float).reshape(-1, 1 + len(sets) * (1 + len(inputs)))
    at = found[:, 0].astype(int)
    label_rows[:, at] = found[:, 1:1 + len(sets)].T
    label_sums[:, at] = found[:, 1 + len(sets):].reshape(-1, len(sets), len(inputs)).transpose(1, 0, 2)

    total = label_rows.sum(axis=1)[:, None]
    means = label_sums.sum(axis=1) / np.maximum(total, 1)
    k = len(inputs)

    def squares(block: np.ndarray) -> np.ndarray:
        return np.stack([w @ (block[:, :k] - m) ** 2 for w, m in zip(block[:, k:].T, means)])

    spread = blocks.map(squares).fold(np.zeros_like(means), np.add)
    return Points(blocks, k, label_rows, label_sums, np.sqrt(spread / np.maximum(total - 1, 1)))


# ---------------------------------------------------------------- slope and curvature

def measure(points: np.ndarray, weight: np.ndarray, theta: np.ndarray, rest: bool) -> list[np.ndarray]:
    """Sums over weighted ``points`` (with a last column of ones): log of the odds' total, slope, the rest's slope, curvature.

    ``theta`` has one row of coefficients for each label.  With ``rest`` there is one more
    label, whose odds are always 1.
    """
    labels, size = theta.shape
    found = [np.zeros(()), np.zeros((labels, size)), np.zeros(size), np.zeros((labels * size, labels * size))]
    for start in range(0, len(points), POINTS_PER_PRODUCT):
        x, w = points[start:start + POINTS_PER_PRODUCT], weight[start:start + POINTS_PER_PRODUCT]
        margins = x @ theta.T
        if rest:
            margins = np.column_stack([margins, np.zeros(len(x))])
        top = margins.max(axis=1, keepdims=True)
        odds = np.exp(margins - top)
        total = odds.sum(axis=1, keepdims=True)
        share = odds / total
        found[0] = found[0] + w @ (top + np.log(total))[:, 0]
        if rest:
            found[2] += (w * share[:, -1]) @ x
            share = share[:, :labels]
        weighted = share * w[:, None]
        found[1] += weighted.T @ x
        spread = (share[:, :, None] * x[:, None, :]).reshape(len(x), labels * size)
        found[3] -= spread.T @ (spread * w[:, None])
        for k in range(labels):
            own = slice(k * size, (k + 1) * size)
            found[3][own, own] += x.T @ (x * weighted[:, k:k + 1])
    return found


def lowest(curvature: np.ndarray, slope: np.ndarray, start: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """The ``z`` with the least slope·(z - start) + (z - start)·curvature·(z - start) / 2 + l1·|z| + l2·z² / 2.

    Rounds over single coefficients find which of them are 0, and a linear system gives the others.
    """
    a = curvature + np.diag(l2 + 1e-10 * (1 + np.diag(curvature)))
    target = curvature @ start - slope
    z = start.copy()
    diagonal = np.diag(a)
    for _ in range(200):
        gradient = a @ z - target
        for j in range(len(z)):
            moved = z[j] - gradient[j] / diagonal[j]
            moved = math.copysign(max(abs(moved) - l1[j] / diagonal[j], 0.0), moved)
            if moved != z[j]:
                gradient += a[j] * (moved - z[j])
                z[j] = moved
        free = np.flatnonzero((z != 0) | (l1 == 0))
        solved = np.linalg.solve(a[np.ix_(free, free)], target[free] - l1[free] * np.sign(z[free]))
        crossing = (l1[free] > 0) & (solved * z[free] < 0)
        step = 1.0
        if crossing.any():  # go only as far as no coefficient changes its sign
            step = (z[free][crossing] / (z[free] - solved)[crossing]).min()
        z[free] += step * (solved - z[free])
        gradient = a @ z - target
        held = z == 0
        if step == 1.0 and (np.abs(gradient[held]) <= l1[held] * (1 + 1e-6) + 1e-12).all():
            break
    return z


# ---------------------------------------------------------------- fitting

class Search:
    """The way of one regression to its minimum."""

    def __init__(self, penalty: Penalty, label_rows: np.ndarray, label_sums: np.ndarray, deviations: np.ndarray, tol: float):
        self.row_set, self.tol, self.deviations = penalty.row_set, tol, deviations
        self.scale = np.divide(1.0, deviations, out=np.zeros_like(deviations), where=deviations > 0)
        self.l1 = penalty.elastic_net * penalty.reg_param
        self.l2 = (1 - penalty.elastic_net) * penalty.reg_param
        self.rows = np.maximum(label_rows, ABSENT_ROWS)
        self.total = self.rows.sum()
        # Each label's sums of the scaled inputs and of the rows, as parts of all rows.
        self.sums = np.column_stack([label_sums * self.scale, self.rows]) / self.total
        self.fitted = np.zeros(0, dtype=int)
        self.theta = np.zeros((0, len(deviations) + 1))
        self.done = not label_rows.any()
        self.value, self.found, self.goal, self.expected = math.inf, None, None, 0.0
        self.add_labels(self.failing(self.sums.sum(axis=0)[:-1]))

    @property
    def others(self) -> np.ndarray:
        return np.setdiff1d(np.arange(len(self.rows)), self.fitted)

    def failing(self, slope: np.ndarray) -> np.ndarray:
        """Labels without coefficients that need some, given the sums of the inputs weighted by these labels' probability."""
        others = self.others
        if not len(others):
            return others
        share = self.rows[others] / self.rows[others].sum()
        gap = np.abs(share[:, None] * slope - self.sums[others, :-1]).max(axis=1, initial=0.0)
        return others[gap > self.l1 * (1 + 1e-4)] if self.l1 else others

    def add_labels(self, labels: np.ndarray) -> None:
        """Give ``labels`` coefficients, which start at 0, so that all probabilities stay as they are."""
        left = self.rows[self.others].sum()
        self.fitted = np.concatenate([self.fitted, labels])
        rest = self.rows[self.others].sum() or left
        added = np.zeros((len(labels), self.theta.shape[1]))
        added[:, -1] = np.log(self.rows[labels] / rest)
        self.theta[:, -1] += math.log(left / rest) if len(labels) else 0.0
        self.theta = np.vstack([self.theta, added])
        self.trial, self.value, self.found, self.length = self.theta, math.inf, None, 1.0

    def penalised(self, theta: np.ndarray) -> float:
        b = theta[:, :-1]
        return self.l1 * np.abs(b).sum() + self.l2 / 2 * (b ** 2).sum()

    def advance(self, found: list[np.ndarray]) -> None:
        """Go on from what was measured at ``trial``."""
        loss, slope, rest_slope, curvature = (part / self.total for part in found)
        sums = self.sums[self.fitted]
        value = float(loss - (sums * self.trial).sum() + self.penalised(self.trial))
        if value > self.value - 1e-4 * self.length * self.expected + 1e-12 * abs(value) and self.length > 1e-6:
            self.length /= 4
            self.trial = self.theta + self.length * (self.goal - self.theta)
            return
        self.theta, self.value = self.trial, value
        l1, l2 = (np.tile([level] * len(self.scale) + [0.0], len(self.fitted)) for level in (self.l1, self.l2))
        start, gradient = self.theta.ravel(), (slope - sums).ravel()
        self.goal = lowest(curvature, gradient, start, l1, l2).reshape(self.theta.shape)
        move = self.goal.ravel() - start
        self.expected = -float(gradient @ move + self.penalised(self.goal) - self.penalised(self.theta))
        self.length, self.trial = 1.0, self.goal
        if self.expected <= self.tol * abs(value):
            failing = self.failing(rest_slope[:-1])
            if len(failing):
                self.add_labels(failing)
            else:
                self.theta, self.done = self.goal, True

    def result(self) -> Coefficients:
        intercepts = np.log(self.rows / (self.rows[self.others].sum() or 1.0))
        intercepts[self.fitted] = self.theta[:, -1]
        return Coefficients(self.fitted, self.theta[:, :-1], intercepts - intercepts.mean(), self.deviations)


def fit_regressions(points: Points, penalties: Sequence[Penalty], max_rounds: int = 100, tol: float = 1e-6) -> list[Coefficients]:
    """Minimise each regression's mean log-loss plus reg_param * (elastic_net * sum|B| + (1 - elastic_net) / 2 * sum B²)."""
    k = points.inputs
    searches = [Search(p, points.label_rows[p.row_set], points.label_sums[p.row_set], points.deviations[p.row_set], tol)
                for p in penalties]

    for _ in range(max_rounds):
        going = [s for s in searches if not s.done]
        if not going:
            break
        asked = points.blocks.context.broadcast([(s.row_set, s.scale, s.trial, len(s.others) > 0) for s in going])

        def measured(blocks: Iterator[np.ndarray]) -> Iterator[list[list[np.ndarray]]]:
            for block in blocks:
                yield [measure(np.column_stack([block[:, :k] * scale, np.ones(len(block))]), block[:, k + row_set], theta, rest)
                       for row_set, scale, theta, rest in asked.value]

        sums = points.blocks.mapPartitions(measured).treeReduce(add_measures)
        asked.unpersist()
        for search, found in zip(going, sums):
            search.advance(found)
    return [s.result() for s in searches]


def add_measures(one: list[list[np.ndarray]], other: list[list[np.ndarray]]) -> list[list[np.ndarray]]:
    return [[a + b for a, b in zip(x, y)] for x, y in zip(one, other)]
