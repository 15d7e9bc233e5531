"""A multinomial regression with one 0/1 input for each category value.

A row has exactly one value of each column, so its inputs are a few positions, never a long
vector.  Distinct combinations are kept as arrays of codes in the executors, and one Spark job
measures the loss and its slope.  The next coefficients come from these on the driver, by the
limited-memory quasi-Newton method for L1 penalties (OWL-QN).

Labels that have no coefficient at the minimum count as one, as in ``regression``: they are
checked once the others are fitted, and those that need coefficients get them then.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.operators.regression import ABSENT_ROWS, Coefficients, Penalty, add_measures, collect_blocks

# Steps back along a direction before it is given up.
MAX_HALVINGS = 20
# The search has ended when this many steps together lower the objective by less than the tolerance.
PATIENCE = 5


@dataclass
class Combinations:
    """Distinct combinations of codes with their weights, and how often each label meets each value."""

    blocks: RDD  # arrays with a row for each combination: an input's position for each column, then the weight
    inputs: int
    label_rows: np.ndarray
    met: np.ndarray  # rows of (label, input, weight), one for each pair that occurs

    def release(self) -> None:
        self.blocks.unpersist()


def collect_combinations(rows: DataFrame, codes: Sequence[str], sizes: Sequence[int], labels: int) -> Combinations:
    """Gather weighted rows (label, weight, ``codes``); the columns have ``sizes`` values."""
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
    places = [(F.col(c) + F.lit(float(start))).alias(c) for c, start in zip(codes, starts)]
    rows = rows.select("label", "weight", *places)
    blocks = collect_blocks(rows.groupBy(*codes).agg(F.sum("weight").alias("weight")))
    pairs = rows.select("label", "weight", F.explode(F.array(*codes)).alias("input")).groupBy("label", "input")
    met = np.array([tuple(r) for r in pairs.agg(F.sum("weight")).collect()], dtype=float).reshape(-1, 3)
    # Every row has a value of each column, so each label's rows are counted once for each of them.
    label_rows = np.bincount(met[:, 0].astype(int), met[:, 2], labels) / len(codes)
    return Combinations(blocks, int(starts[-1]), label_rows, met)


def measure(block: np.ndarray, slopes: np.ndarray, intercepts: np.ndarray, rest: bool) -> list[np.ndarray]:
    """Sums over a block: log of the odds' total, slope by input and label, by label, and the rest's slope by input.

    ``slopes`` has a row for each input and a column for each label.  With ``rest`` there is
    one more label, whose odds are always 1.
    """
    places, weight = block[:, :-1].astype(int), block[:, -1]
    margins = intercepts + sum(slopes[place] for place in places.T)
    if rest:
        margins = np.column_stack([margins, np.zeros(len(block))])
    top = margins.max(axis=1, keepdims=True)
    odds = np.exp(margins - top)
    total = odds.sum(axis=1, keepdims=True)
    weighted = odds / total * weight[:, None]
    by_input = np.zeros((len(slopes), margins.shape[1]))
    for place in places.T:
        order = np.argsort(place, kind="stable")
        values, first = np.unique(place[order], return_index=True)
        by_input[values] += np.add.reduceat(weighted[order], first)
    labels = len(intercepts)
    return [np.array(weight @ (top + np.log(total))[:, 0]), by_input[:, :labels], weighted.sum(axis=0)[:labels],
            by_input[:, labels] if rest else np.zeros(len(slopes))]


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, l1: np.ndarray, curvature: np.ndarray,
             max_rounds: int, tol: float) -> np.ndarray:
    """The ``x`` with the least loss(x) + l1·|x|; ``loss`` also gives its slope, ``curvature`` is a guess for each number."""
    value, slope = loss(x)
    value += l1 @ np.abs(x)
    steps: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    values = [value]
    for _ in range(max_rounds):
        side = np.where(x != 0, np.sign(x), -np.sign(slope))
        downhill = np.where((x != 0) | (np.abs(slope) > l1), slope + l1 * side, 0.0)
        move = -towards(downhill, steps, curvature)
        move[move * downhill >= 0] = 0.0
        length = 1.0
        for _ in range(MAX_HALVINGS):
            trial = x + length * move
            trial[(l1 > 0) & (trial * side < 0)] = 0.0
            found, trial_slope = loss(trial)
            found += l1 @ np.abs(trial)
            if found <= value + 1e-4 * (downhill @ (trial - x)):
                break
            length /= 2
        else:
            break
        if (trial - x) @ (trial_slope - slope) > 0:
            steps.append((trial - x, trial_slope - slope))
        x, value, slope = trial, found, trial_slope
        values.append(value)
        if len(values) > PATIENCE and values[-1 - PATIENCE] - value <= tol * abs(value):
            break
    return x


def towards(slope: np.ndarray, steps: Sequence[tuple[np.ndarray, np.ndarray]], curvature: np.ndarray) -> np.ndarray:
    """``slope`` divided by the curvature that the last ``steps`` (moves and changes of slope) have shown."""
    left, parts = slope.copy(), []
    for move, change in reversed(steps):
        part = (move @ left) / (move @ change)
        left -= part * change
        parts.append(part)
    scale = 1.0
    if steps:
        move, change = steps[-1]
        scale = (move @ change) / (change @ (change / curvature))
    left *= scale / curvature
    for (move, change), part in zip(steps, reversed(parts)):
        left += (part - (change @ left) / (move @ change)) * move
    return left


def fit_categories(data: Combinations, penalty: Penalty, max_rounds: int = 100, tol: float = 1e-6) -> Coefficients:
    """Minimise the penalised mean log-loss, as ``regression.fit_regressions`` does, with one 0/1 input for each value."""
    l1, l2 = penalty.elastic_net * penalty.reg_param, (1 - penalty.elastic_net) * penalty.reg_param
    rows = np.maximum(data.label_rows, ABSENT_ROWS)
    total = rows.sum()
    label, place, weight = data.met[:, 0].astype(int), data.met[:, 1].astype(int), data.met[:, 2]
    having = np.bincount(place, weight, data.inputs)
    share = having / max(data.label_rows.sum(), 1)
    deviations = np.sqrt(share * (1 - share).clip(0) * total / max(total - 1, 1))
    scale = np.divide(1.0, deviations, out=np.zeros_like(deviations), where=deviations > 1e-12)

    def failing(others: np.ndarray, slope: np.ndarray) -> np.ndarray:
        """Those of ``others`` that need coefficients, given the rest's probability summed for each input."""
        if not l1 or not len(others):
            return others
        part = np.zeros(len(rows))
        part[others] = rows[others] / rows[others].sum()
        gap = part * (slope * scale).max(initial=0.0)  # of inputs that the label never meets
        np.maximum.at(gap, label, np.abs(part[label] * slope[place] - weight) * scale[place])
        return others[gap[others] / total > l1 * (1 + 1e-4)]

    fitted, others = np.zeros(0, dtype=int), np.arange(len(rows))
    slopes, intercepts = np.zeros((data.inputs, 0)), np.zeros(0)
    added = failing(others, having)
    while len(added):
        left = rows[others].sum()
        fitted, others = np.concatenate([fitted, added]), np.setdiff1d(others, added)
        rest = rows[others].sum() or left
        intercepts = np.concatenate([intercepts + math.log(left / rest), np.log(rows[added] / rest)])
        slopes = np.column_stack([slopes, np.zeros((data.inputs, len(added)))])
        at = np.full(len(rows), -1)
        at[fitted] = np.arange(len(fitted))
        own = at[label] >= 0
        sums = np.zeros_like(slopes)
        sums[place[own], at[label[own]]] = weight[own] * scale[place[own]] / total
        rest_slope = np.zeros(data.inputs)

        def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
            nonlocal rest_slope
            b = x.reshape(data.inputs + 1, -1)
            asked = data.blocks.context.broadcast((b[:-1] * scale[:, None], b[-1], len(others) > 0))
            found = data.blocks.map(lambda block: [measure(block, *asked.value)]).treeReduce(add_measures)[0]
            asked.unpersist()
            odds, by_input, by_label, rest_slope = found
            value = odds / total - (sums * b[:-1]).sum() - rows[fitted] @ b[-1] / total + l2 / 2 * (b[:-1] ** 2).sum()
            slope = np.vstack([by_input * scale[:, None] / total - sums + l2 * b[:-1], (by_label - rows[fitted]) / total])
            return float(value), slope.ravel()

        size = slopes.shape
        penalties = np.concatenate([np.full(slopes.size, l1), np.zeros(len(fitted))])
        curvature = np.tile(rows[fitted] / total, size[0] + 1) + l2
        found = minimise(loss, np.vstack([slopes, intercepts]).ravel(), penalties, curvature, max_rounds, tol).reshape(size[0] + 1, -1)
        slopes, intercepts = found[:-1], found[-1]
        added = failing(others, rest_slope)
    whole = np.log(rows / (rows[others].sum() or 1.0))
    whole[fitted] = intercepts
    return Coefficients(fitted, slopes.T, whole - whole.mean(), deviations)
