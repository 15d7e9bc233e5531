"""Many regressions fitted at once reach the minimum that Spark's own solver finds, in few Spark jobs."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabclass.operators.regression import Penalty, collect_points, fit_regressions

LABELS = 24


def rows_with_rare_labels(spark):
    """Three common labels that follow the inputs, and others with one row each."""
    rnd = random.Random(5)
    rows = []
    for i in range(1_500):
        x, y = rnd.randrange(5), rnd.randrange(4)
        label = 3 + i if i < LABELS - 3 else min(2, max(0, x - y)) if rnd.random() < 0.7 else rnd.randrange(3)
        rows.append((float(label), float(rnd.randrange(1, 4)), float(x), float(y), i % 2))
    return spark.createDataFrame(rows, "label double, weight double, x double, y double, half int").coalesce(2).cache()


def objective(rows, coefficients, intercepts, penalty):
    data = np.array([(r.label, r.weight, r.x, r.y) for r in rows.collect()])
    margins = data[:, 2:] @ coefficients.T + intercepts
    own = margins[np.arange(len(data)), data[:, 0].astype(int)]
    mean = np.cov(data[:, 2:].T, fweights=data[:, 1].astype(int))
    b = coefficients * np.sqrt(np.diag(mean))
    loss = np.average(np.log(np.exp(margins).sum(axis=1)) - own, weights=data[:, 1])
    return loss + penalty.reg_param * (penalty.elastic_net * abs(b).sum() + (1 - penalty.elastic_net) / 2 * (b ** 2).sum())


def test_few_jobs_reach_the_minimum(spark):
    rows = rows_with_rare_labels(spark)
    penalties = [Penalty(at, a, r) for at in (0, 1) for a, r in ((0.5, 0.0002), (1.0, 0.002))]
    spark.sparkContext.setJobGroup("fits", "regressions")
    try:
        points = collect_points(rows, ["x", "y"], LABELS, [True, F.col("half") == 0])
        fits = fit_regressions(points, penalties)
        points.release()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("fits")) < 60

    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(rows)
    for fit, penalty in list(zip(fits, penalties))[::2]:
        own = vectors if penalty.row_set == 0 else vectors.where("half = 0")
        spark_fit = LogisticRegression(family="multinomial", weightCol="weight", elasticNetParam=penalty.elastic_net,
                                       regParam=penalty.reg_param, maxIter=60).fit(own)
        least = objective(own, spark_fit.coefficientMatrix.toArray(), spark_fit.interceptVector.toArray(), penalty)
        coefficients = np.zeros((LABELS, 2))
        coefficients[fit.labels] = fit.coefficients / fit.deviations
        found = objective(own, coefficients, fit.intercepts, penalty)
        assert found <= least * (1 + 1e-3)
        assert found == pytest.approx(least, rel=5e-3)
        assert abs(fit.intercepts.sum()) < 1e-9


def test_one_label_and_inputs_that_never_change(spark):
    rows = spark.createDataFrame([(0.0, 2.0, 1.0)], "label double, weight double, x double")
    fit = fit_regressions(collect_points(rows, ["x"], 1), [Penalty(0, 0.5, 0.001)])[0]
    assert fit.intercepts.tolist() == [0] and not fit.coefficients.any()
