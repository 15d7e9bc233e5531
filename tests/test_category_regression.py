"""One 0/1 input for each value: the minimum is that of Spark's own solver, also where rare labels count as one."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler

from tabclass.operators.category_regression import collect_combinations, fit_categories
from tabclass.operators.regression import Penalty

LABELS, SIZES = 12, (5, 4)


def made_up_rows(spark):
    """Three labels that follow two columns in no order of their codes, and nine with a row each."""
    rnd = random.Random(3)
    rows = []
    for i in range(2_000):
        x, y = rnd.randrange(5), rnd.randrange(4)
        label = 3 + i if i < LABELS - 3 else (x * 2 + y) % 3 if rnd.random() < 0.6 else rnd.randrange(3)
        rows.append((float(label), 1.0, float(x), float(y)))
    return spark.createDataFrame(rows, "label double, weight double, x double, y double").coalesce(2).cache()


def objective(rows, coefficients, intercepts, deviations, penalty):
    data = np.array([(r.label, r.x, r.y) for r in rows.collect()]).astype(int)
    margins = intercepts + coefficients.T[data[:, 1]] + coefficients.T[SIZES[0] + data[:, 2]]
    loss = np.mean(np.log(np.exp(margins).sum(axis=1)) - margins[np.arange(len(data)), data[:, 0]])
    b = coefficients * deviations
    return loss + penalty.reg_param * (penalty.elastic_net * abs(b).sum() + (1 - penalty.elastic_net) / 2 * (b ** 2).sum())


@pytest.mark.parametrize("penalty, fitted", [(Penalty(0, 0.5, 0.04), 3), (Penalty(0, 0.5, 0.001), None), (Penalty(0, 0.0, 0.01), LABELS)])
def test_reaches_the_minimum(spark, penalty, fitted):
    rows = made_up_rows(spark)
    data = collect_combinations(rows, ["x", "y"], SIZES, LABELS)
    found = fit_categories(data, penalty)
    data.release()
    assert fitted is None or len(found.labels) == fitted
    coefficients = np.zeros((LABELS, sum(SIZES)))
    coefficients[found.labels] = found.coefficients / found.deviations

    encoder = OneHotEncoder(inputCols=["x", "y"], outputCols=["a", "b"], dropLast=False).fit(rows)
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(encoder.transform(rows))
    spark_fit = LogisticRegression(family="multinomial", elasticNetParam=penalty.elastic_net, regParam=penalty.reg_param,
                                   maxIter=200, tol=1e-8).fit(vectors)
    least = objective(rows, spark_fit.coefficientMatrix.toArray(), spark_fit.interceptVector.toArray(), found.deviations, penalty)
    assert objective(rows, coefficients, found.intercepts, found.deviations, penalty) == pytest.approx(least, rel=5e-4)
