"""Multiclass metrics match the worked example and Spark's evaluator."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tabclass.operators import metrics as M

PAIRS = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 1.0)]


def test_weighted_metrics_example(spark):
    df = spark.createDataFrame(PAIRS, "label DOUBLE, prediction DOUBLE")
    w = M.weighted_metrics(M.confusion_counts(df)).collect()[0]
    assert w.weightedPrecision == pytest.approx(0.444444, abs=1e-6)
    assert w.weightedRecall == pytest.approx(0.5)
    assert w.weightedFMeasure == pytest.approx(0.466667, abs=1e-6)
    assert w.weightedTruePositiveRate == pytest.approx(0.5)
    assert w.weightedFalsePositiveRate == pytest.approx(0.333333, abs=1e-6)


def test_all_metric_names_agree_with_spark_evaluator(spark):
    df = spark.createDataFrame(PAIRS, "label DOUBLE, prediction DOUBLE")
    ours = {r.metric: r.value for r in M.all_metrics_by_name(M.confusion_counts(df), 0.0).collect()}
    for name, value in ours.items():
        ev = MulticlassClassificationEvaluator(metricName=name, metricLabel=0.0)
        assert value == pytest.approx(ev.evaluate(df), abs=1e-12), name


def test_weights_equal_repeated_rows(spark):
    rows = spark.createDataFrame(PAIRS + PAIRS[:2], "label DOUBLE, prediction DOUBLE")
    weighted = spark.createDataFrame([(0.0, 0.0, 4), (0.0, 1.0, 1), (1.0, 1.0, 1), (1.0, 0.0, 1), (2.0, 1.0, 1)],
                                     "label DOUBLE, prediction DOUBLE, w BIGINT")
    a = M.weighted_metrics(M.confusion_counts(rows)).collect()[0].asDict()
    b = M.weighted_metrics(M.confusion_counts(weighted, weight="w")).collect()[0].asDict()
    assert a == pytest.approx(b)
