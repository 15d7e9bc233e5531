"""Laws of the queries whose results are learned or approximate, at the smallest scale."""

import os

import pytest
from pyspark.sql import functions as F

from tabclass.plans import queries, scoring
from tabclass.testing.compare import duckdb_rows


@pytest.fixture(scope="module")
def trained(spark, tables_dir):
    from tabclass.plans import training
    return training.trained_on_evaluations(spark, tables_dir)


def test_training_report_laws(spark, tables_dir, trained):
    rep = {(r.split, r.metric): r.value for r in trained.report.collect()}
    assert len(rep) == 10
    for split in ("train", "test"):
        assert rep[(split, "weightedRecall")] == pytest.approx(rep[(split, "weightedTruePositiveRate")])
        assert all(0 <= rep[(split, m)] <= 1 for m in ("weightedPrecision", "weightedFMeasure",
                                                       "weightedFalsePositiveRate"))
    base = queries.majority_class_baseline(spark, tables_dir).collect()[0]
    assert rep[("test", "weightedRecall")] > base.test_accuracy


def test_tuning_laws(spark, tables_dir, trained):
    tuning = trained.tuning.collect()
    folds = trained.folds.collect()
    assert len(tuning) == 12 and len(folds) == 36
    for t in tuning:
        per = [f.metric for f in folds if f.candidate == t.candidate]
        assert t.mean_metric == pytest.approx(sum(per) / 3)
    sizes = {(f.fold, f.validation_rows) for f in folds}
    assert len(sizes) == 3
    cv = {r.fold: r.n for r in queries.cv_folds(spark, tables_dir).groupBy("fold").count()
          .withColumnRenamed("count", "n").collect()}
    best = scoring.best_candidate(spark, tables_dir).collect()[0]
    assert best.mean_metric == max(t.mean_metric for t in tuning)
    assert best.candidate == min(t.candidate for t in tuning if t.mean_metric == best.mean_metric)
    chosen = {(r.elastic_net, r.reg_param) for r in trained.report.collect()}
    assert chosen == {(best.elastic_net, best.reg_param)}
    assert set(cv) == {0, 1, 2}


def test_score_table_and_probabilities(spark, tables_dir, trained):
    scored = scoring.score_table(spark, tables_dir)
    labels = {r.value for r in queries.label_vocabulary(spark, tables_dir).collect()}
    rows = scored.collect()
    k = len(labels)
    assert all(r.predicted_label in labels and 1 / k - 1e-12 <= r.probability <= 1 for r in rows)
    probs = scoring.class_probabilities(spark, tables_dir)
    sums = probs.groupBy("eval_id").agg(F.sum("probability").alias("s"), F.count("*").alias("n"))
    # An eval_id may have several copies; each copy contributes k probabilities summing to 1.
    bad = sums.where((F.col("n") % k != 0) | (F.abs(F.col("s") - F.col("n") / k) > 1e-9 * F.col("n")))
    assert bad.count() == 0


def test_per_file_accuracy_averages_to_test_recall(spark, tables_dir, trained):
    per = scoring.metrics_by_source_file(spark, tables_dir).collect()
    total = sum(r.test_rows for r in per)
    mean = sum(r.test_rows * r.accuracy for r in per) / total
    rep = {(r.split, r.metric): r.value for r in trained.report.collect()}
    assert mean == pytest.approx(rep[("test", "weightedRecall")])


def test_reloaded_model_predicts_the_same(spark, tables_dir, trained):
    out = scoring.save_and_reload_model(spark, tables_dir)
    assert out.where(F.col("prediction_in_memory") != F.col("prediction_reloaded")).count() == 0
    assert out.count() > 0


def test_regularization_path_laws(spark, tables_dir):
    path = scoring.regularization_path(spark, tables_dir).orderBy("reg_param").collect()
    assert len(path) == 6
    objs = [r.objective for r in path]
    assert all(b >= a * (1 - 1e-3) for a, b in zip(objs, objs[1:]))


def test_frequent_values_bounds(spark, tables_dir):
    est = {(r.column_name, r.value): r.estimated_rows
           for r in queries.approx_frequent_values(spark, tables_dir).collect()}
    cols = ["buying", "maintenance", "doors", "person", "lug_boot_size", "safety", "car_class"]
    sql = " UNION ALL ".join(f"SELECT '{c}', {c}, count(*) FROM car_evaluations GROUP BY 2" for c in cols)
    _, exact = duckdb_rows(tables_dir, sql)
    n = spark.read.parquet(f"{tables_dir}/car_evaluations.parquet").count()
    exact = {(c, v): k for c, v, k in exact}
    for key, k in exact.items():
        if k >= 0.001 * n:
            assert key in est
    for key, e in est.items():
        assert abs(e - exact[key]) <= 0.0005 * n


def test_approx_distinct_within_bound(spark, tables_dir):
    est = {r.source_file: r.estimated_distinct
           for r in queries.approx_distinct_rows_by_file(spark, tables_dir).collect()}
    _, exact = duckdb_rows(tables_dir, "SELECT source_file, count(DISTINCT (eval_id, buying, maintenance, doors, "
                                       "person, lug_boot_size, safety, car_class)) FROM car_evaluations GROUP BY 1")
    for f, k in exact:
        assert abs(est[f] - k) <= 0.05 * k and est[f] >= 1


def test_random_split_bound(spark, tables_dir):
    rows = {r.split: r.rows for r in queries.random_split(spark, tables_dir).collect()}
    n = rows["train"] + rows["test"]
    assert abs(rows["train"] / n - 0.7) <= 3 * (0.21 / n) ** 0.5


def test_latency_profile_against_exact_quantiles(spark, tables_dir):
    import numpy as np
    out = {r.day: r for r in queries.request_latency_profile(spark, tables_dir).collect()}
    _, rows = duckdb_rows(tables_dir, """SELECT CAST(timezone('UTC', received_at) AS DATE),
      epoch_us(received_at) - epoch_us(requested_at) FROM price_requests""")
    by_day = {}
    for d, us in rows:
        by_day.setdefault(d, []).append(us / 1e6)
    assert set(out) == set(by_day)
    for d, lags in by_day.items():
        r = out[d]
        lags = np.sort(np.array(lags))
        assert r.requests == len(lags) and r.max_lag_seconds == pytest.approx(lags[-1])
        assert r.negative_lags == int((lags < 0).sum()) and r.over_one_hour == int((lags > 3600).sum())
        # The approximate median is a value whose rank is within 1/accuracy of the middle.
        low = np.searchsorted(lags, r.p50_lag_seconds, side="left")
        high = np.searchsorted(lags, r.p50_lag_seconds, side="right")
        tol = 1 + len(lags) / 10000
        assert low - tol <= 0.5 * len(lags) <= high + tol


def test_drift_report_shares(spark, tables_dir, trained):
    out = scoring.model_drift_report(spark, tables_dir)
    weeks = out.groupBy("week").agg(F.sum("request_share").alias("s")).collect()
    assert weeks and all(abs(r.s - 1) < 1e-9 for r in weeks)
    assert all(r.week.weekday() == 0 for r in weeks)
    total = {}
    for r in queries.label_balance(spark, tables_dir).collect():
        total[r.label] = total.get(r.label, 0) + r.rows
    n = sum(total.values())
    for r in out.select("category", "training_share").distinct().collect():
        assert r.training_share == pytest.approx(total.get(r.category, 0) / n)


def test_weekly_shares_add_up_to_the_daily_counts(spark, tables_dir):
    import datetime as dt

    want = {}
    for r in queries.daily_request_validation(spark, tables_dir).collect():
        n = want.setdefault(r.day - dt.timedelta(days=r.day.weekday()), [0, 0, 0])
        want[r.day - dt.timedelta(days=r.day.weekday())] = [n[0] + r.requests, n[1] + r.missing, n[2] + r.unseen]
    weeks = queries.scored_share_trend(spark, tables_dir).collect()
    assert {r.week_start: [r.requests, round(r.missing_share * r.requests), round(r.unseen_share * r.requests)] for r in weeks} == want
    assert all(abs(r.scored_share + r.missing_share + r.unseen_share - 1) < 1e-9 for r in weeks)
