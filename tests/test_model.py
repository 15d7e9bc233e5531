"""Model fitting, scoring, persistence and request status on small made-up tables."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseMatrix, Vectors
from pyspark.sql import functions as F

from tabclass import config
from tabclass.operators import regression as R
from tabclass.plans import model as Mdl
from tabclass.plans import scoring
from tabclass.plans import training as T

LEVELS = {"maintenance": ["low", "med", "high", "vhigh"], "doors": ["2", "3", "4", "5more"],
          "lug_boot_size": ["small", "med", "big"], "safety": ["low", "med", "high"],
          "car_class": ["unacc", "acc", "good", "vgood"]}


def made_up_rows(spark, n=900, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        f = {k: rnd.choice(v) for k, v in LEVELS.items()}
        score = LEVELS["maintenance"].index(f["maintenance"]) + (1 if f["safety"] == "low" else 0)
        label = ["low", "med", "high", "vhigh"][min(3, score)] if rnd.random() < 0.8 else rnd.choice(
            ["low", "med", "high", "vhigh"])
        rows.append((1000 + i, label, f["maintenance"], f["doors"], "2", f["lug_boot_size"], f["safety"],
                     f["car_class"]))
    rows += rows[:30]  # repeated rows count each time
    rows.append((5, "High", "med", "2", "4", "big", "low", "acc"))  # an oddly cased label
    rows.append((6, "low", "", "2", "4", "big", "low", "acc"))  # invalid: empty feature
    return spark.createDataFrame(rows, "eval_id BIGINT, buying STRING, maintenance STRING, doors STRING, "
                                       "person STRING, lug_boot_size STRING, safety STRING, car_class STRING")


@pytest.fixture(scope="module")
def prepared(spark):
    s = Mdl.TrainingSettings()
    rows = made_up_rows(spark)
    return rows, Mdl.prepare(T.valid_rows(rows, s), s)


def test_weighted_fit_reaches_per_row_objective(spark, prepared):
    rows, p = prepared
    train = p.table.where("split = 'train' and scorable")
    fit = Mdl.fit_regression(p, train, 0.5, 0.001)
    ours = Mdl.objective(p, fit, train, 0.5, 0.001)

    # Per-row fit: expand the weights, scale, and let Spark standardise.
    expanded = train.select("*", F.explode(F.array_repeat(F.lit(1), F.col("weight").cast("int"))).alias("_r"))
    lr = LogisticRegression(featuresCol=Mdl.SCALED_COL, labelCol="label", family="multinomial",
                            elasticNetParam=0.5, regParam=0.001, standardization=True).fit(expanded)
    codes = np.array([[r[c] for c in [f + "_code" for f in config.FEATURES]]
                      for r in expanded.collect()])
    fit_std = codes.std(axis=0, ddof=1)
    # Coefficients on features standardised over the fitted rows.
    b = lr.coefficientMatrix.toArray() * (fit_std / np.array(p.std))
    probs = np.array([r.p for r in lr.transform(expanded).select(
        F.element_at(vector_to_array("probability"), F.col("label").cast("int") + 1).alias("p")).collect()])
    per_row = -np.log(probs).mean() + 0.001 * (0.5 * abs(b).sum() + 0.25 * (b ** 2).sum())
    assert ours <= per_row * (1 + 1e-3)
    assert ours == pytest.approx(per_row, rel=1e-3)


def test_probabilities_and_persistence(spark, prepared, scratch):
    rows, p = prepared
    fit = Mdl.fit_regression(p, p.table.where("split = 'train' and scorable"), 0.5, 0.001)
    model = Mdl.assemble_model(p, fit)
    unlabelled = rows.drop("buying").where(F.col("maintenance") != "")
    scored = model.transform(unlabelled).select(
        "eval_id", Mdl.PREDICTED_LABEL, F.aggregate(vector_to_array("probability"), F.lit(0.0),
                                                    lambda a, x: a + x).alias("total"))
    assert all(abs(r.total - 1) < 1e-9 for r in scored.collect())
    assert scored.select(Mdl.PREDICTED_LABEL).distinct().count() > 1
    model.write().overwrite().save(f"{scratch}/m")
    again = PipelineModel.load(f"{scratch}/m").transform(unlabelled).select("eval_id", Mdl.PREDICTED_LABEL)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scored.drop("total").collect()))


def test_request_status_and_unseen_codes(spark, prepared):
    _, p = prepared
    model = Mdl.assemble_model(p, Mdl.fit_regression(p, p.table.where("split = 'train' and scorable"), 0.5, 0.001))
    bands = spark.createDataFrame([("low", "cheap"), ("med", "mid")], "category STRING, price_range STRING")
    reqs = spark.createDataFrame([
        (1, "high", "4", "big", "high", "good"),
        (2, "", "4", "big", "high", "good"),
        (3, None, "4", "big", "high", "good"),
        (4, "HIGH", "4", "big", "high", "good"),
        (5, " ", "4", "big", "high", "good"),
    ], "request_id BIGINT, maintenance STRING, doors STRING, lug_boot_size STRING, safety STRING, car_class STRING")
    out = {r.request_id: r for r in scoring.predict(model, reqs, bands).collect()}
    assert out[1].status == "scored" and out[1].predicted_category in p.labels
    assert out[2].status == out[3].status == "rejected_missing"
    assert out[4].status == out[5].status == "rejected_unseen"
    assert out[4].predicted_category is None and out[4].price_range is None
    kept = {r.request_id: r for r in scoring.predict(model, reqs, bands, keep_unseen=True).collect()}
    assert kept[4].status == "scored" and kept[1].predicted_category == out[1].predicted_category
    alone = scoring.predict(model, reqs.where("request_id = 1"), bands).collect()[0]
    assert alone.predicted_category == out[1].predicted_category


def test_training_workflow_with_small_grid(spark, scratch):
    from dataclasses import replace
    s = replace(Mdl.TrainingSettings(), elastic_net_params=(0.5,), reg_params=(0.001, 10.0))
    trained = T.train(spark, made_up_rows(spark), f"{scratch}/run", s)
    report = {(r.split, r.metric): r.value for r in trained.report.collect()}
    assert report[("test", "weightedRecall")] == pytest.approx(report[("test", "weightedTruePositiveRate")])
    tuning = trained.tuning.orderBy("candidate").collect()
    folds = trained.folds.collect()
    assert len(tuning) == 2 and len(folds) == 6
    for t in tuning:
        per = [f.metric for f in folds if f.candidate == t.candidate]
        assert t.mean_metric == pytest.approx(sum(per) / 3)
    assert tuning[0].mean_metric > tuning[1].mean_metric
    assert {r.reg_param for r in trained.report.collect()} == {0.001}


def test_vocabularies_in_tables_give_the_same_model(spark, prepared, scratch, monkeypatch):
    rows, p = prepared
    monkeypatch.setattr(Mdl, "MAX_MODEL_VOCABULARY", 3)
    q = Mdl.prepare(T.valid_rows(rows, p.settings), p.settings)
    kinds = [type(stage).__name__ for stage in (*q.stages[:5], q.decoder)]
    assert kinds == ["TableIndexer", "TableIndexer", "StringIndexerModel", "StringIndexerModel", "TableIndexer", "TableDecoder"]
    assert (q.labels, q.classes, q.std) == (p.labels, p.classes, p.std)

    # Made-up requests with missing and unseen values.
    more = [(1, "HIGH", "4", "big", "high", "good"), (2, None, "4", "big", "high", "good"), (3, "high", "", "big", "high", "acc")]
    requests = rows.select(F.col("eval_id").alias("request_id"), *config.FEATURES).unionByName(
        spark.createDataFrame(more, ["request_id", *config.FEATURES]))
    found = []
    for own in (p, q):
        fit = Mdl.fit_regression(own, own.table.where("split = 'train' and scorable"), 0.5, 0.001)
        model = Mdl.assemble_model(own, fit)
        model.write().overwrite().save(f"{scratch}/{len(found)}")
        loaded = PipelineModel.load(f"{scratch}/{len(found)}")
        found.append(sorted(map(repr, scoring.predict(model, requests, None).collect())))
        assert sorted(map(repr, scoring.predict(loaded, requests, None).collect())) == found[-1]
        assert Mdl.model_labels(loaded) == p.labels
    assert found[0] == found[1]


def test_labels_without_coefficients_are_scored_as_one_class(spark):
    rows = spark.createDataFrame([(Vectors.dense(x, y),) for x in range(-4, 5) for y in range(-4, 5)], [Mdl.MODEL_FEATURES_COL])
    # Labels 1 and 4 have coefficients; 0, 2, 3 and 5 only intercepts.
    matrix = SparseMatrix(6, 2, [0, 1, 3], [1, 1, 4], [0.9, -0.4, 1.1])
    whole = Mdl.new_regression_model(matrix, np.array([0.1, 0.3, 1.2, 0.8, -0.5, -2.0])).setFeaturesCol(Mdl.MODEL_FEATURES_COL)
    grouped = Mdl.group_labels(whole)
    assert grouped.lr.numClasses == 3 and list(grouped.named) == [1, 2, 4]
    for full, short in zip(whole.transform(rows).collect(),
                           grouped.lr.transform(rows).withColumn("named", grouped.probabilities()).collect()):
        assert grouped.named[int(short.prediction)] == full.prediction
        assert short.probability.toArray()[grouped.class_of] * grouped.share == pytest.approx(full.probability.toArray())
        assert short.named == pytest.approx(full.probability.toArray()[grouped.named])


def test_folds_are_evaluated_together_as_one_by_one(spark, tables_dir):
    p = Mdl.prepare(spark.read.parquet(f"{tables_dir}/car_evaluations.parquet").dropna(), Mdl.TrainingSettings())
    train = p.table.where("split = 'train' AND scorable")
    fits = Mdl.fit_regressions(p, train, [R.Penalty(0, 0.5, 0.001), R.Penalty(0, 0.0, 0.1)])
    for metric in ("weightedRecall", "f1", "weightedPrecision"):
        own = replace(p, settings=replace(p.settings, metric=metric))
        assert Mdl.evaluate_folds(own, train, fits * 2, [0, 0, 1, 1]) == pytest.approx(
            [Mdl.evaluate(fit, train.where(F.col("fold") == fold), metric) for fold in (0, 1) for fit in fits])
