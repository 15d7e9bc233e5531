"""Training on a folder of CSV files that have no key column."""

import itertools

from tabclass.plans import model, training

LEVELS = [["low", "med", "high"], ["2", "4"], ["small", "big"], ["low", "high"], ["acc", "good"]]


def test_csv_files_to_saved_model_and_report(spark, scratch):
    # Made-up evaluations: the label repeats the maintenance column; two lines miss a value.
    rows = [f"{m},{m},{d},4,{b},{s},{c}" for m, d, b, s, c in itertools.product(*LEVELS)] * 10
    folder = f"{scratch}/landed"
    spark.createDataFrame([(r,) for r in [*rows, "low,,2,4,big,low,acc", "low"]], "line STRING").write.text(folder)
    settings = model.TrainingSettings(key=None, elastic_net_params=(0.5,), reg_params=(0.001,), max_iter=30)
    trained = training.train_on_csv_folder(spark, folder, f"{scratch}/model", settings)
    assert spark.read.parquet(f"{scratch}/model/rejected").count() == 2
    saved = training.load_trained(spark, f"{scratch}/model")
    recall = {r.split: r.value for r in saved.report.where("metric = 'weightedRecall'").collect()}
    assert recall.keys() == {"train", "test"} and min(recall.values()) > 0.9
    # Every training row is in one fold, and the split is near 70 to 30.
    validated = sum(r.validation_rows for r in saved.folds.collect())
    assert 0.6 < validated / len(rows) < 0.8
    assert trained.path == saved.path
