"""Scoring with the saved model, and the model-based reports.

Scoring is a map-only transform of the saved ``PipelineModel``: the rows are
encoded with the saved vocabularies (never refitted on the rows being
scored), scaled, classified and decoded.  The price range comes from a left
join with the checked lookup, broadcast only after its size is counted.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass import config
from tabclass.functions.split import is_train
from tabclass.functions.validation import all_present, present
from tabclass.operators.lookup import attach_price_range, broadcast_if_small
from tabclass.operators.regression import Penalty
from tabclass.plans import model as Mdl
from tabclass.plans import training as T
from tabclass.session import work_path
from tabclass.sources import tables

RESULT_COLUMNS = ["request_id", "received_at", "status", "predicted_category", "price_range"]
RESULT_SCHEMA = ("request_id BIGINT, received_at TIMESTAMP, predicted_category STRING, price_range STRING, "
                 "status STRING")


def predict(model: PipelineModel, requests: DataFrame, bands: DataFrame | None,
            keep_unseen: bool = False) -> DataFrame:
    """Score requests; rejected rows keep their status with null category and range.

    ``keep_unseen`` scores values missing from a vocabulary with the code one
    past its last code instead of rejecting them.  Without ``bands`` the range
    column is null.
    """
    scored = Mdl.scorer(model).transform(requests)
    status = Mdl.status_column(model)
    if keep_unseen:
        status = F.when(status == config.STATUS_UNSEEN, F.lit(config.STATUS_SCORED)).otherwise(status)
    scored = scored.withColumn("status", status).withColumn(
        "predicted_category",
        F.when(F.col("status") == config.STATUS_SCORED, F.col(Mdl.PREDICTED_LABEL)))
    keep = [c for c in requests.columns] + ["status", "predicted_category"]
    scored = scored.select(*keep)
    if bands is None:
        return scored.withColumn("price_range", F.lit(None).cast("string"))
    return attach_price_range(scored, bands, category="predicted_category")


def score_requests(spark: SparkSession, requests: DataFrame, bands: DataFrame, model: PipelineModel,
                   output: str, keep_unseen: bool = False) -> DataFrame:
    """Score and write in one pass, partitioned by outcome: ``output/status=scored`` holds the
    scored rows, the ``rejected_*`` partitions keep rejected requests apart with their status.

    Returns the written rows, so the result is read from storage rather than recomputed.
    """
    result = predict(model, requests, bands, keep_unseen).select(*RESULT_COLUMNS)
    result.write.mode("overwrite").partitionBy("status").parquet(output)
    return spark.read.schema(RESULT_SCHEMA).parquet(output).select(*RESULT_COLUMNS)


def predict_price_ranges(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every price request scored with the saved model, with the range of its category."""
    trained = T.trained_on_evaluations(spark, tables_dir)
    bands = tables.checked_lookup(tables.price_bands(spark, tables_dir))
    out = output or work_path(spark, "outputs", "request_predictions", unique=True)
    return score_requests(spark, tables.price_requests(spark, tables_dir), bands, trained.model, out)


def score_requests_keep_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests scored even when a value was never seen in training (it gets an extra code)."""
    trained = T.trained_on_evaluations(spark, tables_dir)
    bands = tables.checked_lookup(tables.price_bands(spark, tables_dir))
    return predict(trained.model, tables.price_requests(spark, tables_dir), bands,
                   keep_unseen=True).select(*RESULT_COLUMNS)


def predicted_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per outcome and predicted price range."""
    trained = T.trained_on_evaluations(spark, tables_dir)
    bands = tables.checked_lookup(tables.price_bands(spark, tables_dir))
    rows = predict(trained.model, tables.price_requests(spark, tables_dir), bands)
    return rows.groupBy("status", "price_range").agg(F.count(F.lit(1)).alias("requests"))


def predict_one_car(spark: SparkSession, tables_dir: str, maintenance: str = "high", doors: str = "4",
                    lug_boot_size: str = "big", safety: str = "high", car_class: str = "good") -> DataFrame:
    """Price one car from its five feature values, bound by name."""
    values = {"maintenance": maintenance, "doors": doors, "lug_boot_size": lug_boot_size,
              "safety": safety, "car_class": car_class}
    trained = T.trained_on_evaluations(spark, tables_dir)
    bands = tables.checked_lookup(tables.price_bands(spark, tables_dir))
    request = tables.request_table(spark, [values], config.FEATURES)
    return predict(trained.model, request, bands).select(
        *config.FEATURES, "status", "predicted_category", "price_range")


def fill_missing_buying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluations that arrived without a buying category, with the category and range that the saved model gives.

    Meant for any application after the one that trained: nothing is fitted here, and without
    a saved model the job fails.
    """
    trained = T.current_model(spark, tables_dir)
    bands = tables.checked_lookup(tables.price_bands(spark, tables_dir))
    rows = tables.car_evaluations(spark, tables_dir).where(~present(config.LABEL))
    return predict(trained.model, rows.select("eval_id", "source_file", *config.FEATURES), bands).select(
        "eval_id", "source_file", "status", "predicted_category", "price_range")


def explain(model: PipelineModel, cars: DataFrame) -> DataFrame:
    """Scorable ``cars`` (the features) with category, probability and each feature's effect on that probability.

    A feature's effect is what the probability of the predicted category loses when only that
    feature gets its most frequent value.  Each distinct car is explained once.
    """
    usual, scorer = Mdl.most_frequent_values(model), Mdl.scorer(model)
    features = list(usual)
    scored = scorer.transform(cars.select(*features).distinct()).where(Mdl.status_column(model) == config.STATUS_SCORED)
    base = scored.select(F.struct(*features).alias("car"), F.col(Mdl.PREDICTED_LABEL).alias("predicted_category"),
                         F.col("prediction").cast("int").alias("class"), F.array_max(scorer.classes.probabilities()).alias("probability"))
    changed = base.select("*", F.explode(F.array(*[
        F.struct(F.lit(f).alias("changed"), *[F.lit(usual[g]).alias(g) if g == f else F.col(f"car.{g}").alias(g) for g in features])
        for f in features])).alias("_")).select("car", "predicted_category", "class", F.col("probability").alias("whole"), "_.*")
    effect = F.col("whole") - F.get(scorer.classes.probabilities(), F.col("class"))
    effects = scorer.transform(changed).groupBy("car", "predicted_category", F.col("whole").alias("probability")).agg(*[
        F.max(F.when(F.col("changed") == f, effect)).alias(f"{f}_effect") for f in features])
    largest = F.greatest(*[f"{f}_effect" for f in features])
    main = F.coalesce(*[F.when(F.col(f"{f}_effect") == largest, F.lit(f)) for f in features])
    return effects.select("car.*", "predicted_category", "probability", *[f"{f}_effect" for f in features],
                          F.when(largest > 0, main).alias("main_feature"))


def explain_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every request that is scored, the feature that drove its category."""
    trained = T.trained_on_evaluations(spark, tables_dir)
    requests = tables.price_requests(spark, tables_dir).select("request_id", "received_at", *config.FEATURES)
    explained = explain(trained.model, requests)
    return requests.join(broadcast_if_small(explained), config.FEATURES).drop(*config.FEATURES)


# ---------------------------------------------------------------- test-split reports

def valid_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tables.car_evaluations(spark, tables_dir).where(all_present(config.REQUIRED_TRAINING))
    return rows.where(~is_train("eval_id"))


def _scored_test_rows(spark: SparkSession, tables_dir: str, extra: list[str]) -> tuple[Mdl.Scorer, DataFrame]:
    scorer = Mdl.scorer(T.trained_on_evaluations(spark, tables_dir).model)
    rows = valid_test_rows(spark, tables_dir)
    return scorer, scorer.transform(rows.select("eval_id", *extra, *config.FEATURES))


def score_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split rows scored without their label: predicted category and its probability."""
    scorer, scored = _scored_test_rows(spark, tables_dir, [])
    return scored.select("eval_id", F.col(Mdl.PREDICTED_LABEL).alias("predicted_label"),
                         F.array_max(scorer.classes.probabilities()).alias("probability"))


def class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every class probability of every test-split row."""
    scorer, scored = _scored_test_rows(spark, tables_dir, [])
    return (scored.select("eval_id", F.posexplode(vector_to_array("probability")).alias("class", "_p"))
            .join(broadcast_if_small(scorer.label_table(spark)), "class")
            .select("eval_id", "label", (F.col("_p") * F.col("share")).alias("probability")))


def metrics_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of the saved model per source file."""
    _, scored = _scored_test_rows(spark, tables_dir, ["source_file", config.LABEL])
    hit = (F.col(Mdl.PREDICTED_LABEL) == F.col(config.LABEL)).cast("double")
    return scored.groupBy("source_file").agg(F.count(F.lit(1)).alias("test_rows"),
                                             F.avg(hit).alias("accuracy"))


def save_and_reload_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit the model with its tuned parameters, save and reload it, and score test rows with both."""
    trained = T.trained_on_evaluations(spark, tables_dir)
    tuned = trained.report.select("elastic_net", "reg_param").first()
    fitted = T.fit_once(tables.car_evaluations(spark, tables_dir), Mdl.TrainingSettings(), *tuned)
    target = path or f"{trained.path}/shared_copy"
    fitted.write().overwrite().save(target)
    fresh = spark.newSession()
    reloaded = PipelineModel.load(target)
    rows = valid_test_rows(fresh, tables_dir).select("eval_id", *config.FEATURES)
    first = Mdl.scorer(fitted).transform(rows).select(
        "eval_id", *config.FEATURES, F.col(Mdl.PREDICTED_LABEL).alias("prediction_in_memory"))
    both = Mdl.scorer(reloaded).transform(first)
    return both.select("eval_id", "prediction_in_memory",
                       F.col(Mdl.PREDICTED_LABEL).alias("prediction_reloaded"))


# ---------------------------------------------------------------- training reports

def train_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, tune and save the classifier; metrics of both splits with the chosen parameters."""
    return T.train_on_evaluations(spark, tables_dir).report.drop("rows")


def grid_search_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-validated metric of every tuning candidate."""
    return T.trained_on_evaluations(spark, tables_dir).tuning


def cv_fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric of every candidate on every validation fold."""
    return T.trained_on_evaluations(spark, tables_dir).folds


def best_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate with the best mean metric; the lowest candidate number wins ties."""
    tuning = T.trained_on_evaluations(spark, tables_dir).tuning
    return tuning.orderBy(F.col("mean_metric").desc(), F.col("candidate").asc()).limit(1)


def train_split_fitted_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training with vocabularies and scaler fitted on the training split only."""
    settings = replace(Mdl.TrainingSettings(), encoders_from="train")
    return T.train_on_evaluations(spark, tables_dir, settings).report.drop("rows")


def _prepared(spark: SparkSession, tables_dir: str) -> Mdl.Prepared:
    s = Mdl.TrainingSettings()
    return Mdl.prepare(T.valid_rows(tables.car_evaluations(spark, tables_dir), s), s)


def fit_logistic_regression(spark: SparkSession, tables_dir: str, elastic_net: float = 0.5,
                            reg_param: float = 0.001) -> DataFrame:
    """Coefficients of one regression fitted on the scaled training split."""
    p = _prepared(spark, tables_dir)
    rows = p.table.where((F.col("split") == "train") & F.col("scorable"))
    fit = Mdl.fit_regression(p, rows, elastic_net, reg_param)
    return Mdl.coefficient_rows(spark, p, fit)


def regularization_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L1 fits at each configured strength: non-zero coefficients and the minimised objective."""
    p = _prepared(spark, tables_dir)
    rows = p.table.where((F.col("split") == "train") & F.col("scorable"))
    strengths = p.settings.reg_params
    out = []
    for r, fit in zip(strengths, Mdl.fit_regressions(p, rows, [Penalty(0, 1.0, r) for r in strengths])):
        nonzero = int((abs(fit.lr.coefficientMatrix.toArray()) > 1e-9).sum())
        out.append((float(r), nonzero, Mdl.objective(p, fit, rows, 1.0, r)))
    return spark.createDataFrame(out, "reg_param DOUBLE, nonzero_coefficients INT, objective DOUBLE")


def model_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of receipt (Monday, UTC) and predicted category: its share of the week's scored
    requests next to the category's share of valid training rows, to see when retraining is due."""
    trained = T.trained_on_evaluations(spark, tables_dir)
    scored = (predict(trained.model, tables.price_requests(spark, tables_dir), None)
              .where(F.col("status") == config.STATUS_SCORED))
    day = F.expr("date_from_unix_date(CAST(floor(unix_micros(received_at) / 86400000000) AS INT))")
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    counts = (scored.groupBy(week.alias("week"), F.col("predicted_category").alias("category"))
              .agg(F.count(F.lit(1)).alias("requests")))
    counts = counts.withColumn("request_share", F.col("requests") / F.sum("requests").over(
        Window.partitionBy("week")))
    valid = tables.car_evaluations(spark, tables_dir).where(all_present(config.REQUIRED_TRAINING))
    labels = valid.groupBy(F.col(config.LABEL).alias("category")).agg(F.count(F.lit(1)).alias("n"))
    labels = labels.select("category", (F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0))))
                           .alias("training_share"))
    return (counts.join(broadcast_if_small(labels), "category", "left")
            .select("week", "category", F.col("requests").cast("bigint"), "request_share",
                    F.coalesce("training_share", F.lit(0.0)).alias("training_share")))


def landed_file_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing of a CSV file: its non-blank lines, the complete rows (label and five
    features present) and the share of those the current model can score (every feature
    value in its training vocabulary), to find feeds sending spellings the model never saw."""
    from tabclass.sources import csv as csvsrc

    trained = T.trained_on_evaluations(spark, tables_dir)
    parsed = csvsrc.parse_csv_lines(tables.car_csv_lines(spark, tables_dir),
                                    keep=("line_id", "file_name", "line_no", "landed_at"))
    scored = trained.model.transform(parsed).withColumn("_status", Mdl.status_column(trained.model))
    complete = all_present(config.REQUIRED_TRAINING)
    scorable = complete & (F.col("_status") == config.STATUS_SCORED)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return (scored.groupBy("file_name", "landed_at")
            .agg(F.count(F.lit(1)).alias("lines"), count_if(complete).alias("complete_rows"),
                 count_if(scorable).alias("scorable_rows"))
            .withColumn("scorable_share", F.when(F.col("complete_rows") > 0,
                                                 F.col("scorable_rows") / F.col("complete_rows"))))
