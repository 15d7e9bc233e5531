"""Train, tune, save and report: the training job.

Rows missing the label or a feature are set aside in a ``rejected`` table.
Valid rows (label and features non-null and not '') are collapsed to weighted
combinations, encoders and scaler are fitted, the grid is scored by keyed
cross-validation, the best candidate (first in grid order on ties) is refitted
on the whole training split, and the model is saved with its encoders,
replacing any earlier model at the same place.  The metrics report, the
tuning table and the per-fold metrics are written beside the model.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.validation import all_present
from tabclass.operators import metrics as M
from tabclass.plans import model as Mdl
from tabclass.plans import storage
from tabclass.session import table_path, work_path
from tabclass.sources import tables
from tabclass.sources.csv import read_csv_folder


@dataclass
class TrainedModel:
    """A saved model and the tables written beside it."""

    path: str
    model: PipelineModel
    report: DataFrame  # split, metric, value, rows, elastic_net, reg_param[, unscored_test_rows]
    tuning: DataFrame  # candidate, elastic_net, reg_param, mean_metric
    folds: DataFrame  # candidate, fold, validation_rows, metric


def valid_rows(df: DataFrame, s: Mdl.TrainingSettings) -> DataFrame:
    return df.where(all_present([s.label, *s.features]))


def split_report(p: Mdl.Prepared, fit: Mdl.Fit, a: float, r: float) -> DataFrame:
    """Weighted metrics of the fitted model on each split's scorable rows."""
    scored = Mdl.score_fit(fit, p.table.where("scorable"))
    conf = (scored.groupBy("split", "label", "prediction")
            .agg(F.sum(F.col("weight").cast("bigint")).alias("rows"))).cache()
    parts = []
    for split in ("train", "test"):
        w = M.weighted_metrics(conf.where(F.col("split") == split).drop("split"))
        parts.append(w.select(F.explode(F.array(*[
            F.struct(F.lit(split).alias("split"), F.lit(n).alias("metric"),
                     F.col(n).cast("double").alias("value")) for n in M.WEIGHTED_METRICS])).alias("_m"))
            .select("_m.*"))
    sizes = conf.groupBy("split").agg(F.sum("rows").alias("rows"))
    out = parts[0].unionByName(parts[1]).join(F.broadcast(sizes), "split")
    return out.withColumn("elastic_net", F.lit(float(a))).withColumn("reg_param", F.lit(float(r)))


def train(spark: SparkSession, rows: DataFrame, path: str,
          settings: Mdl.TrainingSettings = Mdl.TrainingSettings()) -> TrainedModel:
    """Run the whole training job on ``rows`` and save everything under ``path``."""
    s = settings
    rows.where(~all_present([s.label, *s.features])).write.mode("overwrite").parquet(f"{path}/rejected")
    p = Mdl.prepare(valid_rows(rows, s), s)
    tuning = Mdl.cross_validate(p)
    best, a, r = tuning.grid[tuning.best]
    train_rows = p.table.where((F.col("split") == "train") & F.col("scorable"))
    final = Mdl.fit_regression(p, train_rows, a, r)
    model = Mdl.assemble_model(p, final)
    model.write().overwrite().save(f"{path}/model")

    report = split_report(p, final, a, r)
    if s.encoders_from != "all":
        unscored = (p.table.where((F.col("split") == "test") & ~F.col("scorable"))
                    .agg(F.coalesce(F.sum("weight"), F.lit(0.0)).cast("bigint").alias("n"))
                    .collect()[0]["n"])
        report = report.withColumn("unscored_test_rows", F.lit(int(unscored)).cast("bigint"))
    report.coalesce(1).write.mode("overwrite").parquet(f"{path}/report")
    spark.createDataFrame(
        [(c, float(ea), float(rp), float(tuning.mean_metrics[c])) for c, ea, rp in tuning.grid],
        "candidate INT, elastic_net DOUBLE, reg_param DOUBLE, mean_metric DOUBLE",
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/tuning")
    spark.createDataFrame(
        [(c, k, int(n), float(v)) for c, k, n, v in tuning.fold_metrics],
        "candidate INT, fold INT, validation_rows BIGINT, metric DOUBLE",
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/folds")
    p.table.unpersist()
    saved = load_trained(spark, path)
    saved.model = model  # as fitted, not as read back
    return saved


def train_on_csv_folder(spark: SparkSession, csv_dir: str, path: str,
                        settings: Mdl.TrainingSettings = Mdl.TrainingSettings(key=None)) -> TrainedModel:
    """Train on the headerless CSV files in ``csv_dir``, split at random by the settings' seed, and save under ``path``."""
    return train(spark, read_csv_folder(spark, csv_dir), path, settings)


def load_trained(spark: SparkSession, path: str) -> TrainedModel:
    return TrainedModel(path, PipelineModel.load(f"{path}/model"),
                        spark.read.parquet(f"{path}/report"), spark.read.parquet(f"{path}/tuning"),
                        spark.read.parquet(f"{path}/folds"))


# ---------------------------------------------------------------- model registry

_LOCK = threading.Lock()
_MEMO: dict[tuple[str, str, int], TrainedModel] = {}


def model_location(spark: SparkSession, source: str, settings: Mdl.TrainingSettings) -> str:
    """Shared-storage folder of the current model for the table ``source`` with ``settings``.

    New rows in the table don't move it: the model stays in use until it is trained again.
    """
    return work_path(spark, "models", f"price-{storage.location_key(spark, source)}-{settings.fingerprint()}")


def train_on_evaluations(spark: SparkSession, tables_dir: str,
                         settings: Mdl.TrainingSettings = Mdl.TrainingSettings()) -> TrainedModel:
    """Train on ``car_evaluations`` of ``tables_dir`` and save, replacing the model there."""
    path = model_location(spark, table_path(tables_dir, "car_evaluations"), settings)
    return train(spark, tables.car_evaluations(spark, tables_dir), path, settings)


def current_model(spark: SparkSession, tables_dir: str,
                  settings: Mdl.TrainingSettings = Mdl.TrainingSettings()) -> TrainedModel:
    """The saved model for ``tables_dir``, also when another application trained it; fits nothing.

    Raises LookupError if none was saved.
    """
    path = model_location(spark, table_path(tables_dir, "car_evaluations"), settings)
    done = f"{path}/folds/_SUCCESS"
    if not storage.exists(spark, done):
        raise LookupError(f"no trained model for {tables_dir}; run train_on_evaluations first")
    key = (spark.sparkContext.applicationId, path, storage.modified(spark, done))
    with _LOCK:
        if key not in _MEMO:
            _MEMO.clear()
            _MEMO[key] = load_trained(spark, path)
        return _MEMO[key]


def trained_on_evaluations(spark: SparkSession, tables_dir: str,
                           settings: Mdl.TrainingSettings = Mdl.TrainingSettings()) -> TrainedModel:
    """The current model for ``tables_dir``; only where none was ever saved is a first one trained."""
    try:
        return current_model(spark, tables_dir, settings)
    except LookupError:
        train_on_evaluations(spark, tables_dir, settings)
        return current_model(spark, tables_dir, settings)


def fit_once(rows: DataFrame, settings: Mdl.TrainingSettings, elastic_net: float,
             reg_param: float) -> PipelineModel:
    """Fit encoders on all valid rows and one regression on the training split; no tuning."""
    p = Mdl.prepare(valid_rows(rows, settings), settings)
    train_rows = p.table.where((F.col("split") == "train") & F.col("scorable"))
    return Mdl.assemble_model(p, Mdl.fit_regression(p, train_rows, elastic_net, reg_param))
