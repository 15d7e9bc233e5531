"""Training and pricing on cleaned values.

Raw evaluations spell one category in many ways (``high``, ``HIGH``, ``high`` with a space
or a no-break space), and a model trained on them learns each spelling as a class of its own.
Here values are cleaned first and only rows with one of the documented buying categories
are used, so the model has exactly these classes.  Requests are cleaned in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass import config
from tabclass.functions.cleaning import first_failing, with_clean_values
from tabclass.plans import model as Mdl
from tabclass.plans import scoring, storage
from tabclass.plans import training as T
from tabclass.session import table_path, work_path
from tabclass.sources import tables

ALLOWED = {config.LABEL: config.CLEAN_CATEGORIES}


def clean_rows(evaluations: DataFrame) -> DataFrame:
    """Evaluations with cleaned values and ``rejected_column``, the first one that fails; null in accepted rows.

    A column fails without a value, and the label also if it is no documented category.
    """
    return (with_clean_values(evaluations, config.REQUIRED_TRAINING)
            .withColumn("rejected_column", first_failing(config.REQUIRED_TRAINING, ALLOWED)))


def quarantine_rejects(evaluations: DataFrame, path: str) -> None:
    """Write the rows that ``clean_rows`` rejects to ``path``, with their original text and the failing column."""
    originals = evaluations.withColumn("_original", F.struct(*evaluations.columns))
    (clean_rows(originals).where(F.col("rejected_column").isNotNull())
     .select("_original.*", "rejected_column").write.mode("overwrite").parquet(path))


def quarantine_location(spark: SparkSession, tables_dir: str) -> str:
    """Where ``clean_car_rows`` keeps the rejected rows of ``tables_dir``."""
    source = storage.location_key(spark, table_path(tables_dir, "car_evaluations"))
    return work_path(spark, "quarantine", f"clean-{source}")


def clean_car_rows(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every evaluation with cleaned values; those without a documented buying category go to quarantine."""
    rows = tables.car_evaluations(spark, tables_dir)
    quarantine_rejects(rows, quarantine or quarantine_location(spark, tables_dir))
    return clean_rows(rows).select("eval_id", "source_file", *config.REQUIRED_TRAINING, "rejected_column")


def train_on_clean_values(spark: SparkSession, tables_dir: str,
                          settings: Mdl.TrainingSettings = Mdl.TrainingSettings()) -> T.TrainedModel:
    """Train, tune and save the model of the four categories, apart from the one trained on raw values."""
    source = storage.location_key(spark, table_path(tables_dir, "car_evaluations"))
    path = work_path(spark, "models", f"clean-price-{source}-{settings.fingerprint()}")
    rows = tables.car_evaluations(spark, tables_dir)
    quarantine_rejects(rows, f"{path}/quarantine")
    return T.train(spark, clean_rows(rows).where(F.col("rejected_column").isNull()), path, settings)


def price_clean_requests(trained: T.TrainedModel, requests: DataFrame, bands: DataFrame) -> DataFrame:
    """Requests with status, category and range; equal cleaned values are priced alike."""
    cleaned = with_clean_values(requests, list(Mdl.model_sizes(trained.model)))
    return scoring.predict(trained.model, cleaned, bands).select(*scoring.RESULT_COLUMNS)


def price_with_clean_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on cleaned evaluations, then price every request after the same cleaning."""
    trained = train_on_clean_values(spark, tables_dir)
    bands = tables.checked_lookup(tables.price_bands(spark, tables_dir))
    return price_clean_requests(trained, tables.price_requests(spark, tables_dir), bands)
