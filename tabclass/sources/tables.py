"""Readers for the evaluation, request and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass import config
from tabclass.session import table_path

# Declared schemas of the tables the jobs read.
CAR_EVALUATIONS_SCHEMA = (
    "eval_id BIGINT, buying STRING, maintenance STRING, doors STRING, person STRING, "
    "lug_boot_size STRING, safety STRING, car_class STRING, source_file STRING, loaded_at TIMESTAMP"
)
CAR_CSV_LINES_SCHEMA = (
    "line_id BIGINT, file_name STRING, line_no INT, line STRING, landed_at TIMESTAMP"
)
PRICE_REQUESTS_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP, received_at TIMESTAMP, maintenance STRING, "
    "doors STRING, lug_boot_size STRING, safety STRING, car_class STRING"
)
PRICE_BANDS_SCHEMA = "category STRING, price_range STRING"

SCHEMAS = {
    "car_evaluations": CAR_EVALUATIONS_SCHEMA,
    "car_csv_lines": CAR_CSV_LINES_SCHEMA,
    "price_requests": PRICE_REQUESTS_SCHEMA,
    "price_bands": PRICE_BANDS_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def car_evaluations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "car_evaluations")


def car_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "car_csv_lines")


def price_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_requests")


def price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_bands")


def checked_lookup(bands: DataFrame, key: str = "category") -> DataFrame:
    """Validate a category-to-range lookup and return it as a dimension table.

    Fails when a category occurs twice rather than choosing one of its ranges.
    Runs one small aggregation over the lookup.
    """
    repeated = bands.groupBy(key).count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        keys = ", ".join(repr(r[key]) for r in repeated)
        raise ValueError(f"lookup has repeated {key} values: {keys}")
    return bands


def lookup_from_pairs(spark: SparkSession, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Build a lookup table from (category, price_range) pairs, e.g. a config map."""
    return checked_lookup(spark.createDataFrame(list(pairs), PRICE_BANDS_SCHEMA))


def request_table(
    spark: SparkSession, requests: Sequence[dict[str, str | None]], features: Sequence[str] = config.FEATURES
) -> DataFrame:
    """Turn requests given as name-to-value maps into a table, binding values by name."""
    schema = ", ".join(f"{c} STRING" for c in features)
    rows = [tuple(r.get(c) for c in features) for r in requests]
    return spark.createDataFrame(rows, schema)
