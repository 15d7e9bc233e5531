"""Cleaned values: the cleaning itself, the four-category model and the prices it gives."""

import sys

import pytest
from pyspark.sql import functions as F

from tabclass import config
from tabclass.functions.cleaning import WHITE_SPACE, clean, with_clean_values
from tabclass.plans import clean_pricing
from tabclass.plans import model as Mdl
from tabclass.sources import tables
from tabclass.testing.compare import duckdb_rows


def test_white_space_is_unicodes():
    # Python also counts the four information separators, which lack the property.
    spaces = {chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()} - set("\x1c\x1d\x1e\x1f")
    assert set(WHITE_SPACE) == spaces


def test_cleaning(spark):
    values = [None, "", " \u00a0\t", "HIGH ", "\u3000high\u00a0", " 5 More", "ÉTÉ", "v-high", "İ", "x" * 100_000 + " "]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    once = with_clean_values(rows, ["v"])
    assert [r.v for r in once.orderBy("i").collect()] == [
        None, None, None, "high", "high", "5 more", "été", "v-high", "i̇", "x" * 100_000]
    assert once.where(~F.col("v").eqNullSafe(clean("v"))).count() == 0


@pytest.fixture(scope="module")
def trained(spark, tables_dir):
    settings = Mdl.TrainingSettings(elastic_net_params=(0.5,), reg_params=(0.0002, 0.001))
    return clean_pricing.train_on_clean_values(spark, tables_dir, settings)


def test_the_model_has_the_four_categories(spark, tables_dir, trained):
    assert sorted(Mdl.model_labels(trained.model)) == sorted(config.CLEAN_CATEGORIES)
    report = {(r.split, r.metric): r.value for r in trained.report.collect()}
    clean = clean_pricing.clean_rows(tables.car_evaluations(spark, tables_dir)).where("rejected_column IS NULL")
    most = clean.groupBy("buying").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert len(report) == 10 and report[("test", "weightedRecall")] > most


def test_rejected_rows_keep_their_text(spark, tables_dir, trained):
    kept = spark.read.parquet(f"{trained.path}/quarantine")
    raw = tables.car_evaluations(spark, tables_dir)
    assert kept.drop("rejected_column").exceptAll(raw).count() == 0
    assert kept.count() == clean_pricing.clean_rows(raw).where("rejected_column IS NOT NULL").count() > 0


def test_equal_cleaned_requests_are_priced_alike(spark, tables_dir, trained):
    requests = tables.price_requests(spark, tables_dir)
    bands = tables.price_bands(spark, tables_dir)
    priced = clean_pricing.price_clean_requests(trained, requests, bands)
    assert priced.count() == requests.count()
    # A made-up car, written in three ways.
    cars = [(i, None, None, m, "4", " BIG", s, "Good\u00a0") for i, (m, s) in enumerate(
        [("high", "low"), ("HIGH ", "\u3000Low"), ("\tHigh", "low"), ("\u00a0", "low"), ("never seen", "low")])]
    found = clean_pricing.price_clean_requests(trained, spark.createDataFrame(cars, requests.schema), bands)
    rows = [r[2:] for r in found.orderBy("request_id").collect()]
    assert rows[0] == rows[1] == rows[2] and rows[0][0] == "scored" and rows[0][2] is not None
    assert rows[3:] == [("rejected_missing", None, None), ("rejected_unseen", None, None)]


def test_statuses_by_sql(spark, tables_dir, trained):
    cleaned = {c: f"nullif(lower(trim({c}, '{WHITE_SPACE}')), '')" for c in config.REQUIRED_TRAINING}
    accepted = " AND ".join([f"{cleaned['buying']} IN ('low', 'med', 'high', 'vhigh')",
                             *(f"{cleaned[c]} IS NOT NULL" for c in config.FEATURES)])
    missing = " OR ".join(f"{cleaned[c]} IS NULL" for c in config.FEATURES)
    unseen = " OR ".join(f"{cleaned[c]} NOT IN (SELECT {cleaned[c]} FROM car_evaluations WHERE {accepted})" for c in config.FEATURES)
    sql = f"""SELECT CASE WHEN {missing} THEN 'rejected_missing' WHEN {unseen} THEN 'rejected_unseen' ELSE 'scored' END,
        count(*) FROM price_requests GROUP BY 1"""
    priced = clean_pricing.price_clean_requests(trained, tables.price_requests(spark, tables_dir), tables.price_bands(spark, tables_dir))
    assert {tuple(r) for r in priced.groupBy("status").count().collect()} == set(duckdb_rows(tables_dir, sql)[1])


def test_each_value_is_cleaned_once(spark, capsys):
    rows = spark.range(3).selectExpr("id AS eval_id", *[f"concat(' High', id) AS {c}" for c in config.REQUIRED_TRAINING])
    clean_pricing.clean_rows(rows).where(F.col("rejected_column").isNull()).explain()
    assert capsys.readouterr().out.count("lower(") == len(config.REQUIRED_TRAINING)
