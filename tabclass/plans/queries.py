"""Analytic jobs over the car tables, each a function of (spark, tables_dir).

``tables_dir`` is a folder holding ``car_evaluations``, ``car_csv_lines``,
``price_requests`` and ``price_bands`` as Parquet.  "Valid" training rows have
the label and the five features non-null and not ''; whitespace-only values
pass.  Values are exact text everywhere: case, spaces and Unicode matter.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass import config
from tabclass.functions.split import fold_of, is_train, split_name
from tabclass.functions.validation import all_present, with_validation
from tabclass.operators import profiling as P
from tabclass.operators import sketches
from tabclass.operators.lookup import attach_price_range, broadcast_if_small
from tabclass.operators.vocabulary import code_deviations, encode_with_vocabulary, fit_vocabularies
from tabclass.plans import storage
from tabclass.session import table_path, work_path
from tabclass.sources import tables

FEATURES = config.FEATURES
LABEL = config.LABEL


def valid_evaluations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.car_evaluations(spark, tables_dir).where(all_present(config.REQUIRED_TRAINING))


def training_split(df: DataFrame, key: str = "eval_id") -> DataFrame:
    return df.where(is_train(key))


def test_split(df: DataFrame, key: str = "eval_id") -> DataFrame:
    return df.where(~is_train(key))


# ---------------------------------------------------------------- projection and validation

def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows projected to key, label and the ordered feature list."""
    return tables.car_evaluations(spark, tables_dir).select("eval_id", LABEL, *FEATURES)


def quarantine_folder(spark: SparkSession, tables_dir: str, table: str) -> str:
    """Where validation keeps the rejected rows of ``table``; the column ``run`` has the UTC time of each run."""
    return work_path(spark, "quarantine", f"{table}-{storage.location_key(spark, table_path(tables_dir, table))}")


def _new_run(folder: str) -> str:
    return f"{folder}/run={datetime.now(timezone.utc):%Y-%m-%dT%H.%M.%S.%f}Z"


def validate_car_rows(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Accept or reject every training row, naming its first missing column.

    Rejected rows, all columns kept, are added to ``quarantine``, by default in ``quarantine_folder``.
    """
    checked = with_validation(tables.car_evaluations(spark, tables_dir), config.REQUIRED_TRAINING)
    target = quarantine or _new_run(quarantine_folder(spark, tables_dir, "car_evaluations"))
    checked.where(~F.col("accepted")).drop("accepted").write.mode("append").parquet(target)
    return checked.select("eval_id", "source_file", "accepted", "missing_column")


def validate_requests(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Check each request for its five values; incomplete ones are added to ``quarantine`` (see ``quarantine_folder``)."""
    checked = with_validation(tables.price_requests(spark, tables_dir), FEATURES)
    target = quarantine or _new_run(quarantine_folder(spark, tables_dir, "price_requests"))
    checked.where(~F.col("accepted")).drop("accepted").write.mode("append").parquet(target)
    return checked.select("request_id", "received_at", "accepted", "missing_column")


def rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and rejected rows per source file."""
    checked = with_validation(tables.car_evaluations(spark, tables_dir), config.REQUIRED_TRAINING)
    return (checked.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col("accepted"), 0).otherwise(1)).cast("bigint").alias("rejected_rows"))
            .withColumn("rejected_share", F.col("rejected_rows") / F.col("rows")))


# ---------------------------------------------------------------- splits and folds

def keyed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct eval_id with its split, derived from the id alone."""
    ids = tables.car_evaluations(spark, tables_dir).select("eval_id").distinct()
    return ids.select("eval_id", split_name("eval_id").alias("split"))


def cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct valid training-split eval_id with its cross-validation fold."""
    ids = training_split(valid_evaluations(spark, tables_dir)).select("eval_id").distinct()
    return ids.select("eval_id", fold_of("eval_id").alias("fold"))


def random_split(spark: SparkSession, tables_dir: str, seed: int = 42, train_share: float = 0.7) -> DataFrame:
    """Valid rows split at random, seeded, about 70/30; one row per split with its count.

    Each row draws one seeded uniform number, so a single pass assigns both
    splits and the result is fixed for the same data and partitioning.
    """
    valid = valid_evaluations(spark, tables_dir)
    split = F.when(F.rand(seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    return valid.select(split.alias("split")).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def fold_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label mix of each cross-validation fold."""
    train = training_split(valid_evaluations(spark, tables_dir)).withColumn("fold", fold_of("eval_id"))
    return P.label_mix(train, "fold", LABEL).select("fold", "label", "rows", "share")


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label mix of the training and test splits."""
    rows = valid_evaluations(spark, tables_dir).withColumn("split", split_name("eval_id"))
    return P.label_mix(rows, "split", LABEL).select("split", "label", "rows", "share")


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of always predicting the training split's most frequent label."""
    counts = (valid_evaluations(spark, tables_dir)
              .groupBy(split_name("eval_id").alias("split"), F.col(LABEL).alias("label"))
              .agg(F.count(F.lit(1)).alias("rows")).cache())
    top = (counts.where(F.col("split") == "train")
           .orderBy(F.col("rows").desc(), F.col("label").asc()).limit(1).collect())
    majority = top[0]["label"] if top else None
    test = counts.where(F.col("split") == "test")
    return test.agg(
        F.lit(majority).cast("string").alias("majority_label"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        (F.sum(F.when(F.col("label") == F.lit(majority), F.col("rows")).otherwise(0))
         / F.sum("rows")).alias("test_accuracy"))


# ---------------------------------------------------------------- vocabularies and encodings

def feature_vocabulary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(column_name, value, code, rows) of the five features over valid rows."""
    return fit_vocabularies(valid_evaluations(spark, tables_dir), FEATURES)


def label_vocabulary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_vocabularies(valid_evaluations(spark, tables_dir), [LABEL])


def feature_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of each feature value: rows descending, ties by code point."""
    return feature_vocabulary_table(spark, tables_dir).select(
        F.col("column_name").alias("feature"), "value", "code", F.col("rows").cast("bigint"))


def label_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of each buying value: rows descending, ties by code point."""
    return label_vocabulary_table(spark, tables_dir).select("value", "code", F.col("rows").cast("bigint"))


def train_split_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and feature vocabularies fitted on valid training-split rows only."""
    rows = training_split(valid_evaluations(spark, tables_dir))
    return fit_vocabularies(rows, [LABEL, *FEATURES]).select(
        "column_name", "value", "code", F.col("rows").cast("bigint"))


def encoded_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with ``<feature>_code`` and ``label`` codes (all values are in the vocabularies)."""
    valid = valid_evaluations(spark, tables_dir)
    vocab = fit_vocabularies(valid, [LABEL, *FEATURES])
    out = encode_with_vocabulary(valid, vocab, [LABEL, *FEATURES])
    return out.withColumnRenamed(f"{LABEL}_code", "label")


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with the label code and the code of each feature."""
    out = encoded_valid_rows(spark, tables_dir)
    return out.select("eval_id", "label", *[f"{f}_code" for f in FEATURES])


def encode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests encoded with the training vocabularies; null code when null, '' or unseen."""
    vocab = feature_vocabulary_table(spark, tables_dir)
    out = encode_with_vocabulary(tables.price_requests(spark, tables_dir), vocab, FEATURES)
    return out.select("request_id", "received_at", *[f"{f}_code" for f in FEATURES])


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid row's feature codes as one array, in feature-list order."""
    out = encoded_valid_rows(spark, tables_dir)
    return out.select("eval_id", F.array(*[F.col(f"{f}_code") for f in FEATURES]).alias("features"))


def feature_std_devs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of each feature's code over valid rows."""
    places = spark.createDataFrame(list(zip(FEATURES, range(len(FEATURES)))), "feature string, position int")
    found = code_deviations(feature_vocabulary_table(spark, tables_dir)).withColumnRenamed("column_name", "feature")
    return places.join(F.broadcast(found), "feature", "left").select("feature", "position", "std_dev")


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid row's codes divided by the feature deviations (0 where a deviation is 0)."""
    vocab = feature_vocabulary_table(spark, tables_dir)
    std = {r["column_name"]: r["std_dev"] for r in code_deviations(vocab).collect()}
    encoded = encode_with_vocabulary(valid_evaluations(spark, tables_dir), vocab, FEATURES)
    slots = [F.col(f"{f}_code") * F.lit(1.0 / std[f] if std.get(f) else 0.0) for f in FEATURES]
    return encoded.select("eval_id", F.array(*slots).alias("features"))


# ---------------------------------------------------------------- requests

def _request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with status against the training vocabularies of valid rows."""
    vocab = feature_vocabulary_table(spark, tables_dir)
    enc = encode_with_vocabulary(tables.price_requests(spark, tables_dir), vocab, FEATURES)
    unseen = F.lit(False)
    for f in FEATURES:
        unseen = unseen | F.col(f"{f}_code").isNull()
    status = (F.when(~all_present(FEATURES), F.lit(config.STATUS_MISSING))
              .when(unseen, F.lit(config.STATUS_UNSEEN)).otherwise(F.lit(config.STATUS_SCORED)))
    return enc.withColumn("status", status)


def daily_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of receipt: requests, missing and unseen counts."""
    st = _request_status(spark, tables_dir)
    # UTC calendar day, independent of the session time zone.
    day = F.expr("date_from_unix_date(CAST(floor(unix_micros(received_at) / 86400000000) AS INT))")
    return (st.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.when(F.col("status") == config.STATUS_MISSING, 1).otherwise(0)).cast("bigint").alias("missing"),
                 F.sum(F.when(F.col("status") == config.STATUS_UNSEEN, 1).otherwise(0)).cast("bigint").alias("unseen")))


def scored_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of receipt (Monday, UTC): requests, and the shares scored, missing a value or unseen in training."""
    day = F.expr("date_from_unix_date(CAST(floor(unix_micros(received_at) / 86400000000) AS INT))")
    share = lambda status: F.avg((F.col("status") == status).cast("int"))
    return (_request_status(spark, tables_dir)
            .groupBy(F.date_sub(day, F.weekday(day)).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("requests"), share(config.STATUS_SCORED).alias("scored_share"),
                 share(config.STATUS_MISSING).alias("missing_share"), share(config.STATUS_UNSEEN).alias("unseen_share")))


def unseen_request_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty request values absent from their feature's training vocabulary, with counts."""
    req = P.unpivot_values(tables.price_requests(spark, tables_dir), FEATURES, name="feature")
    counts = (req.where(F.col("value").isNotNull() & (F.col("value") != ""))
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("requests")))
    vocab = feature_vocabulary_table(spark, tables_dir).select(
        F.col("column_name").alias("feature"), "value")
    return counts.join(vocab, ["feature", "value"], "left_anti").select(
        "feature", "value", F.col("requests").cast("bigint"))


def request_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each feature value among valid training rows versus accepted requests."""
    accepted = tables.price_requests(spark, tables_dir).where(all_present(FEATURES))
    train, req = (P.value_profile(rows, FEATURES, name="feature").select("feature", "value", F.col("share").alias(share))
                  for rows, share in ((valid_evaluations(spark, tables_dir), "training_share"), (accepted, "request_share")))
    return (train.join(req, ["feature", "value"], "full")
            .select("feature", "value",
                    F.coalesce("training_share", F.lit(0.0)).alias("training_share"),
                    F.coalesce("request_share", F.lit(0.0)).alias("request_share")))


def request_latency_profile(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of receipt: how late requests arrive after the client sent them.

    Lags are ``received_at - requested_at`` in seconds; negative lags come from
    client clocks running ahead.  Quantiles are approximate (relative rank error
    1 / ``accuracy``) so a busy day never gathers its lags in one task.
    """
    lag = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1e6)
    day = F.expr("date_from_unix_date(CAST(floor(unix_micros(received_at) / 86400000000) AS INT))")
    rows = tables.price_requests(spark, tables_dir).select(day.alias("day"), lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("day")
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"), F.max("lag").alias("max_lag_seconds"),
                 F.sum(F.when(F.col("lag") < 0, 1).otherwise(0)).cast("bigint").alias("negative_lags"),
                 F.sum(F.when(F.col("lag") > 3600, 1).otherwise(0)).cast("bigint").alias("over_one_hour"))
            .select("day", "requests", F.col("_q")[0].alias("p50_lag_seconds"),
                    F.col("_q")[1].alias("p95_lag_seconds"), F.col("_q")[2].alias("p99_lag_seconds"),
                    "max_lag_seconds", "negative_lags", "over_one_hour"))


def request_retry_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of first receipt: request ids received more than once, their copies, and the
    mean and longest delay in seconds between first and last receipt, to watch client retries."""
    per_id = (tables.price_requests(spark, tables_dir).groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first"),
                   F.max("received_at").alias("last"))
              .where(F.col("copies") >= 2))
    delay = (F.unix_micros("last") - F.unix_micros("first")) / F.lit(1e6)
    day = F.expr("date_from_unix_date(CAST(floor(unix_micros(first) / 86400000000) AS INT))")
    return (per_id.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("retried_requests"), F.sum("copies").cast("bigint").alias("copies"),
                 F.avg(delay).alias("mean_delay_seconds"), F.max(delay).alias("max_delay_seconds")))


def dedupe_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request_id: its earliest-received copy and the number of copies."""
    req = tables.price_requests(spark, tables_dir)
    return P.first_by_key(req, "request_id", "received_at", req.columns, count_as="copies")


# ---------------------------------------------------------------- lookups

def price_band_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category-to-range lookup; fails when a category occurs twice."""
    return tables.checked_lookup(tables.price_bands(spark, tables_dir)).select("category", "price_range")


def price_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-null buying value with its row count and price range (null when unmapped)."""
    cats = (tables.car_evaluations(spark, tables_dir).where(F.col(LABEL).isNotNull())
            .groupBy(F.col(LABEL).alias("category")).agg(F.count(F.lit(1)).alias("rows")))
    bands = price_band_table(spark, tables_dir)
    return attach_price_range(cats, bands, category="category").select(
        "category", "price_range", F.col("rows").cast("bigint"))


def lookup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training labels without a band and bands no label uses."""
    labels = (valid_evaluations(spark, tables_dir)
              .groupBy(F.col(LABEL).alias("category")).agg(F.count(F.lit(1)).alias("training_rows")))
    bands = price_band_table(spark, tables_dir).select("category", F.lit(True).alias("has_band"))
    return (labels.join(bands, "category", "full")
            .select("category", F.coalesce("training_rows", F.lit(0)).cast("bigint").alias("training_rows"),
                    F.coalesce("has_band", F.lit(False)).alias("has_band")))


# ---------------------------------------------------------------- profiles

def feature_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value (null included) of the seven value columns with its count and share."""
    return P.value_profile(tables.car_evaluations(spark, tables_dir), config.CSV_COLUMNS).select(
        "column_name", "value", F.col("rows").cast("bigint"), "share")


def duplicate_evaluations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """eval_ids delivered more than once, with copies, files and whether the copies agree."""
    return P.duplicate_keys(tables.car_evaluations(spark, tables_dir), "eval_id",
                            config.CSV_COLUMNS, "source_file")


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature combinations of valid rows carrying more than one buying label."""
    return P.conflicting_labels(valid_evaluations(spark, tables_dir), FEATURES, LABEL)


def label_noise_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: valid rows, and how many of them have a feature combination that
    carries more than one label anywhere in the data (noise no model can remove)."""
    valid = valid_evaluations(spark, tables_dir)
    per_label = valid.groupBy(*FEATURES, LABEL).agg(F.count(F.lit(1)).alias("n"))
    noisy = (per_label.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("labels"))
             .where(F.col("labels") >= 2).select(*FEATURES, F.lit(True).alias("_noisy")))
    flagged = valid.join(broadcast_if_small(noisy), FEATURES, "left")
    return (flagged.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("valid_rows"),
                 F.sum(F.when(F.col("_noisy"), 1).otherwise(0)).cast("bigint").alias("noisy_rows"))
            .withColumn("noisy_share", F.col("noisy_rows") / F.col("valid_rows")))


def top_configurations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty most common feature combinations among valid rows."""
    return P.top_combinations(valid_evaluations(spark, tables_dir), FEATURES, k)


def approx_frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent values of each column from bounded per-task summaries (error under 0.0005 N)."""
    return sketches.frequent_values(tables.car_evaluations(spark, tables_dir), config.CSV_COLUMNS, min_share=0.0005)


def approx_distinct_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file, an estimate of its distinct (eval_id, seven values) rows."""
    return sketches.approx_distinct_by(tables.car_evaluations(spark, tables_dir), "source_file",
                                       ["eval_id", *config.CSV_COLUMNS], rsd=0.01)


# ---------------------------------------------------------------- landed CSV
