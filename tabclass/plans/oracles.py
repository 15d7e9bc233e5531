"""Reference SQL (DuckDB dialect) stating what the analytic queries return.

Each constant is run over the same tables registered as views under their
names; the tests compare it with the Spark query of the same name.  Strings
compare by code point in both engines.
"""

from __future__ import annotations

VALID = """(buying IS NOT NULL AND buying <> '' AND maintenance IS NOT NULL AND maintenance <> ''
  AND doors IS NOT NULL AND doors <> '' AND lug_boot_size IS NOT NULL AND lug_boot_size <> ''
  AND safety IS NOT NULL AND safety <> '' AND car_class IS NOT NULL AND car_class <> '')"""
H = "(((eval_id % 1000003) * 2654435761 % 4294967296) % 1000003)"
REQ_ACCEPTED = """(maintenance IS NOT NULL AND maintenance <> '' AND doors IS NOT NULL AND doors <> ''
  AND lug_boot_size IS NOT NULL AND lug_boot_size <> '' AND safety IS NOT NULL AND safety <> ''
  AND car_class IS NOT NULL AND car_class <> '')"""


def _missing(cols: list[str]) -> str:
    whens = " ".join(f"WHEN {c} IS NULL OR {c} = '' THEN '{c}'" for c in cols)
    return f"CASE {whens} ELSE NULL END"


MISSING_TRAINING = _missing(["buying", "maintenance", "doors", "lug_boot_size", "safety", "car_class"])
MISSING_REQUEST = _missing(["maintenance", "doors", "lug_boot_size", "safety", "car_class"])


def _unpivot(source: str, cols: list[str], name: str = "column_name") -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS {name}, {c} AS value FROM {source}" for c in cols)


FEATURES = ["maintenance", "doors", "lug_boot_size", "safety", "car_class"]
SEVEN = ["buying", "maintenance", "doors", "person", "lug_boot_size", "safety", "car_class"]
VALID_ROWS = f"(SELECT * FROM car_evaluations WHERE {VALID})"

SELECTED_FEATURES_SQL = "SELECT eval_id, buying, maintenance, doors, lug_boot_size, safety, car_class FROM car_evaluations"

CAR_ROW_VALIDATION_SQL = f"""SELECT eval_id, source_file, ({MISSING_TRAINING}) IS NULL AS accepted,
  {MISSING_TRAINING} AS missing_column FROM car_evaluations"""

# White space as Unicode defines it, which SQL's trim takes as a set of characters.
WHITE_SPACE = "chr(" + ") || chr(".join(str(c) for c in (
    9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233,
    8239, 8287, 12288)) + ")"
CLEAN_COLUMNS = ", ".join(f"nullif(lower(trim({c}, {WHITE_SPACE})), '') AS {c}" for c in ["buying", *FEATURES])

CLEAN_CAR_ROWS_SQL = f"""SELECT *, CASE WHEN buying IS NULL OR buying NOT IN ('low', 'med', 'high', 'vhigh') THEN 'buying'
  {" ".join(f"WHEN {c} IS NULL THEN '{c}'" for c in FEATURES)} END AS rejected_column
FROM (SELECT eval_id, source_file, {CLEAN_COLUMNS} FROM car_evaluations)"""

REQUEST_VALIDATION_SQL = f"""SELECT request_id, received_at, ({MISSING_REQUEST}) IS NULL AS accepted,
  {MISSING_REQUEST} AS missing_column FROM price_requests"""

REJECTS_PER_FILE_SQL = f"""SELECT source_file, count(*) AS rows,
  sum(CASE WHEN ({MISSING_TRAINING}) IS NULL THEN 0 ELSE 1 END) AS rejected_rows,
  sum(CASE WHEN ({MISSING_TRAINING}) IS NULL THEN 0 ELSE 1 END) / count(*) AS rejected_share
FROM car_evaluations GROUP BY source_file"""

KEYED_SPLIT_SQL = f"""SELECT DISTINCT eval_id, CASE WHEN {H} % 100 < 70 THEN 'train' ELSE 'test' END AS split
FROM car_evaluations"""

CV_FOLDS_SQL = f"""SELECT DISTINCT eval_id, CAST(({H} // 100) % 3 AS INTEGER) AS fold
FROM {VALID_ROWS} v WHERE {H} % 100 < 70"""

FOLD_LABEL_MIX_SQL = f"""SELECT fold, label, rows, rows / sum(rows) OVER (PARTITION BY fold) AS share FROM (
  SELECT CAST(({H} // 100) % 3 AS INTEGER) AS fold, buying AS label, count(*) AS rows
  FROM {VALID_ROWS} v WHERE {H} % 100 < 70 GROUP BY ALL)"""

SPLIT_LABEL_MIX_SQL = f"""SELECT split, label, rows, rows / sum(rows) OVER (PARTITION BY split) AS share FROM (
  SELECT CASE WHEN {H} % 100 < 70 THEN 'train' ELSE 'test' END AS split, buying AS label, count(*) AS rows
  FROM {VALID_ROWS} v GROUP BY ALL)"""

MAJORITY_BASELINE_SQL = f"""WITH c AS (
  SELECT CASE WHEN {H} % 100 < 70 THEN 'train' ELSE 'test' END AS split, buying AS label, count(*) AS rows
  FROM {VALID_ROWS} v GROUP BY ALL),
m AS (SELECT label FROM c WHERE split = 'train' ORDER BY rows DESC, label LIMIT 1)
SELECT (SELECT label FROM m) AS majority_label, sum(rows) AS test_rows,
  sum(CASE WHEN label = (SELECT label FROM m) THEN rows ELSE 0 END) / sum(rows) AS test_accuracy
FROM c WHERE split = 'test'"""


def _vocab(source: str, cols: list[str]) -> str:
    return f"""SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name
  ORDER BY rows DESC, value) - 1 AS INTEGER) AS code, rows FROM (
  SELECT column_name, value, count(*) AS rows FROM ({_unpivot(source, cols)}) u
  WHERE value IS NOT NULL GROUP BY ALL)"""


FEATURE_VOCAB = _vocab(VALID_ROWS, FEATURES)
LABEL_VOCAB = _vocab(VALID_ROWS, ["buying"])
ALL_VOCAB = _vocab(VALID_ROWS, ["buying", *FEATURES])

FEATURE_VOCABULARIES_SQL = f"SELECT column_name AS feature, value, code, rows FROM ({FEATURE_VOCAB})"
LABEL_VOCABULARY_SQL = f"SELECT value, code, rows FROM ({LABEL_VOCAB})"
TRAIN_SPLIT_VOCABULARIES_SQL = f"""SELECT column_name, value, code, rows FROM ({_vocab(
    f"(SELECT * FROM {VALID_ROWS} v WHERE {H} % 100 < 70)", ["buying", *FEATURES])})"""


def _encoded(source: str, vocab: str, cols: list[str], key_cols: str) -> str:
    joins = " ".join(
        f"LEFT JOIN (SELECT value, CAST(code AS DOUBLE) AS code FROM ({vocab}) WHERE column_name = '{c}') j_{c} "
        f"ON s.{c} = j_{c}.value" for c in cols)
    codes = ", ".join(f"j_{c}.code AS {c}_code" for c in cols)
    return f"SELECT {key_cols}, {codes} FROM {source} s {joins}"


ENCODED_VALID = _encoded(VALID_ROWS, ALL_VOCAB, ["buying", *FEATURES], "s.eval_id")
FEATURE_CODES_SQL = f"""SELECT eval_id, buying_code AS label, maintenance_code, doors_code, lug_boot_size_code,
  safety_code, car_class_code FROM ({ENCODED_VALID})"""
REQUEST_CODES_SQL = _encoded("price_requests", FEATURE_VOCAB, FEATURES, "s.request_id, s.received_at")
FEATURE_VECTORS_SQL = f"""SELECT eval_id, [maintenance_code, doors_code, lug_boot_size_code, safety_code,
  car_class_code] AS features FROM ({ENCODED_VALID})"""
FEATURE_STD_DEVS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS position, stddev_samp({c}_code) AS std_dev FROM ({ENCODED_VALID})"
    for i, c in enumerate(FEATURES))
SCALED_FEATURES_SQL = f"""WITH e AS ({ENCODED_VALID}), s AS (SELECT {", ".join(
    f"stddev_samp({c}_code) AS s_{c}" for c in FEATURES)} FROM e)
SELECT eval_id, [{", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE {c}_code / s_{c} END" for c in FEATURES)}]
  AS features FROM e, s"""

# Status of every request row against the feature vocabularies of valid rows.
REQUEST_STATUS = f"""SELECT s.request_id, s.received_at,
  CASE WHEN NOT ({" AND ".join(f"s.{c} IS NOT NULL AND s.{c} <> ''" for c in FEATURES)}) THEN 'rejected_missing'
       WHEN {" OR ".join(f"j_{c}.code IS NULL" for c in FEATURES)} THEN 'rejected_unseen'
       ELSE 'scored' END AS status
FROM price_requests s {" ".join(
    f"LEFT JOIN (SELECT value, code FROM ({FEATURE_VOCAB}) WHERE column_name = '{c}') j_{c} ON s.{c} = j_{c}.value"
    for c in FEATURES)}"""

DAILY_REQUEST_VALIDATION_SQL = f"""SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS requests,
  sum(CASE WHEN status = 'rejected_missing' THEN 1 ELSE 0 END) AS missing,
  sum(CASE WHEN status = 'rejected_unseen' THEN 1 ELSE 0 END) AS unseen
FROM ({REQUEST_STATUS}) GROUP BY ALL"""

UNSEEN_REQUEST_VALUES_SQL = f"""SELECT feature, value, count(*) AS requests FROM (
  {_unpivot("price_requests", FEATURES, "feature")}) u
WHERE value IS NOT NULL AND value <> ''
  AND NOT EXISTS (SELECT 1 FROM ({FEATURE_VOCAB}) v WHERE v.column_name = u.feature AND v.value = u.value)
GROUP BY ALL"""

REQUEST_VALUE_DRIFT_SQL = f"""WITH t AS (SELECT feature, value, count(*) AS n FROM (
    {_unpivot(VALID_ROWS, FEATURES, "feature")}) GROUP BY ALL),
  r AS (SELECT feature, value, count(*) AS n FROM (
    {_unpivot(f"(SELECT * FROM price_requests WHERE {REQ_ACCEPTED})", FEATURES, "feature")}) GROUP BY ALL),
  ts AS (SELECT feature, value, n / sum(n) OVER (PARTITION BY feature) AS share FROM t),
  rs AS (SELECT feature, value, n / sum(n) OVER (PARTITION BY feature) AS share FROM r)
SELECT coalesce(ts.feature, rs.feature) AS feature, coalesce(ts.value, rs.value) AS value,
  coalesce(ts.share, 0.0) AS training_share, coalesce(rs.share, 0.0) AS request_share
FROM ts FULL OUTER JOIN rs ON ts.feature = rs.feature AND ts.value = rs.value"""

# Earliest receipt per request; ties broken by the other columns, each by value with nulls after values.
FIRST_RECEIPT_PER_REQUEST_SQL = """SELECT request_id, r.requested_at, r.received_at, r.maintenance, r.doors,
  r.lug_boot_size, r.safety, r.car_class, copies FROM (
  SELECT request_id, count(*) AS copies, arg_min({'requested_at': requested_at, 'received_at': received_at,
      'maintenance': maintenance, 'doors': doors, 'lug_boot_size': lug_boot_size, 'safety': safety,
      'car_class': car_class},
    (received_at, requested_at IS NULL, requested_at,
     coalesce(maintenance, ''), maintenance IS NULL, coalesce(doors, ''), doors IS NULL,
     coalesce(lug_boot_size, ''), lug_boot_size IS NULL, coalesce(safety, ''), safety IS NULL,
     coalesce(car_class, ''), car_class IS NULL)) AS r
  FROM price_requests GROUP BY request_id)"""

PRICE_BANDS_SQL = "SELECT category, price_range FROM price_bands"

PRICE_RANGE_PER_CATEGORY_SQL = """SELECT c.category, b.price_range, c.rows FROM (
  SELECT buying AS category, count(*) AS rows FROM car_evaluations WHERE buying IS NOT NULL GROUP BY ALL) c
LEFT JOIN price_bands b ON b.category = c.category"""

LOOKUP_COVERAGE_SQL = f"""SELECT coalesce(l.category, b.category) AS category, coalesce(l.rows, 0) AS training_rows,
  b.category IS NOT NULL AS has_band
FROM (SELECT buying AS category, count(*) AS rows FROM {VALID_ROWS} v GROUP BY ALL) l
FULL OUTER JOIN price_bands b ON l.category = b.category"""

VALUE_PROFILE_SQL = f"""SELECT column_name, value, count(*) AS rows,
  count(*) / (SELECT count(*) FROM car_evaluations) AS share
FROM ({_unpivot("car_evaluations", SEVEN)}) GROUP BY ALL"""

DUPLICATE_EVALUATIONS_SQL = f"""SELECT eval_id, count(*) AS copies, count(DISTINCT source_file) AS files,
  count(DISTINCT ({", ".join(SEVEN)})) = 1 AS same_values
FROM car_evaluations GROUP BY eval_id HAVING count(*) >= 2"""

CONFLICTING_LABELS_SQL = f"""WITH g AS (SELECT maintenance, doors, lug_boot_size, safety, car_class, buying,
  count(*) AS n FROM {VALID_ROWS} v GROUP BY ALL)
SELECT maintenance, doors, lug_boot_size, safety, car_class, sum(n) AS rows, count(*) AS labels,
  arg_min(buying, (-n, buying)) AS top_label, max(n) AS top_rows
FROM g GROUP BY maintenance, doors, lug_boot_size, safety, car_class HAVING count(*) >= 2"""

FIRST_RECEIPTS_SQL = """SELECT request_id, requested_at, received_at, maintenance, doors, lug_boot_size, safety,
  car_class FROM (""" + FIRST_RECEIPT_PER_REQUEST_SQL + ")"

NOISY_ROWS_PER_FILE_SQL = f"""WITH noisy AS (SELECT maintenance, doors, lug_boot_size, safety, car_class
  FROM {VALID_ROWS} v GROUP BY ALL HAVING count(DISTINCT buying) >= 2)
SELECT source_file, count(*) AS valid_rows,
  sum(CASE WHEN n.maintenance IS NOT NULL THEN 1 ELSE 0 END) AS noisy_rows,
  sum(CASE WHEN n.maintenance IS NOT NULL THEN 1 ELSE 0 END) / count(*) AS noisy_share
FROM {VALID_ROWS} v LEFT JOIN noisy n USING (maintenance, doors, lug_boot_size, safety, car_class)
GROUP BY source_file"""

RETRIED_REQUESTS_PER_DAY_SQL = """SELECT CAST(timezone('UTC', first) AS DATE) AS day, count(*) AS retried_requests,
  sum(copies) AS copies, avg((epoch_us(last) - epoch_us(first)) / 1e6) AS mean_delay_seconds,
  max((epoch_us(last) - epoch_us(first)) / 1e6) AS max_delay_seconds
FROM (SELECT request_id, count(*) AS copies, min(received_at) AS first, max(received_at) AS last
      FROM price_requests GROUP BY request_id HAVING count(*) >= 2) GROUP BY 1"""

TOP_CONFIGURATIONS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY rows DESC, maintenance, doors,
  lug_boot_size, safety, car_class) AS INTEGER) AS rank, * FROM (
  SELECT maintenance, doors, lug_boot_size, safety, car_class, count(*) AS rows FROM {VALID_ROWS} v GROUP BY ALL)
ORDER BY rank LIMIT 20"""


def all_sql() -> dict[str, str]:
    """Reference SQL keyed by the name of the query it checks."""
    return {
        "select_features": SELECTED_FEATURES_SQL,
        "validate_car_rows": CAR_ROW_VALIDATION_SQL,
        "clean_car_rows": CLEAN_CAR_ROWS_SQL,
        "validate_requests": REQUEST_VALIDATION_SQL,
        "rejects_by_file": REJECTS_PER_FILE_SQL,
        "keyed_split": KEYED_SPLIT_SQL,
        "cv_folds": CV_FOLDS_SQL,
        "fold_balance": FOLD_LABEL_MIX_SQL,
        "label_balance": SPLIT_LABEL_MIX_SQL,
        "majority_class_baseline": MAJORITY_BASELINE_SQL,
        "feature_vocabularies": FEATURE_VOCABULARIES_SQL,
        "label_vocabulary": LABEL_VOCABULARY_SQL,
        "train_split_vocabularies": TRAIN_SPLIT_VOCABULARIES_SQL,
        "encode_features": FEATURE_CODES_SQL,
        "encode_requests": REQUEST_CODES_SQL,
        "assemble_feature_vectors": FEATURE_VECTORS_SQL,
        "feature_std_devs": FEATURE_STD_DEVS_SQL,
        "scale_features": SCALED_FEATURES_SQL,
        "daily_request_validation": DAILY_REQUEST_VALIDATION_SQL,
        "unseen_request_values": UNSEEN_REQUEST_VALUES_SQL,
        "request_value_drift": REQUEST_VALUE_DRIFT_SQL,
        "dedupe_requests": FIRST_RECEIPT_PER_REQUEST_SQL,
        "request_retry_profile": RETRIED_REQUESTS_PER_DAY_SQL,
        "price_band_table": PRICE_BANDS_SQL,
        "price_range_join": PRICE_RANGE_PER_CATEGORY_SQL,
        "lookup_coverage": LOOKUP_COVERAGE_SQL,
        "feature_value_profile": VALUE_PROFILE_SQL,
        "duplicate_evaluations": DUPLICATE_EVALUATIONS_SQL,
        "conflicting_labels": CONFLICTING_LABELS_SQL,
        "label_noise_by_file": NOISY_ROWS_PER_FILE_SQL,
        "top_configurations": TOP_CONFIGURATIONS_SQL,
    }
