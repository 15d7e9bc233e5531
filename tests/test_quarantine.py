"""Rejected rows can be found again, and an ambiguous lookup is refused."""

import collections
import os

import pytest

from tabclass import config
from tabclass.plans import queries
from tabclass.sources import tables


@pytest.mark.parametrize("job, table, key, required", [
    (queries.validate_car_rows, "car_evaluations", "eval_id", config.REQUIRED_TRAINING),
    (queries.validate_requests, "price_requests", "request_id", config.FEATURES)])
def test_every_run_keeps_its_rejected_rows(spark, data_root, job, table, key, required):
    tables_dir = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        job(spark, tables_dir)
    kept = spark.read.parquet(queries.quarantine_folder(spark, tables_dir, table))
    runs = collections.defaultdict(list)
    for r in kept.collect():
        runs[r.run].append((r[key], r.missing_column))
    rows = tables.read_table(spark, tables_dir, table).collect()
    missing = [(r[key], next((c for c in required if not r[c]), None)) for r in rows]
    want = sorted(m for m in missing if m[1])
    assert want and len(runs) >= 2 and all(sorted(found) == want for found in runs.values())


def test_a_repeated_category_is_refused(spark):
    with pytest.raises(ValueError, match="'low'"):
        tables.lookup_from_pairs(spark, [("low", "up to 10K"), ("med", "10K to 20K"), ("low", "up to 12K")])
