"""Validation and keyed split expressions."""

from pyspark.sql import functions as F

from tabclass.functions import split, validation


def _h(k):
    return ((k % 1000003) * 2654435761 % 4294967296) % 1000003


def test_first_missing_and_whitespace_passes(spark):
    df = spark.createDataFrame([("x", "y"), ("", "y"), (None, ""), (" ", " "), ("x", None)], "a STRING, b STRING")
    out = validation.with_validation(df, ["a", "b"]).collect()
    assert [(r.accepted, r.missing_column) for r in out] == [
        (True, None), (False, "a"), (False, "a"), (True, None), (False, "b")]


def test_keyed_split_matches_formula_and_ignores_partitioning(spark):
    keys = [1, 7, 999, 1000003, 123456789012, 2**62 + 17, 55555]
    df = spark.createDataFrame([(k,) for k in keys], "k BIGINT")
    got = {r.k: (r.split, r.fold) for r in split.with_keyed_split(df.repartition(3), "k").collect()}
    for k in keys:
        h = _h(k)
        exp_split = "train" if h % 100 < 70 else "test"
        exp_fold = (h // 100) % 3 if exp_split == "train" else None
        assert got[k] == (exp_split, exp_fold)


def test_random_split_is_seeded(spark):
    df = spark.range(2000).repartition(4)
    a, b = split.random_split(df, seed=7)
    a2, _ = split.random_split(df, seed=7)
    assert a.count() + b.count() == 2000
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in a2.collect())
    assert a.join(b, "id").count() == 0
    assert abs(a.count() / 2000 - 0.7) < 3 * (0.21 / 2000) ** 0.5


def test_present_treats_empty_and_null_alike(spark):
    df = spark.createDataFrame([("",), (None,), ("a",)], "v STRING")
    assert [r.p for r in df.select(validation.present(F.col("v")).alias("p")).collect()] == [False, False, True]
