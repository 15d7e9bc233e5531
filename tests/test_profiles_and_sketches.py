"""Profiles, keyed dedupe and approximate summaries on small made-up tables."""

import random
from collections import Counter

from tabclass.operators import profiling as P
from tabclass.operators import sketches


def test_duplicate_keys_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, "a", None, "f1"), (1, "a", None, "f2"), (2, "a", "x", "f1"),
                                (2, "a", None, "f1"), (3, "b", "y", "f1")],
                               "k BIGINT, v STRING, w STRING, src STRING")
    got = {r.k: (r.copies, r.files, r.same_values) for r in P.duplicate_keys(df, "k", ["v", "w"], "src").collect()}
    assert got == {1: (2, 2, True), 2: (2, 1, False)}


def test_conflicting_labels_tie_break(spark):
    df = spark.createDataFrame([("m", "b"), ("m", "a"), ("m", "b"), ("m", "a"), ("n", "a")], "f STRING, buying STRING")
    got = P.conflicting_labels(df, ["f"]).collect()
    assert [(r.f, r.rows, r.labels, r.top_label, r.top_rows) for r in got] == [("m", 4, 2, "a", 2)]


def test_first_by_key_keeps_earliest(spark):
    df = spark.createDataFrame([(1, 5, "late"), (1, 2, "early"), (2, 1, "only")], "k INT, t INT, v STRING")
    got = sorted(map(tuple, P.first_by_key(df, "k", "t", ["k", "t", "v"], count_as="n").collect()))
    assert got == [(1, 2, "early", 2), (2, 1, "only", 1)]


def test_frequent_values_error_bound(spark):
    rnd = random.Random(11)
    values = ["hot"] * 3000 + [f"v{rnd.randint(0, 40)}" for _ in range(6000)] + \
             [f"rare{i}" for i in range(3000)] + [None] * 500
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "c STRING").repartition(6)
    n = len(values)
    exact = Counter(values)
    est = {r.value: r.estimated_rows for r in sketches.frequent_values(df, ["c"], min_share=0.001).collect()}
    for v, cnt in exact.items():
        if cnt >= n / 100:
            assert v in est
    for v, e in est.items():
        assert abs(e - exact[v]) <= n / 2000


def test_approx_distinct_within_five_percent(spark):
    df = spark.createDataFrame([("f", i % 7000, None) for i in range(20000)] + [("g", 1, "x")] * 3,
                               "src STRING, k INT, v STRING")
    got = {r.src: r.estimated_distinct for r in sketches.approx_distinct_by(df, "src", ["k", "v"]).collect()}
    assert abs(got["f"] - 7000) <= 350 and got["g"] == 1
