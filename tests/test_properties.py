"""Property checks on small generated tables with nulls, ties and repeated keys."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tabclass.operators import profiling as P
from tabclass.operators.vocabulary import collect_vocabularies, fit_vocabularies

VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "é", "２", "", "zz"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(VALUES, min_size=1, max_size=40))
def test_vocabulary_order_matches_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = collect_vocabularies(fit_vocabularies(df, ["v"]), ["v"])["v"]
    counts = Counter(v for v in values if v is not None)
    expected = sorted(counts, key=lambda v: (-counts[v], [ord(ch) for ch in v]))
    assert got == expected


ROWS = st.lists(st.tuples(st.integers(1, 5), st.integers(0, 3), VALUES, VALUES), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(ROWS, st.integers(1, 4), st.integers(0, 1000))
def test_first_by_key_ignores_order_and_partitioning(spark, rows, parts, seed):
    schema = "k INT, t INT, a STRING, b STRING"
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    one = P.first_by_key(spark.createDataFrame(rows, schema), "k", "t", ["k", "t", "a", "b"], count_as="n")
    two = P.first_by_key(spark.createDataFrame(shuffled, schema).repartition(parts), "k", "t",
                         ["k", "t", "a", "b"], count_as="n")
    got = sorted(map(tuple, one.collect()))
    assert got == sorted(map(tuple, two.collect()))
    for k, t, a, b, n in got:
        copies = [r for r in rows if r[0] == k]
        assert n == len(copies) and t == min(r[1] for r in copies)
        assert (k, t, a, b) in copies


LINE = st.text(alphabet=st.sampled_from(list('ab ,"\t5')), min_size=0, max_size=30)


PAIRS = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4), st.integers(1, 5)), min_size=1, max_size=40)


@settings(max_examples=10, deadline=None)
@given(PAIRS)
def test_metrics_agree_with_spark_evaluator(spark, pairs):
    import pytest
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    from tabclass.operators import metrics as M

    df = spark.createDataFrame([(float(a), float(b), float(w)) for a, b, w in pairs],
                               "label DOUBLE, prediction DOUBLE, weight DOUBLE")
    ours = {r.metric: r.value for r in
            M.all_metrics_by_name(M.confusion_counts(df, weight="weight"), 0.0).collect()}
    label_zero_present = any(a == 0 for a, _, _ in pairs)
    for name, value in ours.items():
        if name.endswith("ByLabel") and not label_zero_present:
            continue  # Spark's evaluator raises for a label that never occurs
        ev = MulticlassClassificationEvaluator(metricName=name, metricLabel=0.0, weightCol="weight")
        theirs = ev.evaluate(df)
        if theirs != theirs:  # the evaluator gives NaN where a rate's denominator is 0
            continue
        assert value == pytest.approx(theirs, abs=1e-9), name


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(1, 2**63 - 1), min_size=1, max_size=50))
def test_keyed_split_matches_formula(spark, keys):
    from tabclass.functions import split

    df = spark.createDataFrame([(k,) for k in keys], "k BIGINT")
    got = {r.k: (r.split, r.fold) for r in split.with_keyed_split(df, "k").collect()}
    for k in keys:
        h = ((k % 1000003) * 2654435761 % 4294967296) % 1000003
        train = h % 100 < 70
        assert got[k] == ("train" if train else "test", (h // 100) % 3 if train else None)


DUPS = st.lists(st.tuples(st.integers(1, 4), VALUES, VALUES, st.sampled_from(["f1", "f2", "f3"])),
                min_size=1, max_size=30)


@settings(max_examples=10, deadline=None)
@given(DUPS)
def test_duplicate_keys_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k INT, a STRING, b STRING, src STRING")
    got = {r.k: (r.copies, r.files, r.same_values) for r in P.duplicate_keys(df, "k", ["a", "b"], "src").collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        copies = [r for r in rows if r[0] == k]
        if len(copies) >= 2:
            expected[k] = (len(copies), len({r[3] for r in copies}), len({(r[1], r[2]) for r in copies}) == 1)
    assert got == expected
