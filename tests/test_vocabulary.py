"""Vocabulary order: count descending, ties by code point; nulls ignored."""

import hashlib
import statistics

from tabclass.operators.vocabulary import (code_deviations, collect_vocabularies, encode_with_vocabulary,
                                           fit_vocabularies)


def test_frequency_then_code_point_order(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), ("c",), (None,)], "v STRING")
    vocab = collect_vocabularies(fit_vocabularies(df, ["v"]), ["v"])
    assert vocab["v"] == ["z", "a", "b", "c"]


def test_exact_text_and_code_points(spark):
    # Upper case sorts before lower case, a full-width digit after ASCII, an accent after plain letters.
    df = spark.createDataFrame([("b",), ("B",), ("２",), ("2",), ("é",), ("e",)], "v STRING")
    vocab = collect_vocabularies(fit_vocabularies(df, ["v"]), ["v"])
    assert vocab["v"] == ["2", "B", "b", "e", "é", "２"]


def test_weighted_counts(spark):
    df = spark.createDataFrame([("a", 1), ("b", 5), ("a", 3)], "v STRING, w BIGINT")
    out = {r.value: (r.code, r.rows) for r in fit_vocabularies(df, ["v"], weight="w").collect()}
    assert out == {"b": (0, 5), "a": (1, 4)}


def test_encode_unseen_gets_null(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",)], "v STRING")
    vocab = fit_vocabularies(train, ["v"])
    rows = spark.createDataFrame([("a",), ("n",), (None,), ("b",)], "v STRING")
    out = encode_with_vocabulary(rows, vocab, ["v"]).collect()
    assert sorted((r.v, r.v_code) for r in out if r.v) == [("a", 0.0), ("b", 1.0), ("n", None)]


def test_frequent_and_rare_values_are_joined_apart(spark):
    # 20,000 values occur once, so they are rare; "hot" and a value too long to broadcast are not.
    long = "x" * 2_000
    rows = spark.range(20_000).selectExpr("string(id) AS v", "id % 3 AS other").union(
        spark.range(9_000).selectExpr(f"CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN '{long}' END", "id"))
    vocab = fit_vocabularies(rows, ["v"])
    asked = rows.union(spark.createDataFrame([("never seen", 1)], "v STRING, other BIGINT"))
    found = encode_with_vocabulary(asked, vocab, ["v"], max_broadcast=0)
    whole = encode_with_vocabulary(asked, vocab, ["v"])
    assert found.columns == whole.columns == ["v", "other", "v_code"]
    assert found.exceptAll(whole).count() == whole.exceptAll(found).count() == 0
    assert found.where("v_code IS NULL").count() == 3_001


def test_long_values_take_no_shuffle(spark, capsys, request):
    # Two texts that differ only at their ends, and the digest of one of them as a text of its own.
    texts = ["long " * 4_000 + end for end in "ab"]
    texts.append(hashlib.sha256(texts[0].encode()).hexdigest())
    vocab = spark.createDataFrame([("v", t, 1, code) for code, t in enumerate(texts)],
                                  "column_name STRING, value STRING, rows BIGINT, code INT")
    rows = spark.createDataFrame([(t,) for t in [*texts, texts[0] + "c"]], "v STRING")
    found = encode_with_vocabulary(rows, vocab, ["v"], max_broadcast=10_000)
    # Spark would also broadcast these few rows by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold"))
    assert {r.v: r.v_code for r in found.collect()} == {texts[0]: 0, texts[1]: 1, texts[2]: 2, texts[0] + "c": None}
    found.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_deviations_come_from_the_counts(spark):
    rows = spark.createDataFrame([(v, "same", None) for v in "aaaabbbcd"], "v STRING, w STRING, n STRING")
    found = {r.column_name: r.std_dev for r in code_deviations(fit_vocabularies(rows, ["v", "w", "n"])).collect()}
    assert found.keys() == {"v", "w"} and found["w"] == 0
    assert abs(found["v"] - statistics.stdev([0] * 4 + [1] * 3 + [2, 3])) < 1e-12
