"""Category vocabularies.

A vocabulary orders a column's distinct values by row count descending, ties by
Unicode code point ascending (Spark compares strings by their UTF-8 bytes, which
is code point order), and codes them 0, 1, 2, ...  Nulls are not counted.
Values are exact text: case, spaces and Unicode distinguish them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.operators.lookup import MAX_BROADCAST_BYTES, data_bytes
from tabclass.operators.ordering import numbered

# A value on at least this share of a column's rows is frequent: a column has at most 10,000 such values.
FREQUENT_SHARE = 0.0001
# Values of this many bytes or more are joined by their SHA-256 digest, which has just as many characters.
LONG_VALUE = 64
# Upper bound on a vocabulary held inside a fitted model (entries per column).
MAX_MODEL_VOCABULARY = 5_000_000


def value_counts(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """(column_name, value, rows) for every non-null value of the given columns.

    ``weight`` names a count column of pre-aggregated input; rows are summed.
    Map-side partial aggregation keeps hot values cheap.
    """
    w = F.col(weight) if weight else F.lit(1)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 w.cast("bigint").alias("w"))
        for c in columns])).alias("_v")).select("_v.*")
    return (long.where(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.sum("w").alias("rows")))


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Code each (column_name, value, rows) by rows descending, then value ascending."""
    ranked = numbered(counts.withColumn("_fewer", -F.col("rows")), ["column_name"], ["_fewer", "value"], "code")
    return ranked.select("column_name", "value", "rows", F.col("code").cast("int").alias("code"))


def fit_vocabularies(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """(column_name, value, rows, code): the vocabulary of each column, as a stored table."""
    return rank_vocabulary(value_counts(df, columns, weight))


def code_deviations(vocab: DataFrame) -> DataFrame:
    """(column_name, std_dev): sample standard deviation of the codes over the rows that were counted.

    The vocabulary says how many rows have each code, so the rows are not read again.
    """
    means = vocab.groupBy("column_name").agg(
        F.sum("rows").alias("_n"), (F.sum(F.col("rows") * F.col("code").cast("double")) / F.sum("rows")).alias("_mean"))
    squares = F.sum(F.col("rows") * (F.col("code") - F.col("_mean")) ** 2)
    return (vocab.join(F.broadcast(means), "column_name").groupBy("column_name", "_n").agg(squares.alias("_squares"))
            .select("column_name", F.sqrt(F.try_divide("_squares", F.col("_n") - 1)).alias("std_dev")))


def collect_vocabularies(vocab: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Values of each column ordered by code, for building a fitted model.

    Checks each vocabulary's size before bringing it to the driver.
    """
    sizes = {r["column_name"]: r["n"] for r in vocab.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    too_big = {c: n for c, n in sizes.items() if n > MAX_MODEL_VOCABULARY}
    if too_big:
        raise ValueError(f"vocabularies too large to hold in a model: {too_big}")
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in vocab.select("column_name", "value", "code").collect():
        out.setdefault(r["column_name"], []).append((r["code"], r["value"]))
    return {c: [v for _, v in sorted(out.get(c, []))] for c in columns}


def join_key(value: Column) -> Column:
    """Stands for a text in joins: short texts as they are, long ones by their digest."""
    return F.when(F.octet_length(value) < LONG_VALUE, value).otherwise(F.sha2(value, 256))


def encode_with_vocabulary(df: DataFrame, vocab: DataFrame, columns: Sequence[str], suffix: str = "_code",
                           max_broadcast: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Append ``<column><suffix>``: the code of each value by exact text, null if unseen.

    Values are joined by ``join_key``, so a few very long texts don't make a vocabulary large.
    Vocabularies of up to ``max_broadcast`` bytes are broadcast.  Of larger ones only the
    frequent values are, and rows with other values are joined with the rest, so a
    frequent value never gathers its rows in one task.
    """
    vocab = vocab.select("column_name", join_key(F.col("value")).alias("_value"), "code", "rows")
    whole = data_bytes(vocab) <= max_broadcast
    out = df
    for c in columns:
        own = vocab.where(F.col("column_name") == c).select(
            "_value", F.col("code").cast("double").alias(f"{c}{suffix}"), "rows")
        if whole:
            out = _join_values(out, own, c)
            continue
        rows = own.agg(F.sum("rows")).first()[0] or 0
        frequent = F.col("rows") >= FREQUENT_SHARE * rows
        out = _join_rare(_join_values(out, own.where(frequent), c), own.where(~frequent), c, f"{c}{suffix}")
    return out


def _join_values(df: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    return df.join(F.broadcast(codes.drop("rows")), join_key(df[column]) == F.col("_value"), "left").drop("_value")


def _join_rare(df: DataFrame, codes: DataFrame, column: str, code: str) -> DataFrame:
    """Fill ``code`` where it is null; rows that have one are spread by a hash of the row."""
    open_ = F.when(F.col(code).isNull(), join_key(F.col(column)))
    rows = df.withColumn("_open", open_).withColumn(
        "_spread", F.when(F.col("_open").isNull(), F.xxhash64(*df.columns)).otherwise(F.xxhash64("_open")))
    rare = codes.select("_value", F.xxhash64("_value").alias("_hash"), F.col(code).alias("_rare"))
    return (rows.join(rare, (F.col("_spread") == F.col("_hash")) & (F.col("_open") == F.col("_value")), "left")
            .withColumn(code, F.coalesce(code, "_rare")).select(*df.columns))


def decode_codes(df: DataFrame, code: str, labels: Sequence[str], out: str) -> DataFrame:
    """Map label codes back to label text; a code outside the vocabulary fails the job."""
    from pyspark.ml.feature import IndexToString

    return IndexToString(inputCol=code, outputCol=out, labels=list(labels)).transform(df)
