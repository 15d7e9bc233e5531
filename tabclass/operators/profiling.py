"""Data-quality profiles of training rows and requests.

All of these aggregate with ``groupBy`` (map-side partial aggregation, so a hot
key or a bulk source file costs no more than any other) and only then rank or
join the small aggregated tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_values(df: DataFrame, columns: Sequence[str], name: str = "column_name",
                   keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: (*keep, name, value), nulls kept."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_u")).select(*keep, f"_u.{name}", "_u.value")


def share_within(rows: str, *partition: str) -> Column:
    """rows divided by the sum of rows within the partition (over aggregated rows only)."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))
    return F.col(rows) / F.sum(rows).over(w)


def value_profile(df: DataFrame, columns: Sequence[str], name: str = "column_name") -> DataFrame:
    """(name, value, rows, share) with null as its own value; every column has all of the table's rows."""
    return (unpivot_values(df, columns, name).groupBy(name, "value").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("share", F.col("rows") / F.lit(max(1, df.count()))))


def label_mix(df: DataFrame, group: str, label: str = "buying", out_group: str | None = None) -> DataFrame:
    """(group, label, rows, share): the label mix within each group."""
    counts = df.groupBy(F.col(group).alias(out_group or group), F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", share_within("rows", out_group or group))


def duplicate_keys(df: DataFrame, key: str, values: Sequence[str], source: str) -> DataFrame:
    """Keys on two or more rows: copies, distinct sources, and whether all copies agree.

    Copies agree when every value column is either null on all of them or
    non-null on all of them with one distinct value (two nulls count as equal).
    The values travel as two 64-bit hashes with different salts, not as texts.
    """
    parts = [part for v in values for part in (F.col(v), F.col(v).isNull())]
    rows = df.select(key, source, *[F.xxhash64(F.lit(salt), *parts).alias(f"_h{salt}") for salt in (1, 2)])
    aggs = [F.count(F.lit(1)).alias("copies"), F.countDistinct(source).alias("files"),
            *[f(h).alias(f"{n}{h}") for h in ("_h1", "_h2") for n, f in (("_min", F.min), ("_max", F.max))]]
    same = (F.col("_min_h1") == F.col("_max_h1")) & (F.col("_min_h2") == F.col("_max_h2"))
    return (rows.groupBy(key).agg(*aggs).where(F.col("copies") >= 2)
              .select(key, F.col("copies").cast("bigint"), F.col("files").cast("bigint"),
                      same.alias("same_values")))


def conflicting_labels(valid: DataFrame, features: Sequence[str], label: str = "buying") -> DataFrame:
    """Feature combinations with two or more labels, their top label and its count."""
    per_label = valid.groupBy(*features, label).agg(F.count(F.lit(1)).alias("n"))
    top = F.min_by(F.col(label), F.struct(-F.col("n"), F.col(label)))
    return (per_label.groupBy(*features)
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("labels"),
                 top.alias("top_label"), F.max("n").alias("top_rows"))
            .where(F.col("labels") >= 2)
            .select(*features, F.col("rows").cast("bigint"), F.col("labels").cast("bigint"),
                    "top_label", F.col("top_rows").cast("bigint")))


def top_combinations(valid: DataFrame, features: Sequence[str], k: int = 20) -> DataFrame:
    """The k most common feature combinations, ties by the values in column order."""
    counts = valid.groupBy(*features).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), *[F.col(f).asc() for f in features]]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).alias("rank"),
                      *features, F.col("rows").cast("bigint"))


def tie_break_key(df: DataFrame, order: str, columns: Sequence[str]) -> Column:
    """``order`` first, then every other column by value, nulls after values, so ties resolve
    the same way whatever the partitioning.  No field of the key is ever null."""
    types = dict(df.dtypes)
    parts = [F.col(order)]
    for c in columns:
        if c == order:
            continue
        if types[c] == "string":
            parts += [F.coalesce(F.col(c), F.lit("")), F.col(c).isNull()]
        else:
            parts += [F.col(c).isNull(), F.coalesce(F.col(c), F.lit(0).cast(types[c]))]
    return F.struct(*parts)


def first_by_key(df: DataFrame, key: str, order: str, columns: Sequence[str],
                 count_as: str | None = None, latest: bool = False) -> DataFrame:
    """One row per key: the copy with the smallest (or largest) ``order``; optional copy count.

    Copies tied on ``order`` are resolved by the other columns, so the pick is
    deterministic.  ``min_by``/``max_by`` aggregate partially on the map side,
    so a key with many copies never gathers its rows in one task.
    """
    pick = F.max_by if latest else F.min_by
    rank = tie_break_key(df, order, [c for c in columns if c != key])
    row = pick(F.struct(*[F.col(c) for c in columns]), rank).alias("_row")
    aggs = [row] + ([F.count(F.lit(1)).cast("bigint").alias(count_as)] if count_as else [])
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"_row.{c}").alias(c) for c in columns if c != key],
                      *([count_as] if count_as else []))
