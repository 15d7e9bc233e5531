"""Bounded-memory approximate summaries with Spark's own sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values that a column's summary tracks; a count is off by at most 3.5 N / (4 / 3 * TRACKED).
TRACKED = 12_000


def frequent_values(df: DataFrame, columns: Sequence[str], min_share: float = 0.0005) -> DataFrame:
    """(column_name, value, estimated_rows) for the values with at least ``min_share`` of the rows.

    One pass over the rows; nulls are a value of their own.
    """
    most = int(1 / min_share) + 1  # no more values can have that share
    tops = df.agg(F.count("*").alias("n"), *[
        F.expr(f"approx_top_k(cast(`{c}` as string), {most}, {TRACKED})").alias(f"top_{i}")
        for i, c in enumerate(columns)])
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"top_{i}").alias("top"))
                      for i, c in enumerate(columns)])
    return (tops.select("n", F.explode(named).alias("c")).select("n", "c.column_name", F.explode("c.top").alias("t"))
            .where(F.col("t.count") >= F.col("n") * F.lit(min_share))
            .select("column_name", F.col("t.item").alias("value"), F.col("t.count").alias("estimated_rows")))


def approx_distinct_by(df: DataFrame, group: str, columns: Sequence[str], rsd: float = 0.01,
                       out: str = "estimated_distinct") -> DataFrame:
    """Per group, a HyperLogLog++ estimate of distinct combinations of ``columns`` (nulls equal)."""
    combo = F.struct(*[F.col(c) for c in columns])
    return (df.groupBy(group)
              .agg(F.greatest(F.approx_count_distinct(combo, rsd), F.lit(1)).cast("bigint").alias(out)))
