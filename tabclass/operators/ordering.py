"""Gapless numbers for the ordered rows of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabclass.session import stored


def numbered(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each ``by`` group from 0 without gaps, in ``order``.

    Rows are dealt by range over group and order, so a large group spreads over
    many tasks.  Only the row count of each (task, group) pair is added up
    centrally: at most as many rows as there are tasks and groups together,
    which bounds the broadcast.  ``by`` columns must not be null.
    """
    ordered = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    dealt = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), f"numbered-{name}")
    part = F.shiftright("_row", 33).alias("_part")
    runs = dealt.groupBy(part, *by).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("_part", *by, "_first",
                         F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return (dealt.withColumn("_part", F.shiftright("_row", 33))
            .join(F.broadcast(starts), ["_part", *by])
            .withColumn(name, F.col("_row") - F.col("_first") + F.col("_before"))
            .select(*df.columns, name))
