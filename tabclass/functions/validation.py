"""Required-field checks.

A value is present when it is non-null and not the empty string; whitespace-only,
oddly cased or unknown values pass.  The check never looks at a value's domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def present(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def all_present(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & present(c)
    return cond


def first_missing(columns: Sequence[str]) -> Column:
    """Name of the first column, in the given order, that is null or ''; null if none."""
    expr = F.lit(None).cast("string")
    for c in reversed(list(columns)):
        expr = F.when(~present(c), F.lit(c)).otherwise(expr)
    return expr


def with_validation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append ``missing_column`` and ``accepted`` to every row."""
    return (df.withColumn("missing_column", first_missing(columns))
              .withColumn("accepted", F.col("missing_column").isNull()))


def split_valid(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows); together they are the input."""
    ok = all_present(columns)
    return df.where(ok), df.where(~ok)
