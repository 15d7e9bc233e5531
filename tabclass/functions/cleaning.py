"""Cleaning of categorical values: case and surrounding white space no longer tell values apart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All characters with Unicode's White_Space property.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                0x202F, 0x205F, 0x3000]))


def clean(value: str | Column) -> Column:
    """The value in lower case without white space around it; null if nothing is left.

    Inner spaces, accents and spellings stay.  Cleaning twice equals cleaning once.
    """
    text = F.col(value) if isinstance(value, str) else value
    # Trimming a set of characters is slow, and most values begin and end with a visible ASCII character.
    bare = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.nullif(F.lower(F.when(bare, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))), F.lit(""))


def with_clean_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with these columns cleaned in place."""
    # Exploding one struct a row makes Spark clean each value once; otherwise every filter and later use cleans it again.
    cleaned = df.select("*", F.inline(F.array(F.struct(*[clean(c).alias(f"_clean_{c}") for c in columns]))))
    return cleaned.select(*[F.col(f"_clean_{c}").alias(c) if c in columns else F.col(c) for c in df.columns])


def first_failing(columns: Sequence[str], allowed: Mapping[str, Sequence[str]]) -> Column:
    """The first of these cleaned columns that is null or not among its ``allowed`` values; null if none fails."""
    return F.coalesce(*[F.when(F.col(c).isNull() | ~F.col(c).isin(*allowed[c]) if c in allowed else F.col(c).isNull(),
                               F.lit(c)) for c in columns])
