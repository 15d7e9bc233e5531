"""Category-to-price-range lookup as a left equi-join that keeps every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table that holds more bytes than this is joined without a broadcast.
MAX_BROADCAST_BYTES = 64 * 2**20


def data_bytes(df: DataFrame) -> int:
    """Bytes of all values: the length of texts and binaries, 16 for any other value, and 16 for each row."""
    sizes = [F.coalesce(F.octet_length(f"`{c}`"), F.lit(0)) if kind in ("string", "binary") else F.lit(16)
             for c, kind in df.dtypes]
    row = F.lit(16).cast("bigint")
    for size in sizes:
        row = row + size
    return df.agg(F.sum(row)).first()[0] or 0


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring that it has at most ``limit`` bytes."""
    return F.broadcast(df) if data_bytes(df) <= limit else df


def attach_price_range(df: DataFrame, bands: DataFrame, category: str = "predicted_category",
                       out: str = "price_range") -> DataFrame:
    """Append ``out``: the range whose category equals ``df[category]`` exactly, else null.

    ``bands`` must have unique categories (see ``checked_lookup``), so the row
    count is unchanged.
    """
    lookup = bands.select(F.col("category").alias("_band_category"), F.col("price_range").alias(out))
    lookup = broadcast_if_small(lookup)
    return (df.join(lookup, df[category] == lookup["_band_category"], "left")
              .drop("_band_category"))
