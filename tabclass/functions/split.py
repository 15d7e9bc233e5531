"""Reproducible splits derived from a row key.

The split and fold of a row depend only on its key, so copies of a key share
them and the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass import config


def key_hash(key: str | Column) -> Column:
    """h = ((key % 1000003) * 2654435761 % 4294967296) % 1000003, as BIGINT."""
    k = F.col(key) if isinstance(key, str) else key
    k = k.cast("bigint")
    return (((k % F.lit(config.SPLIT_MODULUS)) * F.lit(config.SPLIT_MULTIPLIER)
             % F.lit(config.SPLIT_WORD)) % F.lit(config.SPLIT_MODULUS))


def is_train(key: str | Column, train_percent: int = config.TRAIN_PERCENT) -> Column:
    return (key_hash(key) % F.lit(100)) < F.lit(train_percent)


def split_name(key: str | Column, train_percent: int = config.TRAIN_PERCENT) -> Column:
    return F.when(is_train(key, train_percent), F.lit("train")).otherwise(F.lit("test"))


def fold_of(key: str | Column, num_folds: int = config.NUM_FOLDS) -> Column:
    """Cross-validation fold (h div 100) % num_folds, as INT."""
    return (F.floor(key_hash(key) / F.lit(100)) % F.lit(num_folds)).cast("int")


def with_keyed_split(df: DataFrame, key: str, train_percent: int = config.TRAIN_PERCENT,
                     num_folds: int = config.NUM_FOLDS) -> DataFrame:
    """Append ``split`` ('train'/'test') and ``fold`` (null outside training) from ``key``."""
    return (df.withColumn("split", split_name(key, train_percent))
              .withColumn("fold", F.when(F.col("split") == "train", fold_of(key, num_folds))))


def random_split(df: DataFrame, weights: tuple[float, float] = (0.7, 0.3), seed: int = 42
                 ) -> tuple[DataFrame, DataFrame]:
    """Seeded random split with ``randomSplit``.

    The same seed on the same data and partitioning gives the same split.
    """
    train, test = df.randomSplit(list(weights), seed)
    return train, test
