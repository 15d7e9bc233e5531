"""Multiclass classification metrics as DataFrames.

Everything derives from the confusion counts (label, prediction, rows).  Over N
rows, class c has n true rows, tp true positives and fp false positives:
precision tp/(tp+fp) (0 if c is never predicted), recall tp/n, F-measure
2PR/(P+R) (0 if both are 0), false-positive rate fp/(N-n) (0 if N = n).
A weighted metric sums the per-class value times n/N over the classes present
as labels.  The raw rows are aggregated once (with map-side partial
aggregation); the rest works on the small confusion table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTED_METRICS = [
    "weightedPrecision",
    "weightedRecall",
    "weightedFMeasure",
    "weightedTruePositiveRate",
    "weightedFalsePositiveRate",
]


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     weight: str | None = None) -> DataFrame:
    """(label, prediction, rows): rows per true and predicted class."""
    w = F.col(weight) if weight else F.lit(1)
    return (df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
              .agg(F.sum(w.cast("bigint")).alias("rows")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def per_class(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per class seen as a label or a prediction, with its counts and metrics; ``by`` keeps several tables apart."""
    by_label = confusion.groupBy(*by, F.col("label").alias("cls")).agg(F.sum("rows").alias("true_rows"))
    by_pred = confusion.groupBy(*by, F.col("prediction").alias("cls")).agg(F.sum("rows").alias("predicted_rows"))
    tp = (confusion.where(F.col("label") == F.col("prediction"))
          .groupBy(*by, F.col("label").alias("cls")).agg(F.sum("rows").alias("true_positives")))
    classes = (by_label.join(by_pred, [*by, "cls"], "full").join(tp, [*by, "cls"], "left")
               .na.fill(0, ["true_rows", "predicted_rows", "true_positives"]))
    total = F.sum("true_rows").over(Window.partitionBy(*by or [F.lit(0)]))
    p = _ratio(F.col("true_positives"), F.col("predicted_rows"))
    r = _ratio(F.col("true_positives"), F.col("true_rows"))
    return (classes
            .withColumn("total_rows", total)
            .withColumn("precision", p)
            .withColumn("recall", r)
            .withColumn("f_measure", F.when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
                        .otherwise(2 * F.col("precision") * F.col("recall")
                                   / (F.col("precision") + F.col("recall"))))
            .withColumn("false_positive_rate",
                        _ratio(F.col("predicted_rows") - F.col("true_positives"),
                               F.col("total_rows") - F.col("true_rows")))
            .withColumnRenamed("cls", "label"))


def per_label_metrics(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F-measure and false-positive rate of each class present as a label."""
    return (per_class(confusion).where(F.col("true_rows") > 0)
            .select("label", F.col("true_rows").cast("bigint"), F.col("predicted_rows").cast("bigint"),
                    F.col("true_positives").cast("bigint"), "precision", "recall", "f_measure",
                    "false_positive_rate"))


def weighted_metrics(confusion: DataFrame) -> DataFrame:
    """One row: weighted precision, recall, F-measure, true-positive rate, false-positive rate, accuracy."""
    pc = per_class(confusion).where(F.col("true_rows") > 0)
    share = F.col("true_rows") / F.col("total_rows")
    return pc.agg(
        F.sum(share * F.col("precision")).alias("weightedPrecision"),
        F.sum(share * F.col("recall")).alias("weightedRecall"),
        F.sum(share * F.col("f_measure")).alias("weightedFMeasure"),
        F.sum(share * F.col("recall")).alias("weightedTruePositiveRate"),
        F.sum(share * F.col("false_positive_rate")).alias("weightedFalsePositiveRate"),
        (F.sum("true_positives") / F.first("total_rows")).alias("accuracy"),
    )


def all_metrics_by_name(confusion: DataFrame, by_label: str | float, by: Sequence[str] = ()) -> DataFrame:
    """(``by``, metric, value) for every metric name Spark's multiclass evaluator accepts, except log-loss.

    The per-label metrics are those of class ``by_label`` (0 when it never occurs).
    """
    pc = per_class(confusion, by)
    is_label = F.col("true_rows") > 0
    share = F.when(is_label, F.col("true_rows") / F.col("total_rows")).otherwise(F.lit(0.0))
    this = F.col("label") == F.lit(by_label)

    def of_label(c: str) -> Column:
        return F.coalesce(F.max(F.when(this, F.col(c))), F.lit(0.0))

    wide = pc.groupBy(*by).agg(
        F.sum(share * F.col("f_measure")).alias("f1"),
        F.sum(share * F.col("f_measure")).alias("weightedFMeasure"),
        (F.sum("true_positives") / F.first("total_rows")).alias("accuracy"),
        F.sum(share * F.col("precision")).alias("weightedPrecision"),
        F.sum(share * F.col("recall")).alias("weightedRecall"),
        F.sum(share * F.col("recall")).alias("weightedTruePositiveRate"),
        F.sum(share * F.col("false_positive_rate")).alias("weightedFalsePositiveRate"),
        (1 - F.sum("true_positives") / F.first("total_rows")).alias("hammingLoss"),
        of_label("recall").alias("truePositiveRateByLabel"),
        of_label("false_positive_rate").alias("falsePositiveRateByLabel"),
        of_label("precision").alias("precisionByLabel"),
        of_label("recall").alias("recallByLabel"),
        of_label("f_measure").alias("fMeasureByLabel"),
    )
    return wide.select(*by, F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
        for n in wide.columns if n not in by])).alias("_m")).select(*by, "_m.*")
