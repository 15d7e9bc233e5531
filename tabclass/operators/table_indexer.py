"""Model stages whose vocabulary is a table and not part of the model.

A fitted string indexer holds its whole vocabulary on the driver and in every task.  These
stages keep it as a Parquet table in the model's folder and join the codes at scoring time,
so a column can have any number of values.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators.lookup import broadcast_if_small
from tabclass.operators.vocabulary import encode_with_vocabulary

VOCABULARY = "column_name STRING, value STRING, rows BIGINT, code INT"


class TableStage(Transformer, HasInputCol, HasOutputCol, MLReadable, MLWritable):
    """A stage with the vocabulary of ``column``, a table at ``path`` with ``size`` values."""

    column = Param(Params._dummy(), "column", "column the vocabulary belongs to", TypeConverters.toString)
    size = Param(Params._dummy(), "size", "number of values in the vocabulary", TypeConverters.toInt)

    def __init__(self, inputCol: str = "", outputCol: str = "", column: str = "", size: int = 0, path: str = ""):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, column=column, size=size)
        self.path = path

    def getSize(self) -> int:
        return self.getOrDefault(self.size)

    def values(self, spark: SparkSession) -> DataFrame:
        table = spark.read.schema(VOCABULARY).parquet(self.path)
        return table.where(F.col("column_name") == self.getOrDefault(self.column))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.values(self.sparkSession).write.parquet(f"{path}/values")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> TableStage:
        stage = super().load(path)
        stage.path = f"{path}/values"
        return stage


class TableIndexer(TableStage):
    """Replaces values by their codes; an unseen or null value gets the vocabulary's size."""

    def _transform(self, df: DataFrame) -> DataFrame:
        column, out = self.getInputCol(), self.getOutputCol()
        found = encode_with_vocabulary(df, self.values(df.sparkSession), [column], "__code")
        return found.withColumn(out, F.coalesce(f"{column}__code", F.lit(float(self.getSize())))).drop(f"{column}__code")

    def first_value(self) -> str:
        """The most frequent value."""
        return self.values(SparkSession.active()).where("code = 0").first()["value"]


class TableDecoder(TableStage):
    """Replaces codes by their values; null for a code outside the vocabulary."""

    def _transform(self, df: DataFrame) -> DataFrame:
        names = broadcast_if_small(self.values(df.sparkSession).select(F.col("code").alias("_code"), F.col("value").alias(self.getOutputCol())))
        return df.join(names, df[self.getInputCol()].cast("int") == F.col("_code"), "left").drop("_code")

    def getLabels(self) -> list[str]:
        """All values by code: for reports on every class, of which the regression holds coefficients as well."""
        return [r["value"] for r in self.values(SparkSession.active()).orderBy("code").select("value").collect()]
