"""Training and scoring of the buying-category classifier.

Design for large inputs:

* The raw rows are read once.  They are collapsed to the weighted distinct
  combinations of (split, fold, label, features) with a map-side partially
  aggregated ``groupBy``; the result is bounded by the number of distinct
  feature combinations, not by the row count, and is checkpointed.
* Vocabularies, the scaler and every regression fit run on that table.  A
  weighted row stands for its copies exactly: the mean log-loss is a weighted
  mean, and the features are standardised over the fitted rows with the
  per-row sample deviation before a fit with ``standardization=False``, so the
  penalty applies to the same standardised coefficients as a per-row fit.
* The regressions of all candidates and folds are fitted at the same time: one
  Spark job measures them all, and few such jobs reach their minima
  (``operators/regression.py``).
* The fitted model is one Spark ML ``PipelineModel``: one string indexer per
  feature, the assembler, the scaler, the standardiser, the regression and
  the label decoder.  Scoring is a map-only transform; nothing is refitted.
* Rare labels have no coefficients, only an intercept, so they share their
  probability in fixed parts.  Scoring treats them as one class (``Classes``):
  a row's cost doesn't grow with the number of rare labels.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import ElementwiseProduct, IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector, SparseMatrix, Vectors
from pyspark.ml.util import Identifiable
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tabclass import config
from tabclass.functions.split import fold_of, split_name
from tabclass.functions.validation import all_present
from tabclass.operators import regression as R
from tabclass.operators.metrics import all_metrics_by_name
from tabclass.operators.table_indexer import VOCABULARY, TableDecoder, TableIndexer
from tabclass.operators.vocabulary import MAX_MODEL_VOCABULARY, collect_vocabularies, fit_vocabularies
from tabclass.session import work_path

CODE_SUFFIX = "_code"
VECTOR_COL = "code_vector"
SCALED_COL = "scaled_features"
MODEL_FEATURES_COL = "model_features"
PREDICTED_LABEL = "predicted_label"


@dataclass(frozen=True)
class TrainingSettings:
    """What the training job fits and how it tunes; the defaults are the shipped settings."""

    features: tuple[str, ...] = tuple(config.FEATURES)
    label: str = config.LABEL
    # Splits and folds derive from this column; without one they are drawn at random from ``seed``.
    key: str | None = "eval_id"
    seed: int = 42
    elastic_net_params: tuple[float, ...] = tuple(config.ELASTIC_NET_PARAMS)
    reg_params: tuple[float, ...] = tuple(config.REG_PARAMS)
    metric: str = config.METRIC
    num_folds: int = config.NUM_FOLDS
    train_percent: int = config.TRAIN_PERCENT
    max_iter: int = 100
    tol: float = 1e-6
    # "all": encoders and scaler fitted on all valid rows; "train": on the training split only.
    encoders_from: str = "all"
    parallelism: int = 8

    def grid(self) -> list[tuple[int, float, float]]:
        """(candidate, elastic_net, reg_param); mixing varies slowest."""
        pairs = [(a, r) for a in self.elastic_net_params for r in self.reg_params]
        return [(i, a, r) for i, (a, r) in enumerate(pairs)]

    def fingerprint(self) -> str:
        return hashlib.sha1(json.dumps(asdict(self), sort_keys=True).encode()).hexdigest()[:16]


# ---------------------------------------------------------------- preparation

def combination_table(valid: DataFrame, s: TrainingSettings) -> DataFrame:
    """Weighted distinct (split, fold, label, features) combinations of valid rows."""
    if s.key is None:
        split = F.when(F.rand(s.seed) * 100 < s.train_percent, "train").otherwise("test")
        fold = F.floor(F.rand(s.seed + 1) * s.num_folds).cast("int")
    else:
        split, fold = split_name(s.key, s.train_percent), fold_of(s.key, s.num_folds)
    return (valid.select(split.alias("split"), fold.alias("fold"), s.label, *s.features)
            .withColumn("fold", F.when(F.col("split") == "train", F.col("fold")))
            .groupBy("split", "fold", s.label, *s.features)
            .agg(F.count(F.lit(1)).alias("weight")))


@dataclass
class Vocabularies:
    """Fitted vocabularies as a table at ``path``, with their sizes."""

    path: str
    sizes: dict[str, int]
    held: dict[str, list[str]]  # the values of those small enough to be part of a model

    def indexer(self, column: str, output: str) -> StringIndexerModel | TableIndexer:
        """Replaces values by codes; an unseen or null value gets the vocabulary's size."""
        if column in self.held:
            return StringIndexerModel.from_labels(self.held[column], inputCol=column, outputCol=output, handleInvalid="keep")
        return TableIndexer(column, output, column, self.sizes[column], self.path)

    def decoder(self, column: str, code: str, output: str) -> IndexToString | TableDecoder:
        if column in self.held:
            return IndexToString(inputCol=code, outputCol=output, labels=self.held[column])
        return TableDecoder(code, output, column, self.sizes[column], self.path)


def stored_vocabularies(rows: DataFrame, columns: list[str]) -> Vocabularies:
    """Fit the vocabulary of each column on weighted rows."""
    spark = rows.sparkSession
    path = work_path(spark, "steps", "vocabularies", unique=True)
    fit_vocabularies(rows, columns, weight="weight").write.parquet(path)
    table = spark.read.schema(VOCABULARY).parquet(path)
    sizes = {c: 0 for c in columns} | {
        r["column_name"]: r["n"] for r in table.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    small = [c for c in columns if sizes[c] <= MAX_MODEL_VOCABULARY]
    return Vocabularies(path, sizes, collect_vocabularies(table.where(F.col("column_name").isin(small)), small))


def weighted_std(df: DataFrame, cols: list[str], weight: str = "weight") -> list[float]:
    """Per-row sample standard deviation (divisor n - 1) of each column of a weighted table."""
    w = F.col(weight)
    first = df.agg(F.sum(w).alias("n"), *[F.sum(w * F.col(c)).alias(c) for c in cols]).collect()[0]
    n = float(first["n"] or 0.0)
    if n <= 1:
        return [0.0] * len(cols)
    means = [float(first[c]) / n for c in cols]
    second = df.agg(*[F.sum(w * (F.col(c) - F.lit(m)) ** 2).alias(c) for c, m in zip(cols, means)]).collect()[0]
    return [math.sqrt(max(float(second[c]), 0.0) / (n - 1)) for c in cols]


def inverse(values: list[float]) -> list[float]:
    return [0.0 if v == 0 else 1.0 / v for v in values]


def nominal_column(name: str, k: int) -> Column:
    """A code column whose metadata says that it has ``k`` values, also where some rows lack a few."""
    return F.col(name).cast("double").alias(name, metadata={"ml_attr": {"type": "nominal", "num_vals": k, "name": name}})


@dataclass
class Prepared:
    """The encoded combination table and the encoders fitted on it."""

    settings: TrainingSettings
    vocab: Vocabularies
    std: list[float]
    table: DataFrame  # split, fold, label, weight, <f>_code..., scaled_features, scorable
    stages: list = field(default_factory=list)

    @property
    def classes(self) -> int:
        return self.vocab.sizes[self.settings.label]

    @property
    def decoder(self) -> IndexToString | TableDecoder:
        return self.vocab.decoder(self.settings.label, "prediction", PREDICTED_LABEL)

    @property
    def labels(self) -> list[str]:
        return list(self.decoder.getLabels())


def prepare(valid: DataFrame, s: TrainingSettings) -> Prepared:
    """Collapse valid rows, fit vocabularies and scaler, and encode the combinations."""
    return prepare_combinations(combination_table(valid, s).checkpoint(eager=True), s)


def prepare_combinations(combos: DataFrame, s: TrainingSettings) -> Prepared:
    """Fit vocabularies and scaler on a table as ``combination_table`` gives it, and encode it."""
    encoder_rows = combos if s.encoders_from == "all" else combos.where(F.col("split") == "train")
    cols = [s.label, *s.features]
    vocab = stored_vocabularies(encoder_rows, cols)
    feature_indexers = [vocab.indexer(f, f + CODE_SUFFIX) for f in s.features]
    encoded = combos
    for st in [*feature_indexers, vocab.indexer(s.label, "label")]:
        encoded = st.transform(encoded)
    code_cols = [f + CODE_SUFFIX for f in s.features]
    seen = F.col("label") < F.lit(vocab.sizes[s.label])
    for c, f in zip(code_cols, s.features):
        seen = seen & (F.col(c) < F.lit(vocab.sizes[f]))
    encoded = encoded.withColumn("scorable", seen)
    std_rows = encoded if s.encoders_from == "all" else encoded.where(F.col("split") == "train")
    std = weighted_std(std_rows.where("scorable"), code_cols)
    assembler = VectorAssembler(inputCols=code_cols, outputCol=VECTOR_COL)
    scaler = ElementwiseProduct(scalingVec=Vectors.dense(inverse(std)), inputCol=VECTOR_COL,
                                outputCol=SCALED_COL)
    table = scaler.transform(assembler.transform(encoded))
    table = table.select("split", "fold", nominal_column("label", vocab.sizes[s.label]), F.col("weight").cast("double"),
                         *[nominal_column(c, vocab.sizes[f] + 1) for c, f in zip(code_cols, s.features)],
                         SCALED_COL, "scorable", s.label).checkpoint(eager=True)
    return Prepared(s, vocab, std, table, [*feature_indexers, assembler, scaler])


# ---------------------------------------------------------------- fitting

@dataclass
class Fit:
    """A regression fitted on a subset of the combination table."""

    standardizer: ElementwiseProduct | PipelineModel
    lr: LogisticRegressionModel
    fit_std: list[float] = field(default_factory=list)  # deviation of each code over the fitted rows
    scale_std: list[float] = field(default_factory=list)  # deviation the scaler divides by


def new_regression_model(matrix: SparseMatrix, intercepts: np.ndarray) -> LogisticRegressionModel:
    uid = Identifiable()._randomUID().replace("Identifiable", "LogisticRegression")
    return LogisticRegressionModel(JavaParams._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", uid, matrix, DenseVector(intercepts), len(intercepts), True))


def regression_model(labels: int, inputs: int, found: R.Coefficients) -> LogisticRegressionModel:
    """Spark's model with these coefficients; labels without any take no memory for them."""
    order = np.argsort(found.labels)
    values = found.coefficients[order].T
    at, rows = np.nonzero(values)
    starts = np.searchsorted(at, np.arange(inputs + 1))
    matrix = SparseMatrix(labels, inputs, starts, found.labels[order][rows], values[at, rows])
    return new_regression_model(matrix, found.intercepts).setFeaturesCol(MODEL_FEATURES_COL)


def fit_regressions(p: Prepared, rows: DataFrame, penalties: list[R.Penalty], row_sets: Sequence[Column | bool] = (True,)) -> list[Fit]:
    """Fit elastic-net multinomial regressions on weighted combination rows, each on the rows of its set."""
    s = p.settings
    points = R.collect_points(rows, [f + CODE_SUFFIX for f in s.features], p.classes, row_sets)
    fits = []
    for found in R.fit_regressions(points, penalties, s.max_iter, s.tol):
        # scaled = code / scale_std; standardised = code / fit_std = scaled * scale_std / fit_std.
        factor = [0.0 if f == 0 or a == 0 else float(a / f) for a, f in zip(p.std, found.deviations)]
        standardizer = ElementwiseProduct(scalingVec=Vectors.dense(factor), inputCol=SCALED_COL, outputCol=MODEL_FEATURES_COL)
        fits.append(Fit(standardizer, regression_model(p.classes, len(s.features), found), list(found.deviations), list(p.std)))
    points.release()
    return fits


def fit_regression(p: Prepared, rows: DataFrame, elastic_net: float, reg_param: float) -> Fit:
    """Fit one elastic-net multinomial regression on weighted combination rows."""
    return fit_regressions(p, rows, [R.Penalty(0, elastic_net, reg_param)])[0]


@dataclass
class Classes:
    """A regression whose labels without coefficients are one class; it predicts the same labels.

    A label's probability is that of its class times the label's share.
    """

    lr: LogisticRegressionModel  # predicts classes
    named: np.ndarray  # the likeliest label of each class
    class_of: np.ndarray  # each label's class
    share: np.ndarray  # each label's part of its class

    def probabilities(self) -> Column:
        """The probabilities of the ``named`` labels, whose largest is that of the predicted label."""
        shares = F.array(*[F.lit(float(s)) for s in self.share[self.named]])
        return F.zip_with(vector_to_array(F.col("probability")), shares, lambda p, s: p * s)


def nonzero_coefficients(lr: LogisticRegressionModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label, input and value of every coefficient other than 0, by input and label."""
    matrix = lr.coefficientMatrix
    if isinstance(matrix, DenseMatrix):
        matrix = matrix.toSparse()
    lines = np.repeat(np.arange(len(matrix.colPtrs) - 1), np.diff(matrix.colPtrs))
    labels, inputs = (lines, matrix.rowIndices) if matrix.isTransposed else (matrix.rowIndices, lines)
    order = np.lexsort((labels, inputs))
    order = order[matrix.values[order] != 0]
    return labels[order], inputs[order], matrix.values[order]


def group_labels(lr: LogisticRegressionModel) -> Classes:
    intercepts = lr.interceptVector.toArray()
    at, inputs, values = nonzero_coefficients(lr)
    labels = np.arange(len(intercepts))
    rest = np.setdiff1d(labels, at)
    if len(rest) < 2:
        return Classes(lr, labels, labels, np.ones(len(labels)))
    top = rest[np.argmax(intercepts[rest])]
    named = np.setdiff1d(labels, rest[rest != top])
    place = np.searchsorted(named, top)
    class_of, share = np.full(len(labels), place), np.ones(len(labels))
    class_of[named] = np.arange(len(named))
    odds = np.exp(intercepts[rest] - intercepts[top])
    share[rest] = odds / odds.sum()
    together = intercepts[named]
    together[place] += math.log(odds.sum())
    matrix = SparseMatrix(len(named), lr.numFeatures, np.searchsorted(inputs, np.arange(lr.numFeatures + 1)),
                          np.searchsorted(named, at), values)
    # Spark predicts the class with the largest probability / threshold: here, the probability of its likeliest label.
    grouped = new_regression_model(matrix, together).setThresholds([float(1 / s) for s in share[named]])
    return Classes(grouped.setFeaturesCol(lr.getFeaturesCol()), named, class_of, share)


def score_fit(fit: Fit, rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction``, the code of the predicted label."""
    classes = group_labels(fit.lr)
    scored = classes.lr.transform(fit.standardizer.transform(rows))
    codes = F.array(*[F.lit(float(label)) for label in classes.named])
    return scored.withColumn("prediction", F.get(codes, F.col("prediction").cast("int"))).drop("probability", "rawPrediction")


def evaluate(fit: Fit, rows: DataFrame, metric: str) -> float:
    """A metric over the probabilities of all labels."""
    ev = MulticlassClassificationEvaluator(metricName=metric, labelCol="label", predictionCol="prediction", weightCol="weight")
    return float(ev.evaluate(fit.lr.transform(fit.standardizer.transform(rows))))


def predict_folds(p: Prepared, rows: DataFrame, fits: Sequence[Fit], folds: Sequence[int]) -> DataFrame:
    """(fit, label, prediction, rows): what each fit predicts for the rows of its fold, all in one pass."""
    codes = [f + CODE_SUFFIX for f in p.settings.features]
    scorers = []
    for fit in fits:
        named = group_labels(fit.lr).named  # no other label is ever the likeliest
        at, inputs, values = nonzero_coefficients(fit.lr)
        slopes = np.zeros((len(codes), len(named)))
        slopes[inputs, np.searchsorted(named, at)] = values * np.array(inverse(fit.fit_std))[inputs]
        scorers.append((named.astype(float), slopes, fit.lr.interceptVector.toArray()[named]))

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, (fold, (named, slopes, intercepts)) in enumerate(zip(folds, scorers)):
                own = frame[frame["fold"] == fold]
                likeliest = (own[codes].to_numpy() @ slopes + intercepts).argmax(axis=1)
                yield pd.DataFrame({"fit": i, "label": own["label"], "prediction": named[likeliest], "weight": own["weight"]})

    found = rows.select("fold", "label", "weight", *codes).mapInPandas(
        predict, "fit INT, label DOUBLE, prediction DOUBLE, weight DOUBLE")
    return found.groupBy("fit", "label", "prediction").agg(F.sum("weight").alias("rows"))


def evaluate_folds(p: Prepared, rows: DataFrame, fits: Sequence[Fit], folds: Sequence[int]) -> list[float]:
    """The tuning metric of each fit on the rows of its fold."""
    s = p.settings
    if s.metric != "logLoss":
        values = all_metrics_by_name(predict_folds(p, rows, fits, folds), 0.0, ["fit"]).where(F.col("metric") == s.metric)
        found = {r["fit"]: r["value"] for r in values.collect()}
        return [found.get(i, 0.0) for i in range(len(fits))]

    def log_loss(i: int) -> float:
        return evaluate(fits[i], rows.where(F.col("fold") == folds[i]), s.metric)

    with ThreadPoolExecutor(max_workers=max(1, s.parallelism)) as pool:
        return list(pool.map(inheritable_thread_target(p.table.sparkSession)(log_loss), range(len(fits))))


def metric_is_larger_better(metric: str) -> bool:
    return MulticlassClassificationEvaluator(metricName=metric).isLargerBetter()


@dataclass
class Tuning:
    grid: list[tuple[int, float, float]]
    fold_metrics: list[tuple[int, int, int, float]]  # candidate, fold, validation_rows, metric
    mean_metrics: list[float]
    best: int


def cross_validate(p: Prepared) -> Tuning:
    """Score every candidate on every keyed fold; all of them are fitted at the same time."""
    s = p.settings
    train = p.table.where((F.col("split") == "train") & F.col("scorable"))
    grid = s.grid()
    folds = list(range(s.num_folds))
    sizes = {r["fold"]: int(r["n"]) for r in
             train.groupBy("fold").agg(F.sum("weight").alias("n")).collect()}
    tasks = [(c, a, r, k) for (c, a, r) in grid for k in folds]
    fits = fit_regressions(p, train, [R.Penalty(k, a, r) for _, a, r, k in tasks], [F.col("fold") != k for k in folds])

    found = evaluate_folds(p, train, fits, [k for *_, k in tasks])
    scores = {(c, k): float(v) for (c, _, _, k), v in zip(tasks, found)}
    fold_metrics = [(c, k, sizes.get(k, 0), scores[(c, k)]) for (c, _, _) in grid for k in folds]
    means = [sum(scores[(c, k)] for k in folds) / len(folds) for (c, _, _) in grid]
    larger = metric_is_larger_better(s.metric)
    best = 0
    for c in range(1, len(means)):
        if (means[c] > means[best]) if larger else (means[c] < means[best]):
            best = c
    return Tuning(grid, fold_metrics, means, best)


def assemble_model(p: Prepared, fit: Fit) -> PipelineModel:
    """The scoring pipeline: indexers, assembler, scaler, standardiser, regression, decoder."""
    return PipelineModel(stages=[*p.stages, fit.standardizer, fit.lr, p.decoder])


# ---------------------------------------------------------------- fitted model access

def model_sizes(model: PipelineModel) -> dict[str, int]:
    """The features of the model, in their order, with the number of values it knows of each."""
    return {st.getInputCol(): st.getSize() if isinstance(st, TableIndexer) else len(st.labels)
            for st in model.stages if isinstance(st, (StringIndexerModel, TableIndexer))}


def model_labels(model: PipelineModel) -> list[str]:
    return list([st for st in model.stages if isinstance(st, (IndexToString, TableDecoder))][0].getLabels())


def most_frequent_values(model: PipelineModel) -> dict[str, str]:
    """The most frequent training value of each feature."""
    return {st.getInputCol(): st.first_value() if isinstance(st, TableIndexer) else st.labels[0]
            for st in model.stages if isinstance(st, (StringIndexerModel, TableIndexer))}


def regression(model: PipelineModel) -> LogisticRegressionModel:
    return [st for st in model.stages if isinstance(st, LogisticRegressionModel)][0]


def status_column(model: PipelineModel) -> Column:
    """'rejected_missing', 'rejected_unseen' or 'scored' for rows the model has transformed."""
    sizes = model_sizes(model)
    unseen = F.lit(False)
    for f, size in sizes.items():
        unseen = unseen | (F.col(f + CODE_SUFFIX) >= F.lit(size))
    return (F.when(~all_present(list(sizes)), F.lit(config.STATUS_MISSING))
            .when(unseen, F.lit(config.STATUS_UNSEEN))
            .otherwise(F.lit(config.STATUS_SCORED)))


@dataclass
class Scorer:
    """A model with grouped labels: same predicted labels, but ``probability`` has one entry for each class."""

    pipeline: PipelineModel
    classes: Classes
    labels: list[str]

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.pipeline.transform(rows)

    def label_table(self, spark: SparkSession) -> DataFrame:
        """(label, class, share) of every label."""
        return spark.createDataFrame(
            list(zip(self.labels, self.classes.class_of.tolist(), self.classes.share.tolist())),
            "label STRING, class INT, share DOUBLE")


def scorer(model: PipelineModel) -> Scorer:
    classes, labels = group_labels(regression(model)), model_labels(model)
    decoder = IndexToString(inputCol="prediction", outputCol=PREDICTED_LABEL, labels=[labels[i] for i in classes.named])
    stages = [classes.lr if isinstance(st, LogisticRegressionModel) else decoder if isinstance(st, (IndexToString, TableDecoder))
              else st for st in model.stages]
    return Scorer(PipelineModel(stages), classes, labels)


def coefficient_rows(spark: SparkSession, p: Prepared, fit: Fit) -> DataFrame:
    """(label, term, coefficient): coefficients on the scaled features, plus intercepts."""
    s = p.settings
    matrix = fit.lr.coefficientMatrix.toArray()
    intercepts = fit.lr.interceptVector.toArray()
    rows = []
    for k, lab in enumerate(p.labels):
        for j, f in enumerate(s.features):
            # model input = scaled * scale_std / fit_std, so the coefficient on scaled is b' * that factor.
            factor = 0.0 if fit.fit_std[j] == 0 or p.std[j] == 0 else p.std[j] / fit.fit_std[j]
            rows.append((lab, f, float(matrix[k][j] * factor)))
        rows.append((lab, "intercept", float(intercepts[k])))
    return spark.createDataFrame(rows, "label STRING, term STRING, coefficient DOUBLE")


def objective(p: Prepared, fit: Fit, rows: DataFrame, elastic_net: float, reg_param: float) -> float:
    """Mean log-loss over the weighted rows plus the elastic-net penalty on standardised coefficients."""
    scored = fit.lr.transform(fit.standardizer.transform(rows)).select(
        "weight", F.element_at(vector_to_array("probability"), F.col("label").cast("int") + 1).alias("p"))
    agg = scored.agg(F.sum(F.col("weight") * -F.log(F.col("p"))).alias("loss"),
                     F.sum("weight").alias("n")).collect()[0]
    loss = float(agg["loss"]) / float(agg["n"])
    b = fit.lr.coefficientMatrix.toArray()
    l1 = float(abs(b).sum())
    l2 = float((b ** 2).sum())
    return loss + reg_param * (elastic_net * l1 + (1 - elastic_net) / 2 * l2)
