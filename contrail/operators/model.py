"""The arrival-delay classifier and the delay regressor, as Spark ML pipelines.

One ``PipelineModel`` carries every step from raw request fields to a prediction: the
route key, the four category indexers, the nine-slot assembler and the forest. Batch,
stream and reload paths all call ``transform`` on that one model, so they cannot drift
apart. The label is computed outside the pipeline because requests have no arrival
delay.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.labels import delay_bucket
from contrail.operators.summaries import CATEGORY_COLUMNS

#: Numeric model inputs, in slot order; the four category indexes follow them.
NUMERIC_INPUTS = ("DepDelay", "Distance", "DayOfMonth", "DayOfWeek", "DayOfYear")
INDEX_COLUMNS = tuple(f"{c}_index" for c in CATEGORY_COLUMNS)
SLOT_NAMES = NUMERIC_INPUTS + INDEX_COLUMNS
NUM_CLASSES = 4

#: Smallest number of tree bins, kept from the original model's setting.
MIN_MAX_BINS = 4657


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 20
    max_depth: int = 5
    impurity: str = "gini"
    bootstrap: bool = True
    feature_subset: str = "auto"
    max_memory_mb: int = 1024
    seed: int = 27
    min_max_bins: int = MIN_MAX_BINS
    #: "keep" gives unseen or null categories one extra index; "error" (strict) fails instead.
    handle_invalid: str = "keep"


#: Training rows in one partition, up to so many partitions. Beyond, partitions grow up to the larger number of rows: for each level
#: of the trees every partition sends its counts for all nodes, whatever its rows, so many small ones cost more than they gain.
PARTITION_ROWS = 50_000
MANY_PARTITIONS = 24
LARGE_PARTITION_ROWS = 1_000_000


def training_partitions(rows: int) -> int:
    return max(min(rows // PARTITION_ROWS + 1, MANY_PARTITIONS), rows // LARGE_PARTITION_ROWS + 1)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of an iterative fit to partitions that depend on the rows alone.

    A forest draws its bootstrap samples partition by partition, so the same rows must
    lie in the same partitions and order on any number of cores.
    """
    return df.repartition(training_partitions(df.count()), *df.columns).sortWithinPartitions(*df.columns)


def complete_inputs(rows: DataFrame) -> Column:
    """Whether a row has all numeric model inputs; a flight whose date does not exist lacks its calendar fields."""
    return reduce(and_, (F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in NUMERIC_INPUTS if c in rows.columns), F.lit(True))


def add_label(features: DataFrame) -> DataFrame:
    return features.withColumn("label", delay_bucket(F.col("ArrDelay")))


def bins_for(feature_model: PipelineModel, floor: int = MIN_MAX_BINS) -> int:
    """Bins the forest needs: the largest category count plus one (the unseen index).

    The counts are the label lists of the fitted indexer, so no extra pass is needed.
    """
    indexer = next(s for s in feature_model.stages if hasattr(s, "labelsArray"))
    return max(floor, max(len(labels) for labels in indexer.labelsArray) + 1)


def feature_stages(handle_invalid: str = "keep") -> list:
    """Route key → four frequency-ranked indexers → nine-slot vector ``Features_vec``.

    By default unseen or null categories take one extra index (``keep``) instead of
    failing the job, and the assembler keeps missing numbers as NaN; ``"error"`` makes
    both strict.
    """
    route = SQLTransformer(statement="SELECT *, concat(Origin, '-', Dest) AS Route FROM __THIS__")
    indexer = StringIndexer(inputCols=list(CATEGORY_COLUMNS), outputCols=list(INDEX_COLUMNS),
                            handleInvalid=handle_invalid, stringOrderType="frequencyDesc")
    assembler = VectorAssembler(inputCols=list(SLOT_NAMES), outputCol="Features_vec",
                                handleInvalid=handle_invalid)
    return [route, indexer, assembler]


def forest(max_bins: int, params: ForestParams = ForestParams()) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="Features_vec", labelCol="label", predictionCol="Prediction",
        numTrees=params.num_trees, maxDepth=params.max_depth, impurity=params.impurity,
        bootstrap=params.bootstrap, featureSubsetStrategy=params.feature_subset,
        maxMemoryInMB=params.max_memory_mb, maxBins=max_bins, seed=params.seed)


def classifier_pipeline(max_bins: int, params: ForestParams = ForestParams()) -> Pipeline:
    """The feature stages followed by the random forest."""
    return Pipeline(stages=feature_stages(params.handle_invalid) + [forest(max_bins, params)])


def fit_classifier(features: DataFrame, params: ForestParams = ForestParams()) -> tuple[PipelineModel, int]:
    """Fit the classifier on training features (weekday Monday = 1); returns the model and its bins."""
    return fit_classifiers(features, [params])[0]


@contextmanager
def _training_vectors(features: DataFrame, params: ForestParams) -> Iterator[tuple[PipelineModel, int, DataFrame]]:
    """The fitted feature stages, the forest's bins, and the persisted nine-slot vectors with their labels.

    Rows that lack the label or a numeric input are left out. The vectors are kept on disk, so that the forest has the memory for
    its own binned copy of them, which it reads once for each level of the trees.
    """
    rows = add_label(features).where(F.col("label").isNotNull() & complete_inputs(features))
    labelled = rows.select(*NUMERIC_INPUTS, "Carrier", "Origin", "Dest", "label")
    prepared = Pipeline(stages=feature_stages(params.handle_invalid)).fit(labelled)
    vectors = prepared.transform(spread(labelled)).select("Features_vec", "label").persist(StorageLevel.DISK_ONLY)
    try:
        yield prepared, bins_for(prepared, params.min_max_bins), vectors
    finally:
        vectors.unpersist()


def fit_classifiers(features: DataFrame, candidates: Sequence[ForestParams]) -> list[tuple[PipelineModel, int]]:
    """Fit one classifier for each of the forest settings, from the same prepared inputs.

    The candidates share the first one's treatment of unseen categories and its least number of bins. Rows that lack a numeric input are left out.
    Each returned model chains the fitted feature stages and the forest, exactly as a
    fit of ``classifier_pipeline`` would.
    """
    with _training_vectors(features, candidates[0]) as (prepared, max_bins, vectors):
        fitted = [forest(max_bins, params).fit(vectors) for params in candidates]
    return [(PipelineModel(stages=[*prepared.stages, trees]), max_bins) for trees in fitted]


def fit_and_judge(features: DataFrame, params: ForestParams = ForestParams()) -> tuple[PipelineModel, int, dict[tuple[float, float], int]]:
    """Fit the classifier and score the rows it was trained on, from the same prepared inputs.

    Returns the model, its bins, and the number of rows for each pair of label and prediction.
    """
    with _training_vectors(features, params) as (prepared, max_bins, vectors):
        trees = forest(max_bins, params).fit(vectors)
        cells = trees.transform(vectors).groupBy("label", "Prediction").count().collect()  # at most one row for each pair of classes
    return PipelineModel(stages=[*prepared.stages, trees]), max_bins, {(r["label"], r["Prediction"]): r["count"] for r in cells}


def score(model: PipelineModel, requests: DataFrame, weekday_shift: int = 0) -> DataFrame:
    """Add ``Prediction`` (0.0 to 3.0) to request rows, keeping their fields unchanged.

    ``weekday_shift=1`` gives the model Monday = 1 weekdays for requests that count
    Monday as 0. Model-internal columns (route, indexes, vector, raw scores,
    probabilities) are not returned.
    """
    original = [c for c in requests.columns if c != "Route"]
    view = (requests.drop("Route").withColumn("_weekday_in", F.col("DayOfWeek"))
            .withColumn("DayOfWeek", F.col("DayOfWeek") + F.lit(weekday_shift)))
    scored = model.transform(view)
    keep = [F.col("_weekday_in").alias("DayOfWeek") if c == "DayOfWeek" else F.col(c) for c in original]
    return scored.select(*keep, F.col("Prediction"))


def slot_columns(features: DataFrame, fitted: PipelineModel | None = None) -> DataFrame:
    """The nine model inputs and the label of each training row, slot by slot.

    ``fitted`` is a classifier (its forest is ignored) or feature-stage model; by
    default the feature stages are fitted on ``features`` themselves.
    """
    labelled = add_label(features)
    if fitted is None:
        stages = Pipeline(stages=feature_stages()).fit(labelled)
    else:
        stages = PipelineModel(stages=[s for s in fitted.stages if not hasattr(s, "trees")])
    vectors = stages.transform(labelled)
    arr = vector_to_array(F.col("Features_vec"))
    return vectors.select(*[arr[i].alias(name) for i, name in enumerate(SLOT_NAMES)], F.col("label"))


def accuracy_summary(scored: DataFrame) -> DataFrame:
    """Rows, majority-class share and accuracy of predictions against labels, in one pass."""
    per_class = (scored.groupBy("label")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum((F.col("Prediction") == F.col("label")).cast("long")).alias("hits")))
    return per_class.agg(F.sum("n").alias("rows"), (F.max("n") / F.sum("n")).alias("majority_share"),
                         (F.sum("hits") / F.sum("n")).alias("accuracy"))


#: Categorical and numeric inputs of the delay regressor.
REGRESSION_CATEGORIES = ("Origin", "Dest", "FlightNum", "Carrier")
REGRESSION_NUMERIC = ("Distance", "DepDelay", "DayOfYear", "DayOfMonth", "DayOfWeek")


def regression_pipeline(max_iter: int = 50, reg_param: float = 0.01) -> Pipeline:
    """Index and one-hot encode the categories, assemble, and fit a linear model of ArrDelay."""
    idx = [f"{c}_idx" for c in REGRESSION_CATEGORIES]
    hot = [f"{c}_vec" for c in REGRESSION_CATEGORIES]
    indexer = StringIndexer(inputCols=list(REGRESSION_CATEGORIES), outputCols=idx, handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=idx, outputCols=hot, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(REGRESSION_NUMERIC) + hot, outputCol="features",
                                handleInvalid="keep")
    lr = LinearRegression(featuresCol="features", labelCol="ArrDelay", predictionCol="Delay",
                          maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0, solver="l-bfgs", tol=1e-4)
    return Pipeline(stages=[indexer, encoder, assembler, lr])
