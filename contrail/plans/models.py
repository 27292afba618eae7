"""Training, evaluation and batch scoring of the delay models.

The classifier is fitted as one ``PipelineModel`` and saved, with every stage, at one
location that all scoring paths load. Each training or evaluation run appends its
parameters and metrics to a runs table.
"""

from __future__ import annotations

import logging
from collections import Counter
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.dates import exact_iso_date, in_day, iso_local_timestamp
from contrail.operators import model as m
from contrail.operators.features import flight_date
from contrail.operators.requests import prepare_requests
from contrail.plans.requests import DAY_COLUMN, write_rejects
from contrail.sources.files import day_folder, overwrite_day, overwrite_days, read_day, read_days
from contrail.sources.versions import current_version, publish_version, published_versions

log = logging.getLogger(__name__)

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("Carrier", T.StringType()),
    T.StructField("DayOfMonth", T.IntegerType()), T.StructField("DayOfWeek", T.IntegerType()),
    T.StructField("DayOfYear", T.IntegerType()), T.StructField("DepDelay", T.DoubleType()),
    T.StructField("Dest", T.StringType()), T.StructField("Distance", T.DoubleType()),
    T.StructField("FlightDate", T.DateType()), T.StructField("FlightNum", T.StringType()),
    T.StructField("Origin", T.StringType()), T.StructField("Timestamp", T.TimestampType()),
])

RESULT_SCHEMA = T.StructType(REQUEST_SCHEMA.fields + [
    T.StructField("Route", T.StringType()), T.StructField("Prediction", T.DoubleType()),
])

REJECT_SCHEMA = T.StructType(REQUEST_SCHEMA.fields + [T.StructField("reject_reason", T.StringType())])

RUN_METRICS_SCHEMA = "training_rows bigint, num_classes int, num_trees int, max_depth int, max_bins int, " \
                     "majority_share double, accuracy double"


def save_model(model: PipelineModel, path: str, since: str | None = None) -> None:
    """Save every stage of the model as a new version below ``path``.

    Jobs that load the model meanwhile get the version before, and all later ones this one. ``since`` is for jobs that
    choose the version by the time of a request.
    """
    publish_version(SparkSession.active(), path, lambda folder: model.write().save(folder), since)


def load_model(path: str) -> PipelineModel:
    """The newest complete version of the model saved at ``path``."""
    folder = current_version(SparkSession.active(), path)
    if folder is None:
        raise FileNotFoundError(f"no model has been saved at {path}")
    return PipelineModel.load(folder)


class SavedModels:
    """The versions of the model at ``path``, each loaded once, for streams that go on while models are trained."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path, self._loaded = spark, path, {}

    def _load(self, folder: str) -> PipelineModel:
        if folder not in self._loaded:
            self._loaded[folder] = PipelineModel.load(folder)
        return self._loaded[folder]

    def newest(self) -> PipelineModel:
        return self._load(current_version(self.spark, self.path))

    def score_by_time(self, requests: DataFrame, time: Column, weekday_shift: int = 0) -> DataFrame:
        """Score each request with the version in force at its ``time``, and add that version as ``model_version``.

        Among the versions that count from then or earlier, the last one published is in force.
        """
        versions = published_versions(self.spark, self.path)
        in_force = F.lit(None).cast("int")
        for v in versions:
            in_force = F.when(F.lit(v.since is None) | (time >= F.lit(v.since)), F.lit(v.number)).otherwise(in_force)
        placed, parts = requests.withColumn("model_version", in_force), []
        for v in versions:
            parts.append(m.score(self._load(v.folder), placed.where(F.col("model_version") == v.number), weekday_shift))
        return reduce(DataFrame.unionByName, parts)


def append_run(metrics: DataFrame, runs_path: str, kind: str) -> None:
    """Append one run's metrics, stamped with the run kind and time, to the runs table."""
    (metrics.withColumn("run_kind", F.lit(kind)).withColumn("run_at", F.current_timestamp())
     .write.mode("append").parquet(runs_path))


def train_delay_classifier(spark: SparkSession, table: str, model_path: str, runs_path: str,
                           params: m.ForestParams = m.ForestParams()) -> tuple[PipelineModel, DataFrame]:
    """Train the classifier on the training table, save it, and record the run.

    Reads the table by name, labels, indexes, assembles and fits one pipeline, saves it
    at ``model_path`` as the version in use, scores the training rows, and appends the run's
    record (rows, parameters, seed, table, model path, majority share and training
    accuracy) to ``runs_path``. Rows that lack the label or a model input, such as those
    of a date that does not exist, go to the folder ``<runs_path>_left_out`` instead.
    Returns the model and the record.
    """
    features = spark.table(table)
    model, max_bins, cells = m.fit_and_judge(features, params)
    save_model(model, model_path)
    labelled, complete = m.add_label(features), m.complete_inputs(features)
    reason = F.when(~complete, F.lit("missing_input")).when(F.col("label").isNull(), F.lit("missing_label"))
    left_out = labelled.withColumn("reject_reason", reason).where("reject_reason is not null").drop("label")
    left_out.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(f"{runs_path}_left_out")
    rows = sum(cells.values())
    by_label, by_prediction = Counter(), Counter()
    for (label, prediction), count in cells.items():
        by_label[label] += count
        by_prediction[prediction] += count
    metrics = spark.createDataFrame(
        [(rows, m.NUM_CLASSES, params.num_trees, params.max_depth, max_bins, max(by_label.values()) / rows,
          sum(count for (label, prediction), count in cells.items() if label == prediction) / rows)], RUN_METRICS_SCHEMA)
    forest = model.stages[-1]
    record = metrics.withColumns({
        "model_type": F.lit("RandomForestClassifier"), "features_output_col": F.lit(forest.getFeaturesCol()),
        "label_col": F.lit("ArrDelayBucket"), "prediction_col": F.lit(forest.getPredictionCol()), "max_memory_mb": F.lit(params.max_memory_mb),
        "table_rows": F.lit(features.count()).cast("long"), "seed": F.lit(params.seed).cast("long"), "source_table": F.lit(table),
        "model_path": F.lit(model_path)})
    append_run(record, runs_path, "train")
    log.info("rows per predicted class: %s", dict(by_prediction))
    return model, record


def evaluate_holdout(spark: SparkSession, features: DataFrame, runs_path: str, split_date: str = "2016-07-01",
                     params: m.ForestParams = m.ForestParams()) -> DataFrame:
    """Train on flights before ``split_date``, score the later ones, compare with the majority class.

    Unseen categories of the later flights take the model's extra index.
    """
    labelled = m.add_label(features).where(F.col("label").isNotNull())
    cut = F.lit(split_date).cast("date")
    train, test = labelled.where(F.col("FlightDate") < cut), labelled.where(F.col("FlightDate") >= cut)
    model, _ = m.fit_classifier(train, params)
    per_label = train.groupBy("label").count().collect()
    train_rows = sum(r["count"] for r in per_label)
    majority = max(per_label, key=lambda r: (r["count"], -r["label"]))["label"] if per_label else None
    stats = model.transform(test).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("majority_share"),
        F.avg((F.col("Prediction") == F.col("label")).cast("double")).alias("accuracy")).first()
    result = spark.createDataFrame(
        [(train_rows, stats["test_rows"], stats["majority_share"] or 0.0, stats["accuracy"] or 0.0)],
        "train_rows bigint, test_rows bigint, majority_share double, accuracy double")
    append_run(result, runs_path, "holdout")
    return result


def typed_tasks(tasks: DataFrame) -> DataFrame:
    """Stored prediction tasks with the types of requests.

    Takes tasks as the web application stores them (``_id``, dates and times as ISO text) and as
    ``prepare_batch_requests`` does (``request_id``, typed).
    """
    if "_id" in tasks.columns:
        tasks = tasks.withColumnRenamed("_id", "request_id").withColumns(
            {"FlightDate": exact_iso_date(F.col("FlightDate")), "Timestamp": iso_local_timestamp(F.col("Timestamp"))})
    return tasks.select(*(F.col(f.name).cast(f.dataType) for f in REQUEST_SCHEMA))


def _tasks_near(tasks: DataFrame, day: str) -> DataFrame:
    """Tasks that may belong to a day, by a test that the scan can use: the store's day folder or the text of the time."""
    if DAY_COLUMN in tasks.columns:
        return tasks.where(F.col(DAY_COLUMN) == F.lit(day).cast("date"))
    end = F.date_add(F.lit(day).cast("date"), 1).cast("string")
    return tasks.where((F.col("Timestamp") >= F.lit(day)) & (F.col("Timestamp") < end))


def fetch_day_requests(tasks: DataFrame, requests_root: str, day: str | None) -> DataFrame:
    """Copy one day's stored prediction tasks into that day's request folder, typed.

    A task belongs to the day when its time stamp (UTC) falls in ``[day, day + 1)``. The day folder is
    replaced even when empty. Without a day, the folders of all days are replaced.
    """
    if day is None:
        overwrite_days(typed_tasks(tasks).where(F.col("Timestamp").isNotNull()), requests_root)
        return read_days(tasks.sparkSession, requests_root, REQUEST_SCHEMA)
    overwrite_day(typed_tasks(_tasks_near(tasks, day)).where(in_day(F.col("Timestamp"), day)), requests_root, day)
    return read_day(tasks.sparkSession, requests_root, day, REQUEST_SCHEMA)


def score_day_requests(spark: SparkSession, requests_root: str, results_root: str, rejects_root: str,
                       day: str | None, model: PipelineModel) -> DataFrame:
    """Score one day's fetched requests and replace that day's result folder; without a day, those of all days.

    Requests without a departure delay or distance are rejected with a reason. The
    stored weekday counts Monday as 0, so the model is given weekday + 1.
    """
    read = lambda root, schema: read_day(spark, root, day, schema) if day else read_days(spark, root, schema)
    replace = lambda df, root: overwrite_day(df, root, day) if day else overwrite_days(df, root)
    reason = (F.when(F.col("DepDelay").isNull(), F.lit("missing_delay"))
              .when(F.col("Distance").isNull(), F.lit("missing_distance")))
    judged = read(requests_root, REQUEST_SCHEMA).withColumn("reject_reason", reason).checkpoint()
    replace(judged.where(F.col("reject_reason").isNotNull()), rejects_root)
    accepted = judged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    scored = m.score(model, accepted, weekday_shift=1)
    results = scored.select(*REQUEST_SCHEMA.fieldNames(), F.concat("Origin", F.lit("-"), "Dest").alias("Route"),
                            "Prediction")
    replace(results, results_root)
    return read(results_root, RESULT_SCHEMA)


def day_rejects(spark: SparkSession, rejects_root: str, day: str | None) -> DataFrame:
    """The requests that scoring rejected on one day, or on all, with their ``day`` and reason."""
    rejects = read_day(spark, rejects_root, day, REJECT_SCHEMA) if day else read_days(spark, rejects_root, REJECT_SCHEMA)
    first, *others = REJECT_SCHEMA.fieldNames()
    return rejects.select(first, F.to_date("Timestamp").alias("day"), *others)


def load_day_results(spark: SparkSession, results_root: str, collection: str, day: str | None) -> DataFrame:
    """Replace day ``day`` of the results collection with that day's result folder; without a day, every day.

    The collection is a Parquet table partitioned by day; only the named day's
    partition is rewritten, so loading a day twice equals loading it once and other
    days stay untouched. Returns the collection's rows for the day.
    """
    if day is None:
        overwrite_days(read_days(spark, results_root, RESULT_SCHEMA).dropDuplicates(["request_id"]), collection, "parquet")
        return spark.read.schema(RESULT_SCHEMA).parquet(collection).select(*RESULT_SCHEMA.fieldNames())
    results = read_day(spark, results_root, day, RESULT_SCHEMA).dropDuplicates(["request_id"])
    results.write.mode("overwrite").parquet(day_folder(collection, day))
    return spark.read.schema(RESULT_SCHEMA).parquet(day_folder(collection, day))


def regression_rows(flights: DataFrame) -> DataFrame:
    """Regressor inputs of flights with both delays, a distance and a real date; calendar fields from the date, Monday = 0."""
    return (flights.where(F.col("ArrDelay").isNotNull() & F.col("DepDelay").isNotNull() & F.col("Distance").isNotNull())
            .withColumn("_date", flight_date(F.col("FlightDate"))).where(F.col("_date").isNotNull())
            .select("Origin", "Dest", "FlightNum", "Carrier", "Distance", "DepDelay", "ArrDelay",
                    F.dayofyear("_date").alias("DayOfYear"), F.dayofmonth("_date").alias("DayOfMonth"),
                    F.weekday("_date").alias("DayOfWeek"), F.col("_date").alias("FlightDate")))


def train_regressor(flights: DataFrame) -> PipelineModel:
    """Fit the arrival-delay regressor on flights with both delays (weekday Monday = 0).

    The rows are persisted for the encoder fits and the optimiser's passes.
    """
    rows = m.spread(regression_rows(flights)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return m.regression_pipeline().fit(rows)
    finally:
        rows.unpersist()


def predict_delay_regression(spark: SparkSession, flights: DataFrame, posts: DataFrame, store: DataFrame,
                             model_path: str, rejects: str) -> DataFrame:
    """Train the regressor, save it as one model, and predict minutes of delay for regression posts."""
    model = train_regressor(flights)
    save_model(model, model_path)
    model = load_model(model_path)
    prepared = prepare_requests(posts, store, "regression").checkpoint()
    write_rejects(prepared, rejects)
    accepted = prepared.where(F.col("reject_reason").isNull())
    return model.transform(accepted).select("request_id", "Delay")


def regression_holdout(flights: DataFrame, split_date: str = "2016-07-01") -> DataFrame:
    """RMSE of a regressor trained before ``split_date`` against the earlier mean, on later flights."""
    d = flight_date(F.col("FlightDate"))
    train, test = flights.where(d < F.lit(split_date).cast("date")), flights.where(d >= F.lit(split_date).cast("date"))
    model = train_regressor(train)
    mean = regression_rows(train).agg(F.avg("ArrDelay")).first()[0]
    scored = model.transform(regression_rows(test))
    return scored.agg(F.sqrt(F.avg((F.col("Delay") - F.col("ArrDelay")) ** 2)).alias("model_rmse"),
                      F.sqrt(F.avg((F.lit(mean) - F.col("ArrDelay")) ** 2)).alias("mean_rmse"))


def try_load_model(path: str) -> PipelineModel | None:
    """The newest model saved at ``path``, or None when no model has been saved there."""
    folder = current_version(SparkSession.active(), path)
    return PipelineModel.load(folder) if folder else None
