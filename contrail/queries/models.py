"""Model queries: training, evaluation, the model round trip and every scoring path.

All of them share one classifier saved under the work folder of the input tables;
scoring queries load it, training it first when it is missing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import features as feat
from contrail.operators import model as m
from contrail.plans import model_choice
from contrail.plans import models as plans
from contrail.functions.text import route_key
from contrail.operators import messages as msg
from contrail.plans.distances import newest_distances
from contrail.plans.features import replace_table
from contrail.plans.requests import prepare_batch_requests, publish_realtime_requests
from contrail.queries.features import training_table_name
from contrail.queries.requests import load_route_distances
from contrail.session import checkpoint_root, pin_session, work_dir
from contrail.sources.tables import read_table, table_path
from contrail.sources.versions import published_versions
from contrail.streaming import jobs
from contrail.streaming.topics import TOPIC_SCHEMA

#: Default day of the daily batch jobs.
DEFAULT_DAY = "2016-12-24"


def _prepare(spark: SparkSession) -> SparkSession:
    pin_session(spark)
    checkpoint_root(spark)
    return spark


def classifier_path(spark: SparkSession, root: str) -> str:
    """The one location of the delay classifier trained from ``root``'s flights."""
    return work_dir(spark, root, "delay_classifier")


def runs_path(spark: SparkSession, root: str) -> str:
    return work_dir(spark, root, "runs")


def _train(spark: SparkSession, root: str) -> DataFrame:
    """Replace the training table by the features of all flights, train from it, and return the run's record."""
    features = feat.flight_features(read_table(_prepare(spark), root, "flights")).select(*feat.FEATURE_COLUMNS)
    table = training_table_name(spark, root)
    replace_table(features, table, work_dir(spark, root, "warehouse"))
    return plans.train_delay_classifier(spark, table, classifier_path(spark, root), runs_path(spark, root))[1]


def train_delay_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Load the training table, train and save the classifier, and return the run's metrics."""
    return _train(spark, root).select("training_rows", "num_classes", "num_trees", "max_depth", "max_bins", "majority_share", "accuracy")


def retrain_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """Replace the training table and the model that every scoring path loads, and return the run's full record."""
    return _train(spark, root).select(
        "model_type", F.col("source_table").alias("training_source"), F.col("model_path").alias("models_output_path"), "features_output_col",
        "label_col", "prediction_col", "max_bins", "max_memory_mb", "seed", F.col("table_rows").alias("training_rows"), "accuracy")


def shared_classifier(spark: SparkSession, root: str) -> PipelineModel:
    """The saved classifier for ``root``; trained and saved first if there is none yet."""
    path = classifier_path(_prepare(spark), root)
    model = plans.try_load_model(path)
    if model is None:
        train_delay_classifier(spark, root)
        model = plans.load_model(path)
    return model


def model_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Save every stage of the classifier as the version in use, load it back and score with both.

    Returns, per predicted class of the reloaded model, how many training rows got it
    and how many of those the in-memory model predicted the same way.
    """
    model = shared_classifier(spark, root)
    path = classifier_path(spark, root)
    plans.save_model(model, path)
    reloaded = plans.load_model(path)
    features = feat.flight_features(read_table(spark, root, "flights"))
    first = m.score(model, features).withColumnRenamed("Prediction", "in_memory")
    both = m.score(reloaded, first)
    return (both.groupBy("Prediction")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum((F.col("Prediction") == F.col("in_memory")).cast("long")).alias("same_as_in_memory")))


def evaluate_classifier_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Train on flights before 2016-07-01, measure on later ones, beside the majority class."""
    _prepare(spark)
    features = feat.flight_features(read_table(spark, root, "flights"))
    return plans.evaluate_holdout(spark, features, runs_path(spark, root))


def classifier_input_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much each input adds to the classifier's accuracy on flights that it was not trained on."""
    return model_choice.input_importance(feat.flight_features(read_table(_prepare(spark), root, "flights")))


def select_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """Compare forest sizes on later flights, and save the best beside the model in use, which stays as it is."""
    features = feat.flight_features(read_table(_prepare(spark), root, "flights"))
    return model_choice.select_forest(spark, features, work_dir(spark, root, "selected_delay_classifier"), runs_path(spark, root))


def fetch_day_requests(spark: SparkSession, root: str, day: str | None = DEFAULT_DAY) -> DataFrame:
    """Copy one day's stored prediction tasks into that day's request folder."""
    _prepare(spark)
    return plans.fetch_day_requests(read_table(spark, root, "prediction_tasks"),
                                    work_dir(spark, root, "day_requests"), day)


def score_day_requests(spark: SparkSession, root: str, day: str | None = DEFAULT_DAY) -> DataFrame:
    """Fetch one day's requests, score them with the shared classifier and write the day's results."""
    model = shared_classifier(spark, root)
    fetch_day_requests(spark, root, day)
    return plans.score_day_requests(spark, work_dir(spark, root, "day_requests"),
                                    work_dir(spark, root, "day_results"),
                                    work_dir(spark, root, "day_rejects"), day, model)


def load_day_results(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Score one day and load its results into the results collection, replacing that day."""
    score_day_requests(spark, root, day)
    return plans.load_day_results(spark, work_dir(spark, root, "day_results"),
                                  work_dir(spark, root, "results_collection"), day)


def day_request_rejects(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The stored requests of one day, or of all, that scoring rejected for lack of a delay or a distance."""
    score_day_requests(spark, root, day)
    return plans.day_rejects(spark, work_dir(spark, root, "day_rejects"), day)


def run_daily_predictions(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The daily batch from form posts to results: refresh distances, prepare tasks, then fetch, score and load.

    Runs one day or, without one, every day on which a post was accepted. Returns the results collection's rows.
    """
    model = shared_classifier(spark, root)
    load_route_distances(spark, root)
    folder = work_dir(spark, root, "daily_predictions")
    prepare_batch_requests(read_table(spark, root, "form_posts"), newest_distances(spark, work_dir(spark, root, "route_distance_store")),
                           f"{folder}/tasks", f"{folder}/request_rejects")
    plans.fetch_day_requests(spark.read.parquet(f"{folder}/tasks"), f"{folder}/requests", day)
    plans.score_day_requests(spark, f"{folder}/requests", f"{folder}/results", f"{folder}/rejects", day, model)
    loaded = plans.load_day_results(spark, f"{folder}/results", f"{folder}/collection", day)
    return loaded.select("request_id", F.to_date("Timestamp").alias("day"), "Timestamp", "Carrier", "FlightDate", "Origin", "Dest",
                         "Distance", "DepDelay", "Prediction")


def score_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score the request topic as a stream; returns the keyed result table."""
    model = shared_classifier(spark, root)
    return jobs.score_request_stream(spark, table_path(root, "request_topic"), model,
                                     work_dir(spark, root, "score_request_stream"))


def score_through_retraining(spark: SparkSession, root: str, switch: str = "2017-01-01") -> DataFrame:
    """Score the request topic with two versions of the model: that of the flights before December 2016, and from ``switch`` on that of all."""
    folder = work_dir(_prepare(spark), root, f"retrained_models_{switch.replace(' ', '_').replace(':', '')}")
    features = feat.flight_features(read_table(spark, root, "flights"))
    kinds = [(features.where(F.col("FlightDate") < F.lit("2016-12-01").cast("date")), None), (features, switch)]
    for rows, since in kinds[len(published_versions(spark, folder)):]:
        plans.save_model(m.fit_classifier(rows)[0], folder, since)
    return jobs.score_with_model_versions(spark, table_path(root, "request_topic"), plans.SavedModels(spark, folder), f"{folder}/stream")


def serve_realtime_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The real-time loop: publish form posts, score them as they arrive, and look each prediction up by its request id."""
    model = shared_classifier(spark, root)
    folder = work_dir(spark, root, "realtime_predictions")
    publish_realtime_requests(read_table(spark, root, "form_posts"), read_table(spark, root, "route_distances"),
                              f"{folder}/requests", f"{folder}/rejects")
    jobs.score_request_stream(spark, f"{folder}/requests", model, f"{folder}/scored")
    latest = jobs.track_latest_responses(spark, f"{folder}/scored/response_topic", f"{folder}/latest")
    requests = msg.decode_requests(spark.read.schema(TOPIC_SCHEMA).parquet(f"{folder}/requests"))
    routes = requests.select("UUID", route_key(F.col("Origin"), F.col("Dest")).alias("Route"))
    return routes.join(msg.request_status(requests, latest), "UUID").select("UUID", "Route", "status", "Prediction")


def stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The request messages that the scoring stream rejected, with their reason."""
    score_request_stream(spark, root)
    return jobs.stream_rejects(spark, work_dir(spark, root, "score_request_stream"))


def score_micro_batches(spark: SparkSession, root: str) -> DataFrame:
    """Score the request topic in ten-second micro-batches, skipping empty ones; returns all saved predictions."""
    model = shared_classifier(spark, root)
    return jobs.score_micro_batches(spark, table_path(root, "request_topic"), model,
                                    work_dir(spark, root, "score_micro_batches"))


def predict_delay_regression(spark: SparkSession, root: str) -> DataFrame:
    """Train the numeric delay regressor on flights and predict minutes of delay for regression posts."""
    _prepare(spark)
    return plans.predict_delay_regression(
        spark, read_table(spark, root, "flights"), read_table(spark, root, "form_posts"),
        read_table(spark, root, "route_distances"), work_dir(spark, root, "delay_regressor"),
        work_dir(spark, root, "regression_rejects"))


DAY_REQUEST_REJECTS_SQL = (
    "SELECT _id AS request_id, CAST(t AS DATE) AS day, Carrier, DayOfMonth, DayOfWeek, DayOfYear, DepDelay, Dest, Distance, "
    "CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END "
    "AS FlightDate, FlightNum, Origin, t AS Timestamp, "
    "CASE WHEN DepDelay IS NULL THEN 'missing_delay' ELSE 'missing_distance' END AS reject_reason "
    "FROM (SELECT *, TRY_CAST(Timestamp AS TIMESTAMP) AS t FROM prediction_tasks) "
    "WHERE t IS NOT NULL AND (DepDelay IS NULL OR Distance IS NULL)")

FETCH_DAY_REQUESTS_SQL = (
    "SELECT _id AS request_id, Carrier, DayOfMonth, DayOfWeek, DayOfYear, DepDelay, Dest, Distance, "
    "CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END "
    "AS FlightDate, FlightNum, Origin, TRY_CAST(Timestamp AS TIMESTAMP) AS Timestamp FROM prediction_tasks "
    f"WHERE TRY_CAST(Timestamp AS TIMESTAMP) >= TIMESTAMP '{DEFAULT_DAY}' "
    f"AND TRY_CAST(Timestamp AS TIMESTAMP) < TIMESTAMP '{DEFAULT_DAY}' + INTERVAL 1 DAY")
