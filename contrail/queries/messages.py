"""Message queries over the request and response topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import messages as msg
from contrail.operators import monitoring
from contrail.operators.features import flight_features
from contrail.operators.model import NUMERIC_INPUTS
from contrail.operators.summaries import CATEGORY_COLUMNS
from contrail.queries.sqlparts import delay_bucket_sql, flight_date_sql, flight_features_sql
from contrail.session import checkpoint_root, pin_session, work_dir
from contrail.sources.tables import read_table, table_path
from contrail.streaming import jobs, state


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    pin_session(spark)
    return read_table(spark, root, name)


def validate_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Decode every request message as a stream and mark corrupt, id-less or incomplete ones."""
    pin_session(spark)
    checkpoint_root(spark)
    return jobs.validate_request_stream(spark, table_path(root, "request_topic"),
                                        work_dir(spark, root, "validate_request_stream"))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per reject reason, with 'accepted' for valid ones."""
    return msg.reject_reason_counts(msg.decode_requests(_read(spark, root, "request_topic")))


def dedupe_request_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per request id: first and last offset, number of copies, identical or not."""
    return msg.dedupe_request_messages(_read(spark, root, "request_topic"))


def track_latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """The latest prediction per request id, kept by a stream over the response topic."""
    pin_session(spark)
    checkpoint_root(spark)
    latest = jobs.track_latest_responses(spark, table_path(root, "response_topic"),
                                         work_dir(spark, root, "track_latest_responses"))
    return latest.select("UUID", "Prediction", "Route", "offset", "timestamp")


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return msg.latest_responses(_read(spark, root, "response_topic"))


def delay_class_names(spark: SparkSession, root: str) -> DataFrame:
    """The readable delay class of each request's latest prediction."""
    return msg.delay_class_names(_latest(spark, root))


def prediction_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Requests per predicted class, from the latest responses."""
    return msg.prediction_distribution(_latest(spark, root))


def daily_prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per request day and predicted class, the number of requests and the class name."""
    return msg.daily_prediction_summary(_latest(spark, root))


def request_status(spark: SparkSession, root: str) -> DataFrame:
    """OK with the latest prediction, or WAIT, for every request id sent."""
    return msg.request_status(msg.decode_requests(_read(spark, root, "request_topic")), _latest(spark, root))


def response_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from each answered request's first request message to its latest response message."""
    return msg.response_latency(_read(spark, root, "request_topic"), _latest(spark, root))


def keyed_result_table(spark: SparkSession, root: str) -> DataFrame:
    """Response messages written as a stream into the keyed result table, one row per id."""
    pin_session(spark)
    checkpoint_root(spark)
    return jobs.keyed_result_table(spark, table_path(root, "response_topic"),
                                   work_dir(spark, root, "keyed_result_table"))


def answer_requests_in_time(spark: SparkSession, root: str, limit: str = "10 seconds") -> DataFrame:
    """Each request with its answer, or a timeout if none came within the limit, as a stream over both topics finds them."""
    pin_session(spark)
    checkpoint_root(spark)
    return state.answer_requests(spark, table_path(root, "request_topic"), table_path(root, "response_topic"),
                                 work_dir(spark, root, f"answers_within_{limit.replace(' ', '_')}"), limit)


def grade_served_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each served prediction beside the delay class that its flight then had."""
    results = msg.keyed_results(msg.result_rows_from_responses(_read(spark, root, "response_topic")))
    return monitoring.grade_predictions(results, _read(spark, root, "flights"))


def training_serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """Every classifier input compared between training flights and the latest message of each request."""
    sent = msg.request_ids(msg.decode_requests(_read(spark, root, "request_topic")))
    inputs = [F.col(c) for c in ("DepDelay", "Distance", "DayOfMonth", "DayOfYear", "Carrier", "Origin", "Dest")]
    requests = msg.latest_per_id(sent, "UUID", "offset", [*inputs, (F.col("DayOfWeek") + 1).alias("DayOfWeek")])
    return monitoring.input_skew(flight_features(_read(spark, root, "flights")), requests)


# ---- DuckDB statements ----

_OBJ = "(json_valid(v) AND json_type(v::JSON) = 'OBJECT')"

_DECODED_SQL = (
    "WITH raw AS (SELECT \"offset\" AS off, CASE WHEN utf8_valid THEN decode(value) END AS v FROM "
    "(SELECT *, TRY(decode(value)) IS NOT NULL AS utf8_valid FROM request_topic)), "
    f"obj AS (SELECT off, CASE WHEN v IS NOT NULL AND {_OBJ} THEN v::JSON END AS j FROM raw), "
    "f AS (SELECT off AS \"offset\", j IS NOT NULL AS ok, "
    "CASE WHEN json_type(j, '$.UUID') = 'VARCHAR' THEN j->>'$.UUID' END AS UUID, "
    "CASE WHEN json_type(j, '$.Carrier') = 'VARCHAR' THEN j->>'$.Carrier' END AS Carrier, "
    "CASE WHEN json_type(j, '$.DayOfMonth') IN ('UBIGINT','BIGINT') THEN TRY_CAST(j->>'$.DayOfMonth' AS INTEGER) END AS DayOfMonth, "
    "CASE WHEN json_type(j, '$.DayOfWeek') IN ('UBIGINT','BIGINT') THEN TRY_CAST(j->>'$.DayOfWeek' AS INTEGER) END AS DayOfWeek, "
    "CASE WHEN json_type(j, '$.DayOfYear') IN ('UBIGINT','BIGINT') THEN TRY_CAST(j->>'$.DayOfYear' AS INTEGER) END AS DayOfYear, "
    "CASE WHEN json_type(j, '$.DepDelay') IN ('UBIGINT','BIGINT','DOUBLE') THEN TRY_CAST(j->>'$.DepDelay' AS DOUBLE) END AS DepDelay, "
    "CASE WHEN json_type(j, '$.Dest') = 'VARCHAR' THEN j->>'$.Dest' END AS Dest, "
    "CASE WHEN json_type(j, '$.Distance') IN ('UBIGINT','BIGINT','DOUBLE') THEN TRY_CAST(j->>'$.Distance' AS DOUBLE) END AS Distance, "
    "CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' AND regexp_full_match(j->>'$.FlightDate', '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(j->>'$.FlightDate' AS DATE) END AS FlightDate, "
    "CASE WHEN json_type(j, '$.FlightNum') = 'VARCHAR' THEN j->>'$.FlightNum' END AS FlightNum, "
    "CASE WHEN json_type(j, '$.Origin') = 'VARCHAR' THEN j->>'$.Origin' END AS Origin, "
    "CASE WHEN json_type(j, '$.Timestamp') = 'VARCHAR' THEN TRY_CAST(j->>'$.Timestamp' AS TIMESTAMP) END AS Timestamp "
    "FROM obj) "
    "SELECT \"offset\", UUID, Carrier, DayOfMonth, DayOfWeek, DayOfYear, DepDelay, Dest, Distance, FlightDate, "
    "FlightNum, Origin, Timestamp, CASE WHEN NOT ok THEN 'corrupt' WHEN UUID IS NULL OR UUID = '' THEN 'missing_id' "
    "WHEN Carrier IS NULL OR Origin IS NULL OR Dest IS NULL OR FlightDate IS NULL OR DepDelay IS NULL "
    "OR Distance IS NULL OR DayOfMonth IS NULL OR DayOfWeek IS NULL OR DayOfYear IS NULL THEN 'missing_input' "
    "END AS reject_reason FROM f")

VALIDATE_REQUEST_STREAM_SQL = _DECODED_SQL

REJECT_REASON_COUNTS_SQL = (
    f"SELECT coalesce(reject_reason, 'accepted') AS reason, count(*) AS messages FROM ({_DECODED_SQL}) "
    "GROUP BY coalesce(reject_reason, 'accepted')")

DEDUPE_REQUEST_MESSAGES_SQL = (
    f"SELECT d.UUID, min(d.\"offset\") AS first_offset, max(d.\"offset\") AS last_offset, count(*) AS copies, "
    f"count(DISTINCT t.value) = 1 AS same_value FROM ({_DECODED_SQL}) d JOIN request_topic t ON t.\"offset\" = d.\"offset\" "
    "WHERE d.reject_reason IS NULL OR d.reject_reason NOT IN ('corrupt', 'missing_id') GROUP BY d.UUID")

_RESPONSES_SQL = (
    "WITH raw AS (SELECT \"offset\" AS off, timestamp AT TIME ZONE 'UTC' AS ts, CASE WHEN TRY(decode(key)) IS NOT NULL THEN decode(key) END AS k, "
    "CASE WHEN TRY(decode(value)) IS NOT NULL THEN decode(value) END AS v FROM response_topic), "
    f"obj AS (SELECT off, ts, k, v::JSON AS j FROM raw WHERE v IS NOT NULL AND {_OBJ}), "
    "ids AS (SELECT *, CASE WHEN k IS NOT NULL AND k <> '' THEN k WHEN json_type(j, '$.UUID') = 'VARCHAR' "
    "THEN j->>'$.UUID' END AS id FROM obj), "
    "latest AS (SELECT * FROM ids WHERE id IS NOT NULL AND id <> '' "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY off DESC) = 1) ")

_LATEST_FIELDS = (
    "id AS UUID, CASE WHEN json_type(j, '$.Prediction') IN ('UBIGINT','BIGINT','DOUBLE') "
    "THEN TRY_CAST(j->>'$.Prediction' AS DOUBLE) END AS Prediction")

_LABEL = ("CASE Prediction WHEN 0 THEN 'early' WHEN 1 THEN 'slightly early' WHEN 2 THEN 'slightly late' "
          "WHEN 3 THEN 'very late' END")

TRACK_LATEST_RESPONSES_SQL = (
    _RESPONSES_SQL + f"SELECT {_LATEST_FIELDS}, CASE WHEN json_type(j, '$.Route') = 'VARCHAR' THEN j->>'$.Route' END "
    "AS Route, off AS \"offset\", ts AS timestamp FROM latest")

DELAY_CLASS_NAMES_SQL = _RESPONSES_SQL + f"SELECT UUID, Prediction, {_LABEL} AS label FROM (SELECT {_LATEST_FIELDS} FROM latest)"

PREDICTION_DISTRIBUTION_SQL = (
    _RESPONSES_SQL + f"SELECT Prediction, count(*) AS count FROM (SELECT {_LATEST_FIELDS} FROM latest) GROUP BY Prediction")

DAILY_PREDICTION_SUMMARY_SQL = (
    _RESPONSES_SQL + f"SELECT day, Prediction, {_LABEL} AS label, count(*) AS requests FROM (SELECT {_LATEST_FIELDS}, "
    "CASE WHEN json_type(j, '$.Timestamp') = 'VARCHAR' THEN CAST(TRY_CAST(j->>'$.Timestamp' AS TIMESTAMP) AS DATE) END "
    "AS day FROM latest) GROUP BY day, Prediction")

REQUEST_STATUS_SQL = (
    _RESPONSES_SQL + f", asked AS (SELECT DISTINCT UUID FROM ({_DECODED_SQL}) WHERE reject_reason IS NULL "
    "OR reject_reason NOT IN ('corrupt', 'missing_id')), ans AS (SELECT " + _LATEST_FIELDS + " FROM latest) "
    "SELECT a.UUID, CASE WHEN ans.UUID IS NOT NULL THEN 'OK' ELSE 'WAIT' END AS status, ans.Prediction "
    "FROM asked a LEFT JOIN ans ON a.UUID = ans.UUID")

KEYED_RESULT_TABLE_SQL = (
    _RESPONSES_SQL + "SELECT id AS uuid, "
    + ", ".join(f"CASE WHEN json_type(j, '$.{src}') = 'VARCHAR' THEN j->>'$.{src}' END AS {dst}"
                for src, dst in (("Origin", "origin"), ("Dest", "dest"), ("Carrier", "carrier")))
    + ", CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' AND regexp_full_match(j->>'$.FlightDate', "
      "'[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(j->>'$.FlightDate' AS DATE) END AS flight_date, "
      "CASE WHEN json_type(j, '$.FlightNum') = 'VARCHAR' THEN j->>'$.FlightNum' END AS flight_num, "
    + ", ".join(f"CASE WHEN json_type(j, '$.{src}') IN ('UBIGINT','BIGINT','DOUBLE') THEN TRY_CAST(j->>'$.{src}' AS DOUBLE) "
                f"END AS {dst}" for src, dst in (("DepDelay", "dep_delay"), ("Distance", "distance")))
    + ", CASE WHEN json_type(j, '$.Route') = 'VARCHAR' THEN j->>'$.Route' END AS route, "
      "CASE WHEN json_type(j, '$.Prediction') IN ('UBIGINT','BIGINT','DOUBLE') THEN TRY_CAST(j->>'$.Prediction' AS DOUBLE) "
      "END AS prediction, CASE WHEN json_type(j, '$.Timestamp') = 'VARCHAR' THEN TRY_CAST(j->>'$.Timestamp' AS TIMESTAMP) "
      "END AS timestamp FROM latest")

ANSWER_REQUESTS_IN_TIME_SQL = (
    _RESPONSES_SQL + f", asked AS (SELECT d.UUID, min_by(t.timestamp AT TIME ZONE 'UTC', d.\"offset\") AS sent FROM ({_DECODED_SQL}) d "
    "JOIN request_topic t ON t.\"offset\" = d.\"offset\" WHERE d.UUID IS NOT NULL AND d.UUID <> '' GROUP BY d.UUID), "
    f"answers AS (SELECT {_LATEST_FIELDS}, off, ts FROM ids WHERE id IS NOT NULL AND id <> '') "
    "SELECT a.UUID, a.sent, CASE WHEN count(r.off) > 0 THEN 'OK' ELSE 'TIMEOUT' END AS status, arg_min_null(r.Prediction, r.off) AS Prediction, "
    "arg_min_null(r.ts, r.off) AS answered FROM asked a LEFT JOIN answers r ON r.UUID = a.UUID AND r.ts >= a.sent AND r.ts <= a.sent + INTERVAL 10 SECOND "
    "GROUP BY a.UUID, a.sent")

RESPONSE_LATENCY_SQL = (
    _RESPONSES_SQL + f", asked AS (SELECT d.UUID, min(t.timestamp AT TIME ZONE 'UTC') AS requested_at FROM "
    f"({_DECODED_SQL}) d JOIN request_topic t ON t.\"offset\" = d.\"offset\" WHERE d.UUID IS NOT NULL AND d.UUID <> '' "
    "GROUP BY d.UUID) SELECT a.UUID, a.requested_at, l.ts AS responded_at, "
    "(epoch_us(l.ts) - epoch_us(a.requested_at)) / 1000000.0 AS latency_seconds FROM asked a JOIN latest l ON l.id = a.UUID")

GRADE_SERVED_PREDICTIONS_SQL = (
    "SELECT UUID, Prediction, flights, ActualClass, Prediction = ActualClass AS correct FROM ("
    "SELECT r.uuid AS UUID, any_value(r.prediction) AS Prediction, count(f.class) AS flights, "
    "CASE WHEN min(f.class) = max(f.class) THEN min(f.class) END AS ActualClass "
    f"FROM ({KEYED_RESULT_TABLE_SQL}) r LEFT JOIN (SELECT *, CAST({delay_bucket_sql('ArrDelay')} AS DOUBLE) AS class, "
    f"{flight_date_sql()} AS day FROM (SELECT DISTINCT * FROM flights) WHERE ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)) f "
    "ON f.Carrier = r.carrier AND f.Origin = r.origin AND f.Dest = r.dest AND f.day = r.flight_date "
    "AND (coalesce(r.flight_num, '') = '' OR f.FlightNum = r.flight_num) GROUP BY r.uuid)")


def _input_skew_sql(name: str) -> str:
    numeric = name in NUMERIC_INPUTS
    present = f"({name} IS NOT NULL" + (f" AND NOT isnan(CAST({name} AS DOUBLE)))" if numeric else ")")
    missing = f"SELECT avg(CASE WHEN {present} THEN 0.0 ELSE 1.0 END) FROM"
    mean = f"SELECT avg(CAST({name} AS DOUBLE)) FROM {{}} WHERE {present}" if numeric else "CAST(NULL AS DOUBLE)"
    unseen = ("CAST(NULL AS DOUBLE)" if numeric else
              f"SELECT avg(CASE WHEN q.{name} IN (SELECT t.{name} FROM t WHERE t.{name} IS NOT NULL) THEN 0.0 ELSE 1.0 END) "
              f"FROM q WHERE q.{name} IS NOT NULL")
    return (f"SELECT '{name}' AS input, ({missing} t) AS training_missing, ({missing} q) AS request_missing, "
            f"({mean.format('t')}) AS training_mean, ({mean.format('q')}) AS request_mean, ({unseen}) AS unseen_share")


TRAINING_SERVING_SKEW_SQL = (
    f"WITH t AS (SELECT *, Origin || '-' || Dest AS Route FROM ({flight_features_sql()})), "
    f"q AS (SELECT * REPLACE (DayOfWeek + 1 AS DayOfWeek), Origin || '-' || Dest AS Route FROM ({_DECODED_SQL}) "
    "WHERE UUID IS NOT NULL AND UUID <> '' QUALIFY row_number() OVER (PARTITION BY UUID ORDER BY \"offset\" DESC) = 1) "
    + " UNION ALL ".join(map(_input_skew_sql, (*NUMERIC_INPUTS, *CATEGORY_COLUMNS))))
