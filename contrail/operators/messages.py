"""Request and response messages: decoding, validation and latest-per-id views.

A topic is any DataFrame with the message columns ``key, value, topic, partition,
offset, timestamp``, read in batch or as a stream. Latest-per-id views are aggregates
(``max_by`` on the offset), which combine map-side, so an id repeated many times never
gathers its messages in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.dates import exact_iso_date, iso_local_timestamp
from contrail.functions.labels import delay_class_name
from contrail.functions.text import route_key

REQUEST_MESSAGE_SCHEMA = T.StructType([
    T.StructField("Carrier", T.StringType()),
    T.StructField("DayOfMonth", T.IntegerType()),
    T.StructField("DayOfWeek", T.IntegerType()),
    T.StructField("DayOfYear", T.IntegerType()),
    T.StructField("DepDelay", T.DoubleType()),
    T.StructField("Dest", T.StringType()),
    T.StructField("Distance", T.DoubleType()),
    T.StructField("FlightDate", T.StringType()),
    T.StructField("FlightNum", T.StringType()),
    T.StructField("Origin", T.StringType()),
    T.StructField("Timestamp", T.StringType()),
    T.StructField("UUID", T.StringType()),
])

RESPONSE_MESSAGE_SCHEMA = T.StructType(REQUEST_MESSAGE_SCHEMA.fields + [
    T.StructField("Route", T.StringType()),
    T.StructField("Prediction", T.DoubleType()),
])

#: Request fields without which a message cannot be scored.
MODEL_INPUT_FIELDS = ("Carrier", "Origin", "Dest", "FlightDate", "DepDelay", "Distance",
                      "DayOfMonth", "DayOfWeek", "DayOfYear")

DECODED_COLUMNS = ("offset", "UUID", "Carrier", "DayOfMonth", "DayOfWeek", "DayOfYear", "DepDelay", "Dest",
                   "Distance", "FlightDate", "FlightNum", "Origin", "Timestamp", "reject_reason")

REJECT_CORRUPT = "corrupt"
REJECT_MISSING_ID = "missing_id"
REJECT_MISSING_INPUT = "missing_input"


def json_value(text: Column) -> Column:
    """The one JSON value that a text holds, as VARIANT; null if it holds none, or anything after it.

    The parser stops after a value and ignores the rest, so the text is parsed inside an
    array, where the rest is an error. Only a text that closes the array itself could
    pass; one that may do so is parsed inside an object as well. Objects that repeat a
    key are refused.
    """
    inside = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    closes = text.rlike(r"[\]}\"0-9a-z]\s*\]")
    whole = F.when(closes, F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()).otherwise(True)
    single = F.try_variant_get(inside, "$[1]", "variant").isNull()
    return F.when(whole & single, F.try_variant_get(inside, "$[0]", "variant"))


def json_object(value: Column) -> tuple[Column, Column]:
    """(text, is_object): the value as text, and whether it is UTF-8 holding one JSON object."""
    text = value.cast("string")
    is_object = F.is_valid_utf8(text) & F.schema_of_variant(json_value(text)).startswith("OBJECT")
    return text, F.coalesce(is_object, F.lit(False))


def archived(messages: DataFrame, topic: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages (``key, value, partition, offset, timestamp``) with all columns of a topic, as file topics hold them."""
    return messages.select("key", F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"),
                           F.col("partition").cast("int").alias("partition"), "offset", "timestamp", F.lit(0).alias("timestampType"), *keep)


def _parse_schema(schema: T.StructType) -> T.StructType:
    """The schema handed to ``from_json``: text fields as VARIANT, so their JSON type stays visible."""
    return T.StructType([T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType)
                                       else f.dataType) for f in schema.fields])


def parse_fields(text: Column, schema: T.StructType) -> Column:
    """Parse a JSON text once into the schema's fields; text fields stay VARIANT (see ``typed_fields``)."""
    return F.from_json(text, _parse_schema(schema))


def typed_fields(parsed: Column, schema: T.StructType) -> list[Column]:
    """The schema's fields of a parsed column, each holding a value only when its JSON type fits.

    ``from_json`` already leaves numbers of the wrong JSON type null (a fraction or a
    string for a whole-number field, a string for a decimal field); it would turn a
    number into text for a text field, so text fields are read as VARIANT and kept only
    when they hold a JSON string. ``parsed`` should be a column of its own (not an
    inline ``from_json``), so that Catalyst parses each message once.
    """
    fields = []
    for f in schema.fields:
        node = parsed[f.name]
        if isinstance(f.dataType, T.StringType):
            node = F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))
        elif isinstance(f.dataType, T.DoubleType):
            # The reader also accepts the strings "NaN" and "Infinity"; JSON numbers are finite.
            node = F.when(~F.isnan(node) & (F.abs(node) != F.lit(float("inf"))), node)
        fields.append(node.alias(f.name))
    return fields


def decode_requests(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every request message into typed fields and a reject reason.

    Corrupt messages (not UTF-8 JSON holding an object) keep null fields. Fields of the
    wrong JSON type decode as null; an incoming ``Prediction`` is dropped.
    """
    text, ok = json_object(F.col("value"))
    parsed = topic.select("offset", "partition", F.col("timestamp").alias("message_time"), *keep,
                          ok.alias("_ok"), parse_fields(text, REQUEST_MESSAGE_SCHEMA).alias("_p"))
    fields = dict(zip(REQUEST_MESSAGE_SCHEMA.fieldNames(), typed_fields(F.col("_p"), REQUEST_MESSAGE_SCHEMA)))

    def field(name: str) -> Column:
        return F.when(F.col("_ok"), fields[name])

    decoded = parsed.select(
        "offset", "partition", "message_time", *keep, "_ok",
        field("UUID").alias("UUID"), field("Carrier").alias("Carrier"),
        field("DayOfMonth").alias("DayOfMonth"), field("DayOfWeek").alias("DayOfWeek"),
        field("DayOfYear").alias("DayOfYear"), field("DepDelay").alias("DepDelay"),
        field("Dest").alias("Dest"), field("Distance").alias("Distance"),
        exact_iso_date(field("FlightDate")).alias("FlightDate"), field("FlightNum").alias("FlightNum"),
        field("Origin").alias("Origin"), iso_local_timestamp(field("Timestamp")).alias("Timestamp"),
    )
    missing_input = F.lit(False)
    for name in MODEL_INPUT_FIELDS:
        missing_input = missing_input | F.col(name).isNull()
    reason = (F.when(~F.col("_ok"), F.lit(REJECT_CORRUPT))
              .when(F.col("UUID").isNull() | (F.col("UUID") == ""), F.lit(REJECT_MISSING_ID))
              .when(missing_input, F.lit(REJECT_MISSING_INPUT)))
    return decoded.withColumn("reject_reason", reason).drop("_ok")


def reject_reason_counts(decoded: DataFrame) -> DataFrame:
    return (decoded.groupBy(F.coalesce("reject_reason", F.lit("accepted")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages")))


def request_ids(decoded: DataFrame) -> DataFrame:
    """Messages that hold a JSON object with a non-empty id (reject reasons other than
    corrupt and missing_id do not matter).

    The test is stated on ``UUID`` alone (it is null for corrupt messages), so the
    predicate Catalyst pushes below the decode parses only the id, not every field.
    """
    return decoded.where(F.col("UUID").isNotNull() & (F.col("UUID") != ""))


def dedupe_request_messages(topic: DataFrame) -> DataFrame:
    """One row per request id: first and last offset, copies, and whether all copies are identical."""
    decoded = request_ids(decode_requests(topic, keep=("value",)))
    return (decoded.groupBy("UUID").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies"),
        (F.min("value") == F.max("value")).alias("same_value")))


def response_fields(topic: DataFrame) -> DataFrame:
    """Decode response messages: the id (key text, else the value's UUID) and every field.

    Messages that are not a JSON object, or that carry no id, are skipped.
    """
    text, ok = json_object(F.col("value"))
    parsed = topic.where(ok).select("offset", "partition", "timestamp", F.col("key").cast("string").alias("_key"),
                                    parse_fields(text, RESPONSE_MESSAGE_SCHEMA).alias("_p"))
    typed = parsed.select("offset", "partition", "timestamp", "_key",
                          F.struct(*typed_fields(F.col("_p"), RESPONSE_MESSAGE_SCHEMA)).alias("m"))
    uuid = F.when(F.col("_key").isNotNull() & (F.col("_key") != ""), F.col("_key")).otherwise(F.col("m.UUID"))
    return (typed.withColumn("id", uuid)
            .where(F.col("id").isNotNull() & (F.col("id") != "")))


def latest_per_id(decoded: DataFrame, id_col: str, seq_col: str, payload: list[Column]) -> DataFrame:
    """For each id, the payload of the row with the largest sequence number."""
    bundle = F.struct(*payload)
    return (decoded.groupBy(id_col)
            .agg(F.max_by(bundle, F.col(seq_col)).alias("_latest"))
            .select(F.col(id_col), "_latest.*"))


def response_rows(topic: DataFrame) -> DataFrame:
    """Each response message that has an id: UUID, Prediction, Route, offset, timestamp and request time."""
    return response_fields(topic).select(
        F.col("id").alias("UUID"), F.col("m.Prediction").alias("Prediction"), F.col("m.Route").alias("Route"), "offset", "timestamp",
        iso_local_timestamp(F.col("m.Timestamp")).alias("RequestTime"))


def latest_responses(topic: DataFrame) -> DataFrame:
    """The latest response per request id, with the columns of :func:`response_rows`."""
    rows = response_rows(topic)
    return latest_per_id(rows, "UUID", "offset", [F.col(c) for c in rows.columns if c != "UUID"])


def delay_class_names(latest: DataFrame) -> DataFrame:
    return latest.select("UUID", "Prediction", delay_class_name(F.col("Prediction")).alias("label"))


def prediction_distribution(latest: DataFrame) -> DataFrame:
    return latest.groupBy("Prediction").agg(F.count(F.lit(1)).alias("count"))


def daily_prediction_summary(latest: DataFrame) -> DataFrame:
    return (latest.groupBy(F.to_date("RequestTime").alias("day"), "Prediction")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select("day", "Prediction", delay_class_name(F.col("Prediction")).alias("label"), "requests"))


def request_status(decoded_requests: DataFrame, latest: DataFrame) -> DataFrame:
    """OK with the latest prediction for every requested id that has a response, else WAIT."""
    asked = request_ids(decoded_requests).select("UUID").distinct()
    answers = latest.select("UUID", "Prediction", F.lit(True).alias("_answered"))
    joined = asked.join(answers, "UUID", "left")
    return joined.select("UUID", F.when(F.col("_answered"), F.lit("OK")).otherwise(F.lit("WAIT")).alias("status"),
                         "Prediction")


RESULT_COLUMNS = ("uuid", "origin", "dest", "carrier", "flight_date", "flight_num", "dep_delay", "distance",
                  "route", "prediction", "timestamp")


def result_rows_from_responses(topic: DataFrame) -> DataFrame:
    """Each response message as a keyed result row (eleven snake_case columns) plus its offset."""
    fields = response_fields(topic)
    return fields.select(
        F.col("id").alias("uuid"), F.col("m.Origin").alias("origin"), F.col("m.Dest").alias("dest"),
        F.col("m.Carrier").alias("carrier"), exact_iso_date(F.col("m.FlightDate")).alias("flight_date"),
        F.col("m.FlightNum").alias("flight_num"), F.col("m.DepDelay").alias("dep_delay"),
        F.col("m.Distance").alias("distance"), F.col("m.Route").alias("route"),
        F.col("m.Prediction").alias("prediction"),
        iso_local_timestamp(F.col("m.Timestamp")).alias("timestamp"), F.col("offset"))


def result_rows_from_scored(scored: DataFrame) -> DataFrame:
    """Scored decoded requests as keyed result rows plus their offset."""
    return scored.select(
        F.col("UUID").alias("uuid"), F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
        F.col("Carrier").alias("carrier"), F.col("FlightDate").alias("flight_date"),
        F.col("FlightNum").alias("flight_num"), F.col("DepDelay").alias("dep_delay"),
        F.col("Distance").alias("distance"), route_key(F.col("Origin"), F.col("Dest")).alias("route"),
        F.col("Prediction").alias("prediction"), F.col("Timestamp").alias("timestamp"), F.col("offset"))


def keyed_results(rows: DataFrame) -> DataFrame:
    """The keyed result table: per uuid, the row with the largest offset."""
    payload = [F.col(c) for c in RESULT_COLUMNS if c != "uuid"]
    return latest_per_id(rows, "uuid", "offset", payload).select(*RESULT_COLUMNS)


def response_messages(scored: DataFrame) -> DataFrame:
    """Scored requests as keyed response messages: key = UUID bytes, value = JSON."""
    body = F.struct(
        "Carrier", "DayOfMonth", "DayOfWeek", "DayOfYear", "DepDelay", "Dest", "Distance",
        F.date_format("FlightDate", "yyyy-MM-dd").alias("FlightDate"), "FlightNum", "Origin",
        F.date_format("Timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("Timestamp"), "UUID",
        route_key(F.col("Origin"), F.col("Dest")).alias("Route"), "Prediction")
    return scored.select(F.col("UUID").cast("binary").alias("key"), F.to_json(body).cast("binary").alias("value"),
                         "partition", "offset", F.current_timestamp().alias("timestamp"))


def response_latency(request_topic: DataFrame, latest: DataFrame) -> DataFrame:
    """Per answered request id, the time from its first request message to its latest response.

    Request ids come from messages holding a JSON object with a non-empty id; the first
    request message time is a ``min`` per id (combined map-side), joined on the id with
    the latest response per id.
    """
    asked = (request_ids(decode_requests(request_topic))
             .groupBy("UUID").agg(F.min("message_time").alias("requested_at")))
    answered = latest.select("UUID", F.col("timestamp").alias("responded_at"))
    joined = asked.join(answered, "UUID")
    seconds = (F.unix_micros("responded_at") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)
    return joined.select("UUID", "requested_at", "responded_at", seconds.alias("latency_seconds"))
