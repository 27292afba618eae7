"""Message decoding, reject reasons, latest-per-id views and request status."""

from __future__ import annotations

import json
from datetime import datetime

from contrail.operators import messages as msg

TOPIC = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _request(**fields):
    base = {"Carrier": "AA", "DayOfMonth": 25, "DayOfWeek": 6, "DayOfYear": 360, "DepDelay": 5.0, "Dest": "SFO",
            "Distance": 2139.0, "FlightDate": "2016-12-25", "FlightNum": None, "Origin": "ATL",
            "Timestamp": "2016-12-20T10:00:00.123456", "UUID": "u-1"}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...}).encode()


def _topic(spark, values, keys=None):
    keys = keys or [None] * len(values)
    rows = [(k, v, "t", 0, i, datetime(2016, 12, 20), 0) for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(rows, TOPIC)


def test_reject_reasons(spark):
    # Made-up messages for the test: valid, corrupt in several ways, id-less and incomplete.
    values = [_request(), b"nope", b'{"Carrier": "AA"', b"\xff\xfe\x00", b"[1, 2]", b'{"Hello": "World!"}',
              _request(UUID=""), _request(DepDelay=None), _request(Distance="far"), _request(DayOfMonth=3.5),
              _request(FlightNum="12", Prediction=2.0)]
    out = msg.decode_requests(_topic(spark, values)).orderBy("offset").collect()
    assert [r["reject_reason"] for r in out] == [
        None, "corrupt", "corrupt", "corrupt", "corrupt", "missing_id", "missing_id", "missing_input",
        "missing_input", "missing_input", None]
    assert out[0]["Timestamp"] == datetime(2016, 12, 20, 10, 0, 0, 123456)
    assert out[1]["Carrier"] is None and out[1]["UUID"] is None
    counts = {r["reason"]: r["messages"] for r in msg.reject_reason_counts(msg.decode_requests(
        _topic(spark, values))).collect()}
    assert sum(counts.values()) == len(values) and counts["accepted"] == 2


def test_latest_response_and_status(spark):
    # Made-up responses: two for u-1 (the later one wins), one keyless, one for an id never asked.
    responses = _topic(spark, [
        _request(UUID="u-1", Prediction=1.0, Route="ATL-SFO"),
        _request(UUID="u-1", Prediction=3.0, Route="ATL-SFO"),
        _request(UUID="u-9", Prediction=0.0),
        b'{"Route":null,"Prediction":',
    ], keys=[b"u-1", b"u-1", b"", None])
    latest = {r["UUID"]: r for r in msg.latest_responses(responses).collect()}
    assert set(latest) == {"u-1", "u-9"} and latest["u-1"]["Prediction"] == 3.0 and latest["u-1"]["offset"] == 1
    requests = msg.decode_requests(_topic(spark, [_request(UUID="u-1"), _request(UUID="u-2"), _request(UUID="u-2"),
                                                  b"junk"]))
    status = {r["UUID"]: (r["status"], r["Prediction"]) for r in
              msg.request_status(requests, msg.latest_responses(responses)).collect()}
    assert status == {"u-1": ("OK", 3.0), "u-2": ("WAIT", None)}


def test_dedupe_counts_replays(spark):
    same = _request(UUID="u-5")
    topic = _topic(spark, [same, _request(UUID="u-6"), same, _request(UUID="u-6", DepDelay=9.0), b"bad"])
    got = {r["UUID"]: (r["first_offset"], r["last_offset"], r["copies"], r["same_value"])
           for r in msg.dedupe_request_messages(topic).collect()}
    assert got == {"u-5": (0, 2, 2, True), "u-6": (1, 3, 2, False)}


def test_keyed_results_take_the_largest_offset(spark):
    topic = _topic(spark, [_request(UUID="u-1", Prediction=1.0, Route="ATL-SFO"),
                           _request(UUID="u-1", Prediction=2.0, Route="ATL-SFO", DepDelay=7.0)], keys=[b"u-1", b"u-1"])
    rows = msg.keyed_results(msg.result_rows_from_responses(topic)).collect()
    assert len(rows) == 1 and rows[0]["prediction"] == 2.0 and rows[0]["dep_delay"] == 7.0
    assert list(rows[0].asDict()) == list(msg.RESULT_COLUMNS)


def test_mistyped_fields_decode_as_null(spark):
    # Made-up message with a number for a text field, text for a number and a fraction for a whole number.
    value = _request(Carrier=5, DepDelay="5.0", DayOfYear=3.5, Distance=1e3, DayOfMonth=25)
    row = msg.decode_requests(_topic(spark, [value])).first()
    assert row["Carrier"] is None and row["DepDelay"] is None and row["DayOfYear"] is None
    assert row["Distance"] == 1000.0 and row["DayOfMonth"] == 25 and row["reject_reason"] == "missing_input"
    special = msg.decode_requests(_topic(spark, [_request(DepDelay="NaN"), _request(Distance="Infinity")])).collect()
    assert special[0]["DepDelay"] is None and special[1]["Distance"] is None


def test_response_messages_round_trip(spark, tiny):
    from pyspark.sql import functions as F

    from contrail.sources.tables import read_table
    decoded = msg.decode_requests(read_table(spark, tiny, "request_topic")).where("reject_reason IS NULL")
    # A fixed rule stands in for the model: class 3 for large departure delays, else class 1.
    scored = decoded.drop("reject_reason").withColumn(
        "Prediction", F.when(F.col("DepDelay") >= 30, 3.0).otherwise(1.0))
    messages = msg.response_messages(scored).select(
        "key", "value", F.lit("responses").alias("topic"), F.lit(0).alias("partition"),
        "offset", "timestamp",
        F.lit(0).alias("timestampType"))
    back = {r["uuid"]: r for r in msg.result_rows_from_responses(messages).collect()}
    direct = {r["uuid"]: r for r in msg.result_rows_from_scored(scored).collect()}
    assert back.keys() == direct.keys() and len(back) > 0
    for uuid, row in direct.items():
        assert back[uuid].asDict() == row.asDict()
