"""Plan shape: native expressions only, broadcast of the route table, pruned scans."""

from __future__ import annotations

import pytest

from contrail.queries import exploration, features, messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    features.flight_features, features.flight_timestamps, features.category_indexes, exploration.airplane_flights,
    exploration.search_flights, messages.reject_reason_counts,
    messages.request_status,
])
def test_no_python_evaluation(spark, tiny, query):
    plan = _plan(query(spark, tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(exploration.flights_by_month(spark, tiny))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "Year" in schema and "Month" in schema and "Carrier" not in schema


def test_command_line_lists_every_job():
    from contrail.__main__ import jobs
    names = set(jobs())
    assert {"compute_route_distances", "search_flights", "score_request_stream", "train_delay_classifier"} <= names
    assert "classifier_path" not in names and len(names) >= 59


def test_latest_per_id_combines_map_side_without_windows(spark, tiny):
    plan = _plan(messages.delay_class_names(spark, tiny))
    assert "partial_max_by" in plan and "RowNumber" not in plan and "row_number" not in plan


def test_pages_are_top_k(spark, tiny):
    assert "TakeOrderedAndProject" in _plan(exploration.search_flights(spark, tiny, start=30))
    assert "TakeOrderedAndProject" in _plan(exploration.search_airplanes(spark, tiny, start=5))


def test_command_line_runs_a_job(spark, tiny, capsys, scratch):
    from contrail.__main__ import main
    assert main(["run", "list_carriers", tiny, "--show", "0"]) == 0
    assert int(capsys.readouterr().out.strip()) == spark.read.parquet(f"{tiny}/flights.parquet") \
        .select("Carrier").distinct().count()
    assert main(["run", "flights_by_month", tiny, "--output", f"{scratch}/months"]) == 0
    assert spark.read.parquet(f"{scratch}/months").count() > 0
    assert main(["run", "no_such_job", tiny]) == 2
