"""The stores behind the web pages: what a lookup reads, pages that go on from the last row, deliveries and versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from contrail.operators import search
from contrail.plans import flight_store, registry_index
from contrail.plans.features import replace_table
from contrail.plans.flight_store import open_flight_store, publish_flight_store
from contrail.plans.summaries import deliver_flights, flight_summaries
from contrail.queries import stores
from contrail.sources.tables import read_table
from contrail.sources.versions import current_version, publish_version
from tests.oracle import assert_same, duck, spark_rows


def rows_scanned(df) -> int:
    """Rows that the scans of a plan gave out."""
    df.collect()
    plans, total = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif kind == "FileSourceScanExec":
            total += plan.metrics().apply("numOutputRows").value()
        else:
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return total


@pytest.fixture(scope="module")
def flights(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.1"), "flights")


@pytest.fixture(scope="module")
def store(spark, flights, tmp_path_factory):
    return publish_flight_store(flights, str(tmp_path_factory.mktemp("flight-store")))


def test_lookups_read_a_small_share_of_the_store(flights, store):
    total = flights.count()
    some = flights.where("TailNum is not null").orderBy(F.desc("FlightDate"), "Carrier", "FlightNum").first()
    last = store.pages().agg(F.max("page")).first()[0]
    assert last == -(-total // 15)
    reads = {
        "flight": store.flight(some["Carrier"], some["FlightDate"], some["FlightNum"]), "airplane": store.airplane(some["TailNum"]),
        "first page": store.page(1), "last page": store.page(last),
        "route's day": store.flights().where((F.col("Origin") == some["Origin"]) & (F.col("Dest") == some["Dest"]) & (F.col("FlightDate") == some["FlightDate"]))}
    assert {name: rows_scanned(df) <= 0.02 * total for name, df in reads.items()} == dict.fromkeys(reads, True)
    assert spark_rows(store.airplane(some["TailNum"])) == spark_rows(flights.where(F.col("TailNum") == some["TailNum"]))
    assert spark_rows(reads["flight"]) == spark_rows(search.lookup_flight(flights, some["Carrier"], some["FlightDate"], some["FlightNum"]))
    assert spark_rows(store.route_day(some["Origin"], some["Dest"], some["FlightDate"])) == spark_rows(
        search.route_day_flights(flights, some["Origin"], some["Dest"], some["FlightDate"]))
    assert spark_rows(store.page(last)) == spark_rows(search.search_flights(flights, start=15 * (last - 1)))


def test_flights_are_sorted_by_columns_alone(spark, tiny, scratch, monkeypatch):
    sorts, rank_rows = [], flight_store.rank_rows
    monkeypatch.setattr(flight_store, "rank_rows", lambda df, order: sorts.append(df.orderBy(*order)) or rank_rows(df, order))
    publish_flight_store(read_table(spark, tiny, "flights"), scratch)
    keys = sorts[0]._jdf.queryExecution().analyzed().order()
    assert {keys.apply(i).child().getClass().getSimpleName() for i in range(keys.size())} == {"AttributeReference"}


def test_the_store_holds_every_row_once_and_readers_keep_their_version(spark, odd, scratch):
    flights = read_table(spark, odd, "flights")
    old = publish_flight_store(flights.limit(20), scratch)
    new = publish_flight_store(flights.repartition(5), scratch)
    assert spark_rows(new.flights().select(*flights.columns)) == spark_rows(flights)
    assert old.flights().count() == 20 and open_flight_store(spark, scratch) == new


def test_a_failed_write_leaves_the_version_in_use(spark, scratch):
    path = publish_version(spark, scratch, lambda folder: spark.range(3).write.parquet(folder))
    with pytest.raises(ZeroDivisionError):
        publish_version(spark, scratch, lambda folder: spark.range(9).write.parquet(folder) or 1 / 0)
    assert current_version(spark, scratch) == path


@pytest.mark.parametrize("after,table", [(search.flights_after, "flights"), (search.airplanes_after, "airplanes")])
def test_pages_from_the_last_row_cover_all_rows(spark, odd, after, table):
    rows = read_table(spark, odd, table)
    criteria = {"Carrier": "aa"} if table == "flights" else {"Owner": "trust leasing"}
    rows = rows.unionByName(rows)  # every row repeated
    seen, last = [], None
    wanted = after(rows, criteria, None, 170).drop("copy").collect()
    while page := after(rows, criteria, last, 17).collect():
        seen += page
        last = page[-1].asDict()
        if len(seen) >= 170:
            break
    assert [tuple(r)[:-1] for r in seen[:len(wanted)]] == [tuple(r) for r in wanted]
    assert len({tuple(r) for r in seen}) == len(seen)


def test_deliveries_in_any_order_equal_one_count(spark, tiny, scratch):
    flights = read_table(spark, tiny, "flights")
    months = [tuple(r) for r in flights.select("Year", "Month").distinct().orderBy(F.desc("Month")).limit(4).collect()]
    of = lambda chosen: flights.where(F.concat_ws("-", "Year", "Month").isin([f"{y}-{m}" for y, m in chosen]))
    whole = spark_rows(deliver_flights(of(months), f"{scratch}/whole"))
    deliver_flights(of(months[:1]).limit(7), f"{scratch}/parts")  # replaced by the second delivery of this month
    for part in (months[2:], months[:2], months[1:2]):
        deliver_flights(of(part), f"{scratch}/parts")
    assert spark_rows(flight_summaries(spark, f"{scratch}/parts")) == whole
    deliver_flights(flights.limit(0), f"{scratch}/parts", months=months[1:])
    assert spark_rows(flight_summaries(spark, f"{scratch}/parts")) == spark_rows(deliver_flights(of(months[:1]), f"{scratch}/one"))


def test_summaries_do_not_change_when_delivered_again(spark, odd):
    for _ in range(2):
        assert_same(stores.refresh_flight_summaries(spark, odd), duck(odd), stores.REFRESH_FLIGHT_SUMMARIES_SQL)


def test_search_words_in_any_form(spark, odd, scratch):
    registry_index.publish_registry_index(read_table(spark, odd, "airplanes"), scratch)
    first = spark_rows(registry_index.rank_airplanes(spark, scratch, "kestrel leasing trust"))
    assert first and first == spark_rows(registry_index.rank_airplanes(spark, scratch, "TRUST, trust; Leasing/Kestrel"))
    assert registry_index.rank_airplanes(spark, scratch, " -- ").count() == 0


def test_readers_of_a_table_see_the_old_rows_or_the_new_ones(spark, scratch):
    table = f"swap_{os.path.basename(scratch).replace('-', '_')}.numbers"
    before = replace_table(spark.range(5), table, scratch)
    replace_table(spark.range(7), table, scratch)
    assert (before.count(), spark.table(table).count()) == (5, 7)
    with pytest.raises(Exception, match="raise_error|USER_RAISED"):
        replace_table(spark.range(9).where(F.raise_error(F.lit("stopped")).isNull()), table, scratch)
    assert spark.table(table).count() == 7
    assert replace_table(spark.range(2).selectExpr("id", "'x' AS more"), table, scratch).columns == ["id", "more"]
