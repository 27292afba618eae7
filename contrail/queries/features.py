"""Feature queries: typed features, timestamps, labels, samples, indexes and the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import features as feat
from contrail.operators import model, summaries
from contrail.plans import features as plans
from contrail.queries.sqlparts import (clock_minutes_sql, delay_bucket_sql, flight_date_sql,
                                       flight_features_sql, roll_sql, stamp_sql)
from contrail.session import pin_session, root_key, work_dir
from contrail.sources.tables import read_table


def _flights(spark: SparkSession, root: str) -> DataFrame:
    pin_session(spark)
    return read_table(spark, root, "flights")


def flight_features(spark: SparkSession, root: str) -> DataFrame:
    """Typed training features of every flight with both delays set."""
    return feat.flight_features(_flights(spark, root))


FLIGHT_FEATURES_SQL = flight_features_sql()


def flight_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled and actual departure and arrival instants of every flight, overnight arrivals rolled."""
    return feat.flight_timestamps(_flights(spark, root))


def _ts_select() -> str:
    d = flight_date_sql()
    sd = stamp_sql(d, clock_minutes_sql("CRSDepTime"))
    sa = stamp_sql(d, clock_minutes_sql("CRSArrTime"))
    ad = stamp_sql(d, clock_minutes_sql("DepTime"))
    aa = stamp_sql(d, clock_minutes_sql("ArrTime"))
    return (f"SELECT FlightDate, Carrier, FlightNum, Origin, Dest, {sd} AS sched_dep, {roll_sql(sd, sa)} AS sched_arr, "
            f"{ad} AS actual_dep, {roll_sql(ad, aa)} AS actual_arr FROM flights")


FLIGHT_TIMESTAMPS_SQL = _ts_select()


def delay_labels(spark: SparkSession, root: str) -> DataFrame:
    """The four-class arrival-delay label of every flight."""
    return feat.delay_labels(_flights(spark, root))


DELAY_LABELS_SQL = (f"SELECT FlightDate, Carrier, FlightNum, Origin, Dest, ArrDelay, "
                    f"{delay_bucket_sql('ArrDelay')} AS ArrDelayBucket FROM flights")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per arrival-delay class among the training features."""
    return summaries.label_distribution(feat.flight_features(_flights(spark, root)))


LABEL_DISTRIBUTION_SQL = (
    f"SELECT ArrDelayBucket, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM "
    f"(SELECT {delay_bucket_sql('ArrDelay')} AS ArrDelayBucket FROM flights "
    f"WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL) GROUP BY ArrDelayBucket")


def sample_flights(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 27) -> DataFrame:
    """A repeatable Bernoulli sample of the raw flights, independent of partitioning."""
    return plans.sampled_flights(pin_session(spark), root, fraction, seed)


def category_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ranked index of every carrier, airport and route value the classifier uses."""
    return summaries.category_indexes(feat.flight_features(_flights(spark, root)))


_CATEGORY_VALUES_SQL = (
    f"WITH ff AS ({flight_features_sql()}), v AS ("
    "SELECT 'Carrier' AS column_name, Carrier AS value FROM ff UNION ALL "
    "SELECT 'Origin', Origin FROM ff UNION ALL SELECT 'Dest', Dest FROM ff UNION ALL "
    "SELECT 'Route', Origin || '-' || Dest FROM ff) ")

CATEGORY_INDEXES_SQL = (
    _CATEGORY_VALUES_SQL
    + "SELECT column_name, value, count(*) AS frequency, CAST(row_number() OVER (PARTITION BY column_name "
      "ORDER BY count(*) DESC, value ASC) - 1 AS DOUBLE) AS index FROM v WHERE value IS NOT NULL "
      "GROUP BY column_name, value")


def category_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of each categorical model input and the tree bins they require."""
    return summaries.category_cardinality(feat.flight_features(_flights(spark, root)))


CATEGORY_CARDINALITY_SQL = (
    _CATEGORY_VALUES_SQL
    + "SELECT column_name, count(DISTINCT value) AS distinct_values, count(DISTINCT value) + 1 AS bins_needed "
      "FROM v GROUP BY column_name")


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nine classifier inputs and label of each training row, slot by slot."""
    return model.slot_columns(feat.flight_features(_flights(spark, root)))


FEATURE_VECTORS_SQL = (
    f"WITH ff AS ({flight_features_sql()}), "
    "r AS (SELECT *, Origin || '-' || Dest AS Route FROM ff), "
    + ", ".join(
        f"i_{c} AS (SELECT {c} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS DOUBLE) AS idx "
        f"FROM r WHERE {c} IS NOT NULL GROUP BY {c}), n_{c} AS (SELECT count(*) AS n FROM i_{c})"
        for c in ("Carrier", "Origin", "Dest", "Route"))
    + " SELECT CAST(DepDelay AS DOUBLE) AS DepDelay, CAST(Distance AS DOUBLE) AS Distance, "
      "CAST(DayOfMonth AS DOUBLE) AS DayOfMonth, CAST(DayOfWeek AS DOUBLE) AS DayOfWeek, "
      "CAST(DayOfYear AS DOUBLE) AS DayOfYear, "
    + ", ".join(f"coalesce((SELECT idx FROM i_{c} WHERE v = r.{c}), (SELECT CAST(n AS DOUBLE) FROM n_{c})) "
                f"AS {c}_index" for c in ("Carrier", "Origin", "Dest", "Route"))
    + f", {delay_bucket_sql('ArrDelay')} AS label FROM r")


def earliest_departures(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """The six training rows with the earliest scheduled departures."""
    return summaries.earliest_departures(feat.flight_features(_flights(spark, root)), k)


EARLIEST_DEPARTURES_SQL = (
    f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY CRSDepTime NULLS LAST, CRSArrTime NULLS LAST, "
    "Carrier NULLS LAST, FlightNum NULLS LAST, Origin NULLS LAST, Dest NULLS LAST, DepDelay NULLS LAST, "
    "ArrDelay NULLS LAST, Distance NULLS LAST, FlightDate NULLS LAST) AS BIGINT) AS rank, CRSDepTime, CRSArrTime, "
    f"Carrier, FlightNum, Origin, Dest, DepDelay, ArrDelay, Distance, FlightDate FROM ({flight_features_sql()}) "
    "WHERE CRSDepTime IS NOT NULL) WHERE rank <= 6")


def extract_training_features(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 27,
                              compression: str | None = None, single_file: bool = False) -> DataFrame:
    """Sample 10% of the flights, keep complete delays, type them and write the sorted JSON Lines export.

    ``compression="bzip2"`` writes a compressed export; ``single_file`` writes one file.
    """
    out = work_dir(pin_session(spark), root, "training_features_export")
    return plans.extract_training_features(spark, root, out, fraction=fraction, seed=seed,
                                           compression=compression, single_file=single_file)


def compute_route_distances(spark: SparkSession, root: str) -> DataFrame:
    """Mean flown distance of every directed route, exported as JSON Lines ordered by distance."""
    out = work_dir(pin_session(spark), root, "route_distances_export")
    return plans.compute_route_distances(_flights(spark, root), out)


COMPUTE_ROUTE_DISTANCES_SQL = "SELECT Origin, Dest, avg(Distance) AS Distance FROM flights GROUP BY Origin, Dest"


def training_table_name(spark: SparkSession, root: str) -> str:
    """The catalog name of the training table loaded from ``root``'s flights."""
    return f"contrail.training_features_{root_key(root)}"


def import_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Export every training-feature row, then load the export into a replaced catalog table."""
    pin_session(spark)
    export = work_dir(spark, root, "training_features_full")
    plans.full_feature_export(spark, _flights(spark, root), export)
    table, _counts = plans.import_training_table(spark, export, training_table_name(spark, root),
                                                 work_dir(spark, root, "warehouse"))
    return table


IMPORT_TRAINING_TABLE_SQL = FLIGHT_FEATURES_SQL
