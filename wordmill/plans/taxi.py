"""Reports over ``taxi_trips``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.operators import taxi as X
from wordmill.session import scratch_path, store
from wordmill.sources.table_store import VersionedTable
from wordmill.sources.tables import TAXI_TRIPS, read_table


def taxi_zone_hours(spark: SparkSession, tables_dir: str, rejected_table: str | None = None) -> DataFrame:
    """Trips, fares and travel times per pickup zone and hour.

    Rejected trips go to ``rejected_table``, a new one in the shared checkpoint folder by default.
    """
    checked = store(X.checked_trips(read_table(spark, tables_dir, TAXI_TRIPS)))
    X.set_aside(checked, VersionedTable(spark, rejected_table or scratch_path(spark, "rejected-trips")))
    return X.zone_hours(X.accepted_trips(checked))


def taxi_wait_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long taxis wait for their next trip after dropping off in each zone."""
    return X.waits_by_zone(X.accepted_trips(X.checked_trips(read_table(spark, tables_dir, TAXI_TRIPS))))


# Expected-result SQL (DuckDB dialect).
CHECKED_TRIPS_SQL = """
WITH trips AS (SELECT DISTINCT * FROM taxi_trips),
checked AS (
  SELECT *, CASE WHEN pickup_at IS NULL OR pickup_zone IS NULL THEN 'no_pickup' WHEN dropoff_at IS NULL THEN 'no_dropoff'
                 WHEN dropoff_at <= pickup_at THEN 'time_order' WHEN fare_cents IS NULL OR fare_cents < 0 THEN 'bad_fare' END AS reason FROM trips
), accepted AS (SELECT * FROM checked WHERE reason IS NULL)
"""

TAXI_ZONE_HOURS_SQL = CHECKED_TRIPS_SQL + """
SELECT pickup_zone, make_timestamptz(epoch_us(pickup_at) // 3600000000 * 3600000000) AS hour_start, count(*) AS trips,
       sum(fare_cents)::BIGINT AS fare_cents, avg((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 1e6) AS mean_trip_s
FROM accepted GROUP BY ALL"""

TAXI_WAIT_BY_ZONE_SQL = CHECKED_TRIPS_SQL + """
, paired AS (SELECT *, lead(pickup_at) OVER w AS next_at, lead(pickup_zone) OVER w AS next_zone
             FROM accepted WINDOW w AS (PARTITION BY taxi_id ORDER BY pickup_at, trip_id)),
waits AS (SELECT dropoff_zone, next_zone, (epoch_us(next_at) - epoch_us(dropoff_at)) // 1000000 AS wait_s FROM paired WHERE next_at >= dropoff_at)
SELECT dropoff_zone, count(*) AS waits, quantile_disc(wait_s, 0.5) AS median_wait_s, count(*) FILTER (WHERE next_zone = dropoff_zone) AS same_zone
FROM waits GROUP BY dropoff_zone"""
