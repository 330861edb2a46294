"""Taxi trip records: cleaning, demand by zone and hour, and waits between trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.timecols import MICROS, floor_to, micros, whole_seconds_between
from wordmill.operators.series import HOUR, with_next_row
from wordmill.sources.table_store import VersionedTable


def checked_trips(trips: DataFrame) -> DataFrame:
    """One row per trip with the first ``reason`` to reject it, NULL if there is none."""
    reason = (F.when(F.col("pickup_at").isNull() | F.col("pickup_zone").isNull(), "no_pickup")
              .when(F.col("dropoff_at").isNull(), "no_dropoff")
              .when(F.col("dropoff_at") <= F.col("pickup_at"), "time_order")
              .when(F.col("fare_cents").isNull() | (F.col("fare_cents") < 0), "bad_fare"))
    return trips.dropDuplicates(["trip_id"]).withColumn("reason", reason)


def accepted_trips(checked: DataFrame) -> DataFrame:
    return checked.where("reason IS NULL").drop("reason")


def set_aside(checked: DataFrame, rejected: VersionedTable) -> int | None:
    """Add the rejected trips, with their reason, to a table; those it has already are not added again."""
    new, stored = checked.where("reason IS NOT NULL"), rejected.read_all()
    if stored is not None:
        new = new.join(stored.select("trip_id"), "trip_id", "left_anti")
    return None if new.isEmpty() else rejected.commit(new)


def zone_hours(accepted: DataFrame) -> DataFrame:
    """Trips, fares and mean travel time per pickup zone and hour."""
    seconds = (micros("dropoff_at") - micros("pickup_at")) / F.lit(float(MICROS))
    return (accepted.groupBy("pickup_zone", floor_to("pickup_at", HOUR).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_cents").alias("fare_cents"), F.avg(seconds).alias("mean_trip_s")))


def waits_by_zone(accepted: DataFrame) -> DataFrame:
    """Number and lower median of the waits for a next trip, per zone of the drop-off.

    Waits are counted per zone and second first, so the median of the busiest zone
    is found among its distinct waits and not among all its trips.
    """
    trips = with_next_row(accepted, ["taxi_id"], "pickup_at", "trip_id", ["pickup_at", "pickup_zone"])
    waits = (trips.where(F.col("next.pickup_at") >= F.col("dropoff_at"))
             .select("dropoff_zone", whole_seconds_between("dropoff_at", "next.pickup_at").alias("wait_s"),
                     F.coalesce(F.col("next.pickup_zone") == F.col("dropoff_zone"), F.lit(False)).alias("same")))
    counts = waits.groupBy("dropoff_zone", "wait_s").agg(F.count(F.lit(1)).alias("n"), F.count_if("same").alias("same"))
    zone = Window.partitionBy("dropoff_zone")
    ranked = counts.withColumn("upto", F.sum("n").over(zone.orderBy("wait_s"))).withColumn("all", F.sum("n").over(zone))
    return (ranked.groupBy("dropoff_zone")
            .agg(F.sum("n").alias("waits"), F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("wait_s"))).alias("median_wait_s"), F.sum("same").alias("same_zone")))
