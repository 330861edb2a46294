"""Cluster gauge samples ``(cluster_id, metric, ts, value, received_at)``.

Samples can be missing, repeated, resent with a corrected value and a later
``received_at``, or late.  The clean series keeps, per (cluster, metric, ts),
the value received last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.timecols import floor_to, micros, whole_seconds_between
from wordmill.operators.series import bins_of, interval_overlap_sum, latest_before, with_neighbour
from wordmill.operators.steps import CONTAINERS, MEMORY, MEMORY_TOTAL, step_spans

KEY = ["cluster_id", "metric", "ts"]
PENDING = "ContainerPending"


def dedupe_gauge_samples(gauges: DataFrame) -> DataFrame:
    """One sample per (cluster, metric, ts): the latest received value and the version count."""
    return gauges.groupBy(*KEY).agg(
        F.max_by("value", "received_at").alias("value"),
        F.max("received_at").alias("received_at"),
        F.count_distinct("received_at").alias("versions"))


def merge_gauge_samples(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch of raw samples into a stored clean table.

    A batch row replaces the stored sample only when it was received later;
    rows received at or before the stored time (copies, replays) change
    nothing, so merging the same batch twice is harmless.
    """
    b = dedupe_gauge_samples(batch).select(*KEY, F.col("value").alias("b_value"),
                                           F.col("received_at").alias("b_received_at"),
                                           F.col("versions").alias("b_versions"))
    newer = batch.select(*KEY, "received_at").distinct().join(
        stored.select(*KEY, F.col("received_at").alias("s_received_at")), KEY, "left")
    fresh = (newer.where(F.col("s_received_at").isNull() | (F.col("received_at") > F.col("s_received_at")))
             .groupBy(*KEY).agg(F.count(F.lit(1)).alias("fresh")))
    j = stored.join(b, KEY, "full").join(fresh, KEY, "left")
    take_batch = F.col("received_at").isNull() | (F.col("b_received_at") > F.col("received_at"))
    return j.select(
        *KEY,
        F.when(take_batch, F.col("b_value")).otherwise(F.col("value")).alias("value"),
        F.when(take_batch, F.col("b_received_at")).otherwise(F.col("received_at")).alias("received_at"),
        (F.coalesce(F.col("versions"), F.lit(0)) + F.coalesce(F.col("fresh"), F.lit(0))).alias("versions"))


def gauge_period_maximum(gauges: DataFrame, period_seconds: int = 300) -> DataFrame:
    """Maximum, minimum and sample count per (cluster, metric, five-minute period)."""
    clean = dedupe_gauge_samples(gauges)
    return (clean.groupBy("cluster_id", "metric", floor_to("ts", period_seconds).alias("period_start"))
            .agg(F.max("value").alias("maximum"), F.min("value").alias("minimum"),
                 F.count(F.lit(1)).alias("samples")))


def gauge_gaps(gauges: DataFrame, max_gap_seconds: int = 150) -> DataFrame:
    """Consecutive sample times of a series further apart than ``max_gap_seconds``."""
    times = gauges.select(*KEY).distinct()
    paired = with_neighbour(times, ["cluster_id", "metric"], "ts", "previous", "gap_start")
    return (paired.where(micros("ts") - micros("gap_start") > F.lit(max_gap_seconds * 1_000_000))
            .select("cluster_id", "metric", "gap_start", F.col("ts").alias("gap_end"),
                    whole_seconds_between("gap_start", "ts").alias("gap_s")))


def cluster_hourly_utilization(gauges: DataFrame) -> DataFrame:
    """Hourly mean and peak allocated memory, mean total memory and peak containers."""
    clean = dedupe_gauge_samples(gauges).where(F.col("value").isNotNull())

    def of(metric: str):
        return F.when(F.col("metric") == metric, F.col("value"))
    hourly = clean.groupBy("cluster_id", floor_to("ts", 3600).alias("hour_start")).agg(
        F.count(of(MEMORY)).alias("_n_alloc"),
        F.avg(of(MEMORY)).alias("mean_alloc_mb"), F.max(of(MEMORY)).alias("max_alloc_mb"),
        F.avg(of(MEMORY_TOTAL)).alias("mean_total_mb"), F.max(of(CONTAINERS)).alias("max_containers"))
    return (hourly.where(F.col("_n_alloc") > 0)
            .select("cluster_id", "hour_start", "mean_alloc_mb", "max_alloc_mb", "mean_total_mb",
                    F.when(F.col("mean_total_mb") != 0, F.col("mean_alloc_mb") / F.col("mean_total_mb"))
                    .alias("mem_util"), "max_containers"))


def step_usage_integral(step_status: DataFrame, gauges: DataFrame, hold_last_seconds: int = 60) -> DataFrame:
    """Time-weighted container-seconds and MB-seconds of each step with a duration.

    Each clean, non-NULL sample holds from its time until the next sample of the
    same series (the last one for ``hold_last_seconds``).  Concurrent steps are
    each charged the whole cluster value.
    """
    clean = (dedupe_gauge_samples(gauges.where(F.col("metric").isin(CONTAINERS, MEMORY)))
             .where(F.col("value").isNotNull()).select(*KEY, "value"))
    held = with_neighbour(clean, ["cluster_id", "metric"], "ts", "next", "next_ts")
    hold = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(hold_last_seconds))
    pieces = held.select("cluster_id", "metric", F.col("ts").alias("p_start"),
                         F.coalesce(F.col("next_ts"), F.col("ts") + hold).alias("p_end"), "value")
    spans = step_spans(step_status)
    sums = interval_overlap_sum(spans, pieces, "step_id")
    per_step = sums.groupBy("step_id").agg(
        F.sum(F.when(F.col("metric") == CONTAINERS, F.col("integral"))).alias("c"),
        F.sum(F.when(F.col("metric") == MEMORY, F.col("integral"))).alias("m"))
    return (spans.select("step_id").join(per_step, "step_id", "left")
            .select("step_id", F.coalesce("c", F.lit(0.0)).alias("container_seconds"),
                    F.coalesce("m", F.lit(0.0)).alias("mb_seconds")))



def container_shortages(gauges: DataFrame, step_status: DataFrame) -> DataFrame:
    """Unbroken runs of samples with containers waiting, and the steps that ran meanwhile.

    A run is known by the last sample before it that had none waiting, so its
    samples are counted by an ordinary aggregation, however long it is.
    """
    samples = dedupe_gauge_samples(gauges.where(F.col("metric") == PENDING)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    marked = latest_before(samples.select("cluster_id", "ts", "value"), ["cluster_id"], "ts", F.col("value") <= 0, "free_at")
    runs = (marked.where("value > 0").groupBy("cluster_id", "free_at")
            .agg(F.min("ts").alias("began_at"), F.max("ts").alias("last_at"), F.count(F.lit(1)).alias("samples"), F.max("value").alias("peak_pending")).drop("free_at"))
    after = F.timestamp_micros(micros("last_at") + 1)
    spans = step_spans(step_status).select("cluster_id", "step_id", "s_start", "s_end", F.explode(bins_of("s_start", "s_end")).alias("bin"))
    meanwhile = (runs.select("cluster_id", "began_at", "last_at", F.explode(bins_of(F.col("began_at"), after)).alias("bin")).join(spans, ["cluster_id", "bin"])
                 .where("s_start <= last_at AND s_end > began_at").groupBy("cluster_id", "began_at").agg(F.array_sort(F.collect_set("step_id")).alias("step_ids")))
    return (runs.join(meanwhile, ["cluster_id", "began_at"], "left")
            .select(*runs.columns, F.coalesce("step_ids", F.array().cast("array<string>")).alias("step_ids")))
