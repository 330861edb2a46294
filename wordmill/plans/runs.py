"""Run and telemetry reports over ``step_status``, ``clusters`` and ``cluster_gauges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import gauges as G
from wordmill.operators import steps as S
from wordmill.operators.series import lower_median
from wordmill.operators.tiers import tier_sizes as plan_tier_sizes
from wordmill.session import scratch_path
from wordmill.sources.table_store import VersionedTable
from wordmill.sources.tables import BUCKET_OBJECTS, CLUSTER_GAUGES, CLUSTERS, STEP_STATUS, read_table


def _steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STEP_STATUS)


def _gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CLUSTER_GAUGES, "cluster_id", "metric", "ts", "value", "received_at")


def _clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CLUSTERS)


def latest_step_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per step with its derived duration."""
    return S.latest_step_state(_steps(spark, tables_dir))


def step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time and queue wait of every step."""
    return S.step_durations(_steps(spark, tables_dir))


def step_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each step's state timeline from repeated observations."""
    return S.step_state_history(_steps(spark, tables_dir).select("step_id", "state", "polled_at"))


def step_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State, duration and peak-based container-seconds and MB-seconds per step."""
    return S.step_metrics_report(_steps(spark, tables_dir), _gauges(spark, tables_dir))


def run_cost_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak-based costs per job and tier."""
    return S.run_cost_by_tier(_steps(spark, tables_dir), _gauges(spark, tables_dir))


def scaling_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration statistics per job, tier and cluster shape."""
    return S.scaling_by_tier(_steps(spark, tables_dir), _clusters(spark, tables_dir))


def tier_speed_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median run time of tiers 75 and 100 relative to tier 25."""
    return S.tier_speed_ratios(_steps(spark, tables_dir), _clusters(spark, tables_dir))


def slow_step_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed runs much slower than their peers."""
    return S.slow_step_outliers(_steps(spark, tables_dir), _clusters(spark, tables_dir))


def failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure and cancellation rates per job and tier."""
    return S.failure_summary(_steps(spark, tables_dir))


def queue_wait_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queueing delay statistics per cluster."""
    return S.queue_wait_by_cluster(_steps(spark, tables_dir))


def approx_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration percentiles per job and tier."""
    return S.approx_duration_percentiles(_steps(spark, tables_dir))


def step_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input MB per second of completed word count and index runs."""
    sizes = plan_tier_sizes(read_table(spark, tables_dir, BUCKET_OBJECTS, "object_key", "size_bytes"))
    return S.step_throughput(_steps(spark, tables_dir), sizes)


def cost_per_input_mb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak-based container-seconds and MB-seconds per input MB, per job and tier."""
    sizes = plan_tier_sizes(read_table(spark, tables_dir, BUCKET_OBJECTS, "object_key", "size_bytes"))
    return S.cost_per_input_mb(_steps(spark, tables_dir), _gauges(spark, tables_dir), sizes)


def overlapping_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of steps that ran at the same time on one cluster."""
    return S.overlapping_steps(_steps(spark, tables_dir))


def cluster_instance_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instance-hours of each cluster and the seconds its steps were running."""
    return S.cluster_instance_hours(_clusters(spark, tables_dir), _steps(spark, tables_dir))


def dedupe_gauge_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gauge sample per cluster, metric and time: the latest received value.

    The clean table is stored from the samples received before the median
    receive time, then the later samples (resends included) are merged into
    it, twice, to show the merge is idempotent; the final table equals a
    clean-up of all samples at once.
    """
    gauges = _gauges(spark, tables_dir)
    cutoff = lower_median(gauges, "received_at")
    store = VersionedTable(spark, scratch_path(spark, "gauge-samples"))
    store.commit(G.dedupe_gauge_samples(gauges.where(F.col("received_at") < cutoff)))
    later = gauges.where(F.col("received_at") >= cutoff)
    for _ in range(2):
        store.commit(G.merge_gauge_samples(store.read(), later))
    return store.read().select("cluster_id", "metric", "ts", "value", "received_at", "versions")


def gauge_period_maximum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute maxima and minima per cluster and metric."""
    return G.gauge_period_maximum(_gauges(spark, tables_dir))


def gauge_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes longer than two sampling intervals in each gauge series."""
    return G.gauge_gaps(_gauges(spark, tables_dir))


def cluster_hourly_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly memory and container utilisation per cluster."""
    return G.cluster_hourly_utilization(_gauges(spark, tables_dir))


def step_usage_integral(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-weighted container-seconds and MB-seconds of each finished step."""
    return G.step_usage_integral(_steps(spark, tables_dir), _gauges(spark, tables_dir))


def container_shortages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells in which a cluster kept containers waiting, with the steps that ran meanwhile."""
    return G.container_shortages(_gauges(spark, tables_dir), _steps(spark, tables_dir))


# Expected-result SQL (DuckDB dialect).
FINAL_STEPS_SQL = """
WITH obs AS (
  SELECT *, count(DISTINCT polled_at) OVER (PARTITION BY step_id) AS observations,
         row_number() OVER (PARTITION BY step_id ORDER BY polled_at DESC) AS rn
  FROM step_status
), final AS (
  SELECT * EXCLUDE (rn), coalesce(started_at, created_at) AS began_at,
         regexp_replace(regexp_extract(args[4], '[^/]*$'), '\\.py$', '') AS job,
         TRY_CAST(nullif(regexp_extract(args[5], '(?:raw|csv)_(\\d+)', 1), '') AS INTEGER) AS tier
  FROM obs WHERE rn = 1
), timed AS (
  SELECT *,
    CASE WHEN state IN ('COMPLETED', 'FAILED') AND ended_at IS NOT NULL THEN
      sign(epoch_us(ended_at) - epoch_us(began_at)) * (abs(epoch_us(ended_at) - epoch_us(began_at)) // 1000000)
    END::BIGINT AS duration_s,
    CASE WHEN started_at IS NOT NULL THEN
      sign(epoch_us(started_at) - epoch_us(created_at)) * (abs(epoch_us(started_at) - epoch_us(created_at)) // 1000000)
    END::BIGINT AS wait_s
  FROM final
), runs AS (
  SELECT * FROM timed WHERE state = 'COMPLETED' AND duration_s IS NOT NULL
), peaks AS (
  SELECT t.step_id,
         max(g.value) FILTER (WHERE g.metric = 'ContainerAllocated') AS peak_containers,
         max(g.value) FILTER (WHERE g.metric = 'MemoryAllocatedMB') AS peak_memory_mb
  FROM timed t LEFT JOIN cluster_gauges g
    ON g.cluster_id = t.cluster_id AND t.duration_s IS NOT NULL
   AND g.ts >= t.began_at - INTERVAL 5 MINUTE AND g.ts < t.ended_at + INTERVAL 5 MINUTE
  GROUP BY t.step_id
), metrics AS (
  SELECT t.*, peak_containers, peak_memory_mb,
         CASE WHEN peak_containers > 0 THEN CAST(trunc(peak_containers * duration_s) AS BIGINT) END AS container_seconds,
         CASE WHEN peak_memory_mb > 0 THEN CAST(trunc(peak_memory_mb * duration_s) AS BIGINT) END AS mb_seconds
  FROM timed t JOIN peaks USING (step_id)
), shaped AS (
  SELECT r.*, c.core_type, c.core_count FROM runs r LEFT JOIN clusters c USING (cluster_id)
)
"""

LATEST_STEP_STATE_SQL = FINAL_STEPS_SQL + """
SELECT step_id, cluster_id, name, state, created_at, started_at, ended_at, polled_at, failure_reason,
       observations, duration_s FROM timed"""

STEP_DURATIONS_SQL = FINAL_STEPS_SQL + "SELECT step_id, state, duration_s, wait_s FROM timed"

STEP_METRICS_REPORT_SQL = FINAL_STEPS_SQL + """
SELECT step_id, cluster_id, name, state, duration_s, peak_containers, peak_memory_mb, container_seconds, mb_seconds
FROM metrics"""

RUN_COST_BY_TIER_SQL = FINAL_STEPS_SQL + """
SELECT job, tier, count(*) AS runs, count(container_seconds) AS runs_with_cost,
       coalesce(sum(container_seconds), 0)::BIGINT AS container_seconds, coalesce(sum(mb_seconds), 0)::BIGINT AS mb_seconds
FROM metrics WHERE state = 'COMPLETED' GROUP BY job, tier"""

SCALING_BY_TIER_SQL = FINAL_STEPS_SQL + """
SELECT job, tier, core_type, core_count, count(*) AS runs, min(duration_s) AS min_s, max(duration_s) AS max_s,
       avg(duration_s) AS mean_s, CAST(quantile_disc(duration_s, 0.5) AS DOUBLE) AS median_s
FROM shaped GROUP BY job, tier, core_type, core_count"""

TIER_SPEED_RATIOS_SQL = FINAL_STEPS_SQL + """
, stats AS (
  SELECT job, tier, core_type, core_count, CAST(quantile_disc(duration_s, 0.5) AS DOUBLE) AS median_s
  FROM shaped GROUP BY job, tier, core_type, core_count
)
SELECT t.job, t.core_type, t.core_count, t.tier, t.median_s, b.median_s AS base_median_s,
       CASE WHEN b.median_s <> 0 THEN t.median_s / b.median_s END AS ratio
FROM stats t JOIN stats b ON b.tier = 25 AND t.job IS NOT DISTINCT FROM b.job
  AND t.core_type IS NOT DISTINCT FROM b.core_type AND t.core_count IS NOT DISTINCT FROM b.core_count
WHERE t.tier IN (75, 100)"""

SLOW_STEP_OUTLIERS_SQL = FINAL_STEPS_SQL + """
, stats AS (
  SELECT job, tier, core_type, core_count, count(*) AS n, CAST(quantile_disc(duration_s, 0.5) AS DOUBLE) AS med
  FROM shaped GROUP BY job, tier, core_type, core_count
)
SELECT r.step_id, r.cluster_id, r.job, r.tier, r.duration_s, s.med AS group_median_s, r.duration_s / s.med AS factor
FROM shaped r JOIN stats s ON r.job IS NOT DISTINCT FROM s.job AND r.tier IS NOT DISTINCT FROM s.tier
  AND r.core_type IS NOT DISTINCT FROM s.core_type AND r.core_count IS NOT DISTINCT FROM s.core_count
WHERE s.n >= 5 AND r.duration_s > 2 * s.med"""

FAILURE_SUMMARY_SQL = FINAL_STEPS_SQL + """
, fin AS (SELECT * FROM timed WHERE state IN ('COMPLETED', 'FAILED', 'CANCELLED')),
reasons AS (
  SELECT job, tier, failure_reason, count(*) AS n FROM fin
  WHERE state = 'FAILED' AND failure_reason IS NOT NULL GROUP BY ALL
), top AS (
  SELECT job, tier, failure_reason AS top_reason FROM (
    SELECT *, row_number() OVER (PARTITION BY job, tier ORDER BY n DESC, failure_reason) AS rk FROM reasons)
  WHERE rk = 1
), counts AS (
  SELECT job, tier, count(*) AS finished, count(*) FILTER (WHERE state = 'FAILED') AS failed,
         count(*) FILTER (WHERE state = 'CANCELLED') AS cancelled FROM fin GROUP BY job, tier
)
SELECT c.job, c.tier, finished, failed, cancelled, failed / finished AS fail_rate, top_reason
FROM counts c LEFT JOIN top t ON c.job IS NOT DISTINCT FROM t.job AND c.tier IS NOT DISTINCT FROM t.tier"""

QUEUE_WAIT_BY_CLUSTER_SQL = FINAL_STEPS_SQL + """
SELECT cluster_id, count(*) AS steps, avg(wait_s) AS mean_wait_s, max(wait_s) AS max_wait_s,
       CAST(quantile_disc(wait_s, 0.5) AS DOUBLE) AS median_wait_s
FROM timed WHERE wait_s IS NOT NULL GROUP BY cluster_id"""

STEP_THROUGHPUT_SQL = FINAL_STEPS_SQL + """
, raw_files AS (
  SELECT object_key, size_bytes, split_part(object_key, '/', 2) AS collection FROM bucket_objects
  WHERE regexp_matches(object_key, '^input/[^/]+/[^/]+$')
), raw_sizes AS (
  SELECT CAST(t.tier AS INTEGER) AS tier, sum(size_bytes) AS bytes FROM raw_files JOIN (VALUES (25, 'novels'),
    (75, 'novels'), (75, 'comments'), (75, 'corpus'), (100, 'novels'), (100, 'comments'), (100, 'corpus'),
    (100, 'wikipedia')) t(tier, collection) USING (collection) GROUP BY t.tier
), shards AS (
  SELECT size_bytes, row_number() OVER (ORDER BY object_key) AS rank, count(*) OVER () AS n
  FROM bucket_objects WHERE starts_with(object_key, 'output/csv_clean/part-')
), csv_sizes AS (
  SELECT CAST(t.tier AS INTEGER) AS tier, sum(size_bytes) AS bytes
  FROM shards JOIN (VALUES (25), (75), (100)) t(tier) ON rank <= greatest(1, floor(n * t.tier / 100)) GROUP BY t.tier
), sizes AS (
  SELECT 'word_count' AS job, tier, bytes FROM raw_sizes UNION ALL SELECT 'inverted_index', tier, bytes FROM csv_sizes
)
SELECT step_id, r.job, r.tier, duration_s, coalesce(s.bytes, 0)::BIGINT AS input_bytes,
       CASE WHEN duration_s <> 0 THEN coalesce(s.bytes, 0) / 1048576 / duration_s END AS mb_per_s
FROM runs r JOIN (SELECT * FROM (VALUES ('word_count'), ('inverted_index')) j(job)) USING (job)
LEFT JOIN sizes s ON s.job = r.job AND s.tier = r.tier
WHERE r.tier IN (25, 75, 100)"""

OVERLAPPING_STEPS_SQL = FINAL_STEPS_SQL + """
, spans AS (SELECT step_id, cluster_id, began_at AS s, ended_at AS e FROM timed WHERE duration_s IS NOT NULL)
SELECT a.cluster_id, a.step_id AS step_a, b.step_id AS step_b,
       ((epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) // 1000000)::BIGINT AS overlap_s
FROM spans a JOIN spans b ON a.cluster_id = b.cluster_id AND a.step_id < b.step_id
WHERE least(a.e, b.e) > greatest(a.s, b.s)"""

CLUSTER_INSTANCE_HOURS_SQL = FINAL_STEPS_SQL + """
, spans AS (
  SELECT cluster_id, epoch_us(began_at) AS s, epoch_us(ended_at) AS e FROM timed WHERE duration_s IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY cluster_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                   OR s > max(e) OVER (PARTITION BY cluster_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              THEN 1 ELSE 0 END AS new_grp
  FROM spans
), grouped AS (
  SELECT *, sum(new_grp) OVER (PARTITION BY cluster_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM marked
), busy AS (
  SELECT cluster_id, sum(len) AS busy_us FROM (
    SELECT cluster_id, grp, max(e) - min(s) AS len FROM grouped GROUP BY cluster_id, grp) GROUP BY cluster_id
), up AS (
  SELECT cluster_id, state, core_count,
         ((epoch_us(coalesce(terminated_at, (SELECT max(polled_at) FROM step_status))) - epoch_us(created_at)) // 1000000)::BIGINT AS up_s
  FROM clusters
)
SELECT cluster_id, state, up_s, up_s * (1 + core_count) / 3600 AS instance_hours,
       coalesce(busy_us // 1000000, 0)::BIGINT AS busy_s
FROM up LEFT JOIN busy USING (cluster_id)"""

STEP_STATE_HISTORY_SQL = """
SELECT step_id, state, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
       count(DISTINCT polled_at) AS observations,
       CAST(row_number() OVER (PARTITION BY step_id ORDER BY min(polled_at), state) AS INTEGER) AS seq
FROM step_status GROUP BY step_id, state"""

DEDUPE_GAUGE_SAMPLES_SQL = """
SELECT cluster_id, metric, ts, arg_max(value, received_at) AS value, max(received_at) AS received_at,
       count(DISTINCT received_at) AS versions
FROM cluster_gauges GROUP BY cluster_id, metric, ts"""

CLEAN_GAUGES_SQL = "WITH clean AS (" + DEDUPE_GAUGE_SAMPLES_SQL + ")\n"

GAUGE_PERIOD_MAXIMUM_SQL = CLEAN_GAUGES_SQL + """
SELECT cluster_id, metric, make_timestamptz(epoch_us(ts) // 300000000 * 300000000) AS period_start,
       max(value) AS maximum, min(value) AS minimum, count(*) AS samples
FROM clean GROUP BY ALL"""

GAUGE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT cluster_id, metric, ts FROM cluster_gauges),
p AS (SELECT *, lag(ts) OVER (PARTITION BY cluster_id, metric ORDER BY ts) AS prev FROM t)
SELECT cluster_id, metric, prev AS gap_start, ts AS gap_end, ((epoch_us(ts) - epoch_us(prev)) // 1000000)::BIGINT AS gap_s
FROM p WHERE epoch_us(ts) - epoch_us(prev) > 150000000"""

CLUSTER_HOURLY_UTILIZATION_SQL = CLEAN_GAUGES_SQL + """
, h AS (
  SELECT cluster_id, make_timestamptz(epoch_us(ts) // 3600000000 * 3600000000) AS hour_start,
         count(value) FILTER (WHERE metric = 'MemoryAllocatedMB') AS n_alloc,
         avg(value) FILTER (WHERE metric = 'MemoryAllocatedMB') AS mean_alloc_mb,
         max(value) FILTER (WHERE metric = 'MemoryAllocatedMB') AS max_alloc_mb,
         avg(value) FILTER (WHERE metric = 'MemoryTotalMB') AS mean_total_mb,
         max(value) FILTER (WHERE metric = 'ContainerAllocated') AS max_containers
  FROM clean WHERE value IS NOT NULL GROUP BY ALL
)
SELECT cluster_id, hour_start, mean_alloc_mb, max_alloc_mb, mean_total_mb,
       CASE WHEN mean_total_mb <> 0 THEN mean_alloc_mb / mean_total_mb END AS mem_util, max_containers
FROM h WHERE n_alloc > 0"""

STEP_USAGE_INTEGRAL_SQL = FINAL_STEPS_SQL.replace("WITH obs AS", CLEAN_GAUGES_SQL.strip()[:-1].replace(
    "WITH clean AS (", "WITH clean AS (", 1) + "),\nobs AS", 1) + """
, pieces AS (
  SELECT cluster_id, metric, value, epoch_us(ts) AS ps,
         coalesce(epoch_us(lead(ts) OVER (PARTITION BY cluster_id, metric ORDER BY ts)), epoch_us(ts) + 60000000) AS pe
  FROM clean WHERE value IS NOT NULL AND metric IN ('ContainerAllocated', 'MemoryAllocatedMB')
), spans AS (
  SELECT step_id, cluster_id, epoch_us(began_at) AS ss, epoch_us(ended_at) AS se FROM timed WHERE duration_s IS NOT NULL
), parts AS (
  SELECT s.step_id, p.metric, p.value * greatest(least(s.se, p.pe) - greatest(s.ss, p.ps), 0) / 1e6 AS v
  FROM spans s JOIN pieces p ON p.cluster_id = s.cluster_id AND p.ps < s.se AND p.pe > s.ss
)
SELECT s.step_id,
       coalesce(sum(v) FILTER (WHERE metric = 'ContainerAllocated'), 0)::DOUBLE AS container_seconds,
       coalesce(sum(v) FILTER (WHERE metric = 'MemoryAllocatedMB'), 0)::DOUBLE AS mb_seconds
FROM spans s LEFT JOIN parts p USING (step_id) GROUP BY s.step_id"""


COST_PER_INPUT_MB_SQL = STEP_THROUGHPUT_SQL.replace("""
SELECT step_id, r.job, r.tier, duration_s, coalesce(s.bytes, 0)::BIGINT AS input_bytes,""", """
, thr AS (
SELECT step_id, r.job, r.tier, duration_s, coalesce(s.bytes, 0)::BIGINT AS input_bytes,""") + """
)
SELECT t.job, t.tier, count(*) AS runs, max(t.input_bytes / 1048576) AS input_mb,
       avg(CASE WHEN t.input_bytes > 0 THEN m.container_seconds / (t.input_bytes / 1048576) END) AS container_seconds_per_mb,
       avg(CASE WHEN t.input_bytes > 0 THEN m.mb_seconds / (t.input_bytes / 1048576) END) AS mb_seconds_per_mb
FROM thr t LEFT JOIN metrics m USING (step_id) GROUP BY t.job, t.tier"""

CONTAINER_SHORTAGES_SQL = FINAL_STEPS_SQL + """
, clean AS (
  SELECT cluster_id, ts, arg_max(struct_pack(v := value), received_at).v AS value
  FROM cluster_gauges WHERE metric = 'ContainerPending' GROUP BY ALL
), marked AS (
  SELECT *, count(*) FILTER (WHERE value <= 0) OVER (PARTITION BY cluster_id ORDER BY ts) AS run FROM clean WHERE value IS NOT NULL AND NOT isnan(value)
), shortages AS (
  SELECT cluster_id, min(ts) AS began_at, max(ts) AS last_at, count(*) AS samples, max(value) AS peak_pending FROM marked WHERE value > 0 GROUP BY cluster_id, run
)
SELECT s.cluster_id, s.began_at, s.last_at, s.samples, s.peak_pending,
       coalesce(list_sort(list(DISTINCT t.step_id) FILTER (WHERE t.step_id IS NOT NULL)), CAST([] AS VARCHAR[])) AS step_ids
FROM shortages s LEFT JOIN timed t ON t.cluster_id = s.cluster_id AND t.duration_s IS NOT NULL AND t.ended_at > t.began_at
  AND t.began_at <= s.last_at AND t.ended_at > s.began_at
GROUP BY ALL"""
