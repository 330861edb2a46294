"""Job-run reports from poller observations of cluster steps.

``step_status`` holds one row per observation; a step's current values are
those of its observation with the greatest ``polled_at`` (repeated rows are
identical copies).  That row is picked with ``max_by``, an aggregate that
merges partial results on the map side, so no per-step sort or window is
needed.  Durations are whole seconds, truncated, from the start (or the
creation when the step never started) to the end, and only finished steps
(COMPLETED or FAILED with an end time) have one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.timecols import micros, whole_seconds_between
from wordmill.operators.series import bins_of, window_maxima

FINISHED_STATES = ("COMPLETED", "FAILED")
TERMINAL_STATES = ("COMPLETED", "FAILED", "CANCELLED")
CONTAINERS = "ContainerAllocated"
MEMORY = "MemoryAllocatedMB"
MEMORY_TOTAL = "MemoryTotalMB"
PAD_SECONDS = 300


def job_of(args: str | Column = "args") -> Column:
    """The submitted script's name without ``.py``: last segment of ``args[3]``."""
    a = F.col(args) if isinstance(args, str) else args
    script = F.try_element_at(a, F.lit(4))
    return F.regexp_replace(F.substring_index(script, "/", -1), r"\.py$", "")


def tier_of(args: str | Column = "args") -> Column:
    """The tier named in the input URI ``args[4]`` (``raw_<n>`` or ``csv_<n>``), else NULL."""
    a = F.col(args) if isinstance(args, str) else args
    uri = F.try_element_at(a, F.lit(5))
    digits = F.regexp_extract(uri, r"(?:raw|csv)_(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def final_observations(step_status: DataFrame) -> DataFrame:
    """One row per step: its last observation, plus ``observations`` (distinct poll times)."""
    cols = [c for c in step_status.columns if c not in ("step_id", "polled_at")]
    return (step_status.groupBy("step_id").agg(
        F.max_by(F.struct(*cols), "polled_at").alias("_f"),
        F.max("polled_at").alias("polled_at"),
        F.count_distinct("polled_at").alias("observations"))
        .select("step_id", "_f.*", "polled_at", "observations"))


def began_at() -> Column:
    return F.coalesce(F.col("started_at"), F.col("created_at"))


def with_durations(final: DataFrame) -> DataFrame:
    """Add ``began_at``, ``duration_s`` and ``wait_s`` to final observations."""
    finished = F.col("state").isin(*FINISHED_STATES) & F.col("ended_at").isNotNull()
    return (final.withColumn("began_at", began_at())
            .withColumn("duration_s", F.when(finished, whole_seconds_between(began_at(), "ended_at")))
            .withColumn("wait_s", F.when(F.col("started_at").isNotNull(),
                                         whole_seconds_between("created_at", "started_at"))))


def run_durations(step_status: DataFrame) -> DataFrame:
    """Final observations with durations and job/tier labels."""
    return (with_durations(final_observations(step_status))
            .withColumn("job", job_of()).withColumn("tier", tier_of()))


def latest_step_state(step_status: DataFrame) -> DataFrame:
    return run_durations(step_status).select(
        "step_id", "cluster_id", "name", "state", "created_at", "started_at", "ended_at", "polled_at",
        "failure_reason", "observations", "duration_s")


def step_durations(step_status: DataFrame) -> DataFrame:
    return run_durations(step_status).select("step_id", "state", "duration_s", "wait_s")


def run_peak_usage(runs: DataFrame, gauges: DataFrame, pad_seconds: int = PAD_SECONDS) -> DataFrame:
    """Add ``peak_containers`` and ``peak_memory_mb`` over each run's padded window.

    The window is ``[began - pad, ended_at + pad)``; every received sample in it
    counts, resends included.  Runs without a duration get NULL peaks.  Gauges
    are per cluster, so overlapping runs share their peaks.
    """
    pad = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(pad_seconds))
    windows = (runs.where(F.col("duration_s").isNotNull())
               .select("step_id", "cluster_id", (F.col("began_at") - pad).alias("w_start"),
                       (F.col("ended_at") + pad).alias("w_end")))
    samples = gauges.where(F.col("metric").isin(CONTAINERS, MEMORY)).select("cluster_id", "metric", "ts", "value")
    peaks = (window_maxima(windows, samples, "step_id")
             .groupBy("step_id").agg(
                 F.max(F.when(F.col("metric") == CONTAINERS, F.col("peak"))).alias("peak_containers"),
                 F.max(F.when(F.col("metric") == MEMORY, F.col("peak"))).alias("peak_memory_mb")))
    return runs.join(peaks, "step_id", "left")


def run_resource_seconds(runs: DataFrame) -> DataFrame:
    """Peak times duration, truncated; NULL when the peak is missing or not positive."""
    def cost(peak: str) -> Column:
        return F.when(F.col(peak) > 0, (F.col(peak) * F.col("duration_s")).cast("bigint"))
    return (runs.withColumn("container_seconds", cost("peak_containers"))
            .withColumn("mb_seconds", cost("peak_memory_mb")))


def step_metrics(step_status: DataFrame, gauges: DataFrame, pad_seconds: int = PAD_SECONDS) -> DataFrame:
    """Final observation, duration, peaks and peak-based costs of every step."""
    return run_resource_seconds(run_peak_usage(run_durations(step_status), gauges, pad_seconds))


def step_metrics_report(step_status: DataFrame, gauges: DataFrame) -> DataFrame:
    return step_metrics(step_status, gauges).select(
        "step_id", "cluster_id", "name", "state", "duration_s", "peak_containers", "peak_memory_mb",
        "container_seconds", "mb_seconds")


def run_cost_by_tier(step_status: DataFrame, gauges: DataFrame) -> DataFrame:
    m = step_metrics(step_status, gauges).where(F.col("state") == "COMPLETED")
    return m.groupBy("job", "tier").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("container_seconds").alias("runs_with_cost"),
        F.coalesce(F.sum("container_seconds"), F.lit(0)).cast("bigint").alias("container_seconds"),
        F.coalesce(F.sum("mb_seconds"), F.lit(0)).cast("bigint").alias("mb_seconds"))


def completed_runs(step_status: DataFrame) -> DataFrame:
    return run_durations(step_status).where((F.col("state") == "COMPLETED") & F.col("duration_s").isNotNull())


def _lower_median(c: str) -> Column:
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast("double")


SHAPE = ["job", "tier", "core_type", "core_count"]


def runs_with_shape(step_status: DataFrame, clusters: DataFrame) -> DataFrame:
    return completed_runs(step_status).join(
        clusters.select("cluster_id", "core_type", "core_count"), "cluster_id", "left")


def scaling_by_tier(step_status: DataFrame, clusters: DataFrame) -> DataFrame:
    """Duration statistics per job, tier and cluster shape."""
    return runs_with_shape(step_status, clusters).groupBy(*SHAPE).agg(
        F.count(F.lit(1)).alias("runs"), F.min("duration_s").alias("min_s"), F.max("duration_s").alias("max_s"),
        F.avg("duration_s").alias("mean_s"), _lower_median("duration_s").alias("median_s"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def tier_speed_ratios(step_status: DataFrame, clusters: DataFrame, base_tier: int = 25,
                      tiers=(75, 100)) -> DataFrame:
    """Median duration of each larger tier relative to the base tier's median."""
    stats = scaling_by_tier(step_status, clusters)
    shape = ["job", "core_type", "core_count"]
    base = stats.where(F.col("tier") == base_tier).select(*shape, F.col("median_s").alias("base_median_s"))
    top = stats.where(F.col("tier").isin(*tiers)).select(*shape, "tier", "median_s")
    j = _null_safe_join(top, base, shape)
    return j.select(*shape, "tier", "median_s", "base_median_s",
                    F.when(F.col("base_median_s") != 0, F.col("median_s") / F.col("base_median_s")).alias("ratio"))


def slow_step_outliers(step_status: DataFrame, clusters: DataFrame, factor: float = 2.0,
                       min_runs: int = 5) -> DataFrame:
    """Runs slower than ``factor`` times their group's median, in groups of ``min_runs``+."""
    runs = runs_with_shape(step_status, clusters)
    stats = (runs.groupBy(*SHAPE).agg(F.count(F.lit(1)).alias("n"), _lower_median("duration_s").alias("group_median_s"))
             .where(F.col("n") >= min_runs))
    j = _null_safe_join(runs.select("step_id", "cluster_id", *SHAPE, "duration_s"), stats, SHAPE)
    return (j.where(F.col("duration_s") > F.lit(factor) * F.col("group_median_s"))
            .select("step_id", "cluster_id", "job", "tier", "duration_s", "group_median_s",
                    (F.col("duration_s") / F.col("group_median_s")).alias("factor")))


def failure_summary(step_status: DataFrame) -> DataFrame:
    """Finished, failed and cancelled counts per job and tier, with the commonest failure reason."""
    final = run_durations(step_status).where(F.col("state").isin(*TERMINAL_STATES))
    counts = final.groupBy("job", "tier").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count_if(F.col("state") == "FAILED").alias("failed"),
        F.count_if(F.col("state") == "CANCELLED").alias("cancelled"))
    reasons = (final.where((F.col("state") == "FAILED") & F.col("failure_reason").isNotNull())
               .groupBy("job", "tier", "failure_reason").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("job", "tier").agg(F.min(F.struct((-F.col("n")).alias("neg"), "failure_reason"))
                                           .getField("failure_reason").alias("top_reason")))
    j = _null_safe_join(counts, reasons, ["job", "tier"], "left")
    return j.select("job", "tier", "finished", "failed", "cancelled",
                    (F.col("failed") / F.col("finished")).alias("fail_rate"), "top_reason")


def queue_wait_by_cluster(step_status: DataFrame) -> DataFrame:
    waits = run_durations(step_status).where(F.col("wait_s").isNotNull())
    return waits.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("steps"), F.avg("wait_s").alias("mean_wait_s"),
        F.max("wait_s").alias("max_wait_s"), _lower_median("wait_s").alias("median_wait_s"))


def approx_duration_percentiles(step_status: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p90/p99 per job and tier from a bounded-error quantile summary."""
    runs = completed_runs(step_status)
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return (runs.groupBy("job", "tier").agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
            .select("job", "tier", "runs", *[F.col("q")[i].cast("bigint").alias(n)
                                              for i, n in enumerate(("p50", "p90", "p99"))]))


def step_throughput(step_status: DataFrame, tier_sizes: DataFrame) -> DataFrame:
    """Input MB per second of completed word count and index runs."""
    runs = completed_runs(step_status).where(F.col("tier").isNotNull())
    kind = (F.when(F.col("job") == "word_count", F.lit("raw"))
            .when(F.col("job") == "inverted_index", F.lit("csv")))
    sizes = tier_sizes.select("kind", "tier", F.col("bytes").alias("input_bytes"))
    # tier_sizes has one row per (kind, tier): six rows whatever the data size.
    j = runs.withColumn("kind", kind).where(F.col("kind").isNotNull()).join(F.broadcast(sizes), ["kind", "tier"])
    return j.select("step_id", "job", "tier", "duration_s", "input_bytes",
                    F.when(F.col("duration_s") != 0,
                           F.col("input_bytes") / F.lit(1048576.0) / F.col("duration_s")).alias("mb_per_s"))


def step_spans(step_status: DataFrame) -> DataFrame:
    """``(step_id, cluster_id, s_start, s_end)`` of steps with a duration."""
    return (run_durations(step_status).where(F.col("duration_s").isNotNull())
            .select("step_id", "cluster_id", F.col("began_at").alias("s_start"), F.col("ended_at").alias("s_end")))


def overlapping_steps(step_status: DataFrame, bin_seconds: int = 3600) -> DataFrame:
    """Pairs of steps on one cluster whose spans intersect in positive time.

    Spans are cut into hour bins and joined on (cluster, bin), so only steps
    active in the same hour meet; a pair is emitted once, from the bin where
    its overlap begins.
    """
    spans = step_spans(step_status).select("*", F.explode(bins_of("s_start", "s_end", bin_seconds)).alias("bin"))
    a = spans.select(*[F.col(c).alias(f"a_{c}") for c in ("step_id", "s_start", "s_end")], "cluster_id", "bin")
    b = spans.select(*[F.col(c).alias(f"b_{c}") for c in ("step_id", "s_start", "s_end")], "cluster_id", "bin")
    lo = F.greatest("a_s_start", "b_s_start")
    hi = F.least("a_s_end", "b_s_end")
    size = bin_seconds * 1_000_000
    j = (a.join(b, ["cluster_id", "bin"]).where(F.col("a_step_id") < F.col("b_step_id"))
         .where(micros(hi) > micros(lo))
         .where(F.floor(micros(lo) / F.lit(size)) == F.col("bin")))
    return j.select("cluster_id", F.col("a_step_id").alias("step_a"), F.col("b_step_id").alias("step_b"),
                    whole_seconds_between(lo, hi).alias("overlap_s"))


def cluster_instance_hours(clusters: DataFrame, step_status: DataFrame, as_of: Column | None = None,
                           bin_seconds: int = 86400) -> DataFrame:
    """Up time, instance-hours and busy seconds (union of step spans) per cluster.

    Spans are cut at day boundaries; pieces of different days cannot overlap,
    so the union is the sum of per-(cluster, day) unions.  Within a day the
    pieces are sorted by start, and a new stretch begins when a piece starts
    after every earlier piece has ended.  No task sees more than one cluster-day
    of steps.
    """
    if as_of is None:
        as_of = step_status.select(F.max("polled_at")).scalar()
    size = bin_seconds * 1_000_000
    spans = step_spans(step_status).select(
        "cluster_id", micros("s_start").alias("s"), micros("s_end").alias("e"),
        F.explode(bins_of("s_start", "s_end", bin_seconds)).alias("bin"))
    pieces = spans.select("cluster_id", "bin",
                          F.greatest("s", F.col("bin") * F.lit(size)).alias("s"),
                          F.least("e", (F.col("bin") + F.lit(1)) * F.lit(size)).alias("e"))
    w = Window.partitionBy("cluster_id", "bin").orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") > prev_end), 1).otherwise(0))
    pieces = pieces.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    busy = (pieces.groupBy("cluster_id", "bin", "_grp").agg((F.max("e") - F.min("s")).alias("len"))
            .groupBy("cluster_id").agg(F.sum("len").alias("busy_us")))
    end = F.coalesce(F.col("terminated_at"), as_of)
    up = whole_seconds_between("created_at", end)
    return (clusters.join(busy, "cluster_id", "left")
            .select("cluster_id", "state", up.alias("up_s"),
                    (up * (F.lit(1) + F.col("core_count")) / F.lit(3600.0)).alias("instance_hours"),
                    F.coalesce((F.col("busy_us") - F.col("busy_us") % F.lit(1_000_000)) / F.lit(1_000_000),
                               F.lit(0)).cast("bigint").alias("busy_s")))


def step_state_history(step_status: DataFrame) -> DataFrame:
    """Per step and state: first and last poll time, observations, and order of appearance."""
    h = step_status.groupBy("step_id", "state").agg(
        F.min("polled_at").alias("first_seen"), F.max("polled_at").alias("last_seen"),
        F.count_distinct("polled_at").alias("observations"))
    w = Window.partitionBy("step_id").orderBy("first_seen", "state")
    return h.withColumn("seq", F.row_number().over(w).cast("int"))


def cost_per_input_mb(step_status: DataFrame, gauges: DataFrame, tier_sizes: DataFrame) -> DataFrame:
    """Mean peak-based cost per input MB of completed word count and index runs, per job and tier.

    Runs and input sizes are as in ``step_throughput``; costs as in
    ``step_metrics``.  Runs without a cost are counted but not averaged.
    """
    runs = step_throughput(step_status, tier_sizes).select("step_id", "job", "tier", "input_bytes")
    costs = step_metrics(step_status, gauges).select("step_id", "container_seconds", "mb_seconds")
    mb = F.col("input_bytes") / F.lit(1048576.0)
    j = runs.join(costs, "step_id", "left")
    return j.groupBy("job", "tier").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(mb).alias("input_mb"),
        F.avg(F.when(mb > 0, F.col("container_seconds") / mb)).alias("container_seconds_per_mb"),
        F.avg(F.when(mb > 0, F.col("mb_seconds") / mb)).alias("mb_seconds_per_mb"))
