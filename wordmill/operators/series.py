"""Time-series building blocks that stay parallel when one series is huge.

Pairing each sample with its neighbour is usually a ``lag`` over a window
partitioned by the series key, which sends a whole series to one task.  Here the
series is first cut into fixed time chunks: the window runs per (series, chunk),
and only the first or last sample of each chunk looks across the boundary,
through a small per-chunk table.  Interval overlaps are likewise joined on
(key, time bin) instead of on the key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.timecols import MICROS, bucket_index, micros

DAY = 86400
HOUR = 3600


def with_neighbour(df: DataFrame, keys: list[str], ts: str = "ts", direction: str = "previous",
                   out: str | None = None, chunk_seconds: int = DAY) -> DataFrame:
    """Add the previous (or next) distinct ``ts`` of the same series.

    ``df`` must hold each (keys, ts) once.  The result column is NULL for the
    first (or last) sample of a series.
    """
    out = out or ("prev_ts" if direction == "previous" else "next_ts")
    forward = direction != "previous"
    d = df.withColumn("_chunk", bucket_index(ts, chunk_seconds))
    w = Window.partitionBy(*keys, "_chunk").orderBy(ts)
    inner = F.lead(ts).over(w) if forward else F.lag(ts).over(w)
    d = d.withColumn("_inner", inner)
    edge = F.min(ts) if forward else F.max(ts)
    chunks = d.groupBy(*keys, "_chunk").agg(edge.alias("_edge"))
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    across = F.lead("_edge").over(wc) if forward else F.lag("_edge").over(wc)
    chunks = chunks.select(*keys, "_chunk", across.alias("_across"))
    return (d.join(chunks, [*keys, "_chunk"], "left")
            .withColumn(out, F.coalesce("_inner", "_across"))
            .drop("_chunk", "_inner", "_across"))


def with_next_row(df: DataFrame, keys: list[str], ts: str, tie: str, columns: list[str], chunk_seconds: int = DAY) -> DataFrame:
    """Add ``next``: ``columns`` of the next row of the same series by ``ts``, then ``tie``.

    (keys, ts, tie) must be unique. ``next`` is NULL for the last row of a series.
    """
    row = F.struct(ts, tie, F.struct(*columns).alias("_row"))
    d = df.withColumn("_chunk", bucket_index(ts, chunk_seconds))
    inside = F.lead(row).over(Window.partitionBy(*keys, "_chunk").orderBy(ts, tie))
    firsts = d.groupBy(*keys, "_chunk").agg(F.min(row).alias("_first"))
    across = firsts.select(*keys, "_chunk", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_across"))
    return (d.withColumn("_inside", inside).join(across, [*keys, "_chunk"])
            .withColumn("next", F.coalesce("_inside", "_across")["_row"]).drop("_chunk", "_inside", "_across"))


def latest_before(df: DataFrame, keys: list[str], ts: str, condition: Column, out: str, chunk_seconds: int = DAY) -> DataFrame:
    """Add the latest ``ts``, up to each row's own, at which the same series met ``condition``."""
    d = df.withColumn("_chunk", bucket_index(ts, chunk_seconds)).withColumn("_met", F.when(condition, F.col(ts)))
    inside = F.max("_met").over(Window.partitionBy(*keys, "_chunk").orderBy(ts))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = d.groupBy(*keys, "_chunk").agg(F.max("_met").alias("_last")).select(*keys, "_chunk", F.max("_last").over(earlier).alias("_before"))
    return (d.withColumn("_inside", inside).join(chunks, [*keys, "_chunk"])
            .withColumn(out, F.coalesce("_inside", "_before")).drop("_chunk", "_met", "_inside", "_before"))


def bins_of(start: str | Column, end: str | Column, seconds: int = HOUR) -> Column:
    """Array of the epoch-aligned bin indexes touched by ``[start, end)`` (empty if empty)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    first = bucket_index(s, seconds)
    last = F.floor((micros(e) - F.lit(1)) / F.lit(seconds * MICROS)).cast("bigint")
    return F.when(micros(e) > micros(s), F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def window_maxima(windows: DataFrame, samples: DataFrame, key: str,
                  bin_seconds: int = HOUR) -> DataFrame:
    """Greatest sample value per (window, metric) over ``[w_start, w_end)``.

    ``windows`` is ``(key, cluster_id, w_start, w_end)``; ``samples`` is
    ``(cluster_id, metric, ts, value)`` with NULL values ignored.  Bins lying
    wholly inside a window use per-bin maxima computed once per cluster, so a
    long window reads one row per hour and metric instead of every sample; only
    its two edge bins are matched against raw samples.
    """
    size = bin_seconds * MICROS
    s = samples.where(F.col("value").isNotNull()).withColumn("bin", bucket_index("ts", bin_seconds))
    per_bin = s.groupBy("cluster_id", "metric", "bin").agg(F.max("value").alias("value"))
    wb = windows.select(key, "cluster_id", "w_start", "w_end",
                        F.explode(bins_of("w_start", "w_end", bin_seconds)).alias("bin"))
    full = ((F.col("bin") * F.lit(size) >= micros("w_start"))
            & ((F.col("bin") + F.lit(1)) * F.lit(size) <= micros("w_end")))
    whole = (wb.where(full).join(per_bin, ["cluster_id", "bin"])
             .select(key, "metric", "value"))
    edges = (wb.where(~full).join(s, ["cluster_id", "bin"])
             .where((F.col("ts") >= F.col("w_start")) & (F.col("ts") < F.col("w_end")))
             .select(key, "metric", "value"))
    return whole.unionByName(edges).groupBy(key, "metric").agg(F.max("value").alias("peak"))


def interval_overlap_sum(spans: DataFrame, pieces: DataFrame, key: str,
                         bin_seconds: int = HOUR) -> DataFrame:
    """Sum of ``value * seconds`` of each piece's overlap with each span, per (span, metric).

    ``spans`` is ``(key, cluster_id, s_start, s_end)``, ``pieces`` is
    ``(cluster_id, metric, p_start, p_end, value)``.  Both are cut at bin
    boundaries and joined on (cluster_id, bin); clipping every overlap to its
    bin counts each stretch of time exactly once.
    """
    size = bin_seconds * MICROS
    sb = spans.select(key, "cluster_id", "s_start", "s_end",
                      F.explode(bins_of("s_start", "s_end", bin_seconds)).alias("bin"))
    pb = pieces.select("cluster_id", "metric", "p_start", "p_end", "value",
                       F.explode(bins_of("p_start", "p_end", bin_seconds)).alias("bin"))
    j = sb.join(pb, ["cluster_id", "bin"])
    lo = F.greatest(micros("s_start"), micros("p_start"), F.col("bin") * F.lit(size))
    hi = F.least(micros("s_end"), micros("p_end"), (F.col("bin") + F.lit(1)) * F.lit(size))
    overlap = F.greatest(hi - lo, F.lit(0)) / F.lit(float(MICROS))
    return j.groupBy(key, "metric").agg(F.sum(F.col("value") * overlap).alias("integral"))


def max_before(df: DataFrame, order: str, value: str, out: str, chunk_seconds: int = DAY) -> DataFrame:
    """Add the greatest ``value`` among rows whose ``order`` time is strictly earlier.

    Rows are first reduced to one per time, which is then cut into chunks: a
    window inside each chunk covers earlier times of the same chunk, and a running
    maximum over the per-chunk maxima (one row per chunk) covers all earlier chunks.
    Rows without an ``order`` time get NULL.
    """
    d = df.withColumn("_o", micros(order))
    times = (d.where(F.col("_o").isNotNull()).groupBy("_o").agg(F.max(value).alias("_v"))
             .withColumn("_c", bucket_index(F.timestamp_micros("_o"), chunk_seconds)))
    inside = Window.partitionBy("_c").orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    chunks = times.groupBy("_c").agg(F.max("_v").alias("_cm")).select("_c", F.max("_cm").over(earlier).alias("_before"))
    seen = (times.withColumn("_in", F.max("_v").over(inside)).join(chunks, "_c")
            .select("_o", F.greatest("_in", "_before").alias(out)))
    return d.join(seen, "_o", "left").drop("_o")


def lower_median(df: DataFrame, column: str) -> Column:
    """The lower median of a timestamp column; NULL if it holds no time.

    Times are counted per hour, then per second of the middle hour, then per
    microsecond of the middle second, so no task holds all distinct times.
    """
    left = df.where(F.col(column).isNotNull()).select(micros(column).alias("us"))
    rank = (left.count() + 1) // 2
    for width in (HOUR * MICROS, MICROS, 1):
        slot = F.col("us") - F.pmod("us", F.lit(width))
        middle = (left.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("upto", F.sum("n").over(Window.orderBy("slot")))
                  .where(F.col("upto") >= rank).orderBy("slot").first())
        if middle is None:
            return F.lit(None).cast("timestamp")
        rank -= middle.upto - middle.n
        left = left.where(slot == middle.slot)
    return F.timestamp_micros(F.lit(middle.slot))
