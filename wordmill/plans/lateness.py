"""Late-data reports: the inputs a watermarked stream ignores, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import watermark as W
from wordmill.plans.corpus import VISIBLE_TERMS_SQL
from wordmill.sources.tables import CLUSTER_GAUGES, CORPUS_LINES, STREAM_PROGRESS, read_table


def late_windowed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files the hourly windowed term count ignores: their hour had closed when they landed."""
    lines = read_table(spark, tables_dir, CORPUS_LINES, "path", "written_at", "arrived_at")
    return W.late_files(lines)


def gauge_late_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gauge samples the five-minute maxima ignore: their period had closed when they were received."""
    return W.late_gauge_samples(read_table(spark, tables_dir, CLUSTER_GAUGES, "cluster_id", "metric", "ts", "value",
                                           "received_at"))


def gauge_stream_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute maxima of the gauge samples that were not late when they were received.

    The same rows as the gauge stream writes when each time of receipt is a batch,
    which for stored samples would be a batch every few seconds of their history.
    """
    return W.gauge_maxima_replay(read_table(spark, tables_dir, CLUSTER_GAUGES, "cluster_id", "metric", "ts", "value",
                                            "received_at"))


def stream_progress_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input rows, late rows and watermark of every micro-batch, from its last progress report."""
    reports = read_table(spark, tables_dir, STREAM_PROGRESS, "stream_id", "batch_id", "name", "reported_at", "watermark", "sources", "state_operators")

    def total(entries: str, field: str) -> Column:
        rows = F.transform(entries, lambda e: F.coalesce(e[field], F.lit(0)))
        return F.coalesce(F.aggregate(rows, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0))
    # Only the sums travel to the aggregation, not the lists.
    sums = reports.select("stream_id", "batch_id", F.struct("reported_at", "name", "watermark", total("sources", "input_rows").alias("input_rows"),
                                                            total("state_operators", "dropped_rows").alias("late_rows")).alias("report"))
    last = sums.groupBy("stream_id", "batch_id").agg(F.max_by("report", "report.reported_at").alias("report"))
    return last.select("stream_id", "batch_id", *[f"report.{c}" for c in ("name", "reported_at", "watermark", "input_rows", "late_rows")])


# Expected-result SQL (DuckDB dialect).
STREAM_PROGRESS_REPORT_SQL = """
SELECT stream_id, batch_id, name, reported_at, watermark,
       coalesce(list_sum(list_transform(sources, lambda s: s.input_rows)), 0)::BIGINT AS input_rows,
       coalesce(list_sum(list_transform(state_operators, lambda s: s.dropped_rows)), 0)::BIGINT AS late_rows
FROM stream_progress QUALIFY row_number() OVER (PARTITION BY stream_id, batch_id ORDER BY reported_at DESC) = 1"""

GAUGE_STREAM_MAXIMA_SQL = """
WITH b AS (SELECT received_at, max(ts) AS mts FROM cluster_gauges GROUP BY received_at),
marks AS (SELECT received_at, max(mts) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 10 MINUTE AS wm FROM b)
SELECT cluster_id, metric, make_timestamptz(epoch_us(ts) // 300000000 * 300000000) AS window_start,
       max(value) AS max_value, count(*) AS samples
FROM cluster_gauges JOIN marks USING (received_at)
WHERE wm IS NULL OR (epoch_us(ts) // 300000000 + 1) * 300000000 > epoch_us(wm)
GROUP BY ALL"""

LATE_WINDOWED_FILES_SQL = VISIBLE_TERMS_SQL + """
, files AS (SELECT path, min(written_at) AS written_at, min(arrived_at) AS arrived_at FROM vis GROUP BY path),
batches AS (SELECT arrived_at, max(written_at) AS mw FROM files GROUP BY arrived_at),
marks AS (SELECT arrived_at, max(mw) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 2 HOUR AS watermark FROM batches)
SELECT path, written_at, arrived_at, watermark FROM files JOIN marks USING (arrived_at)
WHERE (epoch_us(written_at) // 3600000000 + 1) * 3600000000 <= epoch_us(watermark)"""

GAUGE_LATE_SAMPLES_SQL = """
WITH b AS (SELECT received_at, max(ts) AS mts FROM cluster_gauges GROUP BY received_at),
marks AS (SELECT received_at, max(mts) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 10 MINUTE AS watermark FROM b)
SELECT cluster_id, metric, ts, value, received_at, watermark FROM cluster_gauges JOIN marks USING (received_at)
WHERE (epoch_us(ts) // 300000000 + 1) * 300000000 <= epoch_us(watermark)"""
