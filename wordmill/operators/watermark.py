"""Batch replays of the streaming watermark rule.

A stream that receives input in batches keeps a watermark equal to the greatest
event time seen in earlier batches minus a delay; an input whose event-time
window ends at or before that watermark is late and ignored.  These functions
apply the same rule to a table that records when each input arrived, so the
streaming results can be reproduced, checked and explained (which inputs were
late) in one declarative batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions import terms as T
from wordmill.functions.paths import is_hidden
from wordmill.functions.timecols import MICROS, bucket_index, floor_to, micros
from wordmill.operators.series import max_before


def late_flags(df: DataFrame, event: str, arrival: str, window_seconds: int, delay_seconds: int,
               chunk_seconds: int = 86400) -> DataFrame:
    """Add ``watermark`` (as seen on arrival) and ``late`` to rows with event and arrival times.

    ``chunk_seconds`` sizes the arrival-time chunks of the running maximum: a
    chunk's rows share one task, so dense inputs (gauge samples) use hours.
    """
    seen = max_before(df, arrival, event, "_max_seen", chunk_seconds)
    wm = F.timestamp_micros(micros("_max_seen") - F.lit(delay_seconds * MICROS))
    window_end_us = (bucket_index(event, window_seconds) + F.lit(1)) * F.lit(window_seconds * MICROS)
    return (seen.withColumn("watermark", wm)
            .withColumn("late", F.coalesce(window_end_us <= micros("watermark"), F.lit(False)))
            .drop("_max_seen"))


def windowed_term_counts_replay(lines: DataFrame, window_seconds: int = 3600,
                                delay_seconds: int = 7200) -> DataFrame:
    """Hourly term counts by write time of files that were not late on arrival.

    ``lines`` is ``(path, line_no, value, written_at, arrived_at)``; a file
    arrives whole at its ``arrived_at``.  The watermark is computed per file
    (one row per file), then joined back to the file's lines.
    """
    vis = lines.where(~is_hidden("path"))
    files = vis.groupBy("path").agg(F.min("written_at").alias("written_at"), F.min("arrived_at").alias("arrived_at"))
    on_time = late_flags(files, "written_at", "arrived_at", window_seconds, delay_seconds).where(~F.col("late"))
    return (vis.join(on_time.select("path"), "path", "left_semi")
            .select(floor_to("written_at", window_seconds).alias("window_start"),
                    F.explode(T.terms("value")).alias("word"))
            .groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n")))


def late_files(lines: DataFrame, window_seconds: int = 3600, delay_seconds: int = 7200) -> DataFrame:
    """Files ignored by the windowed term counts, with the watermark they met."""
    vis = lines.where(~is_hidden("path"))
    files = vis.groupBy("path").agg(F.min("written_at").alias("written_at"), F.min("arrived_at").alias("arrived_at"))
    return (late_flags(files, "written_at", "arrived_at", window_seconds, delay_seconds)
            .where(F.col("late")).select("path", "written_at", "arrived_at", "watermark"))


def gauge_maxima_replay(samples: DataFrame, window_seconds: int = 300, delay_seconds: int = 600) -> DataFrame:
    """Five-minute maxima of samples that were not late when they were received."""
    flagged = late_flags(samples, "ts", "received_at", window_seconds, delay_seconds, chunk_seconds=3600)
    return (flagged.where(~F.col("late"))
            .groupBy("cluster_id", "metric", floor_to("ts", window_seconds).alias("window_start"))
            .agg(F.max("value").alias("max_value"), F.count(F.lit(1)).alias("samples")))


def late_gauge_samples(samples: DataFrame, window_seconds: int = 300, delay_seconds: int = 600) -> DataFrame:
    """Gauge samples the five-minute maxima ignore as late, with the watermark they met."""
    return (late_flags(samples, "ts", "received_at", window_seconds, delay_seconds, chunk_seconds=3600)
            .where(F.col("late"))
            .select("cluster_id", "metric", "ts", "value", "received_at", "watermark"))
