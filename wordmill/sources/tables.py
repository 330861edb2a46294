"""Loading the Parquet tables the reports read.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder given by
the caller.  Reports select only the columns they use, so the scan reads just
those (``ReadSchema`` in the plan) and filters reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_LINES = "corpus_lines"
CSV_LINES = "csv_lines"
BUCKET_OBJECTS = "bucket_objects"
CLUSTERS = "clusters"
STEP_STATUS = "step_status"
CLUSTER_GAUGES = "cluster_gauges"
TAXI_TRIPS = "taxi_trips"
STREAM_PROGRESS = "stream_progress"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# A scan split into fewer parts than this (bounded by the cluster's cores) is
# spread before per-row work; larger tables are never reshuffled.
SPREAD_PARTITIONS = 64


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str, spread: bool = True) -> DataFrame:
    """Read one table, optionally projecting it to ``columns`` right at the scan.

    A small table stored as one Parquet row group scans as a single task, which
    would also run all the per-row work (tokenising) downstream of it.  When the
    scan has fewer than ``min(cores, 64)`` partitions its rows are spread
    round-robin first; a large table already scans as many partitions and is
    left as it is, so no extra shuffle appears at scale, and a small table on a
    big cluster is never cut into thousands of tiny tasks.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns:
        df = df.select(*columns)
    if spread:
        target = min(spark.sparkContext.defaultParallelism, SPREAD_PARTITIONS)
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df
