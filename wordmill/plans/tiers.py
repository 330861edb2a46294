"""Tier plans and storage-listing checks over ``bucket_objects``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.operators import tiers as R
from wordmill.session import scratch_path
from wordmill.sources.tables import BUCKET_OBJECTS, CORPUS_LINES, CSV_LINES, read_table


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BUCKET_OBJECTS, "object_key", "size_bytes")


def copy_raw_tiers(spark: SparkSession, tables_dir: str, plan: DataFrame, root: str) -> None:
    lines = read_table(spark, tables_dir, CORPUS_LINES, "path", "line_no", "value")
    R.copy_tier_files(lines, plan, root, "path", "value")


def copy_csv_tiers(spark: SparkSession, tables_dir: str, plan: DataFrame, root: str) -> None:
    lines = read_table(spark, tables_dir, CSV_LINES, "shard", "line_no", "line")
    R.copy_tier_files(lines, plan.withColumnRenamed("shard_key", "source_key"), root, "shard", "line")


def build_raw_tiers(spark: SparkSession, tables_dir: str, copy_to: str | None = None) -> DataFrame:
    """Plan of the raw tiers (every listed file into each tier holding its collection), with the copy.

    The lines of every planned file are written as a text file at each of its
    tier keys below ``copy_to`` (a new folder under the shared checkpoint
    folder by default); the plan is returned.  A listed file without lines has
    a row in the plan and no copy.
    """
    plan = R.build_raw_tiers(_objects(spark, tables_dir))
    copy_raw_tiers(spark, tables_dir, plan, copy_to or scratch_path(spark, "raw-tiers"))
    return plan


def build_csv_tiers(spark: SparkSession, tables_dir: str, copy_to: str | None = None) -> DataFrame:
    """Plan of the CSV tiers (leading shares of the sorted shard listing), with the copy.

    Every chosen shard is written at its tier keys as in ``build_raw_tiers``.
    """
    plan = R.build_csv_tiers(_objects(spark, tables_dir))
    copy_csv_tiers(spark, tables_dir, plan, copy_to or scratch_path(spark, "csv-tiers"))
    return plan


def tier_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes of every raw and CSV tier."""
    return R.tier_sizes(read_table(spark, tables_dir, BUCKET_OBJECTS, "object_key", "size_bytes"))


def shard_listing_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards, empty shards and stray objects of the CSV output folder."""
    return R.shard_listing_check(_objects(spark, tables_dir),
                                 read_table(spark, tables_dir, CSV_LINES, "shard"))


def orphan_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files without loaded lines, and loaded paths never listed."""
    return R.orphan_objects(_objects(spark, tables_dir),
                            read_table(spark, tables_dir, CORPUS_LINES, "path"),
                            read_table(spark, tables_dir, CSV_LINES, "shard"))


# Expected-result SQL (DuckDB dialect).
RAW_TIERS_SQL = """
WITH src AS (
  SELECT object_key, split_part(object_key, '/', 2) AS collection, regexp_extract(object_key, '[^/]*$') AS name
  FROM bucket_objects
  WHERE regexp_matches(object_key, '^input/[^/]+/[^/]+$')
    AND split_part(object_key, '/', 2) IN ('novels', 'comments', 'corpus', 'wikipedia')
), raw_tiers AS (
  SELECT CAST(tier AS INTEGER) AS tier, object_key AS source_key, collection, name,
         'tiers/raw_' || tier || '/' || collection || '/' || name AS tier_key
  FROM src JOIN (VALUES (25, 'novels'), (75, 'novels'), (75, 'comments'), (75, 'corpus'),
    (100, 'novels'), (100, 'comments'), (100, 'corpus'), (100, 'wikipedia')) t(tier, collection) USING (collection)
)
"""

BUILD_RAW_TIERS_SQL = RAW_TIERS_SQL + "SELECT tier, source_key, tier_key FROM raw_tiers"

CSV_TIER_PLAN_SQL = """
WITH shards AS (
  SELECT object_key AS shard_key, size_bytes, row_number() OVER (ORDER BY object_key) AS rank, count(*) OVER () AS n
  FROM bucket_objects WHERE starts_with(object_key, 'output/csv_clean/part-')
), csv_tiers AS (
  SELECT CAST(t.tier AS INTEGER) AS tier, shard_key, size_bytes, rank,
         'tiers/csv_' || t.tier || '/' || regexp_extract(shard_key, '[^/]*$') AS tier_key
  FROM shards JOIN (VALUES (25), (75), (100)) t(tier) ON rank <= greatest(1, floor(n * t.tier / 100))
)
"""

BUILD_CSV_TIERS_SQL = CSV_TIER_PLAN_SQL + "SELECT tier, shard_key, rank, tier_key FROM csv_tiers"

TIER_SIZES_SQL = RAW_TIERS_SQL + ", " + CSV_TIER_PLAN_SQL.strip()[len("WITH "):] + """
, sizes AS (
  SELECT 'raw' AS kind, r.tier, count(*) AS files, sum(b.size_bytes) AS bytes,
         count(*) FILTER (WHERE regexp_matches(r.name, '^[_.]')) AS hidden_files
  FROM raw_tiers r JOIN bucket_objects b ON b.object_key = r.source_key GROUP BY r.tier
  UNION ALL
  SELECT 'csv', tier, count(*), sum(size_bytes), 0 FROM csv_tiers GROUP BY tier
)
SELECT g.kind, CAST(g.tier AS INTEGER) AS tier, coalesce(files, 0)::BIGINT AS files,
       coalesce(bytes, 0)::BIGINT AS bytes, coalesce(hidden_files, 0)::BIGINT AS hidden_files
FROM (VALUES ('raw', 25), ('raw', 75), ('raw', 100), ('csv', 25), ('csv', 75), ('csv', 100)) g(kind, tier)
LEFT JOIN sizes s ON s.kind = g.kind AND s.tier = g.tier"""

SHARD_LISTING_CHECK_SQL = """
SELECT b.object_key, CASE WHEN starts_with(b.object_key, 'output/csv_clean/part-') THEN 'shard' ELSE 'other' END AS kind,
       b.size_bytes, b.size_bytes = 0 AS empty, coalesce(l.lines, 0)::BIGINT AS lines
FROM bucket_objects b LEFT JOIN (SELECT shard, count(*) AS lines FROM csv_lines GROUP BY shard) l ON l.shard = b.object_key
WHERE starts_with(b.object_key, 'output/csv_clean/') AND b.object_key <> 'output/csv_clean/'"""

ORPHAN_OBJECTS_SQL = """
WITH listed AS (
  SELECT object_key FROM bucket_objects
  WHERE (starts_with(object_key, 'input/') OR starts_with(object_key, 'output/csv_clean/part-'))
    AND NOT ends_with(object_key, '/')
), loaded AS (
  SELECT DISTINCT path AS object_key FROM corpus_lines UNION SELECT DISTINCT shard FROM csv_lines
)
SELECT object_key, 'no_lines' AS issue FROM listed WHERE object_key NOT IN (SELECT object_key FROM loaded)
UNION ALL
SELECT object_key, 'not_listed' FROM loaded WHERE object_key NOT IN (SELECT object_key FROM listed)"""
