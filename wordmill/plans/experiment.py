"""The scaling experiment: tiers laid out as folders of files, and both jobs run on them.

The tables hold the lines of the raw text files and of the CSV shards.  They are
written as the files they came from, a folder for each tier, and the jobs read
these folders just as they read a tier in storage.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.tiers import TIER_PERCENTS
from wordmill.operators import tiers as R
from wordmill.plans import jobs
from wordmill.plans.corpus import VISIBLE_TERMS_SQL
from wordmill.plans.index import CSV_RECORDS_SQL, CSV_TIERS_SQL
from wordmill.plans.tiers import copy_csv_tiers, copy_raw_tiers
from wordmill.session import scratch_path
from wordmill.sources import csv, text
from wordmill.sources.tables import BUCKET_OBJECTS, CORPUS_LINES, read_table


def lay_out_raw_tiers(spark: SparkSession, tables_dir: str, *tiers: int) -> str:
    """Write the files of raw tiers below a new folder; tier T is its ``tiers/raw_T``, with a folder per collection."""
    files = read_table(spark, tables_dir, CORPUS_LINES, "path").distinct()
    plan = R.build_raw_tiers(files.withColumnRenamed("path", "object_key"))
    root = scratch_path(spark, "raw-tiers")
    copy_raw_tiers(spark, tables_dir, plan.where(F.col("tier").isin(*tiers)), root)
    return f"{root}/tiers"


def lay_out_csv_tiers(spark: SparkSession, tables_dir: str, *tiers: int) -> str:
    """Write the shards of CSV tiers below a new folder; tier T is its ``tiers/csv_T``."""
    plan = R.build_csv_tiers(read_table(spark, tables_dir, BUCKET_OBJECTS, "object_key", "size_bytes"))
    root = scratch_path(spark, "csv-tiers")
    copy_csv_tiers(spark, tables_dir, plan.where(F.col("tier").isin(*tiers)), root)
    return f"{root}/tiers"


def word_count(spark: SparkSession, tables_dir: str, tier: int = 25) -> DataFrame:
    """The word count's output lines for one raw tier."""
    out = scratch_path(spark, f"word-count-{tier}")
    jobs.word_count(spark, f"{lay_out_raw_tiers(spark, tables_dir, tier)}/raw_{tier}/*", out)
    return spark.read.text(out)


def inverted_index(spark: SparkSession, tables_dir: str, tier: int = 75) -> DataFrame:
    """The index job's output lines for one CSV tier."""
    out = scratch_path(spark, f"inverted-index-{tier}")
    jobs.inverted_index(spark, f"{lay_out_csv_tiers(spark, tables_dir, tier)}/csv_{tier}", out)
    return spark.read.text(out)


def tier_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the word count on every raw tier and the index job on every CSV tier, and time each run.

    ``output_lines`` and ``total`` (word occurrences, or pairs of word and
    document) are counted by the run itself while it writes.
    """
    raw, shards = lay_out_raw_tiers(spark, tables_dir, *TIER_PERCENTS), lay_out_csv_tiers(spark, tables_dir, *TIER_PERCENTS)
    runs = [(jobs.word_count, tier, f"{raw}/raw_{tier}/*") for tier in TIER_PERCENTS]
    runs += [(jobs.inverted_index, tier, f"{shards}/csv_{tier}") for tier in TIER_PERCENTS]
    results = []
    for job, tier, folder in runs:
        totals, start = Observation(), time.perf_counter()
        job(spark, folder, scratch_path(spark, f"{job.__name__}-{tier}"), totals)
        seconds = time.perf_counter() - start
        results.append((job.__name__, tier, totals.get["lines"], totals.get["total"] or 0, seconds))
    return spark.createDataFrame(results, "job STRING, tier INT, output_lines BIGINT, total BIGINT, seconds DOUBLE")


def scan_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that the text reader finds in the largest raw tier; it skips hidden files."""
    return text.scan_text(spark, f"{lay_out_raw_tiers(spark, tables_dir, 100)}/raw_100/*")


def scan_text_glob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same lines, with the collection whose folder they were found in."""
    return text.scan_text_glob(spark, f"{lay_out_raw_tiers(spark, tables_dir, 100)}/raw_100")


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that the CSV reader finds in the largest CSV tier, with the declared two-string schema."""
    return csv.scan_csv(spark, f"{lay_out_csv_tiers(spark, tables_dir, 100)}/csv_100")


# Expected-result SQL (DuckDB dialect).
WORD_COUNT_SQL = VISIBLE_TERMS_SQL + """
SELECT word || chr(9) || n AS value FROM (SELECT word, count(*) AS n FROM occ WHERE collection = 'novels' GROUP BY word)"""

_TIERED_RECORDS_SQL = CSV_RECORDS_SQL.replace("WITH raw AS", CSV_TIERS_SQL.strip() + ",\nraw AS", 1)

INVERTED_INDEX_SQL = _TIERED_RECORDS_SQL + """
, chosen AS (SELECT o.* FROM occ o JOIN csv_tiers t ON t.shard = o.shard AND t.tier = 75)
SELECT word || chr(9) || '[' || coalesce(string_agg(DISTINCT doc_id, ', ' ORDER BY doc_id), '') || ']' AS value
FROM chosen GROUP BY word"""

SCAN_TEXT_SQL = VISIBLE_TERMS_SQL + "SELECT coalesce(value, '') AS text FROM vis"

SCAN_TEXT_GLOB_SQL = VISIBLE_TERMS_SQL + "SELECT collection, coalesce(value, '') AS text FROM vis"

SCAN_CSV_SQL = _TIERED_RECORDS_SQL + """
SELECT doc_id, text FROM records WHERE shard IN (SELECT shard FROM csv_tiers WHERE tier = 100)"""

#: Without the measured seconds.
TIER_EXPERIMENT_SQL = VISIBLE_TERMS_SQL + ", " + _TIERED_RECORDS_SQL.replace("occ AS", "csv_occ AS").strip()[len("WITH "):] + """
, counted AS (
  SELECT 'word_count' AS job, t.tier, o.word, count(*) AS n
  FROM occ o JOIN (VALUES (25, 'novels'), (75, 'novels'), (75, 'comments'), (75, 'corpus'),
    (100, 'novels'), (100, 'comments'), (100, 'corpus'), (100, 'wikipedia')) t(tier, collection) USING (collection) GROUP BY ALL
  UNION ALL
  SELECT 'inverted_index', t.tier, o.word, count(DISTINCT o.doc_id) FROM csv_occ o JOIN csv_tiers t USING (shard) GROUP BY ALL
)
SELECT job, CAST(tier AS INTEGER) AS tier, count(c.word) AS output_lines, coalesce(sum(n), 0)::BIGINT AS total
FROM (SELECT * FROM (VALUES ('word_count'), ('inverted_index')) j(job), (VALUES (25), (75), (100)) t(tier)) LEFT JOIN counted c USING (job, tier)
GROUP BY job, tier"""
