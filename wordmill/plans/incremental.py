"""Incremental jobs: apply a stored base, then only the newly arrived input.

Each job keeps its table in a new folder under the shared checkpoint folder,
applies the base input, applies the delta, applies the delta a second time to
show the rerun is a no-op, and returns the final snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import incremental as I
from wordmill.operators.series import lower_median
from wordmill.plans.index import INDEX_INCREMENTAL_MERGE_SQL, csv_records, shard_tiers
from wordmill.session import materialize, scratch_path
from wordmill.sources.table_store import VersionedTable
from wordmill.sources.tables import CORPUS_LINES, STEP_STATUS, read_table


def incremental_term_counts(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Stored term counts of files arrived before ``cutoff`` plus the files arrived since."""
    lines = read_table(spark, tables_dir, CORPUS_LINES, "path", "line_no", "value", "arrived_at")
    if cutoff is None:
        cutoff = lower_median(materialize(lines.select("path", "arrived_at").distinct()), "arrived_at")
    store = VersionedTable(spark, scratch_path(spark, "term-counts"))
    I.merge_term_counts(store, lines.where(F.col("arrived_at") < cutoff))
    delta = lines.where(F.col("arrived_at") >= cutoff)
    I.merge_term_counts(store, delta)
    I.merge_term_counts(store, delta)
    return store.read().select("word", "n")


def index_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored index of the tier-25 shards updated with the other tier-100 shards."""
    records = csv_records(spark, tables_dir)
    tiers = shard_tiers(spark, tables_dir)
    base_shards = tiers.where(F.col("tier") == 25).select("shard")
    all_shards = tiers.where(F.col("tier") == 100).select("shard")
    store = VersionedTable(spark, scratch_path(spark, "index"))
    I.merge_index(store, records.join(base_shards, "shard", "left_semi"))
    delta = records.join(all_shards, "shard", "left_semi").join(base_shards, "shard", "left_anti")
    I.merge_index(store, delta)
    I.merge_index(store, delta)
    return I.read_index(store)


def index_replace_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored index of all shards after the tier-25 shards were delivered anew.

    The new delivery holds the odd lines of each shard; what only the others
    gave leaves the index.  The same delivery is applied twice.
    """
    records, tiers = csv_records(spark, tables_dir), shard_tiers(spark, tables_dir)
    first, again = (tiers.where(F.col("tier") == tier).select("shard") for tier in (100, 25))
    store = VersionedTable(spark, scratch_path(spark, "index"))
    I.merge_index(store, records.join(first, "shard", "left_semi"), delivered=first)
    corrected = records.where("line_no % 2 = 1").join(again, "shard", "left_semi")
    I.merge_index(store, corrected, version=2, delivered=again)
    I.merge_index(store, corrected, version=2, delivered=again)
    return I.read_index(store)


STEP_COLUMNS = ["cluster_id", "name", "state", "started_at", "ended_at"]


def upsert_step_states(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Stored current step rows from observations before ``cutoff``, merged with the rest."""
    obs = read_table(spark, tables_dir, STEP_STATUS, "step_id", *STEP_COLUMNS, "polled_at")
    if cutoff is None:
        cutoff = lower_median(obs, "polled_at")
    store = VersionedTable(spark, scratch_path(spark, "steps"))
    I.merge_latest(store, obs.where(F.col("polled_at") < cutoff), "step_id", "polled_at", STEP_COLUMNS, "initial")
    batch = obs.where(F.col("polled_at") >= cutoff)
    I.merge_latest(store, batch, "step_id", "polled_at", STEP_COLUMNS, "batch-1")
    I.merge_latest(store, batch, "step_id", "polled_at", STEP_COLUMNS, "batch-1")
    return store.read().select("step_id", *STEP_COLUMNS, "polled_at")


# Expected-result SQL (DuckDB dialect): the merged tables equal a rebuild from all input.
INDEX_REPLACE_SHARDS_SQL = INDEX_INCREMENTAL_MERGE_SQL.replace("t.tier = 100)", """t.tier = 100
  WHERE o.line_no % 2 = 1 OR o.shard NOT IN (SELECT shard FROM csv_tiers WHERE tier = 25))""")

UPSERT_STEP_STATES_SQL = """
SELECT step_id, cluster_id, name, state, started_at, ended_at, polled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY polled_at DESC) AS rn FROM step_status) WHERE rn = 1"""
