"""The word count and index building blocks, each run on its own over the tables.

Every operator of the two jobs (normalise, tokenize, filter, count, collect,
format) and of the tier and run-metric steps can be inspected separately here,
on the same inputs the full jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import steps as S
from wordmill.operators import text as P
from wordmill.operators.csvdocs import BLANK_CSV_LINE
from wordmill.operators import tiers as R
from wordmill.operators.corpus import visible_lines, with_collection
from wordmill.plans.corpus import STOPWORD_LIST_SQL, VISIBLE_TERMS_SQL
from wordmill.plans.index import CSV_RECORDS_SQL, CSV_TIERS_SQL, csv_records, shard_tiers
from wordmill.plans.runs import FINAL_STEPS_SQL, _gauges, _steps
from wordmill.session import scratch_path
from wordmill.sources.sinks import write_text as write_text_files
from wordmill.sources.tables import CORPUS_LINES, read_table


def _text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, CORPUS_LINES, "path", "line_no", "value")
    return visible_lines(lines).withColumnRenamed("value", "text")


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible lines lowercased with every character outside a-z0-9 turned into a space."""
    return P.normalize_text(_text_lines(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``[a-z0-9]+`` token of the visible lines, before any filter."""
    return P.tokenize(_text_lines(spark, tables_dir))


def filter_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that are not stopwords (short tokens kept)."""
    return P.filter_stopwords(P.tokenize(_text_lines(spark, tables_dir)))


def filter_min_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of three or more characters (stopwords kept)."""
    return P.filter_min_length(P.tokenize(_text_lines(spark, tables_dir)))


def count_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term of the visible lines."""
    return P.count_terms(P.extract_terms(_text_lines(spark, tables_dir)))


def format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word<TAB>count`` lines of the whole corpus."""
    return P.format_counts(P.count_terms(P.extract_terms(_text_lines(spark, tables_dir))))


def collect_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct non-NULL ids of every term of the CSV records."""
    return P.collect_postings(P.extract_distinct_terms(csv_records(spark, tables_dir).select("doc_id", "text")))


def format_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word<TAB>[id, id]`` lines over all CSV records."""
    records = csv_records(spark, tables_dir).select("doc_id", "text")
    return P.format_postings(P.collect_postings(P.extract_distinct_terms(records)))


def write_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus's ``word<TAB>count`` lines written as text part files to a new folder, read back."""
    out = scratch_path(spark, "word-counts")
    write_text_files(P.format_counts(P.count_terms(P.extract_terms(_text_lines(spark, tables_dir)))), out)
    return spark.read.text(out)


def project_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV fields bound by position (``_c0``, ``_c1``, extra fields dropped) as ``(doc_id, text)``."""
    lines = read_table(spark, tables_dir, "csv_lines", "line").where(~F.col("line").rlike(BLANK_CSV_LINE))
    positional = lines.select(F.from_csv("line", "_c0 STRING, _c1 STRING, _c2 STRING").alias("r")).select("r.*")
    return P.project_documents(positional, 0, 1)


def tiers_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visible line once per raw tier holding its collection."""
    lines = with_collection(_text_lines(spark, tables_dir)).select("path", "line_no", "collection")
    return R.tiers_by_collection(lines)


def tiers_by_shard_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV record once per CSV tier holding its shard, with the shard's rank."""
    recs = csv_records(spark, tables_dir).select("shard", "line_no")
    listing = shard_tiers(spark, tables_dir).select("shard").distinct()
    return R.tiers_by_shard_prefix(recs.join(listing, "shard", "left_semi"), "shard", shards=listing)


def write_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines stored partitioned by tier and collection, then tier 75 read back alone (pruned)."""
    lines = with_collection(_text_lines(spark, tables_dir)).select("path", "line_no", "text", "collection")
    out = scratch_path(spark, "tiers")
    R.write_tiers(R.tiers_by_collection(lines), out, by=("tier", "collection"))
    return (spark.read.parquet(out).where(F.col("tier") == 75)
            .select("tier", "collection", "path", "line_no", "text"))


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-second duration of every step's final observation (finished steps only)."""
    return S.run_durations(_steps(spark, tables_dir)).select("step_id", "name", "state", "duration_s")


def run_peak_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak containers and memory over each finished step's padded window."""
    runs = S.run_peak_usage(S.run_durations(_steps(spark, tables_dir)), _gauges(spark, tables_dir))
    return runs.select("step_id", "peak_containers", "peak_memory_mb")


def run_resource_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak times duration per step, truncated."""
    return S.step_metrics(_steps(spark, tables_dir), _gauges(spark, tables_dir)).select(
        "step_id", "name", "state", "duration_s", "container_seconds", "mb_seconds")


# Expected-result SQL (DuckDB dialect).
_TOKENS_SQL = VISIBLE_TERMS_SQL + """
, toks AS (
  SELECT path, line_no, unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9]+')) AS word
  FROM vis
)
"""

NORMALIZE_TEXT_SQL = VISIBLE_TERMS_SQL + """
SELECT path, line_no, regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '[^a-z0-9]', ' ', 'g') AS text FROM vis"""

TOKENIZE_SQL = _TOKENS_SQL + "SELECT path, line_no, word FROM toks"

FILTER_STOPWORDS_SQL = _TOKENS_SQL + f"SELECT path, line_no, word FROM toks WHERE NOT list_contains({STOPWORD_LIST_SQL}, word)"

FILTER_MIN_LENGTH_SQL = _TOKENS_SQL + "SELECT path, line_no, word FROM toks WHERE length(word) >= 3"

COUNT_TERMS_SQL = VISIBLE_TERMS_SQL + "SELECT word, count(*) AS n FROM occ GROUP BY word"

FORMAT_COUNTS_SQL = VISIBLE_TERMS_SQL + "SELECT word || chr(9) || count(*) AS value FROM occ GROUP BY word"

COLLECT_POSTINGS_SQL = CSV_RECORDS_SQL + """
SELECT word, coalesce(list_sort(list(DISTINCT doc_id) FILTER (WHERE doc_id IS NOT NULL)), CAST([] AS VARCHAR[])) AS doc_ids
FROM occ GROUP BY word"""

FORMAT_POSTINGS_SQL = CSV_RECORDS_SQL + """
SELECT word || chr(9) || '[' || coalesce(string_agg(DISTINCT doc_id, ', ' ORDER BY doc_id), '') || ']' AS value
FROM occ GROUP BY word"""

WRITE_TEXT_SQL = FORMAT_COUNTS_SQL

PROJECT_DOCUMENTS_SQL = CSV_RECORDS_SQL + "SELECT doc_id, text FROM records"

TIERS_BY_COLLECTION_SQL = VISIBLE_TERMS_SQL + """
SELECT CAST(tier AS INTEGER) AS tier, path, line_no, collection FROM vis JOIN tier_map USING (collection)"""

TIERS_BY_SHARD_PREFIX_SQL = CSV_RECORDS_SQL.replace("WITH raw AS", CSV_TIERS_SQL.strip() + ",\nraw AS", 1) + """
SELECT t.tier, r.shard, r.line_no, CAST(t.rank AS BIGINT) AS rank FROM records r JOIN csv_tiers t USING (shard)"""

WRITE_TIERS_SQL = VISIBLE_TERMS_SQL + """
SELECT CAST(75 AS INTEGER) AS tier, collection, path, line_no, value AS text FROM vis
WHERE collection IN ('novels', 'comments', 'corpus')"""

RUN_DURATIONS_SQL = FINAL_STEPS_SQL + "SELECT step_id, name, state, duration_s FROM timed"

RUN_PEAK_USAGE_SQL = FINAL_STEPS_SQL + "SELECT step_id, peak_containers, peak_memory_mb FROM metrics"

RUN_RESOURCE_SECONDS_SQL = FINAL_STEPS_SQL + """
SELECT step_id, name, state, duration_s, container_seconds, mb_seconds FROM metrics"""
