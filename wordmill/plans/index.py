"""CSV record and index reports over ``csv_lines`` (and the bucket listing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import csvdocs as D
from wordmill.operators.csv_multiline import parse_csv_multiline as parse_multiline
from wordmill.operators import index as X
from wordmill.operators.related import related_documents as related
from wordmill.operators.tiers import build_csv_tiers
from wordmill.plans.corpus import STOPWORD_LIST_SQL
from wordmill.session import scratch_path
from wordmill.sources.csv import scan_csv
from wordmill.sources.tables import BUCKET_OBJECTS, CORPUS_LINES, CSV_LINES, read_table


def csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.parse_records(read_table(spark, tables_dir, CSV_LINES, "shard", "line_no", "line"))


def shard_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(tier, shard)`` of the CSV tiers planned from the listing."""
    return (build_csv_tiers(read_table(spark, tables_dir, BUCKET_OBJECTS, "object_key", "size_bytes"))
            .select("tier", F.col("shard_key").alias("shard")))


def parse_csv_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard lines parsed into records exactly as the default headerless reader does."""
    return csv_records(spark, tables_dir)


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines set aside before indexing, with the first reason that applies.

    The classified lines are written once to a new table below the shared
    checkpoint folder (clean records and quarantined lines in separate
    partitions); the quarantined lines are read back from it.
    """
    out = scratch_path(spark, "csv-quarantine")
    D.split_quarantine(read_table(spark, tables_dir, CSV_LINES, "shard", "line_no", "line"), out)
    return (spark.read.parquet(out).where(F.col("is_clean").cast("string") == "false")
            .select("shard", "line_no", "line", "reason"))


def duplicate_doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document ids that several records share."""
    return D.duplicate_doc_ids(csv_records(spark, tables_dir))


def padded_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical CSV ids written in several ways, with their variants."""
    return D.padded_id_variants(csv_records(spark, tables_dir))


def postings_with_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term in each document."""
    return X.postings_with_tf(csv_records(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents containing each term, with its collection frequency."""
    return X.document_frequency(csv_records(spark, tables_dir))


def longest_posting_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 terms with the longest posting lists."""
    return X.longest_posting_lists(csv_records(spark, tables_dir))


def index_size_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, documents, words, postings and longest list at CSV tiers 25, 75, 100."""
    return X.index_size_by_tier(csv_records(spark, tables_dir), shard_tiers(spark, tables_dir))


def search_all_terms(spark: SparkSession, tables_dir: str, queries: DataFrame) -> DataFrame:
    """Boolean AND search of ``queries`` ``(query_id, text)`` over the CSV documents."""
    return X.search_all_terms(csv_records(spark, tables_dir), queries)


def bm25_top10(spark: SparkSession, tables_dir: str, queries: DataFrame) -> DataFrame:
    """The 10 best CSV documents per query ``(query_id, text)`` by BM25."""
    return X.bm25_top(csv_records(spark, tables_dir), queries, k=10)


def index_parse_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index entries that the default reading of the shards loses or adds, against standard quoting."""
    changes = X.index_difference(csv_records(spark, tables_dir), parse_csv_multiline(spark, tables_dir))
    return changes.withColumnsRenamed({"old_docs": "default_docs", "new_docs": "standard_docs"})


def related_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 CSV documents most similar to each by their weighted terms."""
    return related(csv_records(spark, tables_dir))


# Expected-result SQL (DuckDB dialect).  DuckDB has no CSV-line parser, so the
# default dialect's rules are spelled out with regular expressions: a quoted
# field's content is any run of non-quote characters and of quotes preceded by
# a backslash; ``\"`` inside it stands for a quote.
_QCONTENT = r'(?:[^"\\]|\\+[^"\\]|\\+")*'


def _field_sql(src: str) -> str:
    """SQL ``CASE`` pieces giving (value, rest) of the first field of ``src``."""
    closed = rf'^"({_QCONTENT})"(,|$)'
    malformed = rf'^("{_QCONTENT}"[^,]*)'
    value = f"""CASE
      WHEN NOT starts_with({src}, '"') THEN nullif(regexp_extract({src}, '^([^,]*)', 1), '')
      WHEN regexp_matches({src}, '{closed}') THEN nullif(replace(regexp_extract({src}, '{closed}', 1), '\\"', '"'), '')
      WHEN regexp_matches({src}, '^"{_QCONTENT}"') THEN regexp_extract({src}, '{malformed}', 1)
      WHEN {src} = '"' THEN '"'
      ELSE replace(substr({src}, 2), '\\"', '"') END"""
    rest = f"""CASE
      WHEN NOT starts_with({src}, '"') THEN
        CASE WHEN contains({src}, ',') THEN substr({src}, strpos({src}, ',') + 1) END
      WHEN regexp_matches({src}, '^"{_QCONTENT}"') THEN
        CASE WHEN regexp_matches(regexp_extract({src}, '^"{_QCONTENT}"(.*)$', 1), ',')
             THEN substr(regexp_extract({src}, '^"{_QCONTENT}"(.*)$', 1),
                         strpos(regexp_extract({src}, '^"{_QCONTENT}"(.*)$', 1), ',') + 1) END
      END"""
    return value, rest


_F1_VALUE, _F1_REST = _field_sql("line")
_F2_VALUE, _ = _field_sql("rest1")

CSV_RECORDS_SQL = f"""
WITH raw AS (
  SELECT shard, line_no, line FROM csv_lines WHERE NOT regexp_matches(line, '^[\\x00-\\x20]*$')
), f1 AS (
  SELECT shard, line_no, line, {_F1_VALUE} AS doc_id, {_F1_REST} AS rest1 FROM raw
), records AS (
  SELECT shard, line_no, doc_id, CASE WHEN rest1 IS NULL THEN NULL ELSE {_F2_VALUE} END AS text FROM f1
), occ AS (
  SELECT shard, line_no, doc_id,
         unnest(list_filter(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9]+'),
                            lambda w: length(w) >= 3 AND NOT list_contains({STOPWORD_LIST_SQL}, w))) AS word
  FROM records
)
"""

PARSE_CSV_DOCUMENTS_SQL = CSV_RECORDS_SQL + "SELECT shard, line_no, doc_id, text FROM records"

DUPLICATE_DOC_IDS_SQL = CSV_RECORDS_SQL + """
SELECT doc_id, count(*) AS records, list_sort(list(DISTINCT shard)) AS shards, count(DISTINCT text) AS distinct_texts
FROM records WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING count(*) >= 2"""

PADDED_ID_VARIANTS_SQL = CSV_RECORDS_SQL + """
, keyed AS (
  SELECT doc_id, regexp_replace(regexp_replace(lower(regexp_replace(doc_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')),
                                               '^doc-', ''), '^0+([0-9])', '\\1') AS canonical_id
  FROM records WHERE doc_id IS NOT NULL
)
SELECT canonical_id, list_sort(list(DISTINCT doc_id)) AS variants, count(*) AS records
FROM keyed GROUP BY canonical_id HAVING count(DISTINCT doc_id) >= 2"""

POSTINGS_WITH_TF_SQL = CSV_RECORDS_SQL + """
SELECT word, doc_id, count(*) AS tf FROM occ WHERE doc_id IS NOT NULL GROUP BY word, doc_id"""

#: Every pair of documents with a score above 0.
DOCUMENT_SCORES_SQL = CSV_RECORDS_SQL + """
, tf AS (SELECT word, doc_id, count(*) AS tf FROM occ WHERE doc_id IS NOT NULL GROUP BY word, doc_id),
weights AS (SELECT word, doc_id, tf * ln((SELECT count(DISTINCT doc_id) FROM tf) / count(*) OVER (PARTITION BY word)) AS w FROM tf),
units AS (SELECT word, doc_id, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS w FROM weights WHERE w > 0)
SELECT a.doc_id, b.doc_id AS related_id, sum(a.w * b.w) AS score
FROM units a JOIN units b ON a.word = b.word AND a.doc_id <> b.doc_id GROUP BY ALL"""

DOCUMENT_FREQUENCY_SQL = CSV_RECORDS_SQL + """
SELECT word, count(DISTINCT doc_id) AS df, count(*) AS cf FROM occ GROUP BY word"""

LONGEST_POSTING_LISTS_SQL = CSV_RECORDS_SQL + """
, d AS (SELECT word, count(DISTINCT doc_id) AS df FROM occ GROUP BY word)
SELECT CAST(rank AS INTEGER) AS rank, word, df,
       df / (SELECT count(DISTINCT doc_id) FROM records) AS share
FROM (SELECT *, row_number() OVER (ORDER BY df DESC, word) AS rank FROM d) WHERE rank <= 20"""

CSV_TIERS_SQL = """
WITH shards AS (
  SELECT object_key AS shard, row_number() OVER (ORDER BY object_key) AS rank, count(*) OVER () AS n
  FROM bucket_objects WHERE starts_with(object_key, 'output/csv_clean/part-')
), csv_tiers AS (
  SELECT CAST(t.tier AS INTEGER) AS tier, shard, rank, n
  FROM shards JOIN (VALUES (25), (75), (100)) t(tier) ON rank <= greatest(1, floor(n * t.tier / 100))
)
"""

INDEX_SIZE_BY_TIER_SQL = CSV_RECORDS_SQL.replace("WITH raw AS", CSV_TIERS_SQL.strip().rstrip() + ",\nraw AS", 1) + """
, rec_t AS (SELECT tier, count(*) AS records, count(DISTINCT doc_id) AS documents
            FROM records JOIN csv_tiers USING (shard) GROUP BY tier),
pairs AS (SELECT DISTINCT tier, word, doc_id FROM occ JOIN csv_tiers USING (shard)),
per_word AS (SELECT tier, word, count(doc_id) AS ids FROM pairs GROUP BY tier, word),
word_t AS (SELECT tier, count(*) AS words, sum(ids) AS postings, max(ids) AS longest FROM per_word GROUP BY tier)
SELECT CAST(t.tier AS INTEGER) AS tier, coalesce(records, 0)::BIGINT AS records,
       coalesce(documents, 0)::BIGINT AS documents, coalesce(words, 0)::BIGINT AS words,
       coalesce(postings, 0)::BIGINT AS postings, coalesce(longest, 0)::BIGINT AS longest
FROM (VALUES (25), (75), (100)) t(tier) LEFT JOIN rec_t USING (tier) LEFT JOIN word_t USING (tier)"""

CSV_QUARANTINE_SQL = CSV_RECORDS_SQL.replace(
    "WHERE NOT regexp_matches(line, '^[\\x00-\\x20]*$')", "") + """
, third AS (
  SELECT f1.*, CASE WHEN rest1 IS NULL THEN NULL ELSE """ + _field_sql("rest1")[1] + """ END AS rest2 FROM f1
), classified AS (
  SELECT t.shard, t.line_no, c.line, c.doc_id, r.text, t.rest2,
    CASE
      WHEN regexp_matches(replace(c.line, chr(160), ' '), '^[ \\t\\n\\x0B\\f\\r]*$') THEN 'blank'
      WHEN (length(c.line) - length(replace(c.line, '"', ''))
            - (length(c.line) - length(replace(c.line, '\\"', ''))) // 2) % 2 = 1 THEN 'unbalanced_quote'
      WHEN c.doc_id IS NULL THEN 'missing_id'
      WHEN r.text IS NULL THEN 'missing_text'
      WHEN t.rest2 IS NOT NULL THEN 'extra_fields'
      WHEN regexp_matches(replace(c.doc_id, chr(160), ' '), '^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$') THEN 'padded_id'
    END AS reason
  FROM third t JOIN f1 c USING (shard, line_no) JOIN records r USING (shard, line_no)
)
SELECT shard, line_no, line, reason FROM classified WHERE reason IS NOT NULL"""

INDEX_INCREMENTAL_MERGE_SQL = CSV_RECORDS_SQL.replace("WITH raw AS", CSV_TIERS_SQL.strip() + ",\nraw AS", 1) + """
, chosen AS (SELECT o.* FROM occ o JOIN csv_tiers t ON t.shard = o.shard AND t.tier = 100)
SELECT word, coalesce(list_sort(list(DISTINCT doc_id) FILTER (WHERE doc_id IS NOT NULL)), CAST([] AS VARCHAR[])) AS doc_ids
FROM chosen GROUP BY word"""


def parse_csv_multiline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard records under standard quoting: quoted line breaks and doubled quotes kept."""
    return parse_multiline(read_table(spark, tables_dir, CSV_LINES, "shard", "line_no", "line"))


def prepare_csv_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw collections into ``doc_id,text`` CSV shards and read them back.

    One document per non-blank line of the visible files; the shards are
    written to a new folder below the shared checkpoint folder and the returned
    rows are what the index job's reader sees in them.
    """
    docs = D.cleaned_line_documents(read_table(spark, tables_dir, CORPUS_LINES, "path", "line_no", "value"))
    out = scratch_path(spark, "csv_clean")
    D.write_csv_shards(docs, out, shards=spark.sparkContext.defaultParallelism)
    return scan_csv(spark, out)
