"""Corpus reports over the ``corpus_lines`` table, as ``(spark, tables_dir)`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.functions.terms import STOPWORDS
from wordmill.operators import corpus as C
from wordmill.operators.related import spelling_suggestions as suggest
from wordmill.sources.tables import BUCKET_OBJECTS, CORPUS_LINES, read_table


def _lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, CORPUS_LINES, *(cols or ("path", "line_no", "value")))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every term over all visible raw text lines."""
    return C.term_counts(_lines(spark, tables_dir, "path", "value"))


def term_counts_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term occurrences per collection."""
    return C.term_counts_by_collection(_lines(spark, tables_dir, "path", "value"))


def term_counts_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of tiers 25, 75 and 100 in one pass."""
    return C.term_counts_by_tier(_lines(spark, tables_dir, "path", "value"))


def top_terms_per_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent terms of each collection."""
    return C.top_terms_per_collection(_lines(spark, tables_dir, "path", "value"))


def vocabulary_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input volume and vocabulary growth across the tiers."""
    return C.vocabulary_by_tier(_lines(spark, tables_dir, "path", "value"))


def hapax_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms occurring exactly once in a collection."""
    return C.hapax_by_collection(_lines(spark, tables_dir, "path", "line_no", "value"))


def term_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of term lengths per collection."""
    return C.term_length_histogram(_lines(spark, tables_dir, "path", "value"))


def stopword_share_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens removed by the length and stopword filters, per collection."""
    return C.stopword_share_by_collection(_lines(spark, tables_dir, "path", "value"))


def lost_non_ascii_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with non-ASCII letters that the ASCII term rule cuts or drops."""
    return C.lost_non_ascii_words(_lines(spark, tables_dir, "path", "value"))


def file_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file line, byte, term and longest-line statistics."""
    return C.file_line_stats(_lines(spark, tables_dir, "path", "value"))


def collection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, blank lines, terms and distinct terms per collection."""
    return C.collection_summary(_lines(spark, tables_dir, "path", "value"),
                                read_table(spark, tables_dir, BUCKET_OBJECTS, "object_key"))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed more than an hour after they were written."""
    return C.late_file_report(_lines(spark, tables_dir, "path", "written_at", "arrived_at"))


def sample_lines_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 1% sample of non-blank lines of each collection."""
    return C.sample_lines_by_collection(_lines(spark, tables_dir, "path", "line_no", "value"))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines repeated across the corpus after case and spacing normalisation."""
    return C.duplicate_lines(_lines(spark, tables_dir, "path", "value"))


def new_terms_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the vocabulary grows with each day of file writes."""
    return C.new_terms_per_day(_lines(spark, tables_dir, "path", "value", "written_at"))


def collection_vocabulary_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared vocabulary of each pair of collections."""
    return C.collection_vocabulary_overlap(_lines(spark, tables_dir, "path", "value"))


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For rare terms, the far more frequent term one edit away."""
    return suggest(term_counts(spark, tables_dir))


# Expected-result SQL (DuckDB dialect) over the same tables, used by the tests to
# check the Spark jobs above.  DuckDB lowercases U+0130 to a plain i, so it is
# first spelled as Java and Spark lowercase it (i plus a combining dot).
STOPWORD_LIST_SQL = "[" + ", ".join(f"'{w}'" for w in STOPWORDS) + "]"

VISIBLE_TERMS_SQL = f"""
WITH vis AS (
  SELECT path, line_no, value, written_at, arrived_at, split_part(path, '/', 2) AS collection
  FROM corpus_lines WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$')
), occ AS (
  SELECT collection, path, line_no,
         unnest(list_filter(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9]+'),
                            lambda w: length(w) >= 3 AND NOT list_contains({STOPWORD_LIST_SQL}, w))) AS word
  FROM vis
), by_coll AS (
  SELECT collection, word, count(*) AS n FROM occ GROUP BY collection, word
), tier_map AS (
  SELECT * FROM (VALUES (25, 'novels'), (75, 'novels'), (75, 'comments'), (75, 'corpus'),
    (100, 'novels'), (100, 'comments'), (100, 'corpus'), (100, 'wikipedia')) t(tier, collection)
)
"""

TERM_COUNTS_SQL = VISIBLE_TERMS_SQL + "SELECT word, count(*) AS n FROM occ GROUP BY word"

SPELLING_SUGGESTIONS_SQL = VISIBLE_TERMS_SQL + """
, counts AS (SELECT word, count(*) AS n FROM occ GROUP BY word)
SELECT word, n, suggestion, suggestion_n FROM (
  SELECT a.word, a.n, b.word AS suggestion, b.n AS suggestion_n, row_number() OVER (PARTITION BY a.word ORDER BY b.n DESC, b.word) AS place
  FROM counts a JOIN counts b ON b.n >= 20 * a.n AND abs(length(a.word) - length(b.word)) <= 1 AND levenshtein(a.word, b.word) = 1)
WHERE place = 1"""

TERM_COUNTS_BY_COLLECTION_SQL = VISIBLE_TERMS_SQL + "SELECT collection, word, n FROM by_coll"

TERM_COUNTS_BY_TIER_SQL = VISIBLE_TERMS_SQL + """
SELECT CAST(tier AS INTEGER) AS tier, word, sum(n)::BIGINT AS n
FROM by_coll JOIN tier_map USING (collection) GROUP BY tier, word"""

TOP_TERMS_PER_COLLECTION_SQL = VISIBLE_TERMS_SQL + """
SELECT collection, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY collection ORDER BY n DESC, word) AS rank FROM by_coll)
WHERE rank <= 20"""

VOCABULARY_BY_TIER_SQL = VISIBLE_TERMS_SQL + """
, lines_t AS (
  SELECT tier, count(DISTINCT path) AS files, count(*) AS lines,
         sum(coalesce(strlen(value), 0)) + count(*) AS bytes
  FROM vis JOIN tier_map USING (collection) GROUP BY tier
), terms_t AS (
  SELECT tier, sum(n) AS terms, count(DISTINCT word) AS distinct_terms
  FROM by_coll JOIN tier_map USING (collection) GROUP BY tier
)
SELECT CAST(t.tier AS INTEGER) AS tier, coalesce(files, 0)::BIGINT AS files, coalesce(lines, 0)::BIGINT AS lines,
       coalesce(bytes, 0)::BIGINT AS bytes, coalesce(terms, 0)::BIGINT AS terms,
       coalesce(distinct_terms, 0)::BIGINT AS distinct_terms
FROM (VALUES (25), (75), (100)) t(tier) LEFT JOIN lines_t USING (tier) LEFT JOIN terms_t USING (tier)"""

HAPAX_BY_COLLECTION_SQL = VISIBLE_TERMS_SQL + """
SELECT collection, word, min(path) AS path, min(line_no) AS line_no
FROM occ GROUP BY collection, word HAVING count(*) = 1"""

TERM_LENGTH_HISTOGRAM_SQL = VISIBLE_TERMS_SQL + """
SELECT collection, CAST(length(word) AS INTEGER) AS length, sum(n)::BIGINT AS occurrences,
       count(*) AS distinct_terms
FROM by_coll GROUP BY collection, length(word)"""

STOPWORD_SHARE_BY_COLLECTION_SQL = VISIBLE_TERMS_SQL + f"""
, toks AS (
  SELECT collection, regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9]+') AS t FROM vis
), per_line AS (
  SELECT collection, coalesce(len(t), 0) AS tokens,
         coalesce(len(list_filter(t, lambda w: length(w) < 3)), 0) AS short,
         coalesce(len(list_filter(t, lambda w: length(w) >= 3 AND list_contains({STOPWORD_LIST_SQL}, w))), 0) AS stop
  FROM toks
), agg AS (
  SELECT collection, sum(tokens)::BIGINT AS tokens, sum(short)::BIGINT AS short, sum(stop)::BIGINT AS stopwords
  FROM per_line GROUP BY collection
)
SELECT collection, tokens, short, stopwords, tokens - short - stopwords AS terms,
       CASE WHEN tokens > 0 THEN (short + stopwords) / tokens END AS stop_share
FROM agg"""

LOST_NON_ASCII_WORDS_SQL = VISIBLE_TERMS_SQL + """
, words AS (
  SELECT collection, unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[\\p{L}\\p{Nd}]+')) AS word
  FROM vis
)
SELECT collection, word, count(*) AS n FROM words WHERE regexp_matches(word, '[^a-z0-9]')
GROUP BY collection, word"""

FILE_LINE_STATS_SQL = f"""
SELECT path, split_part(path, '/', 2) AS collection, regexp_matches(path, '(^|/)[_.][^/]*$') AS hidden,
       count(*) AS lines, count(*) FILTER (WHERE value IS NULL) AS null_lines,
       (sum(coalesce(strlen(value), 0)) + count(*))::BIGINT AS bytes,
       coalesce(max(length(value)), 0)::BIGINT AS max_line_chars,
       sum(coalesce(len(list_filter(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9]+'),
                    lambda w: length(w) >= 3 AND NOT list_contains({STOPWORD_LIST_SQL}, w))), 0))::BIGINT AS terms
FROM corpus_lines GROUP BY path"""

COLLECTION_SUMMARY_SQL = VISIBLE_TERMS_SQL + """
, listed AS (
  SELECT object_key AS path, split_part(object_key, '/', 2) AS collection,
         regexp_matches(object_key, '(^|/)[_.][^/]*$') AS hidden
  FROM bucket_objects WHERE regexp_matches(object_key, '^input/[^/]+/[^/]+$')
), listing AS (
  SELECT collection, count(*) AS listed_files, count(*) FILTER (WHERE hidden) AS hidden_files,
         count(*) FILTER (WHERE NOT hidden AND path NOT IN (SELECT DISTINCT path FROM corpus_lines)) AS empty_files
  FROM listed GROUP BY collection
), line_stats AS (
  SELECT collection, count(*) AS lines,
         count(*) FILTER (WHERE value IS NULL OR regexp_matches(replace(value, chr(160), ' '), '^[ \\t\\n\\x0B\\f\\r]*$')) AS blank_lines
  FROM vis GROUP BY collection
), term_stats AS (
  SELECT collection, sum(n) AS terms, count(*) AS distinct_terms FROM by_coll GROUP BY collection
), names AS (
  SELECT collection FROM listing UNION SELECT collection FROM line_stats UNION SELECT collection FROM term_stats
)
SELECT collection, coalesce(listed_files, 0)::BIGINT AS listed_files, coalesce(hidden_files, 0)::BIGINT AS hidden_files,
       coalesce(empty_files, 0)::BIGINT AS empty_files, coalesce(lines, 0)::BIGINT AS lines,
       coalesce(blank_lines, 0)::BIGINT AS blank_lines, coalesce(terms, 0)::BIGINT AS terms,
       coalesce(distinct_terms, 0)::BIGINT AS distinct_terms
FROM names LEFT JOIN listing USING (collection) LEFT JOIN line_stats USING (collection)
LEFT JOIN term_stats USING (collection)"""

LATE_FILE_REPORT_SQL = """
SELECT path, split_part(path, '/', 2) AS collection, min(written_at) AS written_at, min(arrived_at) AS arrived_at,
       (epoch_us(min(arrived_at)) - epoch_us(min(written_at))) // 1000000 AS delay_s, count(*) AS lines
FROM corpus_lines GROUP BY path
HAVING epoch_us(min(arrived_at)) - epoch_us(min(written_at)) > 3600000000"""

DUPLICATE_LINES_SQL = """
WITH k AS (
  SELECT path, trim(regexp_replace(lower(replace(replace(value, chr(160), ' '), 'İ', 'i' || chr(775))),
                                   '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')) AS line_key
  FROM corpus_lines WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$')
)
SELECT line_key, count(*) AS occurrences, count(DISTINCT path) AS files
FROM k WHERE line_key IS NOT NULL AND line_key <> '' GROUP BY line_key HAVING count(*) >= 2"""

COLLECTION_VOCABULARY_OVERLAP_SQL = VISIBLE_TERMS_SQL + """
, v AS (SELECT DISTINCT collection, word FROM by_coll),
sizes AS (SELECT collection, count(*) AS n FROM v GROUP BY collection),
shared AS (
  SELECT a.collection AS a, b.collection AS b, count(*) AS shared
  FROM v a JOIN v b ON a.word = b.word AND a.collection < b.collection GROUP BY 1, 2
)
SELECT sa.collection AS a, sb.collection AS b, coalesce(shared, 0)::BIGINT AS shared,
       (sa.n + sb.n - coalesce(shared, 0))::BIGINT AS union_size,
       coalesce(shared, 0) / (sa.n + sb.n - coalesce(shared, 0)) AS jaccard
FROM sizes sa JOIN sizes sb ON sa.collection < sb.collection
LEFT JOIN shared s ON s.a = sa.collection AND s.b = sb.collection"""


NEW_TERMS_PER_DAY_SQL = VISIBLE_TERMS_SQL + """
, per_day AS (
  SELECT DISTINCT CAST(timezone('UTC', v.written_at) AS DATE) AS day, o.word
  FROM occ o JOIN vis v USING (path, line_no)
), first AS (SELECT word, min(day) AS day FROM per_day GROUP BY word),
new AS (SELECT day, count(*) AS new_terms FROM first GROUP BY day),
daily AS (SELECT day, count(*) AS distinct_terms FROM per_day GROUP BY day)
SELECT day, distinct_terms, coalesce(new_terms, 0) AS new_terms,
       CAST(sum(coalesce(new_terms, 0)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS vocabulary
FROM daily LEFT JOIN new USING (day)"""
