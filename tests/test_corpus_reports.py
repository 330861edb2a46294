import pytest

from wordmill.operators import corpus as C
from wordmill.plans import corpus as Q
from tests.oracle import assert_matches

CASES = [
    ("term_counts", Q.TERM_COUNTS_SQL),
    ("term_counts_by_collection", Q.TERM_COUNTS_BY_COLLECTION_SQL),
    ("term_counts_by_tier", Q.TERM_COUNTS_BY_TIER_SQL),
    ("top_terms_per_collection", Q.TOP_TERMS_PER_COLLECTION_SQL),
    ("vocabulary_by_tier", Q.VOCABULARY_BY_TIER_SQL),
    ("hapax_by_collection", Q.HAPAX_BY_COLLECTION_SQL),
    ("term_length_histogram", Q.TERM_LENGTH_HISTOGRAM_SQL),
    ("stopword_share_by_collection", Q.STOPWORD_SHARE_BY_COLLECTION_SQL),
    ("lost_non_ascii_words", Q.LOST_NON_ASCII_WORDS_SQL),
    ("file_line_stats", Q.FILE_LINE_STATS_SQL),
    ("collection_summary", Q.COLLECTION_SUMMARY_SQL),
    ("late_file_report", Q.LATE_FILE_REPORT_SQL),
    ("duplicate_lines", Q.DUPLICATE_LINES_SQL),
    ("collection_vocabulary_overlap", Q.COLLECTION_VOCABULARY_OVERLAP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf01, name, sql):
    assert_matches(getattr(Q, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_matches_expected_sql_on_odd_rows(spark, odd, name, sql):
    assert_matches(getattr(Q, name)(spark, odd), odd, sql)


@pytest.mark.parametrize("report", ["vocabulary_by_tier", "collection_summary"])
def test_a_line_is_not_read_again_for_each_of_its_terms(spark, capsys, report):
    lines = spark.createDataFrame([("input/novels/a.txt", "one line of text")], "path string, value string")
    listing = [spark.createDataFrame([("input/novels/a.txt",)], "object_key string")] if report == "collection_summary" else []
    getattr(C, report)(lines, *listing).explain("formatted")
    plan = capsys.readouterr().out
    generated = [part for part in plan.split("\n\n") if ") Generate" in part and "posexplode" in part]
    assert generated and not any("value#" in part.split("Arguments:")[1] for part in generated)


@pytest.mark.parametrize("report", ["vocabulary_by_tier", "collection_summary"])
def test_a_line_is_taken_apart_once(spark, capsys, report):
    lines = spark.createDataFrame([("input/novels/a.txt", "one line of text")], "path string, value string")
    listing = [spark.createDataFrame([("input/novels/a.txt",)], "object_key string")] if report == "collection_summary" else []
    getattr(C, report)(lines, *listing).explain("formatted")
    assert capsys.readouterr().out.count("regexp_extract_all(") == 1
