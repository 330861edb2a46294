import pytest
from wordmill.plans import index as Q
from tests.oracle import assert_matches

CASES = [
    ("parse_csv_documents", Q.PARSE_CSV_DOCUMENTS_SQL),
    ("csv_quarantine", Q.CSV_QUARANTINE_SQL),
    ("duplicate_doc_ids", Q.DUPLICATE_DOC_IDS_SQL),
    ("padded_id_variants", Q.PADDED_ID_VARIANTS_SQL),
    ("postings_with_tf", Q.POSTINGS_WITH_TF_SQL),
    ("document_frequency", Q.DOCUMENT_FREQUENCY_SQL),
    ("longest_posting_lists", Q.LONGEST_POSTING_LISTS_SQL),
    ("index_size_by_tier", Q.INDEX_SIZE_BY_TIER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf01, name, sql):
    assert_matches(getattr(Q, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd, name, sql):
    assert_matches(getattr(Q, name)(spark, odd), odd, sql)
