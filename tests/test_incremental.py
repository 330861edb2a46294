import os

import pytest
from wordmill.plans import incremental as Q
from wordmill.plans.corpus import TERM_COUNTS_SQL
from wordmill.plans.index import INDEX_INCREMENTAL_MERGE_SQL
from tests.oracle import assert_matches

CASES = [("incremental_term_counts", TERM_COUNTS_SQL), ("index_incremental_merge", INDEX_INCREMENTAL_MERGE_SQL),
         ("index_replace_shards", Q.INDEX_REPLACE_SHARDS_SQL),
         ("upsert_step_states", Q.UPSERT_STEP_STATES_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_table_equals_rebuild(spark, data_root, scale, name, sql):
    d = os.path.join(data_root, scale)
    assert_matches(getattr(Q, name)(spark, d), d, sql)
