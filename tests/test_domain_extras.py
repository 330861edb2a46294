import os

import pytest

from wordmill.plans import corpus, runs
from tests.oracle import assert_matches

CASES = [(corpus.new_terms_per_day, corpus.NEW_TERMS_PER_DAY_SQL),
         (runs.cost_per_input_mb, runs.COST_PER_INPUT_MB_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=["new_terms_per_day", "cost_per_input_mb"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_matches_expected_sql(spark, data_root, scale, fn, sql):
    d = os.path.join(data_root, scale)
    assert_matches(fn(spark, d), d, sql)
