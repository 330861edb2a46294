import re
import os
import random

import pytest
from wordmill.plans.corpus import SPELLING_SUGGESTIONS_SQL, spelling_suggestions as suggestions_report
from tests.oracle import assert_matches


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.001"])
def test_suggestions_match_expected_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_matches(suggestions_report(spark, folder), folder, SPELLING_SUGGESTIONS_SQL)
