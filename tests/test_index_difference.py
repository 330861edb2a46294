import os
from collections import defaultdict

import pytest

from wordmill.functions.terms import terms
from wordmill.plans.index import csv_records, index_parse_loss, parse_csv_multiline


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_like_two_whole_indexes(spark, data_root, scale):
    folder = os.path.join(data_root, scale)

    def index(records):
        out = defaultdict(set)
        for doc_id, words in records.where("doc_id IS NOT NULL").select("doc_id", terms("text")).collect():
            for word in words or []:
                out[word].add(doc_id)
        return out
    default, standard = index(csv_records(spark, folder)), index(parse_csv_multiline(spark, folder))
    expected = {(w, len(a), len(b), len(b - a), len(a - b)) for w in default | standard for a, b in [(default[w], standard[w])] if a != b}
    assert expected and {tuple(r) for r in index_parse_loss(spark, folder).collect()} == expected
