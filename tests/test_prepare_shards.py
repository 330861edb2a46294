import os

import pytest
from pyspark.sql import functions as F

from wordmill.operators.csvdocs import cleaned_line_documents
from wordmill.plans.index import prepare_csv_shards
from wordmill.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shards_round_trip_exactly(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    expected = cleaned_line_documents(read_table(spark, d, "corpus_lines", "path", "line_no", "value"))
    got = prepare_csv_shards(spark, d)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    ids = [int(r.doc_id) for r in expected.select("doc_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_cleaning_rules(spark):
    # Lines made up for the test: odd spacing, a blank line and a hidden file.
    rows = [("input/novels/a.txt", 1, "  Hello,\tworld  \u00a0 \"quoted\"  "), ("input/novels/a.txt", 2, "   "),
            ("input/novels/a.txt", 3, None), ("input/novels/_b.tmp", 1, "hidden"), ("input/corpus/c.txt", 5, "x,y")]
    df = spark.createDataFrame(rows, "path STRING, line_no BIGINT, value STRING")
    got = sorted(tuple(r) for r in cleaned_line_documents(df).collect())
    assert got == [("1", "x,y"), ("2", 'Hello, world "quoted"')]
