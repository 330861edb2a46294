import os
import tempfile

import pytest

from wordmill.plans import corpus
from wordmill.plans.reports import REPORTS, main, run_report


def test_run_report_writes_the_report(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(), "term_counts")
    run_report(spark, "term_counts", sf001, out)
    written = spark.read.parquet(out)
    expected = corpus.term_counts(spark, sf001)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    with pytest.raises(Exception):
        run_report(spark, "term_counts", sf001, out)


def test_unknown_report_and_usage(spark, capsys):
    with pytest.raises(KeyError):
        run_report(spark, "no_such_report", "/nowhere", "/nowhere")
    assert main(["--list"]) == 0 and "term_counts" in capsys.readouterr().out
    assert main(["no_such_report", "a", "b"]) == 2


def test_every_report_takes_session_and_folder():
    import inspect
    for name, fn in REPORTS.items():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"], name
