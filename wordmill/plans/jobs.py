"""The two batch jobs, path to path, runnable with spark-submit.

    spark-submit --py-files wordmill.zip wordmill/plans/jobs.py word_count     <input> <output>
    spark-submit --py-files wordmill.zip wordmill/plans/jobs.py inverted_index <input> <output>

``word_count`` reads raw text files (a tier folder is read through its
``<tier>/*/*`` collection glob) and writes ``word<TAB>count`` lines.
``inverted_index`` reads headerless ``doc_id,text`` CSV shards with a declared
two-string schema and writes ``word<TAB>[id, id]`` lines.  Both write unordered
text part files to a new folder and fail if it exists.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.terms import MIN_TERM_LENGTH, STOPWORDS
from wordmill.operators import text as P
from wordmill.sources.csv import scan_csv
from wordmill.sources.sinks import write_text
from wordmill.sources.text import scan_text


def _observed(df: DataFrame, totals: Observation | None, entries: Column) -> DataFrame:
    return df.observe(totals, F.count(F.lit(1)).alias("lines"), F.sum(entries).alias("total")) if totals else df


def word_count_frame(lines: DataFrame, col: str = "text", stopwords=STOPWORDS,
                     min_length: int = MIN_TERM_LENGTH, totals: Observation | None = None) -> DataFrame:
    """``word<TAB>count`` lines of any DataFrame of text lines."""
    counts = lines.transform(P.extract_terms, col, "word", stopwords, min_length).transform(P.count_terms)
    return _observed(counts, totals, F.col("n")).transform(P.format_counts)


def inverted_index_frame(records: DataFrame, stopwords=STOPWORDS, min_length: int = MIN_TERM_LENGTH,
                         totals: Observation | None = None) -> DataFrame:
    """``word<TAB>[id, id]`` lines of any ``(doc_id, text)`` DataFrame."""
    postings = (records.select("doc_id", "text")
                .transform(P.extract_distinct_terms, "text", "word", stopwords, min_length)
                .transform(P.collect_postings))
    return _observed(postings, totals, F.size("doc_ids")).transform(P.format_postings)


def word_count(spark: SparkSession, input_path: str | list[str], output_path: str,
               totals: Observation | None = None) -> None:
    """Count the terms of text files and write them as ``word<TAB>count`` lines.

    ``totals`` receives the ``lines`` written and the ``total`` of their counts.
    """
    write_text(word_count_frame(scan_text(spark, input_path), totals=totals), output_path)


def inverted_index(spark: SparkSession, input_path: str | list[str], output_path: str,
                   totals: Observation | None = None) -> None:
    """Index headerless CSV documents and write ``word<TAB>[id, id]`` lines.

    ``totals`` receives the ``lines`` written and the ``total`` of ids in their lists.
    """
    write_text(inverted_index_frame(scan_csv(spark, input_path), totals=totals), output_path)


JOBS = {"word_count": word_count, "inverted_index": inverted_index}


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 3 or args[0] not in JOBS:
        print(f"usage: jobs.py {{{'|'.join(JOBS)}}} <input> <output>", file=sys.stderr)
        return 2
    from wordmill.session import build_session
    spark = build_session(f"wordmill-{args[0]}")
    JOBS[args[0]](spark, args[1], args[2])
    return 0


if __name__ == "__main__":
    sys.exit(main())
