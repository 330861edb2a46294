"""Headerless ``doc_id,text`` CSV shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id STRING, text STRING"


def scan_csv(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """Read headerless CSV records as ``(doc_id, text)`` strings.

    The schema is declared, so no first-line discovery job runs and the outcome
    never depends on the first line.  With default options this is Spark's
    default dialect: an unquoted comma ends the text and the rest of the line is
    dropped, a quoted line break splits the record, backslash escapes quotes,
    an empty field is NULL, and nothing is trimmed.  Pass ``multiLine=True,
    escape='"'`` for standard quoting.
    """
    return spark.read.schema(DOCUMENT_SCHEMA).options(**options).csv(path)
