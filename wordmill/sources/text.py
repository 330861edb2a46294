"""Raw text files: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a file, folder or glob with Spark's text reader, one ``text`` row per line.

    LF, CRLF and CR end a line, blank lines are rows, and files whose names start
    with ``_`` or ``.`` are skipped, exactly as ``spark.read.text`` does.
    """
    return spark.read.text(path).withColumnRenamed("value", "text")


def scan_text_glob(spark: SparkSession, root: str, pattern: str = "*/*") -> DataFrame:
    """Read every collection below ``root`` as one corpus: ``(collection, text)``.

    A tier folder holds one subfolder per collection, so the tier itself must be
    read through a glob; reading the folder alone would miss the subfolders.
    The collection is the first folder below ``root`` of the file's path.
    """
    base = root.rstrip("/")
    df = spark.read.text(f"{base}/{pattern}")
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"^.*?/([^/]+)/[^/]+$", 1)
    return df.select(rel.alias("collection"), F.col("value").alias("text"))
