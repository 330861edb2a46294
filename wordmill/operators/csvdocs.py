"""CSV shard lines ``(shard, line_no, line)`` turned into ``(doc_id, text)`` records.

Records are parsed with ``from_csv``, the same parser and defaults that
``spark.read.csv`` applies to a file, one physical line at a time: an unquoted
comma ends the text and drops the rest of the line, backslash escapes a quote,
an empty field is NULL and nothing is trimmed.  Working on the line table keeps
the shard and line number of every record, which the file reader loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.sources.csv import DOCUMENT_SCHEMA

# Spark's CSV reader skips a line when Java's String.trim empties it, i.e. when
# every character is at most U+0020.
BLANK_CSV_LINE = r"^[\x00-\x20]*$"

# One field of the default dialect: a quoted field runs to the next quote not
# preceded by a backslash and then, if anything but a comma follows, on to the
# next comma; an unquoted field runs to the next comma.  Possessive quantifiers
# keep an unclosed quote from backtracking into a false field boundary.
_FIELD = r'(?:"(?:[^"]|(?<=\\)")*+"[^,]*+|[^,"][^,]*+|)'
THIRD_FIELD_PATTERN = rf"^{_FIELD},{_FIELD},"

# A double quote that no backslash escapes.
UNESCAPED_QUOTE = r'(?<!\\)"'


def parse_records(csv_lines: DataFrame) -> DataFrame:
    """``(shard, line_no, doc_id, text)``: one record per non-blank physical line."""
    parsed = F.from_csv(F.col("line"), DOCUMENT_SCHEMA)
    return (csv_lines.where(~F.col("line").rlike(BLANK_CSV_LINE))
            .select("shard", "line_no", parsed.alias("r"))
            .select("shard", "line_no", "r.doc_id", "r.text"))


def documents(records: DataFrame) -> DataFrame:
    """Records with an id; records sharing an id together form one document."""
    return records.where(F.col("doc_id").isNotNull())


QUARANTINE_REASONS = ("blank", "unbalanced_quote", "missing_id", "missing_text", "extra_fields", "padded_id")


def classify_lines(csv_lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and the first quarantine reason (NULL if clean)."""
    parsed = F.from_csv(F.col("line"), DOCUMENT_SCHEMA)
    df = csv_lines.select("shard", "line_no", "line", parsed.alias("r"))
    reason = (F.when(F.col("line").rlike(r"(?U)^\s*$"), F.lit("blank"))
              .when(F.regexp_count(F.col("line"), F.lit(UNESCAPED_QUOTE)) % 2 == 1, F.lit("unbalanced_quote"))
              .when(F.col("r.doc_id").isNull(), F.lit("missing_id"))
              .when(F.col("r.text").isNull(), F.lit("missing_text"))
              .when(F.col("line").rlike(THIRD_FIELD_PATTERN), F.lit("extra_fields"))
              .when(F.col("r.doc_id").rlike(r"(?U)^\s|\s$"), F.lit("padded_id")))
    return df.select("shard", "line_no", "line", F.col("r.doc_id").alias("doc_id"),
                     F.col("r.text").alias("text"), reason.alias("reason"))


def csv_quarantine(csv_lines: DataFrame) -> DataFrame:
    """Lines that would lose or corrupt data, with the first reason that applies."""
    return classify_lines(csv_lines).where(F.col("reason").isNotNull()).select("shard", "line_no", "line", "reason")


def clean_records(csv_lines: DataFrame) -> DataFrame:
    """The records of the lines no reason applies to."""
    return classify_lines(csv_lines).where(F.col("reason").isNull()).select("shard", "line_no", "doc_id", "text")


def split_quarantine(csv_lines: DataFrame, quarantine_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write every classified line once, partitioned by ``is_clean``.

    The ``is_clean=false`` partition is the quarantine table (lines with their
    reasons); the clean records are read back from ``is_clean=true``, so the
    lines are parsed once and downstream jobs read a stored, restartable input.
    """
    (classify_lines(csv_lines).withColumn("is_clean", F.col("reason").isNull())
     .write.mode(mode).partitionBy("is_clean").parquet(quarantine_path))
    stored = csv_lines.sparkSession.read.parquet(quarantine_path)
    # Partition discovery reads the folder values back as strings.
    return stored.where(F.col("is_clean").cast("string") == "true").select("shard", "line_no", "doc_id", "text")


def duplicate_doc_ids(records: DataFrame) -> DataFrame:
    """Ids held by two or more records, with their shards and distinct texts."""
    return (documents(records).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("shard")).alias("shards"),
        F.count_distinct("text").alias("distinct_texts"))
        .where(F.col("records") >= 2))


def canonical_id(doc_id):
    """An id without surrounding white space, case, a ``doc-`` prefix or leading zeros."""
    key = F.lower(F.regexp_replace(doc_id, r"^\s+|\s+$", ""))
    key = F.regexp_replace(key, r"^doc-", "")
    return F.regexp_replace(key, r"^0+([0-9])", "$1")


def padded_id_variants(records: DataFrame) -> DataFrame:
    """Ids that differ only by padding, zero padding or a ``doc-`` prefix.

    The index keeps ``007``, ``7`` and ``doc-7`` apart; this lists each
    canonical id written in two or more ways, with its variants and records.
    """
    return (documents(records).groupBy(canonical_id(F.col("doc_id")).alias("canonical_id"))
            .agg(F.array_sort(F.collect_set("doc_id")).alias("variants"), F.count(F.lit(1)).alias("records"))
            .where(F.size("variants") >= 2))


def cleaned_line_documents(lines: DataFrame) -> DataFrame:
    """``(doc_id, text)``: one document per non-blank line of the visible raw files.

    White space runs become one space and the text is trimmed.  Ids are the
    1-based positions of the lines in (path, line_no) order, numbered without a
    global sort: rows are range-partitioned and each task offsets its own
    numbering by the counts of the tasks before it.
    """
    from wordmill.operators.corpus import visible_lines
    from wordmill.operators.dedup import positions_within
    text = F.trim(F.regexp_replace(F.col("value"), r"(?U)\s+", " "))
    docs = (visible_lines(lines).select("path", "line_no", text.alias("text"))
            .where(F.col("text").isNotNull() & (F.col("text") != ""))
            .withColumn("_all", F.lit(0)))
    numbered = positions_within(docs, "_all", ["path", "line_no"])
    return numbered.select(F.col("pos").cast("string").alias("doc_id"), "text")


def write_csv_shards(docs: DataFrame, path: str, shards: int | None = None, mode: str = "errorifexists") -> None:
    """Write ``(doc_id, text)`` as headerless CSV part files the default reader reads back exactly.

    Quotes and backslash escapes are the reader's defaults; leading and
    trailing white space is kept rather than trimmed by the writer.
    """
    out = docs.select("doc_id", "text")
    if shards:
        out = out.repartition(shards)
    (out.write.mode(mode).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
