"""The word count and index building blocks as DataFrame transformations.

They chain with ``DataFrame.transform``.  The tokenizer fuses lowercasing,
normalisation and splitting into one regular-expression pass and never emits the
empty tokens a split on white space leaves at line ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions import terms as T


def project_documents(df: DataFrame, id_col: int | str = 0, text_col: int | str = 1) -> DataFrame:
    """Name two columns ``doc_id`` and ``text``, by position or name, as strings."""
    def pick(c):
        return F.col(df.columns[c]) if isinstance(c, int) else F.col(c)
    return df.select(pick(id_col).cast("string").alias("doc_id"),
                     pick(text_col).cast("string").alias("text"))


def normalize_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Lowercase, then turn each character outside ``a-z0-9`` into one space."""
    return df.withColumn(col, T.normalized(col))


def tokenize(df: DataFrame, col: str = "text", out: str = "word") -> DataFrame:
    """One row per ``[a-z0-9]+`` token of ``col``; the other columns are kept."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(T.tokens(col)).alias(out))


def filter_stopwords(df: DataFrame, stopwords=T.STOPWORDS, col: str = "word") -> DataFrame:
    """Drop tokens equal to a stopword (an ``INSET`` after constant folding)."""
    return df.where(~F.col(col).isin(list(stopwords)))


def filter_min_length(df: DataFrame, min_length: int = T.MIN_TERM_LENGTH, col: str = "word") -> DataFrame:
    """Keep tokens of at least ``min_length`` characters."""
    return df.where(F.length(col) >= min_length)


def extract_terms(df: DataFrame, col: str = "text", out: str = "word",
                  stopwords=T.STOPWORDS, min_length: int = T.MIN_TERM_LENGTH) -> DataFrame:
    """Tokenize and filter in one generator: one row per kept term."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(T.terms(col, stopwords, min_length)).alias(out))


def extract_distinct_terms(df: DataFrame, col: str = "text", out: str = "word",
                           stopwords=T.STOPWORDS, min_length: int = T.MIN_TERM_LENGTH) -> DataFrame:
    """One row per distinct kept term of each row: enough for posting lists, and
    a row that repeats a word sends it through the shuffle once."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(F.array_distinct(T.terms(col, stopwords, min_length))).alias(out))


def count_terms(df: DataFrame, col: str = "word") -> DataFrame:
    """``(word, n)``: occurrences per word, partially aggregated before the shuffle."""
    return df.groupBy(F.col(col).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def collect_postings(df: DataFrame, id_col: str = "doc_id", col: str = "word") -> DataFrame:
    """``(word, doc_ids)``: distinct non-NULL ids per word, sorted as strings.

    ``collect_set`` merges partial sets on the map side, so a frequent word sends
    one set per map task through the shuffle rather than one row per occurrence.
    A word seen only under NULL ids gets an empty list.
    """
    return df.groupBy(F.col(col).alias("word")).agg(
        F.array_sort(F.collect_set(id_col)).alias("doc_ids"))


def format_counts(df: DataFrame) -> DataFrame:
    """``word<TAB>count`` lines."""
    return df.select(F.concat_ws("\t", F.col("word"), F.col("n").cast("string")).alias("value"))


def format_postings(df: DataFrame) -> DataFrame:
    """``word<TAB>[id, id]`` lines, the list rendered like Spark's array-to-string cast."""
    return df.select(F.concat(F.col("word"), F.lit("\t["),
                              F.array_join(F.col("doc_ids"), ", "), F.lit("]")).alias("value"))
