"""Column expressions for the term rule shared by every text job.

A term is a maximal run of ``[a-z0-9]`` in the line lowercased by full Unicode
rules, at least three characters long, that is not one of the stopwords below.
Accented letters, apostrophes, hyphens and underscores therefore separate terms
(``canción`` gives ``canci``) and digits are kept.  Everything stays inside
Spark's JVM expressions so the rule is code-generated and never leaves the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 English stopwords both jobs drop, in the order the jobs list them.
STOPWORDS = (
    "the", "and", "a", "to", "of", "in", "i", "is", "that", "it", "on", "you",
    "this", "for", "but", "with", "are", "have", "be", "at", "or", "as", "was",
    "so", "if", "out", "not", "from", "we", "they", "by", "an",
)

MIN_TERM_LENGTH = 3
TOKEN_PATTERN = "[a-z0-9]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(text: str | Column) -> Column:
    """Lowercase, then replace every character outside ``a-z0-9`` with a space."""
    return F.regexp_replace(F.lower(_col(text)), "[^a-z0-9]", " ")


def tokens(text: str | Column) -> Column:
    """Array of the ``[a-z0-9]+`` runs of the lowercased text (NULL for NULL)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def keep_term(word: Column, stopwords=STOPWORDS, min_length: int = MIN_TERM_LENGTH) -> Column:
    """Predicate of the length and stopword filters on one token."""
    return (F.length(word) >= min_length) & ~word.isin(list(stopwords))


def terms(text: str | Column, stopwords=STOPWORDS, min_length: int = MIN_TERM_LENGTH) -> Column:
    """Array of the text's terms, in text order, repeats kept."""
    return F.filter(tokens(text), lambda w: keep_term(w, stopwords, min_length))


def term_count(text: str | Column) -> Column:
    """Number of term occurrences in the text (0 for NULL)."""
    return length(terms(text))


def length(array: Column) -> Column:
    """Number of elements, 0 for NULL whatever the session makes of NULL's size."""
    return F.when(array.isNull(), 0).otherwise(F.size(array))
