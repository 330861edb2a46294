"""Column expressions over object keys such as ``input/<collection>/<file>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment(path: str | Column, n: int) -> Column:
    """The n-th (1-based) ``/``-separated segment, '' when there are fewer."""
    return F.split_part(_col(path), F.lit("/"), F.lit(n))


def collection_of(path: str | Column) -> Column:
    """A raw text file's collection: the second segment of its key."""
    return segment(path, 2)


def file_name(path: str | Column) -> Column:
    """Last segment of a key."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden_name(name: Column) -> Column:
    """Spark's file readers skip names starting with ``_`` or ``.``."""
    return F.substring(name, 1, 1).isin("_", ".")


def is_hidden(path: str | Column) -> Column:
    """True for partial or editor files, whose last segment starts with _ or ."""
    return is_hidden_name(file_name(path))
