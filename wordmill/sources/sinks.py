"""Writers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a single string column as unordered text part files.

    The default mode fails when ``path`` exists, so a finished result is never
    overwritten or mixed with stale part files.
    """
    if len(df.columns) != 1:
        raise ValueError(f"write_text needs exactly one column, got {df.columns}")
    df.write.mode(mode).text(path)
