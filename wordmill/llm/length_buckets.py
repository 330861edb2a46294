"""Batches of texts of similar length, with optimal bucket boundaries.

A batch is padded to one length.  Dynamic programming over the histogram of all
lengths finds the boundaries for which the least padding is needed in total; in
each bucket, batches are filled up to a budget of tokens, padding included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.llm.textarrays import text_slices, word_bounds
from wordmill.session import store

LONGEST = 2048
BUCKETS = 8
BUDGET = 65_536
#: Batches that one task fills at a time; one of them may stay partly empty.
TOGETHER = 64


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            n = np.diff(np.searchsorted(word_bounds(data, offsets)[0], offsets))
            yield pa.record_batch([rows.column("doc_id"), pa.array(n + 1)], ["doc_id", "n_tokens"])


def word_lengths(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens)``: the words of each whole text, and one for its end."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_count, "doc_id long, n_tokens long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper ends of at most ``buckets`` buckets for which padding is least.

    ``lengths`` are distinct and ascending.
    """
    if not len(lengths):
        return []
    texts = np.concatenate([[0], np.cumsum(counts)])
    # Tokens without padding are the same for all choices, so padded tokens are compared.
    cost = np.where(np.arange(len(texts)) == 0, 0, np.inf)
    choices = []
    for _ in range(min(buckets, len(lengths))):
        best, choice = cost.copy(), np.arange(len(texts))  # or leave this bucket out
        for end in range(1, len(texts)):
            total = cost[:end] + (texts[end] - texts[:end]) * float(lengths[end - 1])
            k = int(np.argmin(total))
            if total[k] < best[end]:
                best[end], choice[end] = total[k], k
        cost = best
        choices.append(choice)
    ends, at = [], len(lengths)
    for choice in reversed(choices):
        if choice[at] != at:
            ends.append(int(lengths[at - 1]))
            at = int(choice[at])
    return ends[::-1]


def pack(lengths: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """``(doc_id, piece, start, n_tokens, padded_to, batch)`` for ``lengths (doc_id, n_tokens)``.

    A text of more than ``longest`` tokens is cut into pieces, the piece ``start``
    tokens into it having ``n_tokens``.  Pieces with the same ``batch`` are trained
    on together; their padded lengths add up to ``budget`` at most.  Lengths that
    are null or under one give no piece.  Repeated rows and rows without an id are
    packed like others.
    """
    if longest > budget:
        raise ValueError("the budget of a batch must hold the longest piece")
    pieces = (lengths.where("n_tokens > 0").select("doc_id", F.col("n_tokens").cast("long").alias("whole"))
              .select("doc_id", "whole", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("whole") - 1) / longest).cast("long"))).alias("piece"))
              .select("doc_id", "piece", (F.col("piece") * longest).alias("start"), F.least(F.lit(longest), F.col("whole") - F.col("piece") * longest).alias("n_tokens")))
    histogram = sorted((r.n_tokens, r["count"]) for r in pieces.groupBy("n_tokens").count().collect())  # at most `longest` rows
    ends = best_boundaries(np.array([n for n, _ in histogram]), np.array([c for _, c in histogram]), buckets)
    padded_to, parts = F.lit(None).cast("long"), F.lit(None).cast("long")
    for low, end in reversed(list(zip([0, *ends], ends))):
        held = sum(c for n, c in histogram if low < n <= end)
        padded_to = F.when(F.col("n_tokens") <= end, end).otherwise(padded_to)
        parts = F.when(F.col("n_tokens") <= end, -(-held // (TOGETHER * (budget // end)))).otherwise(parts)
    mixed = F.xxhash64("doc_id", "piece")
    dealt = pieces.withColumns({"padded_to": padded_to, "part": F.pmod(mixed, parts), "mixed": mixed})
    number = F.row_number().over(Window.partitionBy("padded_to", "part").orderBy("mixed", "doc_id", "piece")) - 1
    batch = F.concat_ws("-", "padded_to", "part", F.floor(number / F.floor(F.lit(budget) / F.col("padded_to"))))
    return dealt.withColumn("batch", batch).select("doc_id", "piece", "start", "n_tokens", "padded_to", "batch")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training batch of every document."""
    return pack(store(word_lengths(spark.read.parquet(f"{tables_dir}/documents.parquet"))))
