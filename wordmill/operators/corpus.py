"""Reports over raw text lines ``(path, line_no, value, written_at, arrived_at)``.

Every report aggregates per word or per file with partial (map-side)
aggregation, so a collection or a single huge file does not become one hot
task: each map task first reduces its own share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions import terms as T
from wordmill.functions.paths import collection_of, is_hidden
from wordmill.functions.tiers import COLLECTION_TIERS, tiers_holding
from wordmill.functions.timecols import micros, utc_date, whole_seconds_between


# Blank: empty or only white space, Unicode white space (such as U+00A0) included.
BLANK_PATTERN = r"(?U)^\s*$"


def visible_lines(lines: DataFrame) -> DataFrame:
    """Drop lines of partial or editor files (names starting with _ or .)."""
    return lines.where(~is_hidden("path"))


def with_collection(lines: DataFrame) -> DataFrame:
    return lines.withColumn("collection", collection_of("path"))


def line_terms(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per term occurrence of the visible lines, keeping ``keep`` columns."""
    return visible_lines(lines).select(*keep, F.explode(T.terms("value")).alias("word"))


def term_counts(lines: DataFrame) -> DataFrame:
    """``(word, n)`` over all visible lines; repeated lines count each time."""
    return line_terms(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def term_counts_by_collection(lines: DataFrame) -> DataFrame:
    """``(collection, word, n)``; summing over collections gives ``term_counts``."""
    return (line_terms(with_collection(lines), "collection")
            .groupBy("collection", "word").agg(F.count(F.lit(1)).alias("n")))


def term_counts_by_tier(lines: DataFrame, tiers=COLLECTION_TIERS) -> DataFrame:
    """``(tier, word, n)`` for every tier in one pass.

    Counts are taken per collection first, so each occurrence is tokenized and
    shuffled once; only the much smaller per-collection counts are fanned out to
    the tiers that hold the collection and summed again.
    """
    by_collection = term_counts_by_collection(lines)
    return (by_collection
            .select(F.explode(tiers_holding(F.col("collection"), tiers)).alias("tier"), "word", "n")
            .groupBy("tier", "word").agg(F.sum("n").alias("n"))
            .select(F.col("tier").cast("int"), "word", "n"))


def top_terms_per_collection(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent terms of each collection, ties by word.

    A ``row_number() <= k`` filter lets Spark insert a partial window group
    limit before the shuffle, so each map task forwards at most ``k`` rows per
    collection.
    """
    counts = term_counts_by_collection(lines)
    w = Window.partitionBy("collection").orderBy(F.col("n").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("collection", F.col("rank").cast("int"), "word", "n"))


def _line_rows(lines: DataFrame, *extra) -> DataFrame:
    """Visible lines exploded to their distinct terms, one row kept for lines without any.

    ``pos`` is NULL or 0 on exactly one row per line, so line-level figures are
    counted once while term-level figures use every row.  Each step is a select
    of its own: Spark would otherwise take a line apart again for each figure
    made from its terms and, next to the explode, for each of the terms.
    """
    per_line = with_collection(visible_lines(lines)).select("collection", "path", *extra, T.terms("value").alias("terms"))
    others = [c for c in per_line.columns if c != "terms"]
    counted = per_line.select(*others, T.length(F.col("terms")).alias("occ"), F.array_distinct("terms").alias("ts"))
    return counted.select(*others, "occ", F.posexplode_outer("ts").alias("pos", "word"))


def _once_per_line():
    return F.col("pos").isNull() | (F.col("pos") == 0)


def vocabulary_by_tier(lines: DataFrame, tiers=COLLECTION_TIERS) -> DataFrame:
    """Files, lines, bytes, term occurrences and distinct terms of each tier, in one pass.

    The lines are read and tokenized once; a grouping-sets aggregation gives
    per-file and per-word figures of each collection, which are fanned out to
    the tiers holding the collection and reduced again.
    """
    rows = _line_rows(lines, (F.coalesce(F.octet_length("value"), F.lit(0)) + F.lit(1)).alias("b"))
    g = rows.groupingSets([["collection", "word"], ["collection", "path"]], "collection", "word", "path").agg(
        F.grouping_id().alias("gid"),
        F.count(F.when(_once_per_line(), F.lit(1))).alias("lines"),
        F.sum(F.when(_once_per_line(), F.col("b"))).alias("bytes"),
        F.sum(F.when(_once_per_line(), F.col("occ"))).alias("terms"))
    per_word, per_file = F.col("gid") == 1, F.col("gid") == 2
    fanned = (g.where((per_word & F.col("word").isNotNull()) | per_file)
              .select("gid", "word", "lines", "bytes", "terms",
                      F.explode(tiers_holding(F.col("collection"), tiers)).alias("tier")))
    reduced = fanned.groupBy("tier", "gid", "word").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"),
        F.sum("terms").alias("terms"))
    per_tier = reduced.groupBy("tier").agg(
        F.sum(F.when(per_file, F.col("rows"))).alias("files"),
        F.sum(F.when(per_file, F.col("lines"))).alias("lines"),
        F.sum(F.when(per_file, F.col("bytes"))).alias("bytes"),
        F.sum(F.when(per_file, F.col("terms"))).alias("terms"),
        F.count(F.when(per_word, F.lit(1))).alias("distinct_terms"))
    all_tiers = lines.sparkSession.createDataFrame([(t,) for t in sorted(tiers)], "tier INT")
    return (all_tiers.join(per_tier, "tier", "left")
            .select(F.col("tier").cast("int"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("files", "lines", "bytes", "terms", "distinct_terms")]))


def hapax_by_collection(lines: DataFrame) -> DataFrame:
    """Terms occurring exactly once in a collection, with the line holding them."""
    occ = line_terms(with_collection(lines), "collection", "path", "line_no")
    return (occ.groupBy("collection", "word")
            .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("path", "line_no")).alias("at"))
            .where(F.col("n") == 1)
            .select("collection", "word", F.col("at.path").alias("path"), F.col("at.line_no").alias("line_no")))


def term_length_histogram(lines: DataFrame) -> DataFrame:
    """Per collection and term length: occurrences and distinct terms."""
    return (term_counts_by_collection(lines)
            .groupBy("collection", F.length("word").alias("length"))
            .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_terms"))
            .select("collection", F.col("length").cast("int"), "occurrences", "distinct_terms"))


def stopword_share_by_collection(lines: DataFrame, stopwords=T.STOPWORDS,
                                 min_length: int = T.MIN_TERM_LENGTH) -> DataFrame:
    """How many tokens the length and stopword filters remove, per collection.

    The three classes are counted with array functions on each line, so no
    token row is ever materialised.
    """
    toks = T.tokens("value")
    short = T.length(F.filter(toks, lambda w: F.length(w) < min_length))
    stop = T.length(F.filter(toks, lambda w: (F.length(w) >= min_length) & w.isin(list(stopwords))))
    per_line = with_collection(visible_lines(lines)).select(
        "collection",
        T.length(toks).alias("tokens"),
        F.coalesce(short, F.lit(0)).alias("short"),
        F.coalesce(stop, F.lit(0)).alias("stopwords"),
    )
    agg = per_line.groupBy("collection").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("tokens", "short", "stopwords")])
    return agg.select(
        "collection", "tokens", "short", "stopwords",
        (F.col("tokens") - F.col("short") - F.col("stopwords")).alias("terms"),
        F.when(F.col("tokens") > 0, (F.col("short") + F.col("stopwords")) / F.col("tokens")).alias("stop_share"),
    )


# Letters and decimal digits of any script, the word rule of the non-ASCII audit.
UNICODE_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def lost_non_ascii_words(lines: DataFrame) -> DataFrame:
    """Words with a character outside ``a-z0-9``, which the term rule cuts or drops."""
    words = F.regexp_extract_all(F.lower("value"), F.lit(UNICODE_WORD_PATTERN), 0)
    return (with_collection(visible_lines(lines))
            .select("collection", F.explode(F.filter(words, lambda w: w.rlike("[^a-z0-9]"))).alias("word"))
            .groupBy("collection", "word").agg(F.count(F.lit(1)).alias("n")))


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Per file, hidden files included: lines, NULL lines, bytes, longest line, terms."""
    return (lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value").isNull()).alias("null_lines"),
        (F.sum(F.coalesce(F.octet_length("value"), F.lit(0))) + F.count(F.lit(1))).alias("bytes"),
        F.coalesce(F.max(F.length("value")), F.lit(0)).cast("bigint").alias("max_line_chars"),
        F.sum(T.term_count("value")).cast("bigint").alias("terms"))
        .select("path", collection_of("path").alias("collection"), is_hidden("path").alias("hidden"),
                "lines", "null_lines", "bytes", "max_line_chars", "terms"))


def collection_summary(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Files (listed, hidden, empty), lines, blank lines, terms and distinct terms per collection.

    The lines are read and tokenized once, and the listed files are added as rows
    of their own: a grouping-sets aggregation yields one row per (collection,
    file) and per (collection, term), and one final aggregation per collection
    gives every figure, without a join.
    """
    listing = (objects.where(F.col("object_key").rlike("^input/[^/]+/[^/]+$"))
               .select(collection_of("object_key").alias("collection"), F.col("object_key").alias("path"),
                       F.lit(1).alias("listed")))
    rows = (_line_rows(lines, (F.col("value").isNull() | F.col("value").rlike(BLANK_PATTERN)).alias("blank"))
            .withColumn("listed", F.lit(0)).unionByName(listing, allowMissingColumns=True))
    is_line = (F.col("listed") == 0) & _once_per_line()
    g = rows.groupingSets([["collection", "word"], ["collection", "path"]], "collection", "word", "path").agg(
        F.grouping_id().alias("gid"),
        F.sum("listed").alias("times_listed"),
        F.count(F.when(is_line, F.lit(1))).alias("lines"),
        F.count(F.when(is_line & F.col("blank"), F.lit(1))).alias("blank_lines"),
        F.sum(F.when(is_line, F.col("occ"))).alias("terms"))
    per_file, hidden = F.col("gid") == 2, is_hidden("path")
    out = g.groupBy("collection").agg(
        F.sum(F.when(per_file, F.col("times_listed"))).alias("listed_files"),
        F.sum(F.when(per_file & hidden, F.col("times_listed"))).alias("hidden_files"),
        F.sum(F.when(per_file & ~hidden & (F.col("lines") == 0), F.col("times_listed"))).alias("empty_files"),
        F.sum(F.when(per_file, F.col("lines"))).alias("lines"),
        F.sum(F.when(per_file, F.col("blank_lines"))).alias("blank_lines"),
        F.sum(F.when(per_file, F.col("terms"))).alias("terms"),
        F.count(F.when((F.col("gid") == 1) & F.col("word").isNotNull(), F.lit(1))).alias("distinct_terms"))
    cols = ("listed_files", "hidden_files", "empty_files", "lines", "blank_lines", "terms", "distinct_terms")
    return out.select("collection", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def late_file_report(lines: DataFrame, min_delay_s: int = 3600) -> DataFrame:
    """Files that landed more than ``min_delay_s`` after they were written."""
    files = lines.groupBy("path").agg(
        F.min("written_at").alias("written_at"), F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"))
    return (files.where(micros("arrived_at") - micros("written_at") > F.lit(min_delay_s * 1_000_000))
            .select("path", collection_of("path").alias("collection"), "written_at", "arrived_at",
                    whole_seconds_between("written_at", "arrived_at").alias("delay_s"), "lines"))


def sample_lines_by_collection(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of the non-blank visible lines.

    Each line is kept when a 64-bit hash of ``(seed, path, line_no)`` falls
    below ``fraction`` of the hash range.  Unlike ``rand(seed)`` this depends on
    the row alone, so the same seed returns the same rows however the input is
    partitioned or retried.
    """
    buckets = 1 << 20
    h = F.pmod(F.xxhash64(F.lit(seed), "path", "line_no"), F.lit(buckets))
    return (with_collection(visible_lines(lines))
            .where(F.col("value").rlike(r"(?U)\S"))
            .where(h < F.lit(int(round(fraction * buckets))))
            .select("collection", "path", "line_no", "value"))


def duplicate_lines(lines: DataFrame, min_rows: int = 2) -> DataFrame:
    """Boilerplate: normalised line keys held by at least ``min_rows`` rows."""
    key = F.trim(F.regexp_replace(F.lower("value"), r"(?U)\s+", " "))
    return (visible_lines(lines).select(key.alias("line_key"), "path")
            .where(F.col("line_key").isNotNull() & (F.col("line_key") != ""))
            .groupBy("line_key", "path").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("line_key").agg(F.sum("rows").alias("occurrences"), F.count(F.lit(1)).alias("files"))
            .where(F.col("occurrences") >= min_rows))


def collection_vocabulary_overlap(lines: DataFrame) -> DataFrame:
    """Shared and union vocabulary of each pair of collections.

    Each distinct word carries the set of collections using it (at most the
    number of collections), so pair counts come from one aggregation over words
    instead of joining vocabularies.  The pairs of collections themselves are
    generated from the sorted list of collection sizes, one small row, so no
    join of collections against collections is needed.
    """
    by_collection = term_counts_by_collection(lines)
    by_word = by_collection.groupBy("word").agg(F.array_sort(F.collect_set("collection")).alias("cs"))
    shared = (by_word.select(F.posexplode("cs").alias("i", "a"), "cs")
              .select("a", F.explode(F.slice("cs", F.col("i") + 2, F.size("cs"))).alias("b"))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    sizes = (by_collection.groupBy("collection").agg(F.count(F.lit(1)).alias("v"))
             .agg(F.array_sort(F.collect_list(F.struct("collection", "v"))).alias("s")))
    pairs = (sizes.select(F.posexplode("s").alias("i", "x"), "s")
             .select("x", F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("y"))
             .select(F.col("x.collection").alias("a"), F.col("x.v").alias("va"),
                     F.col("y.collection").alias("b"), F.col("y.v").alias("vb")))
    out = pairs.join(shared, ["a", "b"], "left").fillna(0, subset=["shared"])
    union = F.col("va") + F.col("vb") - F.col("shared")
    return out.select("a", "b", F.col("shared").cast("bigint"), union.cast("bigint").alias("union_size"),
                      (F.col("shared") / union).alias("jaccard"))


def new_terms_per_day(lines: DataFrame) -> DataFrame:
    """Per UTC day of file writes: distinct terms, terms seen for the first time, running vocabulary.

    Each term's first day is a ``min`` aggregate (reduced map-side); the
    running total is a window over the days only, one row per day.
    """
    per_day = line_terms(lines.withColumn("day", utc_date("written_at")), "day").select("day", "word").distinct()
    first = per_day.groupBy("word").agg(F.min("day").alias("day"))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_terms"))
    daily = per_day.groupBy("day").agg(F.count(F.lit(1)).alias("distinct_terms"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.join(new, "day", "left")
            .select("day", "distinct_terms", F.coalesce("new_terms", F.lit(0)).alias("new_terms"))
            .withColumn("vocabulary", F.sum("new_terms").over(w)))
