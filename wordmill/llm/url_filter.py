"""Allow and block lists for URLs: a Bloom filter in front of an exact hash join.

A list holds rules such as ``block example.com/en/``: a host, meant with all its
subdomains, and the start of a path.  Every URL is canonicalised and looked up
under each (parent domain, path start) that a rule could have.  The keys first
meet a blocked Bloom filter, whose size is fixed and which therefore can be
broadcast whatever the length of the list; only its hits reach the join with the
list itself, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.bloom import bloom_filter, possible

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(urls: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to each row of ``urls (url, ...)``.

    ``rules`` has ``(rule, verdict)``, a rule being a host followed by a path
    start; the longest fitting rule decides, of equally long ones that with the
    longer host, and URLs that no rule fits get ``unlisted``.  A null URL, or one
    without ``://``, has an empty host and path and is unlisted.  Every row is
    returned once, repeated rows too; columns of ``urls`` called ``host``,
    ``path``, ``rule`` or ``verdict`` are replaced.
    """
    listed = rules.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    listed = listed.withColumn("start", F.length("rule") - F.length(F.substring_index("rule", "/", 1)))
    starts = sorted(r.start for r in listed.select("start").distinct().collect())  # path lengths, bounded by that of a URL
    judged = urls.drop("rule", "verdict").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.array_distinct(F.array(*[F.left("path", F.lit(n)) for n in starts])) if starts else F.array().cast("array<string>")
    keys = (judged.select("host", "path").where("host != ''").distinct()
            .select("host", "path", F.explode(domains).alias("domain")).select("host", "path", "domain", F.explode(paths).alias("start"))
            .select("host", "path", F.concat("domain", "start").alias("rule"), F.length("domain").alias("wide"))
            .where(F.col("rule").contains("/") | (F.length("rule") == F.col("wide"))))
    hits = possible(keys, "rule", bloom_filter(listed, "rule")).join(listed.drop("start"), "rule")
    longest = hits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "wide", "rule", "verdict")).alias("best"))
    return (judged.join(longest, ["host", "path"], "left")
            .select(*[judged[c] for c in judged.columns], F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).select("page_id", "host", "path", "rule", "verdict")
