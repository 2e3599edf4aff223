"""Allow or block pages by their URL: written rules first, then association rules mined from the URLs they decide."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.session import ensure_checkpoint_dir, table_path

#: (host and path, verdict)
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def written_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is this one or above it and whose path this path starts with (equal lengths: the first
    in code-point order), as (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda x: (len(x[0]), [-ord(c) for c in x[0]])):
        of, _, below = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{of}")) & F.startswith(path, F.lit(f"/{below}"))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens: top-level domain, domain, words of the other labels, parts of the path, and names of query
    parameters. Digits count only by their number."""
    labels = F.reverse(F.split(host, r"\."))
    names = F.transform(F.slice(labels, 1, 2), lambda x, i: F.concat(F.lit("domain"), i.cast("string"), F.lit(":"), x))
    words = F.transform(F.flatten(F.transform(F.slice(labels, 3, F.greatest(F.size(labels), F.lit(1))), lambda x: F.split(x, "-"))), lambda x: F.concat(F.lit("host:"), x))
    steps = F.transform(F.split(F.translate(path, string.digits, "0" * 10), "[/._-]"), lambda x: F.concat(F.lit("path:"), x))
    asked = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), 1), lambda x: F.concat(F.lit("query:"), x))
    return F.array_distinct(F.filter(F.concat(names, words, steps, asked), lambda x: ~x.endswith(":")))


def companions(labelled: DataFrame, support: float) -> dict[str, str]:
    """For each token of ``labelled`` (tokens) in at least this share of the rows that always comes with others: the first of these.

    Combinations of such tokens say the same as each of them, and there are exponentially many.
    """
    rows = labelled.select("tokens", F.monotonically_increasing_id().alias("row")).checkpoint()
    held = rows.select("row", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"), F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("held"))
    # A row has few tokens, so few can be as frequent as this.
    alike = held.where(F.col("n") >= support * rows.count()).groupBy("n", "held").agg(F.sort_array(F.collect_list("token")).alias("tokens")).where("size(tokens) > 1")
    return {token: x.tokens[0] for x in alike.collect() for token in x.tokens[1:]}


def mined_rules(labelled: DataFrame, support: float, confidence: float, least: int = 10) -> DataFrame:
    """(tokens, verdict, confidence, support) of the token combinations in ``labelled`` (tokens, verdict) that predict a
    verdict at least this surely, in this share of the rows and in ``least`` rows, by Spark's FP-growth. A combination is
    dropped if a part of it predicts the same as surely; so are tokens that all rows have."""
    rows = labelled.count()
    support = min(1.0, max(support, least / max(rows, 1)))
    everywhere = [x[0] for x in labelled.select(F.explode("tokens").alias("token")).groupBy("token").count().where(F.col("count") == rows).collect()]
    labelled = labelled.withColumn("tokens", F.array_except("tokens", F.lit(everywhere).cast("array<string>")))
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(items)
    rules = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit("verdict=")))
    rules = rules.select(F.array_sort("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict"), "confidence", "support").checkpoint()
    less = rules.select(F.explode("tokens").alias("gone"), "tokens", "verdict", "confidence").select(F.array_remove("tokens", F.col("gone")).alias("part"), "tokens", "verdict", "confidence")
    part = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("reached"))
    idle = less.join(part, ["part", "verdict"]).where("reached >= confidence").select("tokens", "verdict").distinct()
    return rules.join(idle, ["tokens", "verdict"], "left_anti")


def filtered_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = URL_RULES, support: float = 0.01, confidence: float = 0.6) -> DataFrame:
    """page_id, host, path, rule and verdict for each row of ``pages`` (page_id, url).

    A written rule decides its URLs. These are the labels from which token combinations are mined, where tokens that always come
    together count as one; every other URL gets
    the verdict of the surest combination that it contains (then the longest, the most frequent, the first), found by an
    inverted index from tokens to combinations. Without any, the more frequent label decides, and ``allow`` without labels.
    Null URLs and those without ``://`` have an empty host and path. Repeated rows stay; further columns are ignored.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("written", written_rule(F.col("host"), F.col("path"), rules)).checkpoint()
    tokens = url_tokens(F.col("host"), F.col("path"), F.col("url")).alias("tokens")
    labelled = rows.where("written is not null").select(tokens, F.col("written.verdict").alias("verdict")).checkpoint()
    known = companions(labelled, support)
    same = F.map_from_arrays(*(F.lit(list(x)).cast("array<string>") for x in (known.keys(), known.values())))
    merged = lambda column: F.array_distinct(F.transform(column, lambda x: F.coalesce(F.try_element_at(same, x), x)))
    labelled = labelled.withColumn("tokens", merged("tokens"))
    usual = labelled.groupBy("verdict").count().orderBy(F.desc("count"), "verdict").first()
    mined = mined_rules(labelled, support, confidence).withColumn("size", F.size("tokens"))
    index = mined.select(F.explode("tokens").alias("token"), "tokens", "verdict", "confidence", "support", "size")
    others = rows.where("written is null and url is not null").select("url", "host", "path").distinct().select("url", tokens).select("url", F.explode(merged("tokens")).alias("token"))
    hits = others.join(index, "token").groupBy("url", "tokens", "verdict", "confidence", "support", "size").count().where("count = size")
    rank = F.struct("confidence", "size", "support", "verdict", "tokens")
    best = hits.groupBy("url").agg(F.max_by("verdict", rank).alias("mined"))
    verdict = F.coalesce("written.verdict", "mined", F.lit(usual[0] if usual else "allow"))
    return rows.join(best, "url", "left").select("page_id", "host", "path", F.col("written.rule").alias("rule"), verdict.alias("verdict"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to crawl or keep each page, judged by its URL alone."""
    return filtered_urls(spark.read.parquet(table_path(sf_dir, "pages")))
