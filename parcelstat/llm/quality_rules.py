"""Quality rules over whole texts, backed by how often the texts of the same source fail them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.session import ensure_checkpoint_dir, table_path

_GAP = r"[\x20\x09-\x0D]+"


def _repeated(windows: Column, words: Column) -> Column:
    """Of 3-word windows sorted by hash, those that a neighbour equals; equal hashes are confirmed by the words."""

    def same(x: Column, y: Column) -> Column:
        equal = x["hash"] == y["hash"]
        for k in range(3):
            equal &= F.get(words, x["at"] + k) == F.get(words, y["at"] + k)
        return F.coalesce(equal, F.lit(False))

    return F.filter(windows, lambda x, i: same(x, F.get(windows, i + 1)) | same(x, F.get(windows, i - 1)))


def text_counts(documents: DataFrame) -> DataFrame:
    """Adds to ``documents`` (text) the counts that the rules use: n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words.

    A repeated window is found by sorting its row's windows by their hash, so nothing is exploded or shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    own = documents.columns
    out = documents.select("*", text.alias("_text")).select("*", F.filter(F.split("_text", _GAP), lambda x: x != "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    n_words = F.size("_words")
    hashes = F.transform("_words", lambda x: F.xxhash64(x))
    out = out.select("*", lines.alias("_lines"), hashes.alias("_hashes"), n_words.cast("long").alias("n_words"))
    windows = F.transform(
        F.slice("_hashes", 1, F.greatest(n_words - 2, F.lit(0))),
        lambda x, i: F.struct(F.xxhash64(x, F.get("_hashes", i + 1), F.get("_hashes", i + 2)).alias("hash"), i.alias("at")),
    )
    out = out.select("*", F.sort_array(windows).alias("_windows"))
    out = out.select("*", F.sort_array(_repeated(F.col("_windows"), F.col("_words"))["at"]).alias("_places"))
    # A window covers its three words, less those that the next repeated window covers.
    covered = F.transform("_places", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - x, F.lit(3))))
    return out.select(
        *own, "n_words",
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
    )


def failing_hosts(judged: DataFrame, most: float) -> DataFrame:
    """Per source of ``judged`` (source, failed): rate, the share of its texts that fail, shrunk towards all sources, and
    host_failed, whether that is above ``most``.

    The prior is a beta distribution with the mean and the variance of the sources' own rates, less the variance that
    chance explains; a source with few texts is judged mostly by it.
    """
    hosts = judged.groupBy("source").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    n, k, rate = F.col("n"), F.col("k"), F.col("k") / F.col("n")
    sources, mean, spread, inverse = hosts.agg(F.count("*"), F.sum("k") / F.sum("n"), F.var_pop(rate), F.avg(1 / n)).first()
    if not sources:
        return hosts.select("source", F.lit(0.0).alias("rate"), F.lit(False).alias("host_failed"))
    even = mean * (1 - mean)
    chance = even * inverse
    # The prior's weight in texts; at most a thousand, as for sources that differ by chance alone.
    weight = min(1000.0, max(1.0, even / (spread - chance) - 1)) if spread > chance else 1000.0
    shrunk = (k + mean * weight) / (n + weight)
    return hosts.select("source", shrunk.alias("rate"), (shrunk > most).alias("host_failed"))


def judged_documents(documents: DataFrame, least_words: int = 50, most_repeated: int = 50, most_failing: float = 0.5) -> DataFrame:
    """The rows of ``documents`` (doc_id, text, source) with their counts, base_failed and kept.

    A text fails with under ``least_words`` words or over ``most_repeated`` % of its words in repeated 3-word windows. It is
    kept if it passes and its source does not fail by :func:`failing_hosts`. Null texts have no words and fail; rows
    without a source form a source. Repeated rows stay; further columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counts = text_counts(documents.select("doc_id", "text", "source")).drop("text").withColumn("base_failed", failed).checkpoint()
    hosts = failing_hosts(counts.select("source", F.col("base_failed").alias("failed")), most_failing).withColumnRenamed("source", "host")
    kept = ~F.col("base_failed") & ~F.col("host_failed")
    joined = counts.join(hosts, F.col("source").eqNullSafe(F.col("host")))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "source", "rate")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are fit for training by length, repetition and the record of their source."""
    return judged_documents(spark.read.parquet(table_path(sf_dir, "documents")))
