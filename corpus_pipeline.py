"""From a raw text corpus to a training mix, in stages that each write a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.llm.decontaminate import without_leaks
from parcelstat.llm.mixing import fair_mix
from parcelstat.llm.secret_scan import redacted
from parcelstat.llm.set_join import looked_up, near_copy_rows, once
from parcelstat.llm.toxicity import trained, without_toxic
from parcelstat.session import scratch_path, table_path


#: A column of the pipeline's own that tells rows apart.
KEY = "__row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that is the same for rows that are equal in all columns only."""
    return docs.withColumn(KEY, F.xxhash64(*docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out toxic documents."""
    return without_toxic(docs, trained(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-copies, the one with the smallest doc_id and of these the smallest row_key; one
    without doc_id only if none has one. Of documents without words only repeated rows go."""
    rows = near_copy_rows(keyed(docs).select("doc_id", "text", F.col(KEY).alias("row")))
    alone = F.when(F.col("n_shingles") == 0, F.col("row")).otherwise(0)
    each = rows.groupBy("root", alone.alias("alone"), "row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).checkpoint()
    first = each.groupBy("root", "alone").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    judged = each.join(first, ["root", "alone"]).select(F.col("row").alias(KEY), (F.col("row") == F.col("first.row")).alias("stays"), "n").checkpoint()
    left = looked_up(keyed(docs), judged.where("not stays").select(KEY), KEY, "left_anti")
    return once(left, KEY, judged.where("stays and n > 1").select(KEY)).drop(KEY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold items of the benchmark."""
    return without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mark in place of passwords, keys and tokens; every document stays."""
    return redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix in the order of training, with ``taken``, how many words to train on, repeats included, ``size`` and
    ``finish``; columns of these names are replaced. Equal rows become one that takes the words of all."""
    docs = docs.drop("size", "taken", "finish")
    mix = fair_mix(keyed(docs), keys=[KEY]).where("taken > 0").groupBy(KEY).agg(F.max("size").alias("size"), F.sum("taken").alias("taken"), F.min("finish").alias("finish"), F.count("*").alias("n")).checkpoint()
    found = keyed(docs).join(mix.drop("n"), KEY)
    return once(found, KEY, mix.where("n > 1").select(KEY)).drop(KEY).orderBy("finish", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder; each reads what the one before has written."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
