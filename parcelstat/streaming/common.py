"""Running streaming queries to completion and reading their sinks back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from parcelstat.session import scratch_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


@dataclass(frozen=True)
class StreamTarget:
    """Where a query writes (``output``) and keeps its progress (``checkpoint``)."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "StreamTarget":
        base = scratch_path(spark, label)
        return cls(output=f"{base}/output", checkpoint=f"{base}/checkpoint")

    @classmethod
    def resolve(cls, spark: SparkSession, label: str, output: str | None, checkpoint: str | None) -> "StreamTarget":
        """The target at the given paths; a missing one lies beside the other, so that a later run finds it and goes on.

        An output without its checkpoint, or the reverse, is refused: the query would skip rows or mix two histories.
        """
        if not output and not checkpoint:
            return cls.fresh(spark, label)
        target = cls(output or f"{checkpoint.rstrip('/')}.output", checkpoint or f"{output.rstrip('/')}.checkpoint")
        if path_exists(spark, target.output) != path_exists(spark, target.checkpoint):
            raise ValueError(f"{target.output} and {target.checkpoint} don't belong together: only one of them exists")
        return target


def run_available(writer: DataStreamWriter, available_now: bool = True, timeout_seconds: float | None = None):
    """Start a query; with ``available_now`` process all available input and stop."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
        if finished is False:
            query.stop()
    return query


def batch_folder_writer(output: str):
    """``foreachBatch`` sink that writes each micro-batch to ``output/batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """
    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return write


def latest_rows(spark: SparkSession, output: str, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """The most recent version of each key across all written micro-batches."""
    rows = spark.read.parquet(output)
    latest = rows.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.col("batch")).alias("v")
    )
    return latest.select(*key_cols, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def last_batch(spark: SparkSession, output: str) -> DataFrame:
    """All rows of the last micro-batch written to ``output`` (for complete-mode results)."""
    rows = spark.read.parquet(output)
    newest = rows.agg(F.max("batch").alias("batch"))
    return rows.join(F.broadcast(newest), "batch", "inner").drop("batch")
