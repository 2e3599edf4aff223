"""Running totals in a global order without pulling rows into one task.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one task.
:func:`totals_before` instead range-partitions the rows by the order key,
sums each range, turns those per-range sums (one row per partition, a proven
bound) into offsets, and adds the offset of a row's range to its running sum
inside the range.  Rows with equal keys always share a range, so the sums of
strictly smaller keys are exact.

The range-partitioned rows are checkpointed once: their range ids stay fixed,
the expensive upstream plan runs a single time although the totals and the
running sums both read it, and lineage is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstat.session import ensure_checkpoint_dir

_PID = "__range_id"


def totals_before(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    num_ranges: int | None = None,
    suffix: str = "_before",
    with_totals: bool = False,
) -> DataFrame:
    """Add ``<col><suffix>``: the sum of ``col`` over rows whose key sorts strictly first.

    ``df`` must hold one row per distinct key (aggregate first); ascending
    order, NULLs first.  With ``with_totals`` also ``<col>_total``, the sum
    over all rows.  Runs the upstream plan once, eagerly (a checkpoint).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = df.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    per_range = ranged.groupBy(_PID).agg(*[F.sum(c).alias(c) for c in sum_cols])
    before_range = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: ordering them in a single window is bounded by the range count.
    offsets = per_range.select(
        _PID, *[F.coalesce(F.sum(c).over(before_range), F.lit(0)).alias(f"{c}__offset") for c in sum_cols]
    )
    inside = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = ranged.select(
        "*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"{c}__inside") for c in sum_cols]
    )
    # ``offsets`` has at most ``n`` rows (one per range), so broadcasting it is bounded.
    joined = running.join(F.broadcast(offsets), on=_PID, how="inner")
    out = joined.select(
        *df.columns,
        *[(F.col(f"{c}__inside") + F.col(f"{c}__offset")).alias(f"{c}{suffix}") for c in sum_cols],
    )
    if with_totals:
        grand = per_range.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_total") for c in sum_cols])
        out = out.crossJoin(F.broadcast(grand))
    return out
