"""Row positions and exact medians without funnelling rows into one task.

``with_ordinal`` numbers rows 1, 2, 3, ... in the order of a DataFrame's
partitions. Each task numbers its own rows; a small table of per-partition
counts (one row per partition, so its size is bounded by the partition count)
turns those into global positions.

``exact_median`` sorts values by group with a range shuffle, numbers the
sorted rows and picks the one or two middle rows of every group. Range
partitioning splits a large group across many tasks, which a ranking window
partitioned by the group could not do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the row's index within its partition in the
# lower 33 bits.
ROW_INDEX_BITS = 33


def with_ordinal(
    df: DataFrame, name: str = "ordinal", checkpoint: bool = True, partition_order: str | None = None
) -> DataFrame:
    """Add a 1-based position following partition order, then row order within partitions.

    ``partition_order`` names a column that is constant within each partition
    (such as the source file of a file read one file per partition); partitions
    are then taken in its order instead of by index.

    The numbered frame is read twice (for counts and for rows), so by default it
    is checkpointed to the shared checkpoint folder first: both reads then see
    exactly the same partitions, also after an executor is lost. A
    deterministic source, such as a file read, needs no checkpoint.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        from roadpulse.session import work_dir

        work_dir(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    sort_key = [F.min(partition_order).alias("_key")] if partition_order else [F.lit(0).alias("_key")]
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), *sort_key)
    # One row per partition: this window's single task handles a bounded table.
    before = Window.orderBy("_key", "_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), ROW_INDEX_BITS)
    return (
        tagged.join(F.broadcast(starts), on="_pid")
        .withColumn(name, F.col("_start") + local_index + F.lit(1))
        .drop("_pid", "_mid", "_start")
    )


def exact_median(df: DataFrame, group: str, value: str, tiebreak: str) -> DataFrame:
    """Exact median of ``value`` per ``group``: the middle value, or the mean of the two middle values.

    ``tiebreak`` must make ``(group, value, tiebreak)`` unique, so the range
    shuffle can split even a run of equal values across tasks.
    """
    ordered = (
        df.select(group, value, tiebreak)
        .repartitionByRange(group, value, tiebreak)
        .sortWithinPartitions(group, value, tiebreak)
    )
    numbered = with_ordinal(ordered, "_ord")
    bounds = numbered.groupBy(group).agg(F.min("_ord").alias("_first"), F.count(F.lit(1)).alias("_n"))
    lo = F.col("_first") + F.floor((F.col("_n") - 1) / 2).cast("long")
    hi = F.col("_first") + F.floor(F.col("_n") / 2).cast("long")
    # One or two positions per group. The join is on the position, which is unique, so
    # the rows of a large group are never brought together.
    middle = bounds.select(F.explode(F.array_distinct(F.array(lo, hi))).alias("_ord"))
    return numbered.join(middle, "_ord").groupBy(group).agg(F.avg(F.col(value).cast("double")).alias("median"))
