"""Running results kept as partial results of each micro-batch, which readers merge.

A micro-batch only adds up its own messages, so the stream has no state that grows
with time; late readings need no special care. Running a batch again replaces its
partial result. ``compact`` merges the partial results stored so far into a snapshot:
readers take the newest finished snapshot and the batches after it. Earlier files stay
until the owner of the storage deletes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.plans.logs import list_folder, path_exists, read_stored


def store_partial(partial: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's partial result; storing the same batch again replaces it."""
    rows = partial.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{path}/batches")


def _newest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last batch that a finished snapshot covers."""
    made = [int(name.split("=")[1]) for name in list_folder(spark, f"{path}/snapshots") if name.startswith("upto=")]
    done = [upto for upto in made if path_exists(spark, f"{path}/snapshots/upto={upto}/_SUCCESS")]
    return max(done, default=None)


def read_partials(spark: SparkSession, path: str, schema: str, upto: int | None = None) -> DataFrame:
    """All partial results with the columns of ``schema``, or those of batches up to ``upto``; the caller merges them."""
    batches = read_stored(spark, f"{path}/batches", f"{schema}, batch_id bigint")
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= upto)
    covered = _newest_snapshot(spark, path)
    if covered is None:
        return batches.drop("batch_id")
    snapshot = spark.read.schema(schema).parquet(f"{path}/snapshots/upto={covered}")
    return snapshot.unionByName(batches.where(F.col("batch_id") > covered).drop("batch_id"))


def compact(spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> int | None:
    """Merge the partial results into a snapshot; returns the last batch it covers, None if there is nothing to merge.

    Safe while the stream runs: the newest batch, which may still be written, is
    left out, and readers see the snapshot only once it is complete.
    """
    newest = read_stored(spark, f"{path}/batches", f"{schema}, batch_id bigint").agg(F.max("batch_id")).first()[0]
    covered = _newest_snapshot(spark, path)
    if newest is None or newest - 1 <= (-1 if covered is None else covered):
        return covered
    merge(read_partials(spark, path, schema, newest - 1)).write.mode("overwrite").parquet(f"{path}/snapshots/upto={newest - 1}")
    return newest - 1
