"""Intermediate tables in the shared work folder, and broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import new_run_dir

# Frees a query's shuffle files as soon as it ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows that Python gets at a time.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# As many long values as take little memory at once.
FEW_ROWS = 1_000

# A side with more rows than this is joined by shuffling instead of broadcasting.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written once to the shared work folder and read back, which cuts its lineage.

    Its shuffle files are freed, since nothing needs them once it is written.
    Python functions in ``df`` get at most ``batch_rows`` rows at a time, if given.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    schema = df.schema
    before = {FREE_SHUFFLES: spark.conf.get(FREE_SHUFFLES, "false"), BATCH_ROWS: spark.conf.get(BATCH_ROWS)}
    spark.conf.set(FREE_SHUFFLES, "true")
    if batch_rows:
        spark.conf.set(BATCH_ROWS, batch_rows)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(schema).parquet(path)


def with_size_check(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; its rows must be narrow.

    Beyond that it is returned as it is, and the join shuffles both sides.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
