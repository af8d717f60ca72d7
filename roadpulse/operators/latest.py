"""The latest row per key, by a time column and an id that breaks ties.

``max(struct(time, id, ...))`` states this directly, but a struct buffer is not
fixed-width, so Spark plans it as a sort aggregation and sorts every task's
rows. Here ``(time, id)`` is packed into one exact ``decimal(38,0)`` key,
``micros(time)·2^64 + (id + 2^63)``, which orders like the pair; every value is
taken with ``max_by`` on that key. All buffers are fixed-width, so the plan is
a hash aggregation with a map-side partial step: a key holding a large share of
the rows is still cut to one row per task before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "decimal(38,0)"
TWO_64 = Decimal(2**64)
TWO_63 = Decimal(2**63)


def order_key(ts: Column, tiebreak: Column) -> Column:
    """One decimal that orders rows as ``(ts, tiebreak)`` does (``tiebreak`` a long)."""
    return (F.unix_micros(ts).cast(KEY) * F.lit(TWO_64) + (tiebreak.cast(KEY) + F.lit(TWO_63))).cast(KEY)


def key_time(key: Column) -> Column:
    """The timestamp packed into ``key``."""
    return F.timestamp_micros(((key - F.pmod(key, F.lit(TWO_64))) / F.lit(TWO_64)).cast("long"))


def key_tiebreak(key: Column) -> Column:
    """The id packed into ``key``."""
    return (F.pmod(key, F.lit(TWO_64)) - F.lit(TWO_63)).cast("long")


def latest_by(df: DataFrame, group: list[str], ts: str, tiebreak: str, values: list[str]) -> DataFrame:
    """Per ``group``, the row with the greatest ``ts``, ties to the greatest ``tiebreak``.

    Returns the group columns, ``ts``, ``tiebreak`` and ``values`` of that row.
    """
    key = order_key(F.col(ts), F.col(tiebreak))
    latest = df.groupBy(*group).agg(F.max(key).alias("_key"), *[F.max_by(v, key).alias(v) for v in values])
    return latest.select(
        *group,
        key_time(F.col("_key")).alias(ts),
        key_tiebreak(F.col("_key")).alias(tiebreak),
        *values,
    )
