"""Keep-last deduplication: the whole last row of each key in a given order.

``max_by`` over a struct of the row is an aggregate, so Spark combines it map-side
before the shuffle: a key holding a large share of the rows arrives at its reducer
as one row per map task, never as one oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, key: list[str], order: str) -> DataFrame:
    """The whole row with the greatest ``order`` for each ``key`` (NULL key parts group
    together); ``order`` is assumed unique within a key."""
    packed = df.groupBy(*key).agg(F.max_by(F.struct(*df.columns), F.col(order)).alias("_row"))
    return packed.select("_row.*")
