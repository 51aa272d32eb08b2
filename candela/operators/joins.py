"""Joins of bars with small tables: per-series figures, instrument and venue lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (instruments, venues) are broadcast only below this many rows.
DIMENSION_BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(dim: DataFrame, max_rows: int = DIMENSION_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dimension table for broadcast after checking its row count.

    The count is one cheap job over the dimension table; above ``max_rows``
    the table is left to a shuffle join, so the broadcast size stays bounded
    however the table grows.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def join_series(rows: DataFrame, figures: DataFrame, keys) -> DataFrame:
    """Add each series' ``figures`` to its rows.

    Without keys all rows are one series, whose single row of figures goes to all of them.
    """
    if keys:
        return rows.join(figures, list(keys))
    one = F.broadcast(figures.limit(1).withColumn("_all", F.lit(0)))
    return rows.withColumn("_all", F.lit(0)).join(one, "_all").drop("_all")
