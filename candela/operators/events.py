"""Changes of a signal along series of any length."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.operators import series as S


def signal_changes(rows: DataFrame, signal: Column, keys) -> DataFrame:
    """Rows whose ``signal`` differs from the series' latest earlier one; rows where it is NULL are skipped.

    ``rows`` lie in blocks (``_block``, ``_pos``). A change inside a block is seen
    there. Only each block's first signal depends on earlier blocks, so these rows
    alone, one a block, are compared with each other along the series.
    """
    keys = list(keys)
    inside = S.block_window(keys)
    latest = F.last("_signal", ignorenulls=True)
    rows = rows.withColumn("_signal", signal).withColumns({
        "_before": latest.over(inside.rowsBetween(Window.unboundedPreceding, -1)),
        "_final": latest.over(inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    first = F.col("_before").isNull()
    kept = rows.filter(F.col("_signal").isNotNull() & (first | (F.col("_signal") != F.col("_before"))))
    kept = kept.withColumn("_group", F.when(first, -1).otherwise(F.col("_block")))
    earlier = F.lag("_final").over(Window.partitionBy(*keys, "_group").orderBy("_pos"))
    kept = kept.withColumn("_before", F.coalesce("_before", earlier))
    return kept.filter(F.col("_signal") != F.col("_before")).drop("_signal", "_before", "_final", "_group")
