"""Running totals inside groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def running_totals(rows: DataFrame, group: str, key: Column, value: Column, order: list[str], n_rows: int) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's earlier rows.

    Rows are ordered by a hash of ``key``, then by ``order``. A group may hold
    any share of the table: it is cut into buckets of the hash, sized by
    ``n_rows``, whose sums are added up first (one small row a bucket), so that
    no task orders a whole group.
    """
    buckets = max(1, n_rows // ROWS_PER_BUCKET)
    rows = rows.withColumn("_hash", F.xxhash64(key)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    rows = rows.withColumn("_value", value)
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        rows.groupBy(group, "_bucket").agg(F.sum("_value").alias("_sum"))
        .select(F.col(group).alias("_g"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_bucket").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    joined = totals.join(sums, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b")))
    return joined.withColumn("before", F.col("_start") + F.col("_inside")).drop(
        "_hash", "_bucket", "_value", "_g", "_b", "_start", "_inside"
    )
