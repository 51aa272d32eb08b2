"""Exact order statistics per group without gathering a group in one task.

``percentile``/``percentile_disc`` hold every distinct value of a group in
one task's memory, which fails for a series holding a large share of all
rows. Here the value at a given rank is found by a histogram search instead:

1. count rows per ``(group, coarse bucket)`` on a monotone log scale, with
   map-side partial aggregation;
2. a running sum over each group's (few) buckets finds the bucket holding
   the wanted rank; only rows of that bucket go on;
3. the same again with a fine linear split of that bucket's value range;
4. the remaining slice -- values within about a millionth of the answer's
   log-range -- is ranked exactly after collapsing equal values.

Every bucketing function is non-decreasing in the value, so the bucket order
agrees with the value order and the search is exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.storage import run_folder, stage

_COARSE_PER_UNIT = 1024.0
_FINE_BUCKETS = 1024


def _coarse_bucket(v: Column) -> Column:
    t = F.signum(v) * F.log1p(F.abs(v))
    return F.floor(t * F.lit(_COARSE_PER_UNIT))


def _fine_bucket(v: Column, lo: Column, hi: Column) -> Column:
    span = hi - lo
    raw = F.floor((v - lo) / span * F.lit(float(_FINE_BUCKETS)))
    return F.when(span > 0, F.least(F.lit(_FINE_BUCKETS - 1).cast("long"), raw)).otherwise(F.lit(0).cast("long"))


def _locate(hist: DataFrame, group, bucket: str, rank_col: str) -> DataFrame:
    """The bucket of each group whose running count first reaches ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("_cnt").over(w))
    hit = cum.filter((F.col("_cum") >= F.col(rank_col)) & (F.col("_cum") - F.col("_cnt") < F.col(rank_col)))
    return hit.withColumn(rank_col, F.col(rank_col) - (F.col("_cum") - F.col("_cnt"))).drop("_cum", "_cnt")


def value_at_rank(df: DataFrame, group: list[str], value: str, rank: Column) -> DataFrame:
    """Per group, the value at 1-based position ``rank`` in ascending order.

    ``rank`` is an expression over ``n`` (the group's count of non-null
    values), for example ``F.ceil(F.col("n") / 2)``. Returns ``group`` columns
    and ``value_at_rank``. Without ``group`` columns all rows are one group.
    """
    if not group:
        return value_at_rank(df.withColumn("_all", F.lit(0)), ["_all"], value, rank).drop("_all")
    vals = df.select(*group, F.col(value).alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    # Every step below reads the values again, so they are computed once.
    vals = stage(df.sparkSession, vals, run_folder(df.sparkSession, "value_at_rank"))
    sizes = vals.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).withColumn("_k", rank.cast("long"))
    sizes = sizes.filter((F.col("_k") >= 1) & (F.col("_k") <= F.col("n"))).select(*group, "_k")

    coarse = vals.withColumn("_b1", _coarse_bucket(F.col("_v")))
    h1 = coarse.groupBy(*group, "_b1").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    t1 = _locate(h1.join(sizes, group), group, "_b1", "_k")

    fine = coarse.join(t1, [*group, "_b1"]).withColumn("_b2", _fine_bucket(F.col("_v"), F.col("_lo"), F.col("_hi")))
    h2 = fine.groupBy(*group, "_b2", "_k").agg(F.count(F.lit(1)).alias("_cnt"))
    t2 = _locate(h2, group, "_b2", "_k")

    slice_ = fine.drop("_k").join(t2, [*group, "_b2"])
    distinct = slice_.groupBy(*group, "_v", "_k").agg(F.count(F.lit(1)).alias("_cnt"))
    t3 = _locate(distinct, group, "_v", "_k")
    return t3.select(*group, F.col("_v").alias("value_at_rank"))


def lower_median(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group, the value at position ``ceil(n / 2)``: never interpolated."""
    return value_at_rank(df, group, value, F.ceil(F.col("n") / 2)).withColumnRenamed("value_at_rank", "median")
