"""Reversals: runs of bars in one direction that a single bar undoes."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.numeric import is_finite
from candela.operators import series as S
from candela.operators.cleaning import dedupe_bars
from candela.operators.indicators import blocked_apply
from candela.schema import BAR_VALUES, SERIES_KEYS, SERIES_ORDER


def latest_usable_bars(raw: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """The latest version of each bar, if all its values are finite and above zero."""
    usable = reduce(lambda a, b: a & b, (is_finite(F.col(c)) & (F.col(c) > 0) for c in BAR_VALUES))
    return dedupe_bars(raw, keys).filter(usable)


def price_patterns(bars: DataFrame, min_run: int = 3, keys=SERIES_KEYS, **kw) -> DataFrame:
    """Runs of ``min_run`` or more falling bars that one rising bar lifts above their first open, and the mirror image.

    A bar falls if it closes below its open, and rises if above; an unmoved bar ends a
    run. ``bars`` have one row per series and time. ``pattern`` is ``up`` or ``down``, the
    way of the last bar.

    A run ends where the next one begins, so only beginnings are compared. The next
    beginning may lie any number of blocks further on: each block's first one is passed
    back along one small row a block.
    """
    keys = list(keys)

    def passes(rows: DataFrame, k) -> DataFrame:
        rows = rows.withColumn("_way", F.signum(F.col("close") - F.col("open")).cast("int"))
        return rows.withColumn("_before", F.lag("_way").over(S.block_window(k)))

    rows = blocked_apply(bars.select(*keys, *SERIES_ORDER), passes, 1, ["_way", "_before"], keys, **kw)
    begun = rows.filter(F.col("_before").isNull() | (F.col("_before") != F.col("_way")))
    bar = F.struct("_pos", "_way", "ts", "close")
    firsts = begun.groupBy(*keys, "_block").agg(F.min(bar).alias("_first"))
    later = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_block"))
    following = F.coalesce(F.lead(bar).over(S.block_window(keys)), F.col("_later"))
    runs = begun.join(firsts.select(*keys, "_block", later.alias("_later")), [*keys, "_block"]).withColumn("_next", following)

    n_bars = F.col("_next._pos") - F.col("_pos")
    undone = F.col("_next._way") * (F.col("_next.close") - F.col("open")) > 0
    found = runs.filter((F.col("_way") != 0) & (F.col("_next._way") == -F.col("_way")) & (n_bars >= min_run) & undone)
    return found.select(
        *keys, F.when(F.col("_way") < 0, "up").otherwise("down").alias("pattern"), F.col("ts").alias("start_ts"),
        F.col("_next.ts").alias("end_ts"), n_bars.alias("n_bars"), F.col("open").alias("first_open"), F.col("_next.close").alias("last_close"),
    )
