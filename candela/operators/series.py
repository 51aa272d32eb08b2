"""Ordered series split into overlapping blocks of rows.

Rolling indicators use row-count frames in series order over a series' whole
history. A plain ``Window.partitionBy(series).orderBy(...)`` sends a whole
series through one task, which does not scale when one series holds a large
share of all rows. Every frame used here has a finite *reach* (how many
earlier rows one output depends on), so a series can be cut into blocks of
``block_rows`` rows, each block carrying ``reach`` warm-up rows copied from
the end of the block before it. Windows then run per ``(series, block)``;
each row is emitted only by its own block, so results equal a whole-series
window exactly.

Row positions are computed without a whole-series sort:

1. exact copies (equal on series keys and order columns) are collapsed into
   one tuple with a ``_copies`` count -- a partial aggregate, so even a huge
   group of copies is combined in the map tasks;
2. tuples are bucketed by time (``bucket_seconds``); a running sum of copies
   inside each ``(series, bucket)`` gives offsets within the bucket, and a
   running sum over each series' small table of bucket totals gives the
   bucket's start position;
3. each tuple becomes one *piece* per block it touches (``_lo``..``_hi``
   positions). Pieces are shuffled by ``(series, block)`` and only then
   expanded into rows, so the shuffle moves small pieces and no task expands
   more than one block's rows.

A ``(series, bucket)`` holds at most ``bucket_seconds`` distinct whole-second
timestamps (times more than that only where the same second is re-sent with
different values), which bounds the only per-group sort in step 2.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.time import epoch, ts_seconds
from candela.operators.joins import join_series
from candela.schema import SERIES_KEYS, SERIES_ORDER
from candela.storage import run_folder, stage

DEFAULT_BLOCK_ROWS = 50_000
DEFAULT_BUCKET_SECONDS = 3600

#: Rows without a time come first; their bucket lies before all times in use.
UNTIMED_BUCKET = -2_000_000_000


@dataclass
class SeriesLayout:
    """Distinct tuples with their start positions, and per-bucket totals.

    ``tuples``: keys, order columns, other columns, ``_copies``, ``_start``.
    ``buckets``: keys, ``_bucket``, ``_bucket_rows``, ``_bucket_start``,
    ``_bucket_time`` (start of the bucket) and ``_series_rows``. With a tail,
    ``min_position`` has each series' first position asked for (``_min_pos``).
    """

    tuples: DataFrame
    buckets: DataFrame
    keys: tuple
    order: tuple
    min_position: DataFrame | None = None


def layout(
    bars: DataFrame,
    keys=SERIES_KEYS,
    order=SERIES_ORDER,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    tail: str | int | None = None,
    reach: int = 0,
) -> SeriesLayout:
    """Give every distinct row of each series its start position in series order.

    ``order[0]`` must be a ``TIMESTAMP_NTZ``; other columns of ``bars`` must be
    functions of ``keys`` and ``order`` (they are carried along with the tuple).

    With ``tail`` (see :func:`tail_start`) only the end of each series is laid out:
    the bucket totals tell where the rows asked for and ``reach`` rows before them
    begin, and older rows are dropped as they are read, before any shuffle.
    """
    if bucket_seconds <= 0 or 86400 % bucket_seconds:
        raise ValueError("bucket_seconds must divide a day")
    keys, order = tuple(keys), tuple(order)
    extra = [c for c in bars.columns if c not in keys and c not in order]
    bucket = F.coalesce(F.floor(ts_seconds(F.col(order[0])) / F.lit(bucket_seconds)), F.lit(UNTIMED_BUCKET))
    # Bucket totals straight from the rows: the map-side partial aggregate
    # leaves about one row per series and bucket to shuffle.
    per_bucket = bars.groupBy(*keys, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    buckets = per_bucket.select(
        *keys,
        "_bucket",
        "_bucket_rows",
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_bucket_start"),
        F.sum("_bucket_rows").over(whole).alias("_series_rows"),
        F.timestamp_add("SECOND", F.col("_bucket") * F.lit(bucket_seconds), epoch()).alias("_bucket_time"),
    )

    min_position = None
    if tail is not None:
        # Both tables are staged, so that their measured sizes decide how they are joined.
        buckets = stage(bars.sparkSession, buckets, run_folder(bars.sparkSession, "bucket_totals"))
        start = stage(bars.sparkSession, tail_start(buckets, keys, tail, reach), run_folder(bars.sparkSession, "tail_start"))
        min_position = start.drop("_since")
        bars = join_series(bars, start, keys).filter(bucket >= F.col("_since")).drop("_since", "_min_pos")

    # Other columns are functions of keys and order: any row of a group has them, and
    # Catalyst drops those that nobody reads.
    tuples = bars.groupBy(*keys, *order).agg(F.count(F.lit(1)).alias("_copies"), *(F.first(c).alias(c) for c in extra))
    tuples = tuples.withColumn("_bucket", bucket)

    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    tuples = tuples.withColumn("_offset", F.coalesce(F.sum("_copies").over(in_bucket), F.lit(0)))

    positioned = tuples.join(buckets.select(*keys, "_bucket", "_bucket_start"), [*keys, "_bucket"])
    positioned = positioned.withColumn("_start", F.col("_bucket_start") + F.col("_offset")).drop(
        "_bucket_start", "_offset", "_bucket"
    )
    return SeriesLayout(positioned, buckets, keys, order, min_position)


def blocked_rows(
    lay: SeriesLayout,
    reach: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    min_position: DataFrame | None = None,
) -> DataFrame:
    """One row per (position, block that needs it), partitioned by ``(keys, _block)``.

    Adds ``_block``, ``_pos`` (0-based position in the series) and ``_own``
    (True in the row's own block, False for warm-up copies). With
    ``min_position`` (keys, ``_min_pos``), blocks that own no row at or after
    ``_min_pos`` are skipped before the shuffle and ``_min_pos`` is kept.
    """
    if block_rows <= 0 or reach < 0:
        raise ValueError("block_rows must be positive and reach non-negative")
    B, H = F.lit(block_rows).cast("long"), F.lit(reach).cast("long")
    t = lay.tuples
    first = F.floor(F.col("_start") / B)
    last = F.floor((F.col("_start") + F.col("_copies") - 1 + H) / B)
    pieces = t.withColumn("_block", F.explode(F.sequence(first, last)))
    if min_position is not None:
        # Joined before the shuffle (one row per series); the column rides
        # along so the final filter needs no second join.
        pieces = join_series(pieces, min_position, lay.keys).filter((F.col("_block") + 1) * B - 1 >= F.col("_min_pos"))
    lo = F.greatest(F.col("_start"), F.col("_block") * B - H)
    hi = F.least(F.col("_start") + F.col("_copies") - 1, (F.col("_block") + 1) * B - 1)
    pieces = pieces.withColumn("_lo", lo).withColumn("_hi", hi).drop("_start", "_copies")
    pieces = pieces.repartition(*lay.keys, "_block")
    rows = pieces.withColumn("_pos", F.explode(F.sequence(F.col("_lo"), F.col("_hi")))).drop("_lo", "_hi")
    return rows.withColumn("_own", F.col("_pos") >= F.col("_block") * B)


def block_window(keys=SERIES_KEYS) -> Window:
    """Window over one block in series order (positions are unique in a series)."""
    return Window.partitionBy(*keys, "_block").orderBy("_pos")


def last_rows(keys, n: int):
    """Frame of the current row and up to ``n - 1`` rows before it."""
    return block_window(keys).rowsBetween(1 - n, 0)


def tail_start(buckets: DataFrame, keys, tail: str | int, reach: int) -> DataFrame:
    """Per series, where its last rows begin: ``_min_pos`` and the bucket ``_since``.

    ``tail`` is a number of rows or ``"latest_year"``, the greatest calendar year
    (buckets divide days evenly, so none straddles two years). ``_since`` is the bucket
    holding the row ``reach`` rows before ``_min_pos``.
    """
    if tail == "latest_year":
        years = buckets.withColumn("_year", F.year("_bucket_time")).filter(F.col("_year").isNotNull())
        per_year = years.groupBy(*keys, "_year").agg(F.min("_bucket_start").alias("_start"))
        first = per_year.groupBy(*keys).agg(F.max(F.struct("_year", "_start"))["_start"].alias("_min_pos"))
    elif isinstance(tail, int):
        rows = F.max("_series_rows") - F.lit(tail)
        first = buckets.groupBy(*keys).agg(F.greatest(F.lit(0).cast("long"), rows).alias("_min_pos"))
    else:
        raise ValueError(f"unknown tail {tail!r}")
    needed = F.col("_bucket_start") <= F.greatest(F.lit(0).cast("long"), F.col("_min_pos") - F.lit(reach))
    return join_series(buckets, first, keys).filter(needed).groupBy(*keys, "_min_pos").agg(F.max("_bucket").alias("_since"))


def own_rows(rows: DataFrame, min_position: DataFrame | None, keys) -> DataFrame:
    """Keep each row in its own block only (and at or after ``_min_pos`` when given)."""
    out = rows.filter(F.col("_own"))
    if min_position is not None:
        out = out.filter(F.col("_pos") >= F.col("_min_pos")).drop("_min_pos")
    return out
