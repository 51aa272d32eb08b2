"""Loading CSV export files into a bar table with a quarantine for bad lines."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.time import epoch_to_ts
from candela.functions.validity import invalid_reason
from candela.sources import csv_lines
from candela.sources.parquet import read_back, write_parquet

BAR_TABLE_COLUMNS = ("file_name", "line_no", "venue", "symbol", "ts", "open", "high", "low", "close", "volume")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse every data line once and attach the first reason it is rejected (NULL if kept).

    Reasons: ``short_row``, ``bad_number`` (parsing), then ``bad_time``,
    ``missing_value``, ``not_finite``, ``non_positive`` (strict validation).
    """
    parsed = csv_lines.parse_lines_with_reason(lines)
    reason = F.coalesce(F.col("parse_reason"), invalid_reason("epoch_s"))
    return parsed.withColumn("reason", reason).drop("parse_reason")


def ingest_csv_exports(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write valid bars to ``out_dir/bars`` and rejected lines to ``out_dir/quarantine``.

    Both tables are replaced as a whole, so running again on the same lines --
    also after a stop part way -- leaves exactly what one complete run writes.
    The classified lines are staged once so both tables come from one parse.
    Returns the bar table read back.
    """
    staged_dir = os.path.join(out_dir, "_classified")
    classify_lines(lines).write.mode("overwrite").parquet(staged_dir)
    classified = spark.read.parquet(staged_dir)
    bars = classified.filter(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        "venue",
        "symbol",
        epoch_to_ts(F.col("epoch_s")).alias("ts"),
        "open",
        "high",
        "low",
        "close",
        "volume",
    )
    quarantine = classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    write_parquet(bars, os.path.join(out_dir, "bars"))
    write_parquet(quarantine, os.path.join(out_dir, "quarantine"))
    return read_back(spark, os.path.join(out_dir, "bars"), bars)
