"""Readers for the bar tables and the instrument and venue lists.

Every reader takes the folder that holds the tables and reads
``<folder>/<name>.parquet``; column pruning and filters are pushed into the
Parquet scan by Catalyst.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from candela.schema import RAW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw one-minute bars: venue, symbol, epoch_s, five values, received_at."""
    return read_table(spark, data_dir, "minute_bars").select(*RAW_COLUMNS)


def read_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")


def read_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "venues")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV export files stored one text line per row: file_name, line_no, line."""
    return read_table(spark, data_dir, "bar_csv_lines").select("file_name", "line_no", "line")


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")
