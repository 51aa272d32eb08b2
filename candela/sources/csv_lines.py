"""Parse bar CSV exports held as text lines.

Exports are files named ``exports/VENUE/SYMBOL/YYYY-MM.csv`` with the header
``Timestamp,Open,High,Low,Close,Volume`` and fields bound by position. The
files arrive as a table of lines (``file_name, line_no, line``), so parsing is
a per-row projection: no file is ever read by one task as a whole.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fixed header line of every export file.
CSV_HEADER = "Timestamp,Open,High,Low,Close,Volume"
# Field names of an export row, in file order, and the columns they bind to.
CSV_FIELDS = ("epoch_s", "open", "high", "low", "close", "volume")

# A field is a number if it is a decimal or exponent number, or the word NaN.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$"

_EDGE_SPACE = r"^\s+|\s+$"


def strip(c: Column) -> Column:
    """Trim white space, carriage returns and tabs at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_number(field: Column) -> Column:
    """A trimmed field as a double; NULL when it is missing, empty or not a number."""
    return F.when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))


def _data_lines(lines: DataFrame) -> DataFrame:
    """Drop line 1, repeated header lines and blank lines; split the rest on commas."""
    text = strip(F.col("line"))
    return (
        lines.filter((F.col("line_no") != 1) & (text != F.lit("")) & (text != F.lit(CSV_HEADER)))
        .withColumn("_fields", F.split(F.col("line"), ",", -1))
    )


def _field(i: int) -> Column:
    return strip(F.get(F.col("_fields"), i))


def series_from_path(file_name: Column) -> dict[str, Column]:
    """Venue and symbol from ``exports/VENUE/SYMBOL/YYYY-MM.csv``."""
    parts = F.split(file_name, "/", -1)
    return {"venue": F.get(parts, 1), "symbol": F.get(parts, 2)}


def read_bars_csv(lines: DataFrame) -> DataFrame:
    """Parse export lines into raw bars bound by position.

    One row per data line (repeated lines included) with ``file_name, line_no,
    venue, symbol, epoch_s, open, high, low, close, volume``. Bad or missing
    fields become NULL; fields after the sixth are ignored.
    """
    data = _data_lines(lines)
    path = series_from_path(F.col("file_name"))
    return data.select(
        "file_name",
        "line_no",
        path["venue"].alias("venue"),
        path["symbol"].alias("symbol"),
        *[parse_number(_field(i)).alias(name) for i, name in enumerate(CSV_FIELDS)],
    )


def reject_reason() -> Column:
    """Why a data line cannot be read as a full bar, NULL if it can.

    ``short_row`` for fewer than six fields, else ``bad_number`` when any of the
    first six trimmed fields is not a number (empty fields included).
    """
    bad = None
    for i in range(len(CSV_FIELDS)):
        miss = ~F.coalesce(_field(i).rlike(NUMBER_PATTERN), F.lit(False))
        bad = miss if bad is None else (bad | miss)
    return F.when(F.size("_fields") < len(CSV_FIELDS), F.lit("short_row")).when(bad, F.lit("bad_number"))


def csv_rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines that fail parsing: ``file_name, line_no, line, reason``."""
    data = _data_lines(lines).withColumn("reason", reject_reason())
    return data.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_lines_with_reason(lines: DataFrame) -> DataFrame:
    """Parsed bars plus the parse-reject reason, in one pass over the lines."""
    data = _data_lines(lines)
    path = series_from_path(F.col("file_name"))
    return data.select(
        "file_name",
        "line_no",
        "line",
        path["venue"].alias("venue"),
        path["symbol"].alias("symbol"),
        *[parse_number(_field(i)).alias(name) for i, name in enumerate(CSV_FIELDS)],
        reject_reason().alias("parse_reason"),
    )


CSV_FILE_SCHEMA = "epoch_s double, open double, high double, low double, close double, volume double"


def read_csv_files(spark, path: str) -> DataFrame:
    """Read export files directly with Spark's CSV reader and the fixed schema.

    The header is skipped, fields are bound by position, unparseable or
    missing fields become NULL (permissive mode) and extra fields are dropped.
    Venue and symbol come from the ``.../VENUE/SYMBOL/YYYY-MM.csv`` path. Use
    :func:`read_bars_csv` when exports arrive as a table of lines.
    """
    df = (
        spark.read.schema(CSV_FILE_SCHEMA)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(path)
    )
    parts = F.split(F.col("_metadata.file_path"), "/", -1)
    n = F.size(parts)
    return df.select(
        F.element_at(parts, n - 2).alias("venue"),
        F.element_at(parts, n - 1).alias("symbol"),
        *CSV_FIELDS,
    )
