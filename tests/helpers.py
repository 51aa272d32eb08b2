"""Small bar tables built inside the tests."""

import datetime as dt

from pyspark.sql import functions as F

BASE = dt.datetime(2024, 1, 1)

BAR_SCHEMA = "venue string, symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double"


def bars_from_closes(spark, closes, venue="V", symbol="S", step_minutes=1, volumes=None, start=BASE):
    """One bar per close, ``step_minutes`` apart, open = high = low = close."""
    rows = []
    for i, c in enumerate(closes):
        v = 1.0 if volumes is None else float(volumes[i])
        rows.append((venue, symbol, start + dt.timedelta(minutes=step_minutes * i), float(c), float(c), float(c), float(c), v))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def with_calendar_columns(df):
    from candela.operators.cleaning import with_bar_features, with_calendar

    return with_bar_features(with_calendar(df))


def sorted_rows(df, *cols):
    return [r.asDict() for r in df.orderBy(*[F.col(c) for c in cols]).collect()]
