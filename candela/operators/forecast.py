"""Forecasts of each series' price range for the coming day."""

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.schema import SERIES_KEYS
from candela.storage import run_folder, stage

#: Days whose mean range makes up a feature; None stands for the whole past.
SPANS = (1, 5, 22, None)


def past_ranges(daily: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Each day's ``actual`` range ``|ln(high / low)|`` and the mean ranges of the days before it.

    A series' first day is left out, as nothing is known before it. Windows run
    over one row per series and day.
    """
    days = daily.select(*keys, "day", F.abs(F.log("high") - F.log("low")).alias("actual"))
    by_day = Window.partitionBy(*keys).orderBy("day")
    means = {
        f"past_{n or 'all'}": F.avg("actual").over(by_day.rowsBetween(-n if n else Window.unboundedPreceding, -1)) for n in SPANS
    }
    return days.withColumns(means).filter(F.col("past_1").isNotNull())


def daily_volatility_forecast(daily: DataFrame, start: dt.date = dt.date(2025, 1, 1), keys=SERIES_KEYS) -> DataFrame:
    """Forecast the range of every day from ``start`` on, by a model fitted to the days before.

    ``daily`` has one bar per series and day. The model is linear in square roots,
    which keeps single wild days from ruling the fit. Without days to learn from,
    the forecast is the mean of the series' past.
    """
    rows = stage(daily.sparkSession, past_ranges(daily, keys), run_folder(daily.sparkSession, "past_ranges"))
    features = [f"past_{n or 'all'}" for n in SPANS]
    known = rows.filter(F.col("day") < F.lit(start)).select(*(F.sqrt(c).alias(c) for c in ("actual", *features)))
    forecast = F.col("past_all")
    if not known.isEmpty():
        vectors = VectorAssembler(inputCols=features, outputCol="features").transform(known)
        model = LinearRegression(labelCol="actual", regParam=1e-6).fit(vectors)
        # Sums of a distributed fit differ in their last digits from run to run; rounding hides that.
        root = F.lit(round(model.intercept, 6))
        for name, weight in zip(features, model.coefficients, strict=True):
            root += F.lit(round(float(weight), 6)) * F.sqrt(name)
        forecast = F.pow(F.greatest(root, F.lit(0.0)), 2)
    return rows.filter(F.col("day") >= F.lit(start)).select(*keys, "day", "actual", forecast.alias("forecast"))
