"""Column names shared by every operator.

A *series* is identified by ``SERIES_KEYS``; within a series bars are ordered
by ``SERIES_ORDER`` (time first, then the five bar values, so that equal
timestamps still have one defined order).
"""

SERIES_KEYS = ("venue", "symbol")
BAR_VALUES = ("open", "high", "low", "close", "volume")
SERIES_ORDER = ("ts",) + BAR_VALUES

RAW_COLUMNS = ("venue", "symbol", "epoch_s") + BAR_VALUES + ("received_at",)

CALENDAR_COLUMNS = ("year", "month", "day", "hour", "day_of_week")
FEATURE_COLUMNS = ("bar_return", "bar_range", "log_volume")

CLEAN_COLUMNS = ("venue", "symbol", "ts") + BAR_VALUES + CALENDAR_COLUMNS + FEATURE_COLUMNS

RAW_SCHEMA = (
    "venue string, symbol string, epoch_s double, open double, high double, "
    "low double, close double, volume double, received_at timestamp_ntz"
)
