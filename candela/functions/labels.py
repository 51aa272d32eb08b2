"""Calendar labels for report tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January = 1.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# English weekday names, Sunday = 1 (Spark's dayofweek numbering).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def label(number: Column, names=MONTH_NAMES, unknown: str = "N/A") -> Column:
    """1-based number to its name; ``unknown`` for NULL or out-of-range numbers."""
    arr = F.array(*[F.lit(n) for n in names])
    n = number.cast("int")
    known = (n >= 1) & (n <= len(names))
    return F.coalesce(F.when(known, F.element_at(arr, n)), F.lit(unknown))
