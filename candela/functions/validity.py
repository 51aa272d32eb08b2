"""Row validity predicates for raw bars."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.functions.numeric import POS_INF, is_finite
from candela.schema import BAR_VALUES


def _all(preds):
    return reduce(lambda a, b: a & b, preds)


def positive_values(values=BAR_VALUES) -> Column:
    """Lenient rule: every value ``> 0``. NULL fails; NaN passes (it sorts above all numbers)."""
    return _all([F.col(v) > 0 for v in values])


def strict_valid(epoch_col: str = "epoch_s", values=BAR_VALUES) -> Column:
    """Strict rule: finite time, and every value non-null, finite and ``> 0``.

    ``0 < x < +inf`` is not true for NULL, NaN (which Spark orders above
    +infinity) or infinities. The predicate is a plain conjunction of
    comparisons, so a filter on it is pushed into the Parquet scan; it is NULL
    for rows with NULLs, which a filter drops.
    """
    return is_finite(F.col(epoch_col)) & _all([(F.col(v) > 0) & (F.col(v) < F.lit(POS_INF)) for v in values])


def strict_valid_flag(epoch_col: str = "epoch_s", values=BAR_VALUES) -> Column:
    """:func:`strict_valid` as a never-NULL boolean, safe to negate."""
    return F.coalesce(strict_valid(epoch_col, values), F.lit(False))


def invalid_reason(epoch_col: str = "epoch_s", values=BAR_VALUES) -> Column:
    """First reason a row fails :func:`strict_valid`, NULL for valid rows.

    Order: ``bad_time``, ``missing_value``, ``not_finite``, ``non_positive``.
    """
    cols = [F.col(v) for v in values]
    missing = reduce(lambda a, b: a | b, [c.isNull() for c in cols])
    not_finite = reduce(lambda a, b: a | b, [~is_finite(c) for c in cols])
    non_positive = reduce(lambda a, b: a | b, [c <= 0 for c in cols])
    return (
        F.when(F.coalesce(~is_finite(F.col(epoch_col)), F.lit(True)), F.lit("bad_time"))
        .when(missing, F.lit("missing_value"))
        .when(not_finite, F.lit("not_finite"))
        .when(non_positive, F.lit("non_positive"))
    )
