"""Making the package's per-group pandas functions runnable on executors.

``applyInPandas`` sends the group function to Python workers. Functions from
this package are pickled by value, so executors need only pandas and numpy,
not an installed copy of the package.
"""

import sys

from pyspark import cloudpickle

_PACKAGE = __name__.split(".")[0]


def ship_package_code() -> None:
    """Pickle functions of this package by value when they go to executors."""
    module = sys.modules[_PACKAGE]
    if _PACKAGE not in getattr(cloudpickle.cloudpickle, "_PICKLE_BY_VALUE_MODULES", ()):
        cloudpickle.register_pickle_by_value(module)
