"""Serialisation support for running NumPy helpers in Spark tasks."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the package installed.

    Functions serialised this way may depend only on their own module, NumPy, pandas and Arrow.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
