"""Shipping Python code that runs inside Spark tasks.

Functions handed to ``mapInPandas`` or ``applyInPandas`` are pickled on the
driver and rebuilt in each Python worker.  Registering the defining module for
pickling by value sends its code along, so workers need not have this library
installed.
"""

from __future__ import annotations

import types

from pyspark import cloudpickle


def ship_by_value(module: types.ModuleType) -> None:
    """Pickle the functions of ``module`` by value when they are sent to tasks."""
    cloudpickle.register_pickle_by_value(module)
