"""Shipping task-side Python code to executors.

Functions that run inside Spark tasks (grouped-map and stateful pandas
functions) are pickled with the task. Registering their module for pickling
by value means executors do not need this package installed; the driver ships
the code with each task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
