"""Ship this package's code to Python workers together with the functions that use it.

Pandas UDFs defined here are pickled on the driver. Registering the package for
pickling by value lets workers run them even where the package is not installed
on the executors (for example an interactive session started from a checkout).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package() -> None:
    """Pickle ``gaugeflow`` functions by value (idempotent)."""
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["gaugeflow"])
        _done = True
