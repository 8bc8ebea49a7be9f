"""Make this package importable in Python workers, also where executors lack it."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import gaugeflow

_shipped: set[str] = set()


def ship(spark: SparkSession) -> None:
    """Send the package to the executors once per application.

    Workers then import it as modules and keep what they have loaded between tasks.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        parent = os.path.dirname(os.path.dirname(os.path.abspath(gaugeflow.__file__)))
        name = os.path.join(tempfile.mkdtemp(prefix="gaugeflow-"), "gaugeflow")
        context.addPyFile(shutil.make_archive(name, "zip", parent, "gaugeflow"))
        _shipped.add(context.applicationId)
