"""Split records into valid and dirty outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.sources.parsing import json_object_check


def json_quarantine(records: DataFrame, col: str = "value") -> DataFrame:
    """Flag records whose payload is exactly one strict JSON object.

    Valid means: not null and, ignoring surrounding white space, one complete
    RFC 8259 object with quoted keys that are not repeated in any object. Arrays,
    scalars, ``null``, empty or truncated text, unquoted keys and CSV are dirty.
    The check runs in Spark's JSON parser; no Python is involved.
    """
    _, ok = json_object_check(F.col(col))
    return records.select("kafka_partition", "kafka_offset", col, ok.alias("valid"))


def split_json(records: DataFrame, col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(valid records for the main output, dirty records for the quarantine output)."""
    flagged = json_quarantine(records, col)
    return flagged.where("valid"), flagged.where("not valid")
