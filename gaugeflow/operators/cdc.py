"""Change-data capture: current table state from a snapshot plus change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.prefix import prefix_aggregate


def current_state(changes: DataFrame, key: str = "id") -> DataFrame:
    """The table as of the last change per key: a ``d`` removes the key, any other op stores ``after``.

    ``changes`` holds typed change rows (``change_seq``, ``op``, ``id``, ``after_vc``).
    The deciding change is ``max(struct(change_seq, ...))`` per key, a partial
    aggregate, so snapshot rows (``op = 'r'``) and later changes merge in one pass and
    their arrival order does not matter.
    """
    last = (changes.groupBy(key)
            .agg(F.max(F.struct("change_seq", "op", F.col("after_vc").alias("vc"))).alias("__last")))
    return (last.where(F.col("__last.op") != "d")
            .select(key, F.col("__last.vc").alias("vc")))


def validity_periods(changes: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """The period in which each change's limit was in force: ``valid_from`` up to ``valid_to``.

    A period ends at the earliest capture among the same id's later changes, or never
    (null). That is a prefix minimum from the newest change back, taken in chunks of the
    log, so an id with many changes is shared among tasks. Deletes only end periods;
    changes without an id, and those captured when their period had ended, give no row.
    """
    back = -F.col("change_seq")
    rows = (changes.where(F.col("id").isNotNull())
            .withColumn("__back", back).withColumn("__part", F.floor(back / chunk_size)))
    found = prefix_aggregate(rows, ["id"], ["__back"], ["__part"],
                             {"valid_to": ("min", F.col("captured_at"))}, inclusive=False)
    return (found.where((F.col("op") != "d")
                        & (F.col("valid_to").isNull() | (F.col("captured_at") < F.col("valid_to"))))
            .select("change_seq", "id", F.col("after_vc").alias("vc"), F.col("captured_at").alias("valid_from"),
                    "valid_to"))
