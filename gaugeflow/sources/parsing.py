"""Parse topic payloads into typed rows, keeping rejected records apart.

Every parser returns the input with typed columns plus a boolean ``valid``; use
:func:`split_valid` to get the accepted rows and the quarantine. Parsing is a pure
projection (no shuffle), so it runs where the records are read and works the same
on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.text import (csv_fields_exact, double_value, long_value, parse_finite_double,
                                      parse_long, trim_ws)
from gaugeflow.sources.topics import RECORD_ID, distinct_records

# Times are held as 64-bit microseconds; readings beyond them keep a null event_time.
_MAX_EPOCH_MS = (2**63 - 1) // 1000

READING_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_ts", "id", "ts", "vc", "event_time"]
TAG_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_ts", "id", "ts", "tag"]
CHANGE_COLUMNS = ["change_seq", "captured_at", "op", "id", "before_vc", "after_vc", "source_ms"]


def split_valid(parsed: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with ``columns``, rejected records with their raw payload)."""
    good = parsed.where(F.col("valid")).select(*columns)
    raw_cols = [c for c in parsed.columns if c in RECORD_ID + ["topic", "arrival_ts", "value"]]
    bad = parsed.where(~F.col("valid")).select(*raw_cols)
    return good, bad


def epoch_ms_to_time(ms):
    """Epoch milliseconds to a timestamp; null where it cannot be represented."""
    return F.when(ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), F.timestamp_millis(ms))


# A reading line: id (no comma), integer time (no spaces), a decimal level with optional
# white space around it, then optionally more fields. One pattern test per line.
_WS = "[ \\t\\n\\x0B\\f\\r]*"
READING_LINE = ("(?s)^[^,]*,[+-]?[0-9]+," + _WS
                + "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?" + _WS + "(,.*)?\\z")
# A tag line: id, integer time, then a third field (any text, possibly empty).
TAG_LINE = "(?s)^[^,]*,[+-]?[0-9]+,"


def _field(n: int):
    """Field ``n`` (1-based) of the comma-separated payload: a delimiter scan, no pattern or array.

    Only used where the line is known to have at least ``n`` fields.
    """
    head = F.substring_index(F.col("value"), ",", n)
    return head if n == 1 else F.substring_index(head, ",", -1)


def parse_readings(records: DataFrame) -> DataFrame:
    """Readings ``id,ts,vc`` with validity.

    Valid: a non-null value with at least three comma-separated fields (no quoting,
    extra fields ignored); id is field 1 as written; ts an optionally signed decimal
    integer within 64 bits (epoch ms); vc a finite decimal number after trimming.
    The shape is one pattern test per line; the typed columns are plain casts, which
    also reject a time beyond 64 bits and a level that overflows to infinity.
    """
    f2, f3 = _field(2), _field(3)
    ts = long_value(f2)
    vc = double_value(f3)
    # Past the pattern, only a time of 19 or more characters can overflow 64 bits.
    fits = (F.length(f2) < 19) | ts.isNotNull()
    finite = F.abs(vc) != F.lit(float("inf"))
    valid = F.col("value").rlike(READING_LINE) & fits & finite
    # An ``id`` column already split off the payload (to partition by it) is kept as is.
    cols = [c for c in records.columns if c != "id"]
    return records.select(
        *cols,
        (F.col("id") if "id" in records.columns else _field(1)).alias("id"),
        ts.alias("ts"),
        vc.alias("vc"),
        epoch_ms_to_time(ts).alias("event_time"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def readings(records: DataFrame) -> DataFrame:
    """The typed readings R: distinct valid records, in the reading schema.

    Records are deduplicated first and parsed after the dedup's shuffle, so parsing
    runs in every reduce task rather than in however few tasks read the input.
    """
    good, _ = split_valid(parse_readings(distinct_records(records)), READING_COLUMNS)
    return good


def valid_readings(records: DataFrame) -> DataFrame:
    """Valid readings without a dedup, for streams that drop redeliveries with a watermark."""
    good, _ = split_valid(parse_readings(records), READING_COLUMNS)
    return good


def parse_tags(records: DataFrame) -> DataFrame:
    """Tag events ``id,ts,tag``: at least three fields, ts an integer, tag as written."""
    f2 = _field(2)
    ts = long_value(f2)
    valid = F.col("value").rlike(TAG_LINE) & ((F.length(f2) < 19) | ts.isNotNull())
    return records.select(
        *records.columns,
        _field(1).alias("id"),
        ts.alias("ts"),
        _field(3).alias("tag"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def tags(records: DataFrame) -> DataFrame:
    """Distinct valid tag events."""
    good, _ = split_valid(parse_tags(distinct_records(records)), TAG_COLUMNS)
    return good


def sensor_limit_rules(limit_records: DataFrame, topic: str = "sensor_limits") -> DataFrame:
    """Per-sensor limit rules ``id,threshold`` from the control topic; bad lines dropped."""
    recs = distinct_records(limit_records.where(F.col("topic") == topic), ["topic"] + RECORD_ID)
    parts = F.split(F.col("value"), ",", -1)
    thr = parse_finite_double(F.get(parts, 1))
    return (recs.select("kafka_partition", "kafka_offset", "arrival_ts",
                        F.get(parts, 0).alias("id"), thr.alias("threshold"),
                        (F.col("value").isNotNull() & (F.size(parts) >= 2)).alias("ok"))
            .where(F.col("ok") & F.col("threshold").isNotNull()).drop("ok"))


def global_limit_rules(limit_records: DataFrame, topic: str = "global_limit") -> DataFrame:
    """Global limit rules: a bare finite number per record; bad lines dropped."""
    recs = distinct_records(limit_records.where(F.col("topic") == topic), ["topic"] + RECORD_ID)
    return (recs.select("kafka_partition", "kafka_offset", "arrival_ts",
                        parse_finite_double(F.col("value")).alias("threshold"))
            .where(F.col("threshold").isNotNull()))


CHANGE_OPS = ["r", "c", "u", "d"]


def json_object_check(col) -> tuple:
    """(parsed variant, is-one-strict-JSON-object) for a string column.

    ``try_parse_json`` rejects unquoted or repeated keys and malformed text but
    stops after the first value. So the text is parsed as the first element of an array
    whose second element is a hash of the text: only a complete value leaves it in place.
    """
    mark = F.xxhash64(col)
    both = F.try_parse_json(F.concat(F.lit("["), col, F.lit(","), mark.cast("string"), F.lit("]")))
    v = F.try_variant_get(both, "$[0]", "variant")
    whole = F.try_variant_get(both, "$[1]", "bigint") == mark
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    return v, F.coalesce(col.isNotNull() & is_obj & whole, F.lit(False))


def parse_changes(change_records: DataFrame) -> DataFrame:
    """Change envelopes (``before``, ``after``, ``source.ts_ms``, ``op``) with validity."""
    v, is_obj = json_object_check(F.col("payload"))
    op = F.try_variant_get(v, "$.op", "string")
    before_id = F.try_variant_get(v, "$.before.id", "string")
    after_id = F.try_variant_get(v, "$.after.id", "string")
    return change_records.select(
        "change_seq", "captured_at", "payload",
        op.alias("op"),
        F.when(op == "d", before_id).otherwise(after_id).alias("id"),
        F.try_variant_get(v, "$.before.vc", "double").alias("before_vc"),
        F.try_variant_get(v, "$.after.vc", "double").alias("after_vc"),
        F.try_variant_get(v, "$.source.ts_ms", "bigint").alias("source_ms"),
        F.coalesce(is_obj & op.isin(*CHANGE_OPS), F.lit(False)).alias("valid"),
        is_obj.alias("whole"),
    )


def changes(change_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed change rows, rejected payloads); a re-emitted change_seq counts once.

    Rejected is what is not one complete JSON object. Objects with another ``op`` are in neither.
    """
    parsed = parse_changes(distinct_records(change_records, ["change_seq"]))
    return (parsed.where("valid").select(*CHANGE_COLUMNS),
            parsed.where("not whole").select("change_seq", "captured_at", "payload"))


def persons(person_records: DataFrame) -> DataFrame:
    """Persons ``id,name,age`` from CSV with quoting; age an integer or empty (null)."""
    f = csv_fields_exact(F.col("value"), 3)
    age_txt = F.get(f, 2)
    age = parse_long(age_txt)
    ok = f.isNotNull() & ((age_txt == F.lit("")) | age.isNotNull())
    return (distinct_records(person_records)
            .select("kafka_partition", "kafka_offset", "arrival_ts",
                    F.get(f, 0).alias("id"), F.get(f, 1).alias("name"), age.alias("age"),
                    F.coalesce(ok, F.lit(False)).alias("ok"))
            .where("ok").drop("ok"))


def scores(score_records: DataFrame) -> DataFrame:
    """Scores ``id,cout,score`` from CSV with quoting; score an integer."""
    f = csv_fields_exact(F.col("value"), 3)
    score = parse_long(F.get(f, 2))
    ok = f.isNotNull() & score.isNotNull()
    return (distinct_records(score_records)
            .select("kafka_partition", "kafka_offset", "arrival_ts",
                    F.get(f, 0).alias("id"), F.get(f, 1).alias("cout"), score.alias("score"),
                    F.coalesce(ok, F.lit(False)).alias("ok"))
            .where("ok").drop("ok"))


__all__ = [
    "parse_readings", "readings", "valid_readings", "parse_tags", "tags", "sensor_limit_rules", "global_limit_rules",
    "parse_changes", "changes", "persons", "scores", "split_valid", "json_object_check",
    "trim_ws",
]
