"""Record encodings used by the sinks: JSON topic values and delimited warehouse lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Options of the delimited lines sent to the warehouse: tab-separated, every value quoted,
# white space kept, an empty string written as "". A null is the marker \N, (with a
# comma): reading fields never contain a comma, so no value can be mistaken for it.
DELIMITED_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N,",
    "quoteAll": "true",
}
# "emptyValue" names how an empty string is written, and what a parsed empty field becomes.
WRITE_OPTIONS = {**DELIMITED_OPTIONS, "emptyValue": '""'}
READ_OPTIONS = {**DELIMITED_OPTIONS, "emptyValue": ""}
# What would end a line early, and the sign that starts an escape (escaped first, restored last).
ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}


def to_json_value(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each row as a topic record with no key and a JSON object value."""
    return df.select(F.to_json(F.struct(*cols)).alias("value"))


def to_delimited(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each row as one delimited line (``line``). Line breaks inside values are escaped."""
    line = F.to_csv(F.struct(*cols), WRITE_OPTIONS)
    for character, code in ESCAPES.items():
        line = F.replace(line, F.lit(character), F.lit(code))
    return df.select(line.alias("line"))


def from_delimited(lines: DataFrame, schema: str) -> DataFrame:
    """Parse delimited lines back into typed columns."""
    line = F.col("line")
    for character, code in reversed(ESCAPES.items()):
        line = F.replace(line, F.lit(code), F.lit(character))
    parsed = lines.select(F.from_csv(line, schema, READ_OPTIONS).alias("r"))
    return parsed.select("r.*")


def kafka_sink_options(servers: str, topic: str) -> dict:
    """Options for ``format("kafka")`` writes of a ``value`` column to one topic."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 batch_size: int = 1000) -> dict:
    """Options for ``format("jdbc")`` reads and writes; credentials are always passed in."""
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    return opts
