"""Named outputs: labelled side outputs, JDBC appends and SQL results as typed streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.sinks.formats import jdbc_options


def labelled_output(df: DataFrame, label: str, col: str = "label") -> DataFrame:
    """Tag every row with the name of the output it belongs to."""
    return df.withColumn(col, F.lit(label))


def write_routed(df: DataFrame, path: str, route_col: str = "route") -> None:
    """Write a routed frame (main and side outputs) as one table partitioned by route."""
    df.write.mode("append").partitionBy(route_col).parquet(path)


def jdbc_append(df: DataFrame, url: str, table: str, user: str | None = None, password: str | None = None,
                batch_size: int = 1000) -> None:
    """Append rows to a database table in batches of ``batch_size`` (plain INSERTs).

    Each task inserts its own rows, so the load is parallel; Spark retries failed tasks.
    """
    df.write.format("jdbc").options(**jdbc_options(url, table, user, password, batch_size)).mode("append").save()


def jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None, partitions: int = 8,
               user: str | None = None, password: str | None = None) -> DataFrame:
    """Read a database table, split into ``partitions`` range reads when a column is given."""
    reader = spark.read.format("jdbc").options(**jdbc_options(url, table, user, password))
    if partition_column:
        reader = reader.options(partitionColumn=partition_column, lowerBound=str(lower),
                                upperBound=str(upper), numPartitions=str(partitions))
    return reader.load()


def table_to_stream(spark: SparkSession, sql: str, schema: StructType | str) -> DataFrame:
    """Run SQL over registered views and return its rows with the given schema.

    Over a streaming view the result is itself a stream of appended rows.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.sql(sql).to(target)
