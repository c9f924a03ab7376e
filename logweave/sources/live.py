"""Live and external sources: message queue, socket, generated sequences, JDBC.

These feed the same operators as the tables.  Message values and socket
lines arrive as a ``value`` text column (plus an arrival time where the
source gives one), so the parsers apply unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka_lines(spark: SparkSession, servers: str, topic: str = "hotitems",
                     starting_offsets: str = "latest") -> DataFrame:
    """Message values as text with partition, offset and broker time.

    Needs the Kafka connector on the classpath.  Partition and offset
    identify a message, so redelivered copies can be dropped downstream.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("partition").alias("feed_partition"), F.col("offset").alias("feed_offset"),
                      F.col("value").cast("string").alias("value"), F.col("timestamp").alias("broker_ts"))


def read_socket_lines(spark: SparkSession, host: str, port: int = 9000) -> DataFrame:
    """Newline-delimited text from a socket, with its arrival time as ``arrival_ts``."""
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", True).load())
    return raw.select(F.col("timestamp").alias("arrival_ts"), "value")


def sequence_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """The stream 0, 1, 2, ... with its generation time."""
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
            .select(F.col("value").cast("long").alias("value"), F.col("timestamp").alias("ts")))


def parallel_sequence_stream(spark: SparkSession, copies: int, rows_per_second: int = 1) -> DataFrame:
    """Each of ``copies`` parallel generators emits the whole sequence, so every value appears ``copies`` times."""
    base = sequence_stream(spark, rows_per_second)
    return base.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Load a database table, split into ``num_partitions`` range reads on a numeric column.

    The caller supplies credentials in ``properties``.  Without a partition
    column the table is read by one task, which suits small tables only.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties)
