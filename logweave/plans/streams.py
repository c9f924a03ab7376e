"""Stream-merging jobs over two tables of different shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import streams
from logweave.sources.tables import read_table


def connect_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login event ids and behaviour item ids merged into one tagged stream."""
    return streams.connect_logins_and_items(read_table(spark, data_dir, "login_events"),
                                            read_table(spark, data_dir, "user_behavior"))


# Expected result in DuckDB SQL over the same tables.
CONNECT_STREAMS_SQL = """
SELECT 'left' AS side, event_id AS num, NULL::VARCHAR AS text FROM login_events
UNION ALL
SELECT 'right', NULL, 'str_' || CAST(item_id AS VARCHAR) FROM user_behavior
"""
