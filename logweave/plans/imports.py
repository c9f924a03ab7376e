"""Import of raw logs from plain text files into typed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweave.operators import applog, parsing
from logweave.operators.quarantine import ERROR_COL, write_split
from logweave.session import prepare_session
from logweave.sources.tables import read_lines


def _activity(kind: str) -> Callable[[DataFrame], DataFrame]:
    return lambda lines: parsing.parse_activity(lines.withColumn("kind", F.lit(kind)))


def _app(lines: DataFrame) -> DataFrame:
    value = F.col("value")
    valid = applog.strict_valid(value)
    error = F.when(~valid, F.coalesce(applog.rejection_reason(value), F.lit("invalid line")))
    time = applog.server_time(value)
    return lines.select("value", applog.tag_by_substring(value).alias("log_type"), time.alias("server_time"),
                        F.to_date(F.timestamp_millis(F.when(valid, time))).alias("dt"), error.alias(ERROR_COL))


#: Every known log: its parser and the columns of its table.
FORMATS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "behavior": (parsing.parse_behavior_csv, parsing.BEHAVIOR_COLUMNS),
    "traffic": (parsing.parse_traffic_log, parsing.TRAFFIC_COLUMNS),
    "access": (parsing.parse_access_log, parsing.ACCESS_COLUMNS),
    "app": (_app, ["value", "log_type", "server_time", "dt"]),
    "order": (parsing.parse_order_log, parsing.ORDER_COLUMNS),
    "login": (_activity("login"), parsing.ACTIVITY_COLUMNS),
    "payment": (_activity("payment"), parsing.ACTIVITY_COLUMNS),
    "reading": (_activity("reading"), parsing.ACTIVITY_COLUMNS),
}


def import_logs(spark: SparkSession, paths: dict[str, str], out: str) -> DataFrame:
    """Import text logs, each a file or folder named in ``paths`` by its kind of ``FORMATS``.

    A line ends at LF, CR or CR LF.  ``<out>/<log>/accepted=true`` becomes
    the typed table of a log; ``accepted=false`` keeps its rejected lines
    unchanged, with the log's name and the reason.  Lines are read once and
    counted while they are written.  Returns ``log, lines, accepted, rejected``.
    """
    prepare_session(spark)
    counts = []
    for log, path in paths.items():
        parse, columns = FORMATS[log]
        seen = Observation(f"import_{log}")
        parsed = parse(read_lines(spark, path)).withColumn("log", F.lit(log)).observe(
            seen, F.count(F.lit(1)).alias("lines"), F.count(ERROR_COL).alias("rejected"))
        write_split(parsed, f"{out}/{log}", columns, ["log", "value"])
        lines, rejected = seen.get["lines"], seen.get["rejected"]
        counts.append((log, lines, lines - rejected, rejected))
    return spark.createDataFrame(counts, "log string, lines long, accepted long, rejected long")
