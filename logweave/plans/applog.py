"""App-log jobs: validation, tagging, ingest, flattening, events and typed event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweave.operators import applog
from logweave.session import new_work_dir
from logweave.sources.sinks import write_partitioned_text, write_table
from logweave.sources.tables import read_table


def app_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_log_lines")


def app_log_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return applog.validity(app_lines(spark, data_dir))


def write_ingest(lines: DataFrame, out: str) -> dict:
    """Kept lines as a table under ``<out>/rows`` and as text under
    ``<out>/kept/log_type=../dt=..``, rejected lines under
    ``<out>/quarantine``, and line counts per outcome under ``<out>/counts``.

    A line may hold line ends of its own, which text files cannot tell from
    the end of a line, so readers take the table.  The counts are observed
    while the outputs are written.
    """
    spark = lines.sparkSession
    seen_kept, seen_bad = Observation("kept_lines"), Observation("rejected_lines")
    kept = applog.ingest(lines).observe(seen_kept, F.count(F.lit(1)).alias("lines"))
    bad = applog.rejected_lines(lines).observe(seen_bad, F.count(F.lit(1)).alias("lines"))
    write_table(kept, f"{out}/rows")
    write_partitioned_text(spark.read.parquet(f"{out}/rows"), f"{out}/kept", "value", ["log_type", "dt"])
    bad.write.text(f"{out}/quarantine")
    counts = [("kept", seen_kept.get["lines"]), ("rejected", seen_bad.get["lines"])]
    write_table(spark.createDataFrame(counts, "status string, lines long"), f"{out}/counts")
    return {"rows": f"{out}/rows", "kept": f"{out}/kept", "quarantine": f"{out}/quarantine", "counts": f"{out}/counts"}


def app_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = write_ingest(app_lines(spark, data_dir), new_work_dir(spark, "app_log_ingest"))
    return spark.read.parquet(paths["rows"])


def app_log_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and rejected app-log lines per server day and rejection reason."""
    return applog.ingest_health(app_lines(spark, data_dir))


def app_log_tag_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return applog.tag_by_event(app_lines(spark, data_dir))


def app_log_base_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened fields of usable lines; lines that cannot be flattened are quarantined.

    One parse writes both, partitioned by the usable flag: the result is
    ``usable=true`` and the quarantine ``usable=false`` (its ``value`` is
    the raw line).
    """
    out = new_work_dir(spark, "app_log_base_fields")
    write_table(applog.base_fields_flagged(app_lines(spark, data_dir)), out, partition_by=["usable"])
    return spark.read.parquet(out).where(F.col("usable").cast("boolean")).select(*applog.BASE_FIELD_COLUMNS)


def app_log_base_fields_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return applog.base_fields_text(app_lines(spark, data_dir))


def app_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows, written as a table partitioned by event name and read back.

    The folder is named by ``event``; a folder cannot hold an empty name, so
    the rows keep their own ``event_name``.
    """
    out = new_work_dir(spark, "app_log_events")
    events = applog.events(app_lines(spark, data_dir))
    write_table(events.withColumn("event", F.col("event_name")), out, partition_by=["event"])
    return spark.read.parquet(out).select("mid", "uid", "server_time", "event_name", "event_json")


def event_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The typed table of one event kind, written to its own folder and read back."""
    out = new_work_dir(spark, f"app_event_{name}")
    write_table(applog.event_table(applog.events(app_lines(spark, data_dir)), name), out)
    return spark.read.parquet(out)


def app_event_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table(spark, data_dir, "start")


def app_event_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table(spark, data_dir, "display")


def app_event_newsdetail(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table(spark, data_dir, "newsdetail")


def app_event_loading(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table(spark, data_dir, "loading")


def app_event_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table(spark, data_dir, "ad")


def app_event_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table(spark, data_dir, "notification")


def app_event_active_foreground(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table(spark, data_dir, "active_foreground")


def app_event_active_background(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table(spark, data_dir, "active_background")


def app_event_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table(spark, data_dir, "error")


def app_event_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table(spark, data_dir, "comment")


def app_event_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table(spark, data_dir, "favorites")


def app_event_praise(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table(spark, data_dir, "praise")


def app_event_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return applog.daily_event_counts(applog.events(app_lines(spark, data_dir)))


# Expected results in DuckDB SQL over the same tables.
_APP_PARTS_SQL = r"""
SELECT value, CASE WHEN value = '' THEN [''] WHEN rtrim(value, '|') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, '|'), '|') END AS p FROM app_log_lines
"""

APP_LOG_VALIDITY_SQL = f"""
WITH s AS ({_APP_PARTS_SQL}),
t AS (SELECT *, regexp_replace(p[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS body FROM s)
SELECT value,
  coalesce(len(p) >= 2 AND regexp_full_match(p[1], '[0-9]{{13}}') AND starts_with(body, '{{') AND ends_with(body, '}}'), false)
    AS strict_valid,
  len(p) >= 2 AS lenient_valid
FROM t
"""

APP_LOG_INGEST_SQL = f"""
WITH v AS ({APP_LOG_VALIDITY_SQL})
SELECT value, CASE WHEN contains(value, 'start') THEN 'start' ELSE 'event' END AS log_type,
       CAST(split_part(value, '|', 1) AS BIGINT) AS server_time,
       CAST(make_timestamp(CAST(split_part(value, '|', 1) AS BIGINT) * 1000) AS DATE) AS dt
FROM v WHERE strict_valid
"""

_APP_USABLE_SQL = f"""
WITH v AS ({APP_LOG_VALIDITY_SQL}),
s AS ({_APP_PARTS_SQL}),
b AS (SELECT v.value, s.p, regexp_replace(s.p[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS body
      FROM v JOIN s ON v.value = s.value WHERE v.strict_valid)
SELECT DISTINCT value, p[1] AS st, body FROM b
WHERE len(p) = 2 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.cm') = 'OBJECT'
"""

_APP_ROWS_SQL = f"""
SELECT a.value, u.st, u.body FROM app_log_lines AS a JOIN ({_APP_USABLE_SQL}) AS u ON a.value = u.value
"""

APP_LOG_BASE_FIELDS_SQL = f"""
SELECT {", ".join(f"coalesce(json_extract_string(body, '$.cm.{k}'), '') AS {k}" for k in applog.COMMON_FIELDS)},
  CASE WHEN json_type(body, '$.et') IS NULL OR json_type(body, '$.et') = 'NULL' THEN NULL
       ELSE CAST(json_extract(body, '$.et') AS VARCHAR) END AS et,
  st AS server_time
FROM ({_APP_ROWS_SQL})
"""

APP_LOG_TAG_BY_EVENT_SQL = f"""
WITH v AS ({APP_LOG_VALIDITY_SQL}), s AS ({_APP_PARTS_SQL}),
b AS (SELECT v.value, regexp_replace(s.p[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS body
      FROM v JOIN (SELECT DISTINCT value, p FROM s) AS s ON v.value = s.value WHERE v.strict_valid)
SELECT value,
  CASE WHEN json_valid(body) AND json_type(body, '$.et') = 'ARRAY'
            AND list_contains(list_transform(CAST(json_extract(body, '$.et') AS JSON[]),
                  lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.en') END), 'start')
       THEN 'start' ELSE 'event' END AS log_type
FROM b
"""

APP_LOG_EVENTS_SQL = f"""
WITH r AS (SELECT * FROM ({_APP_ROWS_SQL}) WHERE json_type(body, '$.et') = 'ARRAY'),
e AS (SELECT body, st, unnest(CAST(json_extract(body, '$.et') AS JSON[])) AS ev FROM r)
SELECT coalesce(json_extract_string(body, '$.cm.mid'), '') AS mid, coalesce(json_extract_string(body, '$.cm.uid'), '') AS uid,
       CAST(st AS BIGINT) AS server_time, json_extract_string(ev, '$.en') AS event_name, CAST(ev AS VARCHAR) AS event_json
FROM e WHERE json_type(ev) = 'OBJECT' AND json_type(ev, '$.en') IS NOT NULL AND json_type(ev, '$.en') <> 'NULL'
"""

APP_EVENT_DAILY_COUNTS_SQL = f"""
SELECT CAST(make_timestamp(server_time * 1000) AS DATE) AS dt, event_name, count(*) AS cnt
FROM ({APP_LOG_EVENTS_SQL}) GROUP BY ALL
"""


def event_table_sql(name: str) -> str:
    """Expected typed table of one event kind, in DuckDB SQL."""
    cols = []
    for field, kind in applog.EVENT_PAYLOADS[name]:
        text = f"json_extract_string(event_json, '$.kv.{field}')"
        if kind == "int":
            cols.append(f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END AS {field}")
        else:
            cols.append(f"{text} AS {field}")
    return (f"SELECT mid, uid, server_time, json_extract_string(event_json, '$.ett') AS ett, {', '.join(cols)} "
            f"FROM ({APP_LOG_EVENTS_SQL}) WHERE event_name = '{name}'")


APP_EVENT_START_SQL = event_table_sql("start")
APP_EVENT_DISPLAY_SQL = event_table_sql("display")
APP_EVENT_NEWSDETAIL_SQL = event_table_sql("newsdetail")
APP_EVENT_LOADING_SQL = event_table_sql("loading")
APP_EVENT_AD_SQL = event_table_sql("ad")
APP_EVENT_NOTIFICATION_SQL = event_table_sql("notification")
APP_EVENT_ACTIVE_FOREGROUND_SQL = event_table_sql("active_foreground")
APP_EVENT_ACTIVE_BACKGROUND_SQL = event_table_sql("active_background")
APP_EVENT_ERROR_SQL = event_table_sql("error")
APP_EVENT_COMMENT_SQL = event_table_sql("comment")
APP_EVENT_FAVORITES_SQL = event_table_sql("favorites")
APP_EVENT_PRAISE_SQL = event_table_sql("praise")

APP_LOG_QUARANTINE_COUNTS_SQL = f"""
WITH s AS ({_APP_PARTS_SQL}),
r AS (SELECT p, regexp_replace(p[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS body FROM s),
c AS (SELECT CASE WHEN regexp_full_match(p[1], '[0-9]{{13}}') THEN CAST(make_timestamp(CAST(p[1] AS BIGINT) * 1000) AS DATE) END AS dt,
             CASE WHEN len(p) < 2 THEN 'fewer than 2 parts'
                  WHEN NOT coalesce(regexp_full_match(p[1], '[0-9]{{13}}'), false) THEN 'server time is not 13 digits'
                  WHEN NOT (starts_with(body, '{{') AND ends_with(body, '}}')) THEN 'body is not a braced object' END AS reason
      FROM r)
SELECT dt, CASE WHEN reason IS NULL THEN 'kept' ELSE 'rejected' END AS status, reason, count(*) AS lines
FROM c GROUP BY ALL
"""


def write_event_tables(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the event table and all twelve typed tables with one parse of the log.

    Events are written once, partitioned by event name; each typed table
    then reads only its own partition.  Returns the folder of each table.
    """
    write_table(applog.events(app_lines(spark, data_dir)), f"{out}/events", partition_by=["event_name"])
    events = spark.read.parquet(f"{out}/events")
    paths = {"events": f"{out}/events"}
    for name in applog.EVENT_PAYLOADS:
        paths[name] = write_table(applog.event_table(events, name), f"{out}/{name}")
    return paths
