"""Sliding-window counts and per-window top-N rankings (hot items, hot URLs).

Batch plan, chosen for skewed keys at scale:

1. filter early, so Parquet reads only the needed columns and pushes the
   filter into the scan;
2. count per key and slide interval, then follow each key's count from
   window to window (``windows.slide_counts``).  URLs and categories are
   counted partially map-side, so a key holding a large share of rows
   sends one partial count per task and interval.  Items are many and
   seldom repeat within an interval, so their rows are dealt into small
   parts by item and interval before they are counted;
3. where windows hold very many keys, drop the counts that cannot rank
   (``contenders``), so that few rows are sorted;
4. ``row_number() <= n`` per window — Spark plans a WindowGroupLimit
   before the shuffle, so each task ships at most ``n`` rows per window,
   however many keys a window holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.times import REPORT_TIME_PATTERN
from logweave.operators.windows import slide_counts, spreadable


def window_counts(df: DataFrame, key: str, ts: str, size: str, slide: str, many_keys: bool = False) -> DataFrame:
    """Rows per key and event-time window, labelled by the window end in ms.

    Windows are half-open and aligned to the epoch; empty windows give no
    row.  Tables count per slide interval first (see ``windows``), which
    measured about 40% faster than expanding every event into its
    windows.  Streams use ``window`` directly, so the state store can
    evict closed windows by the watermark.
    """
    if df.isStreaming or not spreadable(size, slide):
        return (df.groupBy(F.window(ts, size, slide).alias("w"), F.col(key))
                .agg(F.count(F.lit(1)).alias("cnt"))
                .select(F.unix_millis(F.col("w.end")).alias("window_end_ms"), key, "cnt"))
    counts = slide_counts(df, [key], ts, size, slide, many_keys)
    return counts.select((F.col("_end_us") / 1000).cast("long").alias("window_end_ms"), key, "cnt")


def top_n_per_window(counts: DataFrame, key: str, n: int, window_col: str = "window_end_ms") -> DataFrame:
    """Keep the ``n`` largest counts per window, ties by key ascending.

    ``rnk`` runs 1..n consecutively; a window with fewer keys gives fewer rows.
    """
    w = Window.partitionBy(window_col).orderBy(F.col("cnt").desc(), F.col(key).asc())
    return (counts.withColumn("rnk", F.row_number().over(w))
            .where(F.col("rnk") <= n)
            .select(window_col, key, "cnt", F.col("rnk").cast("int").alias("rnk")))


def contenders(counts: DataFrame, key: str, n: int, window_col: str = "window_end_ms") -> DataFrame:
    """The counts that can be among the ``n`` largest of their window, ties included.

    Keys are dealt into groups by hash.  The largest counts of ``n`` groups
    belong to different keys, so no count below the ``n``-th largest of them
    can rank.  Windows with fewer groups keep all their counts.  With four
    groups for each rank, the bound lies little below the ``n``-th largest
    count; each task sends a row per window and group to find it.
    """
    best = counts.groupBy(window_col, F.pmod(F.xxhash64(key), F.lit(4 * n)).alias("_group")).agg(F.max("cnt").alias("_least"))
    order = Window.partitionBy(window_col).orderBy(F.col("_least").desc())
    least = best.withColumn("_place", F.row_number().over(order)).where(F.col("_place") == n).select(window_col, "_least")
    return (counts.join(F.broadcast(least), window_col, "left")
            .where(F.col("_least").isNull() | (F.col("cnt") >= F.col("_least"))).select(*counts.columns))


def page_views(behavior: DataFrame) -> DataFrame:
    """Behaviour rows that are page views with a time: ``behavior`` exactly 'pv'."""
    return behavior.where((F.col("behavior") == "pv") & F.col("ts").isNotNull())


def item_window_counts(behavior: DataFrame, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    return window_counts(page_views(behavior).select("item_id", "ts"), "item_id", "ts", size, slide, many_keys=True)


def hot_items(behavior: DataFrame, size: str = "1 hour", slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """The ``n`` most viewed items per sliding window."""
    return top_n_per_window(contenders(item_window_counts(behavior, size, slide), "item_id", n), "item_id", n)


def hot_items_per_category(visits: DataFrame, size: str = "1 hour", slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """The ``n`` most viewed items of each category per sliding window; rows without a category are left out."""
    views = page_views(visits).where("category_id is not null")
    counts = slide_counts(views, ["category_id", "item_id"], "ts", size, slide, many_keys=True).withColumn(
        "window_end_ms", (F.col("_end_us") / 1000).cast("long"))
    order = Window.partitionBy("window_end_ms", "category_id").orderBy(F.col("cnt").desc(), "item_id")
    return (counts.withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= n)
            .select("window_end_ms", "category_id", "item_id", "cnt", F.col("rnk").cast("int").alias("rnk")))


def get_requests(requests: DataFrame) -> DataFrame:
    """Parsed traffic rows whose method is exactly 'GET'."""
    return requests.where(F.col("method") == "GET")


def url_window_counts(requests: DataFrame, size: str = "1 minute", slide: str = "5 seconds") -> DataFrame:
    return window_counts(get_requests(requests).select("url", "ts"), "url", "ts", size, slide)


def hot_urls(requests: DataFrame, size: str = "1 minute", slide: str = "5 seconds", n: int = 5) -> DataFrame:
    """The ``n`` most requested URLs per sliding window."""
    return top_n_per_window(url_window_counts(requests, size, slide), "url", n)


# Console layouts of the two ranking reports: rule widths, time label, and
# the rank line's labels and spacing.
ITEM_REPORT = {"rule_top": 41, "rule_bottom": 40, "time_label": "时间：",
               "key_label": "商品ID=", "count_label": "浏览量=", "gap": "   "}
URL_REPORT = {"rule_top": 36, "rule_bottom": 36, "time_label": "时间: ",
              "key_label": "URL=", "count_label": "流量=", "gap": "  "}


def format_ranking(top: DataFrame, key: str, style: dict, window_col: str = "window_end_ms") -> DataFrame:
    """One text block per window: a rule, the window end, one line per rank, a rule.

    Each window holds at most ``n`` ranked rows, so collecting them per
    window is bounded.
    """
    line = F.concat(F.lit("No"), F.col("rnk").cast("string"), F.lit(":"), F.lit(style["gap"]),
                    F.lit(style["key_label"]), F.col(key).cast("string"), F.lit(style["gap"]),
                    F.lit(style["count_label"]), F.col("cnt").cast("string"), F.lit("\n"))
    ranked = (top.groupBy(window_col)
              .agg(F.array_sort(F.collect_list(F.struct("rnk", line.alias("line")))).alias("lines")))
    end_text = F.date_format(F.timestamp_millis(F.col(window_col)), REPORT_TIME_PATTERN)
    report = F.concat(
        F.lit("=" * style["rule_top"] + "\n"), F.lit(style["time_label"]), end_text, F.lit("\n"),
        F.array_join(F.transform("lines", lambda x: x["line"]), ""),
        F.lit("=" * style["rule_bottom"] + "\n\n"))
    return ranked.select(window_col, report.alias("report"))


def hot_items_report(top: DataFrame) -> DataFrame:
    return format_ranking(top, "item_id", ITEM_REPORT)


def hot_urls_report(top: DataFrame) -> DataFrame:
    return format_ranking(top, "url", URL_REPORT)




def hot_categories(behavior: DataFrame, size: str = "1 hour", slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """The ``n`` most viewed categories per sliding window; rows without a category are left out."""
    views = page_views(behavior).where(F.col("category_id").isNotNull()).select("category_id", "ts")
    counts = window_counts(views, "category_id", "ts", size, slide)
    return top_n_per_window(contenders(counts, "category_id", n), "category_id", n)


def hourly_page_views(behavior: DataFrame) -> DataFrame:
    """Page views and distinct viewing users per UTC hour.

    Distinct users are counted exactly: rows are first reduced to one per
    (hour, user), a partial aggregate that also collapses a hot user's
    repeats before the shuffle, then counted per hour.
    """
    views = page_views(behavior).select(F.date_trunc("hour", "ts").alias("hour"), "user_id")
    per_user = views.groupBy("hour", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("hour").agg(F.sum("_n").cast("long").alias("pv"),
                                        F.count(F.lit(1)).alias("uv"))
