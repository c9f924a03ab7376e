"""Parsers for the text logs: behaviour CSV, traffic, access, order and activity lines.

Each parser keeps every input row and adds an ``error`` column (see
``quarantine``), so bad lines are counted and kept, never silently lost
and never fatal.  All checks are JVM-side column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import is_decimal_text, is_digits, split_fields, try_cast
from logweave.functions.times import compact_time, parse_access_time, parse_traffic_time
from logweave.operators.quarantine import first_error

BEHAVIOR_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts"]
TRAFFIC_COLUMNS = ["ip", "user_id", "ts", "method", "url"]
ACCESS_COLUMNS = ["ip", "time", "url", "status", "size", "ts"]
ORDER_COLUMNS = ["user_id", "ip", "category", "product", "price"]
ACTIVITY_COLUMNS = ["kind", "dt", "user_id", "amount", "read_count"]


def _null_unless(ok: Column, value: Column) -> Column:
    return F.when(ok, value)


def parse_behavior_csv(df: DataFrame, value_col: str = "value") -> DataFrame:
    """``user_id,item_id,category_id,behavior,epoch_seconds`` to typed columns.

    At least five comma-separated fields; further fields are ignored.  The
    numeric fields are an optional '-' and ASCII digits that fit their
    type, and the time has at most 10 digits (seconds, not milliseconds).
    Behaviour text is kept as it is, possibly empty.
    """
    f = F.split(F.col(value_col), ",", -1)
    uid, iid, cid, beh, secs = (F.get(f, i) for i in range(5))
    checks = (
        (F.size(f) >= 5, "fewer than 5 fields"),
        (is_digits(uid, signed=True) & try_cast(uid, "long").isNotNull(), "user id is not a long"),
        (is_digits(iid, signed=True) & try_cast(iid, "long").isNotNull(), "item id is not a long"),
        (is_digits(cid, signed=True) & try_cast(cid, "int").isNotNull(), "category id is not an int"),
        (is_digits(secs, max_len=10, signed=True), "time is not epoch seconds"),
    )
    err = first_error(*checks)
    ok = err.isNull()
    return df.select(
        "*",
        _null_unless(ok, try_cast(uid, "long")).alias("user_id"),
        _null_unless(ok, try_cast(iid, "long")).alias("item_id"),
        _null_unless(ok, try_cast(cid, "int")).alias("category_id"),
        _null_unless(ok, beh).alias("behavior"),
        _null_unless(ok, F.timestamp_seconds(try_cast(secs, "long"))).alias("ts"),
        err.alias("error"),
    )


def parse_traffic_log(df: DataFrame, value_col: str = "value") -> DataFrame:
    """``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url``, single spaces.

    Tokens 2 and 4 and anything after the URL are ignored; the offset is
    not applied, so the time is UTC wall clock.  A doubled space shifts
    the time token and the line is rejected.
    """
    t = split_fields(F.col(value_col), " ")
    ts = parse_traffic_time(F.get(t, 3))
    err = first_error((F.size(t) >= 7, "fewer than 7 tokens"), (ts.isNotNull(), "bad time"))
    ok = err.isNull()
    return df.select(
        "*",
        _null_unless(ok, F.get(t, 0)).alias("ip"),
        _null_unless(ok, F.get(t, 1)).alias("user_id"),
        _null_unless(ok, ts).alias("ts"),
        _null_unless(ok, F.get(t, 5)).alias("method"),
        _null_unless(ok, F.get(t, 6)).alias("url"),
        err.alias("error"),
    )


# First '[', the first ']' after it, then the first two double quotes after that.
_ACCESS_LAYOUT = r'^[^\[]*\[([^\]]*)\][^"]*"([^"]*)"'
# The bracketed time: the time itself and an optional offset that is not applied.
_ACCESS_BRACKET = r"^(\S+)( [+-][0-9]{4})?\z"


def parse_access_log(df: DataFrame, value_col: str = "value", clock: int = 24) -> DataFrame:
    """Common Log Format to client, compact time, request line, status, size, ts.

    ``url`` is the whole quoted request line; status and size are the last
    two space-separated tokens.  ``clock=12`` writes the compact time on a
    12-hour clock for compatibility with older reports; ``ts`` is always
    the 24-hour wall-clock time in UTC.
    """
    v = F.col(value_col)
    has_layout = v.rlike(_ACCESS_LAYOUT)
    bracket = F.regexp_extract(v, _ACCESS_LAYOUT, 1)
    request = F.regexp_extract(v, _ACCESS_LAYOUT, 2)
    time_text = F.regexp_extract(bracket, _ACCESS_BRACKET, 1)
    ts = F.when(has_layout & bracket.rlike(_ACCESS_BRACKET), parse_access_time(time_text))
    tokens = split_fields(v, " ")
    err = first_error((has_layout, "no bracketed time or quoted request"), (ts.isNotNull(), "bad time"))
    ok = err.isNull()
    return df.select(
        "*",
        _null_unless(ok, F.substring_index(v, " ", 1)).alias("ip"),
        _null_unless(ok, compact_time(ts, clock)).alias("time"),
        _null_unless(ok, request).alias("url"),
        _null_unless(ok, F.try_element_at(tokens, F.lit(-2))).alias("status"),
        _null_unless(ok, F.try_element_at(tokens, F.lit(-1))).alias("size"),
        _null_unless(ok, ts).alias("ts"),
        err.alias("error"),
    )


def parse_order_log(df: DataFrame, value_col: str = "value") -> DataFrame:
    """``user ip category:product:price`` with single spaces; price has 0-2 decimals."""
    t = split_fields(F.col(value_col), " ")
    item = F.split(F.get(t, 2), ":", -1)
    price = F.get(item, 2)
    err = first_error(
        (F.size(t) == 3, "not 3 tokens"),
        (F.size(item) == 3, "item is not category:product:price"),
        (is_decimal_text(price), "price is not a decimal"),
        (try_cast(price, "decimal(18,2)").isNotNull(), "price is too large"),
    )
    ok = err.isNull()
    return df.select(
        "*",
        _null_unless(ok, F.get(t, 0)).alias("user_id"),
        _null_unless(ok, F.get(t, 1)).alias("ip"),
        _null_unless(ok, F.get(item, 0)).alias("category"),
        _null_unless(ok, F.get(item, 1)).alias("product"),
        _null_unless(ok, try_cast(price, "decimal(18,2)")).alias("price"),
        err.alias("error"),
    )


def parse_activity(df: DataFrame, kind_col: str = "kind", value_col: str = "value") -> DataFrame:
    """Login, payment and reading lines into one typed activity table.

    ``yyyy-MM-dd user_id`` for logins, plus an amount with up to two
    decimals for payments or a read count for reading.
    """
    kind = F.col(kind_col)
    t = F.split(F.col(value_col), " ", -1)
    n = F.size(t)
    dt = F.when(F.get(t, 0).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                F.try_to_date(F.get(t, 0), "yyyy-MM-dd"))
    uid = F.get(t, 1)
    third = F.get(t, 2)
    shape_ok = (((kind == "login") & (n == 2))
                | (((kind == "payment") | (kind == "reading")) & (n == 3)))
    third_ok = (F.when(kind == "payment", is_decimal_text(third))
                .when(kind == "reading", is_digits(third) & try_cast(third, "int").isNotNull())
                .otherwise(F.lit(True)))
    err = first_error(
        (shape_ok, "unknown kind or wrong token count"),
        (dt.isNotNull(), "bad date"),
        (is_digits(uid) & try_cast(uid, "long").isNotNull(), "user id is not a long"),
        (third_ok, "bad amount or read count"),
    )
    ok = err.isNull()
    return df.select(
        "*",
        _null_unless(ok, dt).alias("dt"),
        _null_unless(ok, try_cast(uid, "long")).alias("user_id"),
        _null_unless(ok & (kind == "payment"), try_cast(third, "decimal(18,2)")).alias("amount"),
        _null_unless(ok & (kind == "reading"), try_cast(third, "int")).alias("read_count"),
        err.alias("error"),
    )
