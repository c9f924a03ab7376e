"""Mobile app logs: validate, tag, flatten, expand events, type payloads, re-pack.

A raw line is ``<13-digit server time in ms>|<JSON envelope>``.  The
envelope holds ``ap`` (the app), ``cm`` (17 common device and user fields)
and ``et`` (an array of events ``{ett, en, kv}``).

JSON is parsed once per line into Spark's VARIANT type.  Field access on
a variant is a binary lookup, and its type tags tell a JSON object from a
string that merely looks like one, which the event expansion relies on.
A variant holds numbers by value, so ``1.50`` would come back as ``1.5``.
Numbers are therefore parsed as marked strings and unmarked on the way out.
Everything runs in one stage with no shuffle; only ``pack_app_log``
groups, and then by line, so each group holds one line's events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import java_trim, split_fields, try_cast

# The 17 common fields of the ``cm`` object, in table column order.
COMMON_FIELDS = ["mid", "uid", "vc", "vn", "l", "sr", "os", "ar", "md", "ba", "sv", "g", "hw",
                 "t", "nw", "ln", "la"]
# The key list of the tab-separated text record, in record order.
TEXT_RECORD_KEYS = "mid,uid,vc,vn,l,sr,os,ar,md,ba,sv,g,hw,nw,ln,la,t"

# Payload fields per event name; "int" marks integer ids and counts, the rest are text.
EVENT_PAYLOADS = {
    "start": [("entry", "string"), ("open_ad_type", "string"), ("action", "string"),
              ("loading_time", "string"), ("detail", "string"), ("extend1", "string")],
    "display": [("action", "string"), ("newsid", "string"), ("place", "string"),
                ("extend1", "string"), ("category", "string")],
    "newsdetail": [("entry", "string"), ("action", "string"), ("newsid", "string"),
                   ("showtype", "string"), ("news_staytime", "string"), ("loading_time", "string"),
                   ("type1", "string"), ("category", "string")],
    "loading": [("action", "string"), ("loading_time", "string"), ("loading_way", "string"),
                ("extend1", "string"), ("extend2", "string"), ("type", "string"), ("type1", "string")],
    "ad": [("entry", "string"), ("action", "string"), ("content", "string"), ("detail", "string"),
           ("source", "string"), ("behavior", "string"), ("newstype", "string"), ("show_style", "string")],
    "notification": [("action", "string"), ("type", "string"), ("ap_time", "string"), ("content", "string")],
    "active_foreground": [("push_id", "string"), ("access", "string")],
    "active_background": [("active_source", "string")],
    "error": [("errorBrief", "string"), ("errorDetail", "string")],
    "comment": [("comment_id", "int"), ("userid", "int"), ("p_comment_id", "int"), ("content", "string"),
                ("addtime", "string"), ("other_id", "int"), ("praise_count", "int"), ("reply_count", "int")],
    "favorites": [("id", "int"), ("course_id", "int"), ("userid", "int"), ("add_time", "string")],
    "praise": [("id", "int"), ("userid", "int"), ("target_id", "int"), ("type", "int"), ("add_time", "string")],
}


#: Stands before a number that was parsed as a string.
MARK = "\x01"
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
#: What may stand before the next number: whole strings, and anything but quotes, digits and minus signs.
_UP_TO_NUMBER = r"""\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(""" + NUMBER + ")"


def parse_in_brackets(text: Column) -> Column:
    """JSON text as the elements of a variant array; numbers keep their spelling."""
    marked = F.regexp_replace(text, F.lit(f"(?s){_UP_TO_NUMBER}"), F.lit(f'$1"\\\\u0001$2"'))
    return F.try_parse_json(F.concat(F.lit("["), marked, F.lit("]")))


def has_one_element(held: Column) -> Column:
    """Within brackets, a second JSON value after the first is an error or a second element."""
    return F.try_variant_get(held, "$[1]", "variant").isNull()


def parse_exact(text: Column) -> Column:
    """JSON text as a variant whose numbers keep their spelling; null unless it is one JSON value.

    Of a repeated key the last value counts.
    """
    held = parse_in_brackets(text)
    return F.when(has_one_element(held), F.try_variant_get(held, "$[0]", "variant"))


def _unmarked(json_text: Column) -> Column:
    """JSON text with its marked numbers as numbers again."""
    return F.regexp_replace(json_text, F.lit(rf'"\\u0001({NUMBER})"'), F.lit("$1"))


#: 13 digits, then a part that is braced once control characters and spaces around it are left out.
STRICT_LINE = r"^[0-9]{13}\|[\x00-\x20]*+\{[^|]*\}[\x00-\x20]*+(?:\||\z)"
#: Two parts and no more, the second opening with a brace.
TWO_PARTS = r"^[^|]*+\|[\x00-\x20]*+\{[^|]*+\|*+\z"


def _parts(value: Column) -> Column:
    return split_fields(value, r"\|")


def strict_valid(value: Column) -> Column:
    """At least two parts, part 0 exactly 13 ASCII digits, trimmed part 1 braced.

    The JSON itself is not parsed here.
    """
    return F.coalesce(value.rlike(STRICT_LINE), F.lit(False))


def lenient_valid(value: Column) -> Column:
    """Only checks that there are at least two parts."""
    return F.coalesce(F.size(_parts(value)) >= 2, F.lit(False))


def validity(lines: DataFrame) -> DataFrame:
    return lines.select("value", strict_valid(F.col("value")).alias("strict_valid"),
                        lenient_valid(F.col("value")).alias("lenient_valid"))


def server_time(value: Column) -> Column:
    return try_cast(F.get(_parts(value), 0), "long")


def tag_by_substring(value: Column) -> Column:
    """'start' when the line contains 'start' anywhere, else 'event'."""
    return F.when(value.contains("start"), F.lit("start")).otherwise(F.lit("event"))


def ingest(lines: DataFrame) -> DataFrame:
    """Valid lines with their log type, server time and UTC server day."""
    v = F.col("value")
    st = server_time(v)
    return (lines.where(strict_valid(v))
            .select("value", tag_by_substring(v).alias("log_type"), st.alias("server_time"),
                    F.to_date(F.timestamp_millis(st)).alias("dt")))


def rejection_reason(value: Column) -> Column:
    """Why a line fails the strict validator, or null when it passes."""
    p = _parts(value)
    body = java_trim(F.get(p, 1))
    return (F.when(F.size(p) < 2, F.lit("fewer than 2 parts"))
            .when(~F.coalesce(F.get(p, 0).rlike(r"^[0-9]{13}\z"), F.lit(False)), F.lit("server time is not 13 digits"))
            .when(~(body.startswith("{") & body.endswith("}")), F.lit("body is not a braced object")))


def ingest_health(lines: DataFrame) -> DataFrame:
    """Kept and rejected lines per UTC server day and rejection reason.

    The day comes from a 13-digit time prefix when there is one; other
    rejected lines have a null day.  Kept lines have a null reason.
    """
    v = F.col("value")
    prefix = F.get(_parts(v), 0)
    st = F.when(prefix.rlike(r"^[0-9]{13}\z"), try_cast(prefix, "long"))
    return (lines.select(F.to_date(F.timestamp_millis(st)).alias("dt"), rejection_reason(v).alias("reason"))
            .groupBy("dt", F.when(F.col("reason").isNull(), "kept").otherwise("rejected").alias("status"), "reason")
            .agg(F.count(F.lit(1)).alias("lines")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~strict_valid(F.col("value"))).select("value")


def _body(value: Column) -> Column:
    """The part of a line that holds its JSON envelope."""
    return java_trim(F.get(F.split(value, r"\|", 3), 1))


def tag_by_event(lines: DataFrame) -> DataFrame:
    """'start' when ``et`` holds an object whose ``en`` is exactly 'start'."""
    v = F.col("value")
    env = parse_exact(_body(v))
    names = F.try_variant_get(env, "$.et", "array<variant>")
    has_start = F.exists(names, lambda e: F.try_variant_get(e, "$.en", "string") == "start")
    is_start = F.coalesce(has_start, F.lit(False))
    return (lines.where(strict_valid(v))
            .select("value", F.when(is_start, F.lit("start")).otherwise(F.lit("event")).alias("log_type")))


def _variant_text(v: Column, path: str) -> Column:
    """A JSON value as text: strings as they are, other values as JSON text.

    One pattern unmarks both a lone number and the numbers within JSON text.
    """
    marked = rf'^{MARK}({NUMBER})\z|"\\u0001({NUMBER})"'
    return F.regexp_replace(F.try_variant_get(v, path, "string"), F.lit(marked), F.lit("$1$2"))


def envelopes(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse usable lines once: exactly two parts, a JSON object with a ``cm`` object.

    Adds ``_env`` (a variant array whose first element is the envelope),
    ``_server_time_text`` (part 0) and ``_usable``.  Fields are read by their
    whole path, since taking the envelope out would copy it.  ``explode``
    gives one row for each line here; it keeps filters on the fields from
    being moved before the parse, where each would parse the line again.
    """
    v = F.col("value")
    parsed = lines.select("*", F.explode(F.array(parse_in_brackets(_body(v)))).alias("_env"))
    env = F.col("_env")
    cm_is_object = F.try_variant_get(env, "$[0].cm", "struct<mid:string>").isNotNull()
    usable = F.coalesce(v.rlike(TWO_PARTS) & cm_is_object & has_one_element(env), F.lit(False))
    cols = keep if keep is not None else ["value"]
    return parsed.select(*cols, "_env", F.substring_index(v, "|", 1).alias("_server_time_text"), usable.alias("_usable"))


def _et_json(env: Column) -> Column:
    et = F.variant_get(env, "$[0].et", "variant")
    return F.when(et.isNotNull() & ~F.is_variant_null(et), _unmarked(F.to_json(et)))


BASE_FIELD_COLUMNS = COMMON_FIELDS + ["et", "server_time"]


def base_fields_flagged(lines: DataFrame) -> DataFrame:
    """Valid lines with their flattened fields and a ``usable`` flag.

    Unusable lines (not exactly two parts, no JSON object, no ``cm``
    object) keep their ``value`` for quarantine; their fields are
    meaningless.  One parse serves both the result and the quarantine.
    """
    e = envelopes(lines.where(strict_valid(F.col("value"))))
    fields = [F.coalesce(_variant_text(F.col("_env"), f"$[0].cm.{k}"), F.lit("")).alias(k) for k in COMMON_FIELDS]
    return e.select("value", F.col("_usable").alias("usable"), *fields, _et_json(F.col("_env")).alias("et"),
                    F.col("_server_time_text").alias("server_time"))


def base_fields(lines: DataFrame) -> DataFrame:
    """Valid, usable lines flattened to the 17 common fields, ``et`` and the server time."""
    return base_fields_flagged(lines).where("usable").select(*BASE_FIELD_COLUMNS)


def base_fields_text(lines: DataFrame, keys: str = TEXT_RECORD_KEYS) -> DataFrame:
    """Each line and its tab-terminated text record; '' for unusable lines.

    The record is each key's ``cm`` value ('' when absent) and a tab, then
    ``et`` and a tab when ``et`` is present, then the server time and a tab.
    """
    e = envelopes(lines)
    env = F.col("_env")
    key_list = [k.strip() for k in keys.split(",")]
    cm_part = F.concat(*[F.concat(F.coalesce(_variant_text(env, f"$[0].cm.{k}"), F.lit("")), F.lit("\t"))
                         for k in key_list])
    et = _et_json(env)
    tail = F.when(et.isNotNull(), F.concat(et, F.lit("\t"), F.col("_server_time_text"), F.lit("\t")))
    record = F.concat(cm_part, F.coalesce(tail, F.lit("")))
    return e.select("value", F.when(F.col("_usable"), record).otherwise(F.lit("")).alias("fields"))


def events(lines: DataFrame, keep_envelope: bool = False) -> DataFrame:
    """One row per event object with an ``en`` key, in array order.

    Elements that are not objects, or have no ``en``, are skipped; the
    other events of the line survive.  ``keep_envelope`` also returns the
    line's ``ap`` and ``cm`` variants and the element position, which
    ``pack_app_log`` needs.
    """
    keep = ["value", "_line_id"] if keep_envelope else ["value"]
    e = envelopes(lines.where(strict_valid(F.col("value"))), keep).where("_usable")
    env = F.col("_env")
    arr = F.try_variant_get(env, "$[0].et", "array<variant>")
    cols = [F.coalesce(_variant_text(env, "$[0].cm.mid"), F.lit("")).alias("mid"),
            F.coalesce(_variant_text(env, "$[0].cm.uid"), F.lit("")).alias("uid"),
            try_cast(F.col("_server_time_text"), "long").alias("server_time"),
            F.col("_server_time_text")]
    if keep_envelope:
        cols += ["_line_id", F.variant_get(env, "$[0].ap", "variant").alias("_ap"),
                 F.variant_get(env, "$[0].cm", "variant").alias("_cm")]
    exploded = e.select(*cols, F.posexplode(arr).alias("_pos", "_e"))
    name = _variant_text(F.col("_e"), "$.en")
    out = exploded.where(name.isNotNull()).withColumn("event_name", name)
    base = ["mid", "uid", "server_time", "event_name", _unmarked(F.to_json(F.col("_e"))).alias("event_json")]
    if keep_envelope:
        base += ["_server_time_text", "_line_id", "_pos", "_ap", "_cm", "_e"]
    return out.select(*base)


def _int_text(text: Column) -> Column:
    """A JSON integer, or a string of an optional '-' and digits, that fits an int."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), try_cast(text, "int"))


def event_table(event_rows: DataFrame, name: str) -> DataFrame:
    """The typed table of one event kind: device, user, server time, ``ett``, payload fields."""
    if name not in EVENT_PAYLOADS:
        raise ValueError(f"unknown event name {name!r}")
    e = parse_exact(F.col("event_json"))
    cols = ["mid", "uid", "server_time", _variant_text(e, "$.ett").alias("ett")]
    for field, kind in EVENT_PAYLOADS[name]:
        text = _variant_text(e, f"$.kv.{field}")
        cols.append((_int_text(text) if kind == "int" else text).alias(field))
    return event_rows.where(F.col("event_name") == name).select(*cols)


def daily_event_counts(event_rows: DataFrame) -> DataFrame:
    """Events per UTC server day and event name."""
    return (event_rows.groupBy(F.to_date(F.timestamp_millis("server_time")).alias("dt"), "event_name")
            .agg(F.count(F.lit(1)).alias("cnt")))


def pack_app_log(event_rows: DataFrame) -> DataFrame:
    """Re-nest event rows into wire lines: ``<server time>|{"ap":..,"cm":..,"et":[..]}``.

    Input rows carry ``_line_id`` (one value per source line), ``_pos``
    (position in the source array), ``_server_time_text``, ``_ap``, ``_cm``
    and ``_e`` (the event as a variant).  Grouping is per line, so a group
    holds one line's events.
    """
    grouped = (event_rows.groupBy("_line_id")
               .agg(F.first("_server_time_text").alias("st"), F.first("_ap").alias("ap"),
                    F.first("_cm").alias("cm"),
                    F.array_sort(F.collect_list(F.struct("_pos", F.to_json("_e").alias("j")))).alias("evs")))
    null_json = F.parse_json(F.lit("null"))
    et = F.transform("evs", lambda x: F.parse_json(x["j"]))
    body = F.to_json(F.struct(F.coalesce("ap", null_json).alias("ap"), F.coalesce("cm", null_json).alias("cm"),
                              et.alias("et")))
    return grouped.select(F.concat(F.col("st"), F.lit("|"), _unmarked(body)).alias("value"))
