"""The tab-separated app-log record against a direct Python statement of the rule."""

import json

import pyarrow.parquet as pq
import pytest

from logweave.operators.applog import TEXT_RECORD_KEYS, base_fields, validity
from logweave.plans import applog


def _java_split(text, sep):
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _text(v):
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _record(line):
    parts = _java_split(line, "|")
    if len(parts) != 2:
        return ""
    body = parts[1].strip("".join(chr(c) for c in range(0x21)))
    try:
        obj = json.loads(body)
    except ValueError:
        return ""
    if not isinstance(obj, dict) or not isinstance(obj.get("cm"), dict):
        return ""
    cm = obj["cm"]
    out = [("" if cm.get(k) is None else _text(cm[k])) for k in TEXT_RECORD_KEYS.split(",")]
    if obj.get("et") is not None:
        out += [obj["et"], parts[0]]
    return out


def _comparable(record):
    """Split a record at its tabs and read the event segment as JSON."""
    if record == "":
        return ""
    if isinstance(record, list):
        return [json.dumps(x, sort_keys=True) if not isinstance(x, str) else x for x in record]
    pieces = record.split("\t")
    assert pieces[-1] == ""
    pieces = pieces[:-1]
    n = len(TEXT_RECORD_KEYS.split(","))
    if len(pieces) > n:
        pieces[n] = json.dumps(json.loads(pieces[n]), sort_keys=True)
    return pieces


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_records_match_model(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = sorted((r.value, json.dumps(_comparable(r.fields))) for r in applog.app_log_base_fields_text(spark, data_dir).collect())
    lines = pq.read_table(f"{data_dir}/app_log_lines.parquet").column("value").to_pylist()
    want = sorted((v, json.dumps(_comparable(_record(v)))) for v in lines)
    assert got == want


# Lines made up for the test: the text, whether it is valid, and the device if it can be flattened.
TIME = "1772409658369"
ODD_LINES = [
    (TIME + '|{"cm":{"mid":"a"}}', True, "a"),
    (TIME + '| \x01{"cm":{"mid":1.50}}\x00\n||', True, "1.50"),
    (TIME + '|{"cm":{"mid":["x",-2e3]}}', True, '["x",-2e3]'),
    (TIME + '|{"cm":{"mid":null}}', True, ""),
    (TIME + '|{"cm":{"mid":"a"}}|x', True, None),
    (TIME + '|{"cm":{"mid":"a"}},{"cm":{}}', True, None),
    (TIME + '|{"cm":[]}', True, None),
    (TIME + '|{"cm":{"mid":}}', True, None),
    (TIME + '|{} }', True, None),
    (TIME + '||{"cm":{"mid":"a"}}', False, None),
    (TIME + '|{"cm":{"mid":"a"}}x', False, None),
    (TIME + '|{', False, None),
    (TIME + "|", False, None),
    (TIME, False, None),
    ('1|{"cm":{"mid":"a"}}', False, None),
    ('\n' + TIME + '|{"cm":{"mid":"a"}}', False, None),
    ('|{"cm":{"mid":"a"}}', False, None),
    ("|||", False, None),
    ("", False, None),
    (None, False, None),
]


def test_odd_lines_are_judged_part_by_part(spark):
    lines = spark.createDataFrame([(v,) for v, _, _ in ODD_LINES], "value string")
    assert {r.value: r.strict_valid for r in validity(lines).collect()} == {v: ok for v, ok, _ in ODD_LINES}
    assert sorted(r.mid for r in base_fields(lines).collect()) == sorted(m for _, _, m in ODD_LINES if m is not None)
