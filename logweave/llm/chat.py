"""Format conversations with any chat template and find the text that training should score.

The template is a black box that turns a list of turns into text.  It is
rendered for one turn, two turns and so on; what each rendering adds to the
one before is that turn's span.  If a later rendering does not begin with
the earlier one, the template rewrites history and no span can be trusted.
A rendering with a single mark in place of the turn's text shows where in
its span the text lies.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

MARK = "\x00"
FORMATTED = ("conv_id long, formatted string, rewrites_history boolean, "
             "spans array<struct<role:string,start:long,end:long>>, loss array<struct<start:long,end:long>>")

#: Control strings of the template below, with any number of backslashes after the first character.
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|</?SYS>>|<TEXT>>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|</?SYS>>|<TEXT>>)")
TURN = re.compile(r"\[INST\](?P<user>.*?)\[/INST\]|<<SYS>>(?P<role>.*?)<<TEXT>>(?P<other>.*?)<</SYS>>"
                  r"|<s>(?P<assistant>.*?)</s>", re.DOTALL)


@lru_cache(maxsize=4096)
def escape(text: str) -> str:
    """Break control strings in a text with a backslash; ``unescape`` takes it away again."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def instruction_template(turns: Turns) -> str:
    """User turns in [INST] marks, assistant turns between <s> and </s>, all others with their role named."""
    forms = {"user": "[INST]{1}[/INST]", "assistant": "<s>{1}</s>"}
    return "".join(forms.get(role, "<<SYS>>{0}<<TEXT>>{1}<</SYS>>").format(escape(role), escape(text))
                   for role, text in turns)


def read_turns(formatted: str) -> Turns:
    """The turns of a text made by ``instruction_template``."""
    found = []
    for turn in TURN.finditer(formatted):
        if turn["role"] is not None:
            found.append((unescape(turn["role"]), unescape(turn["other"])))
        else:
            found.append(("user", unescape(turn["user"])) if turn["user"] is not None
                         else ("assistant", unescape(turn["assistant"])))
    return found


class Rendered(NamedTuple):
    text: str
    rewrites: bool
    spans: list[dict]
    loss: list[dict]


def render_conversation(turns: Turns, template: Template, scored: str = "assistant") -> Rendered:
    """The whole conversation, each turn's span, and where the texts of the scored role lie."""
    before, spans, loss = "", [], []
    for n, (role, _) in enumerate(turns, 1):
        now = template(turns[:n])
        if not now.startswith(before):
            return Rendered(template(turns), True, [], [])
        spans.append({"role": role, "start": len(before), "end": len(now)})
        if role == scored:
            probe = template([*turns[:n - 1], (role, MARK)])
            at = probe.find(MARK, len(before))
            if at < 0 or probe[:at] != now[:at]:
                return Rendered(template(turns), True, [], [])
            loss.append({"start": at, "end": len(now) - (len(probe) - at - 1)})
        before = now
    return Rendered(before, False, spans, loss)


def format_conversations(turns: DataFrame, template: Template) -> DataFrame:
    """One row per conversation: its formatted text, turn spans and loss spans in code points.

    Turns are put in order of ``turn``, then role and text; null roles and texts are empty, and
    repeated rows stay.  Where the template rewrites history, both span lists are empty.  A conversation
    becomes one text, so one task holds it whole.  A null ``conv_id`` is a conversation of its own.
    """
    empty = F.lit("")
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [render_conversation([(t["role"], t["text"]) for t in turns], template)
                    for turns in batch.column(1).to_pylist()]
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            named = pa.struct([("role", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([d.text for d in done], pa.string()),
                pa.array([d.rewrites for d in done], pa.bool_()), pa.array([d.spans for d in done], pa.list_(named)),
                pa.array([d.loss for d in done], pa.list_(span))],
                ["conv_id", "formatted", "rewrites_history", "spans", "loss"])

    return grouped.select(F.col("conv_id").cast("long"), "turns").mapInArrow(run, FORMATTED)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the scored text, both read back from the formatted conversations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                found = read_turns(formatted)
                scored = "".join(unescape(formatted[s["start"]:s["end"]]) for s in loss)
                whole = "".join(f"{role}\n{text}\n" for role, text in found)
                rows.append((len(found), hashlib.sha256(whole.encode()).hexdigest(), len(scored),
                             hashlib.sha256(scored.encode()).hexdigest(), len(formatted)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *(
                pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string()) * 2 + (pa.int64(),), strict=True))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = format_conversations(turns, instruction_template)
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
