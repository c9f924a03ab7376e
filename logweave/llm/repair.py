"""Find faults in the structure of conversations and repair them with the cheapest edits.

Turns are sorted over the cluster and cut into runs of bounded length, so one conversation may hold most
of the rows.  Each run is summed up by a few costs; the sums of a conversation's runs decide in which
state the best repair enters and leaves every run, and the runs are then edited apart from each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm import edits
from logweave.llm.tables import group_name, stored

#: Turns per run: 2 ** RUN_BITS at most.
RUN_BITS = 8

SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
PROPER_PAIRS = {"su", "ua", "au"}

COUNTS = ("blank", "duplicate", "truncated", "illegal")
SUMMED = ("name string, run long, cost array<array<long>>, place array<array<long>>, blank long, duplicate long, "
          "truncated long, illegal long, first_role string, last_role string, first_turn long, last_turn long, turns long")
DECIDED = ("name string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "ways array<struct<run:long,start:long,end:long,last:boolean>>")
REPAIRED = "name string, run long, audit string, turns array<struct<role:string,text:string>>"
DIGESTS = "name string, audit string, repaired_sha256 string"


def map_rows(df: DataFrame, make: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Apply a function over the rows of each partition, in order, a batch in memory at a time."""
    names = [field.split()[0] for field in schema.split(", ")]
    types = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds, held = to_arrow_schema(types), []
        for row in make(row for batch in batches for row in batch.to_pylist()):
            held.append(row)
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held, kinds)
                held = []
        yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in held], kinds)

    return df.mapInArrow(run, schema)


def cut_runs(turns: DataFrame) -> DataFrame:
    """Every conversation's turns in order, in runs: ``name, run, rows, firsts``.

    ``firsts`` are the places of the rows whose role and text no earlier row of the conversation has.
    """
    clean = turns.select(group_name("conv_id").alias("name"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    spread = clean.repartitionByRange("name", "turn", "role", F.substring("text", 1, 64))
    rows = stored(spread.sortWithinPartitions("name", "turn", "role", "text")
                  .withColumn("place", F.monotonically_increasing_id()))
    run = F.shiftright("place", RUN_BITS).alias("run")
    firsts = rows.groupBy("name", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    firsts = firsts.groupBy("name", run).agg(F.collect_list("place").alias("firsts"))
    runs = rows.groupBy("name", run).agg(F.sort_array(F.collect_list(F.struct("place", "turn", "role", "text"))).alias("rows"))
    return stored(runs.join(firsts, ["name", "run"], "left"))


def faults(run: dict) -> list[str | None]:
    """The first fault of every row of a run."""
    firsts, found = set(run["firsts"] or ()), []
    for row in run["rows"]:
        text = row["text"].rstrip(SPACES)
        found.append("blank" if not text else "duplicate" if row["place"] not in firsts
                     else "truncated" if text[-1] not in SENTENCE_ENDS else None)
    return found


def turn_numbers(run: dict, found: list[str | None]) -> bytes:
    """A run's turns as the numbers that edits work on."""
    extra = {"blank": edits.FAULTY, "duplicate": edits.FAULTY, "truncated": edits.TRUNCATED, None: 0}
    return bytes((edits.ROLES.find(row["role"][:1] or "?") & 3) + extra[fault]
                 for row, fault in zip(run["rows"], found, strict=True))


def sum_up(runs: Iterator[dict]) -> Iterator[dict]:
    for run in runs:
        found, rows = faults(run), run["rows"]
        roles = [row["role"][:1] for row in rows]
        turns = [row["turn"] for row in rows if row["turn"] is not None]
        yield {"name": run["name"], "run": run["run"], **edits.run_costs(turn_numbers(run, found))._asdict(),
               **{fault: found.count(fault) for fault in COUNTS[:3]},
               "illegal": sum(a + b not in PROPER_PAIRS for a, b in zip(roles, roles[1:], strict=False)),
               "first_role": roles[0], "last_role": roles[-1], "first_turn": turns[0] if turns else None,
               "last_turn": turns[-1] if turns else None, "turns": len(set(turns))}


def decide(conversations: Iterator[dict]) -> Iterator[dict]:
    """Choose the state between each two runs, and join the runs' counts."""
    for conversation in conversations:
        runs = conversation["runs"]
        items = [edits.Costs(r["cost"], r["place"]) for r in runs] + [edits.TURNS[edits.END]]
        states = [edits.NOTHING, *edits.crossings(items, edits.NOTHING, edits.ASSISTANT), edits.ASSISTANT]
        pairs = list(zip(runs, runs[1:], strict=False))
        numbered = [r for r in runs if r["turns"]]
        distinct = sum(r["turns"] for r in runs) - sum(
            a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:], strict=False))
        counts = {fault: sum(r[fault] for r in runs) for fault in COUNTS}
        counts["illegal"] += sum(a["last_role"] + b["first_role"] not in PROPER_PAIRS for a, b in pairs)
        yield {"name": conversation["name"], **counts,
               "gaps": numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - distinct if numbered else 0,
               "cost": sum(item.cost[a][b] for item, a, b in zip(items, states, states[1:], strict=False)),
               "ways": [{"run": r["run"], "start": a, "end": b, "last": r is runs[-1]}
                        for r, a, b in zip(runs, states, states[1:], strict=False)]}


def edit(runs: Iterator[dict]) -> Iterator[dict]:
    for run in runs:
        steps = edits.run_edits(turn_numbers(run, faults(run)), run["start"], run["end"])
        turns = [turn for (state, letters), row in zip(steps, run["rows"], strict=True)
                 for turn in edits.apply(state, letters, row["role"], row["text"])]
        audit = "".join(letters for _, letters in steps)
        if run["last"]:
            added = edits.BEST[edits.END][run["end"]][edits.ASSISTANT][1]
            audit, turns = audit + added, turns + edits.apply(run["end"], added, "", "")
        yield {"name": run["name"], "run": run["run"], "audit": audit, "turns": [{"role": r, "text": t} for r, t in turns]}


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and repaired turns of every conversation that has rows.

    The first table has ``name, gaps, blank, duplicate, truncated, illegal, cost``: missing turn numbers,
    rows by their first fault, neighbours whose roles may not follow each other, and the cost of the repair.
    The second has the repaired turns and the letters of the edits, run by run: ``name, run, audit, turns``.
    ``name`` is ``group_name`` of the conversation's id.

    Rows are taken by turn, nulls first, then role and text.  Null roles and texts are empty; a null
    ``conv_id`` is a conversation of its own.  Repeated rows are duplicates.  Other columns are ignored.
    """
    runs = cut_runs(turns)
    sums = map_rows(runs, sum_up, SUMMED)
    parts = F.struct("run", *(c for c in sums.columns if c not in ("name", "run")))
    joined = sums.groupBy("name").agg(F.sort_array(F.collect_list(parts)).alias("runs"))
    decided = stored(map_rows(joined, decide, DECIDED))
    ways = decided.select("name", F.inline("ways"))
    return decided.drop("ways"), map_rows(runs.join(ways, ["name", "run"]), edit, REPAIRED)


def digest(runs: Iterator[dict]) -> Iterator[dict]:
    """One row per conversation from its runs in order; no text is held longer than its batch."""
    name = None
    for run in runs:
        if run["name"] != name:
            if name is not None:
                yield {"name": name, "audit": "".join(audit), "repaired_sha256": whole.hexdigest()}
            name, audit, whole, started = run["name"], [], hashlib.sha256(), False
        audit.append(run["audit"])
        for turn in run["turns"]:
            whole.update(f"{chr(10) * started}{turn['role']}:{turn['text']}".encode())
            started = True
    if name is not None:
        yield {"name": name, "audit": "".join(audit), "repaired_sha256": whole.hexdigest()}


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for every ``conv_id`` of ``conversations``.

    Conversations without any turn have zeros, no edits and the digest of an empty text.
    """
    counts, repaired = repair(turns)
    digests = map_rows(repaired.repartition("name").sortWithinPartitions("name", "run"), digest, DIGESTS)
    ids = conversations.select("conv_id").distinct().withColumn("name", group_name("conv_id"))
    found = ids.join(counts, "name", "left").join(digests, "name", "left")
    numbers = (F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", *COUNTS, "cost"))
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
