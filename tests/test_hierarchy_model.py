"""Department jobs against a direct Python model of the same rules, on the data folders."""

import random

import pyarrow.parquet as pq
import pytest

from logweave.operators import hierarchy
from logweave.plans import departments


def _current(data_dir):
    cells = pq.read_table(f"{data_dir}/dept_cells.parquet").to_pylist()
    best = {}
    for c in cells:
        k = (c["row_key"], c["family"], c["qualifier"])
        if k not in best or c["version"] > best[k]["version"]:
            best[k] = c
    rows = {}
    for (rk, fam, q), c in best.items():
        r = rows.setdefault(rk, {"dname": None, "super": None})
        if fam == "deptinfo" and q in ("dname", "super"):
            r[q] = c["value"]
    return rows


def _model_moves(rows, moves):
    node_key = {k: k for k in rows}  # node identity -> current key
    parent = {k: (r["super"] if r["super"] in rows else None) for k, r in rows.items()}
    name = {k: r["dname"] for k, r in rows.items()}

    def by_key(key):
        return next((n for n, k in node_key.items() if k == key), None)

    def ancestors(n):
        seen, out = set(), []
        while parent[n] is not None and parent[n] not in seen:
            seen.add(parent[n])
            out.append(parent[n])
            n = parent[n]
        return out

    def steps_up(n, x):
        count = 0
        while n != x:
            n, count = parent[n], count + 1
        return count

    for m in sorted(moves, key=lambda m: m["move_id"]):
        x, p = by_key(m["row_key"]), by_key(m["new_parent_key"])
        if x is None or p is None or p == x or x in ancestors(p):
            continue
        sub = [n for n in node_key if n == x or x in ancestors(n)]
        level_p = int(node_key[p].split("_", 1)[0])
        new = {n: f"{level_p + 1 + steps_up(n, x)}_{node_key[n].split('_', 1)[1]}" for n in sub}
        others = {node_key[n] for n in node_key if n not in new}
        if set(new.values()) & others:
            continue
        node_key.update(new)
        parent[x] = p
    return {(node_key[n], name[n], node_key[parent[n]] if parent[n] else None) for n in node_key}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moves_match_model(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {tuple(r) for r in departments.dept_move_subtree(spark, data_dir).collect()}
    assert got == _model_moves(_current(data_dir), pq.read_table(f"{data_dir}/dept_moves.parquet").to_pylist())


def test_a_lasting_log_keeps_every_change(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    rows = _current(data_dir)
    (new, name), (a, b) = departments.NEW_NODE, departments.NEW_CHILDREN
    first = min(k for k in rows if k.startswith("1_"))
    rows |= {new: {"dname": name, "super": first}, a[0]: {"dname": a[1], "super": new}, b[0]: {"dname": b[1], "super": new}}
    target = min((k for k, r in rows.items() if r["dname"] == "develop"), default=None)
    moves = pq.read_table(f"{data_dir}/dept_moves.parquet").to_pylist()
    first_move = [{"move_id": -1, "row_key": new, "new_parent_key": target}] if target else []
    got = [tuple(r) for r in departments.dept_reorganise(spark, data_dir, str(tmp_path)).collect()]
    assert len(got) == len(rows) and set(got) == _model_moves(rows, first_move + moves)
    assert spark.read.parquet(f"{tmp_path}/moves").count() == len(first_move + moves)


@pytest.mark.parametrize("repeated_ids", [False, True])
def test_random_moves_match_model_with_cycles(spark, repeated_ids):
    rng = random.Random(12)
    keys = [f"{rng.randint(1, 4)}_{i % 30 if repeated_ids else i:03d}" for i in range(50)]
    keys = sorted(set(keys))
    rows = {k: {"dname": f"name {k}", "super": rng.choice(keys) if rng.random() < 0.6 else rng.choice([None, "ghost"])} for k in keys}
    moves = [{"move_id": i, "row_key": rng.choice(keys), "new_parent_key": rng.choice(keys)} for i in range(5 if repeated_ids else 12)]
    table = spark.createDataFrame([(k, r["dname"], r["super"], {}) for k, r in rows.items()],
                                  "row_key string, dname string, super_key string, children map<string,string>")
    requests = spark.createDataFrame([tuple(m.values()) for m in moves], "move_id long, row_key string, new_parent_key string")
    _, final, log = hierarchy.move_subtrees(table, requests)
    assert {tuple(r) for r in final.select("row_key", "name", "parent_key").collect()} == _model_moves(rows, moves)
    assert sorted(r.move_id for r in log.collect()) == [m["move_id"] for m in moves]


def test_a_long_chain_takes_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(hierarchy, "cut_lineage", lambda df: steps.append(1) or df.checkpoint())
    chain = spark.range(1000).selectExpr("concat('1_', id) row_key", "'n' dname", "if(id = 0, null, concat('1_', id - 1)) parent_key")
    walk = hierarchy.tree_walk(chain)
    assert walk.agg({"depth": "max"}).first()[0] == 1000 and len(steps) <= 12


def test_moves_within_a_tree_share_rounds_and_skip_the_driver(spark, monkeypatch):
    rounds, judge = [], hierarchy._judge_moves
    monkeypatch.setattr(hierarchy, "_judge_moves", lambda *args: rounds.append(judge(*args)) or rounds[-1])
    rows = {"1_root": {"dname": "root", "super": None}} | {f"2_{i}": {"dname": f"n{i}", "super": "1_root"} for i in range(20)}
    table = spark.createDataFrame([(k, r["dname"], r["super"], {}) for k, r in rows.items()],
                                  "row_key string, dname string, super_key string, children map<string,string>")
    # Nine moves that do not affect each other, then one of a department that has moved by then.
    moves = [{"move_id": i, "row_key": f"2_{i}", "new_parent_key": f"2_{i + 10}"} for i in range(9)]
    moves.append({"move_id": 9, "row_key": "3_0", "new_parent_key": "3_1"})
    requests = spark.createDataFrame([tuple(m.values()) for m in moves], "move_id long, row_key string, new_parent_key string")
    _, final, _ = hierarchy.move_subtrees(table, requests)
    assert {tuple(r) for r in final.select("row_key", "name", "parent_key").collect()} == _model_moves(rows, moves)
    assert len(rounds) == 2
    assert not any("Broadcast" in df._jdf.queryExecution().toString() for df in [*rounds, final])


def test_cell_changes_do_not_pass_through_the_driver(spark):
    cells = spark.createDataFrame([("1_1", "deptinfo", "dname", "a", 1), ("1_2", "deptinfo", "dname", "b", 1)], hierarchy.CELL_COLUMNS)
    wanted = spark.createDataFrame([("1_1", "deptinfo", "dname", "c", 1)], hierarchy.CELL_COLUMNS)
    puts = hierarchy.cell_changes(cells, wanted)
    assert {(r.row_key, r.value, r.version) for r in puts.collect()} == {("1_1", "c", 2), ("1_2", None, 2)}
    assert "Broadcast" not in puts._jdf.queryExecution().toString()
