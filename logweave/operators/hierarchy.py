"""Department hierarchy kept as a log of versioned cells.

A cell is ``(row_key, family, qualifier, value, version)``.  Row keys are
``<level>_<id>``.  Family ``deptinfo`` holds ``dname`` (the name) and
``super`` (the parent's row key); family ``childdeptinfo`` maps a child's
row key to the child's name as cached by the parent.

Writes append cells; reads resolve each cell to its highest version, so a
put to one cell never removes another cell of the row.  Reports and tree
walks are joins and aggregates over the resolved rows — no lookups per
row — and tree walks double their reach with every step over the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import try_cast
from logweave.session import cut_lineage, store

INFO = "deptinfo"
CHILDREN = "childdeptinfo"
NAME = "dname"
PARENT = "super"
# Placeholder for a missing parent or an empty child list ("none").
NONE_TEXT = "无"
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]


def _dealt(table: DataFrame) -> DataFrame:
    """A side of a join that grows with the tree: both sides are shuffled, and none passes through the driver to all tasks."""
    return table.hint("merge")


def merge_cells(cells: DataFrame) -> DataFrame:
    """Current cells: the highest version of each (row, family, qualifier) wins."""
    return (cells.groupBy("row_key", "family", "qualifier")
            .agg(F.max_by("value", "version").alias("value"), F.max("version").alias("version"))
            .select(*CELL_COLUMNS))


def rows(current: DataFrame) -> DataFrame:
    """Whole rows: name, parent key and the map of cached child names.

    A row exists if it has any cell; absent cells read as null and no
    child links as an empty map.
    """
    info = F.col("family") == INFO
    child = F.col("family") == CHILDREN
    return (current.groupBy("row_key").agg(
        F.max(F.when(info & (F.col("qualifier") == NAME), F.col("value"))).alias("dname"),
        F.max(F.when(info & (F.col("qualifier") == PARENT), F.col("value"))).alias("super_key"),
        F.map_from_entries(F.collect_list(F.when(child, F.struct("qualifier", "value")))).alias("children")))


def get_rows(row_table: DataFrame, keys: DataFrame, key_col: str = "row_key") -> DataFrame:
    """Rows whose key is in ``keys`` (a semi-join, so repeated keys give one row)."""
    return row_table.join(keys.select(F.col(key_col).alias("row_key")), "row_key", "left_semi")


def scan_prefix(row_table: DataFrame, prefix: str) -> DataFrame:
    return row_table.where(F.col("row_key").startswith(prefix))


def scan_value(row_table: DataFrame, value: str, column: str = "dname", keep_missing: bool = True) -> DataFrame:
    """Rows whose cell equals ``value``; rows lacking the cell pass when ``keep_missing``."""
    cond = F.col(column) == value
    if keep_missing:
        cond = cond | F.col(column).isNull()
    return row_table.where(cond)


def node_id(row_key: Column) -> Column:
    """The key after its first '_', leading zeros kept."""
    return F.regexp_extract(row_key, r"(?s)^[^_]*_(.*)\z", 1)


def _key_level(row_key: Column) -> Column:
    return try_cast(F.substring_index(row_key, "_", 1), "int")


def hierarchy_report(row_table: DataFrame, driving: DataFrame | None = None) -> DataFrame:
    """Per row: id, name, parent's name and comma-joined cached child names.

    ``driving`` selects which rows to report (default all); parents and
    children are always resolved against the whole ``row_table``.  A row
    without a parent cell gets '无'; a parent key naming no row gives null.
    Children are the cached names of links to existing rows, in key
    order; '无' when there are none.
    """
    drive = row_table if driving is None else driving
    keys = row_table.select("row_key")
    parents = row_table.select(F.col("row_key").alias("_pk"), F.col("dname").alias("_pname"))
    links = (drive.select("row_key", F.explode("children").alias("_ck", "_cname"))
             .join(keys.select(F.col("row_key").alias("_ck")), "_ck", "left_semi"))
    kids = (links.groupBy("row_key")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_ck", "_cname"))),
                                          lambda x: x["_cname"]), ",").alias("_kids")))
    report = (drive.join(parents, drive["super_key"] == parents["_pk"], "left")
              .join(kids, "row_key", "left"))
    parent_name = F.when(F.col("super_key").isNull(), F.lit(NONE_TEXT)).otherwise(F.col("_pname"))
    return report.select("row_key", node_id(F.col("row_key")).alias("node_id"), F.col("dname").alias("name"),
                         parent_name.alias("parent_name"),
                         F.coalesce(F.col("_kids"), F.lit(NONE_TEXT)).alias("children"))


def hierarchy_by_level(row_table: DataFrame, level: int = 2) -> DataFrame:
    return hierarchy_report(row_table, scan_prefix(row_table, f"{level}_"))


def hierarchy_by_name(row_table: DataFrame, name: str = "web") -> DataFrame:
    return hierarchy_report(row_table, scan_value(row_table, name))


def hierarchy_by_names(row_table: DataFrame, names: list[str]) -> DataFrame:
    """Reports for each name, tagged with the name's 1-based position in ``names``."""
    spark = row_table.sparkSession
    wanted = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "name_pos int, dname string")
    drive = row_table.join(F.broadcast(wanted), "dname")
    rep = hierarchy_report(row_table, drive.drop("name_pos"))
    tagged = rep.join(F.broadcast(wanted.withColumnRenamed("dname", "name")), "name")
    return tagged.select("name_pos", "row_key", "node_id", "name", "parent_name", "children")


def _cell(row_key: Column, family: str, qualifier: Column, value: Column) -> Column:
    return F.struct(row_key.alias("row_key"), F.lit(family).alias("family"),
                    qualifier.alias("qualifier"), value.alias("value"))


def add_subtree_puts(current: DataFrame, parent_prefix: str, node_key: str, node_name: str,
                     children: list[tuple[str, str]]) -> DataFrame:
    """Puts that insert a node with its children under the first key with ``parent_prefix``.

    The parent is the smallest existing row key with the prefix.  The puts
    get a version above every existing one, so the merge makes them current.
    Both the parent and the version come from one global aggregate, so the
    puts are built from a single row without a join.
    """
    anchor = current.agg(
        F.min(F.when(F.col("row_key").startswith(parent_prefix), F.col("row_key"))).alias("p"),
        (F.max("version") + 1).alias("version"))
    node, p = F.lit(node_key), F.col("p")
    puts = [_cell(node, INFO, F.lit(NAME), F.lit(node_name)),
            _cell(node, INFO, F.lit(PARENT), p),
            _cell(p, CHILDREN, node, F.lit(node_name))]
    for ck, cn in children:
        puts += [_cell(node, CHILDREN, F.lit(ck), F.lit(cn)),
                 _cell(F.lit(ck), INFO, F.lit(NAME), F.lit(cn)),
                 _cell(F.lit(ck), INFO, F.lit(PARENT), node)]
    return (anchor.select(F.explode(F.array(*puts)).alias("c"), "version")
            .select("c.*", "version")
            .where(F.col("row_key").isNotNull() & F.col("value").isNotNull())
            .select(*CELL_COLUMNS))


def nodes(row_table: DataFrame) -> DataFrame:
    """Tree nodes: key, name, and the parent's key when that parent row exists."""
    keys = row_table.select(F.col("row_key").alias("parent_key"))
    return (row_table.join(_dealt(keys), row_table["super_key"] == keys["parent_key"], "left")
            .select("row_key", "dname", "parent_key"))


def ancestry(node_table: DataFrame) -> DataFrame:
    """Every node's ancestors: ``row_key, dname, parent_key, chain, cyclic``.

    ``chain`` has the key and name of each ancestor, the farthest first and
    the parent last.  Each step joins a node's chain with the chain of the
    farthest ancestor known so far, which doubles its length, so a tree of
    a thousand levels takes ten steps.  On and below a parent cycle chains
    stop once they hold the whole cycle, and ``cyclic`` is true.
    """
    names = node_table.select(F.col("row_key").alias("parent_key"), F.coalesce("dname", F.lit("")).alias("name"))
    link = F.struct(F.col("parent_key").alias("key"), "name")
    found = cut_lineage(node_table.join(_dealt(names), "parent_key", "left").select(
        "row_key", "dname", "parent_key", F.when(F.col("parent_key").isNotNull(), F.array(link)).otherwise(
            F.array().cast("array<struct<key:string,name:string>>")).alias("chain"),
        F.col("parent_key").alias("top"), (F.col("parent_key") == F.col("row_key")).alias("cyclic")))
    found = found.withColumn("cyclic", F.coalesce("cyclic", F.lit(False)))
    while not found.where("top is not null").isEmpty():
        above = found.select(F.col("row_key").alias("top"), F.col("chain").alias("_chain"), F.col("top").alias("_top"),
                             F.col("cyclic").alias("_cyclic"))
        longer = found.where("top is not null").join(_dealt(above), "top").withColumn("chain", F.concat("_chain", "chain"))
        keys = F.col("chain.key")
        repeats = F.col("cyclic") | F.col("_cyclic") | F.array_contains(keys, F.col("row_key")) | (
            F.size(F.array_distinct(keys)) < F.size(keys))
        longer = longer.withColumn("cyclic", repeats).withColumn("top", F.when(~F.col("cyclic"), F.col("_top")))
        found = cut_lineage(found.where("top is null").unionByName(longer.select(*found.columns)))
    return found.drop("top")


def tree_walk(node_table: DataFrame) -> DataFrame:
    """``row_key, root_key, path, depth, ancestors`` for every node below a root.

    ``ancestors`` lists keys from the root to the parent.  Nodes on or
    below a parent cycle have no root and are absent.
    """
    names = F.concat(F.col("chain.name"), F.array(F.coalesce("dname", F.lit(""))))
    return ancestry(node_table).where(~F.col("cyclic")).select(
        "row_key", F.coalesce(F.get("chain", F.lit(0))["key"], "row_key").alias("root_key"), F.array_join(names, "/").alias("path"),
        (F.size("chain") + 1).alias("depth"), F.col("chain.key").alias("ancestors"))


def subtree_sizes(node_table: DataFrame, walk: DataFrame | None = None) -> DataFrame:
    """Descendant count and depth per node; null for nodes on or below a cycle."""
    walk = walk if walk is not None else tree_walk(node_table)
    below = (walk.select(F.explode("ancestors").alias("row_key"))
             .groupBy("row_key").agg(F.count(F.lit(1)).alias("_n")))
    sized = walk.join(below, "row_key", "left").select(
        "row_key", F.coalesce("_n", F.lit(0)).cast("long").alias("descendants"), F.col("depth").cast("int"))
    return node_table.select("row_key").join(sized, "row_key", "left")


def paths(node_table: DataFrame, walk: DataFrame | None = None) -> DataFrame:
    """Root key and '/'-joined name path per node; null for nodes on or below a cycle."""
    walk = walk if walk is not None else tree_walk(node_table)
    return node_table.select("row_key").join(walk.select("row_key", "root_key", "path"), "row_key", "left")


def _from_last(keys: Column, key: Column) -> Column:
    """The part of an array from the last place of ``key`` on."""
    place = F.array_position(F.reverse(keys), key).cast("int")
    return F.slice(keys, F.size(keys) - place + 1, place)


def move_state(row_table: DataFrame) -> DataFrame:
    """Nodes for re-parenting.

    ``node`` is the node's key before any move and stays its identity;
    ``row_key`` and ``level`` are current; ``parent``, ``tree`` (the root)
    and ``anc`` (root first) name other nodes by identity.  A parent cycle
    counts as a tree whose root is the smallest key on it; nodes on it hold
    the whole cycle, from that root down, as ``loop``.
    """
    none = F.lit(None).cast("array<string>")
    found = ancestry(nodes(row_table)).withColumn("keys", F.col("chain.key")).drop("chain")
    whole = found.where(~F.col("cyclic")).select("row_key", "dname", "parent_key", F.col("keys").alias("anc"),
                                                F.coalesce(F.get("keys", F.lit(0)), "row_key").alias("tree"), none.alias("loop"))
    cyclic = found.where("cyclic")
    ring = cyclic.where(F.array_contains("keys", F.col("row_key"))).select("row_key", "keys", F.array_min("keys").alias("tree"))
    loops = ring.where("row_key = tree").select("tree", _from_last(F.col("keys"), F.col("tree")).alias("ring"))
    members = ring.select(F.col("row_key").alias("far"), "tree")
    below = cyclic.withColumn("far", F.get("keys", F.lit(0))).join(_dealt(members), "far").join(_dealt(loops), "tree").select(
        "row_key", "dname", "parent_key",
        F.when(F.col("row_key") == F.col("tree"), F.array().cast("array<string>")).otherwise(
            _from_last(F.col("keys"), F.col("tree"))).alias("anc"),
        "tree", F.when(F.array_contains("ring", F.col("row_key")), F.col("ring")).alias("loop"))
    return whole.unionByName(below).select(
        F.col("row_key").alias("node"), node_id(F.col("row_key")).alias("id"), "row_key",
        _key_level(F.col("row_key")).alias("level"), "dname", F.col("parent_key").alias("parent"), "anc", "tree", "loop")


def _moved_top() -> Column:
    """The node that is an ancestor of all others that a request moves: on a parent cycle the whole tree moves."""
    return F.when(F.col("x_loop").isNotNull(), F.col("x_tree")).otherwise(F.col("x_node"))


def _judge_moves(pending: DataFrame, state: DataFrame, ids_unique: bool) -> DataFrame:
    """All requests with ``turn``, whether theirs has come, what moving needs, and the reason to reject them.

    Ids never change, so with unique ids a request concerns the two nodes
    with its ids, whatever their keys are now.  It depends on these nodes
    and their ancestors, and changes what lies below the node it moves.  Its
    turn has come when no earlier request moves a node it depends on, or
    depends on the node it moves.  Otherwise requests take their turns one
    by one.
    """
    def side(name: str, key: str) -> tuple[DataFrame, Column]:
        columns = state.select(*(F.col(c).alias(f"{name}_{c}") for c in ("node", "id", "row_key", "level", "anc", "tree", "loop")))
        return columns, (F.col(f"{name}_id") == node_id(F.col(key))) if ids_unique else (F.col(f"{name}_row_key") == F.col(key))

    (x, x_is), (p, p_is) = side("x", "row_key"), side("p", "new_parent_key")
    known = pending.join(_dealt(x), x_is, "left").join(_dealt(p), p_is, "left")
    if ids_unique:
        needs = F.array_distinct(F.concat("x_anc", F.array("x_node"), "p_anc", F.array("p_node")))
        touched = known.where("x_node is not null and p_node is not null").select(
            "move_id", _moved_top().alias("top"), F.explode(needs).alias("at"))
        first = touched.groupBy("at").agg(F.min("move_id").alias("needed"),
                                          F.min(F.when(F.col("at") == F.col("top"), F.col("move_id"))).alias("moved"))
        waiting = (touched.join(_dealt(first), "at").where("moved < move_id or (at = top and needed < move_id)")
                   .select("move_id", F.lit(False).alias("turn")).distinct())
    else:
        waiting = pending.select("move_id", (F.col("move_id") == pending.agg(F.min("move_id")).first()[0]).alias("turn"))
    known = known.join(_dealt(waiting), "move_id", "left")
    inside = ((F.col("p_node") == F.col("x_node")) | F.array_contains("p_anc", F.col("x_node"))
              | (F.col("x_loop").isNotNull() & (F.col("x_tree") == F.col("p_tree"))))
    reason = (F.when(F.coalesce(F.col("x_row_key") != F.col("row_key"), F.lit(True)), "department does not exist")
              .when(F.coalesce(F.col("p_row_key") != F.col("new_parent_key"), F.lit(True)), "new parent does not exist")
              .when(inside, "new parent is the department or one of its descendants")
              .when(F.col("p_level").isNull(), "new parent key has no level"))
    return known.select("move_id", "row_key", "new_parent_key", "x_node", "x_tree", "x_loop", "p_node", "p_tree", "p_level",
                        "p_anc", reason.alias("reason"), F.coalesce("turn", F.lit(True)).alias("turn"))


def _apply_moves(state: DataFrame, moves: DataFrame) -> DataFrame:
    """Move the subtrees of requests, none of which lies in another, all in one update."""
    x = F.col("x_node")
    below = F.array_contains("anc", x)
    # The nodes from the moved one down to the parent; round the cycle if the moved node lies on one.
    way = (F.when(F.col("node") == x, F.array().cast("array<string>")).when(below, _from_last(F.col("anc"), x))
           .otherwise(F.concat(_from_last(F.col("x_loop"), x), "anc")))
    level = F.col("p_level") + 1 + F.size(way)
    change = {"row_key": F.concat(level.cast("string"), F.lit("_"), F.col("id")), "level": level,
              "anc": F.concat("p_anc", F.array("p_node"), way), "tree": F.col("p_tree"), "loop": F.lit(None).cast("array<string>")}
    plan = moves.select(_moved_top().alias("_at"), "x_node", "x_loop", "p_node", "p_tree", "p_level", "p_anc")
    moved = state.select("node", F.explode(F.concat("anc", F.array("node"))).alias("_at")).join(_dealt(plan), "_at").drop("_at")
    joined = state.join(_dealt(moved), "node", "left")
    return joined.select(
        "node", "id", "dname", F.when(F.col("node") == x, F.col("p_node")).otherwise(F.col("parent")).alias("parent"),
        *(F.when(x.isNotNull(), new).otherwise(F.col(name)).alias(name) for name, new in change.items()))


def move_subtrees(row_table: DataFrame, moves: DataFrame):
    """Apply re-parenting requests in ``move_id`` order, each to the result of those before.

    Requests affect each other only if one moves a node that the other
    names, or an ancestor of it.  Each round takes all requests that no
    earlier one affects, and applies them together as one update of the node
    table; rounds go on until no request is left.  Requests, log and nodes stay tables.  A move
    is rejected if the department or the new parent does not exist, if the
    parent lies in the moved subtree, or if a new key is taken.

    Returns ``(start, final, log)``: the node table before and after the
    moves (``node`` is a node's key before any move, its stable identity)
    and one log row per request with its status and reason.
    """
    start = store(move_state(row_table))
    # Moves change levels, never ids, so this holds for every round; a new key can then only be the node's own.
    ids_unique = start.groupBy("id").count().where(F.col("count") > 1).isEmpty()
    requests = ("move_id", "row_key", "new_parent_key")
    state, pending, judged, left = start, moves.select(*requests), [], True
    while left:
        found = store(_judge_moves(pending, state, ids_unique))
        now, pending = found.where("turn"), found.where("not turn").select(*requests)
        applied, left = found.agg(F.count_if(F.expr("turn and reason is null")), F.count_if(F.expr("not turn"))).first()
        if applied:
            after = store(_apply_moves(state, now.where("reason is null")))
            if ids_unique or after.groupBy("row_key").count().where(F.col("count") > 1).isEmpty():
                state = after
            else:
                now = now.withColumn("reason", F.lit("a new key is taken by another department"))
        judged.append(now.select(*requests, "reason"))
    log = moves.sparkSession.createDataFrame([], "move_id long, row_key string, new_parent_key string, reason string")
    for part in judged:
        log = log.unionByName(part)
    log = log.select("move_id", "row_key", "new_parent_key",
                     F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("status"), "reason")
    parents = state.select(F.col("node").alias("parent"), F.col("row_key").alias("parent_key"))
    final = state.join(_dealt(parents), "parent", "left").select(
        "node", "row_key", F.col("dname").alias("name"), "parent", "parent_key")
    return start, final, log


def rekeyed_cells(current: DataFrame, start: DataFrame, final: DataFrame) -> DataFrame:
    """The current cells rewritten for the nodes after moves.

    Every row moves to its node's new key; parent cells name the parent's
    new key; child links follow their target's new key; a moved node's
    link leaves its old parent and appears under its new one, cached with
    the node's name.  Parent cells naming no row and links to rows that
    do not exist are kept as they are.  Rewritten cells get a version
    above every existing one.
    """
    top = current.agg(F.max("version")).first()[0]
    version = F.lit((top or 0) + 1).cast("long")
    keys = final.select("node", F.col("row_key").alias("_new"))
    rows = current.join(_dealt(keys), current["row_key"] == keys["node"]).drop("node")
    plain = rows.where(~((F.col("family") == INFO) & (F.col("qualifier") == PARENT))
                       & (F.col("family") != CHILDREN))
    plain = plain.select(F.col("_new").alias("row_key"), "family", "qualifier", "value", "version")
    linked = final.where(F.col("parent").isNotNull()).select(
        F.col("row_key"), F.lit(INFO).alias("family"), F.lit(PARENT).alias("qualifier"),
        F.col("parent_key").alias("value"))
    unlinked = (rows.where((F.col("family") == INFO) & (F.col("qualifier") == PARENT))
                .join(_dealt(final.where(F.col("parent").isNull()).select("node")), F.col("row_key") == F.col("node"),
                      "left_semi")
                .select(F.col("_new").alias("row_key"), "family", "qualifier", "value", "version"))
    moved = (final.select("node", F.col("parent").alias("_to"), F.col("row_key").alias("_key"), "name")
             .join(_dealt(start.select("node", F.col("parent").alias("_from"))), "node")
             .where(~F.col("_to").eqNullSafe(F.col("_from"))))
    links = rows.where(F.col("family") == CHILDREN).select(
        F.col("row_key").alias("_owner"), F.col("_new").alias("row_key"), "qualifier", "value", "version")
    links = links.join(_dealt(moved.select(F.col("_from").alias("_owner"), F.col("node").alias("qualifier"))),
                       ["_owner", "qualifier"], "left_anti")
    targets = keys.select(F.col("node").alias("qualifier"), F.col("_new").alias("_target"))
    links = (links.join(_dealt(targets), "qualifier", "left")
             .select("row_key", F.lit(CHILDREN).alias("family"),
                     F.coalesce("_target", "qualifier").alias("qualifier"), "value", "version"))
    new_parent_key = final.select(F.col("node").alias("_to"), F.col("row_key").alias("_pkey"))
    added = (moved.join(_dealt(new_parent_key), "_to")
             .select(F.col("_pkey").alias("row_key"), F.lit(CHILDREN).alias("family"),
                     F.col("_key").alias("qualifier"), F.col("name").alias("value")))
    stamped = linked.unionByName(added).withColumn("version", version)
    return merge_cells(plain.unionByName(unlinked).unionByName(links).unionByName(stamped.select(*CELL_COLUMNS)))


def cell_changes(current: DataFrame, wanted: DataFrame) -> DataFrame:
    """Puts that turn the current cells into the wanted ones.

    A put without a value removes its cell.  All puts get a version above
    every existing one.
    """
    cell = ["row_key", "family", "qualifier"]
    version = F.lit((current.agg(F.max("version")).first()[0] or 0) + 1).cast("long")
    changed = wanted.join(_dealt(current.select(*cell, "value")), [*cell, "value"], "left_anti").select(*cell, "value")
    gone = current.join(_dealt(wanted), cell, "left_anti").select(*cell, F.lit(None).cast("string").alias("value"))
    return changed.unionByName(gone).withColumn("version", version).select(*CELL_COLUMNS)
