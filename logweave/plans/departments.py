"""Department hierarchy jobs over the cell put log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import hierarchy
from logweave.session import cut_lineage, new_work_dir, store
from logweave.sources.sinks import publish_snapshot, write_table
from logweave.sources.tables import read_table

# The subtree inserted by the add job: a node under the first level-1
# department, and its two children.
NEW_NODE = ("2_999999901", "design")
NEW_CHILDREN = [("3_999999902", "app-ui"), ("3_999999903", "ux")]
# Names looked up by the multi-name report, in report order.
REPORT_NAMES = ["develop", "design"]
# Catalog table that always names the latest snapshot of the current cells.
CELL_TABLE = "dept_cells_current"


def current_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.merge_cells(read_table(spark, data_dir, "dept_cells"))


def dept_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.rows(current_cells(spark, data_dir))


def shared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resolved rows, materialised once in the checkpoint folder.

    Reports read the rows three times (the rows reported, their parents,
    the existing child keys); reading one materialised copy replaces
    three merges of the put log.
    """
    return cut_lineage(dept_rows_table(spark, data_dir))


def dept_cell_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the put log into a new snapshot of the current cells.

    The catalog table ``dept_cells_current`` is created if missing and
    then pointed at the new snapshot.
    """
    out = new_work_dir(spark, "dept_cells_snapshot")
    publish_snapshot(current_cells(spark, data_dir), CELL_TABLE, out)
    return spark.read.parquet(out)


def dept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dept_rows_table(spark, data_dir).orderBy("row_key")


def dept_get_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = read_table(spark, data_dir, "dept_moves").select("row_key")
    return hierarchy.get_rows(dept_rows_table(spark, data_dir), keys)


def dept_scan_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.scan_prefix(dept_rows_table(spark, data_dir), "2_")


def dept_scan_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.scan_value(dept_rows_table(spark, data_dir), "web")


def dept_hierarchy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.hierarchy_report(shared_rows(spark, data_dir))


def dept_hierarchy_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.hierarchy_by_level(shared_rows(spark, data_dir), 2)


def dept_hierarchy_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.hierarchy_by_name(shared_rows(spark, data_dir), "web")


def dept_hierarchy_by_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.hierarchy_by_names(shared_rows(spark, data_dir), REPORT_NAMES)


def dept_add_subtree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new subtree's puts to the log, merge into a new snapshot, report."""
    log = read_table(spark, data_dir, "dept_cells")
    current = hierarchy.merge_cells(log)
    puts = hierarchy.add_subtree_puts(current, "1_", NEW_NODE[0], NEW_NODE[1], NEW_CHILDREN)
    out = new_work_dir(spark, "dept_cells_after_add")
    publish_snapshot(hierarchy.merge_cells(current.unionByName(puts)), CELL_TABLE, out)
    return hierarchy.hierarchy_report(cut_lineage(hierarchy.rows(spark.read.parquet(out))))


def dept_move_subtree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the move requests in order.

    Writes the request log (applied or rejected, with the reason), the
    final nodes, and the re-keyed cells as a new snapshot.
    """
    moves = read_table(spark, data_dir, "dept_moves")
    current = current_cells(spark, data_dir)
    start, final, log = hierarchy.move_subtrees(hierarchy.rows(current), moves)
    out = new_work_dir(spark, "dept_moves_applied")
    write_table(log, f"{out}/log")
    write_table(final, f"{out}/nodes")
    publish_snapshot(hierarchy.rekeyed_cells(current, start, spark.read.parquet(f"{out}/nodes")), CELL_TABLE,
                     f"{out}/cells")
    return spark.read.parquet(f"{out}/nodes").select("row_key", "name", "parent_key")


class CellLog:
    """A lasting put log in a folder: every change is appended, and every later read and change builds on it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def put(self, cells: DataFrame) -> None:
        cells.select(*hierarchy.CELL_COLUMNS).write.mode("append").parquet(f"{self.folder}/cells")

    def current(self) -> DataFrame:
        """The current cells; a cell whose newest put has no value was removed."""
        return hierarchy.merge_cells(self.spark.read.parquet(f"{self.folder}/cells")).where("value is not null")

    def rows(self) -> DataFrame:
        return hierarchy.rows(self.current())

    def move(self, moves: DataFrame) -> None:
        """Apply re-parenting requests; each one's outcome is appended to ``<folder>/moves``."""
        current = cut_lineage(self.current())
        start, final, log = hierarchy.move_subtrees(hierarchy.rows(current), moves)
        log.write.mode("append").parquet(f"{self.folder}/moves")
        self.put(store(hierarchy.cell_changes(current, hierarchy.rekeyed_cells(current, start, store(final)))))


def dept_reorganise(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Add a department, move it below the first one named like a parent of its kind, then apply all requests.

    All steps work on one lasting cell log, so each sees what the steps
    before it left.
    """
    log = CellLog(spark, folder or new_work_dir(spark, "dept_cell_log"))
    log.put(current_cells(spark, data_dir))
    log.put(store(hierarchy.add_subtree_puts(log.current(), "1_", NEW_NODE[0], NEW_NODE[1], NEW_CHILDREN)))
    target = log.rows().where(F.col("dname") == REPORT_NAMES[0]).agg(F.min("row_key")).first()[0]
    if target is not None:
        log.move(spark.createDataFrame([(0, NEW_NODE[0], target)], "move_id long, row_key string, new_parent_key string"))
    log.move(read_table(spark, data_dir, "dept_moves"))
    return hierarchy.nodes(store(log.rows())).select("row_key", F.col("dname").alias("name"), "parent_key")


def dept_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.subtree_sizes(hierarchy.nodes(shared_rows(spark, data_dir)))


def dept_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.paths(hierarchy.nodes(shared_rows(spark, data_dir)))




# Expected results in DuckDB SQL over the same tables.
DEPT_CELL_MERGE_SQL = """
SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM dept_cells GROUP BY ALL
"""

_DEPT_ROWS_SQL = f"""
SELECT row_key,
  max(value) FILTER (WHERE family = 'deptinfo' AND qualifier = 'dname') AS dname,
  max(value) FILTER (WHERE family = 'deptinfo' AND qualifier = 'super') AS super_key
FROM ({DEPT_CELL_MERGE_SQL}) GROUP BY row_key
"""

DEPT_HIERARCHY_REPORT_SQL = f"""
WITH c AS ({DEPT_CELL_MERGE_SQL}), r AS ({_DEPT_ROWS_SQL}),
k AS (SELECT c.row_key, string_agg(c.value, ',' ORDER BY c.qualifier) AS kids
      FROM c JOIN r ON c.qualifier = r.row_key WHERE c.family = 'childdeptinfo' GROUP BY c.row_key)
SELECT r.row_key, regexp_extract(r.row_key, '^[^_]*_(.*)$', 1) AS node_id, r.dname AS name,
       CASE WHEN r.super_key IS NULL THEN '无' ELSE p.dname END AS parent_name, coalesce(k.kids, '无') AS children
FROM r LEFT JOIN r AS p ON r.super_key = p.row_key LEFT JOIN k ON k.row_key = r.row_key
"""

DEPT_HIERARCHY_BY_LEVEL_SQL = f"SELECT * FROM ({DEPT_HIERARCHY_REPORT_SQL}) WHERE starts_with(row_key, '2_')"

DEPT_HIERARCHY_BY_NAME_SQL = f"""
SELECT h.* FROM ({DEPT_HIERARCHY_REPORT_SQL}) AS h JOIN ({_DEPT_ROWS_SQL}) AS r USING (row_key)
WHERE r.dname = 'web' OR r.dname IS NULL
"""

DEPT_HIERARCHY_BY_NAMES_SQL = f"""
SELECT n.pos AS name_pos, h.* FROM ({DEPT_HIERARCHY_REPORT_SQL}) AS h
JOIN (VALUES (1, 'develop'), (2, 'design')) AS n(pos, nm) ON h.name = n.nm
"""

_DEPT_TREE_SQL = f"""
WITH RECURSIVE r AS ({_DEPT_ROWS_SQL}),
n AS (SELECT a.row_key, a.dname, p.row_key AS parent_key FROM r AS a LEFT JOIN r AS p ON a.super_key = p.row_key),
walk(row_key, root_key, path, depth, anc) AS (
  SELECT row_key, row_key, coalesce(dname, ''), 1, []::VARCHAR[] FROM n WHERE parent_key IS NULL
  UNION ALL
  SELECT n.row_key, w.root_key, w.path || '/' || coalesce(n.dname, ''), w.depth + 1, list_append(w.anc, w.row_key)
  FROM walk AS w JOIN n ON n.parent_key = w.row_key)
"""

DEPT_PATHS_SQL = _DEPT_TREE_SQL + """
SELECT n.row_key, w.root_key, w.path FROM n LEFT JOIN walk AS w USING (row_key)
"""

DEPT_SUBTREE_SIZES_SQL = _DEPT_TREE_SQL + """
, below AS (SELECT unnest(anc) AS row_key FROM walk)
SELECT n.row_key,
       CASE WHEN w.row_key IS NOT NULL THEN (SELECT count(*) FROM below AS b WHERE b.row_key = n.row_key) END AS descendants,
       w.depth
FROM n LEFT JOIN walk AS w USING (row_key)
"""

DEPT_ROWS_SQL = f"""
WITH c AS ({DEPT_CELL_MERGE_SQL})
SELECT row_key,
  max(value) FILTER (WHERE family = 'deptinfo' AND qualifier = 'dname') AS dname,
  max(value) FILTER (WHERE family = 'deptinfo' AND qualifier = 'super') AS super_key,
  coalesce(map_from_entries(list({{'k': qualifier, 'v': value}}) FILTER (WHERE family = 'childdeptinfo')),
           MAP {{}}::MAP(VARCHAR, VARCHAR)) AS children
FROM c GROUP BY row_key
"""

DEPT_GET_ROWS_SQL = f"SELECT * FROM ({DEPT_ROWS_SQL}) WHERE row_key IN (SELECT row_key FROM dept_moves)"

DEPT_SCAN_PREFIX_SQL = f"SELECT * FROM ({DEPT_ROWS_SQL}) WHERE starts_with(row_key, '2_')"

DEPT_SCAN_VALUE_SQL = f"SELECT * FROM ({DEPT_ROWS_SQL}) WHERE dname = 'web' OR dname IS NULL"

DEPT_ADD_SUBTREE_SQL = DEPT_HIERARCHY_REPORT_SQL.replace("FROM dept_cells", """FROM (
  WITH base AS (SELECT row_key, family, qualifier, value, version FROM dept_cells),
  a AS (SELECT min(row_key) FILTER (WHERE starts_with(row_key, '1_')) AS p, max(version) + 1 AS v FROM base)
  SELECT * FROM base
  UNION ALL SELECT * FROM (VALUES
      ('2_999999901', 'deptinfo', 'dname', 'design'),
      ('2_999999901', 'childdeptinfo', '3_999999902', 'app-ui'),
      ('2_999999901', 'childdeptinfo', '3_999999903', 'ux'),
      ('3_999999902', 'deptinfo', 'dname', 'app-ui'), ('3_999999902', 'deptinfo', 'super', '2_999999901'),
      ('3_999999903', 'deptinfo', 'dname', 'ux'), ('3_999999903', 'deptinfo', 'super', '2_999999901'))
    AS t(row_key, family, qualifier, value), (SELECT v FROM a)
  UNION ALL SELECT '2_999999901', 'deptinfo', 'super', p, v FROM a
  UNION ALL SELECT p, 'childdeptinfo', '2_999999901', 'design', v FROM a)""")
