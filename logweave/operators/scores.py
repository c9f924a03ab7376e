"""Score reports: class totals and averages, per-department rankings and tiles.

Departments are skewed (one may hold a large share of all students), so
the rankings avoid sorting a whole department in one task:

* ``top_by_subject`` ranks the few distinct scores per department (at most
  101 values each) and joins the top ones back; adaptive execution turns
  that join into a broadcast when the ranked side is small;
* ``top_by_total`` is a ``row_number() <= n`` filter, which Spark runs with
  a WindowGroupLimit before the shuffle, so each task sends at most ``n``
  rows per department;
* ``score_tiles`` derives each student's position from a per-score
  histogram plus a rank within (department, score) groups, so the sort
  is spread over all score values of a department.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUBJECTS = ("language", "math", "english")


def class_totals(scores: DataFrame) -> DataFrame:
    """Sum of each subject's non-null scores per department and class."""
    return scores.groupBy("departmentid", "classid").agg(
        *[F.sum(s).cast("long").alias(f"{s}_sum") for s in SUBJECTS])


def _round_half_up_mean(total: str, count: str, places: int = 2) -> Column:
    """``total / count`` rounded half away from zero, computed exactly in integers."""
    scale = 10 ** places
    magnitude = F.expr(f"(abs({total}) * {2 * scale} + {count}) div (2 * {count})")
    signed = F.when(F.col(total) < 0, -magnitude).otherwise(magnitude)
    return F.when(F.col(count) > 0, (signed.cast("decimal(38,0)") / F.lit(scale)).cast("double"))


def class_stats(scores: DataFrame) -> DataFrame:
    """Sum and two-decimal mean of each subject per department and class.

    The mean is rounded half away from zero from the exact quotient, so
    72.125 gives 72.13; groups without a score for a subject give nulls.
    """
    aggs = []
    for s in SUBJECTS:
        aggs += [F.sum(s).cast("long").alias(f"{s}_sum"), F.count(s).alias(f"{s}_n")]
    grouped = scores.groupBy("departmentid", "classid").agg(*aggs)
    cols = ["departmentid", "classid"]
    for s in SUBJECTS:
        cols += [F.col(f"{s}_sum"),
                 _round_half_up_mean(f"{s}_sum", f"{s}_n").alias(f"{s}_avg")]
    return grouped.select(*cols)


def top_by_subject(scores: DataFrame, subject: str = "math", n: int = 3) -> DataFrame:
    """Students holding the top ``n`` distinct scores of a subject per department."""
    scored = scores.where(F.col(subject).isNotNull())
    levels = scored.groupBy("departmentid", subject).agg(F.count(F.lit(1)).alias("_k"))
    rank = F.dense_rank().over(Window.partitionBy("departmentid").orderBy(F.col(subject).desc()))
    top = (levels.withColumn("rnk", rank).where(F.col("rnk") <= n)
           .select("departmentid", subject, F.col("rnk").cast("int").alias("rnk")))
    return (scored.join(top, ["departmentid", subject])
            .select("departmentid", "classid", "studentid", subject, "rnk"))


def top_by_total(scores: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` students with the highest three-subject total per department.

    A missing subject makes the total null, and null totals sort last.
    """
    total = F.col("language") + F.col("math") + F.col("english")
    w = Window.partitionBy("departmentid").orderBy(F.col("total").desc_nulls_last(), F.col("studentid").asc())
    return (scores.withColumn("total", total.cast("int"))
            .withColumn("rnk", F.row_number().over(w))
            .where(F.col("rnk") <= n)
            .select("departmentid", F.col("rnk").cast("int").alias("rnk"), "studentid", "classid", "total"))


def score_tiles(scores: DataFrame, subject: str = "math", tiles: int = 5) -> DataFrame:
    """Split each department into ``tiles`` near-equal tiles, best first.

    Order is score descending with nulls last, then student id.  With
    ``m`` students the first ``m % tiles`` tiles hold one student more.
    """
    hist = scores.groupBy("departmentid", subject).agg(F.count(F.lit(1)).alias("_k"))
    dept = Window.partitionBy("departmentid")
    before = (dept.orderBy(F.col(subject).desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    hist = hist.select(
        "departmentid", subject,
        F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_before"),
        F.sum("_k").over(dept).alias("_m"))
    within = F.row_number().over(Window.partitionBy("departmentid", subject).orderBy("studentid"))
    pos = F.col("_before") + F.col("_within")  # 1-based position in the department
    q = F.floor(F.col("_m") / tiles)
    r = F.col("_m") % tiles
    big = r * (q + 1)
    tile = (F.when(pos <= big, F.ceil(pos / (q + 1)))
            .otherwise(r + F.ceil((pos - big) / q)))
    ranked = scores.withColumn("_within", within).alias("s")
    h = hist.alias("h")
    cond = ((F.col("s.departmentid") == F.col("h.departmentid"))
            & F.col(f"s.{subject}").eqNullSafe(F.col(f"h.{subject}")))
    return (ranked.join(h, cond)
            .select(F.col("s.departmentid").alias("departmentid"), F.col("s.studentid").alias("studentid"),
                    F.col(f"s.{subject}").alias(subject), tile.cast("int").alias("tile")))
