"""Exact and down-sampled evaluation curves of a binary score.

Everything starts from one aggregation of the scored rows by score (a row per
distinct score with its positive and negative counts), so repeated scores
cost nothing extra and a score shared by a third of all rows is one row.
Running totals in falling score order (see :mod:`tessera.operators.running`)
then give, for every threshold t, the rows predicted positive at
``score >= t``: true positives ``tp`` and false positives ``fp``.

All curves are exact: no sampling and no binning unless asked for
(:func:`binned_roc`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.running import running_totals
from tessera.session import cut_lineage


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score: ``score``, ``n_pos`` and ``n_neg`` rows.

    A row is positive when its label equals 1.
    """
    y = F.col(label).cast("double")
    return scored.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.sum(F.when(y == 1.0, 1).otherwise(0)).cast("long").alias("n_pos"),
        F.sum(F.when(y == 1.0, 0).otherwise(1)).cast("long").alias("n_neg"),
    )


def _ratio(num: Column, den: int) -> Column:
    return num / F.lit(float(den)) if den else F.lit(float("nan"))


class Thresholds:
    """Cumulative counts at every distinct score, in falling score order.

    ``table`` has ``score``, ``n_pos``, ``n_neg`` (rows at that score), ``tp``
    and ``fp`` (rows scoring at least it) and the 0-based ``rank`` of the
    threshold.  ``total_pos`` and ``total_neg`` are the class totals.
    """

    def __init__(self, scored: DataFrame, score: str = "score", label: str = "label"):
        counts = cut_lineage(score_counts(scored, score, label))
        run = running_totals(counts, "score", ["n_pos", "n_neg"], descending=True, materialized=True)
        self.table = run.select(
            "score", "n_pos", "n_neg",
            F.col("cum_n_pos").alias("tp"), F.col("cum_n_neg").alias("fp"), "rank",
        )
        totals = counts.agg(F.sum("n_pos"), F.sum("n_neg"), F.count(F.lit(1))).first()
        self.total_pos = int(totals[0] or 0)
        self.total_neg = int(totals[1] or 0)
        self.num_thresholds = int(totals[2] or 0)
        self.spark = scored.sparkSession

    def tpr(self) -> Column:
        return _ratio(F.col("tp"), self.total_pos)

    def fpr(self) -> Column:
        return _ratio(F.col("fp"), self.total_neg)

    def precision(self) -> Column:
        return F.col("tp") / (F.col("tp") + F.col("fp"))

    def _ends(self, rows: list[tuple], schema: str) -> DataFrame:
        return self.spark.createDataFrame(rows, schema)


def roc_curve(th: Thresholds) -> DataFrame:
    """``point``, ``fpr``, ``tpr``: (0, 0), one point per threshold, (1, 1)."""
    body = th.table.select((F.col("rank") + 1).cast("int").alias("point"), th.fpr().alias("fpr"), th.tpr().alias("tpr"))
    ends = th._ends([(0, 0.0, 0.0), (th.num_thresholds + 1, 1.0, 1.0)], "point int, fpr double, tpr double")
    return ends.unionByName(body)


def auc(th: Thresholds) -> DataFrame:
    """``n_pos``, ``n_neg`` and the exact area under the ROC curve.

    Equal to the share of (positive, negative) pairs in which the positive
    scores higher, ties counting half.
    """
    pairs = F.sum(F.col("n_neg").cast("double") * (F.col("tp") - F.col("n_pos") / 2.0))
    denom = float(th.total_pos) * float(th.total_neg)
    area = pairs / F.lit(denom) if denom else F.lit(float("nan"))
    return th.table.agg(
        F.lit(th.total_pos).cast("long").alias("n_pos"),
        F.lit(th.total_neg).cast("long").alias("n_neg"),
        area.alias("auc"),
    )


def pr_curve(th: Thresholds) -> DataFrame:
    """``point``, ``recall``, ``precision``: a first point at recall 0 with the
    precision of the highest threshold, then one point per threshold."""
    body = th.table.select(
        (F.col("rank") + 1).cast("int").alias("point"), th.tpr().alias("recall"), th.precision().alias("precision")
    )
    first = th.table.where(F.col("rank") == 0).select(
        F.lit(0).alias("point"), F.lit(0.0).alias("recall"), th.precision().alias("precision")
    )
    return first.unionByName(body)


def threshold_metrics(th: Thresholds) -> DataFrame:
    """``threshold``, ``precision``, ``recall`` and ``f1`` at every distinct score."""
    p, r = th.precision(), th.tpr()
    f1 = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return th.table.select(F.col("score").alias("threshold"), p.alias("precision"), r.alias("recall"), f1.alias("f1"))


def binned_roc(th: Thresholds, max_points: int = 1000) -> DataFrame:
    """A down-sampled ROC curve of at most ``max_points`` inner points.

    Every kept point is a point of the exact curve.  A threshold is kept when
    it is the first to pass a new step of ``1 / (max_points / 2)`` along the
    curve's length ``fpr + tpr`` (which runs from 0 to 2), so consecutive kept
    points are close and the trapezoid area stays within a few thousandths of
    the exact one.  Output ``point``, ``fpr``, ``tpr`` and ``auc`` (the
    trapezoid area of the returned points, on every row).
    """
    half = max_points / 2.0
    fpr, tpr = th.fpr(), th.tpr()
    prev_fpr = _ratio(F.col("fp") - F.col("n_neg"), th.total_neg)
    prev_tpr = _ratio(F.col("tp") - F.col("n_pos"), th.total_pos)
    step = F.floor((fpr + tpr) * half)
    prev_step = F.floor((prev_fpr + prev_tpr) * half)
    kept = th.table.where((step > prev_step) & (F.col("rank") < th.num_thresholds - 1)).select(
        "score", fpr.alias("fpr"), tpr.alias("tpr")
    )
    schema = "point int, fpr double, tpr double"
    # The end points get place-holder numbers outside the inner range; all
    # points are then numbered in order on the small table of kept points.
    first = th._ends([(-1, 0.0, 0.0)], schema)
    last = th._ends([(2**31 - 1, 1.0, 1.0)], schema)
    inner = kept.select(F.lit(0).alias("point"), "fpr", "tpr", "score")
    ends = first.unionByName(last).withColumn("score", F.lit(None).cast("double"))
    order = Window.orderBy(F.col("point"), F.col("score").desc())
    pts = inner.unionByName(ends).select(
        (F.row_number().over(order) - 1).cast("int").alias("point"), "fpr", "tpr"
    )
    w = Window.orderBy("point")
    area = (F.col("fpr") - F.lag("fpr").over(w)) * (F.col("tpr") + F.lag("tpr").over(w)) / 2.0
    with_area = pts.select("point", "fpr", "tpr", F.coalesce(area, F.lit(0.0)).alias("_a"))
    return with_area.select("point", "fpr", "tpr", F.sum("_a").over(Window.partitionBy()).alias("auc"))
