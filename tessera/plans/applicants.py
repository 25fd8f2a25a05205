"""Jobs over the credit applications table.

The table holds one row per application: applicant number ``obs``, the
categories ``gender`` and ``major`` (free text, taken as stored), ``age``,
grade point average ``gpa``, credit hours ``hrs``, the class ``risk``
('high' / 'low') and the times the application was made and received.

The stand-in score ``4 - gpa`` ranks applicants by risk without a model; its
curves are exact and serve as a check of the curve machinery on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import keyed_side
from tessera.operators import curves
from tessera.operators.drift import stability_index
from tessera.operators.encoding import category_index, indexer, levels, with_category_index
from tessera.operators.linear import EXACT_MAX_ITER, EXACT_TOL, coefficients, fit_logistic
from tessera.operators.timeline import totals_before
from tessera.plans.registry import job
from tessera.session import read_table

CATEGORY_COLUMNS = ["gender", "major", "risk"]
# Columns an applicant model needs; a row missing any of them is left out.
MODEL_COLUMNS = ["gender", "major", "age", "gpa", "hrs", "risk"]


def applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "applicants")


def complete(df: DataFrame) -> DataFrame:
    """Applications with every model column present."""
    return df.na.drop("any", subset=MODEL_COLUMNS)


@job
def applicants_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of gender, major and risk with their row counts (nulls included)."""
    return levels(applicants(spark, tables_dir), CATEGORY_COLUMNS)


@job
def applicants_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of every level of gender, major and risk by falling frequency."""
    return category_index(applicants(spark, tables_dir), CATEGORY_COLUMNS).select("feature", "level", "n", "index")


@job
def applicants_keyed_split(spark: SparkSession, tables_dir: str, train_share: float = 0.7, seed: int = 42) -> DataFrame:
    """Every application with its side, 'train' or 'test', fixed by ``obs`` and the seed."""
    df = applicants(spark, tables_dir)
    return df.select("obs", keyed_side(F.col("obs"), train_share, seed).alias("side"))


@job
def applicants_assembled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete applications as the named feature vector the risk models read."""
    df = complete(applicants(spark, tables_dir))
    names = ["gender_index", "major_index", "age", "gpa", "hrs"]
    idx = with_category_index(df, category_index(df, ["gender", "major"]), {"gender": "gender_index", "major": "major_index"})
    return idx.select(
        "obs",
        F.array(*[F.col(c).cast("double") for c in names]).alias("features"),
        F.array(*[F.lit(n) for n in names]).alias("feature_names"),
    )


def gpa_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in risk score ``4 - gpa`` with ``label`` 1 for high risk."""
    df = applicants(spark, tables_dir).where(F.col("gpa").isNotNull() & F.col("risk").isNotNull())
    return df.select(
        (F.lit(4.0) - F.col("gpa")).alias("score"),
        F.when(F.col("risk") == "high", 1.0).otherwise(0.0).alias("label"),
    )


@job
def applicants_gpa_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC curve of the stand-in score, one point per distinct score."""
    return curves.roc_curve(curves.Thresholds(gpa_scored(spark, tables_dir)))


@job
def applicants_gpa_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the stand-in score."""
    return curves.auc(curves.Thresholds(gpa_scored(spark, tables_dir)))


@job
def applicants_gpa_pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact precision-recall curve of the stand-in score."""
    return curves.pr_curve(curves.Thresholds(gpa_scored(spark, tables_dir)))


@job
def applicants_gpa_threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 at every threshold of the stand-in score."""
    return curves.threshold_metrics(curves.Thresholds(gpa_scored(spark, tables_dir)))


@job
def applicants_binned_roc(spark: SparkSession, tables_dir: str, max_points: int = 1000) -> DataFrame:
    """Down-sampled ROC curve and area of the fine-grained score ``4 - gpa + hrs / 10000``."""
    df = applicants(spark, tables_dir).na.drop("any", subset=["gpa", "hrs", "risk"])
    scored = df.select(
        (F.lit(4.0) - F.col("gpa") + F.col("hrs") / 10000.0).alias("score"),
        F.when(F.col("risk") == "high", 1.0).otherwise(0.0).alias("label"),
    )
    return curves.binned_roc(curves.Thresholds(scored), max_points)


@job
def applicant_gpa_logistic(spark: SparkSession, tables_dir: str, reg: float = 0.1) -> DataFrame:
    """Converged ridge logistic regression of high risk on gpa alone.

    The label is the risk index (the rarer value is 1); the penalty is on the
    standardised weight, so the objective is strictly convex with one answer.
    """
    df = applicants(spark, tables_dir).where(F.col("gpa").isNotNull() & F.col("risk").isNotNull())
    labelled = indexer(["risk"], ["label"]).fit(df).transform(df)
    model = fit_logistic(labelled, ["gpa"], "label", reg=reg, l1_ratio=0.0, max_iter=EXACT_MAX_ITER, tol=EXACT_TOL)
    return coefficients(spark, model, ["gpa"])


@job
def applicant_monthly_drift(spark: SparkSession, tables_dir: str, baseline_until: str = "2026-04-01") -> DataFrame:
    """How far each month's applications have moved from those before ``baseline_until``, feature by feature."""
    made = F.col("applied_at").cast("date")
    df = applicants(spark, tables_dir).where(made.isNotNull())
    df = df.withColumn("month", F.when(made >= F.lit(baseline_until).cast("date"), F.trunc(made, "month")))
    return stability_index(df, "month", ["gender", "major"], ["age", "gpa", "hrs"])


@job
def applicant_history_features(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """What was known of an application's major when it was made, from applications received in the ``days`` before.

    Gives the number of those applications, the share of high risk among those
    with a risk, and their mean grade point average.  Grades count to
    ten decimals; infinite grades are left out.
    """
    gpa = F.when(~F.isnan("gpa"), F.col("gpa")).try_cast("decimal(28,12)")
    known = {
        "n_history": F.lit(1),
        "n_risk": F.col("risk").isNotNull().cast("int"),
        "n_high": F.coalesce((F.col("risk") == "high").cast("int"), F.lit(0)),
        "n_gpa": gpa.isNotNull().cast("int"),
        "sum_gpa": gpa,
    }
    rows = applicants(spark, tables_dir).select("obs", "major", "gpa", "risk", "applied_at", "received_at")
    found = totals_before(rows, "major", "applied_at", "received_at", days * 86_400_000_000, known)
    return found.select(
        "obs",
        "applied_at",
        F.col("n_history").cast("long").alias("n_history"),
        F.try_divide("n_high", "n_risk").alias("high_share"),
        F.try_divide(F.col("sum_gpa").cast("double"), "n_gpa").alias("mean_gpa"),
    )


# SQL stating the exact results of the jobs above (checks, not used by the jobs).
LEVELS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c} AS level, count(*) AS n FROM applicants GROUP BY {c}" for c in CATEGORY_COLUMNS
)
CATEGORY_INDEX_SQL = f"""WITH levels AS ({LEVELS_SQL})
SELECT feature, level, n, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, level) - 1 AS DOUBLE) AS index
FROM levels WHERE level IS NOT NULL"""
KEYED_SPLIT_SQL = """SELECT obs, CASE WHEN ('0x' || substr(md5('42:' || CAST(obs AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.7
  THEN 'train' ELSE 'test' END AS side FROM applicants"""
ASSEMBLED_FEATURES_SQL = """WITH complete AS (
  SELECT * FROM applicants WHERE gender IS NOT NULL AND major IS NOT NULL AND age IS NOT NULL
    AND gpa IS NOT NULL AND hrs IS NOT NULL AND risk IS NOT NULL
), g AS (
  SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS gi FROM complete GROUP BY gender
), m AS (
  SELECT major, row_number() OVER (ORDER BY count(*) DESC, major) - 1 AS mi FROM complete GROUP BY major
)
SELECT obs, [CAST(gi AS DOUBLE), CAST(mi AS DOUBLE), CAST(age AS DOUBLE), gpa, hrs] AS features,
  ['gender_index', 'major_index', 'age', 'gpa', 'hrs'] AS feature_names
FROM complete JOIN g USING (gender) JOIN m USING (major)"""
_GPA_CURVE_SQL = """s AS (
  SELECT 4 - gpa AS score, CASE WHEN risk = 'high' THEN 1 ELSE 0 END AS y FROM applicants
  WHERE gpa IS NOT NULL AND risk IS NOT NULL
), c AS (
  SELECT score, CAST(sum(y) AS DOUBLE) AS p, CAST(sum(1 - y) AS DOUBLE) AS n FROM s GROUP BY score
), r AS (
  SELECT score, p, n, sum(p) OVER (ORDER BY score DESC) AS tp, sum(n) OVER (ORDER BY score DESC) AS fp,
    row_number() OVER (ORDER BY score DESC) AS rk FROM c
), t AS (SELECT sum(p) AS tot_p, sum(n) AS tot_n, count(*) AS d FROM c)"""
GPA_ROC_CURVE_SQL = f"""WITH {_GPA_CURVE_SQL}
SELECT 0 AS point, 0.0 AS fpr, 0.0 AS tpr
UNION ALL SELECT CAST(rk AS INTEGER), fp / tot_n, tp / tot_p FROM r, t
UNION ALL SELECT CAST(d + 1 AS INTEGER), 1.0, 1.0 FROM t"""
GPA_AUC_SQL = f"""WITH {_GPA_CURVE_SQL}
SELECT CAST(max(tot_p) AS BIGINT) AS n_pos, CAST(max(tot_n) AS BIGINT) AS n_neg,
  sum(n * (tp - p / 2.0)) / (max(tot_p) * max(tot_n)) AS auc FROM r, t"""
GPA_PR_CURVE_SQL = f"""WITH {_GPA_CURVE_SQL}
SELECT 0 AS point, 0.0 AS recall, tp / (tp + fp) AS precision FROM r WHERE rk = 1
UNION ALL SELECT CAST(rk AS INTEGER), tp / tot_p, tp / (tp + fp) FROM r, t"""
GPA_THRESHOLD_METRICS_SQL = f"""WITH {_GPA_CURVE_SQL}, m AS (
  SELECT score, tp / (tp + fp) AS precision, tp / tot_p AS recall FROM r, t
)
SELECT score AS threshold, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m"""
# Newton's method on the ridge objective, run well past convergence; the
# objective is strictly convex, so this is its unique minimiser.
GPA_LOGISTIC_SQL = """WITH RECURSIVE data AS (
  SELECT gpa AS x, CASE WHEN risk = (
      SELECT risk FROM applicants WHERE gpa IS NOT NULL AND risk IS NOT NULL
      GROUP BY risk ORDER BY count(*) ASC, risk DESC LIMIT 1) THEN 1.0 ELSE 0.0 END AS y
  FROM applicants WHERE gpa IS NOT NULL AND risk IS NOT NULL
), pen AS (SELECT 0.1 * var_samp(x) AS l FROM data),
newton(it, c, w) AS (
  SELECT 0, CAST(0.0 AS DOUBLE), CAST(0.0 AS DOUBLE)
  UNION ALL
  SELECT it + 1,
    c - (hww * gc - hcw * gw) / (hcc * hww - hcw * hcw),
    w - (hcc * gw - hcw * gc) / (hcc * hww - hcw * hcw)
  FROM (
    SELECT it, c, w,
      avg(p - y) AS gc, avg((p - y) * x) + max(l) * w AS gw,
      avg(p * (1 - p)) AS hcc, avg(p * (1 - p) * x) AS hcw, avg(p * (1 - p) * x * x) + max(l) AS hww
    FROM (SELECT it, c, w, x, y, 1 / (1 + exp(-(c + w * x))) AS p FROM newton, data WHERE it < 40) s, pen
    GROUP BY it, c, w
  ) g
)
SELECT 'intercept' AS term, c AS estimate FROM newton WHERE it = 40
UNION ALL SELECT 'gpa', w FROM newton WHERE it = 40"""
MONTHLY_DRIFT_SQL = """WITH r AS (
  SELECT applied_at < TIMESTAMP '2026-04-01' AS base, CAST(date_trunc('month', applied_at) AS DATE) AS month, *
  FROM applicants WHERE applied_at IS NOT NULL
), num AS (
  SELECT base, month, 'age' AS feature, CAST(age AS DOUBLE) AS v FROM r
  UNION ALL SELECT base, month, 'gpa', CASE WHEN NOT isnan(gpa) THEN gpa END FROM r
  UNION ALL SELECT base, month, 'hrs', CASE WHEN NOT isnan(hrs) THEN hrs END FROM r
), c AS (
  SELECT feature, v, sum(count(*)) OVER (PARTITION BY feature ORDER BY v) AS cum, sum(count(*)) OVER (PARTITION BY feature) AS total
  FROM num WHERE base AND v IS NOT NULL GROUP BY feature, v
), bounds AS (
  SELECT DISTINCT feature, b FROM (
    SELECT feature, i, min(v) AS b FROM c, range(1, 10) t(i) WHERE 10 * cum >= i * total GROUP BY feature, i)
), places AS (
  SELECT n.feature, n.v, count(b) AS place FROM (SELECT DISTINCT feature, v FROM num WHERE v IS NOT NULL) n
  LEFT JOIN bounds ON bounds.feature = n.feature AND b < n.v GROUP BY n.feature, n.v
), binned AS (
  SELECT base, month, feature, coalesce('=' || place, 'null') AS bin FROM num LEFT JOIN places USING (feature, v)
  UNION ALL SELECT base, month, 'gender', coalesce('=' || gender, 'null') FROM r
  UNION ALL SELECT base, month, 'major', coalesce('=' || major, 'null') FROM r
), q AS (
  SELECT feature, bin, count(*) / CAST(sum(count(*)) OVER (PARTITION BY feature) AS DOUBLE) AS q FROM binned WHERE base GROUP BY feature, bin
), m AS (
  SELECT month, feature, bin, count(*) AS n FROM binned WHERE NOT base GROUP BY month, feature, bin
), t AS (SELECT month, feature, CAST(sum(n) AS BIGINT) AS n_rows FROM m GROUP BY month, feature
), both_bins AS (
  SELECT month, feature, n_rows, bin FROM t JOIN q USING (feature)
  UNION SELECT month, feature, n_rows, bin FROM t JOIN m USING (month, feature)
), shares AS (
  SELECT month, feature, n_rows, greatest(coalesce(n / CAST(n_rows AS DOUBLE), 0), 0.0001) AS p, greatest(coalesce(q, 0), 0.0001) AS q
  FROM both_bins LEFT JOIN m USING (month, feature, bin) LEFT JOIN q USING (feature, bin)
)
SELECT month, feature, n_rows, sum((p - q) * ln(p / q)) AS drift FROM shares GROUP BY month, feature, n_rows"""
HISTORY_FEATURES_SQL = """WITH a AS (SELECT row_number() OVER () AS i, * FROM applicants)
SELECT a.obs, a.applied_at, count(h.i) AS n_history,
  count(*) FILTER (WHERE h.risk = 'high') / CAST(nullif(count(h.risk), 0) AS DOUBLE) AS high_share,
  avg(h.gpa) FILTER (WHERE NOT isnan(h.gpa)) AS mean_gpa
FROM a LEFT JOIN a h ON h.major = a.major AND h.received_at < a.applied_at AND h.received_at >= a.applied_at - INTERVAL 30 DAY
GROUP BY a.i, a.obs, a.applied_at"""
