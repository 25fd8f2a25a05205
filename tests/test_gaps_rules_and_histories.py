"""Gap filling, class rules, histories and calibration against plain calculations.  Rows are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.operators.gaps import fit_joint_normal
from tessera.operators.rules import smallest_rules
from tessera.operators.timeline import totals_before
from tessera.plans import biopsies, credit
from tests.conftest import data_root


def log_likelihood(x: np.ndarray, mean: np.ndarray, covariance: np.ndarray) -> float:
    """Of all values present, row by row."""
    total = 0.0
    for row in x:
        o = ~np.isnan(row)
        if o.any():
            off, among = row[o] - mean[o], covariance[np.ix_(o, o)]
            total -= 0.5 * (np.linalg.slogdet(among)[1] + off @ np.linalg.solve(among, off))
    return total


def gappy(seed: int = 3, n: int = 300) -> np.ndarray:
    pick = np.random.default_rng(seed)
    x = pick.normal(size=(n, 4)) @ pick.normal(size=(4, 4)) * [1, 10, 0.1, 1000] + [5, 0, 1, -300]
    x[pick.random(x.shape) < 0.25] = np.nan
    x[0] = np.nan
    return x


def table_of(spark, x: np.ndarray):
    # Half of the gaps are null, half are NaN.
    rows = [(i, *[None if np.isnan(v) and (i + j) % 2 else float(v) for j, v in enumerate(r)]) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, d double")


def test_gaps_get_their_expected_value_under_the_likeliest_distribution(spark):
    x = gappy()
    table = table_of(spark, x)
    fit = fit_joint_normal(table, list("abcd"))
    best = log_likelihood(x, fit.mean, fit.covariance)
    size = np.sqrt(np.diag(fit.covariance))
    for i in range(4):
        for step in (1e-2, -1e-2):
            assert log_likelihood(x, fit.mean + step * size * np.eye(4)[i], fit.covariance) < best
        for j in range(i, 4):
            for step in (1e-2, -1e-2):
                moved = fit.covariance.copy()
                moved[i, j] = moved[j, i] = moved[i, j] + step * size[i] * size[j]
                assert log_likelihood(x, fit.mean, moved) < best
    found = {r.id: r for r in fit.fill(table).collect()}
    assert len(found) == len(x)
    for i, row in enumerate(x):
        o = ~np.isnan(row)
        expected = row.copy()
        expected[~o] = fit.mean[~o]
        if o.any():
            expected[~o] += fit.covariance[np.ix_(~o, o)] @ np.linalg.solve(fit.covariance[np.ix_(o, o)], row[o] - fit.mean[o])
        assert list(found[i])[1:5] == pytest.approx(expected, rel=1e-6) and found[i].n_filled == (~o).sum()
        assert all(a == b for a, b in zip(list(found[i])[1:5], row) if not np.isnan(b))


def test_gap_filling_of_odd_tables(spark):
    x = gappy(4)
    fill = lambda t: {r.id: r for r in fit_joint_normal(t, list("abcd")).fill(t).collect()}
    plain, scaled = fill(table_of(spark, x)), fill(table_of(spark, x * [1, 1, 250, 1]))
    assert all(list(scaled[i])[1:5] == pytest.approx(np.array(list(plain[i])[1:5]) * [1, 1, 250, 1], rel=1e-6) for i in plain)
    assert fill(table_of(spark, x[:0])) == {}
    # A constant column, one that follows from another, and one without any value.
    odd = x.copy()
    odd[:, 1] = np.where(np.isnan(odd[:, 1]), np.nan, 7)
    odd[:, 2], odd[:, 3] = 2 * x[:, 0], np.nan
    odd[5, 0], odd[5, 2] = np.nan, 3.0
    found = fill(table_of(spark, odd))
    assert all(r.b == pytest.approx(7) for r in found.values())
    assert found[5].a == pytest.approx(1.5, rel=1e-6)
    assert all(r.d is None or np.isnan(r.d) for r in found.values())


def test_biopsies_have_no_gaps_left(spark):
    folder = os.path.join(data_root(), "odd")
    found = biopsies.biopsy_gap_filling(spark, folder)
    gap = lambda c: F.col(c).isNull() | F.isnan(c)
    assert found.where(F.greatest(*[gap(c) for c in biopsies.MEASUREMENTS])).isEmpty()
    assert found.count() == spark.read.parquet(f"{folder}/biopsies.parquet").count()
    copies = spark.read.parquet(f"{folder}/biopsies.parquet").groupBy("sample_id", *biopsies.MEASUREMENTS).count().where("count > 1").select("sample_id")
    several = found.join(copies.distinct(), "sample_id").groupBy("sample_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.to_json(F.struct(*biopsies.MEASUREMENTS))).alias("forms"))
    assert several.where("n > 1 AND forms < n").count() == copies.distinct().count()


def all_rules(rows: list[tuple], n_marks: int, support: float, share: float) -> dict:
    """Every set of marks tried on every row, then the smallest kept."""
    told = {}
    for size in range(n_marks + 1):
        for marks in itertools.combinations(range(n_marks), size):
            held = [r[-1] for r in rows if all(r[m] == 1 for m in marks)]
            for c in set(held):
                n = held.count(c)
                smaller = any(k == c and set(m) < set(marks) for m, k in told)
                if n / len(rows) >= support and n / len(held) >= share and not smaller:
                    told[marks, c] = (n, n / len(held))
    return told


@pytest.mark.parametrize("seed,odds", [(1, 0.5), (2, 0.7), (3, 0.3)])
def test_smallest_rules_equal_trying_all_sets(spark, seed, odds):
    pick = random.Random(seed)
    rows = []
    for _ in range(300):
        marks = [int(pick.random() < odds) for _ in range(6)]
        rows.append((*marks, marks[0] + 2 * (marks[1] & marks[2]) if pick.random() < 0.95 else 4))
    table = spark.createDataFrame(rows, ", ".join([*(f"m{i} int" for i in range(6)), "kind int"]))
    found = smallest_rules(table, [f"m{i}" for i in range(6)], "kind", 0.03, 0.8).collect()
    got = {(tuple(int(m[1:]) for m in r.marks), r.kind): (r.n_rows, r.share) for r in found}
    assert got == all_rules(rows, 6, 0.03, 0.8) and len(got) == len(found) > 0
    # One class for nearly all rows: the empty set tells it.
    same = table.withColumn("kind", F.lit(9))
    assert [tuple(r) for r in smallest_rules(same, ["m0", "m1"], "kind").collect()] == [([], 9, 300, 1.0)]
    assert smallest_rules(table.limit(0), ["m0", "m1"], "kind").count() == 0


def test_history_of_a_key_that_spans_ranges(spark):
    pick = random.Random(5)
    rows = [(i, "big" if pick.random() < 0.6 else pick.choice(["a", "b", None]), pick.randrange(200), pick.randrange(200)) for i in range(800)]
    time = lambda c: F.timestamp_add("SECOND", F.col(c), F.lit("2024-01-01").cast("timestamp_ntz")).alias(c)
    table = spark.createDataFrame(rows + rows[:50], "i long, key string, at int, known int").select("i", "key", time("at"), time("known"))
    found = totals_before(table, "key", "at", "known", 40_000_000, {"n": F.lit(1), "s": F.col("i")}, ranges=6).select("i", "n", "s").collect()
    plain = lambda r: [q[0] for q in rows + rows[:50] if r[1] is not None and q[1] == r[1] and r[2] - 40 <= q[3] < r[2]]
    assert sorted(map(tuple, found)) == sorted((r[0], len(plain(r)), sum(plain(r))) for r in rows + rows[:50])


def closest_rising(p: list[float], y: list[float]) -> dict:
    """The non-decreasing function of p with the least squared error, by its formula of greatest lower and least upper means."""
    at = sorted(set(p))
    sums = [(sum(b for a, b in zip(p, y) if a == v), p.count(v)) for v in at]
    mean = lambda i, j: sum(s for s, _ in sums[i : j + 1]) / sum(n for _, n in sums[i : j + 1])
    return {v: max(min(mean(i, j) for j in range(k, len(at))) for i in range(k + 1)) for k, v in enumerate(at)}


def test_calibrated_risk_is_the_closest_rising_function(spark, tables_tiny):
    report = credit.credit_calibration_report(spark, tables_tiny)
    rows = credit.mark_seen(report.model, credit.complete(credit.applicants(spark, tables_tiny))).where("seen")
    middle = rows.where("applied_at >= '2026-04-01' AND applied_at < '2026-05-16'")
    used = report.model.transform(middle).select(credit.positive_probability().alias("p"), "label", "calibrated").collect()
    expected = closest_rising([r.p for r in used], [r.label for r in used])
    assert all(r.calibrated == pytest.approx(expected[r.p]) for r in used) and len(used) > 30
    knots = sorted(expected)
    scored = report.scored.collect()
    assert [r.calibrated for r in scored] == pytest.approx(np.interp([r.probability for r in scored], knots, [expected[k] for k in knots]))
    again = PipelineModel.load(report.model_path).transform(rows.where("applied_at >= '2026-05-16'")).select("obs", "calibrated").collect()
    assert sorted(again) == sorted(report.scored.select("obs", "calibrated").collect())
    errors = report.errors.first()
    assert errors.calibrated == pytest.approx(np.mean([(r.calibrated - r.label) ** 2 for r in scored]))
