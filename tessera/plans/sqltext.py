"""Builders for check SQL that states a job's exact result.

The SQL is plain, portable SQL over the job's input tables registered as
views under their own names (it is written for DuckDB).  It is a check of the
Spark jobs, never used by them: each job module keeps the SQL of its jobs as
module constants beside the job code, and the test suite compares the two.
"""

from __future__ import annotations

from typing import Sequence

# A plain decimal number (optional minus sign, digits, optional fraction), as a full-match regex.
DECIMAL_RE = r"-?[0-9]+(\.[0-9]+)?"


def all_decimal(list_expr: str) -> str:
    return f"list_bool_and(list_transform({list_expr}, lambda x: regexp_full_match(x, '{DECIMAL_RE}')))"


def column_stats_sql(source: str, cols: Sequence[str], by: Sequence[str] = (), feature_col: str = "feature", with_position: bool = False) -> str:
    """Mean, sample variance (0 for one row) and non-zero count per column, stacked."""
    group = ", ".join(by)
    parts = []
    for i, c in enumerate(cols):
        keys = f"{group}, " if by else ""
        pos = f"CAST({i + 1} AS INTEGER) AS position, " if with_position else ""
        parts.append(
            f"SELECT {keys}'{c}' AS {feature_col}, {pos}count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
            f"CASE WHEN count({c}) > 1 THEN var_samp(CAST({c} AS DOUBLE)) WHEN count({c}) = 1 THEN 0.0 END AS variance, "
            f"count(*) FILTER (WHERE {c} <> 0) AS nonzeros FROM {source}" + (f" GROUP BY {group}" if by else "")
        )
    return "\nUNION ALL\n".join(parts)


def correlation_sql(source: str, cols: Sequence[str]) -> str:
    """Pearson correlation of every ordered pair, 1 on the diagonal, NaN for a constant column."""
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                expr = "1.0 + 0 * count(*)"
            else:
                va, vb = f"var_samp(CAST({a} AS DOUBLE))", f"var_samp(CAST({b} AS DOUBLE))"
                expr = (
                    f"CASE WHEN {va} > 0 AND {vb} > 0 THEN covar_samp(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) "
                    f"/ sqrt({va} * {vb}) ELSE CAST('NaN' AS DOUBLE) END"
                )
            parts.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST({expr} AS DOUBLE) AS corr FROM {source}")
    return "\nUNION ALL\n".join(parts)


def with_source(ctes: str, body: str) -> str:
    """Prefix ``body`` with a WITH clause."""
    return f"WITH {ctes}\n{body}"
