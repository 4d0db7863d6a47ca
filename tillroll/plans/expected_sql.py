"""Shared fragments for the DuckDB SQL of the expected result kept beside each job.

That SQL states what a job returns in an independent engine; the
tests run it over the same Parquet tables (registered as views under their
table names) and compare with the Spark result.
"""

from __future__ import annotations


def pct_sql(part: str, total: str) -> str:
    """DuckDB: 100 * part / total, half away from zero to two decimals, exact.

    Works on integer cents with floor division, like ``percent_of``.
    """
    p = f"CAST(({part}) * 100 AS HUGEINT)"
    t = f"CAST(({total}) * 100 AS HUGEINT)"
    q = f"((abs({p}) * 20000 + abs({t})) // (2 * abs({t})))"
    return (
        f"CASE WHEN ({total}) IS NULL OR ({total}) = 0 OR ({part}) IS NULL THEN NULL "
        f"ELSE CAST(CAST(sign({p}) * sign({t}) * {q} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(12,2)) END"
    )
