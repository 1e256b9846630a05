"""Helpers that write reference SQL (DuckDB dialect) for the marts.

The SQL texts beside each operator state what the operator returns, as an
independent check run by the tests. These helpers keep the exact-sum rule
of :mod:`farelane.functions.money` identical on both sides.
"""

from __future__ import annotations


def xsum(expr: str) -> str:
    """Sum of an amount: exact hundredths for two-decimal values, doubles for the rest."""
    ok = f"(abs({expr}) < 1e13 AND round(({expr}) * 100) / 100 = ({expr}))"
    base = f"(sum(CASE WHEN {ok} THEN round(({expr}) * 100)::BIGINT END)::DOUBLE / 100)"
    rest = f"sum(CASE WHEN NOT {ok} THEN ({expr}) END)"
    return f"(CASE WHEN {rest} IS NULL THEN {base} ELSE coalesce({base}, 0) + {rest} END)"


def xavg(expr: str) -> str:
    """Mean from the exact sum; NULL when no value is present."""
    return f"(CASE WHEN count({expr}) > 0 THEN {xsum(expr)} / count({expr}) END)"


def dow(ts: str) -> str:
    """Weekday number with 1 = Sunday, as Spark's ``dayofweek``."""
    return f"(dayofweek({ts}) + 1)::INT"


def level(index: str) -> str:
    """Volatility level from a coefficient of variation."""
    return (
        f"CASE WHEN {index} > 0.4 THEN 'HIGH' WHEN {index} > 0.2 THEN 'MEDIUM' "
        "ELSE 'LOW' END"
    )
