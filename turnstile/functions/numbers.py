"""Exact rounding of means computed from integer sums and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def half_up_ratio(numerator: str, denominator: str, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` decimals, as DOUBLE.

    Both arguments name non-negative 64-bit integer columns (sums and
    counts). The quotient is split into its whole part and remainder with
    integer division, so the rounding decision is exact: a mean such as 0.575
    never rounds the wrong way because of binary doubles, and large sums keep
    all their digits. The result is the double nearest to the exactly rounded
    decimal. A zero or null denominator gives null.
    """
    n, d = _ident(numerator), _ident(denominator)
    unit = 10**scale
    whole = f"(CAST({n} AS BIGINT) div CAST({d} AS BIGINT))"
    rest = f"(CAST({n} AS BIGINT) - {whole} * CAST({d} AS BIGINT))"
    # Digits after the point, rounded half up: floor((2 * unit * rest + d) / (2 * d)).
    digits = (
        f"((CAST({rest} AS DECIMAL(38,0)) * {2 * unit} + CAST({d} AS DECIMAL(38,0)))"
        f" div (CAST({d} AS DECIMAL(38,0)) * 2))"
    )
    exact = (
        f"(CAST({whole} AS DECIMAL(38,{scale})) + CAST({digits} AS DECIMAL(38,{scale})) / {unit})"
    )
    return F.expr(f"CASE WHEN {d} > 0 THEN CAST({exact} AS DOUBLE) END")


def avg_half_up(total: str, count: str, scale: int = 2) -> Column:
    """Mean from a summed part and a row count, rounded half up (``avg2``)."""
    return half_up_ratio(total, count, scale)
