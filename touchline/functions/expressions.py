"""Column expressions shared by the models and reports.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_outcome(scored: str | Column, conceded: str | Column) -> Column:
    """'W' when scored > conceded, 'L' when less, otherwise 'D'.

    A NULL on either side fails both comparisons and so gives 'D'.
    """
    s, c = col(scored), col(conceded)
    return F.when(s > c, F.lit("W")).when(s < c, F.lit("L")).otherwise(F.lit("D"))


def result_points(result: str | Column, win: int = 3, draw: int = 1) -> Column:
    """League points for a W/D/L letter."""
    r = col(result)
    return F.when(r == "W", F.lit(win)).when(r == "D", F.lit(draw)).otherwise(F.lit(0)).cast("bigint")


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """True division in double precision; NULL for a zero or NULL divisor."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def round_half_up(x: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero, as round(x*10^d)/10^d.

    Scaling first keeps the result identical to rounding the scaled double,
    which differs from ``round(x, d)`` on values such as 0.575.
    """
    scale = float(10 ** digits)
    return F.round(col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def pct(num: str | Column, den: str | Column) -> Column:
    """Percentage to one decimal: divide, then multiply by 100, then round."""
    return round_half_up(safe_divide(num, den) * F.lit(100.0), 1)


def weighted_score(weights: dict[str, float]) -> Column:
    """Weighted sum of columns; NULL if any term is NULL.

    Whole weights keep whole-number arithmetic; fractional weights (Python
    floats) switch the sum to double, never to decimal.
    """
    terms = [col(name) * F.lit(w) for name, w in weights.items()]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def report_int(x: str | Column) -> Column:
    """A whole count as a 32-bit report integer, rounding halves to even first."""
    return F.bround(col(x)).cast("int")

