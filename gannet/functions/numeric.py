"""Numeric and labelling column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed-point type used to total money: exact to 1/10000, so totals do not
# depend on partitioning or summation order.
MONEY = T.DecimalType(18, 4)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a money column (nulls skipped; null when all are null)."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def exact_total(c: Column | str) -> Column:
    """``exact_sum`` with an all-null or empty group giving 0."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values from the exact total; null when none."""
    col = _col(c)
    return F.try_divide(F.sum(col.cast(MONEY)).cast("double"), F.count(col).cast("double"))


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` with a zero or missing denominator (or numerator) giving 0.0."""
    return F.coalesce(F.try_divide(_col(a).cast("double"), _col(b).cast("double")), F.lit(0.0))


def to_flag(c: Column | str) -> Column:
    """Boolean from true/false text or a number (non-zero is true)."""
    col = _col(c)
    return F.coalesce(col.try_cast("boolean"), col.try_cast("double") != 0)


def size_bucket(c: Column | str, edges: list[float], labels: list[str]) -> Column:
    """Right-closed bins ``[edges[0], edges[1]], (edges[1], edges[2]], ...``; outside gives null."""
    col = _col(c)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = (col >= lo) & (col <= hi) if i == 0 else (col > lo) & (col <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def late_label(actual: Column | str, promised: Column | str) -> Column:
    """1 when ``actual`` is strictly after ``promised``; 0 otherwise, also when either is null."""
    return F.when(_col(actual) > _col(promised), 1).otherwise(0)


def level(score: Column | str) -> Column:
    """Game level: Hard from 100 points, Medium from 50, else Easy."""
    s = _col(score)
    return F.when(s >= 100, "Hard").when(s >= 50, "Medium").otherwise("Easy")
