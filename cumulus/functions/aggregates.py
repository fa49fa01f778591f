"""Aggregate column expressions with the feed's two kinds of sum.

Grouped totals are *strict*: one missing cell makes the total missing, and
a group with no cells has no total. Summary totals *skip* missing cells and
give 0 when nothing is left. Plain `F.sum` is neither, so every total in
the library goes through one of these. All of them are ordinary
declarative aggregates, so Spark runs them as partial + final aggregates
with a map-side combine before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: str | Column, where: Column | None = None) -> Column:
    """Sum that is null if any contributing value is null or none exist.

    With `where`, only rows satisfying it contribute (a conditional sum),
    which lets one pass compute one total per outcome side by side.
    """
    x = _col(c)
    if where is None:
        return F.when(F.count(F.lit(1)) == F.count(x), F.sum(x))
    contributing = F.count(F.when(where, F.lit(1)))
    return F.when((contributing > 0) & (contributing == F.count(F.when(where, x))),
                  F.sum(F.when(where, x)))


def skip_null_sum(c: str | Column, where: Column | None = None) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    x = _col(c) if where is None else F.when(where, _col(c))
    return F.coalesce(F.sum(x), F.lit(0).cast("bigint"))


def outcome_is(outcome: str) -> Column:
    return F.col("outcome") == F.lit(outcome)
