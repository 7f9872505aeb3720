"""Aggregate expressions shared by the profiles and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCORE_SCALE = 1e8


def total(value: str, where: str = "true") -> Column:
    """Sum the non-null values in rows matching ``where``, returning 0 if there are none."""
    return F.expr(f"coalesce(sum(if({where}, {value}, NULL)), 0)")


def sum_scores(score: str, where: str = "true") -> Column:
    """Sum risk scores in fixed point so that row order cannot affect downstream rounding."""
    return F.expr(
        f"sum(rint({score} * {_SCORE_SCALE}D)) FILTER (WHERE {where}) / {_SCORE_SCALE}D"
    )


def round_to_four_decimals(value: Column) -> Column:
    """Round to four decimal places using half-even rounding."""
    return F.rint(value * 10000.0) / 10000.0
