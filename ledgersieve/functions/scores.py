"""Column expressions for classifier scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_EPSILON = 0.000001
F1_EPSILON = 1e-10


def clip_scores(score: Column | str) -> Column:
    """Clip a non-null score to lie strictly between 0 and 1."""
    return F.least(F.greatest(score, F.lit(SCORE_EPSILON)), F.lit(1 - SCORE_EPSILON))


def f1_score(precision: Column, recall: Column) -> Column:
    """Return the harmonic mean of precision and recall, or 0 when both are 0."""
    return 2 * precision * recall / (precision + recall + F1_EPSILON)
