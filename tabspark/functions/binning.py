"""Binning and scoring expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamped_floor(c: str | Column, lo: int = 0, hi: int = 9) -> Column:
    """``floor(x)`` limited to ``lo..hi``; null stays null.

    With edges -inf, 1, ..., 9, inf this is the left-closed bin index, so a
    rating of 10.0 lands in bin 9.
    """
    x = _col(c)
    return F.when(x.isNotNull(), F.least(F.greatest(F.floor(x), F.lit(lo)), F.lit(hi)).cast("int"))


def bin_labels(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the left-closed bin ``[edges[i], edges[i+1])`` holding the value.

    Values below the first edge, and null, give null.  The last edge may be
    ``float('inf')``.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    x = _col(c)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = x >= F.lit(lo)
        if hi != float("inf"):
            cond = cond & (x < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def threshold_score(c: str | Column, thresholds: Sequence[tuple[float, int]], default: int = 1) -> Column:
    """Score from ordered ``(minimum, score)`` pairs, tried from the top.

    ``[(30, 5), (20, 4), (10, 3), (5, 2)]`` gives 5 at 30 or more, ..., and
    ``default`` below 5 or for null.
    """
    x = _col(c)
    expr = None
    for minimum, score in thresholds:
        cond = x >= F.lit(minimum)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(default)).cast("int")
