"""Drift statistics and delays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def mean_shift(mean: str | Column, target: str | Column, sigma: str | Column) -> Column:
    """``|mean - target| / sigma``; null when sigma is 0 or any input is null."""
    return F.try_divide(F.abs(col_of(mean) - col_of(target)), col_of(sigma))


def sigma_ratio(std: str | Column, sigma: str | Column) -> Column:
    """``std / sigma``; null when sigma is 0 or any input is null."""
    return F.try_divide(col_of(std), col_of(sigma))


def delay_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))
