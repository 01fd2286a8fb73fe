"""Metric definitions for views, likes and click-through rate (CTR)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values logged by the app. Matching is case- and whitespace-sensitive.
VIEW, LIKE = "view", "like"
IOS, ANDROID = "iOS", "Android"


def is_view() -> Column:
    """Return whether a feed row is a view."""
    return F.col("action") == VIEW


def is_like() -> Column:
    """Return whether a feed row is a like."""
    return F.col("action") == LIKE


def action_counts() -> list[Column]:
    """Return aggregates that count ``views`` and ``likes`` over feed rows."""
    return [F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")]


def totals(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def ctr() -> Column:
    """Return ``likes / views``, or null if there are no views."""
    return F.try_divide("likes", "views")


def pooled_ctr() -> Column:
    """Return total likes over total views, which weights heavy users more than mean CTR does."""
    return F.try_divide(F.sum("likes"), F.sum("views"))


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even in floating point: scale, round to an integer, then scale back.

    ``F.bround`` uses the number's decimal representation and breaks some ties differently.
    """
    return F.rint(value * 10**digits) / 10**digits


def ctr_percent() -> Column:
    """Return CTR as a percentage with two decimals, as shown in monitoring."""
    return round_half_even(ctr() * 100, 2)
