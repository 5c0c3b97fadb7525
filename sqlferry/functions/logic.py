"""Helpers for combining boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Check = tuple[str, Column]
"""A ``(label, condition)`` pair."""


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def is_one_of(value: Column, candidates: Collection[object]) -> Column:
    """Test membership like ``isin``, except that a ``None`` candidate matches null."""
    is_match = value.isin(
        [candidate for candidate in candidates if candidate is not None]
    )
    return is_match | value.isNull() if None in candidates else is_match


def first_matching_label(checks: Iterable[Check]) -> Column:
    """Return the label of the first matching check, or null if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in checks],
        F.lit(None).cast("string"),
    )


def all_matching_labels(checks: Iterable[Check]) -> Column:
    """Return the labels of all matching checks as an array, in input order."""
    labels = [F.when(condition, label).otherwise("") for label, condition in checks]
    return F.array_remove(F.array(*labels).cast("array<string>"), "")
