"""Evaluate an expensive expression once per row where Spark would recompute it at every use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown, so downstream filters read the column instead of recomputing it."""
    return explode(array(value))
