"""Class-score arrays: softmax, arg-max and per-class helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def softmax(z: Column) -> Column:
    """exp(z - max z) / sum: stable for any logits (1000, 1001, 1002 included)."""
    m = F.array_max(z)
    e = F.transform(z, lambda x: F.exp(x - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def argmax(p: Column) -> Column:
    """Index of the largest element; the lowest index wins a tie."""
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def add_arrays(a: Column, b: Column) -> Column:
    """Element-wise a + b, with a missing ``b`` read as zeros."""
    return F.transform(a, lambda x, i: x + F.coalesce(F.get(b, i), F.lit(0.0)))


def scale(a: Column, factor: Column) -> Column:
    return F.transform(a, lambda x: x * factor)


def abs_max(a: Column) -> Column:
    """The largest absolute value in the array."""
    return F.array_max(F.transform(a, lambda x: F.abs(x)))


def sum_squares(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x)
