"""Multiset (bag) arithmetic on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _count_of(arr: Column, value: Column) -> Column:
    return F.size(F.filter(arr, lambda y: y == value))


def bag_overlap(a: Column, b: Column) -> Column:
    """Sum, over the distinct values present in both arrays, of the smaller count.

    0 when either array is null. Meant for short arrays such as author lists;
    neighbour overlaps of graph vertices are computed with joins instead.
    """
    overlap = F.aggregate(
        F.array_intersect(a, b),
        F.lit(0),
        lambda acc, x: acc + F.least(_count_of(a, x), _count_of(b, x)),
    )
    return F.when(a.isNull() | b.isNull(), F.lit(0)).otherwise(overlap)


def distinct_size(arr: Column) -> Column:
    """Number of distinct values in an array."""
    return F.size(F.array_distinct(arr))


def with_value(value: Column, body) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def value_counts(values: Column) -> Column:
    """Map from each distinct value of an array without nulls to how often it occurs."""

    def counted(ordered: Column) -> Column:
        # Outside the array get() is null, so the first value starts a run and an empty array has none.
        places = F.sequence(F.lit(0), F.array_size(ordered) - 1)
        starts = F.filter(places, lambda i: ~F.get(ordered, i).eqNullSafe(F.get(ordered, i - 1)))
        return with_value(starts, lambda found: F.map_from_arrays(
            F.transform(found, lambda i: F.get(ordered, i)),
            F.transform(found, lambda i, run: F.coalesce(F.get(found, run + 1), F.size(ordered)) - i),
        ))

    return with_value(F.sort_array(values), counted)
