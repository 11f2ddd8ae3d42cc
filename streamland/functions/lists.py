"""Comma-joined lists: splitting, set union and the two list merges.

Profiles store their active days as one comma-joined string. These helpers
turn such strings into arrays and back without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEP = ","


def split_keep_inner(s: Column, sep: str = SEP) -> Column:
    """Split on ``sep`` and drop trailing empty fields, keeping inner ones.

    ``'a,,b,,'`` gives ``['a', '', 'b']``. The empty string gives ``['']``.
    """
    return F.split(F.regexp_replace(s, "[" + sep + r"]+\z", ""), sep)


def list_members(s: Column, sep: str = SEP) -> Column:
    """Non-empty members of a joined list; an empty array for null or ''."""
    parts = F.split(F.coalesce(s, F.lit("")), sep)
    return F.filter(parts, lambda x: x != "")


def join_set(arr: Column, sep: str = SEP) -> Column:
    """Distinct members in ascending (character code) order, joined; '' if none."""
    return F.array_join(F.array_sort(F.array_distinct(arr)), sep)


def merge_lists_distinct(s1: Column, s2: Column, sep: str = SEP) -> Column:
    """Sorted set union of two joined lists; empty members dropped.

    Null when both sides are null; a null side counts as empty otherwise.
    Commutative, associative and idempotent.
    """
    union = F.concat(list_members(s1, sep), list_members(s2, sep))
    return F.when(s1.isNull() & s2.isNull(), F.lit(None).cast("string")).otherwise(
        join_set(union, sep)
    )


def merge_lists_all(s1: Column, s2: Column, sep: str = SEP) -> Column:
    """Merge two joined lists keeping duplicates (the legacy merge's behaviour).

    A null side passes the other through untouched. Otherwise the text
    ``s1 + sep + s2`` is split (trailing empty fields dropped), sorted by
    character code and joined again: ``'b,a'`` and ``'a,c'`` give
    ``'a,a,b,c'``; ``''`` and ``'a'`` give ``',a'``.
    """
    joined = F.concat(s1, F.lit(sep), s2)
    merged = F.array_join(F.array_sort(split_keep_inner(joined, sep)), sep)
    return F.when(s1.isNull(), s2).when(s2.isNull(), s1).otherwise(merged)
