"""Null-aware aggregate expressions used by the duplicate and discrepancy audits.

Spark's ``count_distinct`` skips NULL and several of them plan an ``Expand`` with an extra
shuffle.  The audits need "a blank answer disagrees with a filled one, two blanks agree"
for dozens of columns at once, so they use three plain aggregates per column instead,
which all combine map-side and need one shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def disagreement_flag(column: str) -> Column:
    """True when the group holds two different values of ``column``.

    NULL counts as a value: NULL vs 1 differs, NULL vs NULL agrees.  Text compares exactly.
    """
    c = F.col(column)
    values_differ = ~F.min(c).eqNullSafe(F.max(c))
    filled = F.count(c)
    mixed_null = (filled > 0) & (filled < F.count(F.lit(1)))
    return values_differ | mixed_null


def flagged_names(flags: Sequence[tuple[str, Column]], when: Column | None = None) -> Column:
    """Array of the names whose flag is true, in the given order (NULL entries dropped)."""
    names = F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags]))
    if when is not None:
        names = F.when(when, names)
    return names


def ordered_distinct(entries: Column, field: str) -> Column:
    """Distinct values of ``field`` from an array of structs sorted by their first field,
    keeping first-seen order."""
    return F.array_distinct(F.transform(F.array_sort(entries), lambda e: e[field]))


def join_list(values: Column, sep: str = ", ") -> Column:
    """Join an array as text; NULL elements print as ``NA`` like the spreadsheet reports."""
    return F.array_join(F.transform(values, lambda v: v.cast("string")), sep, "NA")


def null_if_empty_count(names: Column) -> Column:
    """Size of a name array, NULL when the array is empty or NULL."""
    return F.when(F.size(names) > 0, F.size(names).cast("long"))


def null_if_empty_join(names: Column, sep: str = ", ") -> Column:
    """Names joined by ``sep``, NULL when there are none."""
    return F.when(F.size(names) > 0, F.array_join(names, sep))
