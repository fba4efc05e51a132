"""Duplicate and discrepancy audits over any flat form table.

An audit groups rows by a business key and reports, per key, how many rows it holds,
which ids they carry (as counts and as ordered lists) and which compared columns
disagree.  Summary and discrepancies are fused into one aggregation: one scan, one
map-side partial aggregate, one shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.aggregates import (disagreement_flag, flagged_names, join_list,
                                           null_if_empty_count, null_if_empty_join,
                                           ordered_distinct)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


@dataclass(frozen=True)
class IdList:
    """An id column reported per key as a distinct count and an ordered text list."""
    column: str
    count_name: str
    list_name: str


@dataclass(frozen=True)
class AuditSpec:
    """What an audit groups by, which ids it lists and which columns it compares.

    ``order`` sorts the id lists (first-seen order of each distinct value).
    ``flag_when`` is an optional SQL condition over the key columns; keys failing it
    never report discrepancies (for example rows without a room number).
    """
    keys: tuple[str, ...]
    order: str
    id_lists: tuple[IdList, ...]
    compare: tuple[str, ...] = ()
    flag_when: str | None = None
    count_name: str = "submissions"


def _grouped(df: DataFrame, spec: AuditSpec, with_flags: bool) -> DataFrame:
    entry = F.struct(_q(spec.order).alias("o"),
                     *[_q(ids.column).alias(f"v{i}") for i, ids in enumerate(spec.id_lists)])
    aggs = [F.count(F.lit(1)).alias(spec.count_name), F.collect_set(entry).alias("__ids")]
    if with_flags:
        aggs += [disagreement_flag(c).alias(f"__f{i}") for i, c in enumerate(spec.compare)]
    return df.groupBy(*[_q(k) for k in spec.keys]).agg(*aggs)


def _id_columns(spec: AuditSpec) -> tuple[list[Column], list[Column]]:
    lists = [ordered_distinct(F.col("__ids"), f"v{i}").alias(f"__l{i}")
             for i in range(len(spec.id_lists))]
    final = []
    for i, ids in enumerate(spec.id_lists):
        values = F.col(f"__l{i}")
        final += [F.size(values).cast("long").alias(ids.count_name),
                  join_list(values).alias(ids.list_name)]
    return lists, final


def duplicate_summary(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Per key, singletons included: row count and the distinct ids as count and list."""
    lists, final = _id_columns(spec)
    grouped = _grouped(df, spec, with_flags=False)
    return (grouped.select(*[_q(k) for k in spec.keys], spec.count_name, *lists)
                   .select(*[_q(k) for k in spec.keys], spec.count_name, *final))


def duplicate_audit(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """The summary plus ``col_discrep_count`` and ``col_discrep``.

    ``col_discrep`` names the compared columns that disagree within the key, in
    ``spec.compare`` order, joined by ", "; both columns are NULL when none disagree.
    """
    lists, final = _id_columns(spec)
    grouped = _grouped(df, spec, with_flags=True)
    when = F.expr(spec.flag_when) if spec.flag_when else None
    names = flagged_names([(c, F.col(f"__f{i}")) for i, c in enumerate(spec.compare)], when)
    staged = grouped.select(*[_q(k) for k in spec.keys], spec.count_name, *lists,
                            names.alias("__names"))
    return staged.select(*[_q(k) for k in spec.keys], spec.count_name, *final,
                         null_if_empty_count(F.col("__names")).alias("col_discrep_count"),
                         null_if_empty_join(F.col("__names")).alias("col_discrep"))


def summary_columns(audit: DataFrame) -> DataFrame:
    """The audit without its discrepancy columns (the plain duplicate summary report)."""
    return audit.drop("col_discrep_count", "col_discrep")


def audit_counts(df: DataFrame, spec: AuditSpec, ids: IdList | None = None) -> DataFrame:
    """The audit's numbers without its id lists: per key the rows, the distinct values of
    ``ids`` and ``col_discrep_count``.  No list of a key's ids is ever gathered, so a key may
    hold any share of the rows."""
    aggs = [F.count(F.lit(1)).alias(spec.count_name)]
    if ids:
        null_id = F.max(_q(ids.column).isNull().cast("long"))
        aggs.append((F.count_distinct(_q(ids.column)) + null_id).alias(ids.count_name))
    aggs += [disagreement_flag(c).alias(f"__f{i}") for i, c in enumerate(spec.compare)]
    grouped = df.groupBy(*[_q(k) for k in spec.keys]).agg(*aggs)
    differing = sum((F.col(f"__f{i}").cast("long") for i in range(len(spec.compare))), F.lit(0))
    reported = differing > 0
    if spec.flag_when:
        reported = reported & F.expr(spec.flag_when)
    return grouped.select(*[_q(k) for k in spec.keys], spec.count_name,
                          *([ids.count_name] if ids else []),
                          F.when(reported, differing.cast("long")).alias("col_discrep_count"))


def answer_cells(df: DataFrame, keys: Sequence[str], compare: Sequence[str],
                 *more: Column) -> DataFrame:
    """Rows counted per key, compared column and distinct value (as text, NULL is one), with
    further aggregates ``more``.  Counting starts before the shuffle."""
    cells = df.select("*", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).cast("long").alias("position"),
                 _q(c).cast("string").alias("value"))
        for i, c in enumerate(compare)])).alias("__cell"))
    return cells.groupBy(*[_q(k) for k in keys], "__cell.column_name", "__cell.position",
                         "__cell.value").agg(F.count(F.lit(1)).alias("rows"), *more)


def disagreement_flags_long(df: DataFrame, keys: Sequence[str],
                            compare: Sequence[str]) -> DataFrame:
    """Per repeated key and compared column: ``differs`` and ``distinct_values``.

    Values are counted first, then the counts per column: their sum is the size of the key,
    their number the distinct values.  Even a key holding many rows is spread over tasks by
    value.
    """
    counted = answer_cells(df, keys, compare).groupBy(*keys, "column_name", "position").agg(
        F.sum("rows").alias("__size"), F.count(F.lit(1)).alias("distinct_values"))
    return counted.where(F.col("__size") >= 2).select(
        *[_q(k) for k in keys], "column_name", "position",
        (F.col("distinct_values") > 1).alias("differs"), "distinct_values")
