"""Relational building blocks with the NULL semantics of form cleaning.

Form keys are often partly missing, and a missing site must group and join with another
missing site.  These helpers make that explicit: joins are null-safe, sorts put NULL last,
and "first row" always means first by an explicit order, never by arrival.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def columns_between(columns: Sequence[str], first: str, last: str,
                    ignore: Iterable[str] = ()) -> list[str]:
    """Columns from ``first`` to ``last`` inclusive in table order, minus ``ignore``.

    Unknown ignored names are harmless; an unknown ``first`` or ``last`` is an error.
    """
    cols = list(columns)
    lo, hi = cols.index(first), cols.index(last)
    if lo > hi:
        raise ValueError(f"{first!r} comes after {last!r}")
    skip = set(ignore)
    return [c for c in cols[lo:hi + 1] if c not in skip]


def select_except(df: DataFrame, ignore: Iterable[str]) -> DataFrame:
    """All columns but ``ignore``, in table order."""
    skip = set(ignore)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in skip])


def drop_column_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Drop the inclusive range of columns between two names."""
    return select_except(df, columns_between(df.columns, first, last))


def null_safe_condition(left: DataFrame, right: DataFrame,
                        pairs: Sequence[tuple[str, str]]) -> Column:
    """Conjunction of ``left[a] <=> right[b]`` so that NULL keys match each other."""
    cond = None
    for a, b in pairs:
        term = left[a].eqNullSafe(right[b])
        cond = term if cond is None else cond & term
    return cond


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on same-named keys where NULL matches NULL; keeps one copy of the keys.

    Spark plans ``<=>`` keys as an ordinary shuffle (or broadcast) join on
    ``(coalesce(key), isnull(key))``, so this costs the same as a plain equi-join.
    """
    r = right
    renamed = {k: f"__r_{k}" for k in on}
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond = null_safe_condition(left, r, [(k, renamed[k]) for k in on])
    joined = left.join(r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return joined
    return joined.drop(*renamed.values())


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (NULL keys form their own group).

    Planned as ``row_number() = 1``; Spark inserts a partial ``WindowGroupLimit`` before
    the shuffle, so each map task ships at most one row per key and a hot key costs no
    more than a cold one.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return (df.withColumn("__rank", F.row_number().over(w))
              .where(F.col("__rank") == 1).drop("__rank"))


def distinct_copies(df: DataFrame, id_col: str = "_index",
                    file_col: str = "export_file") -> DataFrame:
    """Collapse repeated loads of one row id to a single row, taken from the export file
    with the smallest name."""
    return first_per_group(df, [id_col], [F.col(file_col).asc_nulls_last()])


def key_sizes(df: DataFrame, keys: Sequence[str], name: str = "group_size") -> DataFrame:
    """Rows per composite key, NULL being a key value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rows_in_repeated_keys(df: DataFrame, keys: Sequence[str],
                          name: str = "group_size") -> DataFrame:
    """All rows whose key holds two or more rows, with the key's size.

    The size comes from an aggregation joined back on the key rather than from a window,
    so a key holding a large share of the rows is counted map-side and the join is split
    by adaptive skew handling instead of landing in one task.
    """
    sizes = key_sizes(df, keys, name).where(F.col(name) >= 2)
    return null_safe_join(df, sizes, keys, "inner")


def union_all_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name; missing columns become NULL, new ones are appended."""
    out = None
    for frame in frames:
        out = frame if out is None else out.unionByName(frame, allowMissingColumns=True)
    if out is None:
        raise ValueError("nothing to union")
    return out


def split_list_rows(df: DataFrame, column: str, pattern: str = r"[,;]\s*",
                    token: str = "token", position: str = "position") -> DataFrame:
    """One row per token of a separated list, with its 1-based position."""
    exploded = df.select("*", F.posexplode_outer(F.split(F.col(column), pattern))
                         .alias("__pos", token))
    return (exploded.withColumn(position, (F.col("__pos") + 1).cast("long"))
                    .drop("__pos"))


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and go on from the files: later uses read them
    instead of running the plan again."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
