"""Resolution of duplicates: keep the latest submission of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.operators.tables import first_per_group, null_safe_join


def latest_order(received: str, id_col: str, file_col: str | None = None) -> list[Column]:
    """Ranking of submissions: latest received first, NULL times last, then lowest id,
    then (for copies of one id) the export file with the smallest name."""
    order = [F.col(received).desc_nulls_last(), F.col(id_col).asc_nulls_last()]
    if file_col:
        order.append(F.col(file_col).asc_nulls_last())
    return order


def keep_latest(df: DataFrame, keys: Sequence[str], received: str, id_col: str,
                file_col: str | None = None) -> DataFrame:
    """One row per key: the winner by ``latest_order``.  Singletons are their own winner."""
    return first_per_group(df, keys, latest_order(received, id_col, file_col))


def with_winner(submissions: DataFrame, keys: Sequence[str], id_col: str,
                received: str) -> DataFrame:
    """Each submission with the winner of its key (``winner_index``, ``winner_received``).
    ``submissions`` must hold one row per id."""
    winners = keep_latest(submissions, keys, received, id_col).select(
        *keys, F.col(id_col).alias("winner_index"), F.col(received).alias("winner_received"))
    return null_safe_join(submissions, winners, keys, "inner")
