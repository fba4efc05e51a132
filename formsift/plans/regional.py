"""Cleaning parents from export files that were saved with regional date settings.

A spreadsheet program may rewrite the receipt times of a whole file as ``05/03/2024 10:00``.
Whether that is March or May shows only in the file as a whole: a submission can't arrive
before the visit that it describes, and most arrive soon after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.functions.parsing import is_year_last, parse_received, parse_year_last
from formsift.operators.resolve import keep_latest
from formsift.operators.tables import null_safe_join
from formsift.plans.checklist import PARENT_KEY
from formsift.plans.parent import parent_submissions
from formsift.sources.tables import Tables

_ORDERS = {"day": False, "month": True}


def file_date_orders(checklists: DataFrame) -> DataFrame:
    """``(export_file, month_first)`` for each export file.

    The order under which fewer rows have an impossible date or one before their visit wins,
    then the one with the smaller sum of days between visit and receipt, then day-first.  Rows
    without visit time have no say.  ``month_first`` is NULL where the file has no date ending
    with the year that is possible in either order.  One aggregation, combined before the shuffle.
    """
    visit = F.to_date("Date_and_time_of_visit")
    # The date decides, whatever the time of day behind it.
    date = F.regexp_extract(F.trim("_submission_time"), r"^[^ T]+", 0)
    rows = checklists.select("export_file", visit.alias("visit"), is_year_last("_submission_time").alias("asks"),
                             *[F.to_date(parse_year_last(date, month)).alias(name)
                               for name, month in _ORDERS.items()])
    votes = F.col("asks") & F.col("visit").isNotNull()
    measures = [F.max(F.col("asks") & F.coalesce("day", "month").isNotNull()).alias("possible")]
    for name in _ORDERS:
        fits = F.coalesce(F.col(name) >= F.col("visit"), F.lit(False))
        measures += [F.count_if(votes & ~fits).alias(f"{name}_bad"),
                     F.coalesce(F.sum(F.when(votes & fits, F.datediff(name, "visit"))), F.lit(0))
                     .alias(f"{name}_days")]
    month_first = (F.struct("month_bad", "month_days")
                   < F.struct(F.col("day_bad").alias("month_bad"), F.col("day_days").alias("month_days")))
    return rows.groupBy("export_file").agg(*measures).select(
        "export_file", F.when(F.col("possible"), month_first).alias("month_first"))


def latest_regional_parents(checklists: DataFrame, facilities: DataFrame, unit_codes: DataFrame,
                            orders: DataFrame) -> DataFrame:
    """The winner of each visit key, with receipt times read in the date order of their file:
    the input columns, the visit key, ``received`` and ``month_first``."""
    subs = parent_submissions(checklists, facilities, unit_codes)
    subs = null_safe_join(subs, orders, ["export_file"], "left")
    text = "_submission_time"
    regional = F.when(F.col("month_first"), parse_year_last(text, True)).otherwise(parse_year_last(text, False))
    subs = subs.withColumn("received", F.coalesce(parse_received(text), regional))
    return keep_latest(subs, PARENT_KEY, "received", "_index")


def write_regional_clean(checklists: DataFrame, facilities: DataFrame, unit_codes: DataFrame,
                         out_root: str) -> dict[str, str]:
    """Write the date order of each export file, and the parent table cleaned by them with the
    columns of ``checklists``."""
    paths = {"date_orders": f"{out_root}/date_orders", "checklists": f"{out_root}/checklists"}
    file_date_orders(checklists).write.mode("errorifexists").parquet(paths["date_orders"])
    orders = checklists.sparkSession.read.parquet(paths["date_orders"])
    latest_regional_parents(checklists, facilities, unit_codes, orders).select(
        *checklists.columns).write.mode("errorifexists").parquet(paths["checklists"])
    return paths


def regional_exports_clean(spark: SparkSession, root: str) -> DataFrame:
    """The submissions kept when each export file may write its dates in its own order."""
    t = Tables(spark, root)
    kept = latest_regional_parents(t.checklists, t.facilities, t.unit_codes,
                                   file_date_orders(t.checklists))
    return kept.select("_index", "export_file", "received", "month_first")
