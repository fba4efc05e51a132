"""The cleaned parent table over successive exports: what it held when an earlier report was made.

Exports arrive in the order of their names, and each brings submissions that may take a visit
over from the one that stood for it.  Per visit only the best submission of each export can do
so, and it does where it beats all before it.  These are a running maximum over at most one row
for each export, so a visit key may hold any share of the submissions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsift.functions.parsing import week_midpoint
from formsift.operators.resolve import keep_latest
from formsift.operators.tables import distinct_copies, written
from formsift.plans.checklist import PARENT_KEY, SUBMISSIONS_SQL, null_safe_on
from formsift.plans.parent import parent_submissions, week_mid_sql
from formsift.sources.tables import Tables

HISTORY_COLUMNS = ("_index", *PARENT_KEY, "valid_from", "valid_to", "replaced_by")


# ---------------------------------------------------------------- DataFrame-level jobs

def parent_history(checklists: DataFrame, facilities: DataFrame, unit_codes: DataFrame,
                   *more: str) -> DataFrame:
    """One row per submission that was ever in the cleaned table: ``valid_from``, the export
    that brought it in, ``valid_to``, the export that replaced it, and ``replaced_by``.
    ``more`` columns of ``checklists`` are kept."""
    subs = parent_submissions(checklists, facilities, unit_codes)
    best = keep_latest(subs, (*PARENT_KEY, "export_file"), "received", "_index")
    by_export = Window.partitionBy(*PARENT_KEY).orderBy("export_file")
    score = F.struct(F.col("received"), (-F.col("_index")).alias("low_index"))
    until = by_export.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    entered = best.withColumn("__best", F.max(score).over(until)).where(
        F.col("__best.low_index") == -F.col("_index"))
    return entered.select("_index", *PARENT_KEY, F.col("export_file").alias("valid_from"),
                          F.lead("export_file").over(by_export).alias("valid_to"),
                          F.lead("_index").over(by_export).alias("replaced_by"), *more)


def valid_at(history: DataFrame, export_file: str) -> Column:
    """Whether a history row was in the cleaned table after an export."""
    return ((F.col("valid_from") <= export_file)
            & (F.col("valid_to").isNull() | (F.col("valid_to") > export_file)))


def write_history(checklists: DataFrame, facilities: DataFrame, unit_codes: DataFrame,
                  path: str) -> DataFrame:
    return written(parent_history(checklists, facilities, unit_codes), path)


def restore_clean(history: DataFrame, checklists: DataFrame, export_file: str) -> DataFrame:
    """The cleaned parent table as it was after ``export_file``, with the columns of
    ``checklists``."""
    kept = history.where(valid_at(history, export_file)).select("_index")
    arrived = checklists.where(F.col("export_file") <= export_file)
    return distinct_copies(arrived).join(kept, "_index", "left_semi").select(*checklists.columns)


def restated_weeks(history: DataFrame) -> DataFrame:
    """The weekly figures after each export that changed them.

    Every history row adds to its week with the export that brought it in and is taken off with
    the one that replaced it; running sums of these changes are the figures after each export.
    """
    weekly = history.withColumn("week_visit_mid", week_midpoint("visit_date")).where(
        "site IS NOT NULL AND unit IS NOT NULL AND week_visit_mid IS NOT NULL")
    answers = {"soap": "sink_soap", "water": "sink_running_water"}
    changes = weekly.select("site", "unit", "week_visit_mid", *answers.values(), F.explode(F.array(
        F.struct(F.col("valid_from").alias("export_file"), F.lit(1).alias("sign")),
        F.struct(F.col("valid_to").alias("export_file"), F.lit(-1).alias("sign")))).alias("at")
        ).where("at.export_file IS NOT NULL")
    week = ("site", "unit", "week_visit_mid")
    sign = F.col("at.sign")
    sums = changes.groupBy(*week, "at.export_file").agg(
        F.sum(sign).alias("rows"),
        *[F.coalesce(F.sum(sign * F.col(c)), F.lit(0)).alias(f"{n}_yes") for n, c in answers.items()],
        *[F.coalesce(F.sum(F.when(F.col(c).isNotNull(), sign)), F.lit(0)).alias(f"{n}_all")
          for n, c in answers.items()])
    order = Window.partitionBy(*week).orderBy("export_file")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = {c: F.sum(c).over(until) for c in ("rows", *[f"{n}_{k}" for n in answers for k in ("yes", "all")])}
    figures = sums.select(*week, "export_file", *[v.alias(c) for c, v in total.items()]).select(
        *week, "export_file", F.col("rows").alias("checklists"),
        *[F.when(F.col(f"{n}_all") > 0, F.col(f"{n}_yes") / F.col(f"{n}_all")).alias(f"{n}_share")
          for n in answers])
    now = F.struct("checklists", "soap_share", "water_share")
    changed = figures.withColumn("__before", F.lag(now).over(order)).where(
        F.col("__before").isNull() | ~F.col("__before").eqNullSafe(now))
    return changed.select(*week, "export_file", F.row_number().over(order).cast("long").alias("revision"),
                          "checklists", "soap_share", "water_share")


# ---------------------------------------------------------------- (spark, root) queries

def cleaned_table_history(spark: SparkSession, root: str) -> DataFrame:
    """When each submission was in the cleaned parent table, and what replaced it."""
    t = Tables(spark, root)
    return parent_history(t.checklists, t.facilities, t.unit_codes)


def compliance_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each later export changed the weekly compliance figures published before."""
    t = Tables(spark, root)
    return restated_weeks(parent_history(t.checklists, t.facilities, t.unit_codes,
                                         "sink_soap", "sink_running_water"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Compares every two submissions of a visit instead of running over exports.
HISTORY_SQL = SUBMISSIONS_SQL + f""",
beaten AS (
  SELECT a._index, b._index AS by_index, b.export_file AS by_export, b.received AS by_received,
         b.export_file <= a.export_file AS at_once
  FROM subs a JOIN subs b ON {null_safe_on('a', 'b', PARENT_KEY)}
   AND (b.received > a.received OR (b.received IS NOT NULL AND a.received IS NULL)
        OR (b.received IS NOT DISTINCT FROM a.received AND b._index < a._index))),
later AS (
  SELECT * FROM beaten QUALIFY row_number() OVER (
    PARTITION BY _index ORDER BY by_export, by_received DESC NULLS LAST, by_index) = 1),
history AS (
  SELECT s.*, s.export_file AS valid_from, l.by_export AS valid_to, l.by_index AS replaced_by
  FROM subs s LEFT JOIN later l USING (_index)
  WHERE s._index NOT IN (SELECT _index FROM beaten WHERE at_once))"""

CLEANED_TABLE_HISTORY_SQL = f"WITH {HISTORY_SQL} SELECT {', '.join(HISTORY_COLUMNS)} FROM history"

# Takes the weekly figures anew after every export.
COMPLIANCE_RESTATEMENTS_SQL = f"""WITH {HISTORY_SQL},
figures AS (
  SELECT site, unit, {week_mid_sql('visit_date')} AS week_visit_mid, e.export_file,
         count(*) AS checklists, avg(sink_soap) AS soap_share, avg(sink_running_water) AS water_share
  FROM (SELECT DISTINCT export_file FROM checklists) e
  JOIN history h ON h.valid_from <= e.export_file AND (h.valid_to IS NULL OR h.valid_to > e.export_file)
  WHERE site IS NOT NULL AND unit IS NOT NULL AND {week_mid_sql('visit_date')} IS NOT NULL GROUP BY ALL),
before AS (
  SELECT *, lag(ROW(checklists, soap_share, water_share)) OVER w AS last FROM figures
  WINDOW w AS (PARTITION BY site, unit, week_visit_mid ORDER BY export_file))
SELECT site, unit, week_visit_mid, export_file,
       row_number() OVER (PARTITION BY site, unit, week_visit_mid ORDER BY export_file) AS revision,
       checklists, soap_share, water_share
FROM before WHERE last IS NULL OR last IS DISTINCT FROM ROW(checklists, soap_share, water_share)"""

REFERENCE_SQL = {
    "cleaned_table_history": CLEANED_TABLE_HISTORY_SQL,
    "compliance_restatements": COMPLIANCE_RESTATEMENTS_SQL,
}
