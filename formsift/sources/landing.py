"""Landing raw exports: one typed row per submission or child row, with provenance,
quarantine of rows that cannot take part in duplicate resolution, and export checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsift.functions.parsing import parse_received
from formsift.operators.tables import union_all_by_name, written
from formsift.plans.checklist import SUBMISSIONS_SQL, decode_site_unit, received_sql
from formsift.session import new_work_dir
from formsift.sources.schemas import CHILD_TABLES, FORM_TABLES
from formsift.sources.tables import Tables


# ---------------------------------------------------------------- DataFrame-level jobs

def land_rows(df: DataFrame, id_col: str = "_index", file_col: str = "export_file") -> DataFrame:
    """One row per id: the copy from the smallest export file, with ``first_export`` and
    ``copies`` (rows the id had).  Ranking and counting share one shuffle on the id."""
    by_id = Window.partitionBy(id_col)
    ranked = by_id.orderBy(F.col(file_col).asc_nulls_last())
    out = (df.withColumn("__rank", F.row_number().over(ranked))
             .withColumn("copies", F.count(F.lit(1)).over(by_id))
             .withColumn("first_export", F.min(file_col).over(by_id)))
    return out.where(F.col("__rank") == 1).drop("__rank")


def land_parent(checklists: DataFrame) -> DataFrame:
    """The landed parent table: all input columns plus visit date, receipt time,
    first export and copy count."""
    landed = land_rows(checklists)
    return (landed.withColumn("visit_date", F.to_date("Date_and_time_of_visit"))
                  .withColumn("received", parse_received("_submission_time")))


QUARANTINE_REASONS = ("site", "unit", "visit_time", "received", "visit_after_received")


def quarantine_reason(landed: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a landed submission fails, NULL when it passes."""
    reason = (F.when(F.col("site").isNull(), "site")
               .when(F.col("unit").isNull(), "unit")
               .when(F.col("Date_and_time_of_visit").isNull(), "visit_time")
               .when(F.col("received").isNull(), "received")
               .when(F.col("visit_date") > F.to_date("received"), "visit_after_received"))
    return landed.withColumn("reason", reason)


def split_valid(checklists: DataFrame, facilities: DataFrame, unit_codes: DataFrame,
                work_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Landed submissions split into (valid rows, quarantined rows with reason).  Jobs that use
    both parts name a ``work_dir`` on shared storage, so that the landing runs once."""
    landed = decode_site_unit(land_parent(checklists), facilities, unit_codes)
    checked = quarantine_reason(landed)
    if work_dir:
        checked = written(checked, f"{work_dir}/checked")
    valid = checked.where(F.col("reason").isNull()).drop("reason", "site", "unit")
    bad = checked.where(F.col("reason").isNotNull()).drop("site", "unit")
    return valid, bad


def write_landing(spark: SparkSession, root: str, out_root: str) -> dict[str, str]:
    """Land all form tables under ``out_root``: the parent split into valid and
    quarantined rows, each child table as one row per child row id."""
    t = Tables(spark, root)
    valid, bad = split_valid(t.checklists, t.facilities, t.unit_codes, new_work_dir(spark, "landing"))
    paths = {"checklists": f"{out_root}/checklists",
             "checklists_quarantine": f"{out_root}/checklists_quarantine"}
    valid.write.mode("errorifexists").parquet(paths["checklists"])
    bad.write.mode("errorifexists").parquet(paths["checklists_quarantine"])
    for name in CHILD_TABLES:
        paths[name] = f"{out_root}/{name}"
        land_rows(getattr(t, name)).write.mode("errorifexists").parquet(paths[name])
    return paths


# ---------------------------------------------------------------- (spark, root) queries

def land_checklists(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per submission with its first export file and copy count."""
    landed = land_parent(Tables(spark, root).checklists)
    return landed.select("_index", "_uuid", "_id", "Hospital_Name", "Unit_Name",
                         "visit_date", "received", "first_export", "copies")


def land_child_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per child table and child row id, with first export and copy count."""
    t = Tables(spark, root)
    return union_all_by_name([
        land_rows(getattr(t, name).select("_index", "_parent_index", "export_file"))
        .select(F.lit(name).alias("table_name"), "_index", "_parent_index", "first_export",
                "copies")
        for name in CHILD_TABLES])


def quarantine_bad_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Submissions that cannot take part in duplicate resolution, with the reason."""
    t = Tables(spark, root)
    _, bad = split_valid(t.checklists, t.facilities, t.unit_codes)
    return bad.select("_index", "export_file", "reason")


def child_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Child rows with no parent submission, or whose submission id disagrees."""
    t = Tables(spark, root)
    parents = t.checklists.select("_index", "_uuid").distinct()
    ids = parents.select(F.col("_index").alias("__pid")).distinct()
    parts = []
    for name in CHILD_TABLES:
        rows = getattr(t, name).select("_index", "_parent_index", "_submission__uuid").distinct()
        exact = ((rows["_parent_index"] == parents["_index"])
                 & (rows["_submission__uuid"] == parents["_uuid"]))
        orphans = rows.join(parents, exact, "left_anti")
        known = orphans.join(ids, orphans["_parent_index"] == ids["__pid"], "left")
        parts.append(known.select(
            F.lit(name).alias("table_name"), "_index", "_parent_index",
            F.when(F.col("__pid").isNull(), "no_parent").otherwise("uuid_mismatch")
            .alias("reason")))
    return union_all_by_name(parts)


def repeated_export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row ids arriving more than once, across or within export files."""
    t = Tables(spark, root)
    parts = []
    for name in FORM_TABLES:
        per = getattr(t, name).groupBy("_index").agg(
            F.count(F.lit(1)).alias("copies"), F.count_distinct("export_file").alias("files"))
        parts.append(per.where(F.col("copies") >= 2).select(
            F.lit(name).alias("table_name"), "_index", "copies", "files",
            (F.col("copies") - F.col("files")).alias("same_file_copies")))
    return union_all_by_name(parts)


def export_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per parent export file: rows, submissions new in it, repeats and receipt range."""
    t = Tables(spark, root)
    rows = t.checklists.select("_index", "export_file",
                               parse_received("_submission_time").alias("received"))
    first = (rows.groupBy("_index").agg(F.min("export_file").alias("export_file"))
             .groupBy("export_file").agg(F.count(F.lit(1)).alias("new_submissions")))
    per = rows.groupBy("export_file").agg(F.count(F.lit(1)).alias("rows"),
                                          F.min("received").alias("first_received"),
                                          F.max("received").alias("last_received"))
    out = per.join(first, "export_file", "left").fillna(0, ["new_submissions"])
    return out.select("export_file", "rows", "new_submissions",
                      (F.col("rows") - F.col("new_submissions")).alias("repeated_rows"),
                      "first_received", "last_received")


# ---------------------------------------------------------------- reference SQL (DuckDB)

LAND_CHECKLISTS_SQL = f"""WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY _index ORDER BY export_file) AS rn,
         count(*) OVER (PARTITION BY _index) AS copies,
         min(export_file) OVER (PARTITION BY _index) AS first_export FROM checklists)
SELECT _index, _uuid, _id, Hospital_Name, Unit_Name,
       CAST(Date_and_time_of_visit AS DATE) AS visit_date,
       {received_sql('_submission_time')} AS received, first_export, copies
FROM r WHERE rn = 1"""

LAND_CHILD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, _index, min(_parent_index) AS _parent_index, "
    f"min(export_file) AS first_export, count(*) AS copies FROM {name} GROUP BY _index"
    for name in CHILD_TABLES)

QUARANTINE_BAD_SUBMISSIONS_SQL = f"""WITH {SUBMISSIONS_SQL}
SELECT _index, export_file, reason FROM (
  SELECT _index, export_file, CASE WHEN site IS NULL THEN 'site' WHEN unit IS NULL THEN 'unit'
    WHEN Date_and_time_of_visit IS NULL THEN 'visit_time' WHEN received IS NULL THEN 'received'
    WHEN visit_date > CAST(received AS DATE) THEN 'visit_after_received' END AS reason
  FROM subs) WHERE reason IS NOT NULL"""

CHILD_ORPHANS_SQL = " UNION ALL ".join(f"""
SELECT DISTINCT '{name}' AS table_name, c._index, c._parent_index,
       CASE WHEN c._parent_index IN (SELECT _index FROM checklists) THEN 'uuid_mismatch'
            ELSE 'no_parent' END AS reason
FROM {name} c WHERE NOT EXISTS (SELECT 1 FROM checklists p
  WHERE p._index = c._parent_index AND p._uuid = c._submission__uuid)""" for name in CHILD_TABLES)

REPEATED_EXPORT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, _index, count(*) AS copies, "
    f"count(DISTINCT export_file) AS files, count(*) - count(DISTINCT export_file) "
    f"AS same_file_copies FROM {name} GROUP BY _index HAVING count(*) >= 2"
    for name in FORM_TABLES)

EXPORT_FILE_MANIFEST_SQL = f"""WITH r AS (SELECT _index, export_file,
  {received_sql('_submission_time')} AS received FROM checklists),
f AS (SELECT export_file, count(*) AS new_submissions FROM (
  SELECT _index, min(export_file) AS export_file FROM r GROUP BY _index) GROUP BY export_file)
SELECT export_file, count(*) AS rows, CAST(coalesce(max(f.new_submissions), 0) AS BIGINT)
       AS new_submissions, count(*) - CAST(coalesce(max(f.new_submissions), 0) AS BIGINT)
       AS repeated_rows, min(received) AS first_received, max(received) AS last_received
FROM r LEFT JOIN f USING (export_file) GROUP BY export_file"""

REFERENCE_SQL = {
    "land_checklists": LAND_CHECKLISTS_SQL,
    "land_child_tables": LAND_CHILD_TABLES_SQL,
    "quarantine_bad_submissions": QUARANTINE_BAD_SUBMISSIONS_SQL,
    "child_orphans": CHILD_ORPHANS_SQL,
    "repeated_export_rows": REPEATED_EXPORT_ROWS_SQL,
    "export_file_manifest": EXPORT_FILE_MANIFEST_SQL,
}
