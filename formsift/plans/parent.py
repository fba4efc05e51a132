"""Parent submissions: labels, parsing, the duplicate audit and latest-submission cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from formsift.functions.parsing import (format_datetime, millis_to_timestamp_ntz,
                                        parse_received, serial_to_millis, week_midpoint,
                                        whole_number)
from formsift.operators.audit import (answer_cells, audit_counts, disagreement_flags_long,
                                      duplicate_audit, duplicate_summary)
from formsift.operators.ranking import global_rank
from formsift.operators.resolve import keep_latest, with_winner
from formsift.operators.tables import (columns_between, distinct_copies, null_safe_join,
                                       rows_in_repeated_keys)
from formsift.plans.checklist import (KEYED_PARENTS_SQL, PARENT_ANSWERS, PARENT_AUDIT,
                                      PARENT_COMPARE, PARENT_KEY, SUBMISSIONS_SQL,
                                      WEEK_MIDPOINT_YEARS, WINNERS_SQL, add_names, audit_sql,
                                      decode_site_unit, keyed_parents, null_safe_on,
                                      whole_number_sql)
from formsift.sources.schemas import CHECKLISTS
from formsift.sources.tables import Tables


# ---------------------------------------------------------------- DataFrame-level jobs

def audit_parents(checklists: DataFrame, facilities: DataFrame,
                  unit_codes: DataFrame) -> DataFrame:
    """Per visit key: submissions, distinct ids and disagreeing answer columns."""
    keyed = keyed_parents(checklists, facilities, unit_codes)
    audit = duplicate_audit(keyed, PARENT_AUDIT)
    return add_names(audit, facilities, unit_codes).select(
        "site", "facility_name", "unit", "unit_name", "visit_date", "submissions",
        "uuid_count", "uuids", "index_count", "indexes", "col_discrep_count", "col_discrep")


def summarize_parents(checklists: DataFrame, facilities: DataFrame,
                      unit_codes: DataFrame) -> DataFrame:
    """The parent audit without answer comparison (no discrepancy aggregates computed)."""
    keyed = keyed_parents(checklists, facilities, unit_codes)
    summary = duplicate_summary(keyed, PARENT_AUDIT)
    return add_names(summary, facilities, unit_codes).select(
        "site", "facility_name", "unit", "unit_name", "visit_date", "submissions",
        "uuid_count", "uuids", "index_count", "indexes")


def latest_parents(checklists: DataFrame, facilities: DataFrame,
                   unit_codes: DataFrame) -> DataFrame:
    """Winner of each visit key (latest received, NULL last, lowest ``_index``), keeping
    the helper columns ``site``, ``unit``, ``visit_date`` and ``received``.

    Copies of one ``_index`` first collapse to the copy of the smallest export file (a
    re-export may differ from the first one, even in its key), then each key keeps its
    winner.  Both steps are ``row_number() = 1`` with a partial limit before the shuffle.
    """
    return keep_latest(parent_submissions(checklists, facilities, unit_codes), PARENT_KEY,
                       "received", "_index")


def clean_parents(checklists: DataFrame, facilities: DataFrame,
                  unit_codes: DataFrame) -> DataFrame:
    """The cleaned parent table: one winner per visit key, with the input columns."""
    return latest_parents(checklists, facilities, unit_codes).select(*checklists.columns)


def parent_submissions(checklists: DataFrame, facilities: DataFrame,
                       unit_codes: DataFrame) -> DataFrame:
    """One row per submission (``_index``) with its visit key and receipt time."""
    return keyed_parents(distinct_copies(checklists), facilities, unit_codes)


def submissions_with_winner(checklists: DataFrame, facilities: DataFrame,
                            unit_codes: DataFrame) -> DataFrame:
    """One row per submission with its visit key and the submission that wins the visit."""
    return with_winner(parent_submissions(checklists, facilities, unit_codes), PARENT_KEY,
                       "_index", "received")


def superseded_parents(checklists: DataFrame, facilities: DataFrame,
                       unit_codes: DataFrame) -> DataFrame:
    """Submissions discarded by the latest-submission rule, with their winner."""
    subs = submissions_with_winner(checklists, facilities, unit_codes)
    return subs.where(F.col("_index") != F.col("winner_index")).select(
        "_index", "_uuid", "winner_index", "received", "winner_received")


def write_parent_clean(checklists: DataFrame, facilities: DataFrame, unit_codes: DataFrame,
                       out_root: str) -> dict[str, str]:
    """Write the cleaned parent table and the superseded ``_index`` list for the cascade.

    The winners are written first; the superseded list is derived from the written table,
    so the ranking runs once.
    """
    spark = checklists.sparkSession
    paths = {"checklists": f"{out_root}/checklists", "superseded": f"{out_root}/superseded"}
    clean_parents(checklists, facilities, unit_codes).write.mode("errorifexists").parquet(
        paths["checklists"])
    kept = spark.read.parquet(paths["checklists"]).select("_index")
    lost = checklists.select("_index").distinct().join(kept, "_index", "left_anti")
    lost.write.mode("errorifexists").parquet(paths["superseded"])
    return paths


def rank_parent_audit(audit: DataFrame) -> DataFrame:
    """Report order of the parent audit as ``report_rank`` (and ``group_id``)."""
    order = [F.col("col_discrep_count").desc_nulls_last(),
             F.col("submissions").desc_nulls_last(),
             F.col("visit_date").asc_nulls_last(),
             F.col("site").asc_nulls_last(), F.col("unit").asc_nulls_last()]
    return global_rank(audit, order, "report_rank")


# ---------------------------------------------------------------- (spark, root) queries

def decode_site_unit_labels(spark: SparkSession, root: str) -> DataFrame:
    """Site and unit codes of every checklist row, checked against the reference tables."""
    t = Tables(spark, root)
    out = decode_site_unit(t.checklists.select("_index", "export_file", "Hospital_Name",
                                               "Unit_Name"),
                           t.facilities, t.unit_codes)
    named = add_names(out.select("_index", "export_file", "site", "unit"), t.facilities,
                      t.unit_codes)
    return named.select("_index", "export_file", "site", "facility_name", "unit", "unit_name")


def submission_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """The free-text server receipt time of each submission as a timestamp."""
    t = Tables(spark, root)
    subs = distinct_copies(t.checklists.select("_index", "_submission_time", "export_file"))
    return subs.select("_index", "_submission_time",
                       parse_received("_submission_time").alias("received"))


def prepare_submissions(spark: SparkSession, root: str,
                        years: Sequence[int] = WEEK_MIDPOINT_YEARS) -> DataFrame:
    """Labels, visit date, week midpoint and receipt time of each submission."""
    t = Tables(spark, root)
    subs = distinct_copies(t.checklists)
    keyed = keyed_parents(subs, t.facilities, t.unit_codes).select(
        "_index", "_uuid", "site", "unit", "visit_date", "received")
    named = add_names(keyed, t.facilities, t.unit_codes)
    return named.select("_index", "_uuid", "site", "facility_name", "unit", "unit_name",
                        "visit_date", week_midpoint("visit_date", years).alias("week_visit_mid"),
                        "received")


def visit_week_midpoint(spark: SparkSession, root: str,
                        years: Sequence[int] = WEEK_MIDPOINT_YEARS) -> DataFrame:
    """A fixed plotting date for the week of each visit."""
    t = Tables(spark, root)
    subs = distinct_copies(t.checklists.select("_index", "Date_and_time_of_visit",
                                               "export_file"))
    day = F.to_date("Date_and_time_of_visit")
    return subs.select("_index", day.alias("visit_date"),
                       week_midpoint(day, years).alias("week_visit_mid"))


def form_times_from_serial(spark: SparkSession, root: str) -> DataFrame:
    """Form open and close times from spreadsheet serial numbers to date-times."""
    t = Tables(spark, root)
    subs = distinct_copies(t.checklists.select("_index", "start", "end", "export_file"))
    start_ms, end_ms = serial_to_millis("start"), serial_to_millis("end")
    timed = subs.select("_index", millis_to_timestamp_ntz(start_ms).alias("start_time"),
                        millis_to_timestamp_ntz(end_ms).alias("end_time"),
                        ((end_ms - start_ms) / 60000.0).alias("form_minutes"))
    return timed.select("_index", "start_time", "end_time",
                        format_datetime("start_time").alias("start_text"),
                        format_datetime("end_time").alias("end_text"), "form_minutes")


def staff_count_parse(spark: SparkSession, root: str) -> DataFrame:
    """The free-text staff-on-duty answer read as a whole number where it holds one."""
    t = Tables(spark, root)
    subs = distinct_copies(t.checklists.select("_index", "staff_on_duty", "export_file"))
    staff = whole_number("staff_on_duty")
    return subs.select("_index", "staff_on_duty", staff.alias("staff"),
                       staff.isNotNull().alias("parsed"))


def parent_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per visit key: submissions, ids, and answer columns on which repeats disagree."""
    t = Tables(spark, root)
    return audit_parents(t.checklists, t.facilities, t.unit_codes)


def parent_duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per visit key: submissions and their ids, without comparing answers."""
    t = Tables(spark, root)
    return summarize_parents(t.checklists, t.facilities, t.unit_codes)


def duplicate_submission_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every checklist row whose visit key holds two or more rows, with the key's size."""
    t = Tables(spark, root)
    keyed = keyed_parents(t.checklists.select("_index", "export_file", "Hospital_Name",
                                              "Unit_Name", "Date_and_time_of_visit",
                                              "_submission_time"),
                          t.facilities, t.unit_codes)
    rows = rows_in_repeated_keys(keyed, PARENT_KEY)
    return rows.select("site", "unit", "visit_date", "_index", "export_file", "group_size")


def answer_disagreement_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per repeated visit key and compared column: do the submissions disagree?"""
    t = Tables(spark, root)
    keyed = keyed_parents(t.checklists, t.facilities, t.unit_codes)
    return disagreement_flags_long(keyed, PARENT_KEY, PARENT_COMPARE)


def conflicting_answers(spark: SparkSession, root: str) -> DataFrame:
    """The differing answers of each repeated visit, how many submissions gave each, and which
    one the cleaning keeps."""
    t = Tables(spark, root)
    subs = submissions_with_winner(t.checklists, t.facilities, t.unit_codes)
    answers = answer_cells(subs, PARENT_KEY, PARENT_COMPARE,
                           F.max(F.col("_index") == F.col("winner_index")).alias("kept"))
    column = [*PARENT_KEY, "column_name"]
    differing = answers.groupBy(*column).agg(F.count(F.lit(1)).alias("__values")).where(
        F.col("__values") >= 2)
    return null_safe_join(answers, differing, column).select(
        *column, F.col("value").alias("answer"), F.col("rows").alias("submissions"), "kept")


def compared_columns_of(spark: SparkSession, tables: dict[str, DataFrame],
                        ranges: dict[str, tuple[str, str, Sequence[str]]]) -> DataFrame:
    """Resolve ``(first, last, ignore)`` against each table's column order."""
    rows = []
    for name, (first, last, ignore) in ranges.items():
        cols = columns_between(tables[name].columns, first, last, ignore)
        rows += [(name, c, i + 1) for i, c in enumerate(cols)]
    schema = StructType([StructField("table_name", StringType()),
                         StructField("column_name", StringType()),
                         StructField("position", LongType())])
    return spark.createDataFrame(rows, schema)


# Compared ranges of the form tables: (first column, last column, ignored names).
COMPARED_RANGES = {
    "checklists": ("Hospital_Name", "standing_water_shower",
                   ("Date_and_time_of_visit", "_uuid", "_index")),
    "hand_hygiene_rooms": ("running_water", "towel_or_dryer", ()),
    "kmc_rooms": ("kmc_soap_available", "kmc_beds_spaced", ()),
}


def compared_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which columns each form table compares in its discrepancy check."""
    # The columns and their order are those of the files, not of the declared schemas.
    tables = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in COMPARED_RANGES}
    return compared_columns_of(spark, tables, COMPARED_RANGES)


def answers_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per submission and 0/1 answer column, NULL answers kept."""
    t = Tables(spark, root)
    subs = distinct_copies(t.checklists.select("_index", "export_file", *PARENT_ANSWERS))
    return subs.unpivot("_index", list(PARENT_ANSWERS), "question", "answer")


def parent_latest_clean(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned parent table: the latest received submission of each visit key."""
    t = Tables(spark, root)
    return clean_parents(t.checklists, t.facilities, t.unit_codes)


def superseded_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Submissions the latest-submission rule discards, with the winner of their key."""
    t = Tables(spark, root)
    return superseded_parents(t.checklists, t.facilities, t.unit_codes)


def ranked_parent_audit(spark: SparkSession, root: str) -> DataFrame:
    """The parent audit numbered in report order."""
    t = Tables(spark, root)
    keyed = keyed_parents(t.checklists, t.facilities, t.unit_codes)
    ranked = rank_parent_audit(audit_counts(keyed, PARENT_AUDIT))
    return ranked.select("site", "unit", "visit_date", "report_rank")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PARENT_IDS = (("_uuid", "uuid_count", "uuids"), ("_index", "index_count", "indexes"))
_AUDIT_COLUMNS = ("site, facility_name, unit, unit_name, visit_date, submissions, uuid_count, "
                  "uuids, index_count, indexes")

PARENT_DUPLICATE_AUDIT_SQL = (
    f"WITH a AS (WITH {KEYED_PARENTS_SQL}, "
    + audit_sql("keyed", PARENT_KEY, "_index", _PARENT_IDS, PARENT_COMPARE, names="y")
    + f") SELECT {_AUDIT_COLUMNS}, col_discrep_count, col_discrep FROM a")

PARENT_DUPLICATE_SUMMARY_SQL = (
    f"WITH a AS (WITH {KEYED_PARENTS_SQL}, "
    + audit_sql("keyed", PARENT_KEY, "_index", _PARENT_IDS, (), names="y")
    + f") SELECT {_AUDIT_COLUMNS} FROM a")

_CHECKLIST_COLUMNS_SQL = ", ".join(f'"{c}"' for c in CHECKLISTS.names)

PARENT_LATEST_CLEAN_SQL = f"WITH {WINNERS_SQL} SELECT {_CHECKLIST_COLUMNS_SQL} FROM winners"

SUPERSEDED_SUBMISSIONS_SQL = f"""WITH {WINNERS_SQL}
SELECT s._index, s._uuid, w._index AS winner_index, s.received, w.received AS winner_received
FROM subs s JOIN winners w ON {null_safe_on('s', 'w', PARENT_KEY)}
WHERE s._index <> w._index"""

DECODE_SITE_UNIT_LABELS_SQL = """
SELECT c._index, c.export_file, f.facility_code AS site, f.facility_name,
       u.unit_code AS unit, u.unit_name
FROM checklists c LEFT JOIN facilities f ON c.Hospital_Name = f.facility_code
LEFT JOIN unit_codes u ON c.Unit_Name = u.unit_code"""

SUBMISSION_TIME_PARSE_SQL = f"""WITH {SUBMISSIONS_SQL}
SELECT _index, _submission_time, received FROM subs"""


def week_mid_sql(day: str) -> str:
    years = ", ".join(str(y) for y in WEEK_MIDPOINT_YEARS)
    return (f"CASE WHEN year({day}) IN ({years}) THEN CAST(date_trunc('year', {day}) + "
            f"INTERVAL 1 DAY * (7 * ((dayofyear({day}) - 1) // 7) + 3) AS DATE) END")


PREPARE_SUBMISSIONS_SQL = f"""WITH {SUBMISSIONS_SQL}
SELECT s._index, s._uuid, s.site, f.facility_name, s.unit, u.unit_name, s.visit_date,
       {week_mid_sql('s.visit_date')} AS week_visit_mid, s.received
FROM subs s LEFT JOIN facilities f ON s.site = f.facility_code
LEFT JOIN unit_codes u ON s.unit = u.unit_code"""

VISIT_WEEK_MIDPOINT_SQL = f"""WITH {SUBMISSIONS_SQL}
SELECT _index, visit_date, {week_mid_sql('visit_date')} AS week_visit_mid FROM subs"""

FORM_TIMES_FROM_SERIAL_SQL = f"""WITH {SUBMISSIONS_SQL},
s AS (SELECT _index, CAST(round((start - 25569) * 86400000) AS BIGINT) AS s_ms,
             CAST(round(("end" - 25569) * 86400000) AS BIGINT) AS e_ms FROM subs),
t AS (SELECT _index, CAST(make_timestamp(s_ms * 1000) AS TIMESTAMP) AS start_time,
             CAST(make_timestamp(e_ms * 1000) AS TIMESTAMP) AS end_time,
             (e_ms - s_ms) / 60000.0 AS form_minutes FROM s)
SELECT _index, start_time, end_time, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_text,
       strftime(end_time, '%Y-%m-%d %H:%M:%S') AS end_text, form_minutes FROM t"""

STAFF_COUNT_PARSE_SQL = f"""WITH {SUBMISSIONS_SQL}
SELECT _index, staff_on_duty, {whole_number_sql('staff_on_duty')} AS staff,
       {whole_number_sql('staff_on_duty')} IS NOT NULL AS parsed FROM subs"""

DUPLICATE_SUBMISSION_ROWS_SQL = f"""WITH {KEYED_PARENTS_SQL},
sizes AS (SELECT site, unit, visit_date, count(*) AS group_size FROM keyed GROUP BY ALL)
SELECT k.site, k.unit, k.visit_date, k._index, k.export_file, s.group_size
FROM keyed k JOIN sizes s ON {null_safe_on('k', 's', PARENT_KEY)} WHERE s.group_size >= 2"""

ANSWER_DISAGREEMENT_FLAGS_SQL = f"""WITH {KEYED_PARENTS_SQL},
sizes AS (SELECT site, unit, visit_date FROM keyed GROUP BY ALL HAVING count(*) >= 2),
rep AS (SELECT k.* FROM keyed k JOIN sizes s ON {null_safe_on('k', 's', PARENT_KEY)}),
cells AS ({' UNION ALL '.join(
    f"SELECT site, unit, visit_date, '{c}' AS column_name, {i + 1} AS position, "
    f"CAST({c} AS VARCHAR) AS value FROM rep" for i, c in enumerate(PARENT_COMPARE))})
SELECT site, unit, visit_date, column_name, CAST(position AS BIGINT) AS position,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1 AS differs,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT)
       AS distinct_values
FROM cells GROUP BY site, unit, visit_date, column_name, position"""

CONFLICTING_ANSWERS_SQL = f"""WITH {WINNERS_SQL},
flagged AS MATERIALIZED (SELECT s.*, w._index IS NOT NULL AS won
                         FROM subs s LEFT JOIN winners w ON s._index = w._index),
cells AS ({' UNION ALL '.join(
    f"SELECT site, unit, visit_date, '{c}' AS column_name, CAST({c} AS VARCHAR) AS answer, won "
    f"FROM flagged" for c in PARENT_COMPARE)}),
vals AS (SELECT site, unit, visit_date, column_name, answer, count(*) AS submissions,
                bool_or(won) AS kept FROM cells GROUP BY ALL)
SELECT * FROM vals QUALIFY count(*) OVER (PARTITION BY site, unit, visit_date, column_name) > 1"""

ANSWERS_LONG_SQL = f"WITH {SUBMISSIONS_SQL} " + " UNION ALL ".join(
    f"SELECT _index, '{c}' AS question, {c} AS answer FROM subs" for c in PARENT_ANSWERS)

RANKED_PARENT_AUDIT_SQL = f"""WITH r AS ({PARENT_DUPLICATE_AUDIT_SQL})
SELECT site, unit, visit_date, row_number() OVER (
  ORDER BY col_discrep_count DESC NULLS LAST, submissions DESC NULLS LAST,
           visit_date ASC NULLS LAST, site ASC NULLS LAST, unit ASC NULLS LAST) AS report_rank
FROM r"""

REFERENCE_SQL = {
    "parent_duplicate_audit": PARENT_DUPLICATE_AUDIT_SQL,
    "parent_duplicate_summary": PARENT_DUPLICATE_SUMMARY_SQL,
    "parent_latest_clean": PARENT_LATEST_CLEAN_SQL,
    "superseded_submissions": SUPERSEDED_SUBMISSIONS_SQL,
    "decode_site_unit_labels": DECODE_SITE_UNIT_LABELS_SQL,
    "submission_time_parse": SUBMISSION_TIME_PARSE_SQL,
    "prepare_submissions": PREPARE_SUBMISSIONS_SQL,
    "visit_week_midpoint": VISIT_WEEK_MIDPOINT_SQL,
    "form_times_from_serial": FORM_TIMES_FROM_SERIAL_SQL,
    "staff_count_parse": STAFF_COUNT_PARSE_SQL,
    "duplicate_submission_rows": DUPLICATE_SUBMISSION_ROWS_SQL,
    "answer_disagreement_flags": ANSWER_DISAGREEMENT_FLAGS_SQL,
    "answers_long": ANSWERS_LONG_SQL,
    "conflicting_answers": CONFLICTING_ANSWERS_SQL,
    "ranked_parent_audit": RANKED_PARENT_AUDIT_SQL,
}
