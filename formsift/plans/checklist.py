"""The checklist form preset: its keys, compared columns, room columns and label lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.functions.parsing import parse_received
from formsift.operators.audit import AuditSpec, IdList
from formsift.operators.tables import columns_between
from formsift.sources.schemas import CHECKLISTS

# Business key of a visit: decoded site, decoded unit, calendar day of the visit.
PARENT_KEY = ("site", "unit", "visit_date")
# Business key of a room observation.
ROOM_KEY = ("unit", "site", "visit_date", "room")

# Compared answers of a parent submission: a positional range minus an ignore list.
PARENT_COMPARE_FIRST = "Hospital_Name"
PARENT_COMPARE_LAST = "standing_water_shower"
PARENT_COMPARE_IGNORE = ("Date_and_time_of_visit", "_uuid", "_index")
PARENT_COMPARE = tuple(columns_between(CHECKLISTS.names, PARENT_COMPARE_FIRST,
                                       PARENT_COMPARE_LAST, PARENT_COMPARE_IGNORE))

# The 0/1 answers of the checklist.
PARENT_ANSWERS = ("hand_rub_at_entry", "sink_soap", "sink_running_water",
                  "sharps_container_ok", "waste_bins_lidded", "linen_clean",
                  "standing_water_shower")

# Room columns per child table in table order: (column, unit code, form variant).
HAND_HYGIENE_ROOM_COLUMNS = (("room_nicu_north", 2, "north"), ("room_nicu_south", 2, "south"),
                             ("room_ld_north", 1, "north"), ("room_ld_south", 1, "south"))
KMC_ROOM_COLUMNS = (("room_kmc_north", 3, "north"), ("room_kmc_south", 3, "south"))
# Every KMC row belongs to the KMC unit, whether or not it names a room.
KMC_UNIT = 3

HAND_HYGIENE_ANSWERS = ("running_water", "soap_present", "hand_rub_present",
                        "caregiver_hand_washed", "towel_or_dryer")
KMC_ANSWERS = ("kmc_soap_available", "kmc_floors_clean", "kmc_beds_spaced")
ROOM_COMPARE = HAND_HYGIENE_ANSWERS + KMC_ANSWERS

ROOM_TABLES = {"hand_hygiene_rooms": HAND_HYGIENE_ROOM_COLUMNS,
               "kmc_rooms": KMC_ROOM_COLUMNS}

# Years whose visits get a week midpoint for plotting.
WEEK_MIDPOINT_YEARS = (2023, 2024)

PARENT_AUDIT = AuditSpec(
    keys=PARENT_KEY, order="_index",
    id_lists=(IdList("_uuid", "uuid_count", "uuids"), IdList("_index", "index_count", "indexes")),
    compare=PARENT_COMPARE)

ROOM_AUDIT = AuditSpec(
    keys=ROOM_KEY, order="_index",
    id_lists=(IdList("_submission__uuid", "uuid_count", "uuids"),
              IdList("_parent_index", "index_count", "indexes")),
    compare=ROOM_COMPARE, flag_when="room IS NOT NULL")

CLEANLINESS_AUDIT = AuditSpec(
    keys=("_parent_index", "area"), order="_index",
    id_lists=(IdList("_index", "index_count", "indexes"),),
    compare=("visibly_clean", "dust_free", "cleanliness_note"))


def site_lookup(facilities: DataFrame, names: bool = False, variant: bool = False) -> DataFrame:
    cols = [F.col("facility_code").alias("__site")]
    if names:
        cols.append("facility_name")
    if variant:
        cols.append("form_variant")
    return facilities.select(*cols)


def unit_lookup(unit_codes: DataFrame) -> DataFrame:
    return unit_codes.select(F.col("unit_code").alias("__unit"))


def decode_site_unit(df: DataFrame, facilities: DataFrame, unit_codes: DataFrame,
                     site_col: str = "Hospital_Name", unit_col: str = "Unit_Name",
                     names: bool = False, variant: bool = False) -> DataFrame:
    """Add ``site`` and ``unit``: the raw code when the reference table knows it, else NULL.

    Unknown and missing codes both become NULL, so they group together.  ``names`` adds
    ``facility_name``; unit names come from ``add_names`` once the raw ``Unit_Name`` is
    gone (column names are case-insensitive).  The reference tables are small dimension
    tables; Catalyst broadcasts them by their measured size and falls back to a shuffle
    join if they ever outgrow the broadcast threshold.
    """
    sites = site_lookup(facilities, names, variant)
    units = unit_lookup(unit_codes)
    out = df.join(sites, df[site_col] == sites["__site"], "left")
    out = out.join(units, out[unit_col] == units["__unit"], "left")
    return out.withColumnRenamed("__site", "site").withColumnRenamed("__unit", "unit")


def add_names(df: DataFrame, facilities: DataFrame, unit_codes: DataFrame) -> DataFrame:
    """Attach ``facility_name`` and ``unit_name`` to decoded ``site`` and ``unit`` codes."""
    sites = facilities.select(F.col("facility_code").alias("__site"), "facility_name")
    units = unit_codes.select(F.col("unit_code").alias("__unit"), "unit_name")
    out = df.join(sites, df["site"] == sites["__site"], "left").drop("__site")
    return out.join(units, out["unit"] == units["__unit"], "left").drop("__unit")


def with_visit_fields(df: DataFrame) -> DataFrame:
    """Add ``visit_date`` (calendar day of the visit) and ``received`` (parsed receipt)."""
    return (df.withColumn("visit_date", F.to_date("Date_and_time_of_visit"))
              .withColumn("received", parse_received("_submission_time")))


def keyed_parents(checklists: DataFrame, facilities: DataFrame,
                  unit_codes: DataFrame) -> DataFrame:
    """Checklist rows with their visit key and parsed receipt time."""
    return with_visit_fields(decode_site_unit(checklists, facilities, unit_codes))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# SQL fragments restating the preset for DuckDB over the tables registered as views.
# Tests run each query's reference SQL and compare it with the Spark result.

_DATE_PATTERN = r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d+))?)?"


def received_sql(col: str) -> str:
    """DuckDB expression parsing a receipt time text like ``parse_received``."""
    t = f"trim({col})"
    n = f"replace({t}, '/', '-')"

    def g(i: int) -> str:
        return f"regexp_extract({n}, '{_DATE_PATTERN}', {i})"

    def two(i: int) -> str:
        return f"lpad(coalesce(nullif({g(i)}, ''), '0'), 2, '0')"

    text = (f"{g(1)} || '-' || lpad({g(2)}, 2, '0') || '-' || lpad({g(3)}, 2, '0') || ' ' || "
            f"{two(4)} || ':' || {two(5)} || ':' || {two(6)} || '.' || "
            f"rpad(left({g(7)}, 6), 6, '0')")
    slash = _DATE_PATTERN.replace("-", "/")
    return (f"(CASE WHEN regexp_full_match({t}, '{_DATE_PATTERN}') "
            f"OR regexp_full_match({t}, '{slash}') "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S.%f') END)")


def whole_number_sql(col: str) -> str:
    """DuckDB expression reading the first number of a text, truncated to a whole number."""
    token = rf"nullif(regexp_extract({col}, '(-?(?:\d[\d,]*(?:\.\d*)?|\.\d+))', 1), '')"
    return f"CAST(trunc(TRY_CAST(replace({token}, ',', '') AS DOUBLE)) AS BIGINT)"


def differs_sql(col: str) -> str:
    """DuckDB aggregate: does the group hold two different values (NULL is a value)?"""
    return (f"(count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END)) > 1")


def discrep_sql(cols, when: str | None = None) -> tuple[str, str]:
    """DuckDB expressions for ``col_discrep_count`` and ``col_discrep`` over flag columns
    named ``f_<col>``."""
    count = " + ".join(f"CAST(f_{c} AS INTEGER)" for c in cols)
    names = ", ".join(f"CASE WHEN f_{c} THEN '{c}' END" for c in cols)
    count_sql = f"CAST(nullif({count}, 0) AS BIGINT)"
    names_sql = f"nullif(concat_ws(', ', {names}), '')"
    if when:
        count_sql = f"CASE WHEN {when} THEN {count_sql} END"
        names_sql = f"CASE WHEN {when} THEN {names_sql} END"
    return count_sql, names_sql


KEYED_PARENTS_SQL = f"""
keyed AS (
  SELECT c.*, f.facility_code AS site, u.unit_code AS unit,
         CAST(c.Date_and_time_of_visit AS DATE) AS visit_date,
         {received_sql('c._submission_time')} AS received
  FROM checklists c
  LEFT JOIN facilities f ON c.Hospital_Name = f.facility_code
  LEFT JOIN unit_codes u ON c.Unit_Name = u.unit_code)"""

# Submissions (one row per _index, the copy of the smallest export file) with their key.
SUBMISSIONS_SQL = KEYED_PARENTS_SQL + """,
subs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _index ORDER BY export_file) AS rn FROM keyed)
  WHERE rn = 1)"""

# Winner of each visit key: latest received (NULL last), then lowest _index.
WINNERS_SQL = SUBMISSIONS_SQL + """,
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site, unit, visit_date
                                 ORDER BY received DESC NULLS LAST, _index) AS rn FROM subs)
  WHERE rn = 1)"""


def null_safe_on(left: str, right: str, cols) -> str:
    """SQL join condition where NULL key values match each other."""
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in cols)


def audit_sql(source: str, keys, order: str, id_lists, compare, when: str | None = None,
              names: str = "") -> str:
    """DuckDB SELECT of a duplicate audit over CTE ``source`` (after a WITH list).

    ``id_lists`` holds (column, count name, list name); lists are the distinct values in
    ascending ``order`` of their first row; ``names`` adds label joins for site and unit.
    """
    k = ", ".join(keys)
    parts = []
    for i, (col, count_name, list_name) in enumerate(id_lists):
        parts.append(
            f"l{i} AS (SELECT {k}, count(*) AS {count_name}, "
            f"string_agg(coalesce(CAST(v AS VARCHAR), 'NA'), ', ' ORDER BY o, v) AS {list_name} "
            f"FROM (SELECT {k}, {col} AS v, min({order}) AS o FROM {source} GROUP BY ALL) "
            f"GROUP BY ALL)")
    flags = ", ".join(f"{differs_sql(c)} AS f_{c}" for c in compare)
    parts.append(f"fl AS (SELECT {k}, count(*) AS submissions"
                 f"{', ' + flags if flags else ''} FROM {source} GROUP BY ALL)")
    joins = " ".join(f"JOIN l{i} ON {null_safe_on('fl', f'l{i}', keys)}"
                     for i in range(len(id_lists)))
    cols = ", ".join(f"fl.{c}" for c in keys)
    lists = ", ".join(f"{count_name}, {list_name}" for _, count_name, list_name in id_lists)
    discrep = ""
    if compare:
        cnt, nm = discrep_sql(compare, when)
        discrep = f", {cnt} AS col_discrep_count, {nm} AS col_discrep"
    label = ""
    if names:
        label = (" LEFT JOIN facilities fa ON fl.site = fa.facility_code"
                 " LEFT JOIN unit_codes un ON fl.unit = un.unit_code")
        cols += ", fa.facility_name, un.unit_name"
    return (", ".join(parts) +
            f" SELECT {cols}, submissions, {lists}{discrep} FROM fl {joins}{label}")
