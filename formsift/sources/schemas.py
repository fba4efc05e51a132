"""Declared schemas of the checklist export tables.

Exports are read with these schemas instead of inference, so a column that happens to be
empty in one file still gets its type and a mistyped file fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


_L, _S, _D, _T = LongType, StringType, DoubleType, TimestampNTZType

# Submission columns the form tool copies from the parent onto every repeat-group row.
SUBMISSION_COLUMNS = (
    ("_parent_table_name", _S), ("_parent_index", _L), ("_submission__id", _L),
    ("_submission__uuid", _S), ("_submission__submission_time", _T),
    ("_submission__validation_status", _S), ("_submission__notes", _S),
    ("_submission__status", _S), ("_submission__submitted_by", _S),
    ("_submission__tags", _S), ("export_file", _S),
)

CHECKLISTS = _schema(
    ("_index", _L), ("start", _D), ("end", _D), ("Hospital_Name", _L), ("Unit_Name", _L),
    ("Date_and_time_of_visit", _T), ("hand_rub_at_entry", _L), ("sink_soap", _L),
    ("sink_running_water", _L), ("sharps_container_ok", _L), ("waste_bins_lidded", _L),
    ("linen_clean", _L), ("staff_on_duty", _S), ("observer_note", _S),
    ("standing_water_shower", _L), ("_id", _L), ("_uuid", _S), ("_submission_time", _S),
    ("_status", _S), ("_submitted_by", _S), ("export_file", _S),
)

HAND_HYGIENE_ROOMS = _schema(
    ("_index", _L), ("room_nicu_north", _L), ("room_nicu_south", _L), ("room_ld_north", _L),
    ("room_ld_south", _L), ("running_water", _L), ("soap_present", _L),
    ("hand_rub_present", _L), ("caregiver_hand_washed", _L), ("towel_or_dryer", _L),
    *SUBMISSION_COLUMNS,
)

KMC_ROOMS = _schema(
    ("_index", _L), ("room_kmc_north", _L), ("room_kmc_south", _L),
    ("kmc_soap_available", _L), ("kmc_floors_clean", _L), ("kmc_beds_spaced", _L),
    ("kmc_remark", _S), *SUBMISSION_COLUMNS,
)

CLEANLINESS_CHECKS = _schema(
    ("_index", _L), ("area", _S), ("visibly_clean", _L), ("dust_free", _L),
    ("cleanliness_note", _S), *SUBMISSION_COLUMNS,
)

FACILITIES = _schema(
    ("facility_code", _L), ("facility_name", _S), ("district", _S), ("form_variant", _S),
    ("beds", _L),
)

UNIT_CODES = _schema(("unit_code", _L), ("unit_name", _S), ("child_table", _S))

REVIEW_LISTS = _schema(
    ("review_id", _L), ("reviewer", _S), ("indexes", _S), ("submissions", _L),
    ("review_note", _S), ("reviewed_at", _T),
)

WORKBOOK_EXPORTS = _schema(("workbook_id", _L), ("file_name", _S), ("content", BinaryType))

SCHEMAS: dict[str, StructType] = {
    "checklists": CHECKLISTS,
    "hand_hygiene_rooms": HAND_HYGIENE_ROOMS,
    "kmc_rooms": KMC_ROOMS,
    "cleanliness_checks": CLEANLINESS_CHECKS,
    "facilities": FACILITIES,
    "unit_codes": UNIT_CODES,
    "review_lists": REVIEW_LISTS,
    "workbook_exports": WORKBOOK_EXPORTS,
}

FORM_TABLES = ("checklists", "hand_hygiene_rooms", "kmc_rooms", "cleanliness_checks")
CHILD_TABLES = ("hand_hygiene_rooms", "kmc_rooms", "cleanliness_checks")
