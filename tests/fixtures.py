"""A small hand-built checklist dataset whose cleaning results are worked out by hand.

All rows are invented for the tests.  Parent rows 1-9 cover: a plain duplicate and its
winner, a winner with the lower id, a blank answer against a filled one, tied receipt
times, 31 December (week 53), a singleton in 2025, and two unknown site codes that group
together.  Child rows cover the cascade, pairs, a group of three, room-less rows, a room
that contradicts its parent's form variant and a KMC row sharing a parent and room with
a hand hygiene group.
"""

from __future__ import annotations

from datetime import datetime

from formsift.sources.schemas import SCHEMAS

EXPORT = "export_a.xlsx"

# _index, Hospital_Name, Unit_Name, visit, hand_rub_at_entry, standing_water_shower, received
PARENTS = [
    (1, 1, 2, "2024-03-04 09:00", 1, 0, "2024-03-04 10:00:00"),
    (2, 1, 2, "2024-03-04 14:00", 0, 0, "2024-03-04 15:00:00"),
    (3, 2, 3, "2024-03-04 09:00", 1, 1, "2024-03-06 08:00:00"),
    (4, 2, 3, "2024-03-04 11:00", 1, None, "2024-03-05 08:00:00"),
    (5, 1, 1, "2023-12-31 08:00", 1, 1, "2024-01-01 00:00:00"),
    (6, 1, 1, "2023-12-31 09:00", 1, 1, "2024-01-01 00:00:00"),
    (7, 2, 2, "2025-01-15 10:00", 0, 1, "2025-01-15 12:00:00"),
    (8, 9, 2, "2024-05-01 10:00", 1, 1, "2024-05-01 11:00:00"),
    (9, 8, 2, "2024-05-01 12:00", 1, 1, "2024-05-01 13:00:00"),
]

# _index, _parent_index, room column (or None), room, running_water
HAND_HYGIENE = [
    (1, 1, "room_nicu_north", 1, 1), (2, 2, "room_nicu_north", 1, 1),
    (3, 2, "room_nicu_north", 1, 0), (4, 5, "room_ld_north", 2, 1),
    (5, 5, "room_ld_north", 2, 1), (6, 5, "room_ld_north", 2, 1),
    (7, 2, None, None, 1), (8, 7, None, None, 0),
    (9, 7, "room_nicu_south", 4, 1), (10, 7, "room_nicu_north", 5, 1),
]

# _index, _parent_index, room column, room, kmc_soap_available
KMC = [
    (1, 3, "room_kmc_south", 1, 1), (2, 3, "room_kmc_south", 1, None),
    (3, 4, "room_kmc_south", 2, 1), (4, 2, "room_kmc_north", 1, 1),
]


def _ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M")


def parent_row(index, site, unit, visit, water, shower, received, export=EXPORT):
    return {"_index": index, "start": 45000.5, "end": 45000.52, "Hospital_Name": site,
            "Unit_Name": unit, "Date_and_time_of_visit": _ts(visit) if visit else None,
            "hand_rub_at_entry": water, "sink_soap": 1, "sink_running_water": 1,
            "sharps_container_ok": 1, "waste_bins_lidded": 1, "linen_clean": 1,
            "staff_on_duty": "7", "observer_note": None, "standing_water_shower": shower,
            "_id": 1000 + index, "_uuid": f"u{index}", "_submission_time": received,
            "_status": "submitted", "_submitted_by": "obs_a", "export_file": export}


def child_row(index, parent, extra, export=EXPORT):
    row = {"_index": index, "_parent_table_name": "site_checklist", "_parent_index": parent,
           "_submission__id": 1000 + parent, "_submission__uuid": f"u{parent}",
           "_submission__submission_time": datetime(2024, 1, 1),
           "_submission__validation_status": None, "_submission__notes": None,
           "_submission__status": "submitted", "_submission__submitted_by": "obs_a",
           "_submission__tags": "[]", "export_file": export}
    row.update(extra)
    return row


def golden_tables() -> dict[str, list[dict]]:
    parents = [parent_row(*p) for p in PARENTS]
    hh = []
    for index, parent, col, room, running in HAND_HYGIENE:
        extra = {"running_water": running, "soap_present": 1, "hand_rub_present": 1,
                 "caregiver_hand_washed": 1, "towel_or_dryer": 1}
        if col:
            extra[col] = room
        hh.append(child_row(index, parent, extra))
    kmc = []
    for index, parent, col, room, soap in KMC:
        extra = {"kmc_soap_available": soap, "kmc_floors_clean": 1, "kmc_beds_spaced": 1,
                 col: room}
        kmc.append(child_row(index, parent, extra))
    clean = [child_row(1, 1, {"area": "corridor", "visibly_clean": 1, "dust_free": 1}),
             child_row(2, 2, {"area": "corridor", "visibly_clean": 0, "dust_free": 1})]
    return {
        "checklists": parents, "hand_hygiene_rooms": hh, "kmc_rooms": kmc,
        "cleanliness_checks": clean,
        "facilities": [
            {"facility_code": 1, "facility_name": "North Referral", "district": "A",
             "form_variant": "north", "beds": 100},
            {"facility_code": 2, "facility_name": "South Referral", "district": "B",
             "form_variant": "south", "beds": None}],
        "unit_codes": [
            {"unit_code": 1, "unit_name": "L & D", "child_table": "hand_hygiene_rooms"},
            {"unit_code": 2, "unit_name": "NICU", "child_table": "hand_hygiene_rooms"},
            {"unit_code": 3, "unit_name": "KMC", "child_table": "kmc_rooms"},
            {"unit_code": 4, "unit_name": "Postnatal", "child_table": None}],
        "review_lists": [],
    }


def write_tables(spark, root: str, tables: dict[str, list[dict]]) -> str:
    """Write row dicts as Parquet tables with the declared schemas under ``root``."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root
