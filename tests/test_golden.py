"""The hand-built dataset through every cleaning stage, against hand-derived results."""

from __future__ import annotations

import datetime as dt

import pytest

from formsift.plans import parent, rooms
from tests.fixtures import golden_tables, write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    return write_tables(spark, root, golden_tables())


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_parent_audit(spark, golden):
    got = rows_by(parent.parent_duplicate_audit(spark, golden), "site", "unit", "visit_date")
    d = dt.date
    assert set(got) == {(1, 2, d(2024, 3, 4)), (2, 3, d(2024, 3, 4)), (1, 1, d(2023, 12, 31)),
                        (2, 2, d(2025, 1, 15)), (None, 2, d(2024, 5, 1))}
    a = got[(1, 2, d(2024, 3, 4))]
    assert (a["submissions"], a["uuids"], a["indexes"]) == (2, "u1, u2", "1, 2")
    assert (a["col_discrep_count"], a["col_discrep"]) == (1, "hand_rub_at_entry")
    assert a["facility_name"] == "North Referral" and a["unit_name"] == "NICU"
    assert got[(2, 3, d(2024, 3, 4))]["col_discrep"] == "standing_water_shower"
    tied = got[(1, 1, d(2023, 12, 31))]
    assert tied["col_discrep"] is None and tied["col_discrep_count"] is None
    single = got[(2, 2, d(2025, 1, 15))]
    assert (single["submissions"], single["indexes"], single["col_discrep"]) == (1, "7", None)
    unknown = got[(None, 2, d(2024, 5, 1))]
    assert (unknown["indexes"], unknown["col_discrep"]) == ("8, 9", "Hospital_Name")
    assert unknown["facility_name"] is None


def test_summary_matches_audit(spark, golden):
    audit = parent.parent_duplicate_audit(spark, golden).drop("col_discrep_count", "col_discrep")
    summary = parent.parent_duplicate_summary(spark, golden)
    assert sorted(map(repr, audit.collect())) == sorted(map(repr, summary.collect()))


def test_latest_and_superseded(spark, golden):
    kept = [r["_index"] for r in parent.parent_latest_clean(spark, golden).collect()]
    assert sorted(kept) == [2, 3, 5, 7, 9]
    lost = rows_by(parent.superseded_submissions(spark, golden), "_index")
    assert {k[0]: v["winner_index"] for k, v in lost.items()} == {1: 2, 4: 3, 6: 5, 8: 9}
    assert lost[(1,)]["winner_received"] == dt.datetime(2024, 3, 4, 15)


def test_cascade(spark, golden):
    got = rooms.cascade_child_deletes(spark, golden).collect()
    hh = sorted(r["_index"] for r in got if r["table_name"] == "hand_hygiene_rooms")
    kmc = sorted(r["_index"] for r in got if r["table_name"] == "kmc_rooms")
    assert hh == [2, 3, 4, 5, 6, 7, 8, 9, 10]
    assert kmc == [1, 2, 4]


def test_room_audit(spark, golden):
    got = rows_by(rooms.room_duplicate_audit(spark, golden), "unit", "site", "visit_date",
                  "room")
    d = dt.date
    expect = {
        (2, 1, d(2024, 3, 4), 1): (2, "u2", "2", "running_water"),
        (1, 1, d(2023, 12, 31), 2): (3, "u5", "5", None),
        (None, None, None, None): (2, "u2, u7", "2, 7", None),
        (2, 2, d(2025, 1, 15), 4): (1, "u7", "7", None),
        (2, None, None, 5): (1, "u7", "7", None),
        (3, 2, d(2024, 3, 4), 1): (2, "u3", "3", "kmc_soap_available"),
        (3, None, None, 1): (1, "u2", "2", None),
    }
    assert {k: (v["submissions"], v["uuids"], v["indexes"], v["col_discrep"])
            for k, v in got.items()} == expect


def _survivors(df):
    rows = df.collect()
    return (sorted(r["_index"] for r in rows if r["table_name"] == "hand_hygiene_rooms"),
            sorted(r["_index"] for r in rows if r["table_name"] == "kmc_rooms"))


def test_room_clean_as_coded(spark, golden):
    assert _survivors(rooms.room_duplicate_clean(spark, golden)) == (
        [3, 5, 6, 7, 8, 9, 10], [2])


def test_room_clean_as_documented(spark, golden):
    assert _survivors(rooms.room_duplicate_clean_documented(spark, golden)) == (
        [3, 6, 7, 8, 9, 10], [2, 4])


def test_earliest_rows_are_the_deleted_rows(spark, golden):
    earliest = {(r["table_name"], r["_index"])
                for r in rooms.earliest_child_rows(spark, golden).collect()}
    assert earliest == {("hand_hygiene_rooms", 2), ("hand_hygiene_rooms", 4),
                        ("kmc_rooms", 4), ("kmc_rooms", 1)}
    latest = {(r["table_name"], r["_index"])
              for r in rooms.latest_child_rows(spark, golden).collect()}
    assert latest == {("hand_hygiene_rooms", 3), ("hand_hygiene_rooms", 6),
                      ("kmc_rooms", 4), ("kmc_rooms", 2)}


def test_write_parent_and_review_clean(spark, golden, scratch):
    from formsift.plans.parent import write_parent_clean
    from formsift.sources.tables import Tables
    t = Tables(spark, golden)
    paths = write_parent_clean(t.checklists, t.facilities, t.unit_codes, scratch)
    kept = sorted(r["_index"] for r in spark.read.parquet(paths["checklists"]).collect())
    lost = sorted(r["_index"] for r in spark.read.parquet(paths["superseded"]).collect())
    assert kept == [2, 3, 5, 7, 9] and lost == [1, 4, 6, 8]
    assert spark.read.parquet(paths["checklists"]).columns == t.checklists.columns


def test_write_landing_splits_quarantine(spark, golden, scratch):
    from formsift.sources.landing import write_landing
    paths = write_landing(spark, golden, scratch)
    valid = spark.read.parquet(paths["checklists"])
    bad = spark.read.parquet(paths["checklists_quarantine"])
    assert sorted(r["_index"] for r in bad.collect()) == [8, 9]
    assert {r["reason"] for r in bad.collect()} == {"site"}
    assert valid.count() == 7 and "copies" in valid.columns
    assert spark.read.parquet(paths["hand_hygiene_rooms"]).count() == 10
