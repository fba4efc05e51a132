"""Laws of the cleaning on the given tables (sf0.01 and the odd copy with nulls,
repeated rows and conflicting re-exports)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from formsift.plans import incremental, parent, rooms
from formsift.plans.checklist import PARENT_KEY
from formsift.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def ids(df, col="_index"):
    return [r[col] for r in df.select(col).collect()]


def test_kept_and_superseded_partition_the_submissions(spark, root):
    kept = ids(parent.parent_latest_clean(spark, root))
    lost = ids(parent.superseded_submissions(spark, root))
    subs = ids(Tables(spark, root).checklists.select("_index").distinct())
    assert len(kept) == len(set(kept)) and len(lost) == len(set(lost))
    assert not set(kept) & set(lost)
    assert set(kept) | set(lost) == set(subs)


def test_one_winner_per_visit_key_and_idempotent(spark, root):
    t = Tables(spark, root)
    keyed = parent.latest_parents(t.checklists, t.facilities, t.unit_codes)
    assert keyed.count() == keyed.select(*PARENT_KEY).distinct().count()
    # Keys of the submissions (a re-export that changes a key is the same submission).
    subs = parent.parent_submissions(t.checklists, t.facilities, t.unit_codes)
    assert keyed.count() == subs.select(*PARENT_KEY).distinct().count()
    once = parent.clean_parents(t.checklists, t.facilities, t.unit_codes)
    twice = parent.clean_parents(once, t.facilities, t.unit_codes)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_summary_counts_every_row(spark, root):
    summary = parent.parent_duplicate_summary(spark, root)
    assert summary.agg(F.sum("submissions")).first()[0] == Tables(spark, root).checklists.count()


def test_superseded_never_later_than_winner(spark, root):
    lost = parent.superseded_submissions(spark, root)
    assert lost.where(F.col("received") > F.col("winner_received")).count() == 0
    assert lost.join(lost.select(F.col("winner_index").alias("_index")), "_index").count() == 0


def test_no_child_points_to_a_superseded_parent(spark, root):
    lost = parent.superseded_submissions(spark, root).select(
        F.col("_index").alias("_parent_index"))
    kept = rooms.cascade_child_deletes(spark, root)
    assert kept.join(lost, "_parent_index").count() == 0


def test_incremental_equals_full_clean_for_any_batching(spark, root):
    full = sorted(map(repr, parent.parent_latest_clean(spark, root).collect()))
    for per_run in (9, 1000):
        got = incremental.incremental_clean_upsert(spark, root, files_per_run=per_run)
        assert sorted(map(repr, got.collect())) == full


def test_incremental_restart_and_repeated_offer(spark, root, scratch):
    t = Tables(spark, root)
    job = incremental.IncrementalParentClean(spark, scratch, t.facilities, t.unit_codes)
    first = job.apply(t.checklists, 5)
    # A second job object on the same folder resumes from the committed log.
    again = incremental.IncrementalParentClean(spark, scratch, t.facilities, t.unit_codes)
    assert set(first).isdisjoint(again.apply(t.checklists, 5))
    done = again.run_all(t.checklists, 40)
    full = parent.parent_latest_clean(spark, root)
    assert sorted(map(repr, done.collect())) == sorted(map(repr, full.collect()))
    assert again.apply(t.checklists, 5) == []


def test_earliest_rows_are_exactly_the_deleted_rows(spark, root):
    cleaning = rooms.room_cleaning(spark, root)
    earliest = {(r["table_name"], r["_index"])
                for r in cleaning.extreme_matches(highest=False).collect()}
    before = {(r["table_name"], r["_index"]) for r in
              rooms.child_rows(cleaning.children).collect()}
    after = {(r["table_name"], r["_index"]) for r in
             rooms.child_rows(cleaning.cleaned("as_coded")).collect()}
    assert before - after == earliest


def test_documented_room_clean_is_idempotent(spark, root):
    t = Tables(spark, root)
    first = rooms.RoomCleaning(t.checklists, t.facilities, t.unit_codes,
                               t.hand_hygiene_rooms, t.kmc_rooms)
    once = first.cleaned("as_documented")
    second = rooms.RoomCleaning(first.parents, t.facilities, t.unit_codes,
                                once["hand_hygiene_rooms"], once["kmc_rooms"])
    twice = second.cleaned("as_documented")
    for name in once:
        assert sorted(ids(once[name])) == sorted(ids(twice[name]))
    assert second.eligible_groups().where(F.col("room").isNotNull()).count() == 0


def test_plans_stay_on_the_jvm(spark, root):
    audit = parent.parent_duplicate_audit(spark, root)
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "Python" not in plan
    latest = parent.parent_latest_clean(spark, root)
    assert "WindowGroupLimit" in latest._jdf.queryExecution().executedPlan().toString()


def test_written_room_stage_gives_the_same_cleaning(spark, root, scratch):
    t = Tables(spark, root)
    direct = rooms.RoomCleaning(t.checklists, t.facilities, t.unit_codes,
                                t.hand_hygiene_rooms, t.kmc_rooms)
    written = direct.written(scratch)
    for mode in ("as_coded", "as_documented"):
        a = rooms.child_rows(direct.cleaned(mode)).collect()
        b = rooms.child_rows(written.cleaned(mode)).collect()
        assert sorted(map(repr, a)) == sorted(map(repr, b))
    assert sorted(map(repr, direct.audit().collect())) == sorted(
        map(repr, written.audit().collect()))


def test_written_room_stage_settles_deletions_once(spark, root, scratch):
    written = rooms.room_cleaning(spark, root).written(scratch, "as_coded")
    for df in (written.status, written.parents, written.deleted("as_coded")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and "Aggregate" not in plan


def test_room_rows_join_their_parents_once(spark, root):
    cleaning = rooms.room_cleaning(spark, root)
    for df in cleaning.survivors.values():
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert sum("Join LeftOuter, (_parent_index" in line for line in plan.splitlines()) == 1


def test_room_audit_plan_stays_on_the_jvm(spark, root):
    plan = rooms.room_duplicate_audit(spark, root)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "Expand" not in text and "Python" not in text
