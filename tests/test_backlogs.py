"""A backlog of export files is folded into the cleaned table in growing runs."""

from __future__ import annotations

from formsift.plans import incremental
from formsift.sources.tables import Tables
from tests.fixtures import golden_tables, write_tables


def test_runs_of_a_backlog_grow_with_the_table(spark, scratch, monkeypatch):
    t = Tables(spark, write_tables(spark, f"{scratch}/tables", golden_tables()))
    job = incremental.IncrementalParentClean(spark, f"{scratch}/state", t.facilities, t.unit_codes)
    waiting, runs = [f"export_{i:03d}" for i in range(100)], []

    def apply(_, max_files):
        batch = waiting[:max_files]
        del waiting[:max_files]
        runs.append(len(batch))
        return batch
    monkeypatch.setattr(job, "apply", apply)
    job.run_all(t.checklists, 3)
    assert runs == [3, 3, 6, 12, 24, 48, 4, 0]
