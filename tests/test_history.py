"""The history of the cleaned table gives back the table behind every earlier report."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from formsift.plans.history import restore_clean, write_history
from formsift.plans.parent import clean_parents
from formsift.sources.tables import Tables


def test_restored_tables_equal_a_fresh_clean(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    history = write_history(t.checklists, t.facilities, t.unit_codes, f"{scratch}/history")
    exports = sorted(r[0] for r in t.checklists.select("export_file").distinct().collect())
    for export in (exports[0], exports[len(exports) // 2], exports[-1]):
        fresh = clean_parents(t.checklists.where(F.col("export_file") <= export), t.facilities, t.unit_codes)
        restored = restore_clean(history, t.checklists, export)
        assert restored.columns == t.checklists.columns
        assert restored.count() == fresh.count() > 0
        assert {r._index for r in restored.collect()} == {r._index for r in fresh.collect()}


def test_a_replaced_submission_never_returns(spark, data_dir):
    from formsift.plans.history import cleaned_table_history
    history = cleaned_table_history(spark, os.path.join(data_dir, "sf0.01"))
    assert history.count() == history.select("_index").distinct().count()
    assert history.where("valid_to <= valid_from OR replaced_by = _index").count() == 0
