"""Incremental cleaning: fold export files into a stored cleaned parent table.

The latest-submission rule is a total order on submissions (received time, then row id,
then export file), and "keep the first per key" over a union equals keeping the first
of the per-part winners.  So the stored cleaned table plus the rows of new files, cleaned
again, is exactly the clean of all files seen so far, however the files are batched.

A re-export of a submission may differ from its first export; the submission is its
copy in the smallest-named file.  Files are applied in ascending name order, so the first
copy seen is that copy: every run records the row ids it saw, and later copies of a seen
id are dropped before the merge (a copy of a losing submission must not win later).

The table is stored in hash buckets of the visit key, and a run rewrites only those that its
files touch.  The names of the applied files are part of the record that makes a run's buckets
current.  A run stopped before that record leaves the earlier table, so restarting repeats the
batch; files already named are never applied twice.  Runs are numbered, so the order of runs
doesn't depend on clocks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.plans.checklist import PARENT_KEY
from formsift.plans.parent import latest_parents
from formsift.session import new_work_dir
from formsift.sources.buckets import BucketStore
from formsift.sources.schemas import CHECKLISTS
from formsift.sources.tables import Tables


class IncrementalParentClean:
    """A stored cleaned parent table kept current one batch of export files at a time."""

    def __init__(self, spark: SparkSession, state_root: str, facilities: DataFrame,
                 unit_codes: DataFrame):
        self.spark, self.state_root = spark, state_root.rstrip("/")
        self.facilities, self.unit_codes = facilities, unit_codes
        self.store = BucketStore(spark, f"{self.state_root}/cleaned", CHECKLISTS, PARENT_KEY)

    def applied_files(self) -> DataFrame:
        return self.store.records().select(F.explode("notes").alias("export_file"))

    def current(self) -> DataFrame:
        return self.store.read()

    def seen_ids(self) -> DataFrame:
        """Row ids seen by finished runs (rows of unfinished runs are ignored)."""
        seen = self.spark.read.parquet(f"{self.state_root}/seen")
        # The file that brought an id tells whether its run was finished.
        return seen.join(self.applied_files(), "export_file", "left_semi").select("_index").distinct()

    def pending_files(self, checklists: DataFrame) -> DataFrame:
        files = checklists.select("export_file").distinct()
        return files.join(self.applied_files(), "export_file", "left_anti")

    def apply(self, checklists: DataFrame, max_files: int) -> list[str]:
        """Merge the next ``max_files`` unapplied export files (ascending names) into the
        stored table; returns the files applied (empty when nothing was pending)."""
        batch = [r["export_file"] for r in
                 self.pending_files(checklists).orderBy("export_file").limit(max_files)
                 .collect()]
        if not batch:
            return []
        new_rows = checklists.where(F.col("export_file").isin(batch))
        if self.store.last_number() >= 0:
            new_rows = new_rows.join(self.seen_ids(), "_index", "left_anti")
        # The best new submission of each visit, written once for what follows.
        path = f"{self.state_root}/batches/{uuid.uuid4().hex}"
        latest_parents(new_rows, self.facilities, self.unit_codes).select(
            *CHECKLISTS.names, *PARENT_KEY).write.parquet(path)
        best = self.spark.read.parquet(path)
        new_rows.select("_index", "export_file").distinct().write.mode("append").parquet(
            f"{self.state_root}/seen")
        touched = self.store.touched(best)
        rows = self.store.read(touched).unionByName(best.select(*CHECKLISTS.names))
        self.store.replace(latest_parents(rows, self.facilities, self.unit_codes), touched, batch)
        return batch

    def run_all(self, checklists: DataFrame, files_per_run: int) -> DataFrame:
        """Fold in all files that wait, ``files_per_run`` at a time, or as many as the table holds
        already where that is more.  A run may rewrite the whole table, so the runs of a backlog grow
        with it: then all of them together rewrite a few times the rows, however many files there are."""
        applied = self.applied_files().count()
        while batch := self.apply(checklists, max(files_per_run, applied)):
            applied += len(batch)
        return self.current()


def incremental_clean_upsert(spark: SparkSession, root: str,
                             files_per_run: int = 16) -> DataFrame:
    """Fold every export file into a fresh stored cleaned table, a batch per run."""
    t = Tables(spark, root)
    job = IncrementalParentClean(spark, new_work_dir(spark, "incremental"), t.facilities,
                                 t.unit_codes)
    return job.run_all(t.checklists, files_per_run)
