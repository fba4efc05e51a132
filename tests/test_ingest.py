"""Export files that are delivered in parts, late and more than once."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from formsift.operators.tables import distinct_copies
from formsift.plans.parent import clean_parents, compared_columns
from formsift.sources.landing import land_parent, quarantine_bad_submissions, write_landing
from formsift.sources.tables import Tables
from formsift.streaming.ingest import ExportIngestStream
from formsift.streaming.latest import LatestSubmissionStream


def test_all_parts_of_the_first_delivery_land(spark, data_dir, scratch):
    rows = Tables(spark, os.path.join(data_dir, "sf0.001")).checklists
    names = [r[0] for r in rows.select("export_file").distinct().orderBy("export_file").limit(2).collect()]
    rows = rows.where(F.col("export_file").isin(names)).cache()
    job = ExportIngestStream(spark, f"{scratch}/arrivals", f"{scratch}/state")

    def deliver(df, parts):
        df.repartition(parts).write.partitionBy("export_file").mode("append").parquet(f"{scratch}/arrivals")
    deliver(rows, 3)                                        # several parts, one in each micro-batch
    job.run(max_files_per_trigger=2)
    deliver(rows.where(F.col("export_file") == names[0]), 2)  # and one export again
    job.run(max_files_per_trigger=2)
    got, want = (df.select("_index", "_uuid", "first_export", "copies") for df in (job.landed(), land_parent(rows)))
    assert job.accepted().count() == rows.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_exports_in_files_of_any_name_land_in_full(spark, data_dir, scratch):
    rows = Tables(spark, os.path.join(data_dir, "sf0.001")).checklists
    name = rows.agg(F.min("export_file")).first()[0]
    rows = distinct_copies(rows.where(F.col("export_file") == name))
    folder = f"{scratch}/arrivals/export_file={name}"
    os.makedirs(folder)
    table = rows.drop("export_file").toArrow()
    job = ExportIngestStream(spark, f"{scratch}/arrivals", f"{scratch}/state")
    half = table.num_rows // 2
    for file, part in (("first", table[:half]), ("second", table[half:]), ("again", table[half - 3:])):
        pq.write_table(part, f"{folder}/{file}.parquet")
        job.run()
    assert half > 3 and job.accepted().count() == table.num_rows
    assert {r.copies for r in job.landed().collect()} == {1}


def test_late_copy_moves_a_submission_to_its_visit(spark, data_dir, scratch):
    """Exports arrive newest first, and the older ones file some submissions under another day."""
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    rows = t.checklists.where(F.col("_index") % 3 == 0).withColumn("export_file", F.lit("b"))
    day = F.timestamp_add("DAY", F.lit(1), "Date_and_time_of_visit")
    old = rows.where(F.col("_index") % 2 == 0).withColumns({"export_file": F.lit("a"), "Date_and_time_of_visit": day})
    rows, old = distinct_copies(rows), distinct_copies(old)
    for part in (rows, old, rows):
        part.write.partitionBy("export_file").mode("append").parquet(f"{scratch}/arrivals")
        job = LatestSubmissionStream(spark, f"{scratch}/arrivals", f"{scratch}/state", t.facilities,
                                     t.unit_codes, buckets=4)
        job.run()
    want = clean_parents(rows.unionByName(old), t.facilities, t.unit_codes)
    got = job.cleaned().select(*want.columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    lost = {r[0] for r in job.superseded().collect()}
    assert lost == {r[0] for r in rows.select("_index").collect()} - {r[0] for r in want.select("_index").collect()}
    assert lost and lost <= {r[0] for r in job.newly_superseded().select("_index").collect()}


def test_written_landing_splits_each_submission_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    paths = write_landing(spark, root, scratch)
    valid, bad = (spark.read.parquet(paths[n]) for n in ("checklists", "checklists_quarantine"))
    ids = Tables(spark, root).checklists.select("_index").distinct()
    assert valid.select("_index").unionByName(bad.select("_index")).exceptAll(ids).isEmpty()
    assert valid.count() + bad.count() == ids.count()
    assert bad.select("_index", "export_file", "reason").exceptAll(quarantine_bad_submissions(spark, root)).isEmpty()


def test_compared_columns_follow_the_files(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    for name in ("checklists", "hand_hygiene_rooms", "kmc_rooms"):
        df = spark.read.parquet(f"{source}/{name}.parquet").limit(5)
        if name == "kmc_rooms":  # an extra column inside the compared range
            at = df.columns.index("kmc_soap_available") + 1
            df = df.select(*df.columns[:at], F.lit(1).alias("kmc_new_answer"), *df.columns[at:])
        df.write.parquet(f"{scratch}/{name}.parquet")
    usual = {tuple(r) for r in compared_columns(spark, source).collect()}
    got = {tuple(r) for r in compared_columns(spark, scratch).collect()}
    assert usual - got != got - usual and any("kmc_new_answer" in r for r in got - usual)
