"""Export files whose receipt times were rewritten day-first or month-first."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from formsift.functions.parsing import parse_received, parse_year_last
from formsift.plans.parent import latest_parents
from formsift.plans.regional import (file_date_orders, latest_regional_parents, regional_exports_clean,
                                     write_regional_clean)
from formsift.sources.tables import Tables


def test_year_last_times(spark):
    cases = {"05/03/2024 10:07": ("2024-03-05 10:07:00", "2024-05-03 10:07:00"),
             " 5.3.2024T1:02:03 ": ("2024-03-05 01:02:03", "2024-05-03 01:02:03"),
             "31-01-2024": ("2024-01-31 00:00:00", None), "01-31-2024": (None, "2024-01-31 00:00:00"),
             "31.02.2024 10:00": (None, None), "01/02-2024": (None, None), "1/2/2024 25:00": (None, None),
             "1/2/2024 10:00:60": (None, None), "2024-01-02": (None, None), "": (None, None), None: (None, None)}
    df = spark.createDataFrame([(t,) for t in cases], "t string").select(
        "t", *[parse_year_last("t", m).cast("string").alias(n) for n, m in (("d", False), ("m", True))])
    assert {r.t: (r.d, r.m) for r in df.collect()} == cases


def test_file_order_by_agreement_with_visits(spark):
    rows = [("fewer bad", "2024-03-04", "05/03/2024"), ("fewer bad", "2024-03-12", "13/03/2024"),
            ("month", "2024-03-04", "03/05/2024 09:00"), ("month", "2024-03-12", "03/13/2024"),
            ("near", "2024-01-02", "02/03/2024"), ("near month", "2024-01-02", "01/03/2024"),
            ("tie", "2024-01-02", "03/03/2024"), ("no visit", None, "01/13/2024"),
            ("impossible", "2024-01-02", "31.02.2024 10:00"), ("usual", "2024-01-02", "2024-01-03"),
            ("null", "2024-01-02", None)]
    df = spark.createDataFrame(rows, "export_file string, v string, _submission_time string").select(
        "export_file", F.col("v").cast("timestamp_ntz").alias("Date_and_time_of_visit"), "_submission_time")
    got = {r.export_file: r.month_first for r in file_date_orders(df).collect()}
    # "near": 3 February is closer to the visit of 2 January than 2 March.
    assert got == {"fewer bad": False, "month": True, "near": True, "near month": True, "tie": False,
                   "no visit": False, "impossible": None, "usual": None, "null": None}
    assert file_date_orders(df.limit(0)).count() == 0


def test_rewritten_files_keep_their_winners(spark, data_dir, scratch):
    """Rewriting the times of every other file, each in one order, changes no winner."""
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    received = parse_received("_submission_time")
    form = F.pmod(F.xxhash64("export_file"), F.lit(4))
    text = (F.when(form == 0, F.date_format(received, "dd/MM/yyyy HH:mm:ss"))
             .when(form == 1, F.date_format(received, "M.d.yyyy H:mm:ss")))
    changed = t.checklists.withColumn("_submission_time", F.coalesce(text, "_submission_time"))
    orders = {r.form: r.orders for r in file_date_orders(changed).groupBy(form.alias("form")).agg(
        F.collect_set("month_first").alias("orders")).collect()}
    assert orders[0] == [False] and orders[1] == [True]
    want = latest_parents(t.checklists, t.facilities, t.unit_codes).select("_index", "received")
    got = latest_regional_parents(changed, t.facilities, t.unit_codes, file_date_orders(changed))
    assert got.select("_index", "received").exceptAll(want).isEmpty() and got.count() == want.count()
    paths = write_regional_clean(changed, t.facilities, t.unit_codes, scratch)
    stored = spark.read.parquet(paths["checklists"])
    assert stored.columns == changed.columns and stored.count() == want.count()


def test_without_regional_dates_nothing_changes(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        if os.path.isdir(root):
            t = Tables(spark, root)
            want = {r[0] for r in latest_parents(t.checklists, t.facilities, t.unit_codes).select("_index").collect()}
            assert {r[0] for r in regional_exports_clean(spark, root).select("_index").collect()} == want
