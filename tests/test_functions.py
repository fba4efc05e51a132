"""Column expressions on small, deliberately messy values."""

from __future__ import annotations

import datetime as dt


from formsift.functions.aggregates import disagreement_flag
from formsift.functions.parsing import (parse_received, serial_to_timestamp, week_midpoint,
                                        week_of_year_blocks, whole_number)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def test_parse_received(spark):
    cases = {
        "2023-01-01 08:36:00": dt.datetime(2023, 1, 1, 8, 36),
        "2023/01/01 06:52:00": dt.datetime(2023, 1, 1, 6, 52),
        "2023-01-01T09:26:00.000": dt.datetime(2023, 1, 1, 9, 26),
        "2023-01-01T19:06:00": dt.datetime(2023, 1, 1, 19, 6),
        "2023-01-01": dt.datetime(2023, 1, 1),
        "2023/01/05": dt.datetime(2023, 1, 5),
        "2023-01-01T10:00:00.1234567": dt.datetime(2023, 1, 1, 10, 0, 0, 123456),
        "2023-01-01 10:00:00.5": dt.datetime(2023, 1, 1, 10, 0, 0, 500000),
        "n/a": None, "pending": None, "": None, None: None,
        "31.02.2024 10:00": None, "2023-02-31": None, "2023-01-01 25:00:00": None,
        "2023-01-01 10:00:60": None, "2023-01/01": None, "2023-13-01": None,
    }
    df = one_column(spark, list(cases)).select("v", parse_received("v").alias("t"))
    got = {r["v"]: r["t"] for r in df.collect()}
    assert got == cases


def test_whole_number(spark):
    cases = {"7": 7, " 7 ": 7, "7 staff": 7, "about 7": 7, "7.0": 7, "7.9": 7, "-3.5": -3,
             "1,250 staff": 1250, "": None, "unknown": None, None: None, "#123": 123,
             "123 (dup)": 123, "x": None}
    df = one_column(spark, list(cases)).select("v", whole_number("v").alias("n"))
    assert {r["v"]: r["n"] for r in df.collect()} == cases


def test_week_midpoint(spark):
    days = [dt.date(2023, 12, 31), dt.date(2023, 1, 1), dt.date(2023, 1, 7),
            dt.date(2023, 1, 8), dt.date(2024, 3, 4), dt.date(2025, 1, 1), None]
    df = one_column(spark, days, "date").select(
        "v", week_of_year_blocks("v").alias("w"), week_midpoint("v").alias("m"))
    got = {r["v"]: (r["w"], r["m"]) for r in df.collect()}
    assert got[dt.date(2023, 12, 31)] == (53, dt.date(2024, 1, 3))
    assert got[dt.date(2023, 1, 1)] == (1, dt.date(2023, 1, 4))
    assert got[dt.date(2023, 1, 7)] == (1, dt.date(2023, 1, 4))
    assert got[dt.date(2023, 1, 8)] == (2, dt.date(2023, 1, 11))
    assert got[dt.date(2024, 3, 4)] == (10, dt.date(2024, 3, 7))
    assert got[dt.date(2025, 1, 1)][1] is None
    assert got[None] == (None, None)


def test_serial_dates(spark):
    df = one_column(spark, [25569.0, 45000.5, 45000.000005787, None], "double")
    got = [r["t"] for r in df.orderBy("i").select(serial_to_timestamp("v").alias("t")).collect()]
    assert got == [dt.datetime(1970, 1, 1), dt.datetime(2023, 3, 15, 12),
                   dt.datetime(2023, 3, 15, 0, 0, 0, 500000), None]


def test_disagreement_flag_counts_null_as_value(spark):
    rows = [("same", 1, "a"), ("same", 1, "a"), ("null_vs_value", 1, None),
            ("null_vs_value", None, None), ("two_nulls", None, None), ("two_nulls", None, None),
            ("case", 1, "a"), ("case", 1, "A"), ("space", 1, "a"), ("space", 1, "a "),
            ("single", 5, "z")]
    df = spark.createDataFrame(rows, "g string, n long, s string")
    got = {r["g"]: (r["fn"], r["fs"]) for r in df.groupBy("g").agg(
        disagreement_flag("n").alias("fn"), disagreement_flag("s").alias("fs")).collect()}
    assert got == {"same": (False, False), "null_vs_value": (True, False),
                   "two_nulls": (False, False), "case": (False, True),
                   "space": (False, True), "single": (False, False)}
