"""Operators against brute-force versions on rows the tests build."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from formsift.operators.components import connected_components
from formsift.operators.ranking import global_rank
from formsift.operators.tables import columns_between, first_per_group, rows_in_repeated_keys


def test_global_rank_matches_sorted_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b"])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score long, tag string").repartition(7)
    order = [F.col("score").desc_nulls_last(), F.col("tag").asc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["rank"] for r in global_rank(df, order, "rank").collect()}

    def key(r):
        return (r[1] is None, -(r[1] or 0), r[2] is None, r[2] or "", r[0])
    expect = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    assert got == expect


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(0, 60)]              # a long chain
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    edges += [(999, 999)]                                      # an isolated node
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find(edges)


@pytest.mark.parametrize("order", ["falling", "shuffled"])
def test_long_chains_converge_in_logarithmic_rounds(spark, order):
    n = 2000
    ids = list(range(n, 0, -1))
    if order == "shuffled":
        random.Random(3).shuffle(ids)
    df = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    rounds = []
    got = {r["node"]: r["component"]
           for r in connected_components(df, on_round=rounds.append).collect()}
    assert got == {i: 1 for i in ids}
    assert len(rounds) <= 2 * math.log2(n)


def test_first_per_group_and_repeated_keys_treat_null_as_key(spark):
    rows = [(None, 1), (None, 2), (1, 3), (2, 4), (2, 5)]
    df = spark.createDataFrame(rows, "k long, v long")
    first = {r["k"]: r["v"] for r in first_per_group(df, ["k"], [F.col("v").desc()]).collect()}
    assert first == {None: 2, 1: 3, 2: 5}
    rep = sorted((r["k"] is None, r["v"], r["group_size"])
                 for r in rows_in_repeated_keys(df, ["k"]).collect())
    assert rep == [(False, 4, 2), (False, 5, 2), (True, 1, 2), (True, 2, 2)]


def test_columns_between():
    cols = ["a", "b", "c", "d", "e"]
    assert columns_between(cols, "b", "d", ["c", "zzz"]) == ["b", "d"]
