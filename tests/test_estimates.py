"""Estimates over repeated submissions equal plain versions that go through every pair and case."""

from __future__ import annotations

import itertools
import math
import os
from collections import defaultdict

import pytest

from formsift.plans import estimates
from formsift.plans.checklist import PARENT_ANSWERS, PARENT_KEY, ROOM_TABLES
from formsift.plans.parent import parent_submissions, submissions_with_winner
from formsift.sources.tables import Tables


def _linked(rows):
    """Record linkage pair by pair."""
    pairs = []
    for a, b in itertools.combinations(sorted(rows, key=lambda r: r["_index"]), 2):
        block = [(a[k], b[k]) for k in ("unit", "staff", "start_day")]
        if any(x is None or x != y for x, y in block) or all(a[k] == b[k] for k in PARENT_KEY):
            continue
        pairs.append((a["_index"], b["_index"], [None if a[f] is None or b[f] is None else a[f] == b[f]
                                                 for f in estimates.LINK_FACTS]))
    n = len(estimates.LINK_FACTS)

    def share(weights, i):
        told = [(w, f[i]) for w, (_, _, f) in zip(weights, pairs) if f[i] is not None]
        return (sum(w for w, agrees in told if agrees) + 1) / (sum(w for w, _ in told) + 2)
    s, m, u = 0.1, [0.9] * n, [share([1] * len(pairs), i) for i in range(n)]
    while True:
        chances = []
        for _, _, facts in pairs:
            one, two = s, 1 - s
            for i, f in enumerate(facts):
                if f is not None:
                    one, two = one * (m[i] if f else 1 - m[i]), two * (u[i] if f else 1 - u[i])
            chances.append(one / (one + two))
        new = ((sum(chances) + 1) / (len(pairs) + 2), [share(chances, i) for i in range(n)],
               [share([1 - p for p in chances], i) for i in range(n)])
        moved = max(abs(x - y) for x, y in zip([s, *m, *u], [new[0], *new[1], *new[2]]))
        s, m, u = new
        if moved < 1e-8:
            return {(a, b): p for (a, b, _), p in zip(pairs, chances) if p >= 0.5}


def _likely(rows):
    """Answers and reliabilities case by case."""
    cases = defaultdict(list)
    for r in rows:
        if None not in [r[k] for k in PARENT_KEY]:
            for q in PARENT_ANSWERS:
                if r[q] in (0, 1):
                    cases[(*[r[k] for k in PARENT_KEY], q)].append((r["_submitted_by"], r[q]))
    cases = {k: v for k, v in cases.items() if len(v) >= 2}
    t = {k: sum(a for _, a in v) / len(v) for k, v in cases.items()}
    while True:
        given, by_question = defaultdict(list), defaultdict(list)
        for k, v in cases.items():
            by_question[k[-1]].append(t[k])
            for who, a in v:
                given[who].append(t[k] if a else 1 - t[k])
        r = {who: (4 + sum(x)) / (5 + len(x)) for who, x in given.items()}
        b = {q: (1 + sum(x)) / (2 + len(x)) for q, x in by_question.items()}
        new = {}
        for k, v in cases.items():
            odds = b[k[-1]] / (1 - b[k[-1]]) * math.prod((r[w] / (1 - r[w])) ** (1 if a else -1) for w, a in v)
            new[k] = odds / (1 + odds)
        moved = max(abs(new[k] - t[k]) for k in t)
        t = new
        if moved < 1e-6:
            return {k: t[k] for k, v in cases.items() if len({a for _, a in v}) == 2}


@pytest.mark.parametrize("folder, rows", [("sf0.001", 100_000), ("odd", 250)])
def test_misfiled_visits_equal_linkage_pair_by_pair(spark, data_dir, folder, rows):
    t = Tables(spark, os.path.join(data_dir, folder))
    some = t.checklists.orderBy("_index", "export_file").limit(rows)
    submissions = parent_submissions(some, t.facilities, t.unit_codes)
    rooms = {name: getattr(t, name) for name in ROOM_TABLES}
    got = {(r.index_a, r.index_b): r.probability
           for r in estimates.misfiled_pairs(submissions, rooms).collect()}
    assert got == pytest.approx(_linked(estimates.link_facts(submissions, rooms).collect()), abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_likely_answers_equal_estimates_case_by_case(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    want = _likely(submissions_with_winner(t.checklists, t.facilities, t.unit_codes).collect())
    got = {(r.site, r.unit, r.visit_date, r.question): r.chance if r.likely_answer else 1 - r.chance
           for r in estimates.likely_true_answers(spark, os.path.join(data_dir, folder)).collect()}
    assert len(got) > 0 and got == pytest.approx(want, abs=1e-5)


def test_empty_tables_have_no_estimates(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    none = t.checklists.limit(0)
    rooms = {name: getattr(t, name) for name in ROOM_TABLES}
    assert estimates.misfiled_pairs(parent_submissions(none, t.facilities, t.unit_codes), rooms).count() == 0
    answers, accounts = estimates.answer_estimates(submissions_with_winner(none, t.facilities, t.unit_codes))
    assert answers.count() == accounts.count() == 0


def test_turns_move_sums_of_accounts_not_cases(spark):
    # Made-up visits: two accounts of five answer each, one of them may be unnamed.
    rows = [(i, i // 2, f"account {(i + i // 10) % 5}" if i % 11 else None, i - i % 2, *[(i * k // 3) % 2 for k in range(7)])
            for i in range(4000)]
    submissions = spark.createDataFrame(rows, "_index long, site long, _submitted_by string, winner_index long, "
                                        + ", ".join(f"{q} long" for q in PARENT_ANSWERS)).selectExpr(
        "*", "1L AS unit", "DATE'2024-01-01' AS visit_date")
    cases, accounts = estimates.answer_cases(submissions)
    sums = estimates.chance_sums(cases, accounts.count(), None, None)
    assert cases.count() == 2000 * len(PARENT_ANSWERS)
    assert sums.count() <= cases.rdd.getNumPartitions() * (5 + len(PARENT_ANSWERS) + 1)
    given = {(r["of"], r["number"]): r["n"] for r in sums.groupBy("of", "number").agg({"given": "sum"})
             .withColumnRenamed("sum(given)", "n").collect()}
    named = sum(r[2] is not None for r in rows)
    assert sum(n for (of, _), n in given.items() if of == 0) == named * len(PARENT_ANSWERS)
