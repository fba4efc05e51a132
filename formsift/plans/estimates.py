"""What repeated submissions say about each other, estimated from all of them.

``misfiled_pairs`` finds submissions of one visit that were filed under different sites or days, by
record linkage: how well each compared fact tells a repeated visit from a chance neighbour is
learned from the candidate pairs themselves.  ``answer_estimates`` weighs the accounts that
contradict each other on a visit by how reliable they prove over all visits.

Both learn by expectation maximisation over summaries instead of rows: pairs count by the pattern
of facts they agree on, and answers are summed up by account and question where they lie.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from formsift.functions.parsing import serial_to_timestamp, whole_number
from formsift.operators.tables import distinct_copies
from formsift.plans.checklist import PARENT_ANSWERS, PARENT_KEY, ROOM_TABLES
from formsift.plans.parent import parent_submissions, submissions_with_winner
from formsift.plans.rooms import normalize_rooms
from formsift.session import new_work_dir
from formsift.sources.tables import Tables

LINK_FACTS = (*PARENT_ANSWERS, "_submitted_by", "rooms")
_BLOCK = ("unit", "staff", "start_day")     # what both submissions of a candidate pair share
_SILENT, _DIFFERS, _AGREES = 0, 1, 2        # what a fact says about a pair


# ---------------------------------------------------------------- misfiled visits

def link_facts(submissions: DataFrame, rooms: dict[str, DataFrame]) -> DataFrame:
    """Each submission with its block and the facts that pairs are compared by."""
    observed = reduce(DataFrame.unionByName, [
        normalize_rooms(distinct_copies(child), name).select("_parent_index", "room")
        for name, child in rooms.items()])
    sets = observed.where("room IS NOT NULL").groupBy("_parent_index").agg(
        F.array_sort(F.collect_set("room")).alias("rooms"))
    named = submissions.select(
        "_index", *PARENT_KEY, whole_number("staff_on_duty").alias("staff"),
        F.to_date(serial_to_timestamp("start")).alias("start_day"), *PARENT_ANSWERS,
        F.nullif(F.trim("_submitted_by"), F.lit("")).alias("_submitted_by"))
    return named.join(sets, named["_index"] == sets["_parent_index"], "left").drop("_parent_index")


def candidate_pairs(facts: DataFrame) -> DataFrame:
    """``(index_a, index_b, differs, pattern)`` for submissions of one block with different visit
    keys.  A block is what one unit type reports on one day with one staff count."""
    whole = facts.dropna(subset=list(_BLOCK))
    a, b = whole.alias("a"), whole.alias("b")
    same = {k: F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in ("site", "visit_date")}
    on = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in _BLOCK]
    pairs = a.join(b, reduce(Column.__and__, on) & (F.col("a._index") < F.col("b._index"))
                   & ~(same["site"] & same["visit_date"]))
    says = [F.coalesce(F.when(F.col(f"a.{f}") == F.col(f"b.{f}"), _AGREES)
                        .when(F.col(f"a.{f}") != F.col(f"b.{f}"), _DIFFERS), F.lit(_SILENT)) for f in LINK_FACTS]
    return pairs.select(
        F.col("a._index").alias("index_a"), F.col("b._index").alias("index_b"),
        F.when(same["visit_date"], "site").when(same["site"], "visit_date").otherwise("both").alias("differs"),
        sum((s * 3 ** i for i, s in enumerate(says)), F.lit(0)).cast("int").alias("pattern"))


def linkage_probabilities(patterns: np.ndarray, counts: np.ndarray, n_facts: int = len(LINK_FACTS),
                          moves: float = 1e-8) -> np.ndarray:
    """For each pattern the probability that its pairs are one visit each.

    A share of all pairs is one visit.  Facts agree independently, with one chance among those and
    another among the rest; all are learned from the number of pairs of each pattern.
    """
    says = patterns[:, None] // 3 ** np.arange(n_facts) % 3
    agrees, telling = (says == _AGREES).astype(float), (says != _SILENT).astype(float)

    def shares(weight: np.ndarray) -> np.ndarray:
        return (weight @ agrees + 1) / (weight @ telling + 2)

    share, same, other = 0.1, np.full(n_facts, 0.9), shares(counts)
    while True:
        odds = (np.log(share / (1 - share)) + agrees @ np.log(same / other)
                + (telling - agrees) @ np.log((1 - same) / (1 - other)))
        p = 1 / (1 + np.exp(-odds))
        renewed = (counts @ p + 1) / (counts.sum() + 2), shares(counts * p), shares(counts * (1 - p))
        moved = max(abs(renewed[0] - share), *abs(renewed[1] - same), *abs(renewed[2] - other))
        share, same, other = renewed
        if moved < moves:
            return p


def misfiled_pairs(submissions: DataFrame, rooms: dict[str, DataFrame]) -> DataFrame:
    """Pairs of submissions that are one visit more likely than not, though filed under different
    visit keys, with what the keys differ in."""
    pairs = candidate_pairs(link_facts(submissions, rooms).checkpoint())
    # At most three to the power of the number of facts rows, however many pairs there are.
    found = pairs.groupBy("pattern").count().orderBy("pattern").collect()
    patterns = np.array([r["pattern"] for r in found], dtype=np.int64)
    p = linkage_probabilities(patterns, np.array([r["count"] for r in found], dtype=float)) if found else []
    likely = submissions.sparkSession.createDataFrame(
        [(int(k), float(v)) for k, v in zip(patterns, p) if v >= 0.5], "pattern int, probability double")
    return pairs.join(F.broadcast(likely), "pattern").select("index_a", "index_b", "differs", "probability")


# ---------------------------------------------------------------- likely true answers

_CASE = (*PARENT_KEY, "question")
_ACCOUNT, _QUESTION, _MOVED = 0, 1, 2       # what a row of sums is about


def answer_cases(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Visits and questions with two or more answers, and the accounts ``(account, number)``.

    A case lists its votes ``(account, ones, zeros)``, one for each account by its number.
    """
    answers = (submissions.dropna(subset=list(PARENT_KEY))
               .select(*PARENT_KEY, F.col("_submitted_by").alias("account"),
                       (F.col("_index") == F.col("winner_index")).alias("wins"), *PARENT_ANSWERS)
               .unpivot([*PARENT_KEY, "account", "wins"], list(PARENT_ANSWERS), "question", "answer")
               .where("answer IN (0, 1)"))
    votes = answers.groupBy(*_CASE, "account").agg(
        F.sum("answer").alias("ones"), F.sum(1 - F.col("answer")).alias("zeros"),
        F.max(F.when(F.col("wins"), F.col("answer"))).alias("kept")).checkpoint()
    accounts = votes.select("account").dropna().distinct().select(
        "account", (F.row_number().over(Window.orderBy("account")) - 1).alias("number")).checkpoint()
    vote = F.struct(F.col("number").alias("account"), "ones", "zeros")
    cases = votes.join(accounts, "account", "left").groupBy(*_CASE).agg(
        F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"), F.max("kept").alias("kept"),
        F.collect_list(F.when(F.col("number").isNotNull(), vote)).alias("votes"))
    return cases.where("ones + zeros >= 2 AND size(votes) > 0").checkpoint(), accounts


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _votes(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Account, ones and zeros of all votes of a batch, and where each case's votes start."""
    column = batch.column("votes")
    starts = _numbers(column.offsets)[:-1]
    return *map(_numbers, column.flatten().flatten()), starts - starts[:1]


def _chances(batch: pa.RecordBatch, odds: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
    """The chance of each case that 1 is true, by the log odds of accounts and questions; without
    them the share of ones."""
    if odds is None:
        ones, zeros = _numbers(batch.column("ones")), _numbers(batch.column("zeros"))
        return ones / (ones + zeros)
    account, ones, zeros, starts = _votes(batch)
    said = np.add.reduceat((ones - zeros) * odds[_ACCOUNT][account], starts)
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-said - odds[_QUESTION][_questions(batch)]))


def _questions(batch: pa.RecordBatch) -> np.ndarray:
    return _numbers(pc.index_in(batch.column("question"), pa.array(PARENT_ANSWERS)))


def chance_sums(cases: DataFrame, n_accounts: int, before: tuple | None, odds: tuple | None) -> DataFrame:
    """Summed chances and their number by account and question under ``odds``, and how far any chance
    is from the one under ``before``: ``(of, number, chance, given)``.

    Each task sums up its own cases, so it puts out a row for each account and question at most.
    """
    def run(batches):
        sums = {_ACCOUNT: np.zeros((2, n_accounts)), _QUESTION: np.zeros((2, len(PARENT_ANSWERS)))}
        moved = 0.0
        for batch in batches:
            if not batch.num_rows:
                continue
            t, (account, ones, zeros, starts) = _chances(batch, odds), _votes(batch)
            moved = max(moved, np.abs(t - _chances(batch, before)).max())
            each = np.repeat(t, np.diff(starts, append=len(account)))
            for of, key, chance, given in ((_ACCOUNT, account, ones * each + zeros * (1 - each), ones + zeros),
                                           (_QUESTION, _questions(batch), t, np.ones(len(t)))):
                sums[of] += [np.bincount(key, x, sums[of].shape[1]) for x in (chance, given)]
        for of, (chance, given) in (sums | {_MOVED: np.array([[moved], [1.0]])}).items():
            met = np.flatnonzero(given)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(met), of)), pa.array(met), pa.array(chance[met]),
                                              pa.array(given[met])], ["of", "number", "chance", "given"])

    return cases.select("question", "ones", "zeros", "votes").mapInArrow(
        run, "of long, number long, chance double, given double")


def _collected(sums: DataFrame, n_accounts: int) -> list[np.ndarray]:
    """The sums of all tasks, by what they are about; one number for each account and question."""
    total = F.when(F.col("of") == _MOVED, F.max("chance")).otherwise(F.sum("chance"))
    found = sums.groupBy("of", "number").agg(total.alias("chance"), F.sum("given").alias("given")).toArrow()
    of, number, chance, given = (found.column(c).to_numpy() for c in found.column_names)
    out = [np.zeros((2, n)) for n in (n_accounts, len(PARENT_ANSWERS), 1)]
    for k, into in enumerate(out):
        into[:, number[of == k]] = chance[of == k], given[of == k]
    return out


def answer_estimates(submissions: DataFrame, moves: float = 1e-6) -> tuple[DataFrame, DataFrame]:
    """The likely answer of each contradicted case, and ``(account, reliability, answers)``.

    An answer speaks for itself with the odds that its account is right; an account is as
    reliable as its answers are likely, starting from four right answers out of five.

    The chances of a case follow from the odds of its accounts and question, so only these go from
    one turn to the next, and the cases stay where they are.
    """
    cases, accounts = answer_cases(submissions)
    n_accounts = accounts.count()
    before, odds = None, None
    (right, given), (ones, counted), _ = _collected(chance_sums(cases, n_accounts, before, odds), n_accounts)
    answers = given.astype(np.int64)
    while True:
        reliability, b = (right + 4) / (given + 5), (ones + 1) / (counted + 2)
        before, odds = odds, (np.log(reliability / (1 - reliability)), np.log(b / (1 - b)))
        (right, given), (ones, counted), (moved, _) = _collected(
            chance_sums(cases, n_accounts, before, odds), n_accounts)
        if moved[0] < moves:
            break

    def weighed(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.select([*_CASE, "kept"]).append_column("t", pa.array(_chances(batch, odds)))

    contradicted = cases.where("ones > 0 AND zeros > 0")
    chances = contradicted.mapInArrow(weighed, StructType([*cases.select(*_CASE, "kept").schema,
                                                           StructField("t", DoubleType())]))
    likely = F.col("t") >= 0.5
    proven = submissions.sparkSession.createDataFrame(
        pa.table({"number": np.arange(n_accounts), "reliability": reliability, "answers": answers}))
    return chances.select(
        *_CASE, likely.cast("long").alias("likely_answer"),
        F.when(likely, F.col("t")).otherwise(1 - F.col("t")).alias("chance"),
        F.col("kept").alias("kept_answer")), accounts.join(proven.where("answers > 0"), "number").drop("number")


# ---------------------------------------------------------------- (spark, root) queries

def misfiled_visits(spark: SparkSession, root: str) -> DataFrame:
    """Submissions of one visit that were filed under different sites or days by mistake."""
    t = Tables(spark, root)
    return misfiled_pairs(parent_submissions(t.checklists, t.facilities, t.unit_codes),
                          {name: getattr(t, name) for name in ROOM_TABLES})


def likely_true_answers(spark: SparkSession, root: str) -> DataFrame:
    """The likely answer where submissions of one visit disagree, beside the one the cleaning
    keeps.  The reliability of each account is written next to it."""
    t = Tables(spark, root)
    answers, accounts = answer_estimates(submissions_with_winner(t.checklists, t.facilities, t.unit_codes))
    out = new_work_dir(spark, "likely-answers")
    accounts.write.parquet(f"{out}/accounts")
    answers.write.parquet(f"{out}/answers")
    return spark.read.parquet(f"{out}/answers")
