"""Scores on held-out documents, recurring lines and surrogates."""

from __future__ import annotations

import os
import random

from formsift.llm.compression_quality import document_quality
from formsift.llm.recurring_lines import drop_recurring_lines
from formsift.llm.surrogates import replace_personal_data
from formsift.llm.toxicity import document_toxicity


def _right(spark, root, scores, label):
    rows = scores.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    return sum(r["predicted"] == r[label] for r in rows) / len(rows)


def test_scores_are_right_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    assert _right(spark, root, document_quality(spark, root), "quality") > 0.97
    assert _right(spark, root, document_toxicity(spark, root), "toxic") > 0.97


def test_recurring_lines_go_and_copies_stay(spark):
    notice = "This notice number {} was printed by the office of public records today"
    copied = "\n".join(f"line {w} of a text that was copied as a whole" for w in ("one", "two", "three"))
    rows = [(i, f"Own words {'abcdefgh'[i]} begin here\n{notice.format(i)}\n", "x") for i in range(8)]
    rows += [(10 + i, copied, "x") for i in range(9)] + [(30, None, None), (31, "", None)]
    got = {r["doc_id"]: r for r in drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string, keys string")).collect()}
    assert all("notice" not in got[i]["text"] and "Own words" in got[i]["text"] for i in range(8))
    assert all(got[10 + i]["text"] == copied for i in range(9))
    assert got[30]["text"] is None and got[31]["text"] == ""


def _cleaned(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in drop_recurring_lines(rows).orderBy("doc_id").collect()]


def _sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(words))


def test_notice_goes_though_one_of_its_documents_has_many_copies(spark):
    rng = random.Random(1)
    notice = "All rights to this page are held by the office of public records"
    own = ["\n".join(_sentence(rng, 20) for _ in range(4)) for _ in range(12)]
    got = _cleaned(spark, [f"{t}\n{notice}" for t in own + [own[0]] * 60])
    assert got == own + [own[0]] * 60


def test_notice_of_many_lines_goes_from_under_a_single_own_line(spark):
    rng = random.Random(2)
    notice = "\n".join(_sentence(rng, 10) for _ in range(8))
    own = [_sentence(rng, 8) for _ in range(40)]
    assert _cleaned(spark, [f"{t}\n{notice}" for t in own]) == own


def test_repeated_rows_count_once(spark):
    rng = random.Random(4)
    text = "\n".join(_sentence(rng, 12) for _ in range(3))
    rows = spark.createDataFrame([(1, text)] * 5 + [(2, text)], "doc_id long, text string")
    assert {r["text"] for r in drop_recurring_lines(rows).collect()} == {text}
    notice = "This page is held by the office of public records"
    rows = spark.createDataFrame([(i, f"{_sentence(rng, 12)}\n{notice}") for i in (1, 2)] * 4, "doc_id long, text string")
    assert all(notice in r["text"] for r in drop_recurring_lines(rows).collect())


def test_edited_copies_keep_their_lines(spark):
    rng = random.Random(3)
    lines = [_sentence(rng, n) for n in (40, 25, 60, 12, 30)]
    texts = []
    for _ in range(200):
        words = [[w if rng.random() > 0.03 else _sentence(rng, 1) for w in x.split()] for x in lines]
        texts.append("\n".join(map(" ".join, words)))
    assert _cleaned(spark, texts) == texts


def test_surrogates_are_distinct_and_keep_their_form(spark):
    # All persons, addresses and numbers are made up for the test.
    rows = [(i, f"Mr {a}{b} wrote from {a}{b}@mail.example.com") for i, (a, b) in enumerate(
        (a, b) for a in "ABCDEFGH" for b in ("ab", "cd", "ef", "gh"))]
    rows += [(90, "Mr Aab again, card 4111111111111111"), (91, None), (92, "nothing")]
    got = {r["doc_id"]: r["text"] for r in replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    names = [got[i].split()[1] for i in range(32)]
    assert len(set(names)) == 32 and got[90].split()[1] == names[0]
    assert "4111111111111111" not in got[90] and got[90].split()[-1].isdigit()
    assert got[91] is None and got[92] == "nothing"


def _replaced(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in replace_personal_data(rows, "key").orderBy("doc_id").collect()]


def test_whole_names_and_all_phone_formats_are_replaced(spark):
    # All persons and numbers are made up for the test.
    names = ["Mr John Smith", "Mr McDonald", "Mrs O'Brien", "Frau Anna Maier-Lenz", "Herr van der Berg",
             "Prof. Dr. J. R. Miller", "Mme d'Arcy"]
    parts = ["John", "Smith", "Donald", "Brien", "Anna", "Maier", "Lenz", "Berg", "Miller", "Arcy", "J."]
    got = _replaced(spark, [f"then {n} left" for n in names])
    assert not [p for p in parts if any(p in g for g in got)], got
    assert all(g.startswith("then " + n.split()[0]) and g.endswith(" left") for g, n in zip(got, names)), got
    phones = ["(017) 555-7713", "555-010-7713", "+1.555.010.7713", "+33 1 55 50 10 77", "01 55 50 10 77",
              "020 7946 0958", "+1 (555) 010-7713", "+442079460958"]
    for old, new in zip(phones, _replaced(spark, [f"call {p} now" for p in phones])):
        new = new.removeprefix("call ").removesuffix(" now")
        assert new != old and [c.isdigit() or c for c in new] == [c.isdigit() or c for c in old]


def test_mentions_of_one_person_or_number_stay_together(spark):
    # All persons, addresses and numbers are made up for the test.
    got = _replaced(spark, ["Mr Smith", "Mr. Smith", "Dr Smith's", "Mr John Smith", "Mr Smyth"])
    surnames = [g.split()[-1].removesuffix("'s") for g in got]
    assert len(set(surnames[:4])) == 1 and surnames[4] != surnames[0], got
    assert got[1].startswith("Mr. ") and got[2].startswith("Dr ") and got[2].endswith("'s")
    digits = ["".join(c for c in g if c.isdigit())[-10:] for g in _replaced(
        spark, ["+1 555 010 7713", "(555) 010-7713", "555.010.7713"])]
    assert len(set(digits)) == 1
    cards = _replaced(spark, ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"])
    assert len({c.replace(" ", "").replace("-", "") for c in cards}) == 1 and cards[0][4] == " "
    mails = _replaced(spark, ["Jo.Doe@mail.example.com", "jo.doe@mail.example.com"])
    assert mails[0].lower() == mails[1] != mails[0]


def test_one_letter_addresses_of_one_domain_all_get_surrogates(spark):
    # Made-up addresses: more than there are surrogates of their length.
    rows = [(i, f"write to {c}@mail.example.com", "x") for i, c in enumerate("abcdefghijklmnopqrstuvwxyz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced string")
    got = replace_personal_data(docs, "key").collect()
    assert len({r["text"] for r in got}) == 26 and {r["n_replaced"] for r in got} == {1}
    assert not {r["text"] for r in got} & {r[1] for r in rows}
