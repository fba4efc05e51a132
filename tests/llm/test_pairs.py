"""Near copies, contained items and linked embeddings against brute force."""

from __future__ import annotations

import random

import numpy as np

from formsift.llm.contamination import contained_items
from formsift.llm.embedding_links import embedding_groups
from formsift.llm.near_duplicates import duplicate_groups
from formsift.llm.texts import hash_shingles

# Made-up texts: words w0 ... w999.
RNG = random.Random(4)


def _text(n: int) -> str:
    return " ".join(f"w{RNG.randrange(1000)}" for _ in range(n))


def _shingles(text: str | None) -> set:
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def test_shingle_counts_of_odd_texts():
    texts = [b"", b" \n ", b"A b", b"a b c d e", b"a b c d e f", b"x" * 100_000]
    flat, made = hash_shingles(texts)
    assert made.tolist() == [0, 0, 1, 1, 2, 1] and len(flat) == 5


def test_near_copies_match_brute_force(spark):
    base = _text(120)
    rows = [(1, base), (2, base), (3, base.upper()), (4, None), (5, ""), (6, "one two"), (7, "One  two"),
            (8, "x" * 50_000), (8, "x" * 50_000), (None, base), (9, _text(120))]
    for i in range(10, 40):  # edits of growing number, so that similarities lie around the threshold
        words = base.split()
        for _ in range(1 + i % 6):
            words[RNG.randrange(len(words))] = f"new{i}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, bucket int")
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in duplicate_groups(df).collect()}
    part = {i: i for i, _ in rows if i is not None}
    changed = True
    while changed:
        changed = False
        for a, s in rows:
            for b, t in rows:
                x, y = _shingles(s), _shingles(t)
                if a is not None and b is not None and x and 100 * len(x & y) >= 75 * len(x | y) and part[b] < part[a]:
                    part[a], changed = part[b], True
    assert got == {(i, len(_shingles(t)), part[i] if i is not None else 1) for i, t in rows}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert duplicate_groups(docs).count() == 0
    assert contained_items(docs, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
    assert contained_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_contained_items_match_brute_force(spark):
    items = [(i, _text(6 + 3 * i)) for i in range(20)] + [(90, None), (91, ""), (92, "rare pair")]
    docs = [(i, _text(400) + " " + items[i % 20][1] + " " + _text(300)) for i in range(60)]
    docs += [(100, None), (101, "rare pair"), (102, items[9][1][:40])]
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in contained_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {}
    for d, text in docs:
        for i, item in items:
            s = _shingles(item)
            if s and len(s & _shingles(text)) / len(s) >= 0.75:
                want[d, i] = len(s & _shingles(text)) / len(s)
    assert got == want


def test_linked_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = [(i, [float(x) for x in np.float32(centres[i % 20] + 0.2 * rng.normal(size=16))]) for i in range(200)]
    vectors += [(200, vectors[0][1]), (201, None), (202, [0.0] * 16), (203, [float("nan")] * 16),
                (204, [1.0, None]), (205, []), (206, vectors[0][1][:8])]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_groups(
        spark.createDataFrame(vectors, "vec_id long, embedding array<float>")).collect()}
    m = np.array([v for _, v in vectors[:201]], dtype=np.float32).astype(float)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    close = m @ m.T >= 0.95
    assert sum(got[i][0] for i in range(201)) >= 0.99 * (close.sum() - 201)
    assert all(got[i][0] <= close[i].sum() - 1 for i in range(201))
    assert got[200][1] == 0 and all(got[i] == (0, i) for i in range(201, 207))


def test_long_words_hash_alike_in_any_company():
    word = b"y" * 10_000
    alone, _ = hash_shingles([word])
    for company in ([word] * 7, [b"a b c", word, b"z" * 5000]):
        flat, made = hash_shingles(company)
        assert alone[0] in flat.tolist()


def test_members_just_below_the_threshold_are_linked_as_by_brute_force(spark):
    """Edits at places of their own keep most members apart from the common text and each other."""
    base = _text(200).split()
    rows = [(0, " ".join(base))]
    for i in range(1, 120):
        words = list(base)
        for at in RNG.sample(range(10), 6 + i % 3):  # few texts share their edits
            words[20 * at + 7] = f"edit{at}x{i % 20}"
        rows.append((i, " ".join(words)))
    sets = {i: _shingles(t) for i, t in rows}
    part = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = {k: low if v == high else v for k, v in part.items()}
    assert 1 < len(set(part.values())) < 120
    got = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), bands=64, rows=4).collect()
    assert {r.doc_id: r.component_id for r in got} == part
