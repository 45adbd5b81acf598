"""Repeated passages and near duplicates against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from effectpanel.llm import near_duplicates
from effectpanel.llm.near_duplicates import near_duplicate_groups
from effectpanel.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, id string, run int, node int"


def made_up_texts(seed: int = 3) -> list[tuple[int | None, str | None]]:
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]

    def text(n: int) -> list[str]:
        return [draw.choice(words) for _ in range(n)]

    shared, base = text(70), text(200)
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \n\t "), (4, "One two"), (5, "one TWO")]
    for i in range(10, 20):
        rows.append((i, " ".join(text(30) + shared + text(40))))
    for i in range(20, 50):
        copy = list(base)
        for place in draw.sample(range(200), draw.choice([0, 1, 3, 5, 9])):
            copy[place] = draw.choice(words)
        rows.append((i, "\n".join(copy)))
    rows += [(60, "again " * 120), (61, "again " * 49), (62, "again " * 300), (63, "ä漢 " * 60)]
    rows += [(64, " ".join(shared[:49])), (65, " ".join(shared[10:60])), (None, " ".join(base))]
    draw.shuffle(rows)
    return rows


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA)


def test_passages_go_from_all_but_their_first_document(spark):
    rows = made_up_texts()
    owner: dict[tuple, int] = {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").split()
        for k in range(len(words) - 49):
            owner.setdefault(tuple(words[k : k + 50]), doc)
    expected = {}
    for doc, text in rows:
        words = (text or "").split()
        covered = set()
        for k in range(len(words) - 49):
            if doc is not None and owner[tuple(words[k : k + 50])] < doc:
                covered.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in covered)
        expected[doc] = (len(words), len(covered), kept)
    got = remove_repeated_passages(table(spark, rows)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert len(got) == len(rows)
    assert sum(e[1] > 0 for e in expected.values()) > 20


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1)))


@pytest.mark.parametrize("block", [256, 4])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = made_up_texts(seed=block)
    sets = {doc: shingles(text, 5) for doc, text in rows if doc is not None}
    group = {doc: doc for doc in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = {d: min(old, new) if g in (old, new) else g for d, g in group.items()}
    got = {r.doc_id: r for r in near_duplicate_groups(table(spark, rows)).collect()}
    assert {d: r.component_id for d, r in got.items() if d is not None} == group
    assert all(r.n_shingles == len(sets[d]) for d, r in got.items() if d is not None)
    assert all(r.kept == (r.component_id == d) for d, r in got.items() if d is not None)
    assert got[None].component_id is None and got[None].kept


def test_texts_of_one_template_drop_out_uncompared(spark, monkeypatch):
    """Thousands of texts share 65 to 75% of their shingles; only planted near copies are linked."""
    draw = random.Random(11)
    template = [f"t{i}" for i in range(120)]
    own = {i: [f"d{i}x{k}" for k in range(draw.choice([20, 25, 28]))] for i in range(2500)}
    texts = {i: template + words for i, words in own.items()}
    expected = {i: i for i in texts}
    for i in range(0, 2500, 100):
        # A near copy of the text before it, with one changed word at the end.
        texts[i + 1] = [*texts[i][:-1], "changed"]
        expected[i + 1] = i
    left = []
    with_partners = near_duplicates._with_partners

    def watched(crowded, percent):
        found = with_partners(crowded, percent)
        left.append((crowded.count(), found.count()))
        return found

    monkeypatch.setattr(near_duplicates, "_with_partners", watched)
    got = near_duplicate_groups(table(spark, [(i, " ".join(t)) for i, t in texts.items()]))
    assert {r.doc_id: r.component_id for r in got.collect()} == expected
    [(crowded, compared)] = left
    assert crowded > 2000 and compared <= 50


def test_empty_tables(spark):
    none = table(spark, [])
    assert remove_repeated_passages(none).count() == 0
    assert near_duplicate_groups(none).count() == 0
