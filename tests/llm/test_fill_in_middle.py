"""Fill-in-the-middle examples compared with cutting whole texts."""

from __future__ import annotations

import re

import pytest
import zstandard

from effectpanel.llm.fill_in_middle import draws, fill_in_middle, frame_text, frame_texts, restored_text

TEXTS = [
    None,
    "",
    "one line",
    "a\nb\nc",
    "\n\n\n",
    "é x\r\nü\n" * 50,
    "holds <M> itself\n",
    "long line " * 20_000 + "\nshort\n",
    "".join(f"line {i} 日本\n" for i in range(40_000)),  # many frames
]


def _plain(key, text, seed):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    drawn = draws(key, seed)
    first, last = sorted(h % (len(lines) + 1) for h in drawn[:2])
    if not lines or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text or ""
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:last], lines[last:]))
    if drawn[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("seed", range(3))
def test_examples_equal_cuts_of_the_whole_text(spark, seed):
    rows = [(i, text, b"x") for i, text in enumerate([*TEXTS, TEXTS[3]])]
    docs = spark.createDataFrame([*rows, (None, "no id\nat all\n", b"")], "doc_id long, text string, frames binary")
    made = fill_in_middle(frame_texts(docs), seed=seed).collect()
    assert len(made) == len(rows) + 1
    for row in made:
        text = "no id\nat all\n" if row.doc_id is None else rows[row.doc_id][1]
        want = _plain("" if row.doc_id is None else str(row.doc_id), text, seed)
        output = b"".join(map(zstandard.decompress, row.output)).decode()
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, output) == want
        assert b"".join(restored_text(row.output, row.form)).decode() == (text or "")


def test_a_cut_moves_all_other_frames_as_they_are():
    text = frame_text(TEXTS[-1], 1 << 14)
    held = set(text.frames)
    cuts = [text.cut(line) for line in (0, 12_345, 30_001, 40_000)]
    parts = [text.between(*pair) for pair in zip(cuts, cuts[1:])]
    assert sum(frame not in held for part in parts for frame in part) == 4
    assert b"".join(zstandard.decompress(f) for part in parts for f in part).decode() == TEXTS[-1]


def test_no_examples_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(frame_texts(docs)).count() == 0


def test_only_a_share_is_cut(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'a\nb\n' AS text")
    made = fill_in_middle(frame_texts(docs), percent=30, suffix_first_percent=0).groupBy("form").count().collect()
    shares = {r.form: r["count"] / 400 for r in made}
    assert set(shares) == {"plain", "psm"} and 0.2 < shares["psm"] < 0.4
