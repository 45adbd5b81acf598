"""Token ids and counts against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from effectpanel.llm.byte_bpe import PIECES, MergeReplay, decode_ids, encode_texts, read_ranks
from effectpanel.llm.token_counts import count_tokens, pieces_of, read_model

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    letters = "aaaab eeth  \n\t'srst漢é1290=-=== ABCtionINǴ🙂\x1f "
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 80))) for _ in range(1500)]
    return [*texts, *texts[:5], None, "", "a" * 3000, "=" * 999, " " * 500, "<|endoftext|> it's"]


def rows(spark):
    made = [(i, text, 7) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(made, "doc_id long, text string, ids int")


def test_ids_are_the_librarys_and_decode_to_the_text(spark):
    ranks = read_ranks(spark)
    library = tiktoken.Encoding(
        "own", pat_str=PIECES, mergeable_ranks=MergeReplay(ranks).ranks, special_tokens={}
    )
    encoded = encode_texts(rows(spark), ranks, decoded_col="at_once")
    for row in decode_ids(encoded, ranks).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.decoded == row.at_once == (row.text or "").encode()


def test_counts_are_the_librarys(spark):
    model = read_model(spark)
    pieces = pieces_of(model)
    lowest = min(pieces.values())
    vocabulary = [*pieces.items(), ("<unk>", lowest), *((f"<0x{b:02X}>", lowest) for b in range(256))]
    library = Tokenizer(Unigram(vocabulary, unk_id=len(pieces), byte_fallback=True))
    for row in count_tokens(rows(spark), model).collect():
        text = "▁" + row.text.replace(" ", "▁") if row.text else ""
        assert row.n_tokens == len(library.encode(text).ids), row.text


def test_empty_table(spark):
    none = rows(spark).filter(F.lit(False))
    assert encode_texts(none, read_ranks(spark)).count() == 0
    assert count_tokens(none, read_model(spark)).count() == 0
