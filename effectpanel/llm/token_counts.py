"""Token counts under a unigram vocabulary, without the tokens.

A text's tokens are the segmentation with the highest sum of piece scores. An
Aho-Corasick automaton names every vocabulary piece that ends at each position,
and dynamic programming carries only the best score and its number of pieces.
Ties go to the piece that starts first, as the tokenizers decide them. Since no
piece runs from a word into the space after it, a text's count is the sum over
its words with the spaces before them, and each distinct one is counted once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectpanel.llm.words import text_groups

MODEL_FILE = "piece_bpe_32k.model"
#: What a character outside the vocabulary costs below the lowest piece score.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a worker remembers.
REMEMBERED = 500_000
_WORD = re.compile("▁*[^▁]+|▁+")


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """The content of a vocabulary file; by default the one in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def pieces_of(model: bytes) -> dict[str, float]:
    """The ordinary pieces of a vocabulary file with their scores."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    return {
        vocabulary.id_to_piece(i): vocabulary.get_score(i)
        for i in range(vocabulary.get_piece_size())
        if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))
    }


class UnigramCounter:
    """Counts tokens; characters outside the vocabulary count one for each byte."""

    def __init__(self, pieces: dict[str, float]):
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("a piece runs over the end of a word; texts can't be counted by words")
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.characters = {piece for piece in pieces if len(piece) == 1}
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.matches.iter(word):
            ending[end].append(match)
        scores, counts = [0.0], [0]
        for end, found in enumerate(ending):
            best, count = None, 0
            for length, score in sorted(found, reverse=True):
                total = scores[end + 1 - length] + score
                if best is None or total > best:
                    best, count = total, counts[end + 1 - length] + 1
            if word[end] not in self.characters:
                total = scores[end] + self.unknown
                if best is None or total > best:
                    best, count = total, counts[end] + len(word[end].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        words = _WORD.findall("▁" + text.replace(" ", "▁"))
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.count_word(word)
        total = sum(map(known.__getitem__, words))
        if len(known) > REMEMBERED:
            known.clear()
        return total


@lru_cache(maxsize=2)
def _counter(model: bytes) -> UnigramCounter:
    return UnigramCounter(pieces_of(model))


def count_tokens(
    docs: DataFrame, model: bytes, text_col: str = "text", count_col: str = "n_tokens"
) -> DataFrame:
    """Add the number of tokens of each text.

    All other columns and all rows stay; a column already called ``count_col``
    is replaced. Null and empty texts have no tokens. One space is put before a
    text, as the tokenizer does.
    """
    out = docs.drop(count_col).withColumn(count_col, F.lit(0).cast("long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for part, texts in text_groups(batches, text_col):
            counts = pa.array([counter.count(text) for text in texts], pa.int64())
            yield part.set_column(part.num_columns - 1, count_col, counts)

    return out.mapInArrow(run, out.schema)
