"""Byte-level BPE over a corpus by merge replay.

Texts are cut into pieces by a split pattern, and each distinct piece is encoded
once. The distinct pieces of a group of texts lie in one array of symbols with
links to their neighbours; an inverted index names, for every merge, the
positions where its pair stands. Merges are replayed in rank order over these
positions, and each touches only its two neighbours.
"""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectpanel.llm.words import text_groups

#: The split pattern that belongs to the rank files.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Bytes of new pieces that one replay takes, and pieces that a worker remembers.
REPLAY_BYTES, REMEMBERED = 400_000, 300_000


def read_ranks(spark: SparkSession, path: str | None = None) -> bytes:
    """The content of a rank file; by default the one in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


class MergeReplay:
    """Encodes pieces by the ranks of a byte-level BPE vocabulary."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.merges = {
            (self.ranks[token[:i]] << 32) | self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        singles = [self.ranks[bytes([b])] for b in range(256)]
        self.single = np.array(singles, np.int32)
        self.first = np.array(
            [self.merges.get((a << 32) | b, -1) for a in singles for b in singles], np.int64
        )
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None], pattern: regex.Pattern) -> list[bytes]:
        """The ids of each text as packed little-endian unsigned 32-bit integers."""
        pieces = [pattern.findall(text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*pieces).difference(self.known)
        waiting: list[str] = []
        size = 0
        for piece in new:
            data = piece.encode()
            if data in self.ranks:
                self.known[piece] = self.ranks[data].to_bytes(4, "little")
                continue
            waiting.append(piece)
            size += len(data)
            if size > REPLAY_BYTES:
                self._learn(waiting)
                waiting, size = [], 0
        self._learn(waiting)
        known = self.known.__getitem__
        return [b"".join(map(known, own)) for own in pieces]

    def _learn(self, pieces: list[str]) -> None:
        if pieces:
            ids = self.replay([piece.encode() for piece in pieces])
            self.known.update(zip(pieces, ids, strict=True))

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """Apply every merge in rank order to all pieces; returns their packed ids."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(piece) for piece in pieces])
        starts = np.concatenate([[0], ends[:-1]])
        right = np.arange(1, len(data) + 1, dtype=np.int32)
        left = right - 2
        right[ends - 1] = -1
        left[starts] = -1
        symbols = array("i", self.single[data].tobytes())
        right, left = array("i", right.tobytes()), array("i", left.tobytes())

        pairs = self.first[data[:-1].astype(np.int64) * 256 + data[1:]]
        pairs[ends[:-1] - 1] = -1
        order = np.argsort(pairs, kind="stable")
        order = order[np.searchsorted(pairs[order], 0) :]
        at, cuts = np.unique(pairs[order], return_index=True)
        index = {
            rank: places.tolist()
            for rank, places in zip(at.tolist(), np.split(order, cuts[1:]), strict=True)
        } if len(at) else {}
        ranks = list(index)
        heapify(ranks)
        merges, firsts = self.merges.get, starts.tolist()

        while ranks:
            rank = heappop(ranks)
            places, later, held = sorted(index.pop(rank)), [], -1
            for place in places:
                if place < held:
                    later.append(place)
                    continue
                symbol, after = symbols[place], right[place]
                if symbol < 0 or after < 0 or merges((symbol << 32) | symbols[after]) != rank:
                    continue
                beyond, before = right[after], left[place]
                symbols[place], symbols[after], right[place] = rank, -1, beyond
                made = []
                if beyond >= 0:
                    left[beyond] = place
                    made.append((merges((rank << 32) | symbols[beyond]), place))
                if before >= 0:
                    made.append((merges((symbols[before] << 32) | rank), before))
                for fresh, where in made:
                    if fresh is None:
                        continue
                    if fresh in index:
                        index[fresh].append(where)
                    else:
                        index[fresh] = [where]
                        heappush(ranks, fresh)
                    if fresh < rank:
                        # This piece has an earlier merge to do before its other places.
                        piece = bisect_right(firsts, place)
                        held = firsts[piece] if piece < len(firsts) else len(data)
            if later:
                if rank not in index:
                    heappush(ranks, rank)
                index[rank] = index.get(rank, []) + later

        out = np.frombuffer(symbols, np.int32)
        live = out >= 0
        packed = out[live].astype("<u4").tobytes()
        stops = (np.cumsum(live)[ends - 1] * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _replay(rank_file: bytes) -> MergeReplay:
    return MergeReplay(rank_file)


def encode_texts(
    docs: DataFrame,
    ranks: bytes,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str | None = None,
    pattern: str = PIECES,
) -> DataFrame:
    """Add the token ids of each text, packed as little-endian unsigned 32-bit integers.

    With ``decoded_col`` the bytes that these ids decode to are added too, which
    saves sending the ids through a second Python worker. All other columns and
    all rows stay; columns already called like the new ones are replaced. Null
    and empty texts have no tokens. Strings of special tokens are ordinary text.
    """
    new = [ids_col, *([decoded_col] if decoded_col else [])]
    out = docs.drop(*new).select("*", *[F.lit(None).cast("binary").alias(name) for name in new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, pieces = _replay(ranks), regex.compile(pattern)
        for part, texts in text_groups(batches, text_col):
            ids = model.encode(texts, pieces)
            columns = [ids, map(model.decode, ids)][: len(new)]
            added = [pa.array(values, pa.binary()) for values in columns]
            kept = part.columns[: part.num_columns - len(new)]
            yield pa.RecordBatch.from_arrays([*kept, *added], part.schema.names)

    return out.mapInArrow(run, out.schema)


def decode_ids(
    encoded: DataFrame, ranks: bytes, ids_col: str = "ids", bytes_col: str = "decoded"
) -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids stand for none."""
    out = encoded.drop(bytes_col).withColumn(bytes_col, F.lit(None).cast("binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _replay(ranks)
        for part in batches:
            texts = [model.decode(ids.as_py() or b"") for ids in part.column(ids_col)]
            yield part.set_column(part.num_columns - 1, bytes_col, pa.array(texts, pa.binary()))

    return out.mapInArrow(run, out.schema)
