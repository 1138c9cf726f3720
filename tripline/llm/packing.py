"""Packing tokenized documents into training sequences of one length.

Attention makes a long document dearer than several short ones of the same total length,
so the documents are dealt by an estimated cost, linear plus quadratic in their tokens:
longest first, each to the cheapest sequence that still has room for all of it. What fits
nowhere is cut to fill the gaps, so that no sequence needs padding.

Each task packs what it reads, in blocks of bounded size, and nothing is shuffled. The
less than one sequence that remains at a task's end is cut into lengths that are powers
of two, which trainers take unpadded.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tripline.llm.executors import ship_package
from tripline.llm.token_prefixes import LETTERS, NUMBERS, Remembered, byte_alphabet

SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
)
#: Sequences that are filled together.
BLOCK_SEQUENCES = 512
#: Characters that the library lower-cases and splits just as Python and the pattern below do.
PLAIN = re.compile("[\t-\r -~\x85\xa0-ɏ‐-‧]*")
WORDS = re.compile(f"'(?:[stmd]|re|ve|ll)|[{LETTERS}]+|[{NUMBERS}]|[^{LETTERS}{NUMBERS}]+")


class TokenIds:
    """Token ids, as little-endian 32-bit numbers, for a lower-casing BPE that drops white space.

    No token spans white space there, so each piece between white space is encoded once
    and remembered. Texts with rarer characters go through the library whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.alphabet = byte_alphabet()
        self.model = self.tokenizer.model
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")
        self.pieces = Remembered(self._piece)

    def _piece(self, piece: str) -> bytes:
        ids: list[int] = []
        for word in WORDS.findall(piece.lower()):
            if not word.isascii():
                word = "".join(map(self.alphabet.__getitem__, word.encode()))
            ids += [t.id for t in self.model.tokenize(word)]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if PLAIN.fullmatch(text) and not self.special.search(text):
            return b"".join(map(self.pieces.__getitem__, text.split()))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, kept for the life of the worker."""
    return TokenIds(path)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    tokens: memoryview

    @property
    def length(self) -> int:
        return len(self.tokens) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` tokens, and the others."""
        return self._replace(tokens=self.tokens[: 4 * at]), self._replace(start=self.start + at, tokens=self.tokens[4 * at :])


def fill(pieces: list[Piece], sizes: list[int], quadratic: float) -> tuple[list[list[Piece]], list[Piece]]:
    """Fills sequences of the given sizes to the last token; also returns what is left over.

    The pieces must hold at least as many tokens as the sequences. A piece of n tokens
    costs n + quadratic * n * n.
    """
    room, cost = np.array(sizes), np.zeros(len(sizes))
    filled: list[list[Piece]] = [[] for _ in sizes]
    left = deque()
    for piece in sorted(pieces, key=lambda p: -p.length):
        n = piece.length
        cheapest = int(np.argmin(np.where(room >= n, cost, np.inf)))
        if room[cheapest] < n:
            left.append(piece)
            continue
        filled[cheapest].append(piece)
        room[cheapest] -= n
        cost[cheapest] += n + quadratic * n * n
    for k in np.flatnonzero(room):
        while room[k]:
            piece = left.popleft()
            if piece.length > room[k]:
                piece, rest = piece.cut(int(room[k]))
                left.appendleft(rest)
            filled[k].append(piece)
            room[k] -= piece.length
    return filled, list(left)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    *,
    length: int = 2048,
    end_id: int = 1,
    quadratic: float = 1 / 24576,
) -> DataFrame:
    """Packs the tokens of every document's ``text``, each followed by ``end_id``.

    Returns a row per piece of a document: ``doc_id``; ``start`` and ``length``, its place
    in the document's tokens; ``doc_tokens``, their number; ``sequence_id`` and ``offset``,
    its place in a sequence; ``tokens``, the ids as little-endian 32-bit numbers. Every
    token lies in exactly one piece, and sequences have ``length`` tokens or, at most once
    per task and size, a smaller power of two.

    A null text counts as empty, so it gives ``end_id`` alone. Rows with a null or repeated
    ``doc_id`` are packed like any other. Further columns are not carried along. The
    default ``quadratic`` weighs attention for a model 4,096 wide.
    """
    ship_package(documents.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = token_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 33
        waiting: list[Piece] = []
        waiting_tokens = 0

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal next_id
            out: list[tuple] = []
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    out.append((p.doc_id, p.start, p.length, p.doc_tokens, next_id, offset, p.tokens))
                    offset += p.length
                next_id += 1
            columns = [pa.array(c, pa.int64()) for c in list(zip(*out))[:-1]]
            return pa.RecordBatch.from_arrays([*columns, pa.array([bytes(r[-1]) for r in out], pa.binary())], NAMES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = memoryview(ids.encode(text.as_py() or "") + end)
                piece = Piece(doc_id, 0, len(tokens) // 4, tokens)
                whole = []
                while piece.length >= length:
                    first, piece = piece.cut(length)
                    whole.append([first])
                    if len(whole) == BLOCK_SEQUENCES:
                        yield rows(whole)
                        whole = []
                if whole:
                    yield rows(whole)
                if piece.length:
                    waiting.append(piece)
                    waiting_tokens += piece.length
                if waiting_tokens >= BLOCK_SEQUENCES * length:
                    filled, waiting = fill(waiting, [length] * (waiting_tokens // length), quadratic)
                    waiting_tokens %= length
                    yield rows(filled)
        tail = waiting_tokens % length
        sizes = [length] * (waiting_tokens // length) + [1 << k for k in reversed(range(tail.bit_length())) if tail >> k & 1]
        if sizes:
            yield rows(fill(waiting, sizes, quadratic)[0])

    return documents.select("doc_id", "text").mapInArrow(pack, SCHEMA)


NAMES = [column.split()[0] for column in SCHEMA.split(", ")]
