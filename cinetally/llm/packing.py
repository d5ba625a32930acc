"""Packing of tokenised documents into training sequences by the sum-of-squares rule.

A document longer than a sequence first fills whole sequences. What is left of it goes, as it
arrives, to the open sequence (or a new one) that makes the sum over all fill levels of the
squared number of open sequences at that level smallest. This keeps many levels within reach, so that
later pieces find a sequence which they complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cinetally.llm.word_ids import encoder

BATCH_BYTES = 8_000_000


@dataclass
class Piece:
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class Packer:
    """Open sequences by fill level; sequences come out as lists of pieces once they are full."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.counts = np.zeros(size + 1, np.int64)

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece shorter than a sequence; the sequence that it completes, if any."""
        n = len(piece.ids)
        now, then = self.counts[: self.size - n + 1], self.counts[n:]
        cost = 2 * (then - now)
        # Against this common part, a new sequence leaves no level and a completed one enters none.
        cost[0] -= 1
        cost[-1] -= 2 * then[-1] + 1
        cost[1:][now[1:] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(cost))
        window = self.open[level].pop() if level else []
        window.append(piece)
        if level:
            self.counts[level] -= 1
        if level + n == self.size:
            return window
        self.open[level + n].append(window)
        self.counts[level + n] += 1
        return None

    def rest(self) -> Iterator[list[Piece]]:
        """What is still open, cut anew into full sequences and a tail of powers of two."""
        pieces = [piece for level in self.open for window in level for piece in window]
        left = sum(len(piece.ids) for piece in pieces)
        window: list[Piece] = []
        room = 0
        for piece in pieces:
            while len(piece.ids):
                if not room:
                    room = self.size if left >= self.size else 1 << left.bit_length() - 1
                    left -= room
                window.append(replace(piece, ids=piece.ids[:room]))
                room -= len(window[-1].ids)
                piece = replace(piece, start=piece.start + len(window[-1].ids), ids=piece.ids[len(window[-1].ids) :])
                if not room:
                    yield window
                    window = []


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, size: int = 1024) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most `size` tokens.

    Every partition packs its own documents, without a shuffle. Each document ends with
    `end_id`; a null text is empty and so has that id alone. Repeated rows are packed each.
    Returns doc_id, start (ids of the document before the piece), length, ids (binary,
    little-endian unsigned 32-bit), doc_tokens, sequence_id and offset. Sequences hold
    `size` tokens, but for a few at the end of each partition that hold a power of two.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer = Packer(size)
        with encoder(tokenizer_json) as words:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                    ids = np.append(np.frombuffer(words.encode(text.as_py()), words.kind), end_id).astype("<u4")
                    whole = len(ids) - len(ids) % size
                    for start in range(0, whole, size):
                        yield [Piece(doc_id, start, len(ids), ids[start : start + size])]
                    if whole < len(ids):
                        full = packer.add(Piece(doc_id, whole, len(ids), ids[whole:].copy()))
                        if full:
                            yield full
        yield from packer.rest()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        held = 0
        for number, window in enumerate(pieces(batches)):
            offset = 0
            for piece in window:
                n = len(piece.ids)
                rows.append((piece.doc_id, piece.start, n, piece.ids.tobytes(), piece.doc_tokens, base + number, offset))
                offset += n
            held += 4 * offset
            if held >= BATCH_BYTES:
                yield as_batch(rows)
                rows, held = [], 0
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(place, schema)
