"""Packing examples into training sequences under three limits at once.

A sequence may hold so many tokens, so many segments (pieces of examples) and
so many tokens that bear loss. Vector bin packing: of the examples that still
fit, the next is the one whose demands have the largest dot product with what
the sequence has left, each measured as a share of its limit. When nothing
fits any more, an example is cut to fill the rest. Examples with the same demands
are weighed as one kind, so many short texts cost no more to choose from than a few.

Each task packs the examples that it reads in blocks of a bounded number of
tokens, so nothing is shuffled; a block leaves at most its last sequence short.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import row_runs, text_bytes, text_encoder

PACKED_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "loss_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


# Plain texts may be of any number: only their tokens count.
TEXT_LIMITS = Limits(segments=2048)


def _loss(start, length, total, answer):
    """Tokens of a piece that bear loss, where an example's last ``answer`` tokens do."""
    return np.maximum(0, start + length - np.maximum(start, total - answer))


class _Waiting:
    """Pieces still to be placed, by kind: all of one length with as many tokens that bear loss."""

    def __init__(self, totals: np.ndarray, answers: np.ndarray):
        self.totals, self.answers = totals.tolist(), answers.tolist()
        self.known: dict[tuple[int, int], int] = {}
        self.pieces: list[list[tuple[int, int]]] = []  # of each kind: example and start
        self.demands = np.zeros((3, 64), np.int64)  # length, loss and number of pieces
        self.left = 0

    def add(self, example: int, start: int, length: int) -> None:
        loss = max(0, start + length - max(start, self.totals[example] - self.answers[example]))
        kind = self.known.setdefault((length, loss), len(self.pieces))
        if kind == len(self.pieces):
            self.pieces.append([])
            if kind == self.demands.shape[1]:
                self.demands = np.concatenate([self.demands, np.zeros_like(self.demands)], axis=1)
            self.demands[:2, kind] = length, loss
        self.pieces[kind].append((example, start))
        self.demands[2, kind] += 1
        self.left += 1

    def take(self, kind: int) -> tuple[int, int]:
        self.demands[2, kind] -= 1
        self.left -= 1
        return self.pieces[kind].pop()


def pack_block(totals: np.ndarray, answers: np.ndarray, limits: Limits) -> np.ndarray:
    """Pieces of the examples as rows (example, start, length, sequence, offset).

    ``totals`` holds the examples' tokens, ``answers`` how many of the last ones bear loss.
    """
    placed: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    waiting = _Waiting(totals, answers)
    for i, (total, answer) in enumerate(zip(totals.tolist(), answers.tolist())):
        at = 0
        while at < total:
            free = max(0, total - answer - at)
            take = min(total - at, limits.tokens, free + limits.loss_tokens)
            if take == limits.tokens:
                placed.append((i, at, take, sequence, 0))
                sequence += 1
            else:
                waiting.add(i, at, take)
            at += take
    while waiting.left:
        tokens, segments, losses = limits.tokens, limits.segments, limits.loss_tokens
        offset = 0
        while waiting.left and tokens and segments:
            length, loss, number = waiting.demands
            score = length * (tokens / limits.tokens**2) + loss * (losses / limits.loss_tokens**2)
            fits = (number > 0) & (length <= tokens) & (loss <= losses)
            if segments == 1 and ((number > 0) & (length > tokens)).any():
                fits &= length == tokens  # the last segment has to fill the sequence
            whole = fits.any()
            kind = int(np.argmax(np.where(fits if whole else number > 0, score, -1)))
            size = int(length[kind])
            example, start = waiting.take(kind)
            take = size
            if not whole:
                free = max(0, waiting.totals[example] - waiting.answers[example] - start)
                take = min(size, tokens, free + losses)
                if take < size:
                    waiting.add(example, start + take, size - take)
                if not take:
                    break
            placed.append((example, start, take, sequence, offset))
            used = int(_loss(start, take, waiting.totals[example], waiting.answers[example]))
            tokens, segments, losses, offset = tokens - take, segments - 1, losses - used, offset + take
        sequence += 1
    return np.array(placed, np.int64).reshape(-1, 5)


def _packed(examples, limits: Limits, block_tokens: int):
    """Record batches of pieces from (doc_id, ids as bytes, answer tokens) tuples."""
    base = TaskContext.get().partitionId() << 33  # a task numbers its sequences in a range of its own
    block, size = [], 0

    def flush():
        nonlocal base
        totals = np.array([len(ids) // 4 for _, ids, _ in block], np.int64)
        answers = np.minimum(totals, [a for _, _, a in block])
        found = pack_block(totals, answers, limits)
        i, start, length, sequence, offset = found.T
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([block[k][0] for k in i.tolist()], pa.int64()),
                pa.array(start),
                pa.array(length),
                pa.array([block[k][1][4 * a : 4 * (a + n)] for k, a, n in found[:, :3].tolist()], pa.binary()),
                pa.array(totals[i]),
                pa.array(_loss(start, length, totals[i], answers[i])),
                pa.array(sequence + base),
                pa.array(offset),
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"],
        )
        base += int(sequence.max()) + 1 if len(found) else 0

    for example in examples:
        block.append(example)
        size += len(example[1]) // 4
        if size >= block_tokens:
            yield from flush()
            block, size = [], 0
    if block:
        yield from flush()


def pack_examples(examples: DataFrame, limits: Limits = Limits(), block_tokens: int = 1_000_000) -> DataFrame:
    """Pack tokenized examples: ``doc_id``, ``ids`` (array of int) and ``answer_tokens``.

    The last ``answer_tokens`` tokens of an example bear loss; null means all of
    them. Null or empty ``ids`` give no piece. Other columns are ignored.
    """

    def pack(batches):
        rows = (
            (doc, np.array(ids or [], "<u4").tobytes(), len(ids or []) if answer is None else answer)
            for batch in batches
            for doc, ids, answer in zip(*(c.to_pylist() for c in batch.columns))
        )
        yield from _packed(rows, limits, block_tokens)

    return examples.select(
        F.col("doc_id").cast("long"), "ids", F.col("answer_tokens").cast("long")
    ).mapInArrow(pack, PACKED_SCHEMA)


def pack_texts(
    docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = TEXT_LIMITS, block_tokens: int = 1_000_000
) -> DataFrame:
    """Encode and pack whole ``text``s, each with ``end_id`` after it; all tokens bear loss.

    A null or empty text is the end id alone. Other columns are ignored. One row
    for each piece: its document, where it starts there, its ids (little-endian
    unsigned 32-bit integers), and its sequence and offset.
    """

    def pack(batches):
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        texts = (
            (doc, np.frombuffer(ids, encoder.dtype).astype("<u4").tobytes() + end)
            for batch in row_runs(batches)
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(text_bytes(batch.column(1))))
        )
        rows = ((doc, ids, len(ids) // 4) for doc, ids in texts)
        yield from _packed(rows, limits, block_tokens)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        pack, PACKED_SCHEMA
    )
