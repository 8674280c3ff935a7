"""Encoding and decoding with SentencePiece models.

An Aho-Corasick automaton over the model's pieces reads a text once. Each piece
that ends at a position, found by following the output links, relaxes what is
known of that position:

* with a unigram model, the best sum of scores up to there (Viterbi);
* with a BPE model, the last piece of the encoding up to there. Exactly one
  piece fits: merging pairs gives two neighbouring pieces together if and only
  if it gives them for their two texts alone.

Pieces never reach over the start of a word, so words are encoded one by one
and remembered. Characters without a piece become their bytes; when the model
has no bytes, each run of them becomes the unknown id.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from .hashes import REMEMBERED_BYTES
from .tokens import slices, text_bytes

SPACE = "▁"  # stands for a space in pieces
UNKNOWN_PENALTY = 10.0  # below the least score of any piece
ENCODED_SCHEMA = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"


def default_model() -> str:
    """The SentencePiece model of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCodec:
    """Encodes and decodes texts with the model file at ``path``."""

    def __init__(self, path: str, max_words: int = 600_000):
        self.normalizer = sentencepiece.SentencePieceProcessor(model_file=path)
        model = model_pb2.ModelProto.FromString(self.normalizer.serialized_model_proto())
        kinds = model_pb2.ModelProto.SentencePiece
        self.is_bpe = model.trainer_spec.model_type == model_pb2.TrainerSpec.BPE
        self.prefixed = model.normalizer_spec.add_dummy_prefix
        self.unknown = model.trainer_spec.unk_id
        self.pieces, self.scores, self.bytes_, self.decoded = {}, {}, {}, []
        for i, piece in enumerate(model.pieces):
            text = b""
            if piece.type == kinds.BYTE:
                self.bytes_[int(piece.piece[3:-1], 16)] = i
                text = bytes([int(piece.piece[3:-1], 16)])
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self.pieces[piece.piece] = i
                self.scores[piece.piece] = piece.score
                text = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == kinds.UNKNOWN:
                text = " ⁇ ".encode()
            self.decoded.append(text)
        self.automaton = ahocorasick.Automaton()
        for text, i in self.pieces.items():
            self.automaton.add_word(text, (i, text))
        self.automaton.make_automaton()
        self.least = min(self.scores.values()) - UNKNOWN_PENALTY
        # A word may start wherever spaces follow something else, and a line end may stand alone.
        apart = not any(SPACE in text.lstrip(SPACE) for text in self.pieces)
        line = "\n" if not any("\n" in text for text in self.pieces) else ""
        self.word = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if line else f"{SPACE}*[^{SPACE}]+|{SPACE}+") if apart else None
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.max_words = max_words
        self.words: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """A short text's pieces by merging the best pair again and again."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at : -at + 2] = [parts[-at] + parts[-at + 1]]
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        key = (before, piece)
        if (fits := self.neighbours.get(key)) is None:
            if len(self.neighbours) > self.max_words // 2:
                self.neighbours.clear()
            fits = self._merged(before + piece) == ([before, piece] if before else [piece])
            self.neighbours[key] = fits
        return fits

    def segment(self, text: str) -> list[str]:
        """The pieces of a normalized text; a character without a piece stands alone."""
        last: list[str | None] = [None] * (len(text) + 1)  # the piece that ends before each position
        best = [0.0] + [-np.inf] * len(text)
        last[0] = ""
        done = 0

        def fill(end: int) -> None:
            """Positions up to ``end`` that no piece reaches get their character."""
            nonlocal done
            while done < end:
                done += 1
                if last[done] is None:
                    last[done], best[done] = text[done - 1], best[done - 1] + self.least

        for end, (_, piece) in self.automaton.iter(text):
            fill(end)
            start, end = end + 1 - len(piece), end + 1
            before = last[start]
            if self.is_bpe:
                if last[end] is None and self._fits(before if before in self.pieces else "", piece):
                    last[end] = piece
            elif best[start] + self.scores[piece] > best[end]:
                last[end], best[end] = piece, best[start] + self.scores[piece]
        fill(len(text))
        found, at = [], len(text)
        while at:
            found.append(last[at])
            at -= len(last[at])
        return found[::-1]

    def _word_ids(self, word: str) -> bytes:
        if (known := self.words.get(word)) is None:
            ids = []
            for piece in self.segment(word):
                if piece in self.pieces:
                    ids.append(self.pieces[piece])
                else:
                    ids += [self.bytes_.get(b, self.unknown) for b in piece.encode()] if self.bytes_ else [self.unknown]
            known = np.array(ids, "<i4").tobytes()
            if len(word.encode()) <= REMEMBERED_BYTES:
                if len(self.words) >= self.max_words:
                    self.words.clear()
                self.words[word] = known
        return known

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        text = self.normalizer.normalize(text)
        words = self.word.findall(text) if self.word else [text] if text else []
        ids = np.frombuffer(b"".join(map(self._word_ids, words)), "<i4")
        if self.bytes_ or not len(ids):
            return ids
        unknown = ids == self.unknown
        return ids[~(unknown & np.concatenate([[False], unknown[:-1]]))]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the space that encoding puts in front is taken off."""
        text = b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefixed and text.startswith(" ") else text


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    """The codec that the tasks of one Python worker share."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, n_tokens, round_trip`` for each row of ``doc_id, text``.

    ``round_trip`` says whether decoding gives the text back. A null or empty
    text has no ids. Other columns are ignored; repeated rows are encoded each.
    """

    def encode(batches):
        codec = piece_codec(model)
        for batch in batches:
            texts, docs_ = text_bytes(batch.column(1)), batch.column(0)
            for start, end in slices(texts):
                own = [t.decode("utf-8", "replace") for t in texts[start:end]]
                ids = [codec.encode(t) for t in own]
                lengths = np.array([len(i) for i in ids])
                yield pa.RecordBatch.from_arrays(
                    [
                        docs_[start:end],
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(np.concatenate(ids))
                        ),
                        pa.array(lengths),
                        pa.array([codec.decode(i.tolist()) == t for i, t in zip(ids, own)]),
                    ],
                    names=["doc_id", "ids", "n_tokens", "round_trip"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(encode, ENCODED_SCHEMA)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, text`` for each row of ``doc_id, ids``; null ids give a null text."""

    def decode(batches):
        codec = piece_codec(model)
        for batch in batches:
            texts = [None if ids is None else codec.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")
