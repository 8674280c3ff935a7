"""Token ids of whole texts, encoded word by word with a remembered vocabulary.

Encoding a text costs far more than looking its words up, and words repeat. A
tokenizer that drops white space and never joins two words gives a text the
ids of its words, one after another, so each distinct word is encoded once and
then copied. Other tokenizers get whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from .hashes import REMEMBERED_BYTES, hold_words

# Texts handled together; one longer text stands alone.
SLICE_BYTES = 4_000_000
# Fewer where each word becomes an object of its own, which takes many times the memory of its text.
WORDS_BYTES = 1_000_000


def default_tokenizer() -> str:
    """The word-level BPE file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of about ``limit`` bytes of text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


class TextEncoder:
    """Encodes UTF-8 texts into little-endian unsigned ids, as bytes.

    ``dtype`` is 16 bits wide when every id fits, else 32. ``max_words`` bounds
    the remembered words; when they are full, all but those of the texts at hand
    are forgotten, which changes the time only. Words over ``REMEMBERED_BYTES``
    are kept no longer than for the texts handled together.
    """

    def __init__(self, path: str, max_words: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.words: dict[bytes, bytes] = {}
        self.long: list[bytes] = []  # words to forget before the next texts
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.top_id = max(vocabulary.values())
        self.dtype = "<u2" if self.top_id < 1 << 16 else "<u4"
        self.last = np.zeros(self.top_id + 1, bool)  # ids that end a word
        self.last[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        probe = "a  b\n\ta don't"
        self.by_word = self._ids(probe) == b"".join(self._ids(w) for w in probe.split())

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def forget(self) -> None:
        """Give up all remembered words; texts that are being encoded keep theirs until they are done."""
        self.words, self.long = {}, []

    def _learn(self, words: set[bytes]) -> None:
        hold_words(self)
        for word in self.long:
            self.words.pop(word, None)
        new = {w for w in words if w not in self.words}
        if len(self.words) + len(new) > self.max_words:
            self.words = {w: self.words[w] for w in words - new}
        self.long = [w for w in new if len(w) > REMEMBERED_BYTES]
        plain = [w for w in new if w.isalpha() or w.decode("utf-8", "replace").isalpha()]
        # Words of letters alone are encoded as one text, which is faster, and told apart by their last ids.
        ids = np.array(self.tokenizer.encode_batch_fast([b" ".join(plain).decode()], add_special_tokens=False)[0].ids, self.dtype)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(plain):
            joined, width = ids.tobytes(), ids.itemsize
            bounds = [0, *(ends * width).tolist()]
            self.words.update(zip(plain, map(joined.__getitem__, map(slice, bounds, bounds[1:]))))
        rest = [w for w in new if w not in self.words]
        texts = [w.decode("utf-8", "replace") for w in rest]
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.words[word] = np.array(found.ids, self.dtype).tobytes()

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        for start, end in slices(texts, WORDS_BYTES):
            if not self.by_word:
                yield from (self._ids(t.decode("utf-8", "replace")) for t in texts[start:end])
                continue
            split = [t.split() for t in texts[start:end]]
            self._learn(set().union(*split))
            known = self.words.__getitem__
            yield from (b"".join(map(known, words)) for words in split)


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder that the tasks of one Python worker share, with the words they have met."""
    return TextEncoder(path)


def row_runs(batches, rows: int = 1000) -> Iterator:
    """Arrow batches cut into short ones, so that only some of the rows are Python objects at a time."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def text_bytes(column) -> list[bytes]:
    """An Arrow column of binary texts as a list, null counting as empty."""
    return [t or b"" for t in column.to_pylist()]
