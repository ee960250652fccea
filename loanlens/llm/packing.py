"""Packing tokenized documents into training sequences.

Online sum-of-squares placement: an array counts the partially filled windows
at every fill level, and each document goes to the level at which the sum of
the squared counts ends up smallest.  That keeps the levels even, so that a
fitting gap is at hand for whatever length comes next.  Documents longer than
a window fill whole windows first and only their rest is placed.

Each partition packs its own documents.  The few windows still open at its end
are cut into full sequences, and the last tokens into sequences whose lengths
are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from loanlens.llm.texts import id_and_text, map_tuples, schema_with_id

WINDOW = 2048
END_OF_DOCUMENT = 1
#: Sequence numbers of a partition start at its number times this.
SEQUENCES_PER_PARTITION = 1 << 36


#: Latin letters, numbers and signs, whose case and classes are the same in every Unicode version.
_PLAIN = re.compile(r"[\t\n\r -~\u00a1-\u012f\u0131-\u017f]*+\Z")
_LETTERS, _NUMBERS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u017f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
_PARTS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[{_NUMBERS}]|[^\\s{_LETTERS}{_NUMBERS}]+")


def _token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Tokens as the bytes they stand for, the mark of a word's end as a space, in the order of their merges."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    return {bytes(byte_of[c] for c in token.removesuffix("</w>")) + b" " * token.endswith("</w>"): number
            for token, number in vocabulary.items()}


class WordTokenizer:
    """Token ids of whole texts by a lower-case vocabulary that marks the ends of words.

    Latin texts are cut into words here and merged by a byte-pair encoder in
    which a space is the end mark.  It gives the ids of the vocabulary's own
    tokenizer at a fraction of the cost.  All other texts go to that tokenizer.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self._merger = tiktoken.Encoding(os.path.basename(path), pat_str="[^ ]+ ", special_tokens={},
                                         mergeable_ranks=_token_bytes(vocabulary))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if "<|" in text or not _PLAIN.match(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = _PARTS.findall(text.lower())
        return self._merger.encode_to_numpy(" ".join(words) + " ").astype("<u4").tobytes() if words else b""


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The Python worker's tokenizer for a vocabulary file."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


class SumOfSquaresPacker:
    """Places pieces into windows of ``window`` tokens.

    A piece is ``(key, start, ids, total)`` with ``ids`` as bytes, four per
    token.  ``add`` and ``finish`` yield finished sequences: lists of pieces.
    """

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self._open: dict[int, list[list[tuple]]] = defaultdict(list)

    def add(self, key, ids: bytes) -> Iterator[list[tuple]]:
        total, start = len(ids) // 4, 0
        while total - start >= self.window:
            yield [(key, start, ids[4 * start:4 * (start + self.window)], total)]
            start += self.window
        if start < total:
            yield from self._place((key, start, ids[4 * start:], total))

    def _place(self, piece: tuple) -> Iterator[list[tuple]]:
        size = len(piece[2]) // 4
        level = self._best_level(size)
        if level:
            pieces = self._open[level].pop()
            self.levels[level] -= 1
        else:
            pieces = []
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
        else:
            self._open[level + size].append(pieces)
            self.levels[level + size] += 1

    def _best_level(self, size: int) -> int:
        """The level to fill up (0: a new window) with the smallest sum of squares after it."""
        before = self.levels[:self.window - size + 1]
        after = self.levels[size:]
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1
        change[-1] = 1 - 2 * before[-1]  # the window is full and leaves the count
        usable = before > 0
        usable[0] = True
        change[~usable] = np.iinfo(np.int64).max
        return int(len(change) - 1 - np.argmin(change[::-1]))

    def finish(self) -> Iterator[list[tuple]]:
        """Cut the windows still open into full sequences and powers of two."""
        rest = [piece for level in sorted(self._open, reverse=True) for pieces in self._open[level] for piece in pieces]
        tokens = sum(len(piece[2]) // 4 for piece in rest)
        sizes = [self.window] * (tokens // self.window)
        sizes += [1 << bit for bit in range(self.window.bit_length(), -1, -1) if tokens % self.window >> bit & 1]
        rest.reverse()
        for size in sizes:
            sequence = []
            while size:
                key, start, ids, total = rest.pop()
                taken = min(size, len(ids) // 4)
                sequence.append((key, start, ids[:4 * taken], total))
                if 4 * taken < len(ids):
                    rest.append((key, start + taken, ids[4 * taken:], total))
                size -= taken
            yield sequence


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Every document ends with
    the end-of-document token, so a null or empty text is a piece of one
    token.  Repeated rows are packed as often as they occur.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def rows_of(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        encoder, packer = tokenizer(vocabulary), SumOfSquaresPacker(window)

        def sequences():
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield from packer.add(doc_id, encoder.encode(text.as_py() or "") + end)
            yield from packer.finish()

        for sequence_id, pieces in enumerate(sequences(), number):
            offset = 0
            for key, start, ids, total in pieces:
                length = len(ids) // 4
                yield key, start, length, ids, total, sequence_id, offset
                offset += length

    columns = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return map_tuples(id_and_text(docs), schema_with_id(docs, columns), rows_of)
