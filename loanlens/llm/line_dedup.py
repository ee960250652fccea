"""Lines that repeat an earlier line up to one changed word.

A deletion-neighbourhood join: each line emits hashed keys for itself and for
every variant with one word left out.  Lines within one edit share a key, and
the key tells how they differ:

- the same variant with the same word left out: one word was replaced;
- a whole line equal to a variant of another: one word was added or dropped.

Either way the distance follows from the match itself, so the earliest line of
a key decides about all others and no pairs of lines have to be formed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from loanlens.llm.earlier_parts import WHOLE, with_superseded_parts
from loanlens.llm.texts import byte_texts, map_tuples, schema_with_id
from loanlens.llm.word_hashes import hash_words, spread

#: Shorter lines must match exactly: one word in a few changes what they say.
SHORTEST_EDITED = 8
_FACTOR = 0x9E3779B97F4A7C15


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, _FACTOR, np.uint64)), dtype=np.uint64)


_POWERS = _powers(4_096)


def text_line_keys(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, tags and line numbers: one key per line with words, then one for each word left out."""
    lengths = np.array([len(line.split()) for line in text.split(b"\n")], np.int64)
    numbers = np.flatnonzero(lengths)
    lengths = lengths[numbers]
    if not len(numbers):
        return np.array([], np.uint64), np.array([], np.int32), np.array([], np.int32)
    hashes = hash_words(text.split())
    ends = np.cumsum(lengths)
    starts = ends - lengths
    line = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(hashes)) - starts[line]
    powers = _POWERS if lengths.max() < len(_POWERS) else _powers(lengths.max())
    # Running sums of every word at its own place, and moved up by one place as behind a gap.
    placed = np.append(np.uint64(0), np.cumsum(hashes * powers[at], dtype=np.uint64))
    moved = np.append(np.uint64(0), np.cumsum(hashes * powers[np.maximum(at - 1, 0)], dtype=np.uint64))
    whole = spread(placed[ends] - placed[starts] + lengths.astype(np.uint64))
    gaps = np.flatnonzero(lengths[line] >= SHORTEST_EDITED)
    line, at = line[gaps], at[gaps]
    short = spread(placed[gaps] - placed[starts[line]] + moved[ends[line]] - moved[gaps + 1]
                   + (lengths[line] - 1).astype(np.uint64))
    return (np.append(whole, short), np.append(np.full(len(whole), WHOLE), at).astype(np.int32),
            np.append(numbers, numbers[line]).astype(np.int32))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove every line that an earlier line matches up to one word.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed`` and
    ``text`` without the removed lines.  Lines are compared by their words, so
    white space makes no difference; lines without words always stay.  Lines of
    fewer than ``SHORTEST_EDITED`` words are compared with equal lines and with
    lines that have one word more, if those are long enough.  Earlier means a
    smaller ``doc_id``, or a smaller line number in the same document.  Lines
    are judged on the input: one that is itself removed can still remove
    others.  A null text gives null and no lines.
    """
    def rows_of(batches):
        for batch in batches:
            for doc_id, text, found in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1)),
                                           batch.column(2).to_pylist()):
                if text is None:
                    yield doc_id, 0, 0, None
                    continue
                lines = text.split(b"\n")
                gone = set(np.frombuffer(found or b"", np.int32).tolist())
                kept = [line for number, line in enumerate(lines) if number not in gone]
                yield doc_id, len(lines), len(gone), b"\n".join(kept).decode()

    return map_tuples(with_superseded_parts(docs, text_line_keys),
                      schema_with_id(docs, "n_lines long, n_removed long, text string"), rows_of)
