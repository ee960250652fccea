"""Passages that an earlier document, or an earlier place, already has.

Every run of ``window`` consecutive words is looked up among all others.  Words
covered by a run that also starts earlier are removed, so the first occurrence
of a passage stays and all later ones go, whatever surrounds them.  Runs are
judged on the input, not on what is left of it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from loanlens.llm.earlier_parts import with_superseded_parts
from loanlens.llm.texts import byte_texts, map_tuples, schema_with_id
from loanlens.llm.word_hashes import hash_runs, hash_words

#: Consecutive words that make a repeated passage.
WINDOW = 20


def covered_words(count: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``count`` words lie in a window that begins at one of ``starts``."""
    edges = np.zeros(count + 1, np.int32)
    edges[starts] += 1
    edges[starts + window] -= 1
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove all but the first occurrence of every passage of ``window`` words or more.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the kept words joined by single spaces.  Words are separated by
    ASCII white space.  A null or empty text has no words.  Rows that repeat a
    ``doc_id`` and text are treated alike.  Equality of passages is that of
    64-bit hashes.
    """
    def keys_of(text: bytes):
        keys = hash_runs(hash_words(text.split()), window)
        return keys, np.zeros(len(keys), np.int32), np.arange(len(keys), dtype=np.int32)

    def rows_of(batches):
        for batch in batches:
            for doc_id, text, found in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1)),
                                           batch.column(2).to_pylist()):
                words, removed = (text or b"").split(), 0
                count = len(words)
                if found:
                    covered = covered_words(count, np.frombuffer(found, np.int32), window)
                    removed = int(covered.sum())
                    words = [words[at] for at in np.flatnonzero(~covered)]
                yield doc_id, count, removed, b" ".join(words).decode()

    return map_tuples(with_superseded_parts(docs, keys_of),
                      schema_with_id(docs, "n_words long, n_removed long, text string"), rows_of)
