"""Language identification by unigram piece models summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces,
computed by a forward pass, so no single segmentation has to be right.  Piece
probabilities are learned by expectation maximisation over word counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.texts import map_tuples

UNDETERMINED = "und"
#: Distinct labelled texts that the models are fitted on, about this many at most, shared out among the languages.
TRAINING_DOCUMENTS = 4_000
#: Every language has about this many of its texts in the training sample, or all if it has fewer.
LEAST_PER_LANGUAGE = 200
#: Rounds of expectation maximisation.
ROUNDS = 3
#: Longer runs of letters are scored in parts of this length.
LONGEST_WORD = 32
#: Distinct words whose scores a Python worker remembers.
CACHED_WORDS = 120_000
#: Words and texts scored together.
WORDS_AT_ONCE = 100_000
TEXTS_AT_ONCE = 500
#: Longest piece looked up.
LONGEST_PIECE = 12
_START = "▁"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 21
_WORD = re.compile(r"[^\W\d_]{1,%d}" % LONGEST_WORD)


@cache
def vocabulary(path: str) -> dict[str, int]:
    """Lower-case pieces of letters in a SentencePiece vocabulary file, numbered."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(number) for number in range(model.get_piece_size()))
    usable = sorted({piece for piece in pieces if piece == piece.lower() and piece.strip(_START).isalpha()
                     and len(piece) <= LONGEST_PIECE})
    return {piece: number for number, piece in enumerate(usable)}


def text_words(text: str | None) -> list[str]:
    """Lower-case runs of letters."""
    words = _WORD.findall((text or "").lower())
    return words if any(map(str.isalpha, words)) or any(c.isalpha() for word in words for c in word) else []


class PieceTable:
    """Numbers of pieces by a hash of their characters, which grows by one character at a time."""

    def __init__(self, pieces: dict[str, int]):
        self.unknown = len(pieces)
        numbers, starts = {}, set()
        for piece, number in pieces.items():
            value = 0
            for character in piece:
                value = (value * int(_FACTOR) + ord(character)) % (1 << 64)
                starts.add(value)
            numbers[value] = number
        self._hashes = np.array(sorted(numbers), np.uint64)
        self._numbers = np.array([numbers[value] for value in sorted(numbers)], np.int64)
        #: Slots that a piece, or the start of one, falls into; most other strings fall beside them.
        self._whole, self._started = (np.zeros(1 << _SLOT_BITS, bool) for _ in range(2))
        self._whole[self._slot(self._hashes)] = True
        self._started[self._slot(np.array(sorted(starts), np.uint64))] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes ^ hashes >> np.uint64(29)) * _FACTOR >> np.uint64(64 - _SLOT_BITS)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece of each hash, -1 if there is none, and whether a longer piece may start with it."""
        slots = self._slot(hashes)
        number = np.full(len(hashes), -1)
        if len(self._hashes):
            likely = np.flatnonzero(self._whole[slots])
            at = np.minimum(np.searchsorted(self._hashes, hashes[likely]), len(self._hashes) - 1)
            same = self._hashes[at] == hashes[likely]
            number[likely[same]] = self._numbers[at[same]]
        return number, self._started[slots]


@cache
def piece_table(path: str) -> PieceTable:
    """The Python worker's table for a vocabulary file."""
    return PieceTable(vocabulary(path))


@dataclass
class Lattice:
    """All ways to cut a list of words into pieces.

    Edge ``k`` leads from node ``source[k]`` to ``target[k]`` by ``piece[k]``.
    Every word has nodes of its own, from its first position to its last.
    """

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    last: np.ndarray
    depth: np.ndarray

    @classmethod
    def of(cls, words: list[str], pieces: PieceTable) -> Lattice:
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        letters = np.frombuffer("".join(_START + word for word in words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), lengths)
        first = np.cumsum(lengths + 1) - lengths - 1
        node = np.arange(len(letters)) + word  # every word has one node more than letters
        last = first + lengths
        edges = []
        begin = np.arange(len(letters))
        hashes = np.zeros(len(letters), np.uint64)
        for length in range(1, LONGEST_PIECE + 1):
            inside = node[begin] + length <= last[word[begin]]
            begin = begin[inside]
            hashes = hashes[inside] * _FACTOR + letters[begin + length - 1]
            number, continues = pieces.find(hashes)
            if length == 1:
                number[number < 0] = pieces.unknown
            found = number >= 0
            source = node[begin[found]]
            edges.append((source, source + length, number[found], source + length - first[word[begin[found]]]))
            begin, hashes = begin[continues], hashes[continues]
        source, target, piece, depth = map(np.concatenate, zip(*edges))
        order = np.argsort(depth.astype(np.int16), kind="stable")
        return cls(source[order], target[order], piece[order], first, last, depth[order])

    def _steps(self) -> list[slice]:
        bounds = np.flatnonzero(np.diff(self.depth, prepend=-1, append=-1))
        return [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Per node and language, the summed probability of all ways to reach it."""
        reached = np.zeros((self.last[-1] + 1, weights.shape[1]))
        reached[self.first] = 1.0
        for step in self._steps():
            _add(reached, self.target[step], reached[self.source[step]] * weights[self.piece[step]])
        return reached

    def expected_pieces(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in one language; ``counts`` are the words' counts."""
        ahead = self.forward(weights)
        behind = np.zeros_like(ahead)
        behind[self.last, 0] = counts / np.maximum(ahead[self.last, 0], 1e-300)
        for step in reversed(self._steps()):
            _add(behind, self.source[step], behind[self.target[step]] * weights[self.piece[step]])
        used = ahead[self.source, 0] * weights[self.piece, 0] * behind[self.target, 0]
        return np.bincount(self.piece, used, minlength=len(weights))


def _add(sums: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    """``sums[at] += values`` with repeated positions added up."""
    for column in range(sums.shape[1]):
        np.add.at(sums[:, column], at, values[:, column])


@dataclass(eq=False)
class LanguageModel:
    """Piece probabilities: one row per piece (the last: any unknown character), one column per language."""

    languages: list[str]
    weights: np.ndarray
    vocabulary_path: str


def texts_per_language(present: Iterable[int], documents: int) -> float:
    """The bound per language at which ``documents`` texts are used; what small languages leave goes to the others."""
    left, counts = documents, sorted(present)
    for number, count in enumerate(counts):
        share = left / (len(counts) - number)
        if count > share:
            return max(share, LEAST_PER_LANGUAGE)
        left -= count
    return float("inf")


def training_sample(labelled: DataFrame, documents: int) -> DataFrame:
    """Distinct ``text`` and ``lang``, chosen by a hash of the text, with some of every language.

    The text with the smallest hash of a language is always chosen, so no
    language is left out by chance.
    """
    hashed = labelled.withColumn("_hash", F.shiftrightunsigned(F.xxhash64("text"), 11))
    present = hashed.groupBy("lang").agg(F.approx_count_distinct("_hash").alias("n"), F.min("_hash").alias("first")).collect()
    bound = texts_per_language([row.n for row in present], documents)
    limits = labelled.sparkSession.createDataFrame(
        [(row.lang, max(row.first, int(min(1.0, bound / row.n) * (1 << 53)))) for row in present],
        "lang string, _limit long")
    chosen = hashed.join(F.broadcast(limits), "lang").where("_hash <= _limit")
    return chosen.groupBy("lang", "_hash").agg(F.first("text").alias("text")).select("text", "lang")


def fit_language_model(labelled: DataFrame, vocabulary_path: str,
                       documents: int = TRAINING_DOCUMENTS, rounds: int = ROUNDS) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang``; rows lacking either are ignored.

    About ``documents`` texts are used, but at least ``LEAST_PER_LANGUAGE`` of
    every language that has so many.  Only sums per language and piece reach
    the driver.
    """
    usable = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    usable = training_sample(usable, documents)

    def count_words(batches: Iterable[pa.RecordBatch]):
        from collections import Counter

        for batch in batches:
            counts = Counter()
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                counts.update((lang, word) for word in text_words(text.as_py()))
            yield from ((lang, word, n) for (lang, word), n in counts.items())

    words = (map_tuples(usable, StructType.fromDDL("lang string, word string, n long"), count_words)
             .groupBy("lang", "word").agg(F.sum("n").alias("n")).persist())
    languages = sorted(row.lang for row in words.select("lang").distinct().collect())
    pieces = len(vocabulary(vocabulary_path)) + 1
    weights = np.full((pieces, len(languages)), 1.0 / pieces)
    for _ in range(rounds if languages else 0):
        sums = _expected_counts(words, LanguageModel(languages, weights, vocabulary_path)).collect()
        expected = np.full(weights.shape, 0.05)
        for row in sums:
            expected[row.piece, languages.index(row.lang)] += row.n
        weights = expected / expected.sum(axis=0)
    words.unpersist()
    return LanguageModel(languages, weights, vocabulary_path)


def _expected_counts(words: DataFrame, model: LanguageModel) -> DataFrame:
    shared = words.sparkSession.sparkContext.broadcast(model.weights)
    languages, path = model.languages, model.vocabulary_path

    def expect(batches: Iterable[pa.RecordBatch]):
        weights = shared.value
        for batch in batches:
            found = batch.to_pydict()
            langs = np.array(found["lang"])
            for column, lang in enumerate(languages):
                chosen = np.flatnonzero(langs == lang)
                if not len(chosen):
                    continue
                lattice = Lattice.of([found["word"][i] for i in chosen], piece_table(path))
                counts = np.array(found["n"], float)[chosen]
                used = lattice.expected_pieces(weights[:, column:column + 1], counts)
                yield from ((lang, int(piece), float(used[piece])) for piece in np.flatnonzero(used))

    return (map_tuples(words, StructType.fromDDL("lang string, piece int, n double"), expect)
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")))


class WordScores:
    """Log probabilities of words per language, remembered up to a bound."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._pieces = piece_table(model.vocabulary_path)
        self._clear()

    def _clear(self) -> None:
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((CACHED_WORDS, len(self._model.languages)), np.float32)

    def of(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """Summed log probabilities of each text's words, one per language."""
        for words in texts:
            total = np.zeros(len(self._model.languages))
            for begin in range(0, len(words), WORDS_AT_ONCE):
                part = words[begin:begin + WORDS_AT_ONCE]
                if not self._rows.keys() >= set(part):
                    self.learn(set(part))
                rows = np.fromiter(map(self._rows.__getitem__, part), np.int64, len(part))
                total += self._scores[rows].sum(axis=0, dtype=np.float64)
            yield total

    def learn(self, words: set[str]) -> None:
        """Score the words not yet known; at most ``WORDS_AT_ONCE`` are given."""
        new = list(words.difference(self._rows))
        if len(self._rows) + len(new) > CACHED_WORDS:
            self._clear()
            new = list(words)
        for begin in range(0, len(new), 4_000):
            some = new[begin:begin + 4_000]
            lattice = Lattice.of(some, self._pieces)
            reached = lattice.forward(self._model.weights)[lattice.last]
            known = len(self._rows)
            self._scores[known:known + len(some)] = np.log(np.maximum(reached, 1e-300))
            self._rows.update(zip(some, range(known, known + len(some))))


@lru_cache(maxsize=1)
def word_scores(model: LanguageModel) -> WordScores:
    """The Python worker's scores, kept from task to task."""
    return WordScores(model)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text.

    Returns ``docs`` with ``lang_pred`` and ``score`` (the probability of that
    language among the learned ones) in place of any columns of these names.
    ``lang_pred`` is ``und``, with score 0, if the text is null or has no
    letter, or if no language was learned.  Only texts are sent to Python, and
    only the two results come back.
    """
    kept = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        scores, languages = word_scores(shared.value), shared.value.languages
        found = []
        for begin in range(0, len(column), TEXTS_AT_ONCE):
            texts = [text_words(text.as_py()) for text in column.slice(begin, TEXTS_AT_ONCE)]
            distinct = set().union(*texts)
            if languages and len(distinct) <= WORDS_AT_ONCE:
                scores.learn(distinct)
            found += [_best(logs, languages) if words and languages else (UNDETERMINED, 0.0)
                      for words, logs in zip(texts, scores.of(texts))]
        return pa.StructArray.from_arrays([pa.array([name for name, _ in found], pa.string()),
                                           pa.array([score for _, score in found], pa.float64())], ["lang_pred", "score"])

    # Called nondeterministic, or a later filter on the language would have every text scored twice.
    found = predict.asNondeterministic()(F.col("text").cast("string"))
    return docs.select(*kept, found.alias("lang_pred")).select(*kept, "lang_pred.lang_pred", "lang_pred.score")


def _best(logs: np.ndarray, languages: list[str]) -> tuple[str, float]:
    best = int(np.argmax(logs))
    return languages[best], float(1.0 / np.exp(np.clip(logs - logs[best], -700, 0)).sum())
