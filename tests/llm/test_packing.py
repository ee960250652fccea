import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanlens.llm import jobs, packing
from tests.llm.rows import documents, stored_texts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_ids(vocabulary, texts):
    encoder = Tokenizer.from_file(vocabulary)
    return {doc_id: np.array(encoder.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
            for doc_id, text in texts}


def check_sequences(pieces, window=2048):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    padding = 0
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end and length > 0
            end += length
        assert end <= window
        padding += 0 if end & (end - 1) == 0 else window - end
    return padding


def test_every_token_of_a_table_is_packed_once(spark, sf0001, vocabulary):
    expected = whole_ids(vocabulary, stored_texts(spark, sf0001))
    pieces = jobs.packed_sequences(spark, sf0001).collect()
    at = dict.fromkeys(expected, 0)
    for piece in sorted(pieces, key=lambda piece: (piece.doc_id, piece.start)):
        ids = expected[piece.doc_id]
        assert piece.start == at[piece.doc_id] and piece.doc_tokens == len(ids) // 4
        at[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(ids[4 * piece.start:4 * at[piece.doc_id]])
    assert at == {doc_id: len(ids) // 4 for doc_id, ids in expected.items()}
    assert check_sequences(pieces) == 0


def test_words_are_tokenized_as_in_the_whole_text(vocabulary):
    texts = ["It's  a\ttest\r\nof\x1fodd\x85white\xa0space é ́x", "x" * 3000, "", " ", "A B <|endoftext|> c",
             "Στίγμας 10,000.50% ... don't", "日本語 テキスト"]
    expected = whole_ids(vocabulary, enumerate(texts))
    encoder = packing.WordTokenizer(vocabulary)
    assert [encoder.encode(text) for text in texts] == [expected[number][:-4] for number in range(len(texts))]


def test_latin_texts_are_merged_like_the_vocabularys_tokenizer(vocabulary):
    """Every character up to the Latin extensions, random texts and very long words."""
    rng = np.random.default_rng(8)
    signs = list("aabcdeeghilmnorstuvwxyzABCÄß'' \n\t0123.,;!?-_²¼ªº×÷¿«łÿ")
    texts = [f"a{chr(code)}b {chr(code)}{chr(code)}" for code in range(0x300)]
    texts += ["".join(rng.choice(signs, rng.integers(0, 60))) for _ in range(5_000)]
    texts += ["".join(rng.choice(list("abcdeghinorst"), 50_000))]
    expected = whole_ids(vocabulary, enumerate(texts))
    encoder = packing.WordTokenizer(vocabulary)
    assert [text for number, text in enumerate(texts) if encoder.encode(text) != expected[number][:-4]] == []


def test_null_empty_and_long_texts(spark, vocabulary):
    texts = [None, "", "word " * 9_000, "a", "a"]
    pieces = packing.pack_documents(documents(spark, texts), vocabulary, window=64).collect()
    assert check_sequences(pieces, 64) == 0
    totals = defaultdict(int)
    for piece in pieces:
        totals[piece.doc_id] += piece.length
    assert dict(totals) == {0: 1, 1: 1, 2: 9_001, 3: 2, 4: 2}
    assert packing.pack_documents(documents(spark, texts).limit(0), vocabulary).count() == 0


def test_placement_minimises_the_sum_of_squares():
    packer = packing.SumOfSquaresPacker(8)
    rng = np.random.default_rng(3)
    for number in range(300):
        size = int(rng.integers(1, 8))
        options = []
        for level in range(0, 8 - size + 1):
            if level == 0 or packer.levels[level]:
                after = packer.levels.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 8
                options.append(int((after ** 2).sum()))
        list(packer.add(number, b"\0\0\0\0" * size))
        assert (packer.levels ** 2).sum() == min(options)
