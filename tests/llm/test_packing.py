import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm import packing, token_ids


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def texts():
    rng = random.Random(9)
    odd = [None, "", " ", "It's you're 'something ''s .'s I'LL", "ΣΑΣ ΟΔΟΣ σς", "é É İstanbul ǅ", "a<|endoftext|>b", "١٢٣ 12½ x²", "😀😀 汉字 _a_ ​"]
    return odd + [" ".join(rng.choice(["the", "of", "Reading", "x,", "über"]) for _ in range(rng.randint(1, 900))) for _ in range(120)]


def test_ids_are_those_of_the_tokenizer(definition, monkeypatch):
    monkeypatch.setattr(token_ids, "CACHED_WORDS", 20)
    own, tokenizer = token_ids.TokenIds(definition), Tokenizer.from_str(definition)
    rng = random.Random(1)
    given = texts()[1:] + ["".join(rng.choice("a's ret'lvmd.1é\n\u3000😀") for _ in range(40)) for _ in range(300)]
    for _ in range(2):
        for text, ids in zip(given, own(given), strict=True):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("block_tokens", [3_000, 1_000_000])
def test_every_id_lies_in_one_piece_and_sequences_are_full(documents, definition, monkeypatch, block_tokens):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", block_tokens)
    tokenizer, given = Tokenizer.from_str(definition), texts()
    rows = packing.pack_documents(documents(given), definition, capacity=256).collect()
    ids, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(given):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for start, piece in sorted(ids[i].items()):
            assert start == at
            at += len(piece)
        assert [x for _, piece in sorted(ids[i].items()) for x in piece] == want
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(r.length for r in rows) > (0.9 if block_tokens > 3_000 else 0.7) * 256 * len(sequences)


def test_differencing_makes_windows_nearly_equal():
    sizes = np.random.default_rng(1).integers(1, 4096, 1_000)
    loads = np.bincount(packing.differencing(sizes, 500), sizes, 500)
    assert loads.sum() == sizes.sum() and loads.max() - loads.min() < 0.2 * loads.mean()
    assert np.bincount(packing.near_equal_windows(np.full(100, 2_100), 4_096)).max() == 1


def test_empty_table_and_repeated_ids(documents, definition):
    docs = documents([(1, "a"), (1, "a"), (None, None)])
    assert sorted(r.doc_tokens for r in packing.pack_documents(docs, definition, with_ids=False).collect()) == [1, 2, 2]
    assert packing.pack_documents(docs.limit(0), definition).count() == 0
