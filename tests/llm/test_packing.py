"""Packing against the tokenizers library, on made-up texts."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.conftest import data_root
from wavescope.llm.packing import near_equal_windows, pack, pack_documents, packed_sequences, runs
from wavescope.llm.token_counts import byte_model


def test_pieces_hold_every_token_once(texts):
    rows = [None, "", " ", "One two.", "two\n\nlines  é ‱ 漢字", "<|endoftext|> it's", "word " * 5000, "x" * 3000, *[f"text {i} " * i for i in range(60)]]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = pack_documents(texts(rows).coalesce(1), byte_model(), window=128).collect()
    for i, text in enumerate(rows):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == expected
        assert {r.doc_tokens for r in own} == {len(expected)}
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 128
    assert sum(r.length for r in found) > 0.95 * 128 * len(sequences)


def test_empty_table(texts):
    assert pack_documents(texts([]), byte_model()).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_windows_are_near_equal_and_within_capacity(seed):
    sizes = np.random.default_rng(seed).integers(1, 512, 900)
    sums = np.bincount(near_equal_windows(sizes, 40), sizes)
    assert len(sums) == 40 and sums.max() - sums.min() <= 8
    window = pack(sizes, 1024)
    assert np.bincount(window, sizes).max() <= 1024
    assert window.max() + 1 <= 1.02 * sizes.sum() / 1024 + 1


def test_windows_rise_beyond_capacity():
    # three items of 60 fill 1.8 windows of 100, but no two of them share one
    assert sorted(pack(np.array([60, 60, 60]), 100).tolist()) == [0, 1, 2]
    assert pack(np.array([7]), 100).tolist() == [0] and pack(np.zeros(0, np.int64), 100).tolist() == []


def test_runs_join_to_the_text():
    text = "two words, " * 500 + "y" * 400
    parts = list(runs(text, 100))
    assert "".join(parts) == text and len(parts) > 20
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert sum((library.encode(p).ids for p in parts), []) == library.encode(text).ids


def test_checksums_of_documents(spark):
    folder = f"{data_root()}/sf0.001"
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packed_sequences(spark, folder).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {r.doc_id for r in found} == set(texts)
    ids = {i: np.array([*library.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    for r in found:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert sum(r.length for r in found) == sum(map(len, ids.values()))
