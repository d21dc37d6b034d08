"""Tests that the vectorized text kernels match pure-Python reference implementations on arbitrary text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ascii_lower, words_of
from wickline.llm.key_index import KeyIndex
from wickline.llm.texts import (
    CHUNK_BYTES,
    TextChunk,
    chunk_slices,
    min_hashes,
    mix64,
    shingles,
)

text_lists = st.lists(
    st.none() | st.text("aAbÉ😀\x00 \t\n\r\x0b\x1c ", max_size=60),
    min_size=1,
    max_size=6,
)


def assert_same_grouping(hashes: np.ndarray, values: list) -> None:
    assert len(hashes) == len(values)
    assert (
        len(set(zip(hashes.tolist(), values)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None)
@given(text_lists)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    chunk = TextChunk(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    words = chunk.words()
    expected = [words_of(ascii_lower(text)) for text in texts]
    assert words.counts().tolist() == [len(text_words) for text_words in expected]
    assert_same_grouping(
        chunk.hashes(words), [word for text_words in expected for word in text_words]
    )


@settings(deadline=None)
@given(text_lists, st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, width):
    chunk = TextChunk(pa.array(texts, pa.string()))
    shingle_hashes, _ = shingles(
        chunk.hashes(chunk.words()), chunk.words().first, width
    )
    expected = [
        tuple(words[start : start + width])
        for words in map(words_of, texts)
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    assert_same_grouping(shingle_hashes, expected)


@settings(deadline=None)
@given(text_lists, st.integers(0, 6))
def test_byte_grams_pad_both_ends_of_text(texts, depth):
    padded = [b"\xff" * depth + (text or "").encode() + b"\xff" for text in texts]
    grams = [
        text[start : start + depth + 1]
        for text in padded
        for start in range(len(text) - depth)
    ]
    expected = [int.from_bytes(gram, "little") for gram in grams]
    assert (
        TextChunk(pa.array(texts, pa.string())).byte_grams(depth).tolist() == expected
    )


def test_long_word_hash_depends_on_block_order():
    chunk = TextChunk(
        pa.array(
            [
                "aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb bbbbbbbbaaaaaaaacccccccc"
            ]
        )
    )
    assert len(set(chunk.hashes(chunk.words()).tolist())) == 3


def test_chunk_slices_keep_texts_whole_and_isolate_oversized_text():
    batch = pa.array(["a", None, "b" * 2 * CHUNK_BYTES, "c"])
    assert list(chunk_slices(batch)) == [slice(0, 2), slice(2, 3), slice(3, 4)]


def test_min_hash_collisions_match_binomial_distribution():
    sets = mix64(np.arange(1, 400 * 100 + 1, dtype=np.uint64)).reshape(400, 100)
    a, b = (
        min_hashes(subsets.ravel(), np.arange(401) * 90, 128, seed=1)
        for subsets in (sets[:, :90], sets[:, 10:])
    )
    collisions = (a == b).sum(axis=1)
    assert (
        abs(collisions.mean() - 128 * 0.8) < 1
        and abs(collisions.std() - (128 * 0.8 * 0.2) ** 0.5) < 0.6
    )


def test_key_index_finds_exactly_the_indexed_keys():
    keys = np.append(0, np.random.default_rng(0).integers(-(2**63), 2**63, 99_999))
    assert KeyIndex(keys[:60_000]).places(keys).tolist() == [
        *range(60_000),
        *[-1] * 40_000,
    ]
    assert KeyIndex(keys[:0]).places(keys[:2]).tolist() == [-1, -1]
