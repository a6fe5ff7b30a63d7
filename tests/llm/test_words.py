"""Tests for word splitting, hashing and minimisers, checked against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.arrays import chunks, merge_intervals, align_batches_to_groups
from millrace.llm.minimisers import find_minimisers
from millrace.llm.words import (
    PUNCTUATION_APART,
    PUNCTUATION_DROPPED,
    split_words,
    window_hashes,
)
from tests.llm.samples import generate_words, words_of

TEXTS = st.lists(
    st.none() | st.text("ab,é\0\x1c\xa0 \t\n\x0b\x0c\r", max_size=30), max_size=6
)


def to_word_lists(words):
    decoded = [
        word.decode()
        for word in words.passages(
            np.arange(words.bounds[-1]), np.arange(words.bounds[-1]) + 1
        )
    ]
    return [
        decoded[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]


@settings(max_examples=200)
@given(TEXTS)
def test_splits_on_ascii_whitespace_only(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert to_word_lists(split_words(sliced)) == [words_of(text) for text in texts]


def test_punctuation_can_be_dropped_or_tokenized_separately():
    texts = pa.array(["Well, that's it!!", "é-1"])
    assert to_word_lists(split_words(texts, PUNCTUATION_DROPPED)) == [
        ["Well", "that", "s", "it"],
        ["é", "1"],
    ]
    assert to_word_lists(split_words(texts, PUNCTUATION_APART)) == [
        re.findall(r"\w+|[^\w ]+", t) for t in texts.to_pylist()
    ]


def test_word_hash_depends_on_every_byte():
    words = {
        "a" * i + char + "a" * (size - i)
        for size in range(80)
        for i in range(size + 1)
        for char in "ab\0"
    }
    hashes = split_words(pa.array([" ".join(words)] * 2)).hashes().reshape(2, -1)
    assert len(set(hashes[0])) == len(words) and (hashes[0] == hashes[1]).all()


def test_only_equal_windows_share_hash_and_minimiser():
    tokens = generate_words(3000, "few words", vocabulary=2)
    words = split_words(pa.array([" ".join(tokens)]))
    for width in (1, 2, 3, 8, 13):
        starts = words.window_starts(width)
        windows = [tuple(tokens[start : start + width]) for start in starts]
        hashes = window_hashes(words.hashes(), width)
        positions, minimisers = find_minimisers(words.hashes(), starts, width)
        distinct_records = set(
            zip(windows, hashes, positions - starts, minimisers, strict=True)
        )
        assert len(distinct_records) == len(set(windows)) == len(set(hashes))


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    keys, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_intervals(keys, starts, starts + lengths), strict=True))
    points = {
        (key, i)
        for key, start, length in intervals
        for i in range(start, start + length)
    }
    assert [
        (key, i) for key, start, end in merged for i in range(start, end)
    ] == sorted(points)
    assert not any((key, end) in points for key, _, end in merged)


def test_aligned_batches_preserve_rows_and_do_not_split_groups():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4, 5]
    batch = pa.record_batch({"key": keys, "text": ["abcd"] * len(keys)})
    for size in (1, 8, 12, 1000):
        parts = [
            part["key"].to_pylist()
            for part in align_batches_to_groups(
                chunks([batch[:0], batch], size), ["key"]
            )
        ]
        assert sum(parts, []) == keys and all(parts)
        assert sum(len(set(part)) for part in parts) == len(set(keys))
