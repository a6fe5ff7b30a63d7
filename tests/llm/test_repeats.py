"""Tests for de Bruijn and suffix array substring deduplication, checked against brute-force window counts."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from millrace.llm import queries
from millrace.llm.spans import remove_spans
from millrace.llm.substring_dedup import remove_repeated_substrings, repeated_paths
from millrace.llm.suffix_dedup import repeated_suffix_spans
from tests.llm.samples import (
    replace_random_words,
    generate_words,
    make_edge_case_documents,
    words_of,
)
from tests.support import assert_rows, get_data_dir, to_rows, run_sql

REPEAT_FINDERS = {
    "de Bruijn": repeated_paths,
    "suffix array": repeated_suffix_spans,
    "suffix array in parts": lambda docs_df, width: repeated_suffix_spans(
        docs_df, width, part_size=2
    ),
}


def brute_force_removal_masks(rows, width, keep_first=False):
    """Yield ``(doc_id, words, mask)`` for each row, where ``mask`` is True for each word to remove."""
    word_lists = [words_of(text) for _, text in rows]
    windows_by_doc = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in word_lists
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    seen = set()
    for (doc_id, _), words, windows in zip(
        rows, word_lists, windows_by_doc, strict=True
    ):
        mask = [False] * len(words)
        for i, window in enumerate(windows):
            if window in seen if keep_first else counts[window] > 1:
                mask[i : i + width] = [True] * width
            seen.add(window)
        yield doc_id, words, mask


def apply_removal_mask(words, mask):
    return " ".join(
        word for word, is_removed in zip(words, mask, strict=True) if not is_removed
    )


def assert_edits(edited_df, expected):
    actual_rows = to_rows(
        edited_df.select("doc_id", "spans.n_words", "spans.n_removed", "text")
    )
    expected_rows = [
        (doc_id, len(words), sum(mask), apply_removal_mask(words, mask))
        for doc_id, words, mask in expected
    ]
    assert Counter(
        (*row[:3], " ".join(words_of(row[3]))) for row in actual_rows
    ) == Counter(expected_rows)


def make_overlapping_corpus(width):
    """Build documents that share overlapping passages of about ``width`` words, self-repeat, or branch at every word."""
    rng = random.Random(width)
    source = generate_words(40 * width, "source")
    texts = []
    for seed in range(40):
        start = rng.randrange(len(source))
        passage = source[start : start + width + rng.randint(-2, width)]
        texts.append(
            generate_words(rng.randint(0, 9), seed)
            + passage
            + generate_words(rng.randint(0, 9), -seed)
        )
    frequent_passage = generate_words(width - 1, "hot")
    texts += [
        generate_words(2, seed, 30) + frequent_passage + generate_words(2, -seed, 30)
        for seed in range(1, 40)
    ]
    texts += [
        replace_random_words(generate_words(4 * width, "near"), 2, seed)
        for seed in range(5)
    ]
    texts += [
        ["echo"] * width,
        ["again"] * (width + 1),
        ["tick", "tock"] * width,
        generate_words(width, "self") * 2,
    ]
    texts += [generate_words(80, seed, vocabulary=2) for seed in range(8)]
    return list(
        enumerate(rng.choice([" ", "\n", " \t"]).join(words) for words in texts)
    )


@pytest.mark.parametrize("width", [9, 35])
@pytest.mark.parametrize("method", REPEAT_FINDERS)
def test_removes_exactly_the_repeated_windows(documents, method, width):
    rows = [*make_overlapping_corpus(width), *make_edge_case_documents()]
    docs_df = documents(rows)
    assert_edits(
        remove_spans(docs_df, REPEAT_FINDERS[method](docs_df, width), report="spans"),
        brute_force_removal_masks(rows, width),
    )


def test_keep_first_preserves_first_occurrence(documents):
    rows = make_overlapping_corpus(9)
    edited_df = remove_repeated_substrings(
        documents(rows), 9, keep_first=True, report="spans"
    )
    assert_edits(edited_df, brute_force_removal_masks(rows, 9, keep_first=True))


def test_preserves_text_outside_removed_spans(documents):
    before = [
        "é  b\nx y z\tc \n",
        " x y\nz  d",
        "e\nx y z\n",
        " x y z ",
        " left\t alone\n",
        None,
    ]
    after = ["é  b\nc \n", " d", "e", "", " left\t alone\n", None]
    assert_rows(
        remove_repeated_substrings(documents(enumerate(before)), 3),
        to_rows(documents(enumerate(after))),
    )


@pytest.mark.parametrize("find", [repeated_paths, repeated_suffix_spans])
def test_handles_empty_input(documents, find):
    assert remove_spans(documents([]), find(documents([]))).collect() == []


@pytest.mark.parametrize(
    "query, width", [(queries.substring_dedup, 35), (queries.suffix_dedup, 50)]
)
def test_dedup_queries_match_brute_force(spark, query, width):
    def build_expected_row(doc_id, words, mask):
        spans = [
            list(run)
            for is_removed, run in groupby(range(len(words)), mask.__getitem__)
            if is_removed
        ]
        digest = hashlib.sha256(apply_removal_mask(words, mask).encode()).hexdigest()
        return (
            doc_id,
            len(words),
            sum(mask),
            digest,
            [{"start": span[0], "end": span[-1] + 1} for span in spans],
        )

    rows = to_rows(
        run_sql(get_data_dir("sf0.01"), "SELECT doc_id, text FROM documents")
    )
    assert_rows(
        query(spark, get_data_dir("sf0.01")),
        [build_expected_row(*row) for row in brute_force_removal_masks(rows, width)],
    )
