"""Tests for tokenization and sequence packing: exact round trips, and subset sums checked by brute force."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    pack_pieces,
    plan_windows,
)
from millrace.llm.tokens import LETTERS, PUNCTUATION_MARKS, Encoder
from tests.llm.samples import make_edge_case_documents, generate_sentence
from tests.support import get_data_dir, to_rows, run_sql

WORD_BPE = Tokenizer.from_file(queries.get_tokenizer_path())
BYTE_BPE = Tokenizer.from_file(
    queries.get_tokenizer_path().replace(queries.TOKENIZER_FILE, "byte_bpe_50k.json")
)
WORD_ENCODER = Encoder(WORD_BPE.to_str(), by_word=True)


def ids_of(text):
    return [*WORD_BPE.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_minimizes_unused_capacity(length_counts, capacity):
    selected = solve_subset_sum(length_counts.items(), capacity)
    sums = (
        np.dot(list(length_counts), counts)
        for counts in product(*(range(count + 1) for count in length_counts.values()))
    )
    assert selected <= Counter(length_counts)
    assert sum(length * count for length, count in selected.items()) == max(
        total for total in sums if total <= capacity
    )


def test_plan_for_trillions_of_pieces_is_compact_with_low_padding():
    rng = random.Random(1)
    counts = {length: rng.randrange(10**12) // length for length in range(1, 513)}
    plan = list(plan_windows(counts, 512))
    packed_counts = Counter()
    for pattern, n_windows in plan:
        assert sum(length * copies for length, copies in pattern.items()) <= 512
        packed_counts.update(
            {length: copies * n_windows for length, copies in pattern.items()}
        )
    assert packed_counts == counts and len(plan) < 512 * 9
    assert sum(n_windows for _, n_windows in plan) * 512 < 1.001 * sum(
        length * count for length, count in counts.items()
    )


@settings(max_examples=150)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n\1\v\x1c\x85\xa0'stΣİé́.1")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_encoding_by_word_matches_tokenizer(texts):
    ids, offsets = WORD_ENCODER.encode(pa.array(texts, pa.string()))
    assert [[*token_ids, 2] for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_encoding_by_stem_matches_tokenizer():
    parts = [
        "",
        "It",
        "é",
        "'s",
        "'",
        ".",
        "?!",
        "7",
        "\u0301",
        "Σ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    assert WORD_ENCODER.by_stem
    assert_matches_tokenizer(
        WORD_ENCODER,
        WORD_BPE,
        list(map("".join, product(LETTERS + PUNCTUATION_MARKS, repeat=2))),
    )
    assert_matches_tokenizer(
        WORD_ENCODER, WORD_BPE, list(map("".join, product(parts, repeat=3)))
    )


def test_encoding_by_stem_is_disabled_for_incompatible_tokenizers():
    cased = Tokenizer.from_str(WORD_BPE.to_str())
    extended = Tokenizer.from_str(WORD_BPE.to_str())
    cased.normalizer = None
    extended.add_tokens(["blarg"])
    for tokenizer in (cased, extended):
        encoder = Encoder(tokenizer.to_str(), by_word=True)
        assert not encoder.by_stem
        assert_matches_tokenizer(encoder, tokenizer, ["Unblargish words, blarg Words."])


def test_encoder_matches_tokenizer_after_cache_eviction():
    small_cache_encoder = Encoder(WORD_BPE.to_str(), by_word=True, remembered_words=30)
    for seed in (1, 2, 1, 3, 3, 2):
        assert_matches_tokenizer(
            small_cache_encoder,
            WORD_BPE,
            [generate_sentence(20, seed), "", " ".join(map(str, range(seed * 20)))],
        )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    with pytest.raises(ValueError, match="white space"):
        Encoder(BYTE_BPE.to_str(), by_word=True)
    ids, _ = Encoder(BYTE_BPE.to_str(), by_word=False).encode(
        pa.array(["Two  words\n", "", "é"])
    )
    assert BYTE_BPE.decode(ids.tolist()) == "Two  words\né"


def test_token_ids_round_trip_through_packed_sequences(documents):
    rows = [
        *((doc_id, generate_sentence(doc_id % 40, doc_id)) for doc_id in range(200)),
        *[(7, "tie")] * 300,
        *make_edge_case_documents(),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(
            documents(rows), queries.get_tokenizer_path(), 2, 256, by_word=True
        ),
        256,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, 7, 256).collect()
    }
    pieces = packed_df.collect()
    actual = Counter(
        (row.doc_id, row.start, *sequences[row.sequence_id][row.offset :][: row.length])
        for row in pieces
    )
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, i, *ids[i : i + 256])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 256)
    )
    assert sorted(sequences) == list(range(len(sequences))) and {
        len(ids) for ids in sequences.values()
    } == {256}
    assert len(sequences) * 256 - sum(row.length for row in pieces) < 2 * 256


def test_packing_handles_extra_columns_oversized_pieces_and_empty_input(
    documents, table
):
    pieces_df = table(
        "doc_id long, start long, length long, offset string, copies string",
        [(None, 0, 3, "old", "own")],
    )
    assert to_rows(pack_pieces(pieces_df)) == [(None, 0, 3, 0, "own", 0)]
    with pytest.raises(ValueError, match="1 to 2 ids"):
        pack_pieces(pieces_df, capacity=2)
    assert (
        pack_pieces(
            tokenize_and_split(documents([]), queries.get_tokenizer_path(), 2)
        ).collect()
        == []
    )


def test_packing_query_covers_each_token_once_with_low_padding(spark):
    rows = to_rows(
        run_sql(get_data_dir("sf0.01"), "SELECT doc_id, text FROM documents")
    )
    tokens_by_doc = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in rows}
    sequence_lengths = Counter()
    coverage = {
        doc_id: np.zeros(len(token_ids)) for doc_id, token_ids in tokens_by_doc.items()
    }
    for piece in (
        queries.sequence_packing(spark, get_data_dir("sf0.01"))
        .orderBy("offset")
        .collect()
    ):
        span = slice(piece.start, piece.start + piece.length)
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(tokens_by_doc[piece.doc_id][span]),
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        coverage[piece.doc_id][span] += 1
    assert all((counts == 1).all() for counts in coverage.values())
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)
