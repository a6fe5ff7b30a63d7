"""Tests for benchmark decontamination against a brute-force sliding-window reference. All text is synthetic."""

import math
import re
from collections import Counter

import pytest

from millrace.llm import queries
from millrace.llm.decontamination import (
    INSERTED_WORDS,
    drop_contaminated,
    find_contamination,
)
from tests.llm.samples import (
    replace_random_words,
    generate_words,
    make_edge_case_documents,
    generate_sentence,
)
from tests.support import assert_rows, get_data_dir, to_rows, run_sql

ITEM_SCHEMA = "item_id long, text string"


def shingles(words):
    return set(zip(words, words[1:], words[2:], strict=False))


def brute_force_contamination(texts, items):
    frequencies = Counter(shingle for item in items for shingle in shingles(item))
    weights = {
        shingle: math.ceil(1000 * math.log1p(len(items) / count))
        for shingle, count in frequencies.items()
    }
    for item_id, item in enumerate(items):
        total_weight = sum(map(weights.get, shingles(item)))
        for doc_id, words in enumerate(texts):
            windows = [
                words[start : start + len(item) + INSERTED_WORDS]
                for start in range(len(words))
            ]
            max_overlap = max(
                (
                    sum(map(weights.get, shingles(item) & shingles(window)))
                    for window in windows
                ),
                default=0,
            )
            if max_overlap / total_weight >= 0.6:
                yield doc_id, item_id, max_overlap / total_weight


@pytest.mark.parametrize("broadcast_rows", [6000, 100])
def test_similarity_matches_brute_force(documents, table, broadcast_rows):
    items = [generate_words(size, size) for size in (7, 14, 19, 24)]
    items += [
        generate_words(12, "template") + generate_words(12, seed)
        for seed in range(100, 104)
    ]
    cases = [
        (item, num_edits, offset)
        for item in items
        for num_edits in range(3)
        for offset in range(5)
    ]
    texts = [
        generate_words(offset, "lead")
        + replace_random_words(item, num_edits, offset)
        + ["end"] * offset
        for item, num_edits, offset in cases
    ]
    texts += [sorted(item) for item in items]
    benchmark = table(ITEM_SCHEMA, enumerate(map(" ".join, items)))
    matches = find_contamination(
        documents(enumerate(map(" ".join, texts))),
        benchmark,
        broadcast_rows=broadcast_rows,
    )
    expected = list(brute_force_contamination(texts, items))
    assert_rows(matches.select("doc_id", "item_id", "similarity"), expected)
    matches_by_num_edits = Counter(cases[doc_id][1] for doc_id, _, _ in expected)
    assert matches_by_num_edits[0] == 40 and matches_by_num_edits[1] >= 30


def test_finds_all_edited_copies_meeting_threshold(documents, table):
    items = [generate_words(size, size) for size in range(15, 60, 4)]
    texts = [
        replace_random_words(item, len(item) // 8, seed)
        for item in items
        for seed in range(6)
    ]
    texts += [
        item[:7] + generate_words(num_inserted, "added") + item[7:]
        for item in items
        for num_inserted in (3, 8, 9, 30)
    ]
    texts += [
        variant
        for item in items
        for variant in (
            item[:6] + item[8:],
            item[7:] + item[:7],
            item[: len(item) // 2] * 3,
        )
    ]
    items += [generate_words(20, seed, vocabulary=3) for seed in range(4)]
    texts += [generate_words(80, seed, vocabulary=3) for seed in range(10, 30)]
    matches = find_contamination(
        documents(enumerate(map(" ".join, texts))),
        table(ITEM_SCHEMA, enumerate(map(" ".join, items))),
    )
    assert_rows(
        matches.select("doc_id", "item_id", "similarity"),
        list(brute_force_contamination(texts, items)),
    )


def test_reports_best_match_and_breaks_ties_by_earliest_offset(documents, table):
    item = generate_words(20, "item")
    filler = generate_words(30, "filler")
    text = " ".join(item[:18] + filler + item + filler + item)
    matches = find_contamination(
        documents([(1, text)]), table(ITEM_SCHEMA, [(1, " ".join(item))])
    )
    assert_rows(matches.select("similarity", "start", "end"), [(1.0, 48, 68)])


def test_finds_short_items_at_every_offset(documents, table):
    items = {size: generate_words(size, size) for size in range(1, 8)}
    cases = [
        (size, offset, suffix_len)
        for size in items
        for offset in range(5)
        for suffix_len in range(2)
    ]
    texts = [
        ["lead"] * offset + items[size] + ["end"] * suffix_len
        for size, offset, suffix_len in cases
    ]
    texts += [items[2][::-1], items[3][:2]]
    docs = documents(enumerate(map(" ".join, texts)))
    benchmark = table(
        ITEM_SCHEMA, [(size, " ".join(item)) for size, item in items.items()]
    )
    expected = [
        (doc_id, size, 1.0, offset, offset + size)
        for doc_id, (size, offset, _) in enumerate(cases)
    ]
    assert_rows(
        find_contamination(docs, benchmark).drop("text_hash"),
        [row for row in expected if row[1] > 1],
    )
    assert_rows(
        find_contamination(docs, benchmark, shortest_item=1).drop("text_hash"), expected
    )


def test_finds_items_embedded_in_cjk_and_thai_text(documents, table):
    items = [
        "小猫每天早上在花园里追几只蝴蝶",
        "ねこはまいあさどこでねむりますか",
        "แมวนอนที่ไหนทุกเช้า",
    ]
    texts = [
        f"quiz请问{items[0]}呢",
        f"さて{items[1]}ね",
        f"ถามว่า{items[2]}ครับ",
        items[0].replace("花", "公"),
        "小猫在家",
    ]
    matches = find_contamination(
        documents(enumerate(texts)), table(ITEM_SCHEMA, enumerate(items))
    )
    assert_rows(matches.select("doc_id", "item_id"), [(0, 0), (1, 1), (2, 2), (3, 0)])


def test_handles_edge_case_rows_and_ignores_case_and_punctuation(documents):
    item = generate_words(10, "item")
    items = [
        (None, " ".join(item)),
        (None, " ".join(item)),
        (1, None),
        (2, ""),
        (3, "one"),
    ]
    contaminated = [
        (1, f"{generate_sentence(150_000, 'long')} {' '.join(item)}"),
        (None, ",\n".join(item).upper()),
    ]
    contaminated += [(9009, "-".join(item))]
    clean_docs = drop_contaminated(
        documents([*contaminated, *contaminated, *make_edge_case_documents()]),
        documents(items, ITEM_SCHEMA),
    )
    assert_rows(clean_docs, to_rows(documents(make_edge_case_documents())))


def test_empty_inputs_produce_no_matches(documents):
    assert (
        find_contamination(
            documents([(1, generate_sentence(30, 1))]), documents([], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents([]), documents([(1, generate_sentence(7, 1))], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_benchmark_leaks_query_finds_exactly_the_quoted_items(spark):
    def load_normalized_texts(statement):
        rows = to_rows(run_sql(get_data_dir("sf0.01"), statement))
        return [
            (key, f" {' '.join(re.findall(r'\w+', text.lower()))} ")
            for key, text in rows
        ]

    docs = load_normalized_texts("SELECT doc_id, text FROM documents")
    items = load_normalized_texts("SELECT item_id, text FROM benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert expected
    assert_rows(
        queries.benchmark_leaks(spark, get_data_dir("sf0.01")).select(
            "doc_id", "item_id"
        ),
        expected,
    )
