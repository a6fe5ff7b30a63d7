"""Tests for line filters and document quality metrics. The menus, notices and spam are synthetic."""

from collections import Counter

from millrace.llm import queries
from millrace.llm.line_cleaning import clean_lines
from tests.llm.samples import (
    generate_words,
    make_edge_case_documents,
    generate_sentence,
    words_of,
)
from tests.support import assert_rows, get_data_dir, to_rows, run_sql

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeated = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_metrics_match_brute_force_on_edge_cases(documents):
    passage = " ".join(generate_words(9, "passage"))
    texts = [
        "a\n\n \na\na \na\r\n \n#*$%&|<>@",
        "x " * 8,
        "x " * 9,
        passage,
        generate_sentence(19, 1),
        generate_sentence(20, 1),
    ]
    texts += [
        f"{passage}\n{generate_sentence(count, count)} {passage}" for count in (41, 42)
    ]
    texts += ["\n".join(generate_words(60, seed, vocabulary=2)) for seed in range(20)]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    assert_rows(
        clean_lines(documents(rows).coalesce(1)).select(BASE_COLUMNS),
        [brute_force_quality_metrics(*row) for row in rows],
    )
    assert clean_lines(documents([])).collect() == []


def test_removes_failing_lines_and_sets_kept_flag(documents):
    body = generate_sentence(40, "body")
    essay = f"{generate_sentence(50, 'essay')} It is about the privacy policy."
    cases = [
        (f"Home | News | Shop\n{body}\n\nSkip to content", f"{body}\n", True, 2, 2, 0),
        (f"{body}\n© Someone. All Rights Reserved.", body, True, 0, 0, 1),
        (
            f"WIN!! BIG!! NOW.\nno ending\n{body}\n$$$ cash ### here.",
            body,
            True,
            3,
            0,
            0,
        ),
        (f"{essay}\n“Is it 5% > 4?”\nA sentence. then more\n好。", None, True, 0, 0, 0),
        (" » ".join(generate_words(60, "menu")) + f".\n{body}", body, False, 0, 1, 0),
        ("Too short.", None, False, 0, 0, 0),
    ]
    cleaned_df = clean_lines(
        documents((doc_id, case[0]) for doc_id, case in enumerate(cases))
    ).orderBy("doc_id")
    actual_df = cleaned_df.select(
        "text",
        "kept",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
    )
    assert to_rows(actual_df) == [
        (after or before, *metrics) for before, after, *metrics in cases
    ]


def test_line_cleaning_query_matches_brute_force_and_labels(spark):
    data_dir = get_data_dir("sf0.01")
    cleaned = queries.line_cleaning(spark, data_dir).toArrow()
    rows = to_rows(run_sql(data_dir, "SELECT doc_id, text FROM documents"))
    assert_rows(
        cleaned.select(BASE_COLUMNS),
        [brute_force_quality_metrics(*row) for row in rows],
    )
    kept_by_doc_id = dict(to_rows(cleaned.select(["doc_id", "kept"])))
    labels = run_sql(data_dir, "SELECT doc_id, quality FROM labels")
    assert sum(
        kept_by_doc_id[doc_id] == quality for doc_id, quality in to_rows(labels)
    ) > 0.95 * len(labels)
