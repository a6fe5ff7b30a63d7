"""Line-level cleaning followed by document-level quality filtering.

Menus, notices and symbol runs usually fill whole lines of an otherwise good page. Those lines are removed, and a
document is rejected only if too little of it is left.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm.arrays import distinct, merge_intervals, mix64, offsets, find_runs
from millrace.llm.corpus import Columns, map_chunks, select_utf8_texts
from millrace.llm.words import Words, split_words, window_hashes

# Characters that indicate markup, spam or code rather than prose.
SYMBOLS = "#*$%&|<>"
# Separators between menu or breadcrumb entries.
MENU_SEPARATORS = "|»›•·>"
# Lines that consist only of a link or button label.
NAVIGATION_LINES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "main menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Phrases found in legal, cookie and browser notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)
SENTENCE_END_PATTERN = r"[.!?…][\"'”’»)\]]*(\s|$)|[。！？।؟]"


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrase lists for the line-level and document-level quality rules.

    Punctuation: a line fails if it has no sentence terminator, or if its rate of symbols and repeated ``!`` or ``?``
    exceeds ``most_symbols_per_word``. Navigation: a line fails if it is a known link label, or has two or more menu
    separators at a rate above ``most_separators_per_word``. Boilerplate: a line fails if it contains a known phrase and
    has at most ``longest_notice`` words.
    """

    most_symbols_per_word: float = 0.5
    most_separators_per_word: float = 0.2
    longest_notice: int = 40
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    most_lost_percent: int = 50
    fewest_words: int = 20
    repeat_window: int = 8
    most_repeat_percent: int = 30


DEFAULT_RULES = LineRules()

REPORT_SCHEMA = """
    doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long,
    lost_chars long, text string
"""


def clean_lines(docs: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Remove failing lines from each row's ``text`` and return it with a ``kept`` flag and quality metrics.

    The metrics describe the input text: ``n_words``, code points in words (``word_chars``), ``n_symbols``, non-blank
    lines that duplicate an earlier line (``n_dup_lines``), and words in repeated n-grams (``n_repeat_words``). A
    document with too few words or too many repeated words is marked ``base_failed``. Otherwise it is kept unless the
    removed lines contain too many of its word characters (``lost_chars``). A line is counted under every rule it fails.

    Null text is treated as empty and fails the base checks. Blank lines are preserved, and texts are never truncated.
    Rows are evaluated independently, regardless of id. Other columns are ignored, and empty input produces an empty
    result.
    """
    return map_chunks(
        select_utf8_texts(docs), lambda chunk: _clean_chunk(chunk, rules), REPORT_SCHEMA
    )


def _count_bytes(words: Words, target_bytes: bytes) -> np.ndarray:
    """Count the bytes of each text that are in ``target_bytes``."""
    mask = words.data.translate(bytes(byte in target_bytes for byte in range(256)))
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), words.byte_bounds)
    )


def _find_rule_failures(
    lines: pa.Array, n_words: np.ndarray, n_symbols: np.ndarray, rules: LineRules
) -> dict[str, np.ndarray]:
    """Return a boolean mask of the failing lines for each rule."""

    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(lines, pattern).to_numpy()

    def has_match(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern, ignore_case=True).to_numpy(
            zero_copy_only=False
        )

    def build_alternation(phrases: tuple[str, ...]) -> str:
        return f"({'|'.join(map(re.escape, phrases))})" if phrases else r"\b\B"

    n_separators = count_matches(f"[{MENU_SEPARATORS}]")
    is_menu = (n_separators >= 2) & (
        n_separators > rules.most_separators_per_word * n_words
    )
    is_noisy = (
        n_symbols + count_matches("[!?]{2,}") > rules.most_symbols_per_word * n_words
    )
    return {
        "punctuation": (n_words > 0) & (is_noisy | ~has_match(SENTENCE_END_PATTERN)),
        "navigation": is_menu
        | has_match(rf"^\PL*{build_alternation(rules.navigation_lines)}\PL*$"),
        "boilerplate": (n_words <= rules.longest_notice)
        & has_match(build_alternation(rules.boilerplate_phrases)),
    }


def _count_repeated_words(words: Words, width: int) -> np.ndarray:
    """Count the words of each text covered by a ``width``-word window that occurs more than once in that text."""
    starts = words.window_starts(width)
    rows = words.window_texts(width)
    window_keys = window_hashes(words.hashes(), width)[starts] + mix64(
        rows.astype(np.uint64)
    )
    order = np.argsort(window_keys)
    _, counts = find_runs(window_keys[order])
    repeated = order[np.repeat(counts > 1, counts)]
    rows, span_starts, span_ends = merge_intervals(
        rows[repeated], starts[repeated], starts[repeated] + width
    )
    return np.bincount(rows, span_ends - span_starts, len(words.counts)).astype(
        np.int64
    )


def _clean_chunk(chunk: pa.RecordBatch, rules: LineRules) -> Columns:
    lines_by_doc = pc.split_pattern(chunk["text"].cast(pa.string()), "\n")
    lines = lines_by_doc.values
    bounds = lines_by_doc.offsets.to_numpy()

    def sum_by_doc(line_values: np.ndarray) -> np.ndarray:
        return np.diff(offsets(line_values)[bounds])

    words = split_words(lines)
    word_bytes = np.diff(offsets(words.end - words.begin)[words.bounds])
    word_chars = word_bytes - _count_bytes(words, bytes(range(0x80, 0xC0)))
    n_symbols = _count_bytes(words, SYMBOLS.encode())
    failures = _find_rule_failures(lines, words.counts, n_symbols, rules)
    line_failed = np.any(list(failures.values()), axis=0)

    doc_indices = np.repeat(np.arange(len(chunk)), np.diff(bounds))
    distinct_line_keys = distinct(
        (doc_indices << 32 | lines.dictionary_encode().indices.to_numpy())[
            words.counts > 0
        ]
    )
    doc_words = Words(
        words.data,
        words.begin,
        words.end,
        words.bounds[bounds],
        words.byte_bounds[bounds],
    )
    n_repeat_words = _count_repeated_words(doc_words, rules.repeat_window)
    lost_chars = sum_by_doc(word_chars * line_failed)
    base_failed = (doc_words.counts < rules.fewest_words) | (
        100 * n_repeat_words > rules.most_repeat_percent * doc_words.counts
    )
    valid_lines = pa.ListArray.from_arrays(
        offsets(~line_failed)[bounds].astype(np.int32), lines.filter(~line_failed)
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_words": doc_words.counts,
        "word_chars": sum_by_doc(word_chars),
        "n_symbols": sum_by_doc(n_symbols),
        "n_dup_lines": sum_by_doc(words.counts > 0)
        - np.bincount(distinct_line_keys >> 32, minlength=len(chunk)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * lost_chars <= rules.most_lost_percent * sum_by_doc(word_chars)),
        **{f"n_{rule}_lines": sum_by_doc(failed) for rule, failed in failures.items()},
        "lost_chars": lost_chars,
        "text": pc.binary_join(valid_lines, "\n"),
    }
