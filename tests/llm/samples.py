"""Synthetic documents for the corpus tests."""

from __future__ import annotations

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that the operators use for output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "component_id",
    "end",
    "high",
    "kept",
    "key",
    "length",
    "low",
    "n_words",
    "score",
    "spans",
    "start",
    "text_hash",
    "words",
    "odd.name",
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return WORD_PATTERN.findall(text or "")


def generate_words(count: int, seed: object, vocabulary: int = 50_000) -> list[str]:
    """Generate lowercase words sampled uniformly from a vocabulary of the given size."""
    rng = random.Random(repr(seed))
    return [
        f"w{rng.randrange(vocabulary)}".translate(
            str.maketrans("0123456789", "aeioulnrst")
        )
        for _ in range(count)
    ]


def generate_sentence(count: int, seed: object) -> str:
    """Generate a sentence of ``count`` synthetic words."""
    return " ".join(generate_words(count, seed)) + "."


def replace_random_words(words: list[str], num_edits: int, seed: object) -> list[str]:
    """Return a copy of ``words`` with new words at ``num_edits`` random positions."""
    edit_positions = random.Random(repr(seed)).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}x{pos}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    ]


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank and very long texts, null and duplicate IDs, duplicate rows and Unicode."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "one"),
        (9005, generate_sentence(120_000, "very long")),
        (9006, "x" * 100_000),
        (
            9007,
            "Straße İstanbul ΟΔΟΣ 漢字 😀 no\xa0break nul\0byte é "
            + generate_sentence(30, "scripts"),
        ),
        (9008, generate_sentence(60, "twice")),
        (9008, generate_sentence(60, "twice")),
        (9009, generate_sentence(60, "one text of an id")),
        (9009, generate_sentence(60, "another text of that id")),
        (None, generate_sentence(60, "no id")),
        (None, None),
        (-(2**63), generate_sentence(25, "smallest id")),
    ]
