"""Encode batches of text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Sequence
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millrace.llm.arrays import chunks, offsets

TOKEN_IDS_TYPE = pa.list_(pa.uint32())
BYTES_PER_CALL = 1 << 15
WORDS_PER_CALL = 256
MAX_CACHED_WORDS = 500_000
PROBE_TEXT = "One word,  two\twords.\nThree"
# Sentinel that rarely occurs in real text. It marks word boundaries when multiple words are encoded as one string.
DELIMITER = "\x01"

# A plain word is a stem made of these letters, followed by zero or more of these punctuation marks.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION_MARKS = "!#$%&)*,.:;?"


class Encoder:
    """Encodes whole texts without special tokens, padding or truncation.

    ``by_word`` requires a tokenizer that discards whitespace and never merges across it. A word's token ids are then
    independent of context, so each distinct word is encoded only once. If the tokenizer is also case-insensitive and
    splits off punctuation, ``Word``, ``word,`` and ``word.`` share one stem, which is passed directly to its model.
    """

    def __init__(
        self, definition: str, by_word: bool, remembered_words: int = MAX_CACHED_WORDS
    ):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.by_word = by_word
        if (
            by_word
            and self._encode(pa.array([PROBE_TEXT])).values
            != self._encode(pa.array(PROBE_TEXT.split())).values
        ):
            raise ValueError(
                "this tokenizer's ids depend on white space, so it cannot be applied word by word"
            )
        self._words = _TokenCache(self._encode_words, remembered_words)
        self._stems = _TokenCache(self._encode_stems, remembered_words)
        self._spelling = {ord(letter): self._spell(letter) for letter in LETTERS}
        self.by_stem = by_word and self._agrees_on_plain_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            ids = self._encode(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        look_up = self._look_up_by_stem if self.by_stem else self._words.look_up
        ids = look_up(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _spell(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )

    def _agrees_on_plain_words(self) -> bool:
        """Check that stem lookup matches full encoding for every letter-punctuation pair and every added token."""
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        suffixes = ["", *PUNCTUATION_MARKS, PUNCTUATION_MARKS]
        words = pa.array(
            [
                f"{part}in{part}{suffix}"
                for part, suffix in product([*LETTERS, *added_tokens], suffixes)
            ]
            + added_tokens
        )
        return self._look_up_by_stem(words) == self._encode(words)

    def _look_up_by_stem(self, words: pa.Array) -> pa.ListArray:
        stems = pc.ascii_rtrim(words, PUNCTUATION_MARKS)
        suffixes = pc.utf8_ltrim(words, LETTERS)
        is_plain = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(words),
        )
        stem_ids = self._stems.look_up(pc.utf8_lower(pc.if_else(is_plain, stems, "")))
        remainder_ids = self._words.look_up(pc.if_else(is_plain, suffixes, words))
        interleaved = pa.concat_arrays([stem_ids, remainder_ids]).take(
            np.arange(2 * len(words)).reshape(2, -1).ravel("F")
        )
        return pa.ListArray.from_arrays(
            interleaved.offsets.to_numpy()[::2], interleaved.values
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded_chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for chunk in chunks([pa.record_batch({"text": texts})], BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                chunk["text"].to_pylist(), add_special_tokens=False
            )
            encoded_chunks.append(
                _to_list_array([encoding.ids for encoding in encodings])
            )
        return pa.concat_arrays(encoded_chunks)

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode stems directly with the model. They need no normalising or pre-tokenising, which dominate the runtime."""
        tokenize = self.tokenizer.model.tokenize
        char_map = self._spelling
        return _to_list_array(
            [
                [token.id for token in tokenize(stem.translate(char_map))]
                for stem in stems.to_numpy(False)
            ]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in delimited batches where possible, since per-call overhead dominates for short words."""
        word_list = words.to_pylist()
        delimiter_ids = self._encode(pa.array([DELIMITER])).values.to_numpy()
        batches = (
            word_list[start : start + WORDS_PER_CALL]
            for start in range(0, len(word_list), WORDS_PER_CALL)
        )
        texts = pa.array(
            [f" {DELIMITER} ".join([*batch, ""]) for batch in batches], pa.string()
        )
        ids = self._encode(texts).values.to_numpy()
        word_ends = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(word_ends) != len(words):
            return self._encode(words)
        bounds = np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, np.delete(ids, word_ends))


class _TokenCache:
    """Caches token ids by word. When it exceeds ``max_words``, all words not in the latest lookup are evicted."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray], max_words: int):
        self.encode, self.most_words = encode, max_words
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], TOKEN_IDS_TYPE)

    def look_up(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        # Build the hash table from the chunk's words, since there are far fewer of them than cached words.
        dict_indices = (
            pc.index_in(self.words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        self.words, self.ids = pa.concat_arrays([self.words, misses]), pa.concat_arrays(
            [self.ids, self.encode(misses)]
        )
        token_ids = self.ids.take(cache_indices)
        if len(self.words) > self.most_words:
            self.words, self.ids = dict_encoded.dictionary, token_ids
        return token_ids.take(dict_encoded.indices)


def _to_list_array(ids: Sequence[Sequence[int]]) -> pa.ListArray:
    bounds = offsets(list(map(len, ids))).astype(np.int32)
    return pa.ListArray.from_arrays(
        bounds, np.fromiter(chain.from_iterable(ids), np.uint32)
    )
