"""A toxicity classifier regularised to reduce identity-term bias.

The model is a logistic regression on binary word and word-prefix features. Weights are non-negative, so padding a text
with benign words cannot lower its score. Abusive text often names its target, so an unregularised classifier learns to
flag the identity term itself. Counterfactual logit pairing mitigates this: each labelled sentence with an identity term
is paired with a copy in which the term is swapped, and the difference between their logits is penalised (Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness", 2019).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import chunks, distinct, mix64, offsets
from millrace.llm.corpus import (
    Columns,
    limit_arrow_batch_size,
    sample_labelled_docs,
    map_chunks,
)
from millrace.llm.words import LOW_BYTE_MASKS, PUNCTUATION_DROPPED, split_words
from millrace.session import working_tables

# Single-word identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "nonbinary",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "hispanic",
        "indian",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "hispanics",
        "immigrants",
        "indians",
        "mexicans",
    ),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male"),
)

PREFIX_BYTES = (4, 5, 6, 7, 8)
# Non-ASCII punctuation and whitespace from the Latin-1, General Punctuation and CJK blocks.
UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
SENTENCE_END_PATTERN = r"[.!?\n]+"
# Critical value of the likelihood-ratio statistic at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83
COUNT_CHUNK_SIZE = 1 << 21
FILTER_BITS = 18
FIRST_STEP, STEPS = 0.3, 500
# Cap the bias so a text with no matching features scores below 0.5, even if most labels are toxic.
MAX_BIAS = -0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model: sorted hashes of the selected ``features``, their ``weights`` and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns = _match_features(texts, self.features)
        return _sigmoid(
            self.bias + np.bincount(rows, self.weights[columns], len(texts))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_features: int = 4096,
    l1_penalty: float = 1.0,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model on up to ``max_rows`` sampled documents. ``labels`` maps ``doc_id`` to ``toxic`` (1 or 0).

    Spark counts the features and selects the ``max_features`` most strongly associated with toxicity. Only those are
    collected to the driver, for at most ``max_rows`` distinct texts and as many distinct swaps. ``l1_penalty`` is the
    L1 regularisation strength. ``pairing`` weights the mean squared logit difference under an identity swap relative
    to the mean log loss.

    Labels with a null id or value are ignored, null texts are treated as empty, and texts are deduplicated. Unless
    both classes are present, the model gives every text the same score, which is below 0.5.
    """
    with working_tables(docs.sparkSession, "toxicity") as store:
        by_text = sample_labelled_docs(docs, labels, "toxic", max_rows).groupBy("text")
        sample = store(by_text.agg((F.max("label") > 0).alias("toxic")))
        toxic_count, total_count = sample.agg(F.count_if("toxic"), F.count("*")).first()
        if toxic_count in (0, total_count):
            odds = (toxic_count + 0.5) / (total_count - toxic_count + 1)
            return ToxicityModel(
                np.empty(0, np.uint64), np.empty(0), min(float(np.log(odds)), MAX_BIAS)
            )
        features = _select_significant_features(
            sample, toxic_count / total_count, max_features
        )
        examples = (
            _aggregate_examples(sample, features)
            .orderBy(F.desc("count"), "toxic", "held")
            .limit(max_rows)
            .toArrow()
        )
        swaps = _count_identity_swaps(sample, features, identity_terms).orderBy(
            F.desc("count"), "lost", "gained"
        )
        weights = _minimise_loss(
            examples,
            swaps.limit(max_rows).toArrow(),
            len(features),
            l1_penalty,
            pairing,
        )
    is_nonzero = weights[:-1] > 0
    return ToxicityModel(
        features[is_nonzero], weights[:-1][is_nonzero], float(weights[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the toxicity ``score`` of its full text, from 0 to 1.

    Rows are scored independently, regardless of id. A null or empty text scores the same as one with no matching
    features. Other columns are ignored, and empty input gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long"), _score(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        chunk_scores = (
            model.scores(chunk["text"])
            for chunk in chunks([pa.record_batch({"text": texts})])
        )
        return pa.array(np.concatenate([[], *chunk_scores]))

    limit_arrow_batch_size(docs.sparkSession)
    return F.arrow_udf(score_batch, "double")(F.make_valid_utf8("text"))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix."""
    words = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
        ),
        PUNCTUATION_DROPPED,
    )
    rows = [words.window_texts(1)]
    prefixes = words.heads()
    lengths = words.end - words.begin
    hashes = [words.hashes()]
    for size in PREFIX_BYTES:
        long_enough = np.flatnonzero(lengths >= size)
        prefixes = prefixes[long_enough]
        lengths = lengths[long_enough]
        rows.append(rows[-1][long_enough])
        hashes.append(mix64(prefixes & LOW_BYTE_MASKS[size]))
    return np.concatenate(rows), np.concatenate(hashes)


def _distinct_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct(rows << 32 | columns)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _match_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs for the ``features`` found in ``texts``."""
    rows, hashes = _extract_features(texts)
    prefilter = np.zeros(1 << FILTER_BITS, bool)
    prefilter[features >> 64 - FILTER_BITS] = True
    candidates = np.flatnonzero(prefilter[(hashes >> 64 - FILTER_BITS).view(np.int64)])
    columns = np.searchsorted(features, hashes[candidates]).clip(max=len(features) - 1)
    is_match = features[columns] == hashes[candidates]
    return _distinct_pairs(rows[candidates[is_match]], columns[is_match])


def _select_significant_features(
    sample: DataFrame, toxic_rate: float, max_features: int
) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic texts, by likelihood-ratio test (G-test)."""

    def count_features(chunk: pa.RecordBatch) -> Columns:
        rows, hashes = _extract_features(chunk["text"])
        encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        rows, codes = _distinct_pairs(rows, encoded.indices.to_numpy())
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
        toxic_counts = np.bincount(codes[is_toxic], minlength=len(encoded.dictionary))
        return {
            "feature": encoded.dictionary,
            "toxic": toxic_counts,
            "clean": np.bincount(codes) - toxic_counts,
        }

    def g_test_term(count_col: str, class_rate: float) -> Column:
        return F.col(count_col) * F.log(
            F.greatest(count_col, F.lit(1))
            / (class_rate * (F.col("toxic") + F.col("clean")))
        )

    counts = map_chunks(
        sample,
        count_features,
        "feature long, toxic long, clean long",
        partial(chunks, size=COUNT_CHUNK_SIZE),
    )
    totals = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    g_statistic = 2 * (
        g_test_term("toxic", toxic_rate) + g_test_term("clean", 1 - toxic_rate)
    )
    significant = totals.filter(
        (g_test_term("toxic", toxic_rate) > 0) & (g_statistic >= SIGNIFICANCE_THRESHOLD)
    )
    selected = (
        significant.orderBy(g_statistic.desc(), "feature").limit(max_features).toArrow()
    )
    return np.sort(selected["feature"].to_numpy().view(np.uint64))


def _aggregate_examples(sample: DataFrame, features: np.ndarray) -> DataFrame:
    """Count texts by label and set of matched features (``held``)."""

    def featurise(chunk: pa.RecordBatch) -> Columns:
        return {
            "toxic": chunk["toxic"],
            "held": _feature_lists(chunk["text"], features),
        }

    return (
        map_chunks(sample, featurise, "toxic boolean, held array<long>")
        .groupBy("toxic", "held")
        .count()
    )


def _feature_lists(texts: pa.Array, features: np.ndarray) -> pa.ListArray:
    rows, columns = _match_features(texts, features)
    return pa.ListArray.from_arrays(
        offsets(np.bincount(rows, minlength=len(texts))).astype(np.int32), columns
    )


def _count_identity_swaps(
    sample: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Count sentences by the features ``lost`` and ``gained`` when their identity terms are swapped."""
    substitutes = {
        term.lower(): [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    term_pattern = (
        rf"\b(?:{'|'.join(map(re.escape, substitutes))})\b" if substitutes else r"\b\B"
    )

    def swap_terms(sentence: str) -> str:
        sentence_hash = xxhash.xxh32_intdigest(sentence.encode())
        return re.sub(
            term_pattern,
            lambda m: substitutes[m[0]][sentence_hash % len(substitutes[m[0]])],
            sentence,
        )

    def diff_features(chunk: pa.RecordBatch) -> Columns:
        sentences = pc.split_pattern_regex(
            _filter_by_mention(pc.utf8_lower(chunk["text"]), term_pattern),
            SENTENCE_END_PATTERN,
        ).values
        originals = _filter_by_mention(sentences, term_pattern)
        counterfactuals = pa.array(map(swap_terms, originals.to_pylist()), pa.string())
        feature_sets = (
            map(set, _feature_lists(texts, features).to_pylist())
            for texts in (originals, counterfactuals)
        )
        pairs = list(zip(*feature_sets, strict=True))
        return {
            "lost": [sorted(old - new) for old, new in pairs],
            "gained": [sorted(new - old) for old, new in pairs],
        }

    return (
        map_chunks(sample, diff_features, "lost array<long>, gained array<long>")
        .groupBy("lost", "gained")
        .count()
    )


def _filter_by_mention(texts: pa.Array, term_pattern: str) -> pa.Array:
    return texts.filter(pc.match_substring_regex(texts, term_pattern))


class _SparseBinaryMatrix:
    """A sparse binary matrix in coordinate (COO) format, built from each row's nonzero column indices."""

    def __init__(self, indices: pa.ChunkedArray, width: int):
        self.height, self.width = len(indices), width
        self.rows = np.repeat(
            np.arange(len(indices)), pc.list_value_length(indices).to_numpy()
        )
        self.columns = pc.list_flatten(indices).to_numpy()

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.height)

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, errors[self.rows], self.width)


def _minimise_loss(
    examples: pa.Table, swaps: pa.Table, width: int, l1_penalty: float, pairing: float
) -> np.ndarray:
    """Return the fitted weights, with the bias as the last element.

    Uses projected gradient descent with Adam-style updates and a learning rate that decays linearly to zero.
    """
    inputs, lost, gained = (
        _SparseBinaryMatrix(indices, width)
        for indices in (examples["held"], swaps["lost"], swaps["gained"])
    )
    is_toxic = examples["toxic"].to_numpy()
    counts = examples["count"].to_numpy()
    # Partially rebalance the classes by the square root of their ratio, trading off false negatives and false positives.
    sample_weights = counts * np.where(
        is_toxic, np.sqrt(counts[~is_toxic].sum() / counts[is_toxic].sum()), 1
    )
    swap_counts = swaps["count"].to_numpy()
    pair_weights = 2 * pairing * counts.sum() * swap_counts / max(1, swap_counts.sum())

    weights, first_moment, second_moment = np.zeros((3, width + 1))
    for learning_rate in np.linspace(FIRST_STEP, 0, STEPS):
        errors = sample_weights * (
            _sigmoid(weights[-1] + inputs.times(weights)) - is_toxic
        )
        pair_errors = pair_weights * (lost.times(weights) - gained.times(weights))
        weight_gradient = (
            inputs.transposed_times(errors)
            + lost.transposed_times(pair_errors)
            - gained.transposed_times(pair_errors)
        )
        gradient = np.append(weight_gradient + l1_penalty, errors.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        weights = np.append(weights[:-1].clip(min=0), min(weights[-1], MAX_BIAS))
    return weights
