"""Select documents that resemble a target corpus using importance resampling.

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight is
its likelihood ratio between the target and raw models. Adding Gumbel noise to the log weights and taking the top k
samples k documents in proportion to their weights, without replacement (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import chunks
from millrace.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    Columns,
    limit_arrow_batch_size,
    select_keyed_texts,
    map_chunks,
    select_texts,
)
from millrace.llm.words import PUNCTUATION_APART, split_words, window_hashes
from millrace.operators.ordered import number_rows
from millrace.session import materialize

BUCKET_BITS = 14
# Smooth the target model with this many raw-corpus n-grams per bucket, so unseen buckets have nonzero probability.
PRIOR_PER_BUCKET = 1.0


def hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each case-sensitive unigram and bigram. A punctuation run is one token."""
    words = split_words(texts, PUNCTUATION_APART)
    unigrams = words.hashes()
    hashes = np.append(unigrams, window_hashes(unigrams, 2)[words.window_starts(2)])
    return np.append(words.window_texts(1), words.window_texts(2)), (
        hashes >> 64 - bucket_bits
    ).view(np.int64)


def count_ngrams(docs: DataFrame, bucket_bits: int = BUCKET_BITS) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for chunk in chunks(batches):
            counts += np.bincount(
                hash_ngrams(chunk["text"], bucket_bits)[1], minlength=len(counts)
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "ngrams": counts[counts > 0]}
        )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_partition, "bucket long, ngrams long")
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    totals = np.zeros(1 << bucket_bits, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["ngrams"].to_numpy()
    return totals


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_ngrams`` and ``log_weight`` for each row. Both inputs are scanned in full.

    Null or blank texts get a log weight of 0, as do all texts if the target contains no words. Every row is counted,
    even if its id is null. Other columns are ignored, and empty input produces an empty result.
    """
    raw_probs = count_ngrams(docs, bucket_bits) + 1.0
    raw_probs /= raw_probs.sum()
    target_counts = (
        count_ngrams(target, bucket_bits)
        + PRIOR_PER_BUCKET * len(raw_probs) * raw_probs
    )
    log_ratios = np.log(target_counts / target_counts.sum() / raw_probs)

    def compute_log_weights(chunk: pa.RecordBatch) -> Columns:
        rows, buckets = hash_ngrams(chunk["text"], bucket_bits)
        return {
            **{name: chunk[name] for name in DOCUMENT_KEY_COLUMNS},
            "n_ngrams": np.bincount(rows, minlength=len(chunk)),
            "log_weight": np.bincount(rows, log_ratios[buckets], len(chunk)),
        }

    return map_chunks(
        select_keyed_texts(docs),
        compute_log_weights,
        "doc_id long, text_hash long, n_ngrams long, log_weight double",
    )


def resample(weights: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Add the sampling rank ``draw`` and a ``selected`` flag to the output of :func:`compute_importance_weights`.

    Exactly ``fraction`` of the rows, rounded up, are selected. The noise is derived from a hash of ``seed`` and the
    document key, so task retries are deterministic. Duplicate rows tie and get consecutive ranks.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share must be between 0 and 1")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOCUMENT_KEY_COLUMNS), 12) + 0.5
    ) / 2.0**52
    keyed = materialize(
        weights.withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(uniform))),
        "weights",
    )
    ranked = number_rows(keyed, "draw", [-F.col("gumbel_key"), *DOCUMENT_KEY_COLUMNS])
    return ranked.withColumn(
        "selected", F.col("draw") <= math.ceil(round(fraction * keyed.count(), 6))
    )
