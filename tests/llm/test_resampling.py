"""Tests for importance weights and Gumbel top-k sampling."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.resampling import (
    PRIOR_PER_BUCKET,
    compute_importance_weights,
    resample,
)
from tests.llm.samples import make_edge_case_documents
from tests.support import assert_rows, get_data_dir, to_rows


def ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text or "")
    return [*tokens, *zip(tokens, tokens[1:], strict=False)]


def test_weights_equal_target_to_raw_log_likelihood_ratio(documents):
    target_texts = ["the cat sat.", "the dog sat."]
    n_buckets = 1 << 16
    texts = [*target_texts, "BUY!! BUY!!", "the cat", None]
    raw_counts, target_counts = (
        Counter(ngram for text in corpus for ngram in ngrams(text))
        for corpus in (texts, target_texts)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        prior = PRIOR_PER_BUCKET * n_buckets
        return math.log(
            (target_counts[ngram] + prior * raw_prob)
            / (target_counts.total() + prior)
            / raw_prob
        )

    weights_df = compute_importance_weights(
        documents(enumerate(texts)), documents(enumerate(target_texts)), bucket_bits=16
    )
    expected = [
        (doc_id, len(doc_ngrams), float(sum(map(log_ratio, doc_ngrams))))
        for doc_id, doc_ngrams in enumerate(map(ngrams, texts))
    ]
    assert_rows(weights_df.drop("text_hash"), expected)


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(spark):
    weights_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "0L AS text_hash", "ln(1 + id % 2 * 2) AS log_weight"
    )
    input_dfs = [weights_df, weights_df.coalesce(1)]
    samples = [
        {row.doc_id for row in resample(df, 0.05).filter("selected").collect()}
        for df in input_dfs
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 3000
    assert sum(doc_id % 2 for doc_id in samples[0]) / 3000 == pytest.approx(
        0.745, abs=0.025
    )


def test_handles_edge_cases_and_empty_input(documents):
    rows = make_edge_case_documents()
    ranked_rows = to_rows(
        resample(
            compute_importance_weights(documents(rows), documents([])), 0.5
        ).orderBy("draw")
    )
    assert [row[-2:] for row in ranked_rows] == [
        (rank, rank <= len(rows) / 2) for rank in range(1, len(rows) + 1)
    ]
    assert [row[3] for row in ranked_rows] == pytest.approx([0] * len(rows), abs=1e-6)
    assert (
        resample(
            compute_importance_weights(documents([]), documents(rows)), 0.5
        ).collect()
        == []
    )


def test_resampling_query_accuracy_on_held_out_data(spark):
    data_dir = get_data_dir("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        queries.is_held_out()
    )
    resampled_df = queries.quality_resampling(spark, data_dir).join(labels_df, "doc_id")
    selection_rates = dict(
        resampled_df.groupBy("quality")
        .agg(F.avg(F.col("selected").cast("int")))
        .collect()
    )
    assert selection_rates[1] > 0.95 and selection_rates[0] < 0.25
