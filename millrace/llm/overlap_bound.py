"""An exact overlap bound that prunes documents from oversized LSH buckets without pairwise comparisons.

Any number of pages generated from one template can share bands while staying below the similarity threshold. They
differ in shingles that occur in no other page and so cannot contribute to any intersection. These exclusive shingles
can be counted with a single aggregation.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import Columns, map_chunks
from millrace.llm.minhash import set_digest, shingle_sets
from millrace.session import Materializer


def filter_by_overlap_bound(
    members: DataFrame,
    texts: DataFrame,
    sketches: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    materializer: Materializer,
) -> DataFrame:
    """Keep the ``(bucket, doc_id)`` rows of ``members`` that could reach ``threshold`` with another set in the bucket.

    ``sketches`` provides ``n_shingles`` and ``digest`` for each text. An id with multiple texts is kept if any qualifies.
    """
    doc_ids = materializer(members.select("doc_id").distinct())
    exclusive = _count_exclusive_shingles(
        texts.join(doc_ids, "doc_id", "left_semi"), shingle_words
    )
    counts = sketches.join(doc_ids, "doc_id", "left_semi").join(
        exclusive, F.xxhash64("digest") == F.col("holder"), "left"
    )

    # Sets of sizes a and b with s shared shingles reach Jaccard similarity t if and only if b <= s * (1 + t) / t - a.
    size = F.col("n_shingles")
    max_overlap = F.expr("n_shingles - nvl(private, 0)")
    size_bound = (
        max_overlap * (threshold.numerator + threshold.denominator)
        - size * threshold.numerator
    )
    candidates = counts.filter(
        max_overlap * threshold.denominator >= size * threshold.numerator
    )
    bounds = materializer(
        candidates.groupBy("doc_id").agg(
            F.min(size).alias("size"), F.max(size_bound).alias("reach")
        )
    )

    members_with_bounds = members.join(bounds, "doc_id")
    min_sizes = materializer(
        members_with_bounds.groupBy("bucket").agg(
            (F.min("size") * threshold.numerator).alias("needed")
        )
    )
    return (
        members_with_bounds.join(min_sizes, "bucket")
        .filter("reach >= needed")
        .select(*members.columns)
    )


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles that are exclusive to each distinct shingle set, keyed by ``holder``."""

    def extract_shingles(chunk: pa.RecordBatch) -> Columns:
        sets = shingle_sets(chunk["text"], shingle_words)
        return {
            "digest": list(map(set_digest, sets)),
            "shingles": [shingles.view(np.int64) for shingles in sets],
        }

    shingled = map_chunks(
        texts, extract_shingles, "digest binary, shingles array<long>"
    )
    occurrences = shingled.select(
        F.xxhash64("digest").alias("holder"), F.explode("shingles").alias("shingle")
    )
    holders = occurrences.groupBy("shingle").agg(
        F.min("holder").alias("holder"), F.max("holder").alias("last_holder")
    )
    return (
        holders.filter("holder = last_holder")
        .groupBy("holder")
        .agg(F.count("*").alias("private"))
    )
