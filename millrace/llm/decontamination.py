"""Benchmark contamination detection by exact shingle matching, implemented entirely in Spark SQL.

The shingle at each word position of a document is looked up in a benchmark index. Only the matches are passed
downstream, so no document is shuffled. An upper bound on the weight shared by a document and an item prunes pairs that
cannot reach the threshold. For the rest, one sweep over the matches scores every window of about the item's length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_keyed_texts,
    temp_column_name,
)
from millrace.session import materialize, working_tables

# Maximum number of words by which a matching span may exceed the length of its benchmark item.
INSERTED_WORDS = 8
UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
# Match ASCII first to skip the Unicode script lookup for most characters.
WORD_PATTERN = (
    rf"[a-z0-9[\P{{ASCII}}&&[\p{{L}}\p{{N}}]&&[^{UNSPACED_SCRIPTS}]]]+|[\p{{L}}\p{{N}}]"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 3,
    threshold: float = 0.6,
    shortest_item: int = 2,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Return one row per document-item match: ``doc_id``, ``text_hash``, ``item_id``, ``similarity``, ``start``, ``end``.

    ``benchmark`` must have ``item_id`` and ``text``. ``similarity`` is the fraction of the item's shingle weight found
    within a window of the item's length plus ``INSERTED_WORDS``, with shingles weighted by inverse item frequency.
    Every pair that reaches ``threshold`` is returned with its highest-scoring span, or the earliest one on a tie.
    ``start`` and ``end`` are word offsets that enclose the shared shingles.

    If the benchmark index would exceed about ``broadcast_rows`` rows, it is split into shards searched separately.

    Words are lowercased runs of letters and digits. In scripts written without spaces, each letter is a word. An item
    shorter than a shingle is matched as a whole. Items with fewer than ``shortest_item`` words are skipped; by default
    this excludes single words, which are indistinguishable from ordinary text.

    Null and blank texts match nothing, and documents are never truncated. Null ids are treated like any other id, and
    duplicate rows produce one result. Other columns are ignored, and empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and shingle_words > 0 and shortest_item > 0):
        raise ValueError(
            "the threshold must be a share above 0, and shingles and items need at least one word"
        )
    with working_tables(docs.sparkSession, "decontamination") as store:
        items = store(_prepare_benchmark_items(benchmark, shingle_words, shortest_item))
        sizes, item_count, word_count = items.agg(
            F.collect_set("size"), F.count("*"), F.sum("length")
        ).first()
        weights = store(_shingle_weights(items, item_count))

        probes = _explode_shingle_hashes(docs, sorted(sizes) or [shingle_words])
        index = _build_shingle_index(weights, shingle_words)
        num_shards = math.ceil((word_count or 1) / broadcast_rows)
        shards = (
            index.filter(F.pmod("key", F.lit(num_shards)) == shard_id)
            for shard_id in range(num_shards)
        )
        matches = reduce(
            DataFrame.union,
            (store(_find_shingle_matches(probes, shard)) for shard in shards),
        )
        pair_matches = (
            _find_candidate_pairs(matches, weights, threshold)
            .join(weights, "item")
            .join(matches, ["doc", "shingle"])
            .distinct()
        )
        spans = store(_find_best_spans(pair_matches, threshold)).join(
            items.select("item", "item_id"), "item"
        )
        return materialize(
            spans.select("doc.*", "item_id", "similarity", "start", "end"), "leaks"
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    key_column = temp_column_name()
    contaminated = find_contamination(docs, benchmark, **options).select(
        F.struct(*DOCUMENT_KEY_COLUMNS).alias(key_column)
    )
    return docs.join(contaminated, document_key() == F.col(key_column), "left_anti")


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)


def _shingle() -> Column:
    """Return the text of the ``size`` words starting at offset ``at``."""
    return F.expr("array_join(slice(words, at + 1, size), ' ')")


def _shingle_hash(size: int) -> Column:
    """Hash up to ``size`` words starting at offset ``at``. The hash is a cheaper lookup key than the text."""
    return F.xxhash64(*(F.get("words", F.col("at") + offset) for offset in range(size)))


def _prepare_benchmark_items(
    benchmark: DataFrame, shingle_words: int, shortest_item: int
) -> DataFrame:
    """Deduplicate items, drop short ones, and add a surrogate key, ``length`` in words and shingle ``size``."""
    items = (
        benchmark.select("item_id", _words().alias("words"))
        .distinct()
        .withColumn("length", F.size("words"))
    )
    eligible = items.filter(F.col("length") >= shortest_item).withColumn(
        "size", F.least("length", F.lit(shingle_words))
    )
    return eligible.withColumn("item", F.monotonically_increasing_id())


def _shingle_weights(items: DataFrame, item_count: int) -> DataFrame:
    """Compute each shingle's IDF weight and each item's ``total``. Integer weights keep sums order-independent."""
    positions = items.selectExpr("*", "explode(sequence(0, length - size)) AS at")
    shingles = positions.select(
        "item", "length", "size", _shingle().alias("shingle")
    ).distinct()
    frequencies = shingles.groupBy("shingle").agg(F.count("*").alias("uses"))
    weighted = shingles.join(frequencies, "shingle").withColumn(
        "weight", F.ceil(1000 * F.log1p(item_count / F.col("uses")))
    )
    return weighted.withColumn(
        "total", F.sum("weight").over(Window.partitionBy("item"))
    )


def _explode_shingle_hashes(docs: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per document, word position and shingle size, with the shingle hash as ``key``."""
    tokenized = select_keyed_texts(docs).select(
        *DOCUMENT_KEY_COLUMNS, _words().alias("words")
    )
    # A non-outer explode would make Spark evaluate the array a second time to filter out empty arrays.
    positions = tokenized.selectExpr("*", "posexplode_outer(words) AS (at, word)")
    return positions.withColumn(
        "key", F.explode_outer(F.array(*map(_shingle_hash, sizes)))
    )


def _build_shingle_index(weights: DataFrame, shingle_words: int) -> DataFrame:
    """Build a lookup table of the distinct benchmark shingles, keyed by hash."""
    shingles = (
        weights.select("shingle", "size")
        .distinct()
        .selectExpr("*", "split(shingle, ' ') AS words", "0 AS at")
    )
    return shingles.select("shingle", "size", _shingle_hash(shingle_words).alias("key"))


def _find_shingle_matches(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Find every occurrence of a benchmark ``shingle``. The ``doc`` key is a struct so that null ids compare equal."""
    # A plain equality would become part of the join key, forcing Spark to build the text of every document shingle.
    matches = probes.join(F.broadcast(index), "key").filter(
        F.array_contains(F.array("shingle"), _shingle())
    )
    return matches.select(F.struct(*DOCUMENT_KEY_COLUMNS).alias("doc"), "shingle", "at")


def _find_candidate_pairs(
    matches: DataFrame, weights: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``(doc, item)`` pairs whose similarity upper bound reaches the threshold.

    An item's most frequent shingles are assumed to match, as long as their combined weight stays below the threshold.
    This causes no false negatives and avoids pairing a document with every item that shares a common phrase.
    """
    item_window = Window.partitionBy("item")
    cumulative_weight = F.sum("weight").over(item_window.orderBy("weight", "shingle"))
    flagged = weights.withColumn(
        "common", (F.col("uses") > 1) & (cumulative_weight / F.col("total") < threshold)
    )
    rare_shingles = flagged.withColumn(
        "granted", F.sum(F.expr("if(common, weight, 0)")).over(item_window)
    ).filter("NOT common")
    pairs = (
        matches.select("doc", "shingle")
        .distinct()
        .join(rare_shingles, "shingle")
        .groupBy("doc", "item")
    )
    upper_bounds = pairs.agg(
        ((F.sum("weight") + F.max("granted")) / F.max("total")).alias("bound")
    )
    return upper_bounds.filter(F.col("bound") >= threshold).select("doc", "item")


def _find_best_spans(pair_matches: DataFrame, threshold: float) -> DataFrame:
    """Return the best span of each pair that reaches the threshold, given all of the pair's shingle matches.

    A window slides over the document. A match enters once it fits in the window and the previous match of the same
    shingle has exited, so no shingle is counted twice. When the window starts at a match, the window is scored and
    that match exits.
    """
    previous_position = F.lag("at", 1, -1).over(
        Window.partitionBy("doc", "item", "shingle").orderBy("at")
    )
    earliest_start_sql = f"at + size - length - {INSERTED_WORDS}"
    events_sql = f"stack(2, greatest(previous + 1, {earliest_start_sql}), false, at, true) AS (start, leaves)"
    events = pair_matches.withColumn("previous", previous_position).selectExpr(
        "*", events_sql
    )
    sweep_window = (
        Window.partitionBy("doc", "item")
        .orderBy("start", "leaves")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    similarity = F.sum(F.expr("if(leaves, -weight, weight)")).over(
        sweep_window
    ) / F.col("total")
    spans = events.withColumns(
        {"similarity": similarity, "end": F.max(F.expr("at + size")).over(sweep_window)}
    )
    matching_spans = spans.filter(F.col("leaves") & (F.col("similarity") >= threshold))
    best_span = F.min_by(
        F.struct("similarity", "start", "end"), F.struct(-F.col("similarity"), "start")
    )
    return (
        matching_spans.groupBy("doc", "item")
        .agg(best_span.alias("best"))
        .select("doc", "item", "best.*")
    )
