"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Candidates are documents that share a signature band. Their signatures are compared batch by batch, a pair is pruned
once its posterior probability of reaching the threshold is negligible, and the remaining pairs are verified on their
full shingle sets. Four steps avoid quadratic cost on large groups of duplicates:

1. Documents with identical shingle sets are linked immediately, and only one representative is processed further.
2. Each member of a bucket is compared with the bucket's leader only. This resolves most buckets.
3. In unresolved buckets, members that are not yet connected are compared in tiles of bounded size. Members of a
   candidate pair are joined to their text and verified within the tile. Pairs are never materialized as rows: a tile
   emits fewer edges than it has members.
4. Large buckets, whose tiles would outgrow their member count, are pruned first. Members with too many unique shingles
   are dropped (:mod:`millrace.llm.overlap_bound`), and a probe pass of two tiles per block connects most of the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.common import struct_of
from millrace.llm.arrays import (
    chunks,
    offsets,
    ranges,
    find_runs,
    align_batches_to_groups,
)
from millrace.llm.components import connected_components, contract_edges
from millrace.llm.corpus import Columns, map_chunks, select_texts, temp_column_name
from millrace.llm.minhash import SIGNATURE_DTYPE, MinHasher, set_digest, shingle_sets
from millrace.llm.overlap_bound import filter_by_overlap_bound
from millrace.session import Materializer, materialize, working_tables

EDGE_SCHEMA = "high long, low long"
TILE_KEY_COLUMNS = ["bucket", "tile_row", "tile_column"]
PAIRS_PER_BATCH = 1 << 15
IS_LARGE_BUCKET = "rest_blocks > 1"

ExactTest = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
    rows_per_band: int = 5,
    block_size: int = 256,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least ``threshold``. A link is
    missed with probability at most ``miss_probability``. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``. Raising ``rows_per_band`` requires longer signatures but yields
    fewer false-positive candidates in boilerplate-heavy corpora. ``block_size`` limits the tile size and does not
    affect the result.

    A text with fewer than ``shingle_words`` words forms a single shingle, and null or blank texts match nothing. Texts
    are never truncated. Rows with the same id belong to the same component. Rows with a null id cannot be linked: they
    have no component and are kept. Other columns are ignored, and empty input produces an empty result.
    """
    texts, hasher = select_texts(docs), MinHasher(
        threshold, rows_per_band, miss_probability
    )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    exact_test = partial(
        _are_similar, shingle_words=shingle_words, threshold=threshold_ratio
    )
    with working_tables(docs.sparkSession, "near-dedup") as store:
        sketches = store(_compute_sketches(texts, shingle_words, hasher))
        signatures, duplicate_edges = _deduplicate_shingle_sets(sketches, store)
        followers = store(_assign_bucket_leaders(signatures, hasher, store))
        candidate_ids = followers.select(
            F.explode(F.array("doc_id", "leader")).alias("doc_id")
        ).distinct()
        texts = store(texts.join(store(candidate_ids), "doc_id", "left_semi"))
        edges = duplicate_edges.unionByName(
            _verify_pairs(
                _find_leader_pairs(followers, signatures, hasher), texts, exact_test
            )
        )
        components = connected_components(store(edges), store)

        def merge_components(existing: DataFrame, tiles: DataFrame) -> DataFrame:
            candidates = store(
                _find_candidate_members(tiles.join(signatures, "doc_id"), hasher)
            )
            new_edges = store(
                _verify_tiles(candidates.join(texts, "doc_id"), hasher, exact_test)
            )
            return (
                existing
                if new_edges.isEmpty()
                else connected_components(existing.unionByName(new_edges), store)
            )

        members = _unsettled(followers, components, block_size, store)
        if not members.filter(IS_LARGE_BUCKET).isEmpty():
            eligible = filter_by_overlap_bound(
                members.filter(IS_LARGE_BUCKET),
                texts,
                sketches,
                shingle_words,
                threshold_ratio,
                store,
            )
            members = _unsettled(
                members.filter(f"NOT {IS_LARGE_BUCKET}").union(eligible),
                components,
                block_size,
                store,
            )
            components = merge_components(
                components, _assign_probe_tiles(members.filter(IS_LARGE_BUCKET))
            )
            members = _unsettled(members, components, block_size, store)
        components = merge_components(components, _assign_all_tiles(members))

        joined = sketches.join(components, F.col("doc_id") == F.col("high"), "left")
        result = joined.selectExpr(
            "doc_id",
            "n_shingles",
            "nvl(low, doc_id) AS component_id",
            "low IS NULL AS kept",
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row per group found by :func:`near_duplicate_groups`, preserving all columns.

    Rows that share a kept id are deduplicated by text. All rows with a null id are kept.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, **options).filter("NOT kept").select("doc_id")
    )
    representatives = docs.filter("doc_id IS NOT NULL").join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    # Serialize to JSON so that columns of any type can break ties between duplicate rows.
    dedup_window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(
        F.to_json(struct_of(docs.drop("text").columns))
    )
    rank_column = temp_column_name()
    deduplicated = (
        representatives.withColumn(rank_column, F.row_number().over(dedup_window))
        .filter(F.col(rank_column) == 1)
        .drop(rank_column)
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, hasher: MinHasher
) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        sets = shingle_sets(chunk["text"], shingle_words)
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": list(map(set_digest, sets)),
            "signature": [hasher.sign(shingles) for shingles in sets],
        }

    return map_chunks(
        texts,
        sketch_chunk,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def _deduplicate_shingle_sets(
    sketches: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the smallest id and the signature of each distinct shingle set, and edges from duplicates to that id."""
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = store(
        eligible.groupBy("digest", "signature").agg(
            F.min("doc_id").alias("low"), F.count("*").alias("rows")
        )
    )
    duplicates = eligible.selectExpr("digest", "doc_id AS high").join(
        distinct_sets.filter("rows > 1"), "digest"
    )
    return distinct_sets.selectExpr("low AS doc_id", "signature"), duplicates.filter(
        "high > low"
    ).select("high", "low")


def _assign_bucket_leaders(
    signatures: DataFrame, hasher: MinHasher, store: Materializer
) -> DataFrame:
    """Assign the smallest id in each LSH bucket as its ``leader`` and return the other members."""
    band_bytes = hasher.rows_per_band * SIGNATURE_DTYPE.itemsize
    banded = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(hasher.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    members = banded.select(bucket.alias("bucket"), "band", "doc_id")
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    return members.join(
        store(bucket_stats.filter("members > 1").drop("members")), "bucket"
    ).filter("doc_id > leader")


def _join_pair_values(
    pairs: DataFrame, lookup: DataFrame, column_name: str
) -> DataFrame:
    """Join ``column_name`` from both documents of each pair, aliasing the ``low`` document's value as ``other``."""
    values = lookup.select("doc_id", column_name)
    with_high = pairs.join(values.withColumnRenamed("doc_id", "high"), "high")
    return with_high.join(
        values.withColumnsRenamed({"doc_id": "low", column_name: "other"}), "low"
    )


def _find_leader_pairs(
    followers: DataFrame, signatures: DataFrame, hasher: MinHasher
) -> DataFrame:
    def prune_pairs(pairs: pa.RecordBatch) -> Columns:
        matrix = np.vstack(
            [hasher.matrix(pairs["signature"]), hasher.matrix(pairs["other"])]
        )
        rows = np.arange(len(pairs))
        passing_indices = hasher.survivors(matrix, rows, rows + len(pairs))
        return {
            "high": pairs["high"].take(passing_indices),
            "low": pairs["low"].take(passing_indices),
        }

    candidates = followers.selectExpr("doc_id AS high", "leader AS low").distinct()
    return map_chunks(
        _join_pair_values(candidates, signatures, "signature"),
        prune_pairs,
        EDGE_SCHEMA,
        cut=iter,
    )


def _unsettled(
    followers: DataFrame, components: DataFrame, block_size: int, store: Materializer
) -> DataFrame:
    """Return the followers in buckets that still span multiple components, with their ``component`` and ``block``.

    Members of a bucket's largest component, its ``core``, need not be compared with each other. They are assigned to
    the last blocks, and non-core members to the first blocks.
    """
    joined = followers.join(components, F.col("doc_id") == F.col("high"), "left")
    members = store(
        joined.selectExpr("bucket", "band", "doc_id", "nvl(low, doc_id) AS component")
    )
    component_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = component_sizes.agg(
        F.max(F.struct("count", "component"))["component"].alias("core"),
        F.ceil(F.max("count") / block_size).alias("core_blocks"),
        F.ceil((F.sum("count") - F.max("count")) / block_size).alias("rest_blocks"),
    )
    block_sql = "if(component = core, rest_blocks + pmod(hash(doc_id), core_blocks), pmod(hash(doc_id), rest_blocks))"
    return members.join(store(buckets.filter("rest_blocks > 0")), "bucket").withColumn(
        "block", F.expr(block_sql)
    )


def _assign_all_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each non-core block with itself and with every later block."""
    return _assign_tiles(
        members, "sequence(0, rest_blocks - 1 + if(component = core, 0, core_blocks))"
    )


def _assign_probe_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each non-core block with itself and with one core block, chosen round-robin."""
    core_partners_sql = "if(block < 2 * rest_blocks, sequence(block - rest_blocks, rest_blocks - 1, core_blocks), array())"
    return _assign_tiles(
        members,
        f"if(component = core, {core_partners_sql}, array(block, rest_blocks + block % core_blocks))",
    )


def _assign_tiles(members: DataFrame, partners_sql: str) -> DataFrame:
    """Replicate each member to the tiles that pair its block with each block listed by ``partners_sql``."""
    exploded = members.selectExpr("*", f"explode({partners_sql}) AS partner")
    tiled = exploded.withColumns(
        {
            "tile_row": F.least("block", "partner"),
            "tile_column": F.greatest("block", "partner"),
        }
    )
    return tiled.select(*TILE_KEY_COLUMNS, "block", "component", "band", "doc_id")


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*TILE_KEY_COLUMNS).sortWithinPartitions(
        *TILE_KEY_COLUMNS, "block", "component"
    )


def _iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the row index pairs to compare within each tile, as bounded-size matrices with one pair per column."""
    bucket, row, column, block, component = (
        tiles[name].to_numpy() for name in [*TILE_KEY_COLUMNS, "block", "component"]
    )

    def find_run_ends(*columns: np.ndarray) -> np.ndarray:
        starts, lengths = find_runs(*columns)
        return np.repeat(starts + lengths, lengths)

    partner_starts = find_run_ends(
        bucket, row, column, np.where(row == column, component, block)
    )
    partner_counts = find_run_ends(bucket, row, column) - partner_starts
    for start, count in zip(
        *find_runs(offsets(partner_counts)[:-1] // PAIRS_PER_BATCH), strict=True
    ):
        rows = np.arange(start, start + count)
        pairs = np.array(
            [
                np.repeat(rows, partner_counts[rows]),
                ranges(partner_starts[rows], partner_counts[rows]),
            ]
        )
        yield pairs[:, component[pairs[0]] != component[pairs[1]]]


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, hasher: MinHasher
) -> Iterator[np.ndarray]:
    """Yield the row pairs that pass the signature test. Each pair is emitted only for its first shared band."""
    matrix = hasher.matrix(tiles["signature"])
    bands = tiles["band"].to_numpy()
    for pairs in _iter_tile_pairs(tiles):
        pairs = pairs[:, hasher.survivors(matrix, *pairs)]
        yield pairs[:, hasher.first_shared_band(matrix, *pairs) == bands[pairs[0]]]


def _find_candidate_members(members: DataFrame, hasher: MinHasher) -> DataFrame:
    """Filter each tile to the members that belong to one of its candidate pairs."""

    def prune_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in align_batches_to_groups(batches, TILE_KEY_COLUMNS):
            is_candidate = np.zeros(len(tiles), bool)
            for pairs in _iter_candidate_pairs(tiles, hasher):
                is_candidate[pairs] = True
            yield tiles.filter(is_candidate)

    return _partition_by_tile(members).mapInArrow(prune_members, members.schema)


def _are_similar(
    texts: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
    shingle_words: int,
    threshold: Fraction,
) -> np.ndarray:
    """Return whether each pair's exact Jaccard similarity reaches the threshold. Fastest if ``left`` is sorted."""
    sets = shingle_sets(texts, shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    bounds = offsets(sizes)
    last_seen_in = np.full(len(codes), -1)
    intersection = np.zeros(len(left), np.int64)
    for start, count in zip(*find_runs(left), strict=True):
        left_row = left[start]
        right_rows = right[start : start + count]
        last_seen_in[codes[bounds[left_row] : bounds[left_row + 1]]] = left_row
        is_shared = (
            last_seen_in[codes[ranges(bounds[right_rows], sizes[right_rows])]]
            == left_row
        )
        intersection[start : start + count] = np.diff(
            offsets(is_shared)[offsets(sizes[right_rows])]
        )
    union = sizes[left] + sizes[right] - intersection
    return (intersection > 0) & (
        intersection * threshold.denominator >= union * threshold.numerator
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, exact_test: ExactTest
) -> DataFrame:
    def verify_chunk(chunk: pa.RecordBatch) -> Columns:
        rows = np.arange(len(chunk))
        is_similar = exact_test(
            pa.concat_arrays([chunk["text"], chunk["other"]]), rows, rows + len(chunk)
        )
        return {
            "high": chunk["high"].filter(is_similar),
            "low": chunk["low"].filter(is_similar),
        }

    return map_chunks(
        _join_pair_values(pairs, texts, "text"), verify_chunk, EDGE_SCHEMA
    )


def _verify_tiles(
    candidates: DataFrame, hasher: MinHasher, exact_test: ExactTest
) -> DataFrame:
    """Verify the candidate pairs in each tile and return only the edges needed to merge their components."""

    def verify_chunk(tiles: pa.RecordBatch) -> Columns:
        pairs = np.hstack(list(_iter_candidate_pairs(tiles, hasher)))
        return contract_edges(
            *tiles["component"].to_numpy()[pairs[:, exact_test(tiles["text"], *pairs)]]
        )

    return map_chunks(
        _partition_by_tile(candidates),
        verify_chunk,
        EDGE_SCHEMA,
        cut=lambda batches: align_batches_to_groups(chunks(batches), TILE_KEY_COLUMNS),
    )
