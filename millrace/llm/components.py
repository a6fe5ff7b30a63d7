"""Connected components of an edge table.

Each iteration contracts edges locally within each task, then applies one large-star and one small-star step
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The star steps alone converge in a
polylogarithmic number of iterations; local contraction usually eliminates most of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import Columns, map_chunks
from millrace.session import Materializer

EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, store: Materializer, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to the smallest node in its component, given edges ``(high, low)`` with ``high > low``.

    The smallest node of each component has no output row. ``links`` is read twice, so it should be materialized. Each
    task holds at most about ``links_per_task`` edges in memory, regardless of component size.
    """
    rebatch = partial(_coalesce_batches, rows=links_per_task)
    while True:
        num_partitions = max(1, math.ceil(links.count() / links_per_task))
        links = store(
            map_chunks(
                links.coalesce(num_partitions),
                _contract_batch,
                "high long, low long",
                rebatch,
            )
        )
        if _is_star_forest(links):
            return links
        links = store(_small_star(store(_large_star(links, store)), store))


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _contract_batch(links: pa.RecordBatch) -> Columns:
    return contract_edges(links["high"].to_numpy(), links["low"].to_numpy())


def contract_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Contract the edges into one star per connected component, rooted at its smallest node."""
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[parent] != nodes
    return {"high": nodes[is_leaf], "low": nodes[parent[is_leaf]]}


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour appears in exactly one edge."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND links > 1").count() == 0


def _find_min_neighbours(links: DataFrame, store: Materializer) -> DataFrame:
    # Materialize the aggregate first: Spark only optimizes a skewed join if neither side is an aggregate.
    return store(
        links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    )


def _large_star(links: DataFrame, store: Materializer) -> DataFrame:
    joined = links.join(
        _find_min_neighbours(links, store), F.col("low") == F.col("node"), "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(links: DataFrame, store: Materializer) -> DataFrame:
    joined = links.join(
        _find_min_neighbours(links, store), F.col("high") == F.col("node")
    )
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
