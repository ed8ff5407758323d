"""Shared steps for the dedup jobs: duplicate fingerprint detection and connected components.

Both bound the amount of input held by each task, even when keys are heavily skewed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sessionflow.llm import arrays
from sessionflow.llm.arrays import Batches
from sessionflow.scratch import materialize, workspace

_BLOCK_ENTRIES = 500_000


def _coalesce_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= _BLOCK_ENTRIES:
            yield pa.concat_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(pending)


def _encode_fingerprints(entries: pa.RecordBatch) -> np.ndarray:
    """Dictionary-encode fingerprints from 1 in order of appearance, with 0 for null."""
    return (
        entries["fingerprint"].dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )


def find_duplicate_entries(
    df: DataFrame,
    extract_entries: Callable[[Batches], Batches],
    schema: pa.Schema,
    estimated_entries: float,
) -> DataFrame:
    """Return the entries extracted from ``df`` whose 64-bit ``fingerprint`` is not unique.

    ``extract_entries`` maps a partition to batches of ``schema``, about ``estimated_entries``
    entries across all partitions. Entries with a null fingerprint are passed through. The added
    ``uses`` column holds a fingerprint's count on at least one of its entries, and 0 on the rest.

    Entries are bucketed by fingerprint. Within a block, only the first entry for each fingerprint
    is sent to that bucket, along with its count. The rest are known duplicates and are distributed
    evenly, so a hot fingerprint does not skew any bucket.
    """
    n_buckets = max(1, math.ceil(estimated_entries / _BLOCK_ENTRIES))
    schema = schema.append(pa.field("uses", pa.int64()))

    def assign_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(extract_entries(batches)):
            fingerprints = block["fingerprint"].fill_null(0).to_numpy()
            codes = _encode_fingerprints(block)
            is_first = arrays.run_start_mask(np.maximum.accumulate(codes)) & (codes > 0)
            block = block.append_column(
                "uses", pa.array(np.bincount(codes)[codes] * is_first)
            )
            partition_keys = np.where(
                is_first, fingerprints, np.arange(len(block)) * n_buckets // len(block)
            )
            yield arrays.bundle_rows(block, partition_keys % n_buckets)

    def keep_duplicates(batches: Batches) -> Iterator[pa.RecordBatch]:
        if bucket_batches := list(map(arrays.unbundle_rows, batches)):
            entries = pa.concat_batches(bucket_batches)
            codes = _encode_fingerprints(entries)
            counts = entries["uses"].to_numpy()
            counts = np.bincount(codes, counts).astype(np.int64)[codes] * (counts > 0)
            entries = entries.drop_columns("uses").append_column(
                "uses", pa.array(counts)
            )
            yield entries.filter(counts != 1)

    return (
        df.mapInArrow(assign_buckets, from_arrow_schema(arrays.bundle_schema(schema)))
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(keep_duplicates, from_arrow_schema(schema))
    )


def _build_star_edges(seed: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Link each node in a partition to its local component's root, chosen by lowest seeded hash."""
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edges:
        return
    endpoints = np.concatenate(edges).ravel()
    priority = arrays.mix64(
        arrays.mix64(endpoints.view(np.uint64)) + np.uint64(seed)
    ).view(np.int64)
    priority, first_index, inverse = np.unique(
        priority, return_index=True, return_inverse=True
    )
    root = np.arange(len(first_index))
    a, b = inverse[0::2], inverse[1::2]
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    nodes = endpoints[first_index]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[root], "priority": priority[root]}
    )


def _contract_graph(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    edges = materialize(edges)
    n_tasks = math.ceil(edges.count() / edges_per_task)
    schema = "node long, root long, priority long"
    if n_tasks <= 1:
        return (
            edges.coalesce(1)
            .mapInArrow(partial(_build_star_edges, level), schema)
            .drop("priority")
        )
    partitioned_edges = edges.repartition(n_tasks, "a", "b")
    star_edges = materialize(
        partitioned_edges.mapInArrow(partial(_build_star_edges, level), schema)
    )
    centres = materialize(
        star_edges.groupBy("node").agg(F.min_by("root", "priority").alias("centre"))
    )
    contracted_edges = (
        star_edges.join(centres.toDF("node", "a"), "node")
        .join(centres.toDF("root", "b"), "root")
        .where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    centre_roots = _contract_graph(contracted_edges, edges_per_task, level + 1).toDF(
        "centre", "root"
    )
    node_roots = centres.join(centre_roots.hint("rebalance"), "centre", "left")
    return node_roots.select("node", F.coalesce("root", "centre").alias("root"))


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``root``, a representative node of its component.

    ``edges`` has two columns of 64-bit integers. Edges with a null endpoint are ignored.

    Each task reduces at most ``edges_per_task`` edges to star graphs. Every node is then assigned
    to whichever of its star centres has the lowest seeded hash, and the contracted graph, smaller
    by a constant factor on average, is solved recursively. The edges of high-degree nodes are
    spread across tasks like any others.
    """
    with workspace(edges.sparkSession) as persist_result:
        return persist_result(
            _contract_graph(edges.toDF("a", "b").dropna(), edges_per_task, 0)
        )
