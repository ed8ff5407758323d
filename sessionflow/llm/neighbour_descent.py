"""Near-duplicate vector detection with NN-descent (Dong, Charikar and Li).

Identical vectors are deduplicated into one node. Each node keeps a list of its nearest neighbours
so far, initialized from a few random projections. Each later iteration runs a local join over every
node's forward and reverse neighbours and merges the best candidates into the lists. Pairs whose
cosine similarity is at or above the threshold are *links*, and are never evicted.

A list that contains only links is *saturated*: the node may have more links than the list can hold.
The node is then merged into a *pool*, a connected component of the links in saturated lists, which
frees its list for neighbours outside the pool. Links within a pool are counted exactly but never
stored as edges.

The search stops when the lists have mostly converged, an iteration finds almost no new links, and
an audit (a brute-force comparison of sampled nodes against all nodes) confirms the recall. Links
outside the pools are evaluated separately, so that a large cluster of near-duplicates cannot mask
missed pairs elsewhere. If the audit fails, the lists are in a local optimum and are reseeded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.frames import ObservedMetrics
from sessionflow.llm import arrays
from sessionflow.llm.arrays import Batches
from sessionflow.llm.matching import connected_components
from sessionflow.scratch import materialize, workspace

_EDGE_SCHEMA = "node long, other long, cosine double"
# The graph has converged when at most these fractions of links and entries are new in an iteration.
_SETTLED_LINKS, _SETTLED_ENTRIES = 0.01, 0.3
# Cosines below the threshold are rounded up to a multiple of this step so that they compress well.
_COSINE_STEP = 2**-10
# The audit sample of unpooled nodes grows until it contains this many nodes with links.
_AUDIT_SAMPLE_SIZE = 256
# Brute-force comparison: vectors per block, and query blocks processed per shuffle.
_BLOCK_SIZE = 8192
_BLOCKS_PER_BAND = 8


@dataclass(frozen=True)
class NNDescentConfig:
    """Cosine similarity ``threshold`` and search parameters for NN-descent.

    Each neighbour list holds ``neighbours`` entries and is initialized from ``projections`` random
    projections, regardless of table size. Groups are compared in chunks of ``group_size`` vectors.
    The audit samples ``audit_size`` vectors inside pools and as many outside; if links are rare,
    the sample grows up to a fraction of ``audit_share``. If the audit still fails after
    ``max_sweeps`` iterations, ``exact_finish`` falls back to a quadratic all-pairs comparison. With
    the fallback disabled, the result reports the recall achieved.
    """

    threshold: float = 0.9
    neighbours: int = 24
    projections: int = 4
    group_size: int = 256
    audit_size: int = 2048
    audit_share: float = 0.01
    target_recall: float = 0.97
    max_sweeps: int = 12
    exact_finish: bool = True
    seed: int = 0

    def __post_init__(self) -> None:
        counts = self.neighbours, self.projections, self.group_size, self.max_sweeps
        if not 0 < self.threshold <= 1 or min(*counts, self.audit_size) < 1:
            raise ValueError("need a threshold in (0, 1], and positive counts")


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _batch_by_dimension(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node ids and unit vectors in small blocks of equal dimension."""
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            for block in pa.table(batch.filter(dims == dim)).to_batches(1024):
                yield block["node"].to_numpy(), _normalize_vectors(block["vector"])


def _project(
    seeds: list[tuple], bits: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each node's LSH cell and ``bits`` extra random projections (``heights``) per seed."""
    for nodes, unit_vectors in _batch_by_dimension(batches):
        for seed in seeds:
            rng = np.random.default_rng([*seed, unit_vectors.shape[1]])
            sign_bits = (
                unit_vectors @ rng.standard_normal((unit_vectors.shape[1], bits)) > 0
            )
            cell = rng.integers(2**62) ^ sign_bits @ (1 << np.arange(bits))
            projections = unit_vectors @ rng.standard_normal(
                (unit_vectors.shape[1], bits)
            )
            offsets = np.arange(len(nodes) + 1) * bits
            projections = pa.ListArray.from_arrays(
                offsets, projections.astype(np.float32).ravel()
            )
            yield pa.record_batch(
                {"group": cell, "node": nodes, "heights": projections}
            )


def _assign_cells(
    nodes: DataFrame, seeds: list[tuple], bits: int, group_size: int
) -> DataFrame:
    """Assign each node an LSH cell per seed, plus a ``leaf`` if the cell exceeds ``group_size``.

    Hyperplanes through the origin separate tightly clustered vectors poorly, so the leaf is hashed
    from extra hyperplanes through the cell's centroid. Sorting by leaf tends to keep similar
    vectors together.
    """
    schema = "group long, node long, heights array<float>"
    cells = nodes.mapInArrow(partial(_project, seeds, bits), schema)
    projections = F.col("heights")
    centroid = F.col("centre")
    means = F.array(*(F.avg(projections[bit]) for bit in range(bits)))
    centroids = (
        cells.groupBy("group")
        .agg(F.count("*").alias("size"), means.alias("centre"))
        .filter(F.col("size") > group_size)
    )
    leaf = F.lit(0).cast("long")
    for bit in range(bits):
        leaf = leaf * 2 + F.when(projections[bit] > centroid[bit], 1).otherwise(0)
    with_centroids = cells.join(centroids.hint("rebalance"), "group", "left")
    return with_centroids.select("group", "node", leaf.alias("leaf"))


def _split_groups(
    chunk_size: int, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield ``group``-sorted rows and offsets that split groups into chunks of bounded size."""
    carryover = None
    for batch in filter(len, batches):
        rows = batch if carryover is None else pa.concat_batches([carryover, batch])
        offsets = arrays.run_offsets(rows["group"].to_numpy())
        splits = np.flatnonzero(
            (np.arange(len(rows)) - offsets[arrays.offsets_to_segment_ids(offsets)])
            % chunk_size
            == 0
        )
        yield rows, splits
        carryover = rows[splits[-1] :]
    if carryover is not None:
        yield carryover, np.array([0, len(carryover)])


def _run_local_join(
    descent: NNDescentConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Compare group members pairwise and yield candidate edges that improve a neighbour list."""
    k = descent.neighbours
    for batch, splits in _split_groups(descent.group_size, batches):
        nodes, pools, min_cosines = (
            batch[name].to_numpy() for name in ("node", "pool", "floor")
        )
        is_new = arrays.to_numpy(batch["fresh"])
        vectors = batch["vector"]
        candidates = []
        for start, stop in pairwise(splits):
            if not is_new[start:stop].any():
                continue
            members = nodes[start:stop]
            unit_vectors = _normalize_vectors(vectors[start:stop])
            cosines = unit_vectors @ unit_vectors.T
            cosines[pools[start:stop, None] == pools[start:stop]] = -np.inf
            is_candidate = (cosines > min_cosines[start:stop, None]) | (
                cosines >= descent.threshold
            )
            if len(members) > k:
                outside_top_k = np.argpartition(cosines, -k)[:, :-k]
                np.put_along_axis(is_candidate, outside_top_k, False, axis=1)
            src, dst = is_candidate.nonzero()
            candidates.append((members[src], members[dst], cosines[is_candidate]))
        if candidates:
            columns = list(map(np.concatenate, zip(*candidates)))
            yield pa.record_batch(columns, ["node", "other", "cosine"])


def _count_links_in_tiles(
    threshold: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Count links per tile, from non-core rows to all columns and from core columns to the rows."""
    for batch in arrays.rebatch_by_group(batches, "group"):
        nodes = batch["node"].to_numpy()
        weights = batch["weight"].to_numpy()
        is_row = arrays.to_numpy(batch["is_row"])
        is_core = arrays.to_numpy(batch["core"])
        increments = np.column_stack([np.ones_like(weights), weights])
        counts = np.zeros_like(increments)
        for start, stop in pairwise(arrays.run_offsets(batch["group"].to_numpy())):
            unit_vectors = _normalize_vectors(batch["vector"][start:stop])
            rows = np.flatnonzero(is_row[start:stop])
            columns = np.flatnonzero(~is_row[start:stop])
            is_link = unit_vectors[rows] @ unit_vectors[columns].T >= threshold
            rows, columns = rows + start, columns + start
            is_link &= nodes[rows, None] != nodes[columns]
            counts[rows] = is_link @ increments[columns]
            counts[columns] = is_link.T @ increments[rows] * is_core[columns, None]
        yield pa.record_batch(
            {"node": nodes, "links": counts[:, 0], "copies": counts[:, 1]}
        )


def _link_in_tiles(threshold: float, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count each tile's row-to-column links and emit just enough edges to preserve connectivity.

    Each row gets an edge to its first matching column, and each column gets an edge to the first
    column of its connected component within the tile.
    """
    for _, tile_batches in arrays.stream_groups(batches, "group"):
        tile = pa.concat_batches(list(tile_batches))
        is_row = arrays.to_numpy(tile["is_row"])
        if is_row.all():
            continue
        columns = tile.filter(~is_row)
        targets, weights = columns["node"].to_numpy(), columns["weight"].to_numpy()
        target_vectors, roots, edges = (
            _normalize_vectors(columns["vector"]),
            np.arange(len(targets)),
            [],
        )
        for nodes, unit_vectors in _batch_by_dimension([tile.filter(is_row)]):
            is_link = (unit_vectors @ target_vectors.T >= threshold) & (
                nodes[:, None] != targets
            )
            for row in np.flatnonzero(is_link.any(axis=1)):
                matches = np.flatnonzero(is_link[row])
                edges.append(
                    (
                        nodes[row],
                        targets[matches[0]],
                        len(matches),
                        weights[matches].sum(),
                    )
                )
                if np.ptp(roots[matches]):
                    roots[np.isin(roots, roots[matches])] = roots[matches].min()
        edges += [
            (node, root, 0, 0)
            for node, root in zip(targets, targets[roots])
            if node != root
        ]
        if edges:
            yield pa.record_batch(
                list(np.array(edges).T), ["node", "other", "links", "copies"]
            )


def _compute_cosines(vectors: pa.Array, others: pa.Array) -> pa.Array:
    dims = vectors.value_lengths().to_numpy()
    cosines = np.empty(len(dims))
    for dim in np.unique(dims):
        mask = dims == dim
        products = _normalize_vectors(vectors.filter(mask)) * _normalize_vectors(
            others.filter(mask)
        )
        cosines[mask] = products.sum(axis=1)
    return pa.array(cosines)


def _build_neighbourhoods(graph: DataFrame) -> DataFrame:
    """Build one ``group`` per node from its forward and reverse neighbours."""
    edges = graph.select("node", "other", "fresh")
    undirected = edges.union(graph.select("other", "node", "fresh")).toDF(
        "group", "node", "fresh"
    )
    members = undirected.groupBy("group", "node").agg(F.bool_or("fresh").alias("fresh"))
    return members.withColumn("leaf", F.lit(0))


def _refine_graph(
    nodes: DataFrame,
    graph: DataFrame,
    pools: DataFrame,
    descent: NNDescentConfig,
    iteration: int,
    n_projections: int,
) -> DataFrame:
    """Run one NN-descent iteration and return the graph with each node's count of ``links``.

    Nodes are compared within the LSH cells of ``n_projections`` random projections, or within
    their neighbourhoods if ``n_projections`` is 0.
    """
    k = descent.neighbours
    if n_projections:
        bits = (max(nodes.count() - 1, 0) // descent.group_size).bit_length()
        seeds = [
            (descent.seed, iteration, projection) for projection in range(n_projections)
        ]
        cells = _assign_cells(nodes, seeds, bits, descent.group_size)
        memberships = cells.withColumn("fresh", F.lit(True))
    else:
        memberships = _build_neighbourhoods(graph)
    min_cosine = F.when(F.count("*") >= k, F.min("cosine"))
    node_states = (
        nodes.join(pools, "node", "left")
        .join(graph.groupBy("node").agg(min_cosine.alias("floor")), "node", "left")
        .select("node", "vector", F.coalesce("pool", "node").alias("pool"), "floor")
        .fillna({"floor": -2})
    )
    # Range partitioning spreads a skewed group across tasks in leaf order.
    candidates = (
        memberships.join(node_states, "node")
        .withColumn("draw", F.xxhash64("node", "group", F.lit(iteration)))
        .repartitionByRange("group", "leaf", "draw")
        .sortWithinPartitions("group", "leaf", "draw")
        .mapInArrow(partial(_run_local_join, descent), _EDGE_SCHEMA)
    )
    node_window = Window.partitionBy("node")
    is_link = F.col("cosine") >= descent.threshold
    quantized = F.ceil(F.col("cosine") / _COSINE_STEP) * _COSINE_STEP
    stored_cosine = F.when(quantized < descent.threshold, quantized).otherwise(
        F.col("cosine")
    )
    return (
        candidates.withColumns({"cosine": stored_cosine, "fresh": F.lit(True)})
        .union(graph.select("node", "other", "cosine", F.lit(False)))
        .repartition("node")
        .groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"), F.bool_and("fresh").alias("fresh"))
        .withColumn(
            "place", F.row_number().over(node_window.orderBy(F.desc("cosine"), "other"))
        )
        .withColumn("links", F.count_if(is_link).over(node_window))
        .filter((F.col("place") <= k) | is_link)
        .drop("place")
    )


def _count_links_inside_pools(
    nodes: DataFrame, pools: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return partial ``links`` and ``copies`` counts within pools, to be summed per ``node``.

    Members within half the threshold angle of the pool's root form its core and are guaranteed to
    link with each other. Only non-core members are compared against all members, tile by tile.
    """
    core_threshold = math.sqrt((1 + descent.threshold) / 2) + 1e-12
    roots = nodes.select(F.col("node").alias("pool"), F.col("vector").alias("root"))
    members = materialize(
        nodes.join(pools, "node")
        .join(roots, "pool")
        .withColumn(
            "core",
            F.arrow_udf(_compute_cosines, "double")("vector", "root") >= core_threshold,
        )
        .drop("root")
    )
    is_core = F.col("core")
    pool_stats = materialize(
        members.groupBy("pool").agg(
            F.ceil(F.count_if(~is_core) / descent.group_size).alias("tile_rows"),
            F.ceil(F.count("*") / descent.group_size).alias("tile_columns"),
            F.count_if(is_core).alias("core_size"),
            F.sum(F.when(is_core, F.col("weight"))).alias("core_weight"),
        )
    )
    members = members.join(pool_stats, "pool")
    core_counts = members.filter(is_core).select(
        "node", F.col("core_size") - 1, F.col("core_weight") - F.col("weight")
    )
    rows = (
        members.filter(~is_core)
        .withColumns({"is_row": F.lit(True), "tile_row": F.pmod("node", "tile_rows")})
        .withColumn(
            "tile_column", F.explode(F.sequence(F.lit(0), F.col("tile_columns") - 1))
        )
    )
    columns = (
        members.filter(F.col("tile_rows") > 0)
        .withColumns(
            {"is_row": F.lit(False), "tile_column": F.pmod("node", "tile_columns")}
        )
        .withColumn("tile_row", F.explode(F.sequence(F.lit(0), F.col("tile_rows") - 1)))
    )
    tile_key = F.xxhash64("pool", "tile_row", "tile_column").alias("group")
    count_links = partial(_count_links_in_tiles, descent.threshold)
    return (
        rows.unionByName(columns)
        .select(tile_key, "is_row", "node", "weight", "core", "vector")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(count_links, "node long, links long, copies long")
        .union(core_counts)
    )


def _compute_degrees(
    nodes: DataFrame, links: DataFrame, pools: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Compute each linked node's degree (``links``) and duplicate-weighted degree (``copies``)."""
    edge_counts = (
        links.union(links.select("other", "node"))
        .distinct()
        .join(nodes.select(F.col("node").alias("other"), "weight"), "other")
        .select("node", F.lit(1), "weight")
    )
    return (
        _count_links_inside_pools(nodes, pools, descent)
        .union(edge_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.sum("copies").alias("copies"))
    )


def _compare_with_all(
    queries: DataFrame, n_queries: float, nodes: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Compare about ``n_queries`` query nodes against all nodes using ``_link_in_tiles``.

    Each task holds two blocks in memory at a time, and each shuffle covers one band of tiles.
    """
    n_query_blocks, n_blocks = (
        max(math.ceil(n / _BLOCK_SIZE), 1) for n in (n_queries, nodes.count())
    )
    query_block = F.pmod("node", F.lit(n_query_blocks))
    block = F.pmod("node", F.lit(n_blocks))
    tile_key = F.xxhash64(F.size("vector"), "tile_row", "tile_column").alias("group")
    find_links = partial(_link_in_tiles, descent.threshold)
    bands = []
    for first in range(0, n_query_blocks, _BLOCKS_PER_BAND):
        last = min(first + _BLOCKS_PER_BAND, n_query_blocks) - 1
        rows = (
            queries.filter(query_block.between(first, last))
            .select(nodes.columns)
            .withColumns({"is_row": F.lit(True), "tile_row": query_block})
            .withColumn(
                "tile_column", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
            )
        )
        columns = nodes.withColumns({"is_row": F.lit(False), "tile_column": block})
        columns = columns.withColumn(
            "tile_row", F.explode(F.sequence(F.lit(first), F.lit(last)))
        )
        band = (
            rows.unionByName(columns)
            .select(tile_key, "is_row", "node", "weight", "vector")
            .repartition("group")
            .sortWithinPartitions("group")
            .mapInArrow(find_links, "node long, other long, links long, copies long")
        )
        bands.append(materialize(band))
    return reduce(DataFrame.union, bands)


def _sample_ground_truth(
    nodes: DataFrame, pools: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return ``true_links`` and ``pool`` for a seeded sample of the nodes that have links.

    Pools are sampled about equally, regardless of size. Outside the pools, the sample grows
    incrementally until it contains enough linked nodes or reaches ``audit_share``.
    """

    def count_true_links(queries: DataFrame, n_queries: float) -> DataFrame:
        matches = _compare_with_all(queries, n_queries, nodes, descent).filter(
            F.col("links") > 0
        )
        totals = matches.groupBy("node").agg(F.sum("links").alias("true_links"))
        return totals.join(pools, "node", "left")

    sample_key = F.pmod(F.xxhash64("node", F.lit(descent.seed)), 2**52) / 2**52
    pool_sizes = pools.groupBy("pool").agg(F.count("*").alias("size"))
    pooled = pools.join(pool_sizes.hint("rebalance"), "pool").orderBy(
        sample_key * F.col("size")
    )
    pooled_sample = nodes.join(pooled.limit(descent.audit_size), "node", "left_semi")
    unpooled = nodes.join(pools, "node", "left_anti")
    n_unpooled = max(nodes.count() - pools.count(), 1)

    stop = descent.audit_size / n_unpooled
    ground_truth = count_true_links(
        pooled_sample.union(unpooled.filter(sample_key < stop)), 2 * descent.audit_size
    )
    while stop < descent.audit_share:
        if ground_truth.filter(F.col("pool").isNull()).count() >= _AUDIT_SAMPLE_SIZE:
            break
        start = stop
        stop = min(4 * stop, descent.audit_share)
        queries = unpooled.filter((sample_key >= start) & (sample_key < stop))
        ground_truth = ground_truth.union(
            count_true_links(queries, (stop - start) * n_unpooled)
        )
    return ground_truth


def _estimate_recall(ground_truth: DataFrame, degrees: DataFrame) -> float | None:
    """Estimate recall separately for pooled and unpooled audit nodes and return the lower value.

    Returns None if the audit sample contains no links.
    """
    recalls = (
        ground_truth.join(degrees, "node", "left")
        .groupBy("pool")
        .agg(F.avg(F.zeroifnull("links") / F.col("true_links")).alias("share"))
        .groupBy(F.col("pool").isNull())
        .agg(F.avg("share").alias("share"))
    )
    return min((row.share for row in recalls.collect()), default=None)


def _run_nn_descent(
    nodes: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, DataFrame, float | None]:
    """Iterate until the graph converges and passes the recall audit.

    Returns edges that connect all linked nodes, the node degrees, and the recall.
    """
    spark = nodes.sparkSession
    is_link = F.col("cosine") >= descent.threshold
    is_new = F.col("fresh")
    is_saturated = is_link & (F.col("links") >= descent.neighbours)
    ground_truth, total_links = None, 0
    pending_projections = n_projections = descent.projections
    graph = spark.createDataFrame([], f"{_EDGE_SCHEMA}, fresh boolean").limit(0)
    pools = spark.createDataFrame([], "node long, pool long").limit(0)
    for iteration in range(descent.max_sweeps):
        refined = _refine_graph(
            nodes, graph, pools, descent, iteration, pending_projections
        )
        metrics = ObservedMetrics(
            refined, fresh=is_new, new_links=is_link & is_new, saturated=is_saturated
        )
        graph = materialize(metrics.rows)
        was_seeded = pending_projections > 0
        pending_projections = 0
        if metrics["saturated"]:
            pool_edges = graph.filter(is_saturated).select("node", "other").union(pools)
            pools = connected_components(pool_edges).toDF("node", "pool")
            ground_truth = None
            graph = materialize(
                graph.join(pools, "node", "left")
                .join(pools.toDF("other", "other_pool"), "other", "left")
                .filter(F.coalesce("pool", "node") != F.coalesce("other_pool", "other"))
                .select("node", "other", "cosine", "fresh")
            )
        total_links += metrics["new_links"]
        converged = (
            not was_seeded
            and metrics["fresh"] <= _SETTLED_ENTRIES * metrics["rows"]
            and metrics["new_links"] <= _SETTLED_LINKS * total_links
        )
        if converged:
            unpooled_links = graph.filter(is_link).join(pools, "node", "left_anti")
            new_unpooled, total_unpooled = unpooled_links.agg(
                F.count_if("fresh"), F.count("*")
            ).first()
            converged = new_unpooled <= _SETTLED_LINKS * total_unpooled
        if converged or iteration == descent.max_sweeps - 1:
            links = graph.filter(is_link).select("node", "other")
            degrees = materialize(_compute_degrees(nodes, links, pools, descent))
            if ground_truth is None:
                ground_truth = _sample_ground_truth(nodes, pools, descent)
            recall = _estimate_recall(ground_truth, degrees)
            if recall is None or recall >= descent.target_recall:
                return links.union(pools), degrees, recall
            pending_projections = n_projections = 2 * n_projections
    if not descent.exact_finish:
        return links.union(pools), degrees, recall
    exact_edges = _compare_with_all(nodes, nodes.count(), nodes, descent)
    totals = F.sum("links").alias("links"), F.sum("copies").alias("copies")
    return (
        exact_edges.select("node", "other"),
        exact_edges.groupBy("node").agg(*totals),
        1.0,
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose cosine similarity meets the threshold.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked to
    it), ``component_id`` (the smallest id in its connected component), ``kept`` (whether that is
    the row's own id) and ``audited_recall``. Cosines are computed in double precision, so there are
    no false positives. False negatives are possible; ``audited_recall`` estimates the fraction of
    links found, and is null if links are so rare that the audit sample contains none.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and
    vectors of different dimensions never link. Identical vectors always link, so duplicate rows
    link with each other and get the same result. Rows that share only an id are separate vectors.
    Rows with a null id link normally, and their component is null if no linked row has an id. Other
    columns are dropped, and empty input produces an empty result.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    # A row with an invalid vector gets its own node, which is excluded from the graph.
    node_id = F.when(F.col("vector").isNull(), F.xxhash64("vec_id")).otherwise(
        F.xxhash64("vector")
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.when(is_valid, vector).alias("vector")
    )
    rows = rows.withColumn("node", node_id)

    with workspace(embeddings.sparkSession) as persist_result:
        nodes = materialize(
            rows.filter(F.col("vector").isNotNull())
            .groupBy("node")
            .agg(F.first("vector").alias("vector"), F.count("*").alias("weight"))
        )
        edges, degrees, recall = _run_nn_descent(nodes, descent)
        node_stats = (
            nodes.select("node", "weight")
            .join(degrees, "node", "left")
            .join(connected_components(edges), "node", "left")
        )
        assignments = materialize(
            rows.join(node_stats.hint("rebalance"), "node", "left").select(
                "vec_id",
                (F.zeroifnull("copies") + F.zeroifnull(F.col("weight") - 1)).alias(
                    "n_links"
                ),
                F.coalesce("root", "node").alias("root"),
            )
        )
        component_ids = assignments.groupBy("root").agg(
            F.min("vec_id").alias("component_id")
        )
        return persist_result(
            assignments.join(component_ids.hint("rebalance"), "root").select(
                "vec_id",
                "n_links",
                "component_id",
                F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
                F.lit(recall).alias("audited_recall"),
            )
        )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and component at a cosine similarity threshold of 0.9."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_near_duplicate_vectors(embeddings, NNDescentConfig(threshold=0.9))
