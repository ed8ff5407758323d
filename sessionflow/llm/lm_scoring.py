"""Score documents with a context-tree weighting model of the corpus and a unigram baseline.

Both models tokenise a text into ASCII-lowercased words followed by an end-of-text marker. The
context tree reads those words joined by single spaces and terminated by a line feed.

A byte is predicted as eight binary decisions. Each decision, after each context of up to ``depth``
bytes, is a node with a Krichevsky-Trofimov estimate. A node's weighted probability is the mean of
its own estimate and the product of its children's weighted probabilities, which mixes all prunings
of the tree (Willems, Shtarkov and Tjalkens). It depends only on counts, not on input order, so the
tree is built bottom-up one level at a time, and no task holds more than a few contexts.
A *gram* is a context followed by its next byte, encoded as a big-endian integer.

Neither model is broadcast or truncated. The corpus is hash-partitioned into shards, and each shard
lists its distinct *features* (grams and words) with their training counts. These lists are summed
to build the models, and also determine which model rows each shard looks up for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import arrays
from sessionflow.llm.arrays import Batches, sum_segments
from sessionflow.llm.corpus import prepare_corpus
from sessionflow.scratch import materialize, workspace

MAX_DEPTH = 6

_BATCH_BYTES = 2 * 1024**2
# Grams use non-negative feature ids; words are hashed to negative ids.
_END_OF_TEXT = -1
# Features are reduced modulo this prime before bucketing, so that every byte affects the bucket.
_BUCKET_PRIME = 1_000_000_007
# Number of top levels that have at most 256 contexts to partition their rows by.
_NARROW_LEVELS = 2
# The arrays have one element per bit of the gram's byte. evidence: the node's log weighted
# probability, stored on only one of its grams; own: the weighted estimate of that bit; rest: the
# remaining weight for deeper contexts.
_LEVEL_SCHEMA = "gram long, count long, evidence array<double>, own array<double>, rest array<double>"
_FEATURE_COUNTS_SCHEMA = "bucket int, feature array<long>, count array<long>, shard int"
_LOOKUP_RESULT_SCHEMA = "shard int, feature array<long>, value array<double>"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, "
    "n_bytes long, score double"
)

FeatureCounts = tuple[np.ndarray, np.ndarray]


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array(list(map(math.lgamma, distinct.tolist())))[inverse]


def _to_per_bit_lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, 8), values.T.ravel())


def _compute_level_weights(is_leaf: bool, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compute one tree level from its child rows, which must be sorted by this level's gram."""
    for batch in arrays.rebatch_by_group(batches, "context"):
        run_starts = arrays.run_offsets(batch["gram"].to_numpy())[:-1]
        grams = batch["gram"].to_numpy()[run_starts]
        counts = np.add.reduceat(batch["count"].to_numpy(), run_starts)
        if not is_leaf:
            child_evidence = np.add.reduceat(
                batch["evidence"].flatten().to_numpy().reshape(-1, 8), run_starts
            )
        evidence, own_estimate, child_weight = np.zeros((3, 8, len(grams)))
        for bit in range(8):
            is_node_start = arrays.run_start_mask(grams >> (8 - bit))
            node = np.cumsum(is_node_start) - 1
            is_one = grams >> (7 - bit) & 1
            total = np.bincount(node, counts)
            ones = np.bincount(node, counts * is_one)
            log_prob = _log_gamma(ones + 0.5) + _log_gamma(total - ones + 0.5)
            log_prob -= _log_gamma(total + 1) + math.log(math.pi)
            if not is_leaf:
                child_log_prob = np.bincount(node, child_evidence[:, bit])
                child_weight[bit] = np.exp(-np.logaddexp(0, log_prob - child_log_prob))[
                    node
                ]
                log_prob = np.logaddexp(log_prob, child_log_prob) - math.log(2)
            evidence[bit, is_node_start] = log_prob
            same_bit_count = np.where(is_one, ones[node], (total - ones)[node])
            own_estimate[bit] = (
                (1 - child_weight[bit]) * (same_bit_count + 0.5) / (total[node] + 1)
            )
        columns = [
            grams,
            counts,
            *map(_to_per_bit_lists, (evidence, own_estimate, child_weight)),
        ]
        yield pa.record_batch(columns, ["gram", "count", "evidence", "own", "rest"])


def _truncate_gram(depth: int) -> Column:
    return F.col("gram").bitwiseAND(256 ** (depth + 1) - 1)


def _sum_by_gram(df: DataFrame) -> DataFrame:
    """Sum to one row per gram with map-side aggregation, leaving at most 256 rows per context."""
    evidence = F.array([F.sum(F.col("evidence")[bit]) for bit in range(8)])
    return df.groupBy("gram").agg(
        F.sum("count").alias("count"), evidence.alias("evidence")
    )


def compute_byte_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Return, for each ``gram`` in ``counts``, the ``log10_p`` of its byte given its context.

    ``counts`` holds grams of ``depth + 1`` bytes with their ``count`` in the training text. A gram
    with a count of 0 is assigned a probability without affecting the model.
    """
    with workspace(counts.sparkSession) as persist_result:
        levels, child_level = {}, counts
        for level in range(depth, -1, -1):
            rows = child_level.drop("own", "rest").withColumn(
                "gram", _truncate_gram(level)
            )
            if level < min(depth, _NARROW_LEVELS):
                rows = _sum_by_gram(rows)
            child_level = materialize(
                rows.withColumn("context", F.shiftright("gram", 8))
                .repartition("context")
                .sortWithinPartitions("gram")
                .mapInArrow(
                    partial(_compute_level_weights, level == depth), _LEVEL_SCHEMA
                )
            )
            levels[level] = child_level.select("gram", "own", "rest")

        # Accumulate top-down: each level adds its estimate, scaled by the remaining weight.
        cumulative_prob, weight, own_estimate, child_weight = map(
            F.col, ["so_far", "weight", "own", "rest"]
        )
        mixture = levels[0].toDF("parent", "so_far", "weight")
        for level in range(1, depth + 1):
            children = levels[level].withColumn("parent", _truncate_gram(level - 1))
            mixture = children.join(mixture, "parent").select(
                F.col("gram").alias("parent"),
                F.array(
                    [
                        cumulative_prob[bit] + weight[bit] * own_estimate[bit]
                        for bit in range(8)
                    ]
                ).alias("so_far"),
                F.array([weight[bit] * child_weight[bit] for bit in range(8)]).alias(
                    "weight"
                ),
            )
        log10_p = sum(F.log10(cumulative_prob[bit]) for bit in range(8))
        return persist_result(
            mixture.select(F.col("parent").alias("gram"), log10_p.alias("log10_p"))
        )


class _Features:
    """Flat token and gram arrays for a batch of texts, with per-text offsets."""

    def __init__(self, texts: pa.Array, depth: int) -> None:
        texts = pc.ascii_lower(texts).cast(pa.string())
        hashes, offsets = arrays.hash_words(texts)
        hashes = (hashes | np.uint64(2**63)).view(np.int64)
        self.tokens = np.insert(hashes, offsets[1:], _END_OF_TEXT)
        self.token_offsets = offsets + np.arange(len(offsets))

        words, offsets = arrays.split_words(texts)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
        padded = pc.binary_join_element_wise("\n" * depth, joined, "\n", "")
        data, offsets = arrays.flatten_bytes(padded)
        grams = arrays.sliding_int64_view(data, ">u8")[:-1] >> np.uint64(
            8 * (7 - depth)
        )
        self.grams = grams.view(np.int64)[arrays.window_start_mask(offsets, depth + 1)]
        self.gram_offsets = offsets - depth * np.arange(len(offsets))

    def tallies(self, is_training: np.ndarray) -> Iterator[FeatureCounts]:
        """Yield sorted arrays of distinct features with their counts in the training texts."""
        for features, offsets in (self.tokens, self.token_offsets), (
            self.grams,
            self.gram_offsets,
        ):
            train_mask = np.repeat(is_training, np.diff(offsets))
            for mask, weight in (train_mask, 1), (~train_mask, 0):
                sorted_features = np.sort(features[mask])
                run_offsets = arrays.run_offsets(sorted_features)
                yield sorted_features[run_offsets[:-1]], weight * np.diff(run_offsets)


def _merge_feature_counts(partial_counts: Iterable[FeatureCounts]) -> FeatureCounts:
    features, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(features, kind="stable")
    run_starts = np.flatnonzero(arrays.run_start_mask(features[order]))
    return features[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _count_shard_features(
    depth: int, buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's distinct features and counts as one row of arrays per bucket."""
    for shard, shard_batches in arrays.stream_groups(batches, "shard"):
        partial_counts = []
        for batch in arrays.limit_batch_bytes(shard_batches, "text", _BATCH_BYTES):
            partial_counts += _Features(batch["text"], depth).tallies(
                ~arrays.to_numpy(batch["held_out"])
            )
            if sum(len(features) for features, _ in partial_counts) > 2 * len(
                partial_counts[0][0]
            ):
                partial_counts = [_merge_feature_counts(partial_counts)]
        features, counts = _merge_feature_counts(partial_counts)
        counts_batch = pa.record_batch({"feature": features, "count": counts})
        bundles = arrays.bundle_rows(counts_batch, features % _BUCKET_PRIME % buckets)
        yield bundles.append_column(
            "shard", pa.array([shard] * len(bundles), pa.int32())
        )


def _sum_bucket(bundles: pa.Table) -> pa.Table:
    flat_columns = (
        pc.list_flatten(bundles[name]).to_numpy() for name in ("feature", "count")
    )
    return pa.table(
        list(_merge_feature_counts([tuple(flat_columns)])), ["feature", "count"]
    )


def _look_up_features(requests: pa.Table, model: pa.Table) -> pa.Table:
    """Look up the model values for the features that each shard requests from one bucket."""
    requested_features = requests["feature"].combine_chunks()
    features, offsets = arrays.flatten_lists(requested_features)
    # Out-of-vocabulary words have no model row, so they default to log10(0 + 1).
    values = model["value"].take(pc.index_in(features, model["feature"])).fill_null(0)
    value_lists = pa.ListArray.from_arrays(offsets, values.combine_chunks())
    return pa.table(
        {
            "shard": requests["shard"],
            "feature": requested_features,
            "value": value_lists,
        }
    )


def _score_shard(depth: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Score one shard. Its model lookup results must precede its documents in ``batches``."""
    for is_document, group_batches in arrays.stream_groups(batches, "is_document"):
        if not is_document:
            lookup_results = pa.concat_batches(
                list(map(arrays.unbundle_rows, group_batches))
            )
            index = pd.Index(lookup_results["feature"].to_numpy())
            values = lookup_results["value"].to_numpy()
            continue
        documents = (
            pa.RecordBatch.from_struct_array(batch["document"])
            for batch in group_batches
        )
        for batch in arrays.limit_batch_bytes(documents, "text", _BATCH_BYTES):
            features = _Features(batch["text"], depth)
            log_counts = values[index.get_indexer(features.tokens)]
            log_probabilities = values[index.get_indexer(features.grams)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": np.diff(features.token_offsets),
                    "n_known": sum_segments(log_counts > 0, features.token_offsets),
                    "log_counts": sum_segments(log_counts, features.token_offsets),
                    "n_bytes": np.diff(features.gram_offsets),
                    "score": sum_segments(log_probabilities, features.gram_offsets),
                }
            )


def score_documents(
    docs: DataFrame, held_out: Column, depth: int = 5, shard_bytes: int = 64 * 1024**2
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    Returns ``doc_id``, ``held_out`` and

    - ``score``: the log10 probability of the text under the context tree of ``depth`` bytes, and
      ``bits_per_byte``: the corresponding code length per byte read;
    - ``base_score``: the log10 probability under a unigram model with add-one smoothing;
    - ``n_tokens``, ``n_known`` and ``train_tokens``: the text's token count, its in-vocabulary
      token count, and the total training token count. Words are identified by 63-bit hashes.

    A null or empty text is scored as just the end-of-text marker, and long texts are not truncated.
    Every row is counted and scored, so null or shared ids have no effect and a duplicate row counts
    twice. With no training rows, each byte costs eight bits. Other columns are dropped, and empty
    input gives an empty result. ``shard_bytes`` does not affect the result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    spark = docs.sparkSession
    corpus = prepare_corpus(docs, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    corpus_bytes = corpus.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    min_shards = min(
        spark.sparkContext.defaultParallelism, corpus_bytes // _BATCH_BYTES
    )
    n_shards = n_buckets = max(math.ceil(corpus_bytes / shard_bytes), min_shards)
    corpus = corpus.withColumn("shard", F.pmod("key", F.lit(n_shards)).cast("int"))
    feature, count = F.col("feature"), F.col("count")

    with workspace(spark) as persist_result:
        shard_counts = materialize(
            corpus.select("shard", "held_out", "text")
            .repartitionById(n_shards, "shard")
            .mapInArrow(
                partial(_count_shard_features, depth, n_buckets), _FEATURE_COUNTS_SCHEMA
            )
        )
        # There are as many buckets as shards, so a bucket is about the size of one shard's counts.
        counts = materialize(
            shard_counts.groupBy("bucket").applyInArrow(
                _sum_bucket, "feature long, count long"
            )
        )
        words = counts.where((feature < 0) & (count > 0))
        train_tokens, vocab_size = words.agg(
            F.zeroifnull(F.sum(count)), F.count("*")
        ).first()
        grams = counts.where(feature >= 0).toDF("gram", "count")
        models = (
            words.select("feature", F.log10(count + 1).alias("value"))
            .union(compute_byte_probabilities(grams, depth))
            .withColumn(
                "bucket",
                (F.pmod(feature, F.lit(_BUCKET_PRIME)) % n_buckets).cast("int"),
            )
        )

        lookup_results = (
            shard_counts.drop("count")
            .groupBy("bucket")
            .cogroup(models.groupBy("bucket"))
            .applyInArrow(_look_up_features, _LOOKUP_RESULT_SCHEMA)
        )
        documents = corpus.select(
            "shard", F.struct("doc_id", "held_out", "text").alias("document")
        )
        scores = (
            lookup_results.unionByName(documents, allowMissingColumns=True)
            .repartitionById(n_shards, "shard")
            .withColumn("is_document", F.col("document").isNotNull().cast("int"))
            .sortWithinPartitions("is_document")
            .mapInArrow(partial(_score_shard, depth), _SCORES_SCHEMA)
        )
        normaliser = math.log10(train_tokens + vocab_size + 1)
        return persist_result(
            scores.select(
                "doc_id",
                "held_out",
                "n_tokens",
                "n_known",
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                (F.col("log_counts") - F.col("n_tokens") * normaliser).alias(
                    "base_score"
                ),
                "score",
                (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias(
                    "bits_per_byte"
                ),
            )
        )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document under a model trained on the corpus, with one seventh held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(docs, held_out)
