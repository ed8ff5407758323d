"""Exact Jaccard similarity self-join on word shingles, using set relations to prune comparisons.

Each document is represented by its shingle set, and identical sets are deduplicated before the
join. Set members follow one global order, from rare to common. Two sets can only match if their
*prefixes* (leading members) intersect, so an inverted index maps each prefix member to a posting
list of sets.

- **Index-level skipping.** Posting lists are split into blocks by set size and member position.
  The position bounds the remaining overlap, so a probe can skip whole blocks using their metadata.
- **Answer-level skipping.** Each set is first compared with a *pivot*, the most common head of its
  posting lists. If they are similar, only their diff is stored, and the set's overlap with any
  other set is derived from the pivot's overlap and that diff. When only groups are needed, sets
  that match the same pivot are never compared with each other, so a group of near-duplicates costs
  one comparison per member.
- **Early clustering.** Pages generated from one template share long posting lists, but few of them
  match any single pivot. While the lists would still produce many pairs, each set is compared with
  one random neighbour per list. Sets connected by these matches form a cluster (the ``family``
  column) and are not compared with each other again.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join".
Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sessionflow.frames import ObservedMetrics
from sessionflow.llm import arrays
from sessionflow.llm.arrays import Batches
from sessionflow.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    prepare_corpus,
    with_input_columns,
)
from sessionflow.llm.matching import connected_components, find_duplicate_entries
from sessionflow.scratch import materialize, workspace

_BLOCK_POSITIONS = 8
# Early clustering continues while there are more than _CHEAP_PAIRS pairs per posting and each pass
# reduces the pair count below _USEFUL_PASS times its previous value. Neither affects the result.
_CHEAP_PAIRS, _USEFUL_PASS = 16, 0.9
_BATCH_BYTES = 4 * 1024**2
_PROFILE_SCHEMA = (
    "doc_id long, rank long, key long, set_id long, size long, prefix_size long, "
    "min_shared long, long_prefix binary"
)
_PREFIX_ENTRY_SCHEMA = pa.schema({"fingerprint": pa.int64(), "set_id": pa.int64()})
_SET_SCHEMA = (
    "set_id long, size long, unshared long, prefix array<long>, members binary"
)
_PIVOT_DIFF_SCHEMA = pa.schema(
    dict.fromkeys(["set_id", "pivot", "overlap", "sizes"], pa.int64())
    | dict.fromkeys(["added", "removed"], pa.binary())
)
_OVERLAP_SCHEMA = pa.schema(
    dict.fromkeys(["set_id", "other", "overlap", "sizes"], pa.int64())
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two documents match when the similarity of their ``words``-word shingle sets is at least
    ``threshold``. Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the
    shingle width produces one shingle, and a text with no words produces none and never matches.

    The other settings only affect performance. ``frequency_cells`` is the size of the broadcast
    frequency table used to order shingles; increase it for larger corpora. ``block_sets`` is the
    approximate maximum number of sets per row in a posting list or a pivot's ``followers``.
    """

    words: int = 5
    threshold: float = 0.8
    frequency_cells: int = 2**20
    block_sets: int = 512

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need at least one word per shingle, and a threshold in (0, 1]"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def slack(self, size: np.ndarray) -> np.ndarray:
        """Return how many of a set's ``size`` members can be missing from a matching set."""
        numerator, denominator = self.ratio
        return size * (denominator - numerator) // denominator

    def reached(self, overlap: Column, sizes: Column) -> Column:
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        numerator, denominator = self.ratio
        return overlap * (numerator + denominator) >= sizes * numerator


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes, including duplicates, and each text's offset."""
    word_hashes, offsets = arrays.hash_words(pc.ascii_lower(texts))
    # Pad non-empty texts with too few words so they produce exactly one shingle.
    word_counts = np.diff(offsets)
    padding = np.maximum(width - word_counts, 0) * (word_counts > 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    shingles = word_hashes
    for position in range(1, width):
        shingles = arrays.mix64(shingles[:-1]) + word_hashes[position:]
    is_start = arrays.window_start_mask(
        arrays.lengths_to_offsets(word_counts + padding), width
    )
    shingles = shingles[is_start[: len(shingles)]].view(np.int64)
    return shingles, arrays.lengths_to_offsets(
        np.maximum(word_counts + padding - width + 1, 0)
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    shingles, offsets = _hash_shingles(texts, width)
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in pairwise(offsets)
    )
    return [members[arrays.run_start_mask(members)] for members in sorted_shingles]


def _unpack_members(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", np.int64)


def _isin_sorted(values: np.ndarray, sorted_members: np.ndarray) -> np.ndarray:
    return (
        sorted_members.take(sorted_members.searchsorted(values), mode="clip") == values
    )


def _count_repeated_shingles(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.limit_batch_bytes(batches, "text", _BATCH_BYTES):
        shingles = np.sort(_hash_shingles(batch["text"], similarity.words)[0])
        buckets = (
            shingles[~arrays.run_start_mask(shingles)] % similarity.frequency_cells
        )
        yield pa.record_batch(
            list(np.unique(buckets, return_counts=True)), ["cell", "repeats"]
        )


def _profile_batches(
    similarity: SimilarityConfig, frequency: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.limit_batch_bytes(batches, "text", _BATCH_BYTES):
        sets = _build_shingle_sets(batch["text"], similarity.words)
        sizes = np.array([len(members) for members in sets])
        max_missing = similarity.slack(sizes)
        long_prefixes = []
        for members, prefix_length in zip(sets, 2 * max_missing + 1):
            order = np.argsort(
                frequency.value[members % similarity.frequency_cells], kind="stable"
            )
            long_prefixes.append(members[order[:prefix_length]].tobytes())
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64).view(
            np.int64
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", *DOCUMENT_KEY_COLUMNS)},
                # Use the document key for empty sets so they do not match each other.
                "set_id": np.where(sizes > 0, digests, batch["key"]),
                "size": sizes,
                "prefix_size": max_missing + 1,
                "min_shared": similarity.slack(sizes - max_missing) + 1,
                "long_prefix": long_prefixes,
            }
        )


def _build_set_profiles(corpus: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the ``set_id``, ``size`` and prefix of each row's shingle set.

    The join is exact under any global ordering of members. This ordering uses approximate
    frequencies: within-batch shingle repeats, counted in a fixed number of hash buckets. It keeps
    boilerplate phrases out of the prefixes without shuffling every shingle.
    """
    repeat_counts = (
        corpus.select("text")
        .mapInArrow(
            partial(_count_repeated_shingles, similarity), "cell long, repeats long"
        )
        .groupBy("cell")
        .agg(F.sum("repeats").alias("repeats"))
        .toArrow()
    )
    log_counts = np.zeros(similarity.frequency_cells, np.uint16)
    log_counts[repeat_counts["cell"].to_numpy()] = 1024 * np.log2(
        repeat_counts["repeats"].to_numpy() + 1
    )
    frequency_bc = corpus.sparkSession.sparkContext.broadcast(log_counts)
    return corpus.mapInArrow(
        partial(_profile_batches, similarity, frequency_bc), _PROFILE_SCHEMA
    )


def _explode_prefixes(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.limit_batch_bytes(batches, "long_prefix", _BATCH_BYTES):
        data, offsets = arrays.flatten_bytes(batch["long_prefix"])
        set_ids = np.repeat(batch["set_id"].to_numpy(), np.diff(offsets) // 8)
        yield pa.record_batch([data.view(np.int64), set_ids], _PREFIX_ENTRY_SCHEMA)


def _expand_sets(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.limit_batch_bytes(batches, "text", _BATCH_BYTES):
        long_prefixes = zip(
            batch["long_prefix"].to_pylist(), batch["prefix_size"].to_pylist()
        )
        prefixes = [_unpack_members(packed)[:size] for packed, size in long_prefixes]
        packed = [
            members.tobytes() for members in _build_shingle_sets(batch["text"], width)
        ]
        yield (
            batch.select(["set_id", "size", "unshared"])
            .append_column("prefix", pa.array(prefixes))
            .append_column("members", pa.array(packed))
        )


def _find_candidate_sets(
    corpus: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct sets that may have a match, with their ``prefix`` and ``members``.

    Matching sets share many members of their double-length prefixes. A set is pruned before pair
    generation if fewer than ``min_shared`` of those members occur in other sets' long prefixes,
    which eliminates most documents that merely quote another. ``unshared`` counts the members that
    occur only in this set's long prefix.
    """
    distinct_sets = profiles.groupBy("set_id", "size", "prefix_size", "min_shared").agg(
        F.first("long_prefix").alias("long_prefix"),
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("example"),
    )
    estimated_entries = 2 * (profiles.agg(F.sum("prefix_size")).first()[0] or 0)
    long_prefixes = distinct_sets.select("set_id", "long_prefix")
    shared_counts = materialize(
        find_duplicate_entries(
            long_prefixes, _explode_prefixes, _PREFIX_ENTRY_SCHEMA, estimated_entries
        )
        .groupBy("set_id")
        .agg(F.count("*").alias("shared"))
    )
    candidate_sets = materialize(
        distinct_sets.join(shared_counts, "set_id")
        .where(F.col("shared") >= F.col("min_shared"))
        .withColumn(
            "unshared",
            (F.octet_length("long_prefix") / 8 - F.col("shared")).cast("long"),
        )
        .select("example.*", "set_id", "size", "unshared", "prefix_size", "long_prefix")
    )
    return (
        corpus.dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .join(candidate_sets, DOCUMENT_KEY_COLUMNS)
        .mapInArrow(partial(_expand_sets, similarity.words), _SET_SCHEMA)
    )


def _build_inverted_index(sets: DataFrame) -> DataFrame:
    """Return one posting per set and prefix token, dropping single-entry posting lists.

    ``rest`` counts the set's members from the token onward. A posting list's ``head`` is the set
    with the fewest unshared members, such as the original that the others were copied from. This
    ranking is independent of the list, so a group's posting lists agree on their head.
    """
    postings = sets.select(
        "set_id", "size", "unshared", F.posexplode("prefix").alias("position", "token")
    ).withColumn("rest", F.col("size") - F.col("position"))
    token_stats = (
        postings.groupBy("token")
        .agg(
            F.count("*").alias("listed"),
            F.min(F.struct("unshared", "set_id", "size", "rest")).alias("head"),
        )
        .where(F.col("listed") > 1)
    )
    # Here and below, the rebalance hint lets AQE split join partitions skewed by long posting lists.
    return postings.drop("unshared").join(token_stats.hint("rebalance"), "token")


def _compare_with_pivots(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.limit_batch_bytes(batches, "members", _BATCH_BYTES):
        rows = batch.to_pylist()
        for row in rows:
            members = _unpack_members(row["members"])
            pivot = _unpack_members(row["pivot_members"])
            added = members[~_isin_sorted(members, pivot)]
            removed = pivot[~_isin_sorted(pivot, members)]
            row.update(
                overlap=len(members) - len(added), sizes=len(members) + len(pivot)
            )
            row.update(added=added.tobytes(), removed=removed.tobytes())
        yield pa.RecordBatch.from_pylist(rows, _PIVOT_DIFF_SCHEMA)


def _compute_pivot_diffs(
    sets: DataFrame, postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Diff each set against its pivot, keeping only diffs no larger than the overlap."""
    can_match_head = similarity.reached(
        F.least("rest", "head.rest"), F.col("size") + F.col("head.size")
    )
    pivot_sets = sets.select("set_id", "members").toDF("pivot", "pivot_members")
    return (
        postings.where(can_match_head)
        .groupBy("set_id")
        .agg(F.mode("head.set_id", deterministic=True).alias("pivot"))
        .where(F.col("set_id") != F.col("pivot"))
        .join(sets.select("set_id", "members"), "set_id")
        .join(pivot_sets, "pivot")
        .mapInArrow(_compare_with_pivots, from_arrow_schema(_PIVOT_DIFF_SCHEMA))
        .where(3 * F.col("overlap") >= F.col("sizes"))
    )


def _generate_candidate_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs that share a posting list, differ in ``family`` and pass the positional filter.

    Postings marked ``passive``, which belong to a single cluster per list, are not used as probes.
    """
    position_band = F.floor(F.col("position") / _BLOCK_POSITIONS).alias("band")
    salt = F.pmod("set_id", F.ceil(F.col("listed") / similarity.block_sets)).alias(
        "share"
    )
    blocks = postings.groupBy("token", "size", "passive", position_band, salt).agg(
        F.max("rest").alias("most"),
        F.collect_list(F.struct("set_id", "family", "rest")).alias("block"),
    )
    probes = postings.where(~F.col("passive")).select(
        "token", F.struct("set_id", "family", "size", "rest").alias("probe")
    )
    size_sum = F.col("probe.size") + F.col("size")
    return (
        probes.join(blocks, "token")
        .where(similarity.reached(F.least("probe.rest", "most"), size_sum))
        .select("probe", "size", "passive", "share", F.inline("block"))
        .where(F.col("family") != F.col("probe.family"))
        .where(F.col("passive") | (F.col("set_id") < F.col("probe.set_id")))
        .where(similarity.reached(F.col("rest"), size_sum))
        .groupBy("set_id", F.col("probe.set_id").alias("other"))
        .agg(F.max("share").alias("share"))
    )


def _derive_overlaps(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.limit_batch_bytes(batches, "members", _BATCH_BYTES):
        rows = []
        for row in batch.to_pylist():
            pivot = _unpack_members(row["pivot_members"])
            other = _unpack_members(row["members"])
            pivot_overlap = _isin_sorted(pivot, other).sum()
            for diff in row["followers"]:
                added = _unpack_members(diff["added"])
                removed = _unpack_members(diff["removed"])
                overlap = (
                    pivot_overlap
                    + _isin_sorted(added, other).sum()
                    - _isin_sorted(removed, other).sum()
                )
                size_sum = len(pivot) + len(added) - len(removed) + len(other)
                rows.append(
                    diff
                    | {"other": row["other"], "overlap": overlap, "sizes": size_sum}
                )
        yield pa.RecordBatch.from_pylist(rows, _OVERLAP_SCHEMA)


def _links(
    candidates: DataFrame,
    sets: DataFrame,
    relations: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    A pivot's overlap with another set is computed once per block of sets that share that pivot.
    """
    members = sets.select("set_id", "members")
    return (
        candidates.join(relations, "set_id", "left")
        .groupBy(F.coalesce("pivot", "set_id").alias("pivot"), "other", "share")
        .agg(F.collect_list(F.struct("set_id", "added", "removed")).alias("followers"))
        .join(members.toDF("pivot", "pivot_members"), "pivot")
        .join(members.toDF("other", "members"), "other")
        .mapInArrow(_derive_overlaps, from_arrow_schema(_OVERLAP_SCHEMA))
        .where(similarity.reached(F.col("overlap"), F.col("sizes")))
    )


def _filter_multi_family_postings(
    postings: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Keep posting lists that span multiple clusters, marking the largest in each ``passive``."""
    postings = postings.drop("head").join(
        clusters.toDF("set_id", "family"), "set_id", "left"
    )
    postings = postings.withColumn("family", F.coalesce("family", "set_id"))
    multi_cluster_tokens = (
        postings.groupBy("token", "family")
        .count()
        .groupBy("token")
        .agg(
            F.count("*").alias("families"),
            F.max(F.struct("count", "family")).alias("largest"),
        )
        .where(F.col("families") > 1)
    )
    return (
        postings.join(multi_cluster_tokens.hint("rebalance"), "token")
        .withColumn("passive", F.col("family") == F.col("largest.family"))
        .drop("families", "largest")
    )


def _pair_adjacent_entries(
    postings: DataFrame, seed: int, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each posting with the next in a seeded random ordering of its salted posting list."""
    sort_hash = F.xxhash64("token", "set_id", F.lit(seed))
    window = Window.partitionBy("token", "share").orderBy(sort_hash)
    return (
        postings.withColumn(
            "share", F.pmod(sort_hash, F.ceil(F.col("listed") / similarity.block_sets))
        )
        .withColumn("next", F.lead(F.struct("set_id", "family")).over(window))
        .where(F.col("family") != F.col("next.family"))
        .groupBy("set_id", F.col("next.set_id").alias("other"))
        .agg(F.max("share").alias("share"))
    )


def _assign_component_roots(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's document identifiers, set ``size`` and connected component ``root``.

    Searches for only enough matches to connect each component. A pivot and its matching sets form
    a cluster (``family``) that is already connected, and the largest cluster in a posting list does
    not need to probe that list.
    """
    corpus = prepare_corpus(docs).select("doc_id", *DOCUMENT_KEY_COLUMNS, "text")
    profiles = materialize(_build_set_profiles(corpus, similarity))
    sets = materialize(_find_candidate_sets(corpus, profiles, similarity))
    postings = materialize(_build_inverted_index(sets))
    pivot_diffs = materialize(_compute_pivot_diffs(sets, postings, similarity))

    edges = pivot_diffs.where(similarity.reached(F.col("overlap"), F.col("sizes")))
    edges = edges.select("set_id", "pivot")
    pair_count = math.inf
    for seed in count():
        observed = ObservedMetrics(
            _filter_multi_family_postings(postings, edges),
            pairs=F.when(~F.col("passive"), F.col("listed")),
        )
        remaining_postings = materialize(observed.rows)
        prev_pair_count = pair_count
        pair_count = observed["pairs"]
        if (
            not _CHEAP_PAIRS * observed["rows"]
            < pair_count
            < _USEFUL_PASS * prev_pair_count
        ):
            break
        matches = _links(
            _pair_adjacent_entries(remaining_postings, seed, similarity),
            sets,
            pivot_diffs,
            similarity,
        )
        edges = connected_components(edges.union(matches.select("set_id", "other")))
    matches = _links(
        _generate_candidate_pairs(remaining_postings, similarity),
        sets,
        pivot_diffs,
        similarity,
    )

    roots = connected_components(edges.union(matches.select("set_id", "other"))).toDF(
        "set_id", "root"
    )
    return profiles.join(roots, "set_id", "left").select(
        "doc_id",
        *DOCUMENT_KEY_COLUMNS,
        "size",
        F.coalesce("root", "set_id").alias("root"),
    )


def find_similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.
    ``component_id`` is the smallest id in the row's component, or null if all its ids are null.
    ``kept`` marks the component's first document by id, with ties broken by a hash.

    Null and empty texts form singleton components, and long texts are not truncated. Documents with
    null ids are matched normally, and duplicate rows get the same result. Other columns are
    dropped, and empty input produces an empty result.
    """
    with workspace(docs.sparkSession) as persist_result:
        components = _assign_component_roots(docs, similarity)
        representatives = components.groupBy("root").agg(
            F.min("doc_id").alias("component_id"),
            F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first"),
        )
        return persist_result(
            components.join(representatives.hint("rebalance"), "root").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                "component_id",
                (F.struct(*DOCUMENT_KEY_COLUMNS) == F.col("first")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one input row for each document that ``find_similarity_groups`` marks as ``kept``."""
    with workspace(docs.sparkSession) as persist_result:
        groups = _assign_component_roots(docs, similarity).groupBy("root")
        representatives = persist_result(
            groups.agg(F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first")).select(
                "first.*"
            )
        )
    deduplicated = (
        prepare_corpus(docs)
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .join(representatives, DOCUMENT_KEY_COLUMNS)
    )
    return with_input_columns(deduplicated)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs as ``doc_id``, ``other_id`` and ``jaccard``, smaller id first.

    Documents with identical shingle sets are represented by their smallest id, which is paired with
    each of the others and replaces them in all other pairs. Unlike ``find_similarity_groups``, the
    output grows quadratically with the size of a near-duplicate group.

    Rows with null ids are ignored, and duplicate rows count once. Null and empty texts never match,
    and long texts are not truncated. Other columns are dropped, and empty input produces an empty
    result.
    """
    corpus = (
        prepare_corpus(docs)
        .where(F.col("doc_id").isNotNull())
        .select("doc_id", *DOCUMENT_KEY_COLUMNS, "text")
    )
    with workspace(docs.sparkSession) as persist_result:
        profiles = materialize(_build_set_profiles(corpus, similarity))
        sets = materialize(_find_candidate_sets(corpus, profiles, similarity))
        postings = materialize(_build_inverted_index(sets))
        pivot_diffs = materialize(_compute_pivot_diffs(sets, postings, similarity))
        postings = postings.withColumns(
            {"family": F.col("set_id"), "passive": F.lit(False)}
        )
        representatives = materialize(
            profiles.groupBy("set_id").agg(F.min("doc_id").alias("first"))
        )
        cross_set_pairs = (
            _links(
                _generate_candidate_pairs(postings, similarity),
                sets,
                pivot_diffs,
                similarity,
            )
            .join(representatives, "set_id")
            .join(representatives.toDF("other", "other_first"), "other")
            .select(
                F.least("first", "other_first").alias("doc_id"),
                F.greatest("first", "other_first").alias("other_id"),
                (F.col("overlap") / (F.col("sizes") - F.col("overlap"))).alias(
                    "jaccard"
                ),
            )
        )
        duplicates = profiles.join(representatives, "set_id").where(
            F.col("first") != F.col("doc_id")
        )
        return persist_result(
            cross_set_pairs.union(
                duplicates.select("first", "doc_id", F.lit(1.0)).distinct()
            )
        )


def ngram_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_similarity_groups(docs, SimilarityConfig(words=4, threshold=0.85))
