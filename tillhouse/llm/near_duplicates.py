"""Near-duplicate document clustering with HyperMinHash LSH, verified against full shingle sets.

1. Documents with identical shingle sets are deduplicated first, so exact copies add no further cost.
2. Sets that match on a band of registers share an LSH bucket. Each is compared only with the bucket's
   leader (its smallest id), which connects a dense cluster of any size in linear time.
3. If a bucket still spans several components, all its remaining cross-component pairs are compared in tiles.

A candidate pair becomes an edge if it passes the estimated-similarity prefilter and its exact similarity
meets the threshold. Bucket sizes are not capped: only pairs that are already connected are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import to_list_array, sanitized_text, with_arrow_columns
from tillhouse.llm.hyperminhash import (
    BUCKETS,
    compute_band_keys,
    choose_band_size,
    estimate_jaccard,
    compute_sketches,
)
from tillhouse.llm.tables import hint_shuffle_hash, checkpoint_to_parquet
from tillhouse.llm.tiles import Tile, map_tiles, replicate_to_tiles
from tillhouse.llm.words import WordBatch
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join

# Skip exact verification when a pair's estimate is more than this many standard errors below the threshold.
ESTIMATE_MARGIN = 5.5
# Maximum factor by which a block shrinks when it is compared against only a few rows.
FINE_SPLIT_FACTOR = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose ``width``-word shingle sets meet a Jaccard ``threshold``.

    ``block_shingles`` is the size of each of a tile's two blocks. It bounds memory use without affecting results.
    """

    threshold: float = 0.8
    width: int = 5
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.block_shingles) < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and sizes must be positive"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = WordBatch(pc.ascii_lower(texts))
        hashes = words.window_hashes(self.width)
        window_counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in zip(words.starts, words.starts + window_counts)
        )
        return [
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
            for shingles in sorted_hashes
        ]

    def bands(self, registers: np.ndarray) -> pa.ListArray:
        keys = compute_band_keys(registers, choose_band_size(self.threshold))
        return to_list_array(np.full(len(keys), keys.shape[1]), keys.ravel())

    def blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_shingles)

    def outer_blocks(self, weight: Column, inner_weight: Column) -> Column:
        """Return the number of outer blocks.

        A small inner side is cheap to replicate, so the outer side is split into smaller blocks for more parallelism.
        """
        min_block_size = F.lit(self.block_shingles / FINE_SPLIT_FACTOR)
        return F.ceil(
            weight
            / F.least(
                F.greatest(inner_weight, min_block_size), F.lit(self.block_shingles)
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id) and ``kept`` flag.

    The full text is tokenised on ASCII whitespace, with only A-Z lowercased. A text shorter than the shingle
    width forms a single shingle. Null texts and texts without words match nothing. Rows with a null id also
    match nothing and are kept. Rows with the same id and text get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = checkpoint_to_parquet(_sketch_documents(texts, config), "sketches")
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    distinct_sets = (
        sketches.filter(is_matchable)
        .groupBy("digest", "n_shingles", "bands")
        .agg(F.min("doc_id").alias("id"))
    )
    distinct_sets = checkpoint_to_parquet(distinct_sets, "sets")

    bucket_members = checkpoint_to_parquet(
        _get_lsh_bucket_members(distinct_sets), "buckets"
    )
    candidates = checkpoint_to_parquet(
        _build_shingle_sets(texts, bucket_members.select("id").distinct(), config),
        "shingles",
    )
    components = connected_components(
        _find_component_edges(
            _build_leader_tiles(bucket_members, config), candidates, config
        )
    )
    remaining_edges = _find_component_edges(
        _build_remaining_tiles(bucket_members, components, config), candidates, config
    )
    if not remaining_edges.isEmpty():
        components = connected_components(
            remaining_edges.union(components.filter("node <> component"))
        )

    doc_digests = sketches.select(
        "doc_id", "n_shingles", F.when(is_matchable, F.col("digest")).alias("digest")
    )
    component_lookup = distinct_sets.select("digest", "id").join(
        components.toDF("id", "component"), "id", "left"
    )
    doc_components = lookup_join(doc_digests, component_lookup, "digest", "left")
    result = doc_components.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "id", "doc_id").alias("component_id"),
    )
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per group found by ``find_near_duplicate_groups``, preserving all columns."""
    duplicate_ids = checkpoint_to_parquet(
        find_near_duplicate_groups(docs, config).filter("NOT kept").select("doc_id"),
        "duplicates",
    )
    return docs.join(
        hint_shuffle_hash(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "anti",
    )


def _sketch_documents(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        shingle_sets = config.shingle_sets(batch)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        return [
            [len(shingles) for shingles in shingle_sets],
            digests,
            config.bands(compute_sketches(shingle_sets)),
        ]

    schema = "n_shingles bigint, digest binary, bands array<bigint>"
    return with_arrow_columns(texts, sanitized_text(), schema, sketch_batch).drop(
        "text"
    )


def _build_shingle_sets(
    texts: DataFrame, candidate_ids: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets only for documents that share a bucket, since the sets are larger than their texts."""

    def shingle_batch(batch: pa.Array) -> list:
        shingle_sets = config.shingle_sets(batch)
        registers = compute_sketches(shingle_sets)
        return [
            [shingles.tobytes() for shingles in shingle_sets],
            [row.tobytes() for row in registers],
            config.bands(registers),
        ]

    candidate_texts = (
        texts.toDF("id", "text")
        .join(hint_shuffle_hash(candidate_ids), "id", "semi")
        .distinct()
    )
    schema = "shingles binary, registers binary, bands array<bigint>"
    return with_arrow_columns(
        candidate_texts, sanitized_text(), schema, shingle_batch
    ).drop("text")


def _get_lsh_bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of each LSH ``bucket`` with more than one set, along with its ``band`` and ``leader``."""
    weight = (F.col("n_shingles") + BUCKETS).alias("weight")
    entries = distinct_sets.select(
        "id", weight, F.posexplode("bands").alias("band", "bucket")
    )
    id_ranges = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    return lookup_join(
        entries,
        checkpoint_to_parquet(
            id_ranges.filter("leader < last").drop("last"), "leaders"
        ),
        "bucket",
    )


def _build_leader_tiles(
    bucket_members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles that compare each leader with the other members of its buckets."""
    non_leaders = (
        bucket_members.filter("id <> leader")
        .selectExpr("leader AS group", "id", "weight")
        .distinct()
    )
    non_leaders = checkpoint_to_parquet(non_leaders, "followers")
    block_counts = non_leaders.groupBy("group").agg(
        config.outer_blocks(F.sum("weight"), F.lit(0)).alias("outer_blocks")
    )
    leaders = block_counts.withColumn("id", F.col("group"))
    rows = lookup_join(non_leaders.drop("weight"), block_counts, "group").unionByName(
        leaders
    )
    rows = rows.selectExpr(
        "*", "id = group AS inner", "1 AS inner_blocks", "id AS component", "0 AS band"
    )
    return replicate_to_tiles(rows, F.col("id"))


def _build_remaining_tiles(
    bucket_members: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles for buckets whose non-leaders span several components.

    The component with the largest weight is not compared with itself.
    """
    non_leaders = bucket_members.filter("id <> leader").join(
        components.toDF("id", "component"), "id", "left"
    )
    non_leaders = non_leaders.selectExpr(
        "bucket AS group",
        "band",
        "id",
        "weight",
        "coalesce(component, id) AS component",
    )
    non_leaders = checkpoint_to_parquet(non_leaders, "followers")
    component_weights = non_leaders.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    bucket_totals = component_weights.groupBy("group").agg(
        F.sum("weight").alias("total"),
        F.max(F.struct("weight", "component")).alias("heaviest"),
    )
    inner_weight = F.col("total") - F.col("heaviest.weight")
    block_counts = bucket_totals.filter(inner_weight > 0).select(
        "group",
        F.col("heaviest.component").alias("heaviest"),
        config.blocks(inner_weight).alias("inner_blocks"),
        config.outer_blocks(F.col("heaviest.weight"), inner_weight).alias(
            "outer_blocks"
        ),
    )
    rows = lookup_join(
        non_leaders.drop("weight"),
        checkpoint_to_parquet(block_counts, "open-buckets"),
        "group",
    )
    return replicate_to_tiles(
        rows.withColumn("inner", F.expr("component <> heaviest")).drop("heaviest"),
        F.col("id"),
    )


def _find_component_edges(
    tiles: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between components that preserve the connectivity of the tiles' verified pairs."""
    edges = map_tiles(
        tiles.join(candidates, "id"),
        "left bigint, right bigint",
        lambda tile: _find_tile_edges(tile, config),
    )
    return checkpoint_to_parquet(edges.distinct(), "links")


def _find_tile_edges(tile: Tile, config: SimilarityConfig) -> list[np.ndarray]:
    rows, threshold = tile.rows, config.threshold
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    component_ids = rows["component"].to_numpy()
    tile.classes = np.unique(component_ids, return_inverse=True)[1]
    shingle_sets = [
        np.frombuffer(buffer, np.uint64)
        for buffer in rows["shingles"].to_numpy(zero_copy_only=False)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    registers = np.frombuffer(
        b"".join(rows["registers"].to_pylist()), np.uint16
    ).reshape(len(rows), BUCKETS)
    # A pair that shares several buckets is compared only in the first matching band.
    earlier_bands = (
        rows["bands"]
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1)[:, : rows["band"][0].as_py()]
    )

    for row in range(tile.left):
        candidates = np.arange(tile.first_partner(row), len(rows))
        candidates = candidates[tile.classes[candidates] != tile.classes[row]]
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[row]).all(axis=1)
        ]
        if not len(candidates):
            continue
        estimates, occupied = estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            estimates
            >= threshold
            - ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / occupied)
        ]
        if len(candidates):
            overlaps = _count_shared_shingles(
                shingle_sets[row], [shingle_sets[candidate] for candidate in candidates]
            )
            tile.link(
                row,
                candidates[
                    denominator * overlaps
                    >= numerator * (sizes[row] + sizes[candidates] - overlaps)
                ],
            )

    root_ids = tile.smallest_linked(component_ids)
    return [component_ids[root_ids < component_ids], root_ids[root_ids < component_ids]]


def _count_shared_shingles(
    query_set: np.ndarray, candidate_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the size of each candidate set's intersection with ``query_set``."""
    hashes = np.concatenate(candidate_sets)
    is_shared = (
        query_set.take(np.searchsorted(query_set, hashes), mode="clip") == hashes
    )
    return np.add.reduceat(
        is_shared, np.cumsum([0, *map(len, candidate_sets[:-1])]), dtype=np.int64
    )
