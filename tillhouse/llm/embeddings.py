"""Near-duplicate vector detection using an exact metric range join.

On unit vectors a cosine threshold is a Euclidean radius. Pivots partition the sphere into Voronoi cells, and
each vector's home cell is that of its nearest pivot. If two vectors in different cells are within the radius,
then by the triangle inequality one of them is within half the radius of the hyperplane between their pivots.
Each vector is therefore replicated to every cell whose boundary is that close, and cells are joined independently.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import to_list_array, share, with_arrow_columns
from tillhouse.llm.tables import checkpoint_to_parquet
from tillhouse.llm.tiles import Tile, map_tiles, replicate_to_tiles
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join

# Pivots are broadcast, so their number is capped. Oversized cells are split into tiles instead.
MAX_PIVOTS = 4096
# Widens every cell boundary, so that floating-point error can only add a replica, never drop one.
DISTANCE_TOLERANCE = 1e-6
# Number of tile rows per matrix multiplication.
CHUNK_ROWS = 128
SLICE_COMPONENTS = 1 << 18


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    cell_rows: int = 4096,
    block_components: int = 1 << 20,
) -> DataFrame:
    """Link all rows whose ``embedding`` cosine similarity, in double precision, is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` to other rows, the smallest id in its connected
    component as ``component_id``, and ``kept``. A row is never linked if its id is null, or if its vector is
    null, empty, zero or has a null or non-finite element. Vectors of different dimensions never link to each
    other. Identical vectors are deduplicated before the join and always link. Rows with a duplicate id count
    as separate links but share a component. Other columns are ignored, and empty input returns no rows.

    ``cell_rows`` is the target number of rows per cell, and ``block_components`` is the number of vector
    elements in each of a tile's two blocks. Neither changes the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    is_valid = F.expr(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    )
    digest = F.concat_ws(
        " ", F.hex(F.xxhash64("embedding")), F.hex(F.xxhash64(F.lit(1), "embedding"))
    )
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding").withColumn(
        "digest", F.when(is_valid, digest)
    )
    points = (
        rows.filter(is_valid)
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id"), F.count("*"))
    )
    points = checkpoint_to_parquet(
        points.toDF("digest", "embedding", "id", "copies"), "points"
    )

    tiles = _build_cell_tiles(
        points, _choose_pivots(points, cell_rows), threshold, block_components
    )
    schema = "digest string, left bigint, right bigint, links bigint"
    matches = checkpoint_to_parquet(
        map_tiles(tiles, schema, lambda tile: _similarity_join_tile(tile, threshold)),
        "links",
    )
    link_counts = matches.groupBy("digest").agg(F.sum("links").alias("links"))
    point_stats = points.drop("embedding").join(link_counts, "digest", "left")
    members = checkpoint_to_parquet(
        lookup_join(rows.drop("embedding"), point_stats, "digest", "left"), "members"
    )

    duplicate_edges = members.selectExpr("vec_id AS left", "id AS right")
    components = connected_components(
        matches.select("left", "right").union(duplicate_edges).filter("left <> right")
    )
    return members.join(
        components.toDF("vec_id", "component"), "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "vec_id <=> component_id AS kept",
    )


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Normalize vectors of equal dimension to unit rows. Rescaling first avoids overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(points: DataFrame, cell_rows: int) -> dict[int, np.ndarray]:
    """Pick the lowest-digest vectors as pivots, keyed by dimension. This uniform sample follows the data density."""
    num_pivots = min(math.ceil(points.count() / cell_rows), MAX_PIVOTS)
    pivots_by_dim = defaultdict(list)
    for row in points.orderBy("digest").limit(num_pivots).select("embedding").collect():
        pivots_by_dim[len(row.embedding)].append(row.embedding)
    return {
        dim: _l2_normalize(pa.array(pivots, pa.list_(pa.float64())))
        for dim, pivots in pivots_by_dim.items()
    }


def _build_cell_tiles(
    points: DataFrame,
    pivots: dict[int, np.ndarray],
    threshold: float,
    block_components: int,
) -> DataFrame:
    """Replicate each vector to the tiles of its ``home`` cell and of the other cells in its ``visits`` bitmask."""
    shared = share(points.sparkSession, pivots)
    half_radius = math.sqrt(2 - 2 * threshold) / 2
    max_cells = max(map(len, pivots.values()), default=1)

    def assign_cells(vectors: pa.Array) -> list:
        dims = vectors.value_lengths().to_numpy()
        home_cells = np.zeros(len(vectors), np.int64)
        cells = np.zeros((len(vectors), max_cells), bool)
        for dim, centers in shared.value.items():
            if len(indices := np.flatnonzero(dims == dim)):
                similarity = _l2_normalize(vectors.take(indices)) @ centers.T
                home_cells[indices] = similarity.argmax(axis=1)
                pivot_distance = np.sqrt(
                    np.maximum(2 - 2 * centers[home_cells[indices]] @ centers.T, 0)
                )
                similarity_gap = similarity.max(axis=1, keepdims=True) - similarity
                cells[indices, : len(centers)] = (
                    similarity_gap <= half_radius * pivot_distance + DISTANCE_TOLERANCE
                )
        cells[np.arange(len(vectors)), home_cells] = True
        masks = [mask.tobytes() for mask in np.packbits(cells, axis=1)]
        return [
            home_cells,
            masks,
            to_list_array(cells.sum(axis=1), np.nonzero(cells)[1]),
        ]

    schema = "home bigint, visits binary, cells array<bigint>"
    assigned = checkpoint_to_parquet(
        with_arrow_columns(
            points, F.col("embedding"), schema, assign_cells, SLICE_COMPONENTS
        ),
        "cells",
    )
    replicas = assigned.withColumn("cell", F.explode("cells")).drop("cells")
    dim = F.size("embedding").cast("bigint")
    is_home = F.col("cell") == F.col("home")
    replicas = replicas.withColumns(
        {"group": dim * MAX_PIVOTS + F.col("cell"), "inner": is_home}
    )
    sizes = replicas.groupBy("group").agg(
        F.ceil(F.count_if(is_home) * F.max(dim) / block_components).alias(
            "inner_blocks"
        ),
        F.ceil(F.count_if(~is_home) * F.max(dim) / block_components).alias(
            "outer_blocks"
        ),
    )
    with_sizes = lookup_join(
        replicas.drop("cell"),
        checkpoint_to_parquet(sizes.filter("inner_blocks > 0"), "cell-sizes"),
        "group",
    )
    return replicate_to_tiles(with_sizes, F.col("digest"))


def _similarity_join_tile(tile: Tile, threshold: float) -> list:
    """Return each linked vector's digest, edge to the smallest id in its tile-local component, and link count."""
    rows, cell = tile.rows, tile.group % MAX_PIVOTS
    unit_vectors = _l2_normalize(rows["embedding"])
    ids, copy_counts, home_cells = (
        rows[name].to_numpy() for name in ("id", "copies", "home")
    )
    cell_masks = np.frombuffer(
        b"".join(rows["visits"].to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(rows), -1)
    link_counts = np.zeros(len(rows), np.int64)

    for start in range(0, tile.left, CHUNK_ROWS):
        right_start = tile.first_partner(start)
        matches = (
            unit_vectors[start : min(start + CHUNK_ROWS, tile.left)]
            @ unit_vectors[right_start:].T
            >= threshold
        )
        left_idx = np.flatnonzero(matches.any(axis=1))
        right_idx = np.flatnonzero(matches.any(axis=0))
        matches = matches[np.ix_(left_idx, right_idx)]
        left_idx = left_idx + start
        right_idx = right_idx + right_start
        # A pair replicated to each other's home cells is compared twice; count it only in the lower-numbered cell.
        is_mutual = np.unpackbits(cell_masks[left_idx], axis=1)[
            :, home_cells[right_idx]
        ].astype(bool)
        matches &= (right_idx > left_idx[:, None]) & ~(
            is_mutual & (home_cells[right_idx] < cell)
        )
        link_counts[left_idx] += matches @ copy_counts[right_idx]
        link_counts[right_idx] += copy_counts[left_idx] @ matches
        for left, linked in zip(left_idx, matches):
            if (tile.classes[right_idx[linked]] != tile.classes[left]).any():
                tile.link(left, right_idx[linked])

    linked = link_counts > 0
    return [
        rows["digest"].filter(linked),
        ids[linked],
        tile.smallest_linked(ids)[linked],
        link_counts[linked],
    ]
