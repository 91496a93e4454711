"""Near-duplicate detection for embeddings: filter candidates with binary codes, then verify in double precision.

1. Identical vectors are deduplicated into one node with a copy count before the shuffle.
2. Random-hyperplane locality-sensitive hashing (LSH) assigns each node to one bucket per band. The expected bucket
   size stays stable as the table grows, and the number of bands is derived from the target recall.
3. Only the codes are shuffled to the buckets. A pair is a candidate if the upper confidence bound of its estimated
   cosine similarity reaches the threshold. Full vectors are fetched only for nodes in candidate pairs.
4. Each candidate pair is verified exactly in the first band where it collides. A tile returns edge counts and a
   spanning forest rather than the pairs themselves.

Oversized buckets are split into parts, and a tile is a pair of parts. A dense cluster would produce many tiles, so
nodes within half the threshold angle of its centroid form a clique. They are all linked by the triangle inequality
and are never compared with each other.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetake.llm.blocks import arrow_schema, to_record_batch
from gatetake.llm.kernels.arrays import from_binaries, roots, to_binaries, to_lists
from gatetake.llm.kernels.binary_codes import Quantiser
from gatetake.llm.shuffles import LINKS_SCHEMA, store, with_groups
from gatetake.operators.joins import lookup_join

BUCKET_NODES = 256
PART_NODES = 512
MAX_CLIQUES = 256

_MIN_BAND_BITS = 4
_DIGEST_COLUMNS = ["digest", "check"]
_CODE_COLUMNS = ["dimension", "codes", "factors"]
_TILE_KEYS = ["band", "bucket", "low", "high"]
_ENCODED_SCHEMA = (
    "node bigint, dimension int, codes binary, factors binary, buckets array<bigint>"
)


def _binary_to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type, *shape: int
) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return from_binaries(rows, dtype)[1].reshape(len(rows), *shape, -1)


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binaries(np.arange(len(matrix) + 1) * matrix[0].size, matrix.ravel())


def _normalize_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension in double precision, scaling first to avoid overflow when squaring."""
    vectors = (
        pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        dimensions = batch["dimension"].to_numpy()
        for dimension in np.unique(dimensions).tolist():
            yield dimension, batch.filter(dimensions == dimension)


@dataclass(frozen=True)
class _SimilaritySearch:
    """Configuration and executor-side logic for a similarity search."""

    threshold: float
    confidence: float
    band_bits: int
    n_bands: int
    seed: int
    quantisers: dict[int, Quantiser] = field(default_factory=dict)

    def quantiser(self, dimension: int) -> Quantiser:
        if dimension not in self.quantisers:
            self.quantisers[dimension] = Quantiser(dimension, self.seed)
        return self.quantisers[dimension]

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for dimension, batch in _split_by_dimension(batches):
            unit_vectors = _normalize_vectors(batch["vector"])
            rng = np.random.default_rng([self.seed, dimension, 1])
            sign_bits = (
                unit_vectors
                @ rng.standard_normal((self.n_bands, dimension, self.band_bits))
                >= 0
            )
            # Add a random offset per band and dimension to avoid bucket key collisions between them.
            keys = (sign_bits @ (1 << np.arange(self.band_bits))).T + rng.integers(
                1 << 62, size=self.n_bands
            )
            buckets = to_lists(np.arange(len(batch) + 1) * self.n_bands, keys.ravel())
            yield batch["node"], batch["dimension"], *map(
                _matrix_to_binary, self.quantiser(dimension).encode(unit_vectors)
            ), buckets

    def _undecided(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices of the candidate pairs in a tile. The node with the lower id uses its first code."""
        quantiser = self.quantiser(tile["dimension"][0].as_py())
        codes = _binary_to_matrix(tile["codes"], np.uint8, 2)
        factors = _binary_to_matrix(tile["factors"], np.float32)
        margin = self.confidence * quantiser.deviation(factors, factors, self.threshold)
        is_candidate = (
            quantiser.estimate((codes, factors), (codes, factors)) + margin
            >= self.threshold
        )
        nodes = tile["node"].to_numpy()
        parts = tile["part"].to_numpy()
        in_tile = (parts[:, None] != parts) | (tile["low"][0] == tile["high"][0])
        return np.nonzero(is_candidate & in_tile & (nodes[:, None] < nodes))

    def screen(self, tile: pa.Table) -> pa.Table:
        return tile.select([*_TILE_KEYS, "part", "node"]).take(
            np.union1d(*self._undecided(tile))
        )

    def confirm(self, tile: pa.Table) -> pa.Table:
        left, right = self._undecided(tile)
        buckets = (
            tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        for previous_buckets in buckets.T[: tile["band"][0].as_py()]:
            is_new = previous_buckets[left] != previous_buckets[right]
            left, right = left[is_new], right[is_new]
        unit_vectors = _normalize_vectors(tile["vector"])
        (rows, row_inverse), (cols, col_inverse) = (
            np.unique(side, return_inverse=True) for side in (left, right)
        )
        is_match = (unit_vectors[rows] @ unit_vectors[cols].T)[
            row_inverse, col_inverse
        ] >= self.threshold
        left, right, nodes, copies = (
            left[is_match],
            right[is_match],
            tile["node"].to_numpy(),
            tile["copies"].to_numpy(),
        )
        n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        root_nodes = nodes[roots(len(tile), left, right)]
        return pa.table(
            {"node": nodes, "reached": root_nodes, "n_links": n_links.astype(np.int64)}
        ).filter(n_links > 0)


def _sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for dimension, batch in _split_by_dimension(batches):
        buckets = batch["bucket"].to_numpy()
        unit_vectors = _normalize_vectors(batch["vector"])
        for bucket in np.unique(buckets):
            total = unit_vectors[buckets == bucket].sum(axis=0)
            yield pa.record_batch(
                {
                    "bucket": np.full(dimension, bucket),
                    "place": np.arange(dimension),
                    "total": total,
                }
            )


def _compute_centroids(
    encoded_nodes: DataFrame, nodes: DataFrame, part_nodes: int
) -> list[np.ndarray]:
    """Return unnormalized centroids of the oversized buckets in the first band, largest bucket first."""
    node_buckets = encoded_nodes.select("node", F.col("buckets")[0].alias("bucket"))
    oversized = (
        node_buckets.groupBy("bucket").count().filter(F.col("count") > part_nodes)
    )
    top_buckets = [
        row.bucket
        for row in oversized.orderBy(F.desc("count"), "bucket").take(MAX_CLIQUES)
    ]
    if not top_buckets:
        return []
    members = (
        node_buckets.filter(F.col("bucket").isin(top_buckets))
        .join(nodes, "node")
        .select("bucket", "dimension", "vector")
    )
    sums = members.mapInArrow(
        _sum_unit_vectors, "bucket bigint, place bigint, total double"
    ).groupBy("bucket", "place")
    ordered_totals = F.sort_array(F.collect_list(F.struct("place", "total")))["total"]
    totals = dict(
        sums.agg(F.sum("total").alias("total"))
        .groupBy("bucket")
        .agg(ordered_totals)
        .collect()
    )
    return [np.array(totals[bucket]) for bucket in top_buckets]


def _assign_cliques(
    nodes: DataFrame, centroids: list[np.ndarray], threshold: float
) -> DataFrame:
    """Return nodes within half the threshold angle of a centroid. `clique` is the first match's 1-based index."""
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension, batch in _split_by_dimension(batches):
            unit_vectors = _normalize_vectors(batch["vector"])
            cliques = np.zeros(len(batch), np.int64)
            for index, centroid in enumerate(centroids, start=1):
                if len(centroid) == dimension:
                    cliques[
                        (cliques == 0)
                        & (
                            unit_vectors @ centroid
                            > min_cosine * np.linalg.norm(centroid)
                        )
                    ] = index
            yield batch.select(["node", "copies"]).append_column(
                "clique", pa.array(cliques)
            ).filter(cliques > 0)

    members = nodes.mapInArrow(assign, "node bigint, copies bigint, clique bigint")
    return store(members, "cliques")[0] if centroids else members.limit(0)


def _assign_tiles(
    encoded_nodes: DataFrame, cliques: DataFrame, part_nodes: int
) -> DataFrame:
    """Replicate each node's codes once per bucket part that it must be compared against.

    Each part contains nodes from a single clique, where clique 0 means unassigned. Most buckets have a single part,
    made up of unassigned nodes.
    """
    labeled_nodes = encoded_nodes.join(cliques, "node", "left").fillna({"clique": 0})
    entries = labeled_nodes.select(
        "node",
        "clique",
        *_CODE_COLUMNS,
        F.posexplode("buckets").alias("band", "bucket"),
    )
    layouts = (
        entries.groupBy("bucket", "clique")
        .agg(F.ceil(F.count("*") / part_nodes).alias("n_parts"))
        .groupBy("bucket")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("clique", "n_parts"))).alias(
                "layout"
            )
        )
        .filter("size(layout) > 1 OR NOT layout[0] <=> 1")
    )
    return (
        lookup_join(entries, store(layouts, "layouts")[0], "bucket")
        .withColumn("layout", F.expr("ifnull(layout, map(0L, 1L))"))
        .selectExpr(
            "*",
            "shiftleft(clique, 32) + pmod(xxhash64(node), layout[clique]) AS part",
            "explode(layout)",
        )
        .filter("clique = 0 OR key <> clique")
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(shiftleft(key, 32), shiftleft(key, 32) + value - 1))"
            ),
        )
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .select(*_TILE_KEYS, "part", "node", *_CODE_COLUMNS)
    )


def _find_similarity_edges(
    nodes: DataFrame, search: _SimilaritySearch, part_nodes: int
) -> DataFrame:
    """Return edges (`node`, `reached`, `n_links`) that span the connected components.

    `n_links` is a partial count and must be summed per node.
    """
    schema = arrow_schema(_ENCODED_SCHEMA)
    vectors = nodes.select("node", "copies", "dimension", "vector")
    encoded = vectors.mapInArrow(
        lambda batches: (
            to_record_batch(columns, schema) for columns in search.encode(batches)
        ),
        _ENCODED_SCHEMA,
    )
    encoded_nodes, _ = store(encoded, "codes")
    cliques = _assign_cliques(
        vectors,
        _compute_centroids(encoded_nodes, vectors, part_nodes),
        search.threshold,
    )

    tiles = _assign_tiles(encoded_nodes, cliques, part_nodes)
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: search.screen(tile), tiles.drop(*_CODE_COLUMNS).schema
    )
    candidate_vectors = lookup_join(
        store(candidates, "undecided")[0],
        encoded_nodes.join(vectors.drop("dimension"), "node"),
        "node",
    )
    edges, _ = store(
        candidate_vectors.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: search.confirm(tile), LINKS_SCHEMA
        ),
        "links",
    )

    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("reached"), F.sum("copies").alias("total")
    )
    return edges.union(
        cliques.join(F.broadcast(totals), "clique").selectExpr(
            "node", "reached", "total - copies"
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    confidence: float = 4.5,
    seed: int = 0,
    bucket_nodes: int = BUCKET_NODES,
    part_nodes: int = PART_NODES,
) -> DataFrame:
    """Cluster rows (`vec_id`, `embedding`), linking only pairs with a cosine similarity of at least `threshold`.

    Returns `vec_id`, `n_links`, `component_id` (the smallest id in the connected component) and `kept` (whether the
    row has that id) for each row. A pair exactly at the threshold shares a bucket with probability `recall`, and
    more similar pairs are more likely to. A pair is pruned when its estimated similarity is more than `confidence`
    standard deviations below the threshold.

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, are never linked. Neither
    are vectors of different dimensions. Each row is compared by its own vector, even if its id is null or
    duplicated, so duplicate rows link to each other. Other columns are ignored. Empty input gives an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.when(_is_finite_nonzero(vector), vector).alias("vector"),
    )
    df = df.withColumns(
        {name: F.xxhash64(F.lit(name), "vector") for name in _DIGEST_COLUMNS}
    )
    grouped = df.filter("vector IS NOT NULL").groupBy(
        "vector", F.size("vector").alias("dimension"), *_DIGEST_COLUMNS
    )
    unique_vectors = grouped.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes, n_nodes = store(
        unique_vectors.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    band_bits = max(_MIN_BAND_BITS, (n_nodes // bucket_nodes).bit_length())
    collision_probability = (1 - math.acos(threshold) / math.pi) ** band_bits
    n_bands = math.ceil(math.log1p(-recall) / math.log1p(-collision_probability))
    edges = _find_similarity_edges(
        nodes,
        _SimilaritySearch(threshold, confidence, band_bits, n_bands, seed),
        part_nodes,
    )
    components = with_groups(nodes.drop("vector"), edges, F.col("first_id"))
    return lookup_join(df, components, *_DIGEST_COLUMNS).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "vec_id <=> coalesce(leader, vec_id) AS kept",
    )
