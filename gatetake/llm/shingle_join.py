"""Group near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

Text is split on ASCII whitespace, with A-Z lower-cased. Shingles are compared by their 64-bit hashes.

1. Documents with identical shingle sets are deduplicated into one node before the shuffle.
2. Each node is added to an inverted index under its prefix signatures: single rare shingles, pairs of frequent ones
   and triples of very frequent ones. Length and positional filters prune the posting lists, and nodes left in too
   few lists are dropped.
3. Nodes that share a posting list are bucketed into cells of bounded size. A tile combines one cell's nodes (hosts)
   with a bounded batch of candidates (guests) from cells that share a list with it. Each tile is verified with one
   matrix multiplication and emits a spanning forest, so the list of pairs is never materialised.
4. A large near-duplicate group would still require comparing all pairs of its cells. Nodes in long posting lists
   are therefore first verified only within the cells of two independent bucketings. This connects the group in
   linear time, and cells already known to be connected are never compared with each other.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetake.llm.blocks import map_blocks, text_column, unique_column_name
from gatetake.llm.kernels.arrays import (
    from_binaries,
    mix64,
    sizes_to_offsets,
    ranges,
    roots,
    find_runs,
    to_binaries,
)
from gatetake.llm.kernels.combinations import min_shared_signatures, signatures
from gatetake.llm.kernels.sets import (
    validate_threshold,
    reduce_rows,
    max_match_size,
    meets_overlap_threshold,
    compute_overlap_matrix,
    probe_prefix_length,
    to_sorted_sets,
)
from gatetake.llm.kernels.words import WHITESPACE_LOWER_TABLE, split_words
from gatetake.llm.rarity import (
    HASH_MASK,
    LEVEL_SHIFT,
    PART_RECORDS,
    Rarity,
    estimate_frequency,
    n_parts,
    salt_keys,
)
from gatetake.llm.shuffles import (
    LINKS_SCHEMA,
    Records,
    doc_key,
    shuffle_and_process,
    store,
    text_key,
    with_groups,
)
from gatetake.operators.components import connected_components
from gatetake.operators.frames import union_all
from gatetake.operators.joins import lookup_join
from gatetake.operators.versions import first_per_key

# A node's weight in its cell is 1 + n_shingles / _NODE_SHINGLES.
_NODE_SHINGLES = 1024
_HUBS = 8

# A signature's low bits encode its depth in the prefix; its top byte is the frequency level of its rarest shingle.
_DEPTH_MASK = 31
_SET = ["digest", "check"]
_ROW = "doc_id bigint, text_key bigint, n_shingles bigint, digest bigint, check bigint, signatures binary"
# Each posting list represents `n_signatures` signatures with the same members. A node can only have a match if its
# lists cover at least `n_needed` signatures.
_LISTED = (
    "list bigint, length bigint, is_cut boolean, n_signatures bigint, "
    "node bigint, size bigint, reach bigint, n_needed bigint"
)
_POSTING = {"signature": np.uint64, "node": np.int64, "size": np.int32}


class JoinSettings(NamedTuple):
    """Performance tuning settings for the join. They never affect its result."""

    # Frequency thresholds at which shingles are combined into pairs and triples, respectively.
    class_frequencies: tuple[int, int] = (64, 4096)
    cell_nodes: int = 256
    part_records: int = PART_RECORDS


def _extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return split_words(texts, WHITESPACE_LOWER_TABLE).shingles(width)


def _fingerprint_documents(
    block: pa.RecordBatch,
    rarity: Rarity,
    width: int,
    percent: int,
    class_frequencies: tuple,
) -> tuple:
    offsets, shingles = _extract_shingles(block["text"], width)
    offsets, tokens = to_sorted_sets(offsets, rarity.ranked(shingles))
    frequencies = estimate_frequency(tokens)
    classes = 1 + sum(frequencies >= threshold for threshold in class_frequencies)
    set_ids, hashes, rarest, n_missing = signatures(offsets, tokens, classes, percent)
    depths = (
        n_missing
        * (_DEPTH_MASK + 1)
        // probe_prefix_length(np.diff(offsets), percent)[set_ids]
    )
    packed_signatures = (
        rarest >> LEVEL_SHIFT << LEVEL_SHIFT
        | hashes & (HASH_MASK - _DEPTH_MASK)
        | depths.view(np.uint64)
    )
    packed_signatures = packed_signatures[np.argsort(set_ids, kind="stable")]
    return (
        block["doc_id"],
        block["text_key"],
        np.diff(offsets),
        reduce_rows(np.add, offsets, tokens).view(np.int64),
        reduce_rows(np.add, offsets, mix64(tokens)).view(np.int64),
        to_binaries(
            *to_sorted_sets(
                sizes_to_offsets(np.bincount(set_ids, minlength=len(block))),
                packed_signatures,
            )
        ),
    )


def _build_postings(
    nodes: pa.RecordBatch, part_records: int
) -> tuple[np.ndarray, Records]:
    offsets, signature = from_binaries(nodes["signatures"], np.uint64)
    node, size = (
        np.repeat(nodes[name].to_numpy(), np.diff(offsets))
        for name in ("node", "n_shingles")
    )
    return salt_keys(signature | _DEPTH_MASK, node, part_records), {
        "signature": signature,
        "node": node,
        "size": size,
    }


def _may_have_match(keys: np.ndarray, upper_bounds: np.ndarray) -> np.ndarray:
    """Flag postings that may match another in the same list, with each within the other's size bound.

    Both arrays hold the posting list id in the high 32 bits. In the low 32 bits, the sorted `keys` hold the set size
    and `upper_bounds` holds the size of the largest possible match.
    """
    indices = np.arange(len(keys))
    ends = np.searchsorted(keys, upper_bounds, "right")
    prefix_max = np.append(-1, np.maximum.accumulate(upper_bounds))[
        np.minimum(indices, ends)
    ]
    # Negate the list ids for the reverse scan so that the running maximum resets at each list boundary.
    list_offset = 2 * (keys >> 32 << 32)
    suffix_max = np.append(
        np.maximum.accumulate((upper_bounds - list_offset)[::-1])[::-1],
        np.iinfo(np.int64).min,
    )[1:]
    return (prefix_max >= keys) | (
        (ends > indices + 1) & (suffix_max >= keys - list_offset)
    )


def _find_shared_posting_lists(
    postings: Records, percent: int, part_records: int
) -> tuple:
    """Return `_LISTED` rows for posting lists that contain candidates. Lists with the same members share an id."""
    signature = postings["signature"] | _DEPTH_MASK
    size = postings["size"].astype(np.int64)
    codes = pd.factorize(signature)[0]
    is_split = n_parts(signature, part_records) > 1
    depths = (postings["signature"] & _DEPTH_MASK).view(np.int64)
    n_missing = -(-depths * probe_prefix_length(size, percent) // (_DEPTH_MASK + 1))
    max_size = max_match_size(size, n_missing, percent)
    keys = codes << 32 | size
    upper_bounds = codes << 32 | np.where(is_split, 1 << 31, max_size)
    order = np.flatnonzero((np.bincount(codes)[codes] > 1) | is_split)
    order = order[np.argsort(keys[order])]
    order = order[_may_have_match(keys[order], upper_bounds[order]) | is_split[order]]

    # Start a new list wherever a member's size exceeds all earlier upper bounds. Salted parts pass through intact.
    starts, lengths = find_runs(
        keys[order] > np.append(0, np.maximum.accumulate(upper_bounds[order]))[:-1]
    )
    nodes = postings["node"][order]
    first_indices = order[starts]
    member_hashes = reduce_rows(
        np.add, np.append(starts, len(order)), mix64(nodes.view(np.uint64) + 1)
    )
    list_ids = np.where(
        is_split[first_indices], signature[first_indices], member_hashes
    ).view(np.int64)
    shared = np.flatnonzero((lengths > 1) | is_split[first_indices])
    list_ids, unique_indices, n_signatures = np.unique(
        list_ids[shared], return_index=True, return_counts=True
    )
    starts, lengths = starts[shared[unique_indices]], lengths[shared[unique_indices]]
    list_columns = (
        np.repeat(values, lengths)
        for values in (list_ids, lengths, is_split[order[starts]], n_signatures)
    )
    indices = order[ranges(starts, lengths)]
    return (
        *list_columns,
        postings["node"][indices],
        size[indices],
        max_size[indices],
        min_shared_signatures(size[indices], percent),
    )


def _merge_split_lists(lists: DataFrame) -> DataFrame:
    """Filter the posting lists split by salting and compute their total lengths, since no task saw them in full."""
    group_cols = ["list", "size", "reach"]
    split_lists = lists.where("is_cut").drop("length")
    counts = split_lists.groupBy(*group_cols).count()
    bounds = (
        counts.groupBy("list", "size")
        .max("reach")
        .toDF("same_list", "other_size", "other_reach")
    )
    candidates = counts.join(
        bounds,
        F.expr("list = same_list AND other_size <= reach AND size <= other_reach"),
        "semi",
    )
    lengths = candidates.select(
        *group_cols, F.sum("count").over(Window.partitionBy("list")).alias("length")
    )
    return lists.where("NOT is_cut").unionByName(
        lookup_join(split_lists, lengths, *group_cols, how="inner")
    )


def _build_candidate_lists(
    node_signatures: DataFrame, n_postings: int, percent: int, part_records: int
) -> DataFrame:
    map_fn = partial(_build_postings, part_records=part_records)
    reduce_fn = partial(
        _find_shared_posting_lists, percent=percent, part_records=part_records
    )
    candidates = shuffle_and_process(
        node_signatures, map_fn, _POSTING, n_postings, reduce_fn, _LISTED
    )
    agg_exprs = (
        F.sum("n_signatures").alias("n_signatures"),
        F.max("reach").alias("reach"),
    )
    deduplicated = candidates.groupBy(
        *candidates.drop("n_signatures", "reach").columns
    ).agg(*agg_exprs)
    lists, n_split = store(deduplicated, "lists", F.expr("int(is_cut)"))
    return store(_merge_split_lists(lists), "lists")[0] if n_split else lists


def _verify_tile(tile: pa.Table, width: int, percent: int) -> pa.Table:
    """Return a spanning forest of a tile's similar pairs as (`node`, `reached`) edges, with each node's `n_links`.

    To avoid double counting, `n_links` includes only host-guest pairs, plus host-host pairs in a cell's first tile.
    """
    offsets, shingles = to_sorted_sets(
        *_extract_shingles(tile["text"].combine_chunks(), width)
    )
    sizes = np.diff(offsets)
    nodes, copies, is_host, is_first = (
        tile[name].to_numpy() for name in ("node", "copies", "is_host", "is_first")
    )
    is_similar = meets_overlap_threshold(
        compute_overlap_matrix(offsets, shingles), sizes[:, None] + sizes, percent
    )
    np.fill_diagonal(is_similar, False)
    root_nodes = nodes[roots(len(nodes), *np.nonzero(np.triu(is_similar)))]
    n_links = (
        is_similar & ((is_host[:, None] != is_host) | (is_first[:, None] & is_first))
    ) @ copies
    return pa.table({"node": nodes, "reached": root_nodes, "n_links": n_links}).filter(
        is_similar.any(axis=1)
    )


def _assign_cells(members: DataFrame, cell_nodes: int) -> DataFrame:
    """Add `cell` by hash-partitioning each `family` into enough cells for its total weight (`load`)."""
    with_load = lookup_join(
        members, members.groupBy("family").agg(F.sum("weight").alias("load")), "family"
    )
    bucket = F.pmod(F.xxhash64("family", "node"), F.ceil(F.col("load") / cell_nodes))
    return with_load.withColumn("cell", F.xxhash64("family", bucket))


def _assign_long_list_tiles(members: DataFrame, cell_nodes: int) -> DataFrame:
    """Assign each member of a long posting list to two cells, one for each of its two longest lists.

    Near duplicates may match only their original, so the members with the least unique content (hubs) are replicated
    to every cell of their `family`.
    """
    exploded = members.where("is_crowded").selectExpr(
        "*", "explode(array(home, xxhash64(second_home))) AS family"
    )
    cells = _assign_cells(exploded.select("node", "weight", "family"), cell_nodes)
    ranked = exploded.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY family ORDER BY typicality DESC, node) AS place",
    )
    hubs = (
        cells.select("family", "cell")
        .distinct()
        .join(ranked.where(F.col("place") <= _HUBS), "family")
    )
    assignments = cells.select("cell", "node").union(hubs.select("cell", "node"))
    return assignments.selectExpr(
        "cell AS tile", "node", "true AS is_host", "false AS is_first"
    )


def _find_large_components(edges: DataFrame, cell_nodes: int) -> DataFrame:
    """Return `node` and a hashed component id (`crowd`) for components large enough to get dedicated cells."""
    labels = connected_components(edges.select("node", "reached"))
    large = labels.groupBy("component").count().where(F.col("count") * 4 > cell_nodes)
    return lookup_join(labels, large, "component", how="inner").select(
        "node", F.xxhash64("component").alias("crowd")
    )


def _assign_cells_and_units(members: DataFrame, cell_nodes: int) -> DataFrame:
    """Assign each member a `cell` and `unit`. A unit is all cells of a large component (`crowd`), or one other cell."""
    keyed = members.selectExpr(
        "node", "weight", "crowd", "coalesce(crowd, home) AS family"
    )
    return _assign_cells(keyed, cell_nodes).selectExpr(
        "node", "weight", "load", "cell", "coalesce(crowd, cell) AS unit"
    )


def _remaining_tiles(placed: DataFrame, lists: DataFrame, cell_nodes: int) -> DataFrame:
    """Build the tiles that compare units sharing a posting list.

    Nodes of the unit with the lower `load` are replicated as guests to each cell of the other unit. A cell without
    guests forms its own tile, unless it belongs to a large component that is already connected.
    """
    units = (
        lookup_join(lists, placed, "node", how="inner")
        .select("list", "load", "unit")
        .distinct()
    )
    unit_pairs = (
        units.join(units.toDF("list", "host_load", "host"), "list")
        .where("load < host_load OR (load = host_load AND unit < host)")
        .select("unit", "host")
        .distinct()
    )
    target_cells = unit_pairs.join(
        placed.selectExpr("unit AS host", "cell AS family").distinct(), "host"
    )
    guests, _ = store(
        _assign_cells(
            placed.join(target_cells, "unit").select("node", "weight", "family"),
            cell_nodes,
        ),
        "guests",
    )
    is_first = "row_number() OVER (PARTITION BY family ORDER BY cell) = 1 AS is_first"
    tiles = (
        guests.select("family", "cell")
        .distinct()
        .selectExpr("family", "cell AS tile", is_first)
    )
    return (
        placed.join(tiles.withColumnRenamed("family", "cell"), "cell", "left")
        .where("tile IS NOT NULL OR unit = cell")
        .selectExpr(
            "ifnull(tile, cell) AS tile",
            "node",
            "true AS is_host",
            "ifnull(is_first, true) AS is_first",
        )
        .union(
            guests.selectExpr("cell", "node", "false AS is_host", "false AS is_first")
        )
    )


def _find_candidate_members(
    nodes: DataFrame, lists: DataFrame, texts: DataFrame, cell_nodes: int
) -> DataFrame:
    """Return the nodes that share enough signatures, with their two longest posting lists and their text."""
    longest_lists = F.slice(
        F.sort_array(F.collect_set(F.struct("length", "list")), asc=False), 1, 2
    )
    # Nodes with fewer rare shingles hit a long list earlier in their prefix, so their size bound (`reach`) is higher.
    typicality = F.max(F.when(F.col("length") > cell_nodes, F.expr("reach / size")))
    has_enough_signatures = F.expr("sum(n_signatures) >= min(n_needed) AS has_enough")
    node_stats = lists.groupBy("node").agg(
        longest_lists.alias("homes"),
        typicality.alias("typicality"),
        has_enough_signatures,
    )
    candidates = nodes.join(node_stats.where("has_enough"), "node").select(
        "doc_key",
        "text_key",
        "node",
        "copies",
        "typicality",
        (1 + F.col("n_shingles") / _NODE_SHINGLES).alias("weight"),
        (F.col("homes")[0]["length"] > cell_nodes).alias("is_crowded"),
        F.col("homes")[0]["list"].alias("home"),
        F.element_at("homes", -1)["list"].alias("second_home"),
    )
    with_texts = lookup_join(
        texts.select(doc_key(), "text_key", "text"),
        candidates,
        "doc_key",
        "text_key",
        how="inner",
    )
    return first_per_key(with_texts, ["node"], [F.col("doc_key")]).drop(
        "doc_key", "text_key"
    )


def _find_similarity_edges(
    members: DataFrame,
    lists: DataFrame,
    precluster: bool,
    width: int,
    percent: int,
    cell_nodes: int,
) -> DataFrame:
    """Return the `_verify_tile` edges, which have the same connected components as the full similarity graph."""

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        grouped = lookup_join(
            tiles, members.select("node", "copies", "text"), "node"
        ).groupBy("tile")
        return store(
            grouped.applyInArrow(
                lambda tile: _verify_tile(tile, width, percent), LINKS_SCHEMA
            ),
            "links",
        )[0]

    edge_dfs = []
    labelled = members.withColumn("crowd", F.lit(None).cast("bigint"))
    if precluster:
        edge_dfs.append(verify_tiles(_assign_long_list_tiles(members, cell_nodes)))
        labelled = members.join(
            _find_large_components(edge_dfs[0], cell_nodes), "node", "left"
        )
    assignments, _ = store(_assign_cells_and_units(labelled, cell_nodes), "cells")
    return union_all(
        [*edge_dfs, verify_tiles(_remaining_tiles(assignments, lists, cell_nodes))]
    )


def _assign_duplicate_groups(
    docs: DataFrame, width: int, percent: int, count_links: bool, plan: JoinSettings
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `n_links` (if counted) and `leader`, the first row of its group."""
    validate_threshold(percent)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_key(), text_column())
    rarity = Rarity.count(texts, lambda block: _extract_shingles(block, width)[1])
    fingerprint_block = partial(
        _fingerprint_documents,
        rarity=rarity,
        width=width,
        percent=percent,
        class_frequencies=plan.class_frequencies,
    )
    fingerprints = map_blocks(texts, fingerprint_block, _ROW).withColumn(
        "node", F.monotonically_increasing_id()
    )
    shingled, n_postings = store(fingerprints, "shingled", F.length("signatures") / 8)
    first_row = F.min(
        F.struct(doc_key(), "text_key", "doc_id", "node", "n_shingles")
    ).alias("first")
    distinct_sets = (
        shingled.where("n_shingles > 0")
        .groupBy(*_SET)
        .agg(first_row, F.count("*").alias("copies"))
    )
    nodes, _ = store(distinct_sets.select(*_SET, "first.*", "copies"), "nodes")

    node_signatures = shingled.select("node", "n_shingles", "signatures").join(
        nodes, "node", "left_semi"
    )
    lists = _build_candidate_lists(
        node_signatures, n_postings, percent, plan.part_records
    )
    members, n_long_list_nodes = store(
        _find_candidate_members(nodes, lists, texts, plan.cell_nodes),
        "members",
        F.expr("int(is_crowded)"),
    )
    edges = _find_similarity_edges(
        members,
        lists,
        n_long_list_nodes > 0 and not count_links,
        width,
        percent,
        plan.cell_nodes,
    )
    sort_key = F.struct(doc_key(), "text_key", "doc_id")
    groups = with_groups(nodes, edges, sort_key).select(*_SET, "leader", "n_links")
    return (
        lookup_join(shingled, groups, *_SET)
        .withColumn("leader", F.coalesce("leader", sort_key))
        .fillna({"n_links": 0})
    )


def group_by_shingle_similarity(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = False,
    plan: JoinSettings = JoinSettings(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in each row's connected component.

    Each document is represented by its set of `width`-word shingles; one with fewer words is a single shingle. Two
    documents are linked when their Jaccard similarity is at least `percent` % (inclusive). `count_links` adds
    `n_links`, the number of other rows linked to each row. This requires verifying every pair within a
    near-duplicate group, which takes quadratic time.

    Null, empty and blank texts have no shingles or links, and long texts are not truncated. Each row is compared by
    its own text, even if its id is null or duplicated; a group with only null ids has a null `component_id`. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    columns = [
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        *["n_links"] * count_links,
    ]
    return _assign_duplicate_groups(docs, width, percent, count_links, plan).selectExpr(
        *columns
    )


def deduplicate_documents(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each `group_by_shingle_similarity` group, with all its columns.

    If rows tie, or have the same id and text, exactly one is kept.
    """
    grouped = _assign_duplicate_groups(
        docs, width, percent, count_links=False, plan=JoinSettings()
    )
    *join_keys, row_num_col = (
        unique_column_name(docs, name) for name in ("doc_key", "text_key", "copy")
    )
    leader_keys = (
        grouped.select("leader.doc_key", "leader.text_key").distinct().toDF(*join_keys)
    )
    keyed = docs.withColumns(dict(zip(join_keys, (doc_key(), text_key()))))
    deduplicated = keyed.withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)),
    ).where(F.col(row_num_col) == 1)
    return deduplicated.join(leader_keys, join_keys, "left_semi").drop(
        *join_keys, row_num_col
    )
