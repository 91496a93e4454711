"""Corpus-wide removal of duplicate and near-duplicate lines, using an exact set-similarity join.

Each line is treated as a set of words, split on ASCII whitespace with A-Z lowercased. Lines are ordered by `doc_id`
and then by line number. A line is removed if its Jaccard similarity to any earlier line, retained or not, meets the
threshold. The join follows Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008):

1. Identical sets are deduplicated to their first line before the shuffle, so boilerplate does not create hot keys.
2. Words are ordered by rarity, and each line is added to the posting lists of the words in its prefix.
3. Within a posting list, the length and positional filters prune candidates, and a 128-bit parity bitmap bounds the
   number of differing words (Sandes, Teodoro and Melo, 2020). The best earlier candidate is selected for each line.
4. These candidates are verified on the actual words. One match confirms a duplicate, so a large near-duplicate cluster
   costs one comparison per line. Only unresolved lines are then verified against all their candidates.
"""

from functools import partial
from itertools import count
from string import whitespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetake.llm.blocks import map_blocks, text_column, unique_column_name
from gatetake.llm.expressions import let, lower_ascii
from gatetake.llm.kernels.arrays import (
    flag_run_starts,
    from_binaries,
    mix64,
    sizes_to_offsets,
    parent_indices,
    ranges,
    find_runs,
    to_binaries,
)
from gatetake.llm.kernels.sets import (
    validate_threshold,
    passes_difference_filter,
    reduce_rows,
    max_match_size,
    meets_overlap_threshold,
    probe_prefix_length,
    to_sorted_sets,
)
from gatetake.llm.kernels.words import WHITESPACE_LOWER_TABLE, split_words
from gatetake.llm.rarity import PART_RECORDS, Rarity, n_parts, salt_keys
from gatetake.llm.shuffles import Records, doc_key, shuffle_and_process, store, text_key
from gatetake.operators.joins import lookup_join

_LINE = "doc_key bigint, text_key bigint, line_no int, size int, digest bigint, low bigint, high bigint, prefix binary"
_POSTING = {
    "token": np.uint64,
    "position": np.int32,
    "doc_key": np.int64,
    "line_no": np.int32,
    "line": np.int64,
    "size": np.int32,
    "low": np.int64,
    "high": np.int64,
}
_SCREENED = (
    "token bigint, position bigint, doc_key bigint, line_no int, line bigint, size bigint, low bigint, high bigint, "
    "parts bigint, is_open boolean, proposed bigint, n_differing bigint"
)
_ORDER = ("doc_key", "line_no", "line")

# A line with this many candidates in a posting list belongs to a large cluster, so its scan stops early.
_ENOUGH_PARTNERS = 16


def _fingerprint_lines(block: pa.RecordBatch, rarity: Rarity, percent: int) -> tuple:
    lines = pc.split_pattern(block["text"].cast(pa.binary()).fill_null(b""), b"\n")
    n_lines = lines.value_lengths().to_numpy()
    words = split_words(lines.flatten(), WHITESPACE_LOWER_TABLE)
    offsets, tokens = to_sorted_sets(words.offsets, rarity.ranked(words.hashes()))
    nonempty = np.flatnonzero(np.diff(offsets))
    offsets = np.append(offsets[nonempty], len(tokens))
    doc_indices = parent_indices(n_lines)[nonempty]
    bits = 1 << (tokens & 63)
    high = reduce_rows(np.bitwise_xor, offsets, bits * (tokens >> 6 & 1))
    prefix_sizes = probe_prefix_length(np.diff(offsets), percent)
    return (
        block["doc_key"].take(doc_indices),
        block["text_key"].take(doc_indices),
        ranges(0, n_lines)[nonempty],
        np.diff(offsets),
        reduce_rows(np.add, offsets, mix64(tokens)).view(np.int64),
        (reduce_rows(np.bitwise_xor, offsets, bits) ^ high).view(np.int64),
        high.view(np.int64),
        to_binaries(
            sizes_to_offsets(prefix_sizes), tokens[ranges(offsets[:-1], prefix_sizes)]
        ),
    )


def _distinct_lines(texts: DataFrame, percent: int) -> DataFrame:
    """Return the first line for each distinct word set, with a unique `line` id."""
    rarity = Rarity.count(
        texts, lambda block: split_words(block, WHITESPACE_LOWER_TABLE).hashes()
    )
    lines = map_blocks(
        texts, partial(_fingerprint_lines, rarity=rarity, percent=percent), _LINE
    )
    first_line = F.min(
        F.struct("doc_key", "line_no", "text_key", "size", "prefix")
    ).alias("first")
    distinct_df = lines.groupBy("digest", "low", "high").agg(first_line)
    return distinct_df.select(
        "first.*", "low", "high", F.monotonically_increasing_id().alias("line")
    )


def _build_postings(
    lines: pa.RecordBatch, part_records: int
) -> tuple[np.ndarray, Records]:
    offsets, tokens = from_binaries(lines["prefix"], np.uint64)
    sizes = np.diff(offsets)
    postings = {
        name: np.repeat(lines[name].to_numpy(), sizes)
        for name in _POSTING.keys() & lines.schema.names
    }
    return salt_keys(tokens, postings["line"], part_records), {
        **postings,
        "token": tokens,
        "position": ranges(0, sizes),
    }


def _argsort_postings(postings: Records, keys: np.ndarray) -> np.ndarray:
    """Argsort by `keys`. Large ties use corpus order, so every line in a cluster but the first finds an earlier one."""
    order = np.argsort(keys)
    _, lengths = find_runs(flag_run_starts(keys[order]))
    in_long_run = np.repeat(lengths > _ENOUGH_PARTNERS, lengths)
    tied = order[in_long_run]
    order[in_long_run] = tied[
        np.lexsort((postings["line_no"][tied], postings["doc_key"][tied], keys[tied]))
    ]
    return order


def _filter_postings(postings: Records, percent: int, part_records: int) -> tuple:
    """Return postings that could be part of a match. `is_open` flags those that may match an earlier line in the list."""
    list_keys = pd.factorize(postings["token"])[0] << 32
    order = _argsort_postings(postings, list_keys | postings["size"])
    postings, list_keys = {
        name: values[order] for name, values in postings.items()
    }, list_keys[order]
    size, (low, high) = postings["size"].astype(np.int64), (
        postings[name].view(np.uint64) for name in ("low", "high")
    )
    suffix_size = size - postings["position"]
    indices = np.arange(len(order))

    # Posting lists are sorted by size, so the length and positional filters limit each scan to a window of successors.
    window_end = np.searchsorted(
        list_keys | size,
        list_keys | max_match_size(size, postings["position"], percent),
        "right",
    )
    active = np.flatnonzero(window_end > indices + 1)
    n_candidates = np.zeros(len(order), np.int64)
    pairs = []
    for step in count(1):
        other = active + step
        total_size = size[active] + size[other]
        n_differing = np.bitwise_count(low[active] ^ low[other]) + np.bitwise_count(
            high[active] ^ high[other]
        )
        n_differing = n_differing.astype(np.int64)
        is_candidate = passes_difference_filter(
            n_differing, total_size, percent
        ) & meets_overlap_threshold(suffix_size[other], total_size, percent)
        pairs.append(
            (active[is_candidate], other[is_candidate], n_differing[is_candidate])
        )
        n_candidates[active[is_candidate]] += 1
        active = active[
            (other + 1 < window_end[active]) & (n_candidates[active] < _ENOUGH_PARTNERS)
        ]
        if not len(active):
            break

    # Windows that stopped early and lists split by salting were not fully scanned, so all their postings stay open.
    stopped_early = np.flatnonzero(n_candidates >= _ENOUGH_PARTNERS)
    parts = n_parts(postings["token"], part_records)
    open_until = np.zeros(len(order), np.int64)
    open_until[stopped_early] = window_end[stopped_early]
    is_open = (np.maximum.accumulate(open_until) > indices) | (parts > 1)

    smaller, larger, n_differing = map(np.concatenate, zip(*pairs))
    smaller_first = np.zeros(len(smaller), bool)
    for values in (postings[name] for name in reversed(_ORDER)):
        smaller_first = np.where(
            values[smaller] == values[larger],
            smaller_first,
            values[smaller] < values[larger],
        )
    earlier = np.where(smaller_first, smaller, larger)
    later = np.where(smaller_first, larger, smaller)
    no_candidate = np.iinfo(np.int64).max
    best = np.full(len(order), no_candidate)
    np.minimum.at(best, later, n_differing * len(order) + earlier)
    is_open[later] = True

    selected = np.union1d(np.flatnonzero(is_open), earlier)
    best_candidates = pa.array(
        postings["line"][best[selected] % len(order)],
        mask=best[selected] == no_candidate,
    )
    postings["token"] = postings["token"].view(np.int64)
    return (
        *(postings[name][selected] for name in _POSTING),
        parts[selected],
        is_open[selected],
        best_candidates,
        best[selected] // len(order),
    )


def _find_candidate_pairs(
    probes: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Return every (`line`, `earlier`) pair that passes the filters.

    Each probe is first expanded to the sizes and positions in its posting list that pass the length and positional
    filters. These are part of the join key, so it only joins to eligible postings, across all salted parts of the list.
    """
    join_keys = ["token", "other_size", "other_position"]
    y = postings.selectExpr(
        "*",
        "size other_size",
        "position other_position",
        "pmod(xxhash64(line), parts) part",
    )
    max_overlap = F.expr("least(size - position, other_size - other_position)")
    total_size = F.expr("size + other_size")
    x = probes.join(y.select(*join_keys).distinct(), "token").where(
        meets_overlap_threshold(max_overlap, total_size, percent)
    )
    n_differing = F.expr("bit_count(x.low ^ y.low) + bit_count(x.high ^ y.high)")
    return (
        x.selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
        .alias("x")
        .join(y.alias("y"), [*join_keys, "part"])
        .where(
            passes_difference_filter(n_differing, F.expr("x.size + y.size"), percent)
        )
        .where(
            F.struct(*(f"y.{name}" for name in _ORDER))
            < F.struct(*(f"x.{name}" for name in _ORDER))
        )
        .selectExpr("x.line", "y.line AS earlier")
        .distinct()
    )


def _get_line_words(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each `line` in its source document and return its distinct `words`."""
    lines_by_doc = lines.groupBy("doc_key", "text_key").agg(
        F.collect_list(F.struct("line", "line_no")).alias("wanted")
    )
    line_texts = (
        lookup_join(texts, lines_by_doc, "doc_key", "text_key", how="inner")
        .select("wanted", F.explode(F.array(F.split("text", "\n"))).alias("lines"))
        .selectExpr(
            "inline(transform(wanted, one -> struct(one.line, lines[one.line_no] AS text)))"
        )
        .dropDuplicates(["line"])
    )
    words = F.regexp_extract_all(lower_ascii("text"), F.lit(r"\S+"), 0)
    return line_texts.select(
        "line", F.array_join(F.array_distinct(words), " ").alias("words")
    )


def _verified(pairs: DataFrame, words: DataFrame, percent: int) -> DataFrame:
    """Return each `line` whose exact Jaccard similarity to one of its `earlier` candidates meets the threshold."""
    joined_df = lookup_join(
        lookup_join(pairs, words, "line"),
        words.toDF("earlier", "earlier_words"),
        "earlier",
    )
    line_words = F.split("words", " ")
    earlier_words = F.split("earlier_words", " ")
    overlap = F.size(F.array_intersect(line_words, earlier_words))
    total_size = F.size(line_words) + F.size(earlier_words)
    return (
        joined_df.where(
            meets_overlap_threshold(
                overlap.cast("bigint"), total_size.cast("bigint"), percent
            )
        )
        .select("line")
        .distinct()
    )


def _find_retained_lines(
    texts: DataFrame, percent: int, part_records: int
) -> DataFrame:
    """Return the line numbers of the retained non-blank lines for each `doc_key` and `text_key`."""
    lines, n_postings = store(
        _distinct_lines(texts, percent), "lines", F.length("prefix") / 8
    )
    build_fn = partial(_build_postings, part_records=part_records)
    filter_fn = partial(_filter_postings, percent=percent, part_records=part_records)
    postings, _ = store(
        shuffle_and_process(
            lines.drop("text_key"), build_fn, _POSTING, n_postings, filter_fn, _SCREENED
        ),
        "postings",
    )
    candidate_lines = lines.join(
        postings.select("line").distinct(), "line", "left_semi"
    )
    words, _ = store(_get_line_words(candidate_lines, texts), "line-words")

    best_candidate = F.min_by("proposed", "n_differing").alias("earlier")
    best_pairs = (
        postings.where("proposed IS NOT NULL").groupBy("line").agg(best_candidate)
    )
    first_pass_duplicates, _ = store(_verified(best_pairs, words, percent), "settled")
    probes = postings.where("is_open").join(first_pass_duplicates, "line", "left_anti")
    second_pass_duplicates, _ = store(
        _verified(_find_candidate_pairs(probes, postings, percent), words, percent),
        "settled",
    )
    retained_lines = lines.join(
        first_pass_duplicates.union(second_pass_duplicates), "line", "left_anti"
    )
    return retained_lines.groupBy("doc_key", "text_key").agg(
        F.collect_list("line_no").alias("surviving")
    )


def _rebuild_text(lines: Column, retained_line_nos: Column) -> Column:
    def build_result(output_line_nos: Column) -> Column:
        return F.struct(
            F.array_join(
                F.transform(output_line_nos, lambda line_no: F.get(lines, line_no)),
                "\n",
            ).alias("text"),
            F.size(retained_line_nos).alias("n_kept"),
            F.coalesce(
                F.array_size(lines) - F.array_size(output_line_nos), F.lit(0)
            ).alias("n_removed"),
        )

    blank_line_nos = F.transform(
        lines,
        lambda line, line_no: F.when(F.ltrim(line, F.lit(whitespace)) == "", line_no),
    )
    return let(
        F.sort_array(F.concat(F.array_compact(blank_line_nos), retained_line_nos)),
        build_result,
    )


def _with_deduplicated_text(
    docs: DataFrame, percent: int, part_records: int
) -> tuple[DataFrame, str]:
    """Add a (`text`, `n_kept`, `n_removed`) struct column and return the DataFrame and that column's name."""
    validate_threshold(percent)
    retained_lines = _find_retained_lines(
        docs.select(doc_key(), text_key(), text_column()), percent, part_records
    )
    *join_keys, line_nos_col, result_col = (
        unique_column_name(docs, name) for name in (*retained_lines.columns, "result")
    )
    keyed_df = docs.withColumns(dict(zip(join_keys, (doc_key(), text_key()))))
    joined_df = lookup_join(
        keyed_df, retained_lines.toDF(*join_keys, line_nos_col), *join_keys
    )
    retained_line_nos = F.coalesce(line_nos_col, F.array().cast("array<int>"))
    result = let(
        F.split(text_column(), "\n"),
        lambda lines: _rebuild_text(lines, retained_line_nos),
    )
    # Wrap the expression in a generator so that a downstream filter on the result does not recompute it.
    return (
        joined_df.withColumn(result_col, F.explode_outer(F.array(result))).drop(
            *join_keys, line_nos_col
        ),
        result_col,
    )


def dedup_lines(
    docs: DataFrame, percent: int = 80, part_records: int = PART_RECORDS
) -> DataFrame:
    """Return `doc_id`, the `text` without duplicate lines, and the counts of non-blank lines kept and removed.

    Lines are split on line feeds and may be any length. Blank lines are always kept, so null and empty texts are
    returned unchanged.

    Rows with a null id are ordered last. Rows with the same id and text are treated as one document and get the same
    result. Rows with the same id but different texts are ordered by line number; if two similar lines tie, one is kept.
    Other columns are ignored, and empty input produces empty output. `part_records` only affects the execution plan.
    """
    deduped_df, result_col = _with_deduplicated_text(
        docs.select("doc_id", "text"), percent, part_records
    )
    return deduped_df.select("doc_id", f"{result_col}.*")


def remove_duplicate_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, preserving other columns. Drop documents that lose all their words."""
    deduped_df, result_col = _with_deduplicated_text(docs, percent, PART_RECORDS)
    result = F.col(result_col)
    filtered_df = deduped_df.where((result["n_kept"] > 0) | (result["n_removed"] == 0))
    return filtered_df.withColumn("text", result["text"]).drop(result_col)
