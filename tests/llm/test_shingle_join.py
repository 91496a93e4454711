import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatetake.llm import queries, shingle_join, sql
from gatetake.llm.kernels.arrays import mix64, sizes_to_offsets
from gatetake.llm.kernels.combinations import min_shared_signatures, signatures
from gatetake.llm.kernels.sets import max_match_size
from gatetake.llm.shingle_join import (
    JoinSettings,
    deduplicate_documents,
    group_by_shingle_similarity,
)
from tests.llm.support import (
    assert_columns_preserved,
    apply_random_edits,
    groups,
    sorted_rows,
    random_words,
    meets_jaccard_threshold,
    smallest_id,
    split_on_whitespace,
    table,
)
from tests.support.compare import assert_matches_sql


def shingled(words, width=5):
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width=5, percent=80):
    shingles = [shingled(split_on_whitespace(text), width) for _, text in rows]
    components, n_links = groups(
        len(rows),
        lambda a, b: meets_jaccard_threshold(shingles[a], shingles[b], percent),
    )
    return sorted_rows(
        (row[0], len(shingles[i]), smallest_id(rows, components[i]), n_links[i])
        for i, row in enumerate(rows)
    )


def make_document_clusters(seed):
    """Generate dense and sparse near-duplicate clusters, a chain, and documents that share only a long passage."""
    rng, texts = random.Random(seed), []
    for n_words, n_copies, n_edits in [
        (4, 5, 1),
        (12, 10, 1),
        (150, 120, 3),
        (100, 60, 6),
        (300, 12, 16),
    ]:
        words = random_words(rng, n_words)
        texts += [
            apply_random_edits(rng, words, rng.randint(0, n_edits))
            for _ in range(n_copies)
        ]
    chain = random_words(rng, 400)
    passage = random_words(rng, 90)
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    texts += [passage + random_words(rng, rng.randint(8, 30)) for _ in range(60)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts, -20)]


@pytest.mark.parametrize(
    "width, percent, count_links, plan",
    [
        (5, 80, False, JoinSettings()),
        (
            5,
            80,
            False,
            JoinSettings(class_frequencies=(2, 50), cell_nodes=16, part_records=40),
        ),
        (2, 90, False, JoinSettings(class_frequencies=(0, 0), cell_nodes=32)),
        (5, 80, True, JoinSettings(cell_nodes=8)),
    ],
)
def test_matches_brute_force(spark, width, percent, count_links, plan):
    rows = make_document_clusters(plan.cell_nodes)
    expected = [
        row if count_links else row[:3] for row in brute_force(rows, width, percent)
    ]
    assert (
        sorted_rows(
            group_by_shingle_similarity(
                table(spark, rows), width, percent, count_links, plan
            )
        )
        == expected
    )


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 150),
    st.integers(5, 100),
    st.integers(0, 2**32),
    st.floats(0, 1),
    st.floats(0, 1),
)
def test_sets_at_similarity_threshold_share_enough_signatures(
    n_shared, percent, seed, split, rare_fraction
):
    rng = np.random.default_rng(seed)
    n_unshared = min(n_shared * (100 - percent) // percent, 400)
    tokens = np.sort(
        mix64(rng.integers(1 << 63, size=n_shared + n_unshared).view(np.uint64))
    )
    classes = np.sort(
        rng.choice(
            [1, 2, 3],
            len(tokens),
            p=[rare_fraction**4, *[(1 - rare_fraction**4) / 2] * 2],
        )
    )
    # The unshared tokens sort first, which is the worst case.
    in_smaller = np.append(
        rng.permutation(n_unshared) < int(n_unshared * split / 2),
        np.ones(n_shared, bool),
    )
    in_larger = np.append(~in_smaller[:n_unshared], np.ones(n_shared, bool))
    members = np.concatenate([np.flatnonzero(in_smaller), np.flatnonzero(in_larger)])
    offsets = sizes_to_offsets([in_smaller.sum(), in_larger.sum()])
    set_ids, hashes, _, n_missing = signatures(
        offsets, tokens[members], classes[members], percent
    )
    size_mask = (
        max_match_size(np.diff(offsets)[set_ids], n_missing, percent)
        >= np.diff(offsets)[1 - set_ids]
    )
    shared = set(hashes[(set_ids == 0) & size_mask]) & set(
        hashes[(set_ids == 1) & size_mask]
    )
    assert len(shared) >= max(min_shared_signatures(np.diff(offsets), percent))


def test_single_shared_frequent_token_yields_no_shared_signature():
    tokens = np.sort(mix64(np.arange(1, 200, dtype=np.uint64)))
    members = np.r_[0, 1:100, 0, 100:199]
    offsets = np.array([0, 100, 200])
    for token_class, expected in [(1, True), (2, False), (3, False)]:
        set_ids, hashes, _, _ = signatures(
            offsets, tokens[members], np.full(200, token_class), 80
        )
        assert bool(set(hashes[set_ids == 0]) & set(hashes[set_ids == 1])) == expected


def test_large_groups_are_verified_in_linear_time(spark, monkeypatch):
    original_remaining_tiles = shingle_join._remaining_tiles
    tile_counts = []

    def spy_remaining_tiles(*args):
        tiles_df = original_remaining_tiles(*args)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(shingle_join, "_remaining_tiles", spy_remaining_tiles)
    # Most copies match only their original, and the filled-in forms fall just below the similarity threshold.
    rng = random.Random(0)
    original = [f"o{n}" for n in range(120)]
    form = [f"f{n}" for n in range(104)]
    copies = [apply_random_edits(rng, original, 3) for _ in range(3000)]
    forms = [form + [f"{form_id}-{n}" for n in range(18)] for form_id in range(3000)]
    texts = [
        original,
        *(
            copy
            for copy in copies
            if meets_jaccard_threshold(shingled(copy), shingled(original), 80)
        ),
        *forms,
    ]
    docs_df = table(spark, enumerate(map(" ".join, texts)))
    duplicates_df = group_by_shingle_similarity(
        docs_df, plan=JoinSettings(cell_nodes=64, part_records=1000)
    ).filter("doc_id <> component_id")
    assert sorted_rows(duplicates_df.groupBy("component_id").count()) == [
        (0, len(texts) - 3001)
    ]
    assert tile_counts[0] < len(texts)


def test_handles_edge_case_rows(spark):
    long_doc_words = [f"n{i}" for i in range(200_000)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b c d e f g h"),
        (5, "A\tb c d e f g h i"),
        (6, "Just two"),
        (7, "just  TWO"),
        (7, "just  TWO"),
        (7, "É"),
        (8, "é"),
        (None, "just two"),
        (None, "alone without an id"),
        (9, " ".join(long_doc_words)),
        (10, " ".join(long_doc_words[9_000:])),
    ]
    actual = sorted_rows(
        group_by_shingle_similarity(table(spark, rows), count_links=True)
    )
    assert actual == brute_force(rows)
    assert {(5, 5, 4, 1), (8, 1, 8, 0), (10, 190_996, 9, 1), (3, 0, 3, 0)} <= set(
        actual
    )
    assert {(None, 1, 6, 3), (None, 1, None, 0)} <= set(actual)


def test_handles_empty_table(spark):
    assert group_by_shingle_similarity(table(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = table(
        spark,
        [
            (2, "a b"),
            (1, "A b"),
            (1, "a B"),
            (3, "c"),
            (3, "c"),
            (4, None),
            (5, None),
            (None, "d"),
        ],
    )
    deduplicated_df = deduplicate_documents(docs_df)
    expected = [(1, "a b"), (3, "c"), (4, None), (5, None), (None, "d")]
    assert sorted_rows(deduplicated_df.selectExpr("doc_id", "lower(text)")) == expected
    assert_columns_preserved(deduplicated_df, docs_df)


def test_query_matches_sql(spark, corpus):
    assert_matches_sql(
        queries.shingle_join(spark, corpus), corpus, sql.SHINGLE_GROUPS_SQL
    )
