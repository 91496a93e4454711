import math

import numpy as np
import pytest

from gatetake.llm.embedding_dedup import group_similar_embeddings
from gatetake.llm.kernels.binary_codes import Quantiser
from tests.llm.support import groups, sorted_rows, table

SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, centres, cosine):
    noise = rng.standard_normal(centres.shape)
    orthogonal = unit(noise - (noise * centres).sum(axis=1, keepdims=True) * centres)
    return cosine * centres + np.sqrt(1 - cosine**2) * orthogonal


def test_cosine_estimates_are_unbiased_with_expected_deviation():
    rng = np.random.default_rng(0)
    left = unit(rng.standard_normal((1, 24)))
    for cosine in (0.3, 0.95):
        right = random_vectors_at_cosine(rng, left, cosine)
        z_scores = []
        for seed in range(400):
            quantiser = Quantiser(24, seed)
            codes = quantiser.encode(left), quantiser.encode(right)
            z_scores.append(
                (quantiser.estimate(*codes) - cosine)
                / quantiser.deviation(codes[0][1], codes[1][1], cosine)
            )
        assert abs(np.mean(z_scores)) < 0.15
        assert 0.85 < np.std(z_scores) < 1.1


@pytest.mark.parametrize("plan", [{}, {"bucket_nodes": 8, "part_nodes": 24}])
def test_matches_brute_force(spark, plan):
    rng = np.random.default_rng(1)
    centres = unit(rng.standard_normal((150, 32)))
    tight_centres, loose_centres = (
        np.repeat(centres[[row]], count, axis=0) for row, count in [(0, 120), (1, 60)]
    )
    vectors = np.concatenate(
        [
            centres,
            centres[:5],
            random_vectors_at_cosine(rng, tight_centres, rng.uniform(0.97, 1, (120, 1)))
            * 7,
            random_vectors_at_cosine(rng, loose_centres, 0.965),
            random_vectors_at_cosine(
                rng, centres[:80], rng.uniform(0.94, 0.96, (80, 1))
            ),
        ]
    )
    cosines = unit(vectors) @ unit(vectors).T
    components, degrees = groups(len(vectors), lambda a, b: cosines[a, b] >= 0.95)
    expected = [
        (row, degrees[row], min(components[row]), row == min(components[row]))
        for row in range(len(vectors))
    ]
    result_df = group_similar_embeddings(
        table(spark, enumerate(vectors.tolist()), SCHEMA), recall=0.999_999, **plan
    )
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    centres = unit(rng.standard_normal((2000, 64)))
    neighbours = random_vectors_at_cosine(
        rng, centres, np.repeat([[0.95001], [0.94999]], 1000, axis=0)
    )
    rows = enumerate(np.concatenate([centres, neighbours]).tolist())
    linked_ids = [
        row.vec_id
        for row in group_similar_embeddings(table(spark, rows, SCHEMA))
        .filter("n_links > 0")
        .collect()
    ]
    assert all(vec_id % 2000 < 1000 for vec_id in linked_ids)
    assert len(linked_ids) >= 0.97 * 2000


def test_handles_edge_cases(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_embeddings, 10),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
        (3, [1.0, 2.0, 0.0]),
        (4, [-1.0, -2.0]),
        (5, [3.0]),
        (6, [4.0]),
    ]
    assert sorted_rows(
        group_similar_embeddings(table(spark, rows, SCHEMA))
    ) == sorted_rows(
        [
            *((vec_id, 0, vec_id, True) for vec_id in (3, 4, *range(10, 22))),
            *[(1, 3, 1, True)] * 2,
            (2, 3, 1, False),
            (None, 3, 1, False),
            (5, 1, 5, True),
            (6, 1, 5, False),
        ]
    )


def test_handles_empty_table(spark):
    assert group_similar_embeddings(table(spark, [], SCHEMA)).collect() == []
