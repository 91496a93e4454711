"""Tests for the generic operators: results against brute-force references, and query plans under data skew."""

import random
from collections import defaultdict
from itertools import permutations

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatetake.operators.components import connected_components
from gatetake.operators.containment import find_subset_pairs
from gatetake.operators.frames import collect_bounded
from gatetake.operators.joins import lookup_join
from gatetake.operators.sequences import with_previous, with_running_totals
from gatetake.operators.versions import get_latest_versions
from tests.support import plain_files
from tests.support.compare import assert_rows_equal, final_plan
from tests.support.plain_graph import groups_of

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 50,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


@hypothesis.settings(max_examples=10, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    st.lists(
        st.tuples(
            st.none() | st.integers(0, 3), st.sampled_from(["a", "B", "é", "10", "9"])
        )
    )
)
def test_latest_versions_is_idempotent_and_ignores_order_and_duplicates(
    spark, versions
):
    rows = [
        {"id": key, "source_file": file, "pos": pos}
        for pos, (key, file) in enumerate(versions)
    ]
    latest_df = get_latest_versions(
        spark.createDataFrame(rows[::-1] + rows, "id int, source_file string, pos int"),
        "id",
    )
    assert_rows_equal(
        get_latest_versions(latest_df, "id"),
        [row.values() for row in plain_files.latest(rows, "id")],
    )


def test_hot_key_is_deduplicated_before_shuffle(spark):
    versions_df = spark.range(0, 9000, 1, 4).selectExpr(
        "string(id % 3) AS source_file", "id AS pos"
    )
    latest_df = get_latest_versions(
        versions_df.withColumn("key", F.when(F.col("pos") > 8990, F.col("pos"))), "key"
    )
    assert_rows_equal(latest_df.filter("key IS NULL").drop("key"), [("2", 2)])
    plan = final_plan(latest_df)
    assert "Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("how", ["left", "left_semi", "inner"])
def test_lookup_join_splits_skewed_partition_after_deduplication(spark, settings, how):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = get_latest_versions(
        spark.range(90_000).selectExpr("id AS key", "'a' AS source_file", "id AS pos"),
        "key",
    )
    with settings(SKEW_JOIN_CONF):
        assert "skew=true" not in final_plan(
            skewed_df.join(lookup_df, "key", how).groupBy("key").avg("payload")
        )
        assert "skew=true" in final_plan(
            lookup_join(skewed_df, lookup_df, "key", how=how)
            .groupBy("key")
            .avg("payload")
        )


def test_connected_components_on_chains_stars_cycles_and_random_graphs(spark, settings):
    rng = random.Random(1)
    edges = [
        *((node, node + 1) for node in range(1500)),
        *((-(2**63), node) for node in range(10_000, 11_500)),
        *((20_000 + node, 20_000 + (node + 1) % 50) for node in range(50)),
        *(
            (rng.randrange(30_000, 32_000), rng.randrange(30_000, 32_000))
            for _ in range(1200)
        ),
        *[(40_000, 40_001), (40_001, 40_000), (50_000, 50_000), (60_000, None)] * 2,
    ]
    with settings(
        NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}
    ):
        labels = connected_components(
            spark.createDataFrame(edges, "x bigint, y bigint"), chunk_edges=200
        ).collect()
    nodes_by_component = defaultdict(list)
    for node, component in labels:
        nodes_by_component[component].append(node)
    expected = groups_of([(a, b) for a, b in edges if b not in (a, None)])
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_subset_pairs_match_brute_force(spark):
    rng = random.Random(2)
    sets = [(key, rng.sample("abcdefg", rng.randint(0, 4))) for key in range(60)]
    pairs_df = find_subset_pairs(
        spark.createDataFrame(sets, "key int, members array<string>"), "key", "members"
    )
    expected = [
        (i, j)
        for (i, a), (j, b) in permutations(sets, 2)
        if a and set(a) <= set(b) and (len(a) < len(b) or i < j)
    ]
    assert_rows_equal(
        pairs_df.selectExpr("subset.key AS a", "superset.key AS b"), expected
    )


def test_running_totals_and_lag_span_range_partitions(spark, settings):
    df = spark.range(600).selectExpr("if(id < 500, 0, id DIV 3) AS key", "id")
    with settings(NO_COALESCE_CONF):
        totals_df = with_running_totals(df, ["key"], ["id"], ["id"]).select(
            "id", "total_id"
        )
        assert_rows_equal(
            totals_df,
            [
                (i, sum(range(0 if i < 500 else max(500, i - i % 3), i + 1)))
                for i in range(600)
            ],
        )
        previous_df = with_previous(df, ["key"], ["id"], ["id"]).selectExpr(
            "id", "previous.id AS before"
        )
        group_start_ids = {0, 500, *range(501, 600, 3)}
        assert_rows_equal(
            previous_df,
            [(i, None if i in group_start_ids else i - 1) for i in range(600)],
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
