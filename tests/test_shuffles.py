"""Tests that non-skewed keys are shuffled once and hot keys never pile up in one task, without changing results."""

import random
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from gatetake import schemas
from gatetake.operators.sequences import with_previous, with_running_totals
from gatetake.operators.skew import has_hot_key
from gatetake.operators.versions import (
    get_latest_versions,
    get_latest_versions_with_count,
)
from gatetake.reports.backfill import ticket_revenue_history
from gatetake.reports.queries import backfill_ticket_revenue
from gatetake.reports.sql import BACKFILL_TICKET_REVENUE_SQL
from gatetake.staging.queries import latest_fact_version
from gatetake.staging.reader import Staging, open_latest_table
from gatetake.staging.sql import LATEST_FACT_VERSION_SQL, latest
from gatetake.storage.layers import LatestTable
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    final_plan,
    rows_shuffled,
)
from tests.support.tables import write_tables

N_ROWS = 20_000
N_HOT_KEY_ROWS = 5_000

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written to Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


@pytest.fixture(scope="module")
def skewed(tmp_path_factory) -> str:
    """Write synthetic transactions with nulls and duplicates. The null key and one hot key each cover about 25% of rows."""
    rng = random.Random(4)

    def make_row(table: schemas.ExportTable, pos: int) -> dict:
        return {
            "source_file": f"ORDERS_2026{rng.randint(1, 12):02d}01.json",
            "pos": pos,
            "order_id": rng.choice([None, 1, 2]),
            "order_product_id": rng.choice(
                [None, 1, 1, 1, 1, *rng.sample(range(2000), 3)]
            ),
            "session_id": rng.choice([None, 1, 1, 1, 1, 1, 2, 3]),
            "amount": rng.choice(
                [
                    None,
                    Decimal("12.50"),
                    Decimal("-0.01"),
                    Decimal("9999999999999999.99"),
                ]
            ),
            "is_cancelled": rng.choice([None, False, False, True]),
            table.key: rng.choice([None, 0, *rng.sample(range(1, 2000), 2)]),
        }

    tables = {
        schemas.qualified_name(table): [make_row(table, pos) for pos in range(N_ROWS)]
        for table in schemas.TRANSACTION_TABLES
    }
    tables_with_duplicates = {name: rows + rows[::7] for name, rows in tables.items()}
    return write_tables(tmp_path_factory.mktemp("skewed"), **tables_with_duplicates)


def versions(spark, key_expr: str) -> DataFrame:
    """Build rows spread across three exports, computing `key` from the SQL expression `key_expr` over `pos`."""
    positions_df = spark.range(0, N_ROWS, 1, 4).selectExpr("int(id) AS pos")
    return positions_df.selectExpr(
        f"bigint({key_expr}) AS key", "string(pos % 3) AS source_file", "pos"
    )


def test_has_hot_key_flags_only_high_frequency_keys(spark, settings):
    df = versions(
        spark,
        f"CASE WHEN pos < {N_HOT_KEY_ROWS} THEN -1 WHEN pos >= {2 * N_HOT_KEY_ROWS} THEN pos DIV 100 END",
    )
    assert_rows_equal(
        df.filter(has_hot_key(df, "key")).groupBy("key").count(),
        [(-1, N_HOT_KEY_ROWS), (None, N_HOT_KEY_ROWS)],
    )
    assert df.filter(~has_hot_key(df.limit(0), "key")).count() == N_ROWS
    uniform_df = spark.range(1_000_000).selectExpr("id % 100 AS key")
    assert uniform_df.filter(has_hot_key(uniform_df, "key")).isEmpty()
    with settings({"spark.sql.shuffle.partitions": 100}):
        assert uniform_df.filter(~has_hot_key(uniform_df, "key")).isEmpty()


@pytest.mark.parametrize("operator", [with_previous, with_running_totals])
def test_sequence_operators_shuffle_non_skewed_keys_once(spark, written, operator):
    result_df = operator(versions(spark, "pos DIV 2"), ["key"], ["pos"], ["pos"])
    assert sum(map(rows_shuffled, [*written, result_df])) == N_ROWS


def test_sequence_operators_range_partition_hot_key_and_drop_null_keys(
    spark, settings, written
):
    df = versions(
        spark,
        f"CASE WHEN pos < {N_HOT_KEY_ROWS} THEN -1 WHEN pos < {N_ROWS - 10} THEN pos DIV 2 END",
    )
    group_starts = {
        pos: 0 if pos < N_HOT_KEY_ROWS else pos - pos % 2 for pos in range(N_ROWS - 10)
    }
    with settings(NO_COALESCE_CONF):
        totals_df = with_running_totals(df, ["key"], ["pos"], ["pos"]).select(
            "pos", "total_pos"
        )
        assert_rows_equal(
            totals_df,
            [(pos, sum(range(start, pos + 1))) for pos, start in group_starts.items()],
        )
        previous_df = with_previous(df, ["key"], ["pos"], ["pos"]).selectExpr(
            "pos", "previous.pos AS before"
        )
        assert_rows_equal(
            previous_df,
            [
                (pos, None if pos == start else pos - 1)
                for pos, start in group_starts.items()
            ],
        )
        range_sizes = [
            row["count"] for row in written[-1].groupBy("_range").count().collect()
        ]
    assert sum(range_sizes) == N_HOT_KEY_ROWS and max(range_sizes) < N_HOT_KEY_ROWS / 3


def test_with_previous_fold_reuses_shuffle_and_pre_aggregates_hot_key(spark, written):
    versions_df = versions(spark, f"if(pos < {N_HOT_KEY_ROWS}, -1, pos DIV 6)")
    result_df = with_previous(
        versions_df,
        ["key"],
        ["source_file"],
        ["pos"],
        fold=lambda df: get_latest_versions(df, "key", "source_file"),
    )
    assert_rows_equal(
        result_df.filter("key = -1").selectExpr("pos", "previous.pos AS before"),
        [(0, None), (1, 0), (2, 1)],
    )
    assert (
        sum(map(rows_shuffled, [*written, result_df])) < N_ROWS - N_HOT_KEY_ROWS + 100
    )


def test_backfill_shuffles_tickets_once_by_id_and_once_by_product(spark, written):
    tickets_df = versions(spark, "pos").selectExpr(
        "*",
        "key AS ticket_id",
        "key % 50 AS order_product_id",
        "1L AS session_id",
        "12.50 AS amount",
    )
    products_df = spark.range(50).selectExpr(
        "id AS order_product_id",
        "'1' AS source_file",
        "int(id) AS pos",
        "false AS is_cancelled",
    )
    history_df = ticket_revenue_history(tickets_df, products_df)
    assert_rows_equal(
        history_df.select("source_file", "nb_billets"),
        [("1", N_ROWS - N_ROWS // 3), ("2", N_ROWS)],
    )
    assert sum(map(rows_shuffled, [*written, history_df])) < 2.1 * N_ROWS


def test_backfill_matches_sql_with_hot_null_and_duplicate_keys(spark, skewed, settings):
    with settings(NO_COALESCE_CONF):
        assert_matches_sql(
            backfill_ticket_revenue(spark, skewed), skewed, BACKFILL_TICKET_REVENUE_SQL
        )


@pytest.mark.parametrize(
    ("key", "n_ids", "most_shuffled"),
    [
        ("pos", N_ROWS, N_ROWS),
        (
            f"if(pos < {N_HOT_KEY_ROWS}, -1, pos)",
            N_ROWS - N_HOT_KEY_ROWS + 1,
            N_ROWS - N_HOT_KEY_ROWS + 10,
        ),
        ("pos DIV 10", N_ROWS // 10, N_ROWS // 5),
    ],
    ids=["single versions", "a hot id", "mostly repeats"],
)
def test_latest_table_writes_sorted_deduplicated_layer_with_bounded_shuffle(
    spark, tmp_path, settings, written, key, n_ids, most_shuffled
):
    df = versions(spark, key)
    with settings(NO_COALESCE_CONF):
        LatestTable(spark, tmp_path, dict(df.dtypes), "key").add(0, df)
        assert sum(map(rows_shuffled, written)) <= most_shuffled
    ids_per_file = sorted(
        pq.read_table(file)["key"].to_pylist() for file in tmp_path.glob("*/part-*")
    )
    ids = [record_id for file_ids in ids_per_file for record_id in file_ids]
    assert len(ids_per_file) > 1 and len(ids) == n_ids and ids == sorted(set(ids))


def test_merge_keeps_latest_versions_with_empty_batch_and_hot_null_and_duplicate_keys(
    spark, skewed, tmp_path
):
    tickets_df = Staging(spark, skewed).rows(schemas.TICKETS)
    table = open_latest_table(spark, tmp_path, schemas.TICKETS)
    for batch_filter in (
        "false",
        "source_file < 'ORDERS_202606'",
        "source_file >= 'ORDERS_202606'",
    ):
        table.merge(tickets_df.filter(batch_filter))
    assert_matches_sql(table.read(), skewed, f"FROM {latest('tickets', 'ticket_id')}")


def test_version_count_shuffles_non_skewed_keys_once(spark):
    assert (
        rows_shuffled(
            get_latest_versions_with_count(versions(spark, "pos DIV 2"), "key")
        )
        == N_ROWS
    )


def test_version_count_pre_aggregates_hot_key_before_shuffle(spark):
    counts_df = get_latest_versions_with_count(
        versions(spark, f"if(pos < {N_HOT_KEY_ROWS}, NULL, pos)"), "key"
    )
    assert_rows_equal(counts_df.filter("key IS NULL"), [(None, "2", 2, N_HOT_KEY_ROWS)])
    assert re.search(
        r"Exchange hashpartitioning\(key#\w+, \d+\).*\n.*partial_count",
        final_plan(counts_df),
    )


def test_version_count_matches_sql_with_hot_null_and_duplicate_keys(spark, skewed):
    assert_matches_sql(
        latest_fact_version(spark, skewed), skewed, LATEST_FACT_VERSION_SQL
    )
