"""Tests for CSV tables, layered tables and the checkpoint directory."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from gatetake.storage import layers
from gatetake.storage.layers import (
    LatestTable,
    LayeredTable,
    Layers,
    get_published_path,
)
from gatetake.storage.scratch import get_checkpoint_dir
from gatetake.storage.tables import (
    IncompleteWriteError,
    read_csv,
    read_table,
    write_csv,
    write_parquet,
)
from tests.support.compare import assert_rows_equal, count_scanned_rows


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('aé "\\,;\n\r\t#\ufeff\0', k=rng.randint(0, 6)))
        for _ in range(4000)
    ]
    rows = [(texts[i], 2**62 + i, texts[-i]) for i in range(len(texts))] + [
        ("x" * 100_000, None, None),
        (None,) * 3,
    ]
    stored_df = write_csv(
        spark.createDataFrame(rows, "a string, id bigint, b string"), tmp_path / "t"
    )
    assert_rows_equal(
        stored_df, [(a or None, row_id, b or None) for a, row_id, b in rows]
    )


def test_csv_has_fixed_schema_bom_and_header_even_when_empty(spark, tmp_path):
    def read_records():
        (part_file,) = (tmp_path / "t").glob("part-*")
        assert part_file.read_bytes().startswith(b"\xef\xbb\xbf")
        return list(csv.reader(part_file.read_text("utf-8-sig").splitlines()))

    df = spark.sql("SELECT 'extra' AS x, 7 AS id")
    columns = {"id": "bigint", "missing": "string"}
    write_csv(df, tmp_path / "t", columns)
    assert read_records() == [["id", "missing"], ["7", ""]]
    assert read_csv(spark, tmp_path / "t").dtypes == [
        ("id", "int"),
        ("missing", "string"),
    ]
    assert write_csv(df.limit(0), tmp_path / "t", columns).count() == 0
    assert read_records() == [["id", "missing"]]


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_does_not_overwrite_non_table_path(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(1), tmp_path / target)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_failed_write_preserves_existing_table_and_is_not_readable(spark, tmp_path):
    failing_df = spark.range(5).selectExpr(
        "if(id < 4, id, raise_error('stopped')) AS id"
    )
    write_parquet(spark.range(2), tmp_path / "earlier")
    for name in ("earlier", "first"):
        with pytest.raises(Exception, match="stopped"):
            write_parquet(failing_df, tmp_path / name)
    assert_rows_equal(
        read_table(spark, tmp_path, "earlier", columns={"id": "bigint"}), [(0,), (1,)]
    )
    with pytest.raises(IncompleteWriteError):
        read_table(spark, tmp_path, "first", columns={"id": "bigint"})


def test_incomplete_layer_is_rejected_then_superseded(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), Layers(
        spark, tmp_path
    ).replacing() as incomplete_path:
        write_parquet(spark.range(1), f"{incomplete_path}/table")
        raise KeyboardInterrupt
    with pytest.raises(IncompleteWriteError):
        get_published_path(spark, tmp_path)
    with Layers(spark, tmp_path).replacing() as committed_path:
        write_parquet(spark.range(2), f"{committed_path}/table")
    assert get_published_path(spark, tmp_path) == committed_path
    assert Layers(spark, tmp_path).superseded() == [incomplete_path]


def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    table = LatestTable(
        spark, tmp_path, {"id": "bigint", "source_file": "string", "pos": "int"}, "id"
    )
    table.add(
        0,
        spark.range(1_000_000).selectExpr(
            "nullif(id, 0) AS id", "'a' AS source_file", "0 AS pos"
        ),
    )
    keys = [(None,), (5,), (999_990,), (2_000_000,)]
    pruned_df = table.near(spark.createDataFrame(keys, "id bigint"), "id")
    assert count_scanned_rows(pruned_df) < 100_000
    assert_rows_equal(pruned_df.select("id"), keys[:3])


def test_merge_is_idempotent_and_atomic(spark, tmp_path):
    columns = {"id": "bigint", "source_file": "string", "pos": "int", "value": "string"}
    table = LatestTable(spark, tmp_path, columns, "id")

    def make_df(*rows):
        return spark.createDataFrame(
            rows, "id bigint, source_file string, pos int, value string"
        )

    initial = [(1, "b", 0, "old"), (2, "b", 1, "stays"), (None, "b", 2, "old")]
    updates = [
        (1, "c", 0, None),
        (1, "c", 1, "twice"),
        (2, "a", 0, "late"),
        (3, "c", 2, "new"),
        (None, "c", 3, "old"),
    ]
    expected = [updates[0], initial[1], updates[3], updates[4]]
    table.merge(make_df(*initial))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            make_df(*updates).selectExpr(
                "id", "source_file", "pos", "raise_error('stopped') AS value"
            )
        )
    assert_rows_equal(table.read(), initial)

    actions_df = table.merge(make_df(*updates)).select("id", "action")
    assert_rows_equal(
        actions_df, [(1, "updated"), (2, "kept"), (3, "inserted"), (None, "updated")]
    )
    assert_rows_equal(
        table.merge(make_df(*updates, *initial)), [(*row, "kept") for row in expected]
    )
    assert_rows_equal(table.read(), expected)


def test_compaction_preserves_data_and_limits_layer_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "MAX_LAYERS", 4)
    table = LayeredTable(
        spark, tmp_path, {"n": "bigint"}, lambda df: df.selectExpr("sum(n) AS n")
    )
    for batch_id in range(9):
        table.add(batch_id, spark.sql(f"SELECT {2**batch_id} AS n"))
    table.add(8, spark.sql("SELECT 256 AS n"))
    assert_rows_equal(table.read(), [(511,)])
    assert_rows_equal(table.read(before=8), [(255,)])
    active_layers = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_layers) <= 4
    assert table.superseded() and active_layers.isdisjoint(
        Path(layer_dir).name for layer_dir in table.superseded()
    )


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}))


def test_local_mode_creates_and_reuses_checkpoint_dir():
    session = make_fake_session("local[2]", {})
    assert Path(get_checkpoint_dir(session)).is_dir()
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)
