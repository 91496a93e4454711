"""Run every query through the CLI on synthetic tables in which most values are null or malformed."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gatetake.llm.__main__ import main
from gatetake.llm.queries import QUERIES


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("damaged")
    nulls = pa.nulls(3, pa.string())
    invalid_utf8 = pa.array([None, b"caf\xe9 \xff", b"\xf0\x9f"]).view(pa.string())
    tables = {
        "documents": {
            "doc_id": [1, 2, None],
            "text": invalid_utf8,
            "lang": ["en", "en", None],
            "source": nulls,
        },
        "labels": {
            "doc_id": [1, 2, None],
            "quality": pa.nulls(3, pa.int32()),
            "toxic": [0, 1, None],
        },
        "benchmark": {"item_id": [None, None, 1], "text": invalid_utf8},
        "pages": {"page_id": [1, 1, None], "url": invalid_utf8},
        "embeddings": {
            "vec_id": [1, 2, None],
            "embedding": pa.nulls(3, pa.list_(pa.float32())),
        },
    }
    conflicting_columns = dict.fromkeys(
        ("held_out", "score", "is_bad", "start", "spans", "component_id"), nulls
    )
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns | conflicting_columns), root / f"{name}.parquet"
        )
    return str(root)


@pytest.mark.parametrize("name", QUERIES)
def test_query_preserves_row_count(spark, folder, tmp_path, name):
    main([name, folder, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
