import random

import pytest

import corpus_pipeline
from gatetake.llm import queries
from gatetake.llm.pieces import decode_pieces, load_vocabulary
from gatetake.storage.scratch import materialize
from tests.llm.support import assert_columns_preserved, sorted_rows, random_words, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def random_sentence(seed, n_words=40):
    return " ".join(random_words(random.Random(seed), n_words, vocabulary=10**9))


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = table(
        spark, [(1, random_sentence("item", 12))], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, folder):
    texts = {
        1: f"{random_sentence(1)}\n{random_sentence('footer')}",
        2: f"{random_sentence(2)}\n{random_sentence('footer')} w2027",
        3: f"{random_sentence(1)}\n{random_sentence('footer')}",
        4: f"{random_sentence(1)} {random_sentence('footer')}",
        5: f"{random_sentence(5)} {random_sentence('item', 12)}.",
        6: "123 456",
        7: None,
        8: "中文",
        9: random_sentence(9, 60_000),
        None: random_sentence(10),
    }
    rows = [
        (doc_id, text, "ww" if doc_id in (1, 2) else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs = input_df = table(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    *filters, (_, encode) = corpus_pipeline.STAGES
    expected_ids_by_stage = [
        [1, 1, 2, 3, 4, 5, 9, None],
        [1, 1, 2, 4, 5, 9, None],
        [1, 2, 5, 9, None],
        [1, 2, 5, 9, None],
    ]
    for (name, stage), expected_ids in zip(filters, expected_ids_by_stage, strict=True):
        docs = materialize(stage(spark, docs, folder), name)
        assert [
            doc_id for (doc_id,) in sorted_rows(docs.select("doc_id"))
        ] == expected_ids
        assert_columns_preserved(docs, input_df)

    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    decoded_df = decode_pieces(
        encode(spark, docs, folder),
        load_vocabulary(queries.tokenizer_file(queries.PIECE_MODEL)),
    )
    unchanged_texts = {doc_id: texts[doc_id] for doc_id in (1, 9, None)}
    assert dict(decoded_df.collect()) == {
        **unchanged_texts,
        2: random_sentence(2),
        5: f"{random_sentence(5)} .",
    }


def test_handles_empty_corpus(spark, folder):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
