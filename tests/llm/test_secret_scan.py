"""Secret scanning tests. All keys and passwords in this module are dummy values."""

import hashlib
import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pyarrow.parquet as pq
import pytest

from gatetake.llm import queries
from gatetake.llm.secret_scan import (
    RandomnessModel,
    generate_training_samples,
    find_secrets,
)
from tests.llm.support import sorted_rows, table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def brute_force(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, regex, group, min_length in SECRET_RULES
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(docs, model):
    return sorted_rows(
        (row.doc_id, list(map(tuple, row.spans)))
        for row in find_secrets(docs, model).collect()
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return RandomnessModel.train(
        generate_training_samples(
            queries.read(spark, corpus, "documents"), max_documents=400
        )
    )


def test_rule_based_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "ApiKey",
        "paſſword",
        "=",
        ": ",
        " ",
        "'",
        "😀é",
        "\n",
        "AKIA",
        "ABCD2345",
        "0123456789ab",
        "x.",
    ]
    texts = [
        None,
        "",
        "token: token: abcdefgh",
        "😀 SECRET='" + "0a" * 12 + "' passwd=AKIA" + "Z" * 16,
        "é password = madeup1 " * 30_000,
        *("".join(rng.choices(fragments, k=150)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (None, texts[3]), (3, texts[3])]
    untrained = RandomnessModel.train(generate_training_samples(table(spark, [])))
    assert collect_secret_spans(table(spark, rows), untrained) == sorted_rows(
        (doc_id, brute_force(text)) for doc_id, text in rows
    )
    assert brute_force(texts[3]) == [
        ("assign", 10, 34),
        ("hex", 10, 34),
        ("assign", 43, 63),
        ("access", 43, 63),
    ]
    assert collect_secret_spans(table(spark, []), untrained) == []


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        ascii_letters + digits,
        ascii_letters + digits + "+/",
        ascii_uppercase + digits,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 44)))
        for _ in range(200)
    ]
    identifiers = [
        *(
            "getElementsByTagName",
            "AbstractSingletonProxyFactory",
            "internationalization",
            "MAX_RETRY_ATTEMPTS",
        ),
        *(
            "usr/local/share/applications",
            "background-attachment",
            "order_line_20250101",
            "4000123412341234",
        ),
    ]
    spans_by_id = dict(
        collect_secret_spans(
            table(spark, enumerate(f"é {token}." for token in identifiers + keys)),
            model,
        )
    )
    assert [spans_by_id[doc_id] for doc_id in range(len(identifiers))] == [[]] * len(
        identifiers
    )
    detected = [
        spans_by_id[doc_id] == [("random", 2, 2 + len(key))]
        for doc_id, key in enumerate(keys, len(identifiers))
    ]
    assert sum(detected) >= 190


def test_model_adds_spans_without_removing_rule_matches(spark, model):
    actual = collect_secret_spans(
        table(
            spark, [(1, "token=q8ZxK2vB9mW4jY7pF3dL6sQ1 secret=insert_the_secret_here")]
        ),
        model,
    )
    assert actual == [(1, [("assign", 6, 30), ("random", 6, 30), ("assign", 38, 60)])]


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        "😀 Api_Key' = '" + "0a" * 12 + "'",
        "password = short",
        "token:madeup",
        None,
    ]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = ["assign:2:38,hex:14:38", "", "assign:0:12", ""]
    assert sorted_rows(
        tuple(row[:-1]) for row in queries.secret_scan(spark, str(tmp_path)).collect()
    ) == [
        (
            doc_id,
            spans.count("assign"),
            0,
            spans.count("hex"),
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        for doc_id, spans in enumerate(expected_spans)
    ]


def test_query_matches_brute_force_without_udfs_or_shuffles(spark, corpus):
    result_df = queries.secret_scan(spark, corpus)
    expected = []
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist():
        expected_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force(row["text"], whole_matches=True)
        )
        counts = (expected_spans.count(rule[0]) for rule in SECRET_RULES)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(expected_spans.encode()).hexdigest(),
                expected_spans,
            )
        )
    rows = result_df.collect()
    assert sorted_rows(
        (*row[:-1], re.sub(r",random:\d+:\d+", "", row.spans)) for row in rows
    ) == sorted_rows(expected)
    assert (
        sum(row.spans.count("random") for row in rows)
        > 0.9 * sum(row.n_hex for row in rows)
        > 0
    )
