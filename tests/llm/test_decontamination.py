import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatetake.llm import queries, sql
from gatetake.llm.decontamination import remove_contamination, find_contamination
from gatetake.llm.kernels.fm_index import FmIndex, suffix_array
from tests.llm.support import assert_columns_preserved, ascii_lower, sorted_rows, table
from tests.support.compare import assert_matches_sql

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(doc_id, text, items, width):
    matches = list(re.finditer(WORD_PATTERN, ascii_lower(text)))
    words = [match[0] for match in matches]
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(WORD_PATTERN, ascii_lower(item_text))
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            item_ids.add(item_id)
    hit_runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [(matches[run[0]].start(), matches[run[-1]].end()) for run in hit_runs]
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        spans,
    )


def findings(*args, **kwargs):
    rows = find_contamination(*args, **kwargs).collect()
    return sorted_rows((*row[:4], list(map(tuple, row.spans))) for row in rows)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=200),
    st.lists(st.integers(-1, 3), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_fm_index_finds_all_occurrences(sequence, pattern, sample_rate):
    symbols = [*sequence, 4]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    index = FmIndex(np.array(symbols), sample_rate)
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(sequence)) if sequence[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice("aAbcdé😀7É") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [
        *((n, random_text(rng.randint(3, 9))) for n in range(14)),
        (20, None),
        (21, "?!"),
        (None, "a b"),
        (3, "7 7"),
    ]
    items.append((30, items[0][1]))
    rows = [(n, random_text(rng.randint(0, 150))) for n in range(80)]
    rows += [
        (80, None),
        (81, random_text(40_000)),
        (82, "b a"),
        (83, "b"),
        (None, items[0][1]),
        rows[5],
    ]
    expected = sorted_rows(brute_force(*row, items, 4) for row in rows)
    assert (
        findings(
            table(spark, rows),
            table(spark, items, ITEMS_SCHEMA),
            width=4,
            shard_bytes=3000,
        )
        == expected
    )
    assert sum(row[2] > 0 for row in expected) > 40


@pytest.mark.parametrize("width", [1, 5, 10, 13])
def test_finds_ngram_at_any_offset_in_benchmark_item(spark, width):
    words = [
        [f"i{item}w{pos}" for pos in range(n_words)]
        for item, n_words in enumerate([31, 2, width, 17, 3])
    ]
    items = [(item_id, " ".join(item)) for item_id, item in enumerate(words)]
    ngrams = (
        item[i : i + size]
        for item in words
        for i in range(len(item))
        for size in (width - 1, width)
    )
    rows = [
        (doc_id, " ".join(["before", *ngram, "after"]))
        for doc_id, ngram in enumerate(ngrams)
    ]
    expected = sorted_rows(brute_force(*row, items, width) for row in rows)
    assert (
        findings(table(spark, rows), table(spark, items, ITEMS_SCHEMA), width=width)
        == expected
    )


def test_handles_empty_tables(spark):
    assert findings(table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)) == [
        (1, 2, 0, [], [])
    ]
    assert findings(
        table(spark, [(1, None)]), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ) == [(1, 0, 0, [], [])]
    assert findings(table(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)) == []


def test_removes_contaminated_spans(spark):
    docs = table(
        spark,
        enumerate(
            [
                "Été: What is two? Then, what is TWO.",
                "What is two?",
                "What is it?",
                None,
            ],
            1,
        ),
    )
    cleaned_df = remove_contamination(
        docs, table(spark, [(1, "what is two")], ITEMS_SCHEMA)
    )
    assert sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (1, "Été: ? Then, ."),
        (3, "What is it?"),
        (4, None),
    ]
    assert_columns_preserved(cleaned_df, docs)


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.decontamination(spark, corpus).drop("spans"),
        corpus,
        sql.CONTAMINATION_SQL,
    )
