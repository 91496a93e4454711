"""The insults here are made up for the test."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatetake.llm import queries
from gatetake.llm.kernels.lexicon import LexiconTrie
from gatetake.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import sorted_rows, random_words, table

LABELS_SCHEMA = "doc_id bigint, toxic int"
FILLER_TEXT = " ".join(random_words(random.Random(0), 60))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("aé", min_size=1, max_size=12), unique=True),
    st.lists(st.text("aaééz", max_size=14), max_size=30),
)
def test_trie_matches_brute_force_edit_distance(terms, words):
    def find_nearest_term(word):
        candidates = [
            (edit_distance(word, term), term_id, len(term))
            for term_id, term in enumerate(terms)
        ]
        return min(
            (
                (d, term_id)
                for d, term_id, size in candidates
                if d <= (size >= 5) + (size >= 9)
            ),
            default=(0, -1),
        )

    words = [*words, "a" * 100, *(term[1:] + "z" for term in terms)]
    term_ids, distances = LexiconTrie(terms).match(pa.array(words))
    assert list(zip(distances, term_ids)) == list(map(find_nearest_term, words))


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        words = random_words(rng, 60)
        injected_terms = (
            rng.sample(["nitwit", "blockhead", "loser"], rng.randint(1, 3))
            if is_toxic
            else ["closer"]
        )
        for term in injected_terms:
            words.insert(rng.randrange(60), term)
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    rows += [
        (doc_id, f"A nitwit, copied with its harmless marmalade. {FILLER_TEXT}", 1)
        for doc_id in range(400, 500)
    ]
    rows += [(500, None, 1), (None, "nitwit", 0), (501, "", None)]
    docs_df = table(spark, rows, "doc_id bigint, text string, toxic int")
    return train_toxicity(docs_df, docs_df)


def test_lexicon_excludes_benign_words_from_duplicate_documents(model):
    assert set(model.terms) == {"nitwit", "blockhead", "loser"}
    assert model.lookalikes == ("closer",)


def test_learns_rare_terms_as_variants_or_from_documents_without_known_terms(spark):
    rng = random.Random(2)
    suffixes = (
        ["blockhead"] * 90
        + ["blockhead blockheads"] * 4
        + ["blockhead marmalade"] * 4
        + ["dummkopf"] * 4
    )
    rows = [
        (doc_id, " ".join([*random_words(rng, 60), suffix]), int(bool(suffix)))
        for doc_id, suffix in enumerate([*suffixes, *[""] * 300])
    ]
    docs_df = table(spark, rows, "doc_id bigint, text string, toxic int")
    assert set(train_toxicity(docs_df, docs_df).terms) == {
        "blockhead",
        "blockheads",
        "dummkopf",
    }
    assert list(train_toxicity(docs_df, docs_df, max_terms=1).terms) == ["blockhead"]


def test_flags_misspelled_terms_but_not_quoted_terms(spark, model):
    cases = {
        "What a NITWIT!": (True, 1, 0),
        "You nitw1t, you blokheadd.": (True, 2, 2),
        'They said "hello" and then nitwit and "goodbye".': (True, 1, 0),
        'An open " mark, nitwit…': (True, 1, 0),
        'The word "nitwit" is rude.': (False, 1, 0),
        "Le titre «\u00a0Blockhead\u00a0» est connu.": (False, 1, 0),
        "Come closer.": (False, 0, 0),
    }
    scored_df = score_toxicity(
        table(spark, [(n, f"{FILLER_TEXT} {text}") for n, text in enumerate(cases)]),
        model,
    )
    assert [
        (score >= 0.5, *counts) for _, score, *counts in sorted_rows(scored_df)
    ] == list(cases.values())


def test_handles_edge_case_rows(spark, model):
    long_text = "fine " * 1_000_000 + "x" * 100_000 + " nitwit blockhead loser"
    rows = [(1, None), (2, ""), (3, "fine"), (3, "fine"), (4, long_text), (None, '"')]
    scored_rows = sorted_rows(score_toxicity(table(spark, rows), model))
    assert [(row[0], row[2]) for row in scored_rows] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 0),
        (4, 3),
        (None, 0),
    ]
    (baseline_score,) = {row[1] for row in scored_rows if row[0] != 4}
    assert 0 < baseline_score < 0.1 < scored_rows[4][1] <= 1


def test_handles_empty_tables(spark):
    empty_model = train_toxicity(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert (
        score_toxicity(table(spark, [(1, "nitwit")]), empty_model).first().score < 0.5
    )
    assert score_toxicity(table(spark, []), empty_model).collect() == []


def test_held_out_accuracy(spark, scales):
    data_dir = f"{scales}/sf0.1"
    scored_df = (
        queries.toxicity(spark, data_dir)
        .filter("held_out")
        .join(queries.read(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.85
    assert positive_rate_by_label[0] < 0.01
