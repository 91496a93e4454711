from collections import Counter

import pytest

from gatetake.llm import queries
from gatetake.llm.language import (
    LanguageProfiles,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import assert_columns_preserved, sorted_rows, table
from tests.support.compare import assert_rows_equal

SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (
        1,
        "The weather in the north of the country is colder than that on the coast.",
        "en",
    ),
    (2, "Le temps dans le nord du pays est plus froid que celui de la côte.", "fr"),
    (3, "Погода на севере страны холоднее, чем на побережье.", "ru"),
    (4, "zzz unlabelled zzz", None),
    (5, None, "xx"),
]


def top_ngrams(text, size):
    words = "".join(
        character.lower()[0] if character.isalpha() else " " for character in text or ""
    ).split()
    counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def brute_force(text, profile_size, document_size):
    def rank_distance(profile):
        ranks = {ngram: rank for rank, ngram in enumerate(profile)}
        return sum(
            abs(ranks[ngram] - rank) if ngram in ranks else profile_size
            for rank, ngram in enumerate(ngrams)
        )

    if not (ngrams := top_ngrams(text, document_size)):
        return "und", 0.0
    min_distance, lang = min(
        (rank_distance(top_ngrams(sample, profile_size)), lang)
        for _, sample, lang in TRAINING_ROWS[:3]
    )
    return lang, 1 - min_distance / (len(ngrams) * profile_size)


@pytest.fixture(scope="module")
def profiles(spark):
    return LanguageProfiles.train(
        table(spark, TRAINING_ROWS, SCHEMA), profile_size=90, document_size=40
    )


def test_matches_brute_force_on_edge_cases(spark, profiles):
    texts = [
        None,
        "",
        "12 + 3 = ²Ⅳ",
        "a",
        "THE COAST",
        "la Côte",
        "İ на севере",
        "中文",
    ]
    texts.append("the " * 10 + "le pays " * 200_000)
    rows = [*enumerate(texts), (None, "north"), (4, "THE COAST")]
    predictions_df = identify_languages(table(spark, rows), profiles)
    assert_rows_equal(
        predictions_df, [(doc_id, *brute_force(text, 90, 40)) for doc_id, text in rows]
    )
    lang_by_id = {row.doc_id: row.lang_pred for row in predictions_df.collect()}
    assert [lang_by_id[doc_id] for doc_id in (0, 1, 2, 4, 5, 6, 7, 8)] == [
        "und",
        "und",
        "und",
        "en",
        "fr",
        "ru",
        "en",
        "fr",
    ]


def test_handles_empty_tables(spark, profiles):
    untrained = LanguageProfiles.train(table(spark, [], SCHEMA))
    assert sorted_rows(identify_languages(table(spark, [(1, "the")]), untrained)) == [
        (1, "und", 0.0)
    ]
    filtered_df = filter_by_language(
        table(spark, [(1, "the"), (2, "2"), (3, None)]), untrained
    )
    assert sorted_rows(filtered_df.select("doc_id")) == [(1,)]
    assert identify_languages(table(spark, []), profiles).collect() == []


def test_language_filter_drops_rejected_documents(spark, profiles):
    rows = [
        (1, "the coast", None),
        (2, "le pays", "given"),
        (3, "中文", "en"),
        (4, None, "en"),
        (5, "404", "en"),
    ]
    docs = table(spark, rows, SCHEMA)
    filtered_df = filter_by_language(docs, profiles)
    assert sorted_rows(filtered_df.select("doc_id", "text", "lang")) == [
        (1, "the coast", "en"),
        (2, "le pays", "given"),
    ]
    assert_columns_preserved(filtered_df, docs)
    assert sorted_rows(
        filter_by_language(docs, profiles, wanted={"fr"}).select("doc_id")
    ) == [(2,)]


def test_held_out_accuracy(spark, corpus):
    predictions_df = queries.language_id(spark, corpus).join(
        queries.read(spark, corpus, "documents"), "doc_id"
    )
    n_rows, accuracy = (
        predictions_df.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert 150 < n_rows < 250
    assert accuracy > 0.97
