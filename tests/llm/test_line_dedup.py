import random

import pyarrow.parquet as pq
import pytest

from gatetake.llm import line_dedup, queries
from gatetake.llm.line_dedup import dedup_lines, remove_duplicate_lines
from tests.llm.support import (
    assert_columns_preserved,
    apply_random_edits,
    sorted_rows,
    random_words,
    meets_jaccard_threshold,
    split_on_whitespace,
    table,
)


def brute_force(rows, percent):
    seen_word_sets, results = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, n_kept = [], 0
        for line in (lines := (text or "").split("\n")):
            words = frozenset(split_on_whitespace(line))
            if not any(
                meets_jaccard_threshold(words, other, percent)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
                n_kept += bool(words)
            seen_word_sets.add(words)
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                n_kept,
                len(lines) - len(retained_lines),
            )
        )
    return sorted_rows(results)


def make_near_duplicates(seed):
    """Generate documents from clusters of lines whose similarity is near the threshold.

    The long lines saturate the bitmap, producing candidate pairs that fail verification.
    """
    rng, lines = random.Random(seed), []
    for n_words, n_copies, n_edits in [
        (3, 9, 2),
        (9, 30, 3),
        (30, 150, 9),
        (60, 40, 16),
        (900, 60, 190),
    ] * 2:
        words = random_words(rng, n_words)
        lines += [
            " ".join(apply_random_edits(rng, words, rng.randint(0, n_edits)))
            for _ in range(n_copies)
        ]
    lines += [
        " ".join(random_words(rng, rng.randint(0, 9), vocabulary=12))
        for _ in range(300)
    ]
    rng.shuffle(lines)
    return [
        (start - 300, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]


@pytest.mark.parametrize(
    "percent, part_records", [(80, 1 << 17), (80, 20), (55, 1 << 17)]
)
def test_matches_brute_force(spark, percent, part_records):
    rows = make_near_duplicates(percent + part_records)
    assert sorted_rows(
        dedup_lines(table(spark, rows), percent, part_records)
    ) == brute_force(rows, percent)


def test_verification_count_is_linear_for_templated_lines(spark, monkeypatch):
    verify, pair_counts = line_dedup._verified, []
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or verify(*args),
    )
    # The first lines are all near-duplicates of each other; the second lines fall just below the threshold.
    rows = [
        (doc_id, f"a b c d e f g h i x{doc_id}\nk l m n o p q y{doc_id}")
        for doc_id in range(3000)
    ]
    counts = (
        dedup_lines(table(spark, rows), part_records=500)
        .groupBy("n_kept", "n_removed")
        .count()
    )
    assert sorted_rows(counts) == [(1, 1, 2999), (2, 0, 1)]
    assert sum(pair_counts) < 3500


def test_handles_edge_cases(spark):
    long_text = "\n".join(f"line{i}" for i in range(50_000))
    rows = [
        (1, "a b c d e\n\n \t\nA  B\tc d\nÉ f"),
        (2, "é f\na b c x y"),
        (3, None),
        (4, ""),
        (5, "twice listed"),
        (5, "twice listed"),
        (6, "p q r\ns t u"),
        (6, "s t u"),
        (None, "e d c b a\nwithout id"),
        (7, long_text + "\nline7"),
    ]
    assert sorted_rows(dedup_lines(table(spark, rows))) == sorted_rows(
        [
            (1, "a b c d e\n\n \t\nÉ f", 2, 1),
            (2, "é f\na b c x y", 2, 0),
            (3, None, 0, 0),
            (4, "", 0, 0),
            *[(5, "twice listed", 1, 0)] * 2,
            (6, "p q r", 1, 1),
            (6, "s t u", 1, 0),
            (None, "without id", 1, 1),
            (7, long_text, 50_000, 1),
        ]
    )


def test_handles_empty_table(spark):
    assert dedup_lines(table(spark, [])).collect() == []


def test_drops_documents_with_only_duplicate_lines(spark):
    docs = table(
        spark, [(1, "one two"), (2, "Two one\n"), (3, "three\none two"), (4, None)]
    )
    deduplicated_df = remove_duplicate_lines(docs)
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, "one two"),
        (3, "three"),
        (4, None),
    ]
    assert_columns_preserved(deduplicated_df, docs)


def test_rejects_fractional_threshold(spark):
    with pytest.raises(ValueError, match="whole percentage"):
        dedup_lines(table(spark, []), 0.8)


def test_query_matches_brute_force(spark, scales):
    folder = f"{scales}/sf0.001"
    rows = (
        pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
        .to_pandas()
        .values.tolist()
    )
    assert sorted_rows(queries.line_dedup(spark, folder)) == brute_force(rows, 80)
