"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) of lowercased, space-padded words. Each document is
assigned the language whose profile has the smallest out-of-place distance to its own. Training aggregates counts in
Spark; prediction is a single pass without a shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetake.llm.blocks import add_struct_column, iter_text_blocks, text_column
from gatetake.llm.kernels.arrays import flag_run_starts, ranges
from gatetake.llm.kernels.words import to_code_points
from gatetake.operators.frames import collect_bounded

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double"
_CODE_POINT_BITS = 21


def _count_ngrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group. Return (group, n-gram, count) arrays sorted by n-gram length, group and n-gram.

    Each n-gram is encoded by packing its code points into one integer.
    """
    offsets, code_points = to_code_points(texts, lead=" ")
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0] if char.isalpha() else " ")
        for char in map(chr, distinct_points)
    ]
    symbol_lookup = np.zeros(distinct_points[-1] + 1, np.int64)
    alphabet, symbol_lookup[distinct_points] = np.unique(
        normalized, return_inverse=True
    )
    symbols = np.append(symbol_lookup[code_points], [0, 0])
    base = len(alphabet)

    # Symbol 0 is the space. Only trigrams need sorting; dropping the last symbol keeps the shorter n-grams sorted.
    keys = np.repeat(groups.astype(np.int64), np.diff(offsets))
    for shift in range(3):
        keys = keys * base + symbols[shift : shift + len(code_points)]
    keys.sort()
    counts, results = np.ones(len(keys), np.int64), []
    for length in (3, 2, 1):
        starts = np.flatnonzero(flag_run_starts(keys))
        keys = keys[starts]
        counts = np.add.reduceat(counts, starts)
        group, ngrams, is_letter = keys, 0, []
        for position in range(length):
            group, symbol = group // base, group % base
            ngrams = ngrams | alphabet[symbol] << position * _CODE_POINT_BITS
            is_letter.append(symbol > 0)
        in_word = is_letter[1] if length == 3 else np.any(is_letter, axis=0)
        results.append((group[in_word], ngrams[in_word], counts[in_word]))
        keys = keys // base
    return tuple(np.concatenate(column) for column in zip(*reversed(results)))


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_counts = []
        for block in iter_text_blocks([batch]):
            languages = block["lang"].dictionary_encode()
            lang_ids, ngrams, counts = _count_ngrams(
                block["text"], languages.indices.to_numpy()
            )
            block_counts.append(
                pa.record_batch(
                    {
                        "lang": languages.dictionary.take(lang_ids),
                        "gram": ngrams,
                        "n": counts,
                    }
                )
            )
        if block_counts:
            groups = pa.Table.from_batches(block_counts).group_by(
                ["lang", "gram"], use_threads=False
            )
            yield from groups.aggregate([("n", "sum")]).rename_columns(
                ["lang", "gram", "n"]
            ).to_batches()


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's n-grams in descending order of frequency. Ties are broken by length, then lexicographically."""

    grams: dict[str, np.ndarray]
    profile_size: int
    document_size: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        profile_size: int = 1000,
        document_size: int = 300,
        max_languages: int = 2000,
    ) -> "LanguageProfiles":
        """Train profiles on the full `text` of every row with a non-null `lang`.

        Each profile keeps the top `profile_size` n-grams, and prediction uses a document's top `document_size`.
        Profiles are shipped to every task, so more than `max_languages` labels are rejected as a likely wrong column.
        """
        labelled_df = docs.select(F.col("lang").cast("string"), text_column()).where(
            "lang IS NOT NULL"
        )
        rank_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
        profiles_df = (
            labelled_df.mapInArrow(
                _count_ngrams_by_language, "lang string, gram bigint, n bigint"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(rank_window))
            .where(F.col("rank") <= profile_size)
            .groupBy("lang")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"])
        )
        rows = sorted(collect_bounded(profiles_df, max_languages, "languages"))
        return cls(
            {lang: np.array(ngrams, np.int64) for lang, ngrams in rows},
            profile_size,
            document_size,
        )

    def predict(self, block: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        """Return each text's closest language and its score, 1 - distance / maximum possible distance."""
        doc_indices, ngrams, counts = _count_ngrams(
            block["text"], np.arange(len(block))
        )
        order = np.argsort((doc_indices << 32) - counts, kind="stable")
        ranks = ranges(0, np.bincount(doc_indices, minlength=len(block)))
        order = order[ranks < self.document_size]
        ranks = ranks[ranks < self.document_size]
        doc_indices, (codes, distinct_ngrams) = doc_indices[order], pd.factorize(
            ngrams[order]
        )

        max_distance = (
            np.bincount(doc_indices, minlength=len(block)) * self.profile_size
        )
        best_lang = np.zeros(len(block), np.int64)
        best_distance = np.where(max_distance > 0, np.inf, 0)
        for lang_id, profile in enumerate(self.grams.values(), start=1):
            lang_ranks = pd.Index(profile).get_indexer(distinct_ngrams)[codes]
            penalties = np.where(
                lang_ranks < 0,
                self.profile_size,
                np.minimum(abs(lang_ranks - ranks), self.profile_size),
            )
            distance = np.bincount(doc_indices, penalties, len(block))
            best_lang[distance < best_distance] = lang_id
            best_distance = np.minimum(best_distance, distance)
        scores = np.where(
            best_lang > 0, 1 - best_distance / np.maximum(max_distance, 1), 0.0
        )
        return pa.array([UNDETERMINED, *self.grams]).take(best_lang), scores


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for every row, based only on its full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if `profiles` has no languages. Ties
    are broken by language name. Null and duplicate ids are passed through, other columns are ignored, and empty input
    produces empty output.
    """
    predicted_df, result_col = add_struct_column(
        docs.select("doc_id", "text"), profiles.predict, _PREDICTION_SCHEMA
    )
    return predicted_df.select("doc_id", f"{result_col}.*")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Collection[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Keep rows identified as a `wanted` language (default: any trained one) with a score of at least `min_score`.

    Texts that are null, empty or have no letters are dropped. All columns are preserved, and a null `lang` is filled
    with the prediction. If no languages were trained and `wanted` is None, every text containing a letter is kept.
    """
    if not profiles.grams and wanted is None:
        return docs.where(text_column().rlike(r"\p{L}"))
    predicted_df, result_col = add_struct_column(
        docs, profiles.predict, _PREDICTION_SCHEMA
    )
    lang_pred = F.col(result_col)["lang_pred"]
    score = F.col(result_col)["score"]
    allowed_langs = [
        lang
        for lang in profiles.grams
        if lang != UNDETERMINED and (wanted is None or lang in wanted)
    ]
    filtered_df = predicted_df.where(
        lang_pred.isin(allowed_langs) & (score >= min_score)
    )
    return (
        filtered_df.withColumn("lang", F.coalesce("lang", lang_pred))
        if "lang" in docs.columns
        else filtered_df
    ).drop(result_col)
