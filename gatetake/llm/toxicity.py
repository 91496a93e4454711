"""Toxicity scoring based on fuzzy lexicon matching and context weighting.

`LexiconTrie` matches every word against the lexicon. Each hit's weight is then scaled by its context window: sharply
down if the term is quoted or in reported speech, and up if someone is addressed or other hits are nearby. A logistic
regression model converts a document's features to a score. Scoring is a single pass with no shuffle.

Training learns the terms, the benign words that resemble them, and the model coefficients. Toxic terms from an
underrepresented language have little signal across all toxic documents, so documents that match no term are searched
again separately, and inflected forms of known terms have a lower significance threshold than other words.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gatetake.llm.blocks import map_blocks, text_column
from gatetake.llm.kernels.arrays import flag_run_starts, parent_indices
from gatetake.llm.kernels.lexicon import MAX_TERM_LETTERS, LexiconTrie
from gatetake.llm.kernels.sets import reduce_rows
from gatetake.llm.kernels.words import ALPHANUMERIC_LOWER_TABLE, Words, split_words
from gatetake.llm.shuffles import store

# Cue words for reported speech and for direct address, in English, French, German and Spanish.
REPORTING_WORDS = (
    *(
        "said",
        "says",
        "wrote",
        "called",
        "quoted",
        "quote",
        "word",
        "term",
        "insult",
        "slur",
        "means",
    ),
    *("dit", "écrit", "mot", "terme", "insulte"),
    *("sagte", "schrieb", "nannte", "wort", "begriff"),
    *("dijo", "escribió", "llamó", "palabra", "término"),
)
ADDRESSING_WORDS = (
    "you",
    "your",
    "yourself",
    "toi",
    "vous",
    "dich",
    "bist",
    "tú",
    "eres",
)

_BLOCK_BYTES = 4 << 20
_QUOTE = ord('"')
_QUOTE_AWARE_TABLE = (
    ALPHANUMERIC_LOWER_TABLE[:_QUOTE] + b'"' + ALPHANUMERIC_LOWER_TABLE[_QUOTE + 1 :]
)

# Prior for the fraction of a term's occurrences that are misspelled.
_MISSPELLED_SHARE = 0.25

# The multiple-testing correction assumes at least this many words were tested.
_MIN_WORDS_TESTED = 100


@dataclass(frozen=True)
class ContextWeights:
    """Hit weight multipliers for cues within `window` words on either side. Quotes must close within the window."""

    window: int = 8
    quoted: float = 0.1
    reported: float = 0.5
    addressed: float = 1.5
    clustered: float = 1.25


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens. All double quotation marks are normalized to the token `"`."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN“”„«»]", " "
    )
    return split_words(
        pc.replace_substring_regex(normalized, '["“”„«»]', ' " '), _QUOTE_AWARE_TABLE
    )


def _is_in(vocab: pa.Array, words: Sequence[str]) -> np.ndarray:
    return pc.is_in(vocab, pa.array(words, pa.binary())).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon model. `terms` maps lowercase words to (exact, misspelled) weights; `lookalikes` never match."""

    terms: Mapping[str, tuple[float, float]]
    lookalikes: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = (-3.0, 1.0, 1.0)
    context: ContextWeights = ContextWeights()
    trie: LexiconTrie = field(init=False, compare=False, repr=False)

    def __post_init__(self):
        object.__setattr__(self, "trie", LexiconTrie(list(self.terms)))

    def _context_factors(
        self,
        hits: np.ndarray,
        doc_idx: np.ndarray,
        offsets: np.ndarray,
        vocab_idx: np.ndarray,
        vocab: pa.Array,
    ) -> np.ndarray:
        window_start = np.maximum(hits - self.context.window, offsets[doc_idx])
        window_end = np.minimum(hits + self.context.window + 1, offsets[doc_idx + 1])

        def find_positions(cues: Sequence[str]) -> np.ndarray:
            return np.flatnonzero(_is_in(vocab, cues)[vocab_idx])

        def count_between(
            positions: np.ndarray, start: np.ndarray, end: np.ndarray
        ) -> np.ndarray:
            return np.searchsorted(positions, end) - np.searchsorted(positions, start)

        quotes = find_positions(['"'])
        in_quote = count_between(quotes, offsets[doc_idx], hits) % 2 == 1
        signals = (
            (
                self.context.quoted,
                in_quote
                & (count_between(quotes, window_start, hits) > 0)
                & (count_between(quotes, hits, window_end) > 0),
            ),
            (
                self.context.reported,
                count_between(find_positions(REPORTING_WORDS), window_start, window_end)
                > 0,
            ),
            (
                self.context.addressed,
                count_between(
                    find_positions(ADDRESSING_WORDS), window_start, window_end
                )
                > 0,
            ),
            (self.context.clustered, count_between(hits, window_start, window_end) > 1),
        )
        return np.prod(
            [np.where(present, factor, 1.0) for factor, present in signals], axis=0
        )

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature vector, hit count and misspelled hit count for each text.

        The features are an intercept and the square roots of two sums: each term's highest hit weight, and all hit
        weights per 100 words.
        """
        words = _tokenize(texts)
        vocab_idx, vocab = words.numbered()
        matched_terms, distances = self.trie.match(vocab)
        matched_terms[_is_in(vocab, self.lookalikes)] = -1
        hits = np.flatnonzero((matched_terms >= 0)[vocab_idx])
        doc_idx = np.searchsorted(words.offsets, hits, "right") - 1
        term_idx = matched_terms[vocab_idx[hits]]
        misspelled = np.minimum(distances[vocab_idx[hits]], 1)
        factors = self._context_factors(hits, doc_idx, words.offsets, vocab_idx, vocab)
        hit_weights = (
            np.reshape(list(self.terms.values()), (-1, 2))[term_idx, misspelled]
            * factors
        )

        order = np.lexsort((-hit_weights, term_idx, doc_idx))
        top_hits = order[
            flag_run_starts(doc_idx[order]) | flag_run_starts(term_idx[order])
        ]
        breadth = np.bincount(doc_idx[top_hits], hit_weights[top_hits], len(texts))
        density = (
            np.bincount(doc_idx, hit_weights, len(texts))
            * 100
            / np.maximum(np.diff(words.offsets), 100)
        )
        features = np.column_stack(
            [np.ones(len(texts)), np.sqrt(breadth), np.sqrt(density)]
        )
        return (
            features,
            np.bincount(doc_idx, minlength=len(texts)),
            np.bincount(doc_idx, misspelled, len(texts)),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards `prior`, using Newton's method with step halving."""

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (np.logaddexp(0, logits) - labels * logits).sum() + (
            (coefficients - prior) ** 2
        ).sum() / 2

    coefficients, step = prior, np.ones(len(prior))
    while np.abs(step).max() > 1e-6:
        probabilities = _sigmoid(features @ coefficients)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) + prior - coefficients
        )
        while compute_loss(coefficients + step) > compute_loss(coefficients):
            step = step / 2
        coefficients = coefficients + step
    return coefficients


def _valid_text() -> Column:
    return F.make_valid_utf8(text_column()).alias("text")


def _sample_training_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int
) -> DataFrame:
    """Sample (`text`, `toxic`) rows by hash, dropping near-duplicates so their rare words do not all look toxic."""
    labels_by_doc = labels_df.filter(
        "doc_id IS NOT NULL AND toxic IS NOT NULL"
    ).groupBy("doc_id")
    sample_df = (
        labels_by_doc.agg(F.expr("max(int(toxic) <> 0) AS toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )

    def add_signature(block: pa.RecordBatch) -> tuple:
        minhash = reduce_rows(
            np.minimum,
            *split_words(block["text"], ALPHANUMERIC_LOWER_TABLE).shingles(3),
        )
        return block["doc_id"], block["text"], block["toxic"], minhash.view(np.int64)

    labelled_df = docs_df.select(F.col("doc_id").cast("bigint"), _valid_text()).join(
        F.broadcast(sample_df), "doc_id"
    )
    signatures_df = map_blocks(
        labelled_df,
        add_signature,
        "doc_id bigint, text string, toxic boolean, signature bigint",
    )
    row_number = F.row_number().over(
        Window.partitionBy("signature", "toxic").orderBy("doc_id", F.xxhash64("text"))
    )
    return (
        signatures_df.withColumn("copy", row_number)
        .filter("copy = 1")
        .select("text", "toxic")
    )


def _count_document_frequencies(block: pa.RecordBatch) -> tuple:
    """Count the toxic and clean documents containing each word in a block. The empty word holds the totals."""
    words = _tokenize(block["text"])
    vocab_idx, vocab = words.numbered()
    pairs = np.sort(
        vocab_idx.astype(np.int64) << 32 | parent_indices(np.diff(words.offsets))
    )
    pairs = pairs[flag_run_starts(pairs)]
    pairs = np.append(pairs, len(vocab) << 32 | np.arange(len(block)))
    is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[pairs & 0xFFFFFFFF]
    counts = (
        np.bincount(pairs[mask] >> 32, minlength=len(vocab) + 1)
        for mask in (is_toxic, ~is_toxic)
    )
    return pa.concat_arrays([vocab, pa.array([b""])]), *counts


def _vocabulary(
    sample_df: DataFrame, skipping: ToxicityModel | None = None
) -> DataFrame:
    """Count `toxic` and `clean` documents per `word`, excluding documents matched by the `skipping` model."""

    def count_block(block: pa.RecordBatch) -> tuple:
        return _count_document_frequencies(
            block.filter(skipping.features(block["text"])[1] == 0)
            if skipping
            else block
        )

    counts_df = map_blocks(
        sample_df, count_block, "word string, toxic bigint, clean bigint", _BLOCK_BYTES
    )
    return counts_df.groupBy("word").sum().toDF(*counts_df.columns)


def _select_toxic_terms(
    words_df: DataFrame, n_words: int, n_toxic: int, n_clean: int, min_ratio: float
) -> DataFrame:
    """Select words associated with toxicity, most significant first, by a G-test corrected for multiple testing."""
    toxic_rate = n_toxic / (n_toxic + n_clean)

    def g_test_term(count_col: str, expected_rate: float) -> Column:
        return F.coalesce(
            F.col(count_col)
            * F.log(F.col(count_col) / F.expr("toxic + clean") / expected_rate),
            F.lit(0.0),
        )

    scored_df = words_df.withColumn(
        "surprise",
        g_test_term("toxic", toxic_rate) + g_test_term("clean", 1 - toxic_rate),
    )
    return (
        scored_df.filter(F.col("surprise") > math.log(max(n_words, _MIN_WORDS_TESTED)))
        .filter(F.col("toxic") * n_clean >= min_ratio * F.col("clean") * n_toxic)
        .filter(
            (F.length("word") <= MAX_TERM_LETTERS)
            & ~F.col("word").isin("", '"', *ADDRESSING_WORDS)
        )
        .orderBy(F.desc("surprise"), "word")
    )


def _find_fuzzy_matches(
    vocab_df: DataFrame, terms: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the words that would match as a misspelled `term`, along with their count."""
    trie = LexiconTrie(terms)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_idx, distances = trie.match(batch["word"])
            yield batch.append_column("term", pa.array(term_idx)).filter(distances > 0)

    return store(
        vocab_df.mapInArrow(
            match_batches, "word string, toxic bigint, clean bigint, term bigint"
        ),
        "near",
    )


def _learn_lexicon(
    sample_df: DataFrame, max_terms: int, max_lookalikes: int, min_ratio: float
) -> ToxicityModel:
    class_counts = dict(sample_df.groupBy("toxic").count().collect())
    n_toxic = class_counts.get(True, 0)
    n_clean = class_counts.get(False, 0)
    if not (n_toxic and n_clean):
        return ToxicityModel({})
    term_stats: dict[str, Row] = {}

    def add_terms(words_df: DataFrame, n_words: int, n_toxic_docs: int) -> None:
        for row in _select_toxic_terms(
            words_df, n_words, n_toxic_docs, n_clean, min_ratio
        ).take(max_terms - len(term_stats)):
            term_stats[row.word] = row

    vocab_df, n_words = store(_vocabulary(sample_df), "vocabulary")
    add_terms(vocab_df, n_words, n_toxic)
    unmatched_df = _vocabulary(
        sample_df.filter("toxic"),
        skipping=ToxicityModel(dict.fromkeys(term_stats, (1.0, 1.0))),
    )
    unmatched_df = unmatched_df.drop("clean").join(vocab_df.drop("toxic"), "word")
    unmatched_df, n_unmatched = store(
        unmatched_df, "unexplained", F.expr("if(word = '', toxic, 0)")
    )
    if n_unmatched:
        add_terms(unmatched_df, n_words, n_unmatched)
    add_terms(*_find_fuzzy_matches(vocab_df, list(term_stats)), n_toxic)

    fuzzy_matches_df, _ = _find_fuzzy_matches(
        vocab_df.filter("clean > 0"), list(term_stats)
    )
    lookalikes = fuzzy_matches_df.orderBy(F.desc("clean"), "word").take(max_lookalikes)
    # Good-Turing estimate: lookalikes seen once indicate how often a clean document will contain an unseen one.
    singleton_counts = dict(
        fuzzy_matches_df.filter("clean = 1").groupBy("term").count().collect()
    )

    def log_ratio(toxic_count: float, clean_count: float) -> float:
        return max(
            0.0, math.log(toxic_count / n_toxic / ((clean_count + 0.5) / n_clean))
        )

    def compute_weights(term_idx: int, row: Row) -> tuple[float, float]:
        exact = log_ratio(row.toxic, row.clean)
        return exact, min(
            exact, log_ratio(_MISSPELLED_SHARE * row.toxic, row.clean)
        ) / (1 + singleton_counts.get(term_idx, 0))

    terms = {
        row.word: compute_weights(term_idx, row)
        for term_idx, row in enumerate(term_stats.values())
    }
    return ToxicityModel(terms, tuple(row.word for row in lookalikes))


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 50_000,
    max_terms: int = 2_000,
    max_lookalikes: int = 100_000,
    min_ratio: float = 8.0,
) -> ToxicityModel:
    """Train a model on the full text of up to `max_documents` documents labelled in `labels_df` (`doc_id`, `toxic`).

    A term must be at least `min_ratio` times as frequent in toxic documents as in clean ones. Null labels and labels
    with no matching document are ignored, and conflicting labels resolve to toxic. If either class is missing, the
    lexicon is empty and every text gets the same score.
    """
    sample_df, _ = store(
        _sample_training_texts(docs_df, labels_df, max_documents), "labelled"
    )
    model = _learn_lexicon(sample_df, max_terms, max_lookalikes, min_ratio)

    def featurize(block: pa.RecordBatch) -> tuple:
        return block["toxic"], *model.features(block["text"])[0].T

    features_df = map_blocks(
        sample_df,
        featurize,
        "toxic double, one double, breadth double, density double",
        _BLOCK_BYTES,
    )
    rows = np.column_stack(
        features_df.orderBy(F.xxhash64(*features_df.columns))
        .limit(max_documents)
        .toArrow()
        .columns
    )
    coefficients = _fit_logistic(rows[:, 1:], rows[:, 0], np.array(model.coefficients))
    return replace(model, coefficients=tuple(coefficients.tolist()))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text independently, returning `doc_id`, `score` (0 to 1), `n_hits` and `n_misspelled`.

    Null and empty texts score the same as any text with no hits. A word equidistant from two terms matches the first.
    Null and duplicate ids are passed through, other columns are ignored, and empty input produces empty output.
    """

    def score_block(block: pa.RecordBatch) -> tuple:
        features, n_hits, n_misspelled = model.features(block["text"])
        return (
            block["doc_id"],
            _sigmoid(features @ model.coefficients),
            n_hits,
            n_misspelled,
        )

    texts_df = docs_df.select(F.col("doc_id").cast("bigint"), _valid_text())
    return map_blocks(
        texts_df,
        score_block,
        "doc_id bigint, score double, n_hits bigint, n_misspelled bigint",
        _BLOCK_BYTES,
    )
